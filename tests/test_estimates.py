"""Queries without a SQL statement, checked against brute force, error bounds or round trips."""

import csv
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import _norm, data_dir
from ratelens.jobs import exports as export_jobs
from ratelens.operators import approx, changes, exports, scoring
from ratelens.schema import EXPORT_COLUMNS
from ratelens.sources import prepared
from ratelens.sources.tables import read_csv, read_table, replace_table, write_csv


@pytest.fixture(scope="module")
def appts(spark):
    return read_table(spark, data_dir("sf0.01"), "appointments")


def test_weighted_split_is_repeatable_and_weighted(spark, appts):
    a = {r.appointment_id: r.assigned_label for r in scoring.weighted_split(appts).collect()}
    shuffled = appts.repartition(7, "vehicle_id").orderBy(F.rand(3))
    b = {r.appointment_id: r.assigned_label for r in scoring.weighted_split(shuffled).collect()}
    assert a == b and len(a) == appts.select("appointment_id").distinct().count()
    shares = Counter(a.values())
    for label, w in {"Shop Visit": 0.58, "Mobile Van": 0.37, "Body Shop": 0.05}.items():
        assert abs(shares[label] / len(a) - w) <= 0.02


def test_label_by_draw_matches_model_rates(spark, appts):
    out = scoring.label_by_draw(appts)
    per_id = out.groupBy("appointment_id").agg(F.countDistinct("simulated_status").alias("k"))
    assert per_id.where("k > 1").count() == 0
    s = out.where(F.col("p_cancel").isNotNull()).agg(
        F.avg(F.col("simulated_status").eqNullSafe("Cancelled").cast("double")).alias("c"),
        F.avg("p_cancel").alias("pc"),
        F.avg(F.col("simulated_status").eqNullSafe("Rescheduled").cast("double")).alias("r"),
        F.avg("p_reschedule").alias("pr")).collect()[0]
    assert abs(s.c - s.pc) <= 0.02 and abs(s.r - s.pr) <= 0.02
    nulls = out.where(F.col("p_cancel").isNull())
    assert nulls.where(F.col("simulated_status").isNotNull()).count() == 0


def test_sampled_rates_within_bounds(spark, appts):
    f = 0.1
    got = {r.service_center: r for r in approx.sampled_rate_by_center(appts, f).collect()}
    exact = appts.where(F.col("service_center").isNotNull()).groupBy("service_center").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("outcome_status").eqNullSafe("Cancelled").cast("double")).alias("q"))
    for r in exact.collect():
        if f * r.n < 400:
            continue
        g = got[r.service_center]
        assert abs(g.cancellation_rate_pct - 100 * r.q) <= 400 * math.sqrt(r.q * (1 - r.q) / (f * r.n))
        assert abs(g.sample_n - f * r.n) <= 4 * math.sqrt(f * r.n)


def test_quantiles_within_rank_error(spark, appts):
    got = {r.center_id: r for r in approx.utilization_quantiles(appts).collect()}
    values = defaultdict(list)
    for r in appts.select("center_id", "technician_utilization_pct").collect():
        u = r.technician_utilization_pct
        if r.center_id is not None and u is not None and not math.isnan(u):
            values[r.center_id].append(u)
    assert set(got) == set(values)
    for cid, vals in values.items():
        m = len(vals)
        assert got[cid].measured == m
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[cid][name]
            assert sum(x < v for x in vals) <= q * m + 0.01 * m
            assert sum(x <= v for x in vals) >= q * m - 0.01 * m


def test_distinct_vehicles_within_error(spark, appts):
    got = {r.center_id: r for r in approx.distinct_vehicles_by_center(appts).collect()}
    exact = appts.where(F.col("center_id").isNotNull()).groupBy("center_id").agg(
        F.countDistinct("vehicle_id").alias("v"), F.count(F.lit(1)).alias("rows"))
    for r in exact.collect():
        assert got[r.center_id].rows == r.rows
        assert abs(got[r.center_id].vehicles_approx - r.v) <= max(0.05 * r.v, 2)


def _newton_logistic(x, y, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(hess, grad)
    return beta


def _pav(values, weights):
    blocks = []
    for v, w in zip(values, weights):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    out = []
    for v, _, n in blocks:
        out += [v] * n
    return out


def _python_parse(line):
    """Brute-force validity of one export line with Python's csv module, strict about quotes."""
    text = line[:-1] if line.endswith("\r") else line
    if '"' in text and not re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*', text):
        return None
    fields = next(csv.reader([text], strict=True))
    if len(fields) != 7 or not re.fullmatch(r"[+-]?\d+", fields[0]):
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", fields[4]):
        return None
    try:
        import datetime as dt
        dt.date.fromisoformat(fields[4])
        if fields[5] != "":
            float(fields[5])
            if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", fields[5]):
                return None
    except ValueError:
        return None
    return fields


def test_ingest_matches_python_csv(spark):
    lines = read_table(spark, data_dir("odd"), "export_lines")
    got = {(r.file_name, r.line_no): r for r in exports.ingest_export_lines(lines).collect()}
    want = {}
    for r in lines.collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "":
            continue
        f = _python_parse(r.line)
        if f is not None:
            want[(r.file_name, r.line_no)] = f
    assert set(got) == set(want)
    for key, f in want.items():
        g = got[key]
        assert g.appointment_id == int(f[0])
        assert g.service_center == (f[1] or None) and g.outcome_status == (f[6] or None)
        assert g.scheduled_date.isoformat() == f[4]


def test_ingest_edge_lines(spark):
    # Made-up lines for the test: quoting, doubled quotes, stray quotes, field counts.
    lines = [
        (1, "﻿appointment_id,service_center,appointment_type,channel,scheduled_date,technician_utilization_pct,outcome_status"),
        (2, '1,"Austin, TX","Say ""hi""",Shop Visit,2026-03-02,,Cancelled\r'),
        (3, '2,Austin, TX",x,Shop Visit,2026-03-02,50,Cancelled'),
        (4, '3,"Austin, TX,x,Shop Visit,2026-03-02,50,Cancelled'),
        (5, "4,A,T,C,2026-02-30,50,Cancelled"),
        (6, "5,A,T,C,2026-03-02,n/a,Cancelled"),
        (7, " 6,A,T,C,2026-03-02,50,Cancelled"),
        (8, "7, A ,T,C,2026-03-02,-3.5e1,"),
        (9, ""),
        (10, "\r"),
        (11, "8,A,T,C,2026-03-02,50,Cancelled,extra"),
    ]
    df = spark.createDataFrame([("f.csv", n, t) for n, t in lines], "file_name string, line_no bigint, line string")
    c = {r.line_no: r for r in exports.classify_lines(df).collect()}
    assert [c[n].kind for n in range(1, 12)] == ["header", "valid", "invalid", "invalid", "invalid", "invalid",
                                                 "invalid", "valid", "empty", "empty", "invalid"]
    assert c[2].appointment_type == 'Say "hi"' and c[2].service_center == "Austin, TX"
    assert c[2].technician_utilization_pct is None and c[8].service_center == " A " and c[8].outcome_status is None
    assert c[8].technician_utilization_pct == -35.0
    q = exports.export_file_quality(df).collect()[0]
    assert (q.lines, q.has_bom, q.header_ok, q.empty_lines, q.data_lines, q.valid_lines, q.invalid_lines) == \
        (11, True, True, 2, 8, 2, 6)


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up rows for the test: commas, quotes, line breaks, padding and nulls in text.
    import datetime as dt
    rows = [(1, "Austin, TX", 'Say "hi"', "Shop Visit", dt.date(2026, 3, 2), 50.5, "Cancelled"),
            (2, "  padded  ", "two\nlines", None, dt.date(2026, 3, 1), None, ""),
            (3, None, "", "Body Shop", dt.date(2026, 3, 3), -1.0, "cancelled ")]
    from ratelens.schema import EXPORT_SCHEMA
    df = spark.createDataFrame(rows, EXPORT_SCHEMA)
    path = os.path.join(scratch, "csv")
    write_csv(df.orderBy("scheduled_date"), path)
    back = read_csv(spark, path)
    norm = lambda frame: sorted(tuple(_norm(r[c]) for c in EXPORT_COLUMNS) for r in frame.collect())
    assert norm(back) == norm(df)
    files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    dates = [r.scheduled_date for f in files for r in read_csv(spark, os.path.join(path, f)).collect()]
    assert dates == sorted(dates)


def test_replace_table_twice_keeps_one_load(spark):
    df = read_table(spark, data_dir("sf0.001"), "appointments")
    name = "spark_catalog.default.replace_check"
    replace_table(df, name)
    counts = replace_table(df, name).collect()
    assert counts[0].row_count == df.count() == spark.table(name).count()


def test_prepared_rows_rebuild_when_source_changes(spark, scratch):
    src = os.path.join(scratch, "appointments")
    base = read_table(spark, data_dir("sf0.001"), "appointments")
    base.write.parquet(src)
    keeper = prepared.PreparedAppointments(spark, src)
    first = keeper.get().count()
    assert keeper.get().count() == first and keeper.builds == 1
    base.limit(10).write.mode("append").parquet(src)
    assert keeper.get().count() == first + 10 and keeper.builds == 2
    # Another file of the same size in the place of one, with the folder's time as it was.
    times = os.stat(src)
    (name, *_) = [f for f in os.listdir(src) if f.startswith("part-")]
    with open(os.path.join(src, name), "r+b") as file:
        whole = file.read()
        file.seek(0)
        file.write(whole)
    os.utime(os.path.join(src, name), (times.st_atime, times.st_mtime + 60))
    os.utime(src, (times.st_atime, times.st_mtime))
    assert keeper.get().count() == first + 10 and keeper.builds == 3


def test_consecutive_pairs_split_matches_plain_window(spark):
    # A hot key holding most rows, spread over many days, plus small keys.
    import datetime as dt
    start = dt.datetime(2026, 3, 1)
    rows = [(1, i, start + dt.timedelta(hours=7 * i), f"s{i % 3}") for i in range(300)]
    rows += [(k, 1000 + k * 10 + j, start + dt.timedelta(days=j), f"s{j}") for k in range(2, 30) for j in range(3)]
    rows += [(1, 5000, start + dt.timedelta(hours=7 * 10), "tie")]
    df = spark.createDataFrame(rows, "k long, i long, t timestamp, v string")
    got = Counter(tuple(r) for r in changes.consecutive_pairs(df, "k", "t", "i", "v").collect())
    w = Window.partitionBy("k").orderBy("t", "i")
    plain = df.withColumns({"nv": F.lead("v").over(w), "ni": F.lead("i").over(w)}).where("ni IS NOT NULL")
    want = Counter((r.k, r.v, r.nv) for r in plain.collect())
    assert got == want


def test_merge_export_is_idempotent(spark):
    a = export_jobs.merge_export_lines(spark, data_dir("sf0.001"))
    first = sorted(tuple(_norm(x) for x in r) for r in a.collect())
    b = export_jobs.merge_export_lines(spark, data_dir("sf0.001"))
    assert sorted(tuple(_norm(x) for x in r) for r in b.collect()) == first
