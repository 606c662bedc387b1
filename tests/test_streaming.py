"""Streaming jobs over tables split into several files, run in two sessions of the same checkpoint.

Each test lands the first part of the files, runs the stream, lands the rest
and runs it again from the same checkpoint (a stop and restart), then checks
the final table against the batch version over the whole input.
"""

import os

import pytest
from pyspark.sql import functions as F

from frames import _norm, data_dir
from ratelens.operators import changes, exports
from ratelens.plans.cube import segment_cube
from ratelens.sources.tables import read_table
from ratelens.streaming import board, jobs


def land(df, folder, parts, seed=7, order_by=None):
    """Writes ``df`` as ``parts`` single parquet files ``folder``/part-k.parquet; returns their paths.

    Rows are spread over the files by hash, or in ``order_by`` ranges when given,
    so that files land in that order.
    """
    if order_by is not None:
        from pyspark.sql import Window
        rank = F.percent_rank().over(Window.orderBy(order_by))
        split = df.withColumn("__p", F.least(F.floor(rank * parts), F.lit(parts - 1)).cast("int"))
    else:
        split = df.withColumn("__p", (F.abs(F.xxhash64(*df.columns, F.lit(seed))) % parts).cast("int"))
    out = []
    for k in range(parts):
        tmp = os.path.join(folder, f"tmp-{k:03d}")
        split.where(F.col("__p") == k).drop("__p").coalesce(1).write.parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        os.rename(os.path.join(tmp, name), path)
        out.append(path)
    return out


def rows(df):
    return sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)


def staged_run(spark, scratch, df, run, order_by=None):
    """Lands files in two rounds and runs ``run(source, out)`` after each; returns the last result."""
    pending = os.path.join(scratch, "pending")
    parts = land(df, pending, 4, order_by=order_by)
    source = os.path.join(scratch, "landing")
    os.makedirs(source)
    for p in parts[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run(source, os.path.join(scratch, "out"))
    for p in parts[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    return run(source, os.path.join(scratch, "out"))


def test_stream_ingest_matches_batch_across_restart(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "export_lines")
    got = staged_run(spark, scratch, lines, lambda s, o: jobs.ingest_export_lines(spark, s, o, max_files=1))
    assert rows(got) == rows(exports.ingest_export_lines(lines))
    stored = spark.read.parquet(os.path.join(scratch, "out", "lines"))
    assert rows(exports.invalid_lines(stored)) == rows(exports.invalid_lines(exports.classify_lines(lines)))


def test_stream_status_upsert_matches_batch_across_restart(spark, scratch):
    appts = read_table(spark, data_dir("odd"), "appointments")
    feed = read_table(spark, data_dir("odd"), "status_changes")
    got = staged_run(spark, scratch, feed, lambda s, o: jobs.status_upsert(spark, appts, s, o, max_files=1))
    assert rows(got.select(*changes.CURRENT_STATUS_COLUMNS)) == rows(changes.upsert_status(appts, feed))
    orphans = spark.read.parquet(os.path.join(scratch, "out", "orphans")).drop("batch")
    assert rows(orphans) == rows(changes.orphan_changes(feed, appts))


def test_running_rates_match_batch_across_restart(spark, scratch):
    from ratelens.operators.rates import rate_by
    appts = read_table(spark, data_dir("odd"), "appointments")
    got = staged_run(spark, scratch, appts, lambda s, o: jobs.running_rates(spark, s, o, max_files=1))
    want = rate_by(appts, ["service_center"], flagged_col="n_cancelled")
    assert rows(got) == rows(want.select(*got.columns))
    assert "cancellation_rate_pct" in spark.read.parquet(os.path.join(scratch, "out", "rates")).columns


def test_segment_refresh_matches_cube_across_restart(spark, scratch):
    appts = read_table(spark, data_dir("odd"), "appointments")
    got = staged_run(spark, scratch, appts, lambda s, o: jobs.segment_refresh(spark, s, o, max_files=1))
    want = segment_cube(appts).select(*got.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:7] == y[:7] and x[8] == y[8]
        assert (x[7] is None and y[7] is None) or abs(x[7] - y[7]) < 1e-6


@pytest.mark.parametrize("order", [F.asc, F.desc])
def test_daily_cancellations_count_changes_in_any_order_of_arrival(spark, scratch, order):
    feed = read_table(spark, data_dir("sf0.01"), "status_changes")
    got = staged_run(spark, scratch, feed, lambda s, o: jobs.daily_cancellations(spark, s, o, max_files=1),
                     order_by=order("received_at"))
    distinct = changes.dedupe_changes(feed, count_col=None)
    from ratelens.functions.columns import is_cancelled_loose, utc_date
    c = distinct.where(is_cancelled_loose("status"))
    late = F.col("received_at") > F.col("changed_at") + F.expr("INTERVAL 7 DAYS")
    want = (c.groupBy(utc_date("changed_at").alias("change_date"))
            .agg(F.count_if(~late).alias("cancellations"), F.count_if(late).alias("late_dropped")))
    assert rows(got) == rows(want.select(*got.columns))


def test_center_board_is_corrected_as_rows_arrive(spark, scratch):
    appts, feed = (read_table(spark, data_dir("odd"), name) for name in ("appointments", "status_changes"))
    whole = board.center_board(spark, *(os.path.join(data_dir("odd"), f"{name}.parquet") for name in ("appointments", "status_changes")), f"{scratch}/whole")
    for name, table, seed in (("a", appts, 1), ("c", feed, 2)):
        for k, path in enumerate(land(table, os.path.join(scratch, name), 3, seed=seed)):
            os.makedirs(os.path.join(scratch, f"{name}-in"), exist_ok=True)
            os.rename(path, os.path.join(scratch, f"{name}-{k}.parquet"))
    sources = [os.path.join(scratch, f"{name}-in") for name in "ac"]
    seen = []
    for arriving in (["c-0", "c-1", "a-2"], ["a-0"], [], ["a-1", "c-2"]):
        for name in arriving:
            os.rename(f"{scratch}/{name}.parquet", f"{scratch}/{name[0]}-in/{name}.parquet")
        seen.append(board.center_board(spark, *sources, f"{scratch}/board", max_files=1))
    assert rows(seen[-1]) == rows(whole) and rows(seen[1]) == rows(seen[2]) != rows(seen[0])
