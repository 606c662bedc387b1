"""Jobs as a whole: what they write, and that results of two sources stay apart."""

import os

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from ratelens.jobs import exports, quality, reports
from ratelens.operators import rates
from ratelens.operators.exports import classify_lines
from ratelens.schema import EXPORT_COLUMNS
from ratelens.sources.store import latest_run, result_path
from ratelens.sources.tables import read_table, write_csv
from test_edge_cases import appointments


def test_sql_reports_follow_their_source(spark, scratch):
    rows = read_table(spark, data_dir("sf0.001"), "appointments")
    rows.write.parquet(f"{scratch}/appointments.parquet")
    by_center, by_bucket = exports.sql_rate_by_center(spark, scratch), exports.sql_rate_by_bucket(spark, scratch)
    total = rows.count()
    rows.limit(10).write.mode("append").parquet(f"{scratch}/appointments.parquet")
    assert exports.sql_rate_by_bucket(spark, scratch).agg(F.sum("num_appointments")).first()[0] == total + 10
    assert by_bucket.agg(F.sum("num_appointments")).first()[0] == total and by_center.count() > 0


def test_results_of_two_sources_are_both_readable(spark):
    first = reports.rate_by_center(spark, data_dir("sf0.001"))
    total = first.agg(F.sum("n")).first()[0]
    second = reports.rate_by_center(spark, data_dir("odd"))
    assert first.agg(F.sum("n")).first()[0] == total != second.agg(F.sum("n")).first()[0]


def test_long_quoted_fields_are_parsed_and_unbalanced_ones_are_not(spark):
    text = 'a ""b"", ' * 100_000
    lines = [("f", n, f'7,"{text}{end},Brake Service,Shop Visit,2026-03-02,50.5,Completed') for n, end in ((2, '"'), (3, ""))]
    got = {r["line_no"]: r for r in classify_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    assert got[2]["kind"] == "valid" and got[2]["service_center"] == text.replace('""', '"')
    assert got[3]["kind"] == "invalid"


def test_counts_are_written_beside_split_rows(spark):
    folder = data_dir("sf0.001")
    valid = exports.ingest_export_csv(spark, folder).count()
    assert spark.read.parquet(latest_run(spark, result_path(spark, folder, "ingest", "lines"), "counts")).first()["valid_lines"] == valid
    bad = quality.quarantine_bad_appointments(spark, folder).count()
    counts = spark.read.parquet(latest_run(spark, result_path(spark, folder, "quality", "checked_appointments"), "counts")).first()
    assert counts["quarantined_rows"] == bad and sum(counts) == read_table(spark, folder, "appointments").count()


def test_a_chosen_channel_still_leaves_out_rows_without_center_or_type(spark):
    got = reports.filter_segments(spark, data_dir("odd"), {"channel": ["Mobile Van"]})
    assert got.count() > 0 and got.where("service_center IS NULL OR appointment_type IS NULL").count() == 0


def test_csv_export_splits_days_and_keeps_their_order(spark):
    folder = data_dir("sf0.01")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        out = exports.export_appointments_csv(spark, folder)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    path = latest_run(spark, result_path(spark, folder, "exports", "appointments_csv")).removeprefix("file:")
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert len(files) > out.select("scheduled_date").distinct().count()
    spans = (out.groupBy(F.input_file_name().alias("file")).agg(F.min("scheduled_date"), F.max("scheduled_date")).orderBy("file").collect())
    assert all(a[2] <= b[1] for a, b in zip(spans, spans[1:]))


def test_fractions_round_ties_to_even(spark):
    df = appointments(spark, [("A", "T", "Shop Visit", 50.0, "Cancelled" if k < 13 else "Completed") for k in range(2000)])
    assert rates.bucket_rate_check(df).first()["cancelled_fraction"] == 0.006


def test_analysts_query_the_loaded_table_by_name(spark):
    folder = data_dir("odd")
    rows = exports.replace_appointments_table(spark, folder).first()["row_count"]
    assert spark.sql(f"SELECT count(*) FROM {exports.APPOINTMENTS_TABLE}").first()[0] == rows
    assert exports.sql_query_table(spark, folder, "SELECT count(*) AS n FROM {table}").first()["n"] == rows
    assert sum(r["num_appointments"] for r in exports.sql_rate_by_bucket(spark, folder).collect()) == rows


def test_reports_read_csv_as_well(spark, scratch):
    folder = data_dir("sf0.001")
    write_csv(read_table(spark, folder, "appointments").select(*EXPORT_COLUMNS), f"{scratch}/appointments.csv")
    got = reports.write_rate_by_center(spark, f"{scratch}/appointments.csv", f"{scratch}/report")
    assert sorted(got.collect()) == sorted(reports.rate_by_center(spark, folder).collect())


def test_dashboard_gives_its_figures_as_values(spark):
    folder = data_dir("odd")
    figures = {r["label"]: r["value"] for r in reports.dashboard_report(spark, folder).where("section = 'figure'").collect()}
    assert len(figures) == 6 and figures["low_rate_pct"] <= figures["high_rate_pct"] and figures["best_rate_pct"] <= figures["worst_rate_pct"]
    assert 0 < figures["avg_utilization_pct"] < 100 and figures["top_rate_pct"] > 0
