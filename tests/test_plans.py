"""Physical plans: no Python per row, filters and column pruning at the scan, windows only on aggregates."""

import pytest

from frames import data_dir
from ratelens.jobs import exports, feeds, quality, reports, trends
from ratelens.operators import rates, timeseries
from ratelens.sources.tables import read_table

JOBS = [reports.rate_by_center, reports.kpi_report, reports.rate_cells, reports.annotated_cells,
        reports.dashboard_report, quality.validate_appointments, quality.conform_categories,
        feeds.upsert_status_changes, feeds.status_transition_counts, trends.rolling_7day_rate,
        trends.top_risk_cells_per_center, trends.label_by_draw, exports.export_file_quality]


def plan(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_report_reads_only_needed_columns(spark):
    p = plan(rates.rate_by_center(read_table(spark, data_dir("sf0.001"), "appointments")))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<service_center:string,outcome_status:string>" in scan
    assert "IsNotNull(service_center)" in scan


def test_reporting_window_reaches_the_scan(spark):
    p = plan(timeseries.window_rates(read_table(spark, data_dir("sf0.001"), "appointments"), "2026-05-30", 30))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(scheduled_date,2026-05-01)" in scan and "LessThanOrEqual(scheduled_date,2026-05-30)" in scan


def test_unpartitioned_windows_follow_an_aggregate(spark):
    for df in (rates.rate_by_center(read_table(spark, data_dir("sf0.001"), "appointments")),
               reports.annotated_cells(spark, data_dir("sf0.001"))):
        lines = plan(df).split("\n")
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                below = "\n".join(lines[i + 1:])
                assert "HashAggregate" in below or "SortAggregate" in below
