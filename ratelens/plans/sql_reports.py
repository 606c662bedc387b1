"""Reports as Spark SQL over a named appointments table, for readers who work in SQL.

They count every stored row and spelling as it is: a null center is a group of its own, rates
round half away from zero, and a utilization on an edge belongs to the upper bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators.exports import INGEST_SQL
from ratelens.schema import BUCKET_EDGES, BUCKET_LABELS, CANCELLED

CANCELLED_ROWS = f"count(*) FILTER (WHERE outcome_status = '{CANCELLED}')"
RATE = f"round(100.0D * {CANCELLED_ROWS} / count(*), 1)"

#: Labels of the buckets by the edge below which each ends; the last one takes what is left, nulls too.
BUCKET = "CASE {} ELSE '{}' END".format(
    " ".join(f"WHEN technician_utilization_pct < {edge} THEN '{label}'" for edge, label in zip(BUCKET_EDGES[1:-1], BUCKET_LABELS)),
    BUCKET_LABELS[-1])

CENTER_RATES = f"SELECT service_center, {RATE} AS cancellation_rate_pct FROM {{table}} GROUP BY ALL ORDER BY 2 DESC"
BUCKET_RATES = f"""
WITH bucketed AS (SELECT {BUCKET} AS utilization_bucket, outcome_status FROM {{table}})
SELECT utilization_bucket, {RATE} AS cancellation_rate_pct, count(*) AS num_appointments FROM bucketed GROUP BY ALL ORDER BY 1
"""
#: Both reports in one, with the rows behind each rate.
FILE_REPORTS = f"""
SELECT 'center' AS report, service_center AS segment, count(*) AS num_appointments, {RATE} AS cancellation_rate_pct
FROM {{table}} GROUP BY service_center
UNION ALL
SELECT 'bucket', segment, count(*), {RATE}
FROM (SELECT {BUCKET} AS segment, outcome_status FROM {{table}}) AS bucketed GROUP BY segment
"""
#: An analyst's first look: rows per channel and status as spelled.
CHANNEL_STATUS = "SELECT channel, outcome_status, count(*) AS n FROM {table} GROUP BY ALL ORDER BY n DESC, channel, outcome_status"

# The same statements for DuckDB, which writes doubles without a suffix.
RATE_BY_CENTER_REFERENCE_SQL, RATE_BY_BUCKET_REFERENCE_SQL, CHANNEL_STATUS_REFERENCE_SQL = (
    sql.format(table="appointments").replace("100.0D", "100.0::DOUBLE") for sql in (CENTER_RATES, BUCKET_RATES, CHANNEL_STATUS))


FILE_REPORTS_REFERENCE_SQL = f"WITH ingested AS ({INGEST_SQL}) {FILE_REPORTS.format(table='ingested')}".replace("100.0D", "100.0::DOUBLE")


def sql_rate_by_center(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(CENTER_RATES.format(table=table))


def sql_rate_by_bucket(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(BUCKET_RATES.format(table=table))


def report_export_files(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(FILE_REPORTS.format(table=table))
