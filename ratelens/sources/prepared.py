"""Prepared appointments: derived per-row columns kept as a table, built anew when the source changes.

The prepared rows are written to a folder for each state of the source files, so any session
finds them again, and frames that read an older state stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.binning import band_equal_width, bucket_left_closed, bucket_right_closed
from ratelens.functions.columns import is_cancelled, nan_to_null
from ratelens.functions.sql_text import BAND, BUCKET, U
from ratelens.schema import EXPORT_COLUMNS
from ratelens.sources.store import kept_folder
from ratelens.sources.tables import read_appointments


# Reference SQL (DuckDB) for the prepared rows, over a view named appointments.
PREPARED_SQL = f"""
SELECT appointment_id, service_center, appointment_type, channel, scheduled_date, {U} AS technician_utilization_pct,
       outcome_status, outcome_status IS NOT DISTINCT FROM 'Cancelled' AS is_cancelled, {BUCKET} AS bucket_right,
       CASE WHEN technician_utilization_pct < 40 THEN '0-40' WHEN technician_utilization_pct < 60 THEN '40-60'
            WHEN technician_utilization_pct < 80 THEN '60-80' ELSE '80-100' END AS bucket_left,
       {BAND} AS band
FROM appointments
"""


def prepare(df: DataFrame) -> DataFrame:
    """Seven export columns with NaN utilization as null, plus flag, both bucketings and band."""
    u = nan_to_null("technician_utilization_pct")
    cols = [F.col(c) for c in EXPORT_COLUMNS if c != "technician_utilization_pct"]
    base = df.select(*cols, u.alias("technician_utilization_pct"))
    return base.select(
        *EXPORT_COLUMNS,
        is_cancelled().alias("is_cancelled"),
        bucket_right_closed("technician_utilization_pct").alias("bucket_right"),
        bucket_left_closed("technician_utilization_pct").alias("bucket_left"),
        band_equal_width("technician_utilization_pct").alias("band"),
    )


class PreparedAppointments:
    """Keeps the prepared rows of one appointments source current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.builds = 0

    def get(self) -> DataFrame:
        rows = prepare(read_appointments(self.spark, self.path))

        def build() -> DataFrame:
            self.builds += 1
            return rows

        return self.spark.read.schema(rows.schema).parquet(kept_folder(self.spark, ["prepared"], [self.path], build))


def load_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Prepared rows of ``path``, written once for each state of its files."""
    return PreparedAppointments(spark, path).get()
