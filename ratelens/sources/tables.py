"""Readers and sinks for the appointment tables.

Every reader applies the fixed schema from ``ratelens.schema``; nothing infers
types. Parquet scans keep predicate pushdown and column pruning, so callers
should select and filter on the returned DataFrame rather than reading eagerly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratelens.schema import APPOINTMENTS, EXPORT_SCHEMA, TABLE_SCHEMAS
from ratelens.sources.store import job_path, new_run


# Reference SQL (DuckDB): the loaded row count and the seven-column export layout.
ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM appointments"
EXPORT_LAYOUT_SQL = """
SELECT appointment_id, service_center, appointment_type, channel, scheduled_date, technician_utilization_pct,
       outcome_status
FROM appointments
"""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, schema=EXPORT_SCHEMA) -> DataFrame:
    """Scans a headered CSV folder with quoted fields and doubled inner quotes.

    ``multiLine`` lets quoted fields hold line breaks. An unquoted empty field is
    null and a quoted empty field ``""`` is an empty string: the parser hands
    unquoted empties over as the null marker and quoted ones as the empty value,
    so the null marker is set to a control character that text never holds.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", "\u0001")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def read_appointments(spark: SparkSession, path: str) -> DataFrame:
    """Appointments from Parquet, or from headered CSV with the seven export columns if the path ends in ``.csv``."""
    if path.rstrip("/").endswith(".csv"):
        return read_csv(spark, path)
    return spark.read.schema(APPOINTMENTS).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a headered CSV folder.

    Fields with a comma, quote or line break are quoted with inner quotes
    doubled; null is an empty field. Surrounding spaces are written as they are.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Lets the named catalog table hold the Parquet files in ``path``. What was read from the table before stays readable."""
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replaces the named catalog table as a whole and reports the loaded row count.

    The rows become a new run below ``path``. The count is read back from the table, so it is
    the number of rows that landed, repeated rows included.
    """
    spark = df.sparkSession
    run = new_run(path or job_path(spark, "tables", name))
    df.write.parquet(run)
    point_table(spark, name, run)
    return spark.sql(f"SELECT CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}")
