"""Entry points for CSV export files, named SQL tables and prepared inputs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import exports
from ratelens.plans import sql_reports
from ratelens.schema import EXPORT_COLUMNS, EXPORT_SCHEMA
from ratelens.sources import prepared
from ratelens.sources.store import kept_folder, new_run, result_path, save_parquet
from ratelens.sources.tables import point_table, read_csv, read_table, replace_table, table_path, write_csv

log = logging.getLogger(__name__)

APPOINTMENTS_TABLE = "spark_catalog.default.appointments"


def write_ingest(spark: SparkSession, lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Classifies every line once and writes a new run below ``output_dir`` in one pass, partitioned by its kind.

    ``lines/kind=valid`` of the run is the curated table of typed rows and ``lines/kind=invalid``
    the quarantine folder, whose rows keep file_name, line_no and the raw line. Returns both, read
    back with partition pruning, and a one-row count report, which is kept in ``counts``.
    """
    c, run = exports.classify_lines(exports.data_lines(lines)), new_run(output_dir)
    c.write.partitionBy("kind").parquet(f"{run}/lines")
    back = spark.read.schema(c.schema).parquet(f"{run}/lines")
    curated = exports.parsed_rows(back)
    bad = exports.invalid_lines(back)
    counts = back.groupBy().agg(F.count_if(F.col("kind") == "valid").alias("valid_lines"),
                                F.count_if(F.col("kind") == "invalid").alias("invalid_lines"))
    counts.write.parquet(f"{run}/counts")
    return {"curated": curated, "quarantine": bad, "counts": spark.read.schema(counts.schema).parquet(f"{run}/counts")}


def ingest_export_csv(spark, tables_dir):
    out = write_ingest(spark, read_table(spark, tables_dir, "export_lines"), result_path(spark, tables_dir, "ingest", "lines"))
    return out["curated"]


def export_file_quality(spark, tables_dir):
    return exports.export_file_quality(read_table(spark, tables_dir, "export_lines"))


def merge_export_lines(spark, tables_dir):
    """Upserts valid export rows into the snapshot and rewrites the curated table; invalid lines quarantined.

    The merged table is a function of its inputs, so a repeated run writes the
    same table.
    """
    lines = read_table(spark, tables_dir, "export_lines")
    ingest = write_ingest(spark, lines, result_path(spark, tables_dir, "merge", "lines"))
    merged = exports.merge_export_rows(read_table(spark, tables_dir, "appointments"), ingest["curated"])
    return save_parquet(merged, result_path(spark, tables_dir, "merge", "current_appointments"))


def export_appointments_csv(spark, tables_dir):
    """Writes the seven-column export as headered CSV sorted by date, returns it read back."""
    path = new_run(result_path(spark, tables_dir, "exports", "appointments_csv"))
    df = read_table(spark, tables_dir, "appointments").select(*EXPORT_COLUMNS)
    # The hash splits busy days over several files and keeps the rows in date order.
    write_csv(df.orderBy("scheduled_date", F.xxhash64("appointment_id", "outcome_status")), path)
    return read_csv(spark, path, EXPORT_SCHEMA)


def replace_appointments_table(spark, tables_dir):
    """Loads the appointments into the named table, replacing earlier contents, and returns the row count."""
    return replace_table(read_table(spark, tables_dir, "appointments"), APPOINTMENTS_TABLE,
                         result_path(spark, tables_dir, "tables", "appointments"))


def _loaded_table(spark: SparkSession, tables_dir: str) -> str:
    """Lets the named table hold the appointments, which are copied only if their files have changed, and returns its name."""
    folder = kept_folder(spark, ["tables", "appointments"], [table_path(tables_dir, "appointments")],
                         lambda: read_table(spark, tables_dir, "appointments"))
    point_table(spark, APPOINTMENTS_TABLE, folder)
    return APPOINTMENTS_TABLE


def sql_rate_by_center(spark, tables_dir):
    return sql_reports.sql_rate_by_center(spark, _loaded_table(spark, tables_dir))


def sql_rate_by_bucket(spark, tables_dir):
    return sql_reports.sql_rate_by_bucket(spark, _loaded_table(spark, tables_dir))


def sql_query_table(spark, tables_dir, sql: str | None = None):
    """Runs an analyst's statement, with ``{table}`` for the name, over the loaded appointments table."""
    return spark.sql((sql or sql_reports.CHANNEL_STATUS).format(table=_loaded_table(spark, tables_dir)))


def report_export_files(spark, tables_dir):
    """Loads the valid rows of all export files into the named table, in place of what it held, and reports from it by SQL."""
    lines = read_table(spark, tables_dir, "export_lines")
    rows = write_ingest(spark, lines, result_path(spark, tables_dir, "reports", "export_lines"))["curated"].select(*EXPORT_COLUMNS)
    loaded = replace_table(rows, APPOINTMENTS_TABLE, result_path(spark, tables_dir, "tables", "export_files")).first()["row_count"]
    log.info("%s holds %d rows of export files", APPOINTMENTS_TABLE, loaded)
    return sql_reports.report_export_files(spark, APPOINTMENTS_TABLE)


def reconcile_export_files(spark, tables_dir):
    """Compares the files with the central appointments; missing and differing ones go to a side table with both versions."""
    parsed = write_ingest(spark, read_table(spark, tables_dir, "export_lines"), result_path(spark, tables_dir, "reconcile", "lines"))["curated"]
    compared = save_parquet(exports.compare_with_central(parsed, read_table(spark, tables_dir, "appointments")),
                            result_path(spark, tables_dir, "reconcile", "compared"))
    save_parquet(compared.where("central IS NULL OR size(differs) > 0"), result_path(spark, tables_dir, "reconcile", "differing"))
    return exports.reconcile_by_center(compared)


def prepared_appointments(spark, tables_dir):
    return prepared.load_prepared(spark, table_path(tables_dir, "appointments"))
