"""Entry points for data quality: checks, quarantine, de-duplication, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import quality
from ratelens.sources.store import new_run, result_path, save_parquet
from ratelens.sources.tables import read_table


def _tables(spark, tables_dir):
    return (read_table(spark, tables_dir, "appointments"), read_table(spark, tables_dir, "service_centers"),
            read_table(spark, tables_dir, "appointment_types"))


def split_quality(spark: SparkSession, appointments: DataFrame, centers: DataFrame, types: DataFrame,
                  output_dir: str) -> dict[str, DataFrame]:
    """Writes checked rows once, as a new run below ``output_dir``, partitioned into clean and quarantined folders.

    One pass over the fact rows produces both outputs in ``rows`` of the run; the quarantined
    folder keeps every column plus ``reasons``. Returns the two folders read back and a
    one-row count report, which is kept in ``counts``.
    """
    run = new_run(output_dir)
    checked = quality.with_checks(appointments, centers, types)
    staged = checked.withColumn("quality", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined"))
    staged.write.partitionBy("quality").parquet(f"{run}/rows")
    back = spark.read.schema(staged.schema).parquet(f"{run}/rows")
    clean = back.where(F.col("quality") == "clean").drop("quality", "reasons")
    bad = back.where(F.col("quality") == "quarantined").drop("quality")
    counts = back.groupBy().agg(F.count_if(F.col("quality") == "clean").alias("clean_rows"),
                                F.count_if(F.col("quality") == "quarantined").alias("quarantined_rows"))
    counts.write.parquet(f"{run}/counts")
    return {"clean": clean, "quarantined": bad, "counts": spark.read.schema(counts.schema).parquet(f"{run}/counts")}


def quarantine_bad_appointments(spark, tables_dir):
    appts, centers, types = _tables(spark, tables_dir)
    parts = split_quality(spark, appts, centers, types, result_path(spark, tables_dir, "quality", "checked_appointments"))
    return parts["quarantined"].select("appointment_id", "exported_at", "reasons")


def validate_appointments(spark, tables_dir):
    """Builds the validation report and publishes it next to the checked load."""
    appts, centers, types = _tables(spark, tables_dir)
    return save_parquet(quality.validation_report(appts, centers, types),
                        result_path(spark, tables_dir, "quality", "validation_report")).orderBy("check")


def dedupe_appointments(spark, tables_dir):
    return quality.dedupe_rows(read_table(spark, tables_dir, "appointments"))


def latest_appointment_snapshot(spark, tables_dir):
    """Writes the snapshot table, replacing the previous snapshot."""
    snap = quality.latest_versions(read_table(spark, tables_dir, "appointments"))
    return save_parquet(snap, result_path(spark, tables_dir, "snapshots", "latest_appointments"))


def clean_utilization(spark, tables_dir):
    return quality.clean_utilization(read_table(spark, tables_dir, "appointments"))


def conform_categories(spark, tables_dir):
    appts, centers, types = _tables(spark, tables_dir)
    return quality.conform_categories(appts, centers, types)


def clean_rate_by_center(spark, tables_dir):
    appts, centers, _ = _tables(spark, tables_dir)
    return quality.clean_rate_by_center(appts, centers)


def late_arrivals_report(spark, tables_dir):
    return quality.late_arrivals(read_table(spark, tables_dir, "appointments"))


