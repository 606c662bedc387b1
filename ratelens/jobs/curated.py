"""Entry points for the curated appointments, the status history, and the reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import centers, changes, curated, drivers, history, planning
from ratelens.plans import reports
from ratelens.plans.cube import segment_cube
from ratelens.sources.store import kept_folder, result_path, save_parquet
from ratelens.sources.tables import read_table, table_path

SOURCES = ("appointments", "status_changes", "service_centers", "appointment_types")


def curated_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table, written anew when one of its sources has changed. Changes for unknown appointments go to a table of their own."""
    tables, paths = [read_table(spark, tables_dir, name) for name in SOURCES], [table_path(tables_dir, name) for name in SOURCES]
    kept_folder(spark, ["curated", "unknown_appointments"], paths[:2], lambda: changes.orphan_changes(tables[1], tables[0]))
    rows = curated.curate(*tables)
    return spark.read.schema(rows.schema).parquet(kept_folder(spark, ["curated", "appointments"], paths, lambda: rows))


def appointment_status_history(spark, tables_dir):
    rows = history.status_history(*(read_table(spark, tables_dir, name) for name in SOURCES[:2]))
    return save_parquet(rows, result_path(spark, tables_dir, "status", "history"))


def center_scorecards(spark, tables_dir):
    """All headline numbers for the network (null) and every center."""
    complete = curated_appointments(spark, tables_dir).where("is_complete")
    cube = segment_cube(complete.withColumnsRenamed({"status": "outcome_status", "utilization_pct": "technician_utilization_pct"}))
    return reports.scorecards(cube).orderBy(F.asc_nulls_first("service_center"))


def mix_adjusted_center_rates(spark, tables_dir):
    return centers.mix_adjusted_rates(curated_appointments(spark, tables_dir))


def workload_cap_scenario(spark, tables_dir):
    return centers.workload_cap_scenario(curated_appointments(spark, tables_dir))


def lost_service_time(spark, tables_dir):
    return centers.lost_service_time(curated_appointments(spark, tables_dir), read_table(spark, tables_dir, "appointment_types"))


def return_after_cancellation(spark, tables_dir):
    return centers.return_after_cancellation(curated_appointments(spark, tables_dir))


def cancellation_drivers(spark, tables_dir):
    return drivers.cancellation_drivers(curated_appointments(spark, tables_dir))


def cancellation_reasons(spark, tables_dir):
    return drivers.cancellation_reasons(read_table(spark, tables_dir, "status_changes"), read_table(spark, tables_dir, "appointments"))


def risk_call_list(spark, tables_dir, as_of: dt.date = dt.date(2026, 5, 15)):
    return drivers.risk_call_list(curated_appointments(spark, tables_dir), appointment_status_history(spark, tables_dir),
                                  read_table(spark, tables_dir, "appointments"), as_of)


def level_center_weeks(spark, tables_dir):
    return planning.level_weeks(curated_appointments(spark, tables_dir), read_table(spark, tables_dir, "appointment_types"))
