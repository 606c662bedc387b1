"""Entry points for the status change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import changes, feed_reports
from ratelens.sources.store import result_path, save_parquet
from ratelens.sources.tables import read_table


def dedupe_status_changes(spark, tables_dir):
    return changes.dedupe_changes(read_table(spark, tables_dir, "status_changes"))


def orphan_status_changes(spark, tables_dir):
    return changes.orphan_changes(read_table(spark, tables_dir, "status_changes"),
                                  read_table(spark, tables_dir, "appointments"))


def status_transition_counts(spark, tables_dir):
    return changes.transition_counts(read_table(spark, tables_dir, "status_changes"))


def write_current_status(spark: SparkSession, appointments: DataFrame, status_changes: DataFrame,
                         table_dir: str, orphan_dir: str) -> DataFrame:
    """Rebuilds the current-status table from exports and changes, and sets orphans aside.

    The result depends only on the inputs, so replays and re-runs rewrite the
    same table; an older change can never win over a newer one.
    """
    save_parquet(changes.orphan_changes(status_changes, appointments), orphan_dir)
    return save_parquet(changes.upsert_status(appointments, status_changes), table_dir)


def upsert_status_changes(spark, tables_dir):
    return write_current_status(spark, read_table(spark, tables_dir, "appointments"),
                                read_table(spark, tables_dir, "status_changes"),
                                result_path(spark, tables_dir, "status", "current_status"),
                                result_path(spark, tables_dir, "status", "orphan_changes"))


def status_changes_by_source(spark, tables_dir):
    return feed_reports.changes_by_source(read_table(spark, tables_dir, "status_changes"))


def cancellation_lead_time(spark, tables_dir):
    return feed_reports.cancellation_lead_time(*(read_table(spark, tables_dir, name) for name in
                                                 ("status_changes", "appointments", "appointment_types")))
