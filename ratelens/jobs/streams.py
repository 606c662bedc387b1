"""Entry points for the streaming jobs over a folder of tables.

Each job's checkpoint and outputs live under the job root in a folder keyed by
the source path, so two sources never share progress.
"""

from __future__ import annotations

from ratelens.sources.store import job_path, source_key
from ratelens.sources.tables import read_table, table_path
from ratelens.streaming import board, jobs


def _dir(spark, name, *sources):
    return job_path(spark, "streams", name, source_key(*sources))


def stream_ingest_export_lines(spark, tables_dir):
    src = table_path(tables_dir, "export_lines")
    return jobs.ingest_export_lines(spark, src, _dir(spark, "ingest_export_lines", src))


def stream_status_upsert(spark, tables_dir):
    src = table_path(tables_dir, "status_changes")
    appts = read_table(spark, tables_dir, "appointments")
    return jobs.status_upsert(spark, appts, src, _dir(spark, "status_upsert", src, table_path(tables_dir, "appointments")))


def stream_rate_by_center(spark, tables_dir):
    src = table_path(tables_dir, "appointments")
    return jobs.running_rates(spark, src, _dir(spark, "rate_by_center", src))


def stream_daily_cancellations(spark, tables_dir):
    src = table_path(tables_dir, "status_changes")
    return jobs.daily_cancellations(spark, src, _dir(spark, "daily_cancellations", src))


def incremental_segment_refresh(spark, tables_dir):
    src = table_path(tables_dir, "appointments")
    return jobs.segment_refresh(spark, src, _dir(spark, "segment_refresh", src))


def live_center_board(spark, tables_dir):
    sources = [table_path(tables_dir, name) for name in ("appointments", "status_changes")]
    return board.center_board(spark, *sources, _dir(spark, "center_board", *sources))
