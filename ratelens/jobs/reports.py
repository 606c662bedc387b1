"""Entry points for the cancellation reports over the appointments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import filters, rates
from ratelens.plans import cube as cube_plan
from ratelens.plans import reports
from ratelens.sources.store import result_path, save_parquet, source_key
from ratelens.sources.tables import read_appointments, read_table


def _appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "appointments")


def _cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cube_plan.segment_cube(_appointments(spark, tables_dir))


def write_rate_by_center(spark: SparkSession, appointments_path: str, output_path: str) -> DataFrame:
    """Reads appointments (Parquet or CSV) from ``appointments_path``, writes the per-center report to ``output_path``."""
    out = save_parquet(rates.rate_by_center(read_appointments(spark, appointments_path)), output_path)
    return out.orderBy(F.desc("cancellation_rate_pct"), "service_center")


def rate_by_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_rate_by_center(spark, f"{tables_dir}/appointments.parquet",
                                result_path(spark, tables_dir, "reports", "rate_by_center"))


def rate_by_channel(spark, tables_dir):
    return rates.rate_by_channel(_appointments(spark, tables_dir))


def rate_by_type(spark, tables_dir):
    return rates.rate_by_type(_appointments(spark, tables_dir))


def rate_by_bucket(spark, tables_dir):
    return rates.rate_by_bucket(_appointments(spark, tables_dir))


def bucket_rate_check(spark, tables_dir):
    return rates.bucket_rate_check(_appointments(spark, tables_dir))


def rate_cells(spark, tables_dir):
    return rates.rate_cells(_appointments(spark, tables_dir))


def rate_pivot(spark, tables_dir):
    return rates.rate_pivot(rates.rate_cells(_appointments(spark, tables_dir)))


def reliable_rate_pivot(spark, tables_dir):
    """The type x bucket matrix of rates without those that fewer than 30 appointments stand behind."""
    cells = rates.rate_cells(_appointments(spark, tables_dir))
    return rates.rate_pivot(filters.mask_low_support(cells, "cancellation_rate_pct"))


def count_pivot(spark, tables_dir):
    return rates.count_pivot(rates.rate_cells(_appointments(spark, tables_dir)))


def channel_mix(spark, tables_dir):
    return rates.category_mix(_appointments(spark, tables_dir), "channel")


def channel_mix_by_center(spark, tables_dir):
    return rates.channel_mix_by_center(_appointments(spark, tables_dir))


def distinct_filter_values(spark, tables_dir):
    return rates.distinct_values(_appointments(spark, tables_dir))


def kpi_summary(spark, tables_dir):
    return rates.kpi_summary(_appointments(spark, tables_dir))


def rescheduled_rate_by_type(spark, tables_dir):
    return rates.rescheduled_rate_by_type(_appointments(spark, tables_dir))


def _selection(selection):
    """The chosen values of each segment column; every non-null value where none are given."""
    return dict.fromkeys(("service_center", "appointment_type", "channel")) | dict(selection or {})


def filter_segments(spark, tables_dir, selection=None):
    """Keeps appointments in the selection; by default every non-null value of each dimension."""
    return filters.filter_segments(_appointments(spark, tables_dir), _selection(selection))


def highest_risk_cell(spark, tables_dir):
    return reports.highest_risk_cell(_cube(spark, tables_dir))


def workload_effect(spark, tables_dir):
    return reports.workload_effect(_cube(spark, tables_dir))


def rate_trend(spark, tables_dir):
    return reports.rate_trend(_cube(spark, tables_dir))


def kpi_report(spark, tables_dir):
    return reports.kpi_report(_cube(spark, tables_dir))


def key_finding(spark, tables_dir):
    return reports.key_finding(_cube(spark, tables_dir))


def annotated_cells(spark, tables_dir):
    return reports.annotated_cells(_cube(spark, tables_dir))


def key_insights(spark, tables_dir):
    return reports.key_insights(_cube(spark, tables_dir))


def best_and_worst_channel(spark, tables_dir):
    return reports.best_and_worst_channel(_cube(spark, tables_dir))


def severity_by_center(spark, tables_dir):
    return reports.severity_by_center(_appointments(spark, tables_dir))


def dashboard_report(spark, tables_dir, selection=None):
    """Writes the selection's segment cube once, then builds every dashboard section from it. An empty selection is no report."""
    chosen = _selection(selection)
    sel = filters.filter_segments(_appointments(spark, tables_dir), chosen)
    if not filters.has_rows(sel):
        return spark.createDataFrame([], reports.DASHBOARD_SCHEMA)
    path = result_path(spark, tables_dir, "dashboard", "cube", source_key(repr(sorted(chosen.items()))))
    cube = save_parquet(cube_plan.segment_cube(sel), path)
    return reports.dashboard_report(sel, cube=cube)


def segment_cube(spark, tables_dir):
    """Builds the segment cube and persists it as a table for the report sections."""
    out = save_parquet(_cube(spark, tables_dir), result_path(spark, tables_dir, "cube", "segment_cube"))
    return out


def segment_rollup(spark, tables_dir):
    return cube_plan.segment_rollup(_cube(spark, tables_dir))
