"""Entry points for daily, trailing, regional and segment comparisons."""

from __future__ import annotations

from ratelens.operators import approx, scoring, segments, timeseries
from ratelens.sources.tables import read_table


def _a(spark, tables_dir):
    return read_table(spark, tables_dir, "appointments")


def daily_rate_by_center(spark, tables_dir):
    return timeseries.daily_rate(_a(spark, tables_dir))


def rolling_7day_rate(spark, tables_dir):
    return timeseries.trailing_rate(_a(spark, tables_dir), 7)


def trailing_window_rates(spark, tables_dir, as_of="2026-05-30", days=90):
    return timeseries.window_rates(_a(spark, tables_dir), as_of, days)


def center_day_utilization(spark, tables_dir):
    return timeseries.center_day_utilization(_a(spark, tables_dir))


def high_workload_exposure(spark, tables_dir):
    return timeseries.high_workload_exposure(_a(spark, tables_dir))


def center_region_rates(spark, tables_dir):
    return segments.center_region_rates(_a(spark, tables_dir), read_table(spark, tables_dir, "service_centers"))


def top_risk_cells_per_center(spark, tables_dir):
    return segments.top_risk_cells_per_center(_a(spark, tables_dir))


def segment_lift(spark, tables_dir):
    return segments.segment_lift(_a(spark, tables_dir))


def score_outcome_risk(spark, tables_dir):
    return scoring.score_outcome_risk(_a(spark, tables_dir))


def outcome_risk_calibration(spark, tables_dir):
    return scoring.outcome_risk_calibration(_a(spark, tables_dir))


def weighted_split(spark, tables_dir):
    return scoring.weighted_split(_a(spark, tables_dir))


def label_by_draw(spark, tables_dir):
    return scoring.label_by_draw(_a(spark, tables_dir))


def sampled_rate_by_center(spark, tables_dir, fraction=0.1):
    return approx.sampled_rate_by_center(_a(spark, tables_dir), fraction)


def approx_utilization_quantiles(spark, tables_dir):
    return approx.utilization_quantiles(_a(spark, tables_dir))


def approx_distinct_vehicles_by_center(spark, tables_dir):
    return approx.distinct_vehicles_by_center(_a(spark, tables_dir))
