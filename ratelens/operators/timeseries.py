"""Daily and trailing-window rates per center, and utilization per center and day.

Windows never run over fact rows: rows are first aggregated per (center, day),
and a trailing window is an aggregate too: each day's counts are credited to
the seven days whose window contains it, then summed per (center, day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ratelens.functions.sql_text import CANCEL01, U, pct, pct_even

from ratelens.functions.columns import is_cancelled, nan_to_null, percent, rate_pct


# Reference SQL (DuckDB) for this module, over a view named appointments.

DAILY_RATE_SQL = f"""
SELECT center_id, scheduled_date, COUNT(*) AS n, CAST(SUM({CANCEL01}) AS BIGINT) AS n_cancelled,
       {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS cancellation_rate_pct
FROM appointments GROUP BY 1, 2
"""

ROLLING_7DAY_SQL = f"""
WITH d AS (SELECT center_id, scheduled_date, COUNT(*) AS n, SUM({CANCEL01}) AS c FROM appointments
           WHERE center_id IS NOT NULL GROUP BY 1, 2)
SELECT a.center_id, a.scheduled_date, CAST(SUM(b.n) AS BIGINT) AS n_7d, CAST(SUM(b.c) AS BIGINT) AS cancelled_7d,
       {pct('SUM(b.c)', 'SUM(b.n)')} AS rate_7d_pct
FROM d a JOIN d b ON a.center_id = b.center_id AND b.scheduled_date BETWEEN a.scheduled_date - 6 AND a.scheduled_date
GROUP BY 1, 2
"""

TRAILING_WINDOW_SQL = f"""
SELECT service_center, COUNT(*) AS n, {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS cancellation_rate_pct,
       DATE '2026-03-02' AS window_start, DATE '2026-05-30' AS window_end
FROM appointments
WHERE scheduled_date BETWEEN DATE '2026-03-02' AND DATE '2026-05-30' AND service_center IS NOT NULL
GROUP BY 1
"""

CENTER_DAY_UTILIZATION_SQL = f"""
SELECT center_id, scheduled_date, COUNT(*) AS n, COUNT({U}) AS measured, AVG({U}) AS avg_utilization_pct,
       MIN({U}) AS min_utilization_pct, MAX({U}) AS max_utilization_pct,
       COUNT(*) FILTER (WHERE {U} > 80) AS n_above_80
FROM appointments WHERE center_id IS NOT NULL GROUP BY 1, 2
"""

HIGH_WORKLOAD_SQL = f"""
SELECT center_id, COUNT(*) AS n, CAST(count_if({U} > 80) AS BIGINT) AS n_high,
       CAST(count_if({U} <= 80) AS BIGINT) AS n_rest, count_if({U} > 80) / COUNT(*) AS high_share,
       {pct(f"count_if({U} > 80 AND outcome_status = 'Cancelled')", f'nullif(count_if({U} > 80), 0)')} AS rate_high_pct,
       {pct(f"count_if({U} <= 80 AND outcome_status = 'Cancelled')", f'nullif(count_if({U} <= 80), 0)')}
         AS rate_rest_pct
FROM appointments WHERE center_id IS NOT NULL GROUP BY 1
"""


def daily_rate(df: DataFrame, key: str = "center_id", day: str = "scheduled_date") -> DataFrame:
    """Rows, cancelled rows and rounded rate per (key, day); a null key is its own group."""
    g = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_cancelled()).alias("n_cancelled"))
    return g.withColumn("cancellation_rate_pct", rate_pct("n_cancelled", "n")).orderBy(key, day)


def trailing_rate(df: DataFrame, days: int = 7, key: str = "center_id", day: str = "scheduled_date") -> DataFrame:
    """Trailing ``days``-day counts and unrounded rate per key on each day the key has rows.

    Per (key, day) counts are exploded to the ``days`` window ends that include
    the day and summed per (key, window end); a window end is kept when its own
    day has rows. All steps are aggregates, so a hot key is combined map-side.
    """
    per_day = (df.where(F.col(key).isNotNull()).groupBy(key, day)
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_cancelled()).alias("c")))
    credited = per_day.select(
        key, F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("__off"), "n", "c", F.col(day).alias("__d"))
    credited = credited.withColumn(day, F.date_add("__d", F.col("__off")))
    g = credited.groupBy(key, day).agg(
        F.sum("n").alias(f"n_{days}d"), F.sum("c").alias(f"cancelled_{days}d"),
        F.bool_or(F.col("__off") == 0).alias("__has_rows"))
    return (g.where("__has_rows")
            .select(key, day, f"n_{days}d", f"cancelled_{days}d",
                    percent(f"cancelled_{days}d", f"n_{days}d").alias(f"rate_{days}d_pct"))
            .orderBy(key, day))


def window_rates(df: DataFrame, as_of: dt.date | str = "2026-05-30", days: int = 90,
                 key: str = "service_center") -> DataFrame:
    """Rounded rate per non-null key within the ``days`` days ending on ``as_of``, inclusive.

    The date bounds are literals, so the scan receives them as pushed filters.
    """
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=days - 1)
    kept = df.where(F.col("scheduled_date").between(F.lit(start), F.lit(end)) & F.col(key).isNotNull())
    g = kept.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_cancelled()).alias("c"))
    return g.select(key, "n", rate_pct("c", "n").alias("cancellation_rate_pct"),
                    F.lit(start).alias("window_start"), F.lit(end).alias("window_end")).orderBy(key)


def center_day_utilization(df: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Utilization mean, extremes and count above ``threshold`` per (center, day); NaN ignored.

    With no measured value on a day, the count above the threshold is 0 and the
    mean and extremes are null.
    """
    u = nan_to_null("technician_utilization_pct")
    g = (df.where(F.col("center_id").isNotNull()).select("center_id", "scheduled_date", u.alias("u"))
         .groupBy("center_id", "scheduled_date")
         .agg(F.count(F.lit(1)).alias("n"), F.count("u").alias("measured"),
              F.avg("u").alias("avg_utilization_pct"), F.min("u").alias("min_utilization_pct"),
              F.max("u").alias("max_utilization_pct"), F.count_if(F.col("u") > threshold).alias("n_above_80")))
    return g.orderBy("center_id", "scheduled_date")


def high_workload_exposure(df: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Per center: rows above ``threshold`` utilization and their rate against the rest."""
    u = nan_to_null("technician_utilization_pct")
    c = is_cancelled()
    g = (df.where(F.col("center_id").isNotNull()).groupBy("center_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(u > threshold).alias("n_high"), F.count_if(u <= threshold).alias("n_rest"),
        F.count_if((u > threshold) & c).alias("__ch"), F.count_if((u <= threshold) & c).alias("__cr")))
    return g.select("center_id", "n", "n_high", "n_rest", (F.col("n_high") / F.col("n")).alias("high_share"),
                    percent("__ch", "n_high").alias("rate_high_pct"),
                    percent("__cr", "n_rest").alias("rate_rest_pct")).orderBy("center_id")
