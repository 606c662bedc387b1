"""Sampled and sketch-based estimates: sampled rates, quantiles, distinct counts.

All three are mergeable aggregates (Bernoulli sampling per row, quantile
summaries, HyperLogLog++), so they partially aggregate per task and never gather
a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.columns import is_cancelled, nan_to_null, percent


def sampled_rate_by_center(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Unrounded rate per non-null center from a Bernoulli sample of rows."""
    s = df.where(F.col("service_center").isNotNull()).select("service_center", "outcome_status")
    s = s.sample(withReplacement=False, fraction=fraction, seed=seed)
    g = s.groupBy("service_center").agg(F.count(F.lit(1)).alias("sample_n"), F.count_if(is_cancelled()).alias("c"))
    return g.select("service_center", "sample_n", percent("c", "sample_n").alias("cancellation_rate_pct"))


def utilization_quantiles(df: DataFrame, quantiles=(0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate utilization quantiles per center (rank error about 1 / accuracy)."""
    u = nan_to_null("technician_utilization_pct")
    g = (df.where(F.col("center_id").isNotNull()).select("center_id", u.alias("u"))
         .groupBy("center_id")
         .agg(F.count("u").alias("measured"), F.percentile_approx("u", list(quantiles), accuracy).alias("q")))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return (g.where(F.col("measured") > 0)
            .select("center_id", "measured", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
            .orderBy("center_id"))


def distinct_vehicles_by_center(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per center, with the exact row count."""
    g = (df.where(F.col("center_id").isNotNull()).groupBy("center_id")
         .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("vehicle_id", rsd).alias("vehicles_approx")))
    return g.orderBy("center_id")
