"""Segment comparisons: regions, top cells per center, lift over the overall rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from ratelens.functions.sql_text import BUCKET, BUCKET_ORDER, CANCEL01, pct_even

from ratelens.functions.binning import bucket_order_right_closed, bucket_right_closed
from ratelens.functions.columns import is_cancelled, rate_pct, share
from ratelens.schema import MIN_CELL_N


# Reference SQL (DuckDB) for this module, over views named after the tables.

CENTER_REGION_SQL = f"""
SELECT s.region, s.country, COUNT(*) AS n, COUNT(DISTINCT a.center_id) AS centers,
       {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS cancellation_rate_pct
FROM appointments a JOIN service_centers s ON a.center_id = s.center_id GROUP BY 1, 2
"""

TOP_RISK_CELLS_SQL = f"""
WITH c AS (SELECT center_id, appointment_type, {BUCKET} AS utilization_bucket, {BUCKET_ORDER} AS o, COUNT(*) AS n,
                  {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS r
           FROM appointments WHERE center_id IS NOT NULL AND appointment_type IS NOT NULL AND {BUCKET} IS NOT NULL
           GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 30),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY center_id ORDER BY r DESC, appointment_type, o) AS INTEGER)
             AS rank FROM c)
SELECT center_id, rank, appointment_type, utilization_bucket, n, r AS cancellation_rate_pct FROM k WHERE rank <= 3
"""

SEGMENT_LIFT_SQL = f"""
WITH o AS (SELECT CAST(SUM({CANCEL01}) AS DOUBLE) / COUNT(*) AS overall FROM appointments),
g AS (SELECT service_center, appointment_type, COUNT(*) AS n, CAST(SUM({CANCEL01}) AS DOUBLE) / COUNT(*) AS rate
      FROM appointments WHERE service_center IS NOT NULL AND appointment_type IS NOT NULL GROUP BY 1, 2)
SELECT service_center, appointment_type, n, rate, CASE WHEN overall <> 0 THEN rate / overall END AS lift,
       n >= 30 AS reliable
FROM g, o
"""


def center_region_rates(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Rate per (region, country) of the catalogue; unknown or null center_id rows dropped.

    Fact rows are reduced to one row per center_id before the join, so the join
    sees a few hundred rows whatever the size of the fact table.
    """
    per_center = (df.where(F.col("center_id").isNotNull()).groupBy("center_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_cancelled()).alias("c")))
    j = per_center.join(centers.select("center_id", "region", "country"), on="center_id", how="inner")
    g = j.groupBy("region", "country").agg(F.sum("n").alias("n"), F.count_distinct("center_id").alias("centers"),
                                           F.sum("c").alias("c"))
    return g.select("region", "country", "n", "centers",
                    rate_pct("c", "n").alias("cancellation_rate_pct")).orderBy("region", "country")


def top_risk_cells_per_center(df: DataFrame, k: int = 3, min_n: int = MIN_CELL_N) -> DataFrame:
    """Each center's ``k`` riskiest reliable (type, bucket) cells.

    The ranking window is partitioned by center over cells, at most types x 4
    rows per center.
    """
    b = df.where(F.col("center_id").isNotNull() & F.col("appointment_type").isNotNull()).withColumns({
        "utilization_bucket": bucket_right_closed("technician_utilization_pct"),
        "__o": bucket_order_right_closed("technician_utilization_pct")}).where(F.col("__o").isNotNull())
    cells = (b.groupBy("center_id", "appointment_type", "utilization_bucket", "__o")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_cancelled()).alias("c"))
             .where(F.col("n") >= min_n)
             .withColumn("cancellation_rate_pct", rate_pct("c", "n")))
    w = Window.partitionBy("center_id").orderBy(F.desc("cancellation_rate_pct"), "appointment_type", "__o")
    return (cells.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("center_id", "rank", "appointment_type", "utilization_bucket", "n", "cancellation_rate_pct")
            .orderBy("center_id", "rank"))


def segment_lift(df: DataFrame, min_n: int = MIN_CELL_N) -> DataFrame:
    """Unrounded rate of each (center, type) segment over the overall rate.

    Rows are aggregated to segments with null keys kept, and the overall counts
    are a window sum over those aggregated rows; null-keyed segments are dropped
    afterwards, so they still count in the overall rate.
    """
    g = (df.groupBy("service_center", "appointment_type")
         .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_cancelled()).alias("c")))
    every = Window.partitionBy()
    overall = share(F.sum("c").over(every), F.sum("n").over(every))
    out = g.withColumn("__overall", overall).where(
        F.col("service_center").isNotNull() & F.col("appointment_type").isNotNull())
    rate = share("c", "n")
    return out.select("service_center", "appointment_type", "n", rate.alias("rate"),
                      F.when(F.col("__overall") != 0, rate / F.col("__overall")).alias("lift"),
                      (F.col("n") >= min_n).alias("reliable")).orderBy("service_center", "appointment_type")
