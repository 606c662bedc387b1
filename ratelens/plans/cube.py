"""The additive segment cube and the roll-ups built from it.

One scan of the fact table aggregates rows to (center, type, channel, bucket,
band) with counts and sums. Every report section adds those counts up again;
rates are never averaged. The cube is small (bounded by the product of the
dimension sizes, not by rows), so the report sections run on it cheaply and
the fact rows are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.binning import band_equal_width, bucket_right_closed, label_order
from ratelens.functions.columns import is_cancelled, nan_to_null, rate_pct
from ratelens.functions.sql_text import BAND, BUCKET, CANCEL01, U, pct_even

# Reference SQL (DuckDB) for the cube and the multi-level roll-up, over a view named appointments.
SEGMENT_CUBE_SQL = f"""
SELECT service_center, appointment_type, channel, {BUCKET} AS utilization_bucket, {BAND} AS band,
       COUNT(*) AS n, CAST(SUM({CANCEL01}) AS BIGINT) AS n_cancelled, SUM({U}) AS util_sum, COUNT({U}) AS util_count
FROM appointments GROUP BY 1, 2, 3, 4, 5
"""

SEGMENT_ROLLUP_SQL = f"""
SELECT CASE GROUPING(service_center, appointment_type, channel)
            WHEN 7 THEN 'all' WHEN 3 THEN 'center' WHEN 5 THEN 'type' WHEN 6 THEN 'channel'
            WHEN 1 THEN 'center_type' END AS level,
       service_center, appointment_type, channel, COUNT(*) AS n,
       {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS cancellation_rate_pct
FROM appointments
GROUP BY GROUPING SETS ((), (service_center), (appointment_type), (channel), (service_center, appointment_type))
"""

CUBE_KEYS = ["service_center", "appointment_type", "channel", "utilization_bucket", "band"]
CUBE_COLUMNS = CUBE_KEYS + ["n", "n_cancelled", "util_sum", "util_count"]


def segment_cube(df: DataFrame) -> DataFrame:
    """Counts and utilization sums per (center, type, channel, bucket, band); nulls are groups."""
    u = nan_to_null("technician_utilization_pct")
    keyed = df.select(
        "service_center", "appointment_type", "channel",
        bucket_right_closed("technician_utilization_pct").alias("utilization_bucket"),
        band_equal_width("technician_utilization_pct").alias("band"),
        is_cancelled().alias("__c"),
        u.alias("__u"),
    )
    return keyed.groupBy(*CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("__c").alias("n_cancelled"),
        F.sum("__u").alias("util_sum"),
        F.count("__u").alias("util_count"),
    )


def add_cubes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Adds two cubes group by group; a group missing on one side counts as zero.

    Null keys are groups, so rows are re-aggregated rather than joined: grouping
    treats null keys as equal where an equi-join would not.
    """
    both = a.select(*CUBE_COLUMNS).unionByName(b.select(*CUBE_COLUMNS))
    return both.groupBy(*CUBE_KEYS).agg(
        F.sum("n").alias("n"),
        F.sum("n_cancelled").alias("n_cancelled"),
        F.sum("util_sum").alias("util_sum"),
        F.sum("util_count").cast("long").alias("util_count"),
    )


ROLLUP_LEVELS = {
    "all": [],
    "center": ["service_center"],
    "type": ["appointment_type"],
    "channel": ["channel"],
    "center_type": ["service_center", "appointment_type"],
}


def segment_rollup(cube: DataFrame) -> DataFrame:
    """Rates at the overall, center, type, channel and center-and-type levels at once.

    A single GROUPING SETS aggregate over the cube; the grouping id names the
    level, which tells a rolled-up column from a null group.
    """
    dims = ["service_center", "appointment_type", "channel"]
    sets = [[F.col(c) for c in cols] for cols in ROLLUP_LEVELS.values()]
    g = cube.groupingSets(sets, *dims).agg(
        F.sum("n").alias("n"), F.sum("n_cancelled").alias("__c"),
        F.grouping_id(*dims).alias("__gid"))
    level = None
    for name, cols in ROLLUP_LEVELS.items():
        gid = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in cols)
        cond = F.col("__gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return g.select(level.alias("level"), *dims, "n",
                    rate_pct("__c", "n").alias("cancellation_rate_pct"))


def cells_from_cube(cube: DataFrame) -> DataFrame:
    """(type, bucket) cells with n and rounded rate; rows without a type or bucket are left out."""
    c = (cube.where(F.col("appointment_type").isNotNull() & F.col("utilization_bucket").isNotNull())
         .groupBy("appointment_type", "utilization_bucket")
         .agg(F.sum("n").alias("n"), F.sum("n_cancelled").alias("n_cancelled")))
    return c.withColumns({"bucket_order": label_order("utilization_bucket"),
                          "cancellation_rate_pct": rate_pct("n_cancelled", "n")})
