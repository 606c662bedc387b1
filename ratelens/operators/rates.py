"""Grouped outcome rates, shares and rate matrices.

All rates are ``count_if(flag) / count(*)`` computed in one hash aggregate, so
Spark runs a partial aggregate before the shuffle and only one row per group and
task crosses the network. That also makes a hot key (one center holding a large
share of rows) cheap: it is combined map-side, never gathered into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.binning import bucket_order_right_closed, bucket_right_closed
from ratelens.functions.columns import (col_of, is_cancelled, nan_to_null, outcome_flag,
                                        percent, rate_pct, round_half_even, share)
from ratelens.functions.sql_text import BUCKET, BUCKET_ORDER, CANCEL01, U, pct, pct_even
from ratelens.schema import BUCKET_LABELS

RATE = "cancellation_rate_pct"

# Reference SQL (DuckDB) for the reports of this module, over a view named appointments.

RATE_BY_CENTER_SQL = f"""
WITH g AS (SELECT service_center, COUNT(*) AS n, SUM({CANCEL01}) AS c FROM appointments
           WHERE service_center IS NOT NULL GROUP BY service_center),
r AS (SELECT service_center, n, {pct_even('c', 'n')} AS cancellation_rate_pct FROM g)
SELECT service_center, n, cancellation_rate_pct,
       row_number() OVER (ORDER BY cancellation_rate_pct DESC, service_center) = 1 AS is_worst
FROM r ORDER BY cancellation_rate_pct DESC, service_center
"""

RATE_BY_CHANNEL_SQL = f"""
WITH g AS (SELECT channel, COUNT(*) AS n, SUM({CANCEL01}) AS c FROM appointments
           WHERE channel IS NOT NULL GROUP BY channel),
r AS (SELECT channel, n, {pct_even('c', 'n')} AS cancellation_rate_pct FROM g)
SELECT channel, n, cancellation_rate_pct,
       row_number() OVER (ORDER BY cancellation_rate_pct DESC, channel) = 1 AS is_worst
FROM r ORDER BY cancellation_rate_pct DESC, channel
"""

RATE_BY_TYPE_SQL = f"""
SELECT appointment_type, COUNT(*) AS n, {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS cancellation_rate_pct
FROM appointments WHERE appointment_type IS NOT NULL GROUP BY appointment_type
ORDER BY cancellation_rate_pct DESC, appointment_type
"""

RATE_BY_BUCKET_SQL = f"""
WITH g AS (SELECT {BUCKET} AS utilization_bucket, {BUCKET_ORDER} AS bucket_order, COUNT(*) AS n,
                  SUM({CANCEL01}) AS c
           FROM appointments WHERE {BUCKET} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT utilization_bucket, bucket_order, n, {pct_even('c', 'n')} AS cancellation_rate_pct FROM g)
SELECT utilization_bucket, bucket_order, n, cancellation_rate_pct,
       row_number() OVER (ORDER BY cancellation_rate_pct DESC, bucket_order) = 1 AS is_worst
FROM r ORDER BY bucket_order
"""

BUCKET_RATE_CHECK_SQL = f"""
SELECT {BUCKET} || '%' AS utilization_bucket, {BUCKET_ORDER} AS bucket_order,
       round_even(CAST(SUM({CANCEL01}) AS DOUBLE) / COUNT(*) * 1000, 0) / 1000 AS cancelled_fraction
FROM appointments WHERE {BUCKET} IS NOT NULL GROUP BY 1, 2 ORDER BY 2
"""

KPI_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total_appointments, {pct(f'SUM({CANCEL01})', 'COUNT(*)')} AS cancellation_rate_pct,
       AVG({U}) AS avg_utilization_pct
FROM appointments HAVING COUNT(*) > 0
"""

CHANNEL_MIX_SQL = f"""
WITH g AS (SELECT channel, COUNT(*) AS count FROM appointments WHERE channel IS NOT NULL GROUP BY channel),
s AS (SELECT channel, count, {pct_even('count', 'SUM(count) OVER ()')} AS pct FROM g)
SELECT channel, count, pct, format('{{:,}} ({{:.1f}}%)', count, pct) AS label
FROM s ORDER BY count DESC, channel
"""

CHANNEL_MIX_BY_CENTER_SQL = f"""
WITH g AS (SELECT center_id, channel, COUNT(*) AS n FROM appointments
           WHERE center_id IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2)
SELECT center_id, channel, n, {pct_even('n', 'SUM(n) OVER (PARTITION BY center_id)')} AS share_pct FROM g
"""

RATE_CELLS_SQL = f"""
SELECT appointment_type, {BUCKET} AS utilization_bucket, {BUCKET_ORDER} AS bucket_order, COUNT(*) AS n,
       {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS cancellation_rate_pct
FROM appointments WHERE appointment_type IS NOT NULL AND {BUCKET} IS NOT NULL GROUP BY 1, 2, 3
"""

DISTINCT_FILTER_VALUES_SQL = """
SELECT DISTINCT 'service_center' AS dimension, service_center AS value FROM appointments WHERE service_center IS NOT NULL
UNION SELECT DISTINCT 'appointment_type', appointment_type FROM appointments WHERE appointment_type IS NOT NULL
UNION SELECT DISTINCT 'channel', channel FROM appointments WHERE channel IS NOT NULL
ORDER BY dimension, value
"""

RESCHEDULED_RATE_BY_TYPE_SQL = f"""
SELECT appointment_type, COUNT(*) AS n,
       CAST(SUM(CASE WHEN outcome_status = 'Rescheduled' THEN 1 ELSE 0 END) AS BIGINT) AS n_match,
       {pct_even("SUM(CASE WHEN outcome_status = 'Rescheduled' THEN 1 ELSE 0 END)", 'COUNT(*)')} AS match_rate_pct
FROM appointments WHERE appointment_type IS NOT NULL GROUP BY appointment_type
"""

FILTER_SEGMENTS_SQL = """
SELECT * FROM appointments
WHERE service_center IS NOT NULL AND appointment_type IS NOT NULL AND channel IS NOT NULL
"""


def rate_by(df: DataFrame, keys: Sequence[str], flag: Column | None = None, *,
            drop_null_keys: bool = True, scale: int | None = 1, half_even: bool = True,
            n_col: str = "n", flagged_col: str | None = None, rate_col: str = RATE) -> DataFrame:
    """Rows, flagged rows and percent rate per group of ``keys``.

    ``flag`` defaults to the exact-'Cancelled' test; null statuses count in the
    denominator only. ``drop_null_keys`` drops rows with any null key first, the
    way a report does; SQL-style grouping keeps a null group instead.
    """
    flag = is_cancelled() if flag is None else flag
    src = df
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        if cond is not None:
            src = src.where(cond)
    hits = "__hits" if flagged_col is None else flagged_col
    agg = src.groupBy(*keys).agg(F.count(F.lit(1)).alias(n_col), F.count_if(flag).alias(hits))
    out = agg.withColumn(rate_col, rate_pct(hits, n_col, scale, half_even))
    cols = list(keys) + [n_col] + ([flagged_col] if flagged_col else []) + [rate_col]
    return out.select(*cols)


def predicate_rate(df: DataFrame, keys: Sequence[str], predicate: Column, *, n_col: str = "n",
                   match_col: str = "n_match", rate_col: str = "match_rate_pct",
                   scale: int | None = 1) -> DataFrame:
    """Share of rows matching an arbitrary Column predicate per group (null never matches)."""
    flag = F.coalesce(predicate, F.lit(False))
    return rate_by(df, keys, flag, n_col=n_col, flagged_col=match_col, rate_col=rate_col,
                   scale=scale)


def rescheduled_rate_by_type(df: DataFrame, status: str = "Rescheduled") -> DataFrame:
    """Share of rows whose status equals ``status`` exactly, per appointment type."""
    return (predicate_rate(df, ["appointment_type"], outcome_flag("outcome_status", status))
            .orderBy(F.desc("match_rate_pct"), "appointment_type"))


def mark_first(agg: DataFrame, order: Sequence[Column], flag_col: str = "is_worst") -> DataFrame:
    """Flags exactly one row, the first in ``order``.

    The window has no partition key, so use it only on aggregated rows, whose
    count is bounded by the number of groups rather than by the data.
    """
    w = Window.orderBy(*order)
    return agg.withColumn(flag_col, F.row_number().over(w) == 1)


def ranked_rate(df: DataFrame, key: str) -> DataFrame:
    """Rate and n per non-null ``key``, highest rounded rate first, ties by key, worst flagged."""
    agg = rate_by(df, [key])
    order = [F.desc(RATE), F.asc(key)]
    return mark_first(agg, order).orderBy(*order)


def rate_by_center(df: DataFrame) -> DataFrame:
    """Cancellation rate and row count per service center as stored, worst flagged."""
    return ranked_rate(df, "service_center")


def rate_by_channel(df: DataFrame) -> DataFrame:
    """Cancellation rate and row count per booking channel as stored, worst flagged."""
    return ranked_rate(df, "channel")


def rate_by_type(df: DataFrame) -> DataFrame:
    """Cancellation rate and row count per appointment type, riskiest first."""
    return rate_by(df, ["appointment_type"]).orderBy(F.desc(RATE), "appointment_type")


def with_right_bucket(df: DataFrame, col: str = "technician_utilization_pct",
                      label_col: str = "utilization_bucket",
                      order_col: str = "bucket_order") -> DataFrame:
    return df.withColumns({label_col: bucket_right_closed(col),
                           order_col: bucket_order_right_closed(col)})


def rate_by_bucket(df: DataFrame) -> DataFrame:
    """Rate and n per observed right-closed utilization bucket, worst bucket flagged."""
    agg = rate_by(with_right_bucket(df), ["utilization_bucket", "bucket_order"])
    out = mark_first(agg, [F.desc(RATE), F.asc("bucket_order")])
    return out.select("utilization_bucket", "bucket_order", "n", RATE, "is_worst").orderBy("bucket_order")


def bucket_rate_check(df: DataFrame) -> DataFrame:
    """Cancelled fraction per right-closed '%'-labelled bucket at three decimals."""
    labels = [f"{lab}%" for lab in BUCKET_LABELS]
    b = df.withColumns({"utilization_bucket": bucket_right_closed("technician_utilization_pct", labels=labels),
                        "bucket_order": bucket_order_right_closed("technician_utilization_pct")})
    agg = rate_by(b, ["utilization_bucket", "bucket_order"], flagged_col="__hits")
    return (agg.select("utilization_bucket", "bucket_order",
                       round_half_even(share("__hits", "n"), 3).alias("cancelled_fraction"))
            .orderBy("bucket_order"))


def kpi_summary(df: DataFrame) -> DataFrame:
    """Row count, unrounded cancellation rate and mean utilization; no row on empty input."""
    u = nan_to_null("technician_utilization_pct")
    agg = df.agg(F.count(F.lit(1)).alias("total_appointments"),
                 F.count_if(is_cancelled()).alias("__c"),
                 F.avg(u).alias("avg_utilization_pct"))
    return (agg.where(F.col("total_appointments") > 0)
            .select("total_appointments",
                    percent("__c", "total_appointments").alias(RATE),
                    "avg_utilization_pct"))


def share_of_total(agg: DataFrame, count_col: str = "count", out_col: str = "pct",
                   scale: int = 1) -> DataFrame:
    """Each count as a percent of the sum of counts, rounded half to even.

    The total is an unpartitioned window sum: valid on aggregated rows only.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return agg.withColumn(out_col, round_half_even(percent(F.col(count_col), total), scale))


def count_label(count: str | Column, pct: str | Column) -> Column:
    """'2,988 (59.8%)': thousands separators, one-decimal percent."""
    return F.format_string("%s (%s%%)", F.format_number(col_of(count), 0),
                           F.format_number(col_of(pct), 1))


def category_mix(df: DataFrame, key: str = "channel") -> DataFrame:
    """Count, percent share and display label per non-null category, largest first."""
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    out = share_of_total(agg).withColumn("label", count_label("count", "pct"))
    return out.orderBy(F.desc("count"), F.asc(key))


def share_within(df: DataFrame, group: Sequence[str], key: str, n_col: str = "n",
                 out_col: str = "share_pct") -> DataFrame:
    """Share of rows per ``key`` within each ``group``, rounded half to even.

    Counts are aggregated first, then the group totals come from a window over
    those counts partitioned by the group, never from fact rows.
    """
    agg = df.groupBy(*group, key).agg(F.count(F.lit(1)).alias(n_col))
    total = F.sum(n_col).over(Window.partitionBy(*group))
    return agg.withColumn(out_col, round_half_even(percent(F.col(n_col), total), 1))


def channel_mix_by_center(df: DataFrame) -> DataFrame:
    """Share of appointments per channel within each center (non-null center and channel)."""
    src = df.where(F.col("center_id").isNotNull() & F.col("channel").isNotNull())
    return share_within(src, ["center_id"], "channel").orderBy("center_id", F.desc("n"), "channel")


def rate_cells(df: DataFrame, row: str = "appointment_type") -> DataFrame:
    """Rate and count for each observed (row value, right-closed bucket) pair in long form."""
    b = with_right_bucket(df)
    agg = rate_by(b, [row, "utilization_bucket", "bucket_order"])
    return agg.select(row, "utilization_bucket", "bucket_order", "n", RATE).orderBy(row, "bucket_order")


def rate_pivot(cells: DataFrame, row: str = "appointment_type", value: str = RATE,
               labels: Sequence[str] = BUCKET_LABELS) -> DataFrame:
    """Wide matrix of a cell value, one column per bucket label; absent pairs are null.

    The labels are passed explicitly so Spark needs no extra job to find them.
    """
    return cells.groupBy(row).pivot("utilization_bucket", list(labels)).agg(F.first(value)).orderBy(row)


def count_pivot(cells: DataFrame, row: str = "appointment_type",
                labels: Sequence[str] = BUCKET_LABELS) -> DataFrame:
    return rate_pivot(cells, row, "n", labels)


def distinct_values(df: DataFrame, cols: Sequence[str] = ("service_center", "appointment_type", "channel")) -> DataFrame:
    """Sorted distinct non-null values of each filter dimension, in long form."""
    long = df.select(*cols).unpivot([], list(cols), "dimension", "value")
    return (long.where(F.col("value").isNotNull()).distinct()
            .orderBy("dimension", "value"))
