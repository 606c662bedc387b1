"""Status change feed: replays, orphans, transitions and the current-status merge.

The merge is an associative reduction: every export row and every change is an
*offer* (status, time, priority, change_id) for its appointment, and the
current status is the greatest offer by (time, priority, change_id). Because
the reduction is a ``max_by`` aggregate, it partially aggregates before the
shuffle, a replayed change or a re-run cannot change the result, and arrival
order never matters. The same reduction merges a stored current-status table
with a new batch of changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import normalized_text

# Reference SQL (DuckDB) for the feed operators, over views named after the tables.

ORPHAN_CHANGES_SQL = """
SELECT * FROM status_changes c
WHERE NOT EXISTS (SELECT 1 FROM appointments a WHERE a.appointment_id = c.appointment_id)
"""

DEDUPE_CHANGES_SQL = """
SELECT *, COUNT(*) AS deliveries FROM status_changes GROUP BY ALL
"""

UPSERT_STATUS_SQL = """
WITH base AS (
  SELECT appointment_id, outcome_status AS status, exported_at AS t, 0 AS pri, CAST(NULL AS BIGINT) AS change_id,
         'export' AS source
  FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY exported_at DESC) AS rn FROM appointments)
  WHERE rn = 1),
ch AS (SELECT DISTINCT appointment_id, status, changed_at AS t, 1 AS pri, change_id, source FROM status_changes
       WHERE appointment_id IN (SELECT appointment_id FROM base)),
o AS (SELECT * FROM base UNION ALL SELECT * FROM ch),
r AS (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY t DESC, pri DESC, change_id DESC NULLS LAST)
             AS rn FROM o)
SELECT appointment_id, status AS current_status, t AS status_time, source AS status_source, change_id FROM r
WHERE rn = 1
"""

TRANSITION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT change_id, appointment_id, changed_at,
                  CASE WHEN s IS NULL THEN 'unknown' WHEN s = 'canceled' THEN 'cancelled' ELSE s END AS st
           FROM (SELECT *, lower(trim(status)) AS s FROM status_changes)),
p AS (SELECT appointment_id, st AS from_status,
             lead(st) OVER (PARTITION BY appointment_id ORDER BY changed_at, change_id) AS to_status,
             lead(change_id) OVER (PARTITION BY appointment_id ORDER BY changed_at, change_id) AS nxt
      FROM d)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT appointment_id) AS appointments
FROM p WHERE nxt IS NOT NULL GROUP BY 1, 2
"""

EXPORT_SOURCE = "export"
CURRENT_STATUS_COLUMNS = ["appointment_id", "current_status", "status_time", "status_source", "change_id"]
_LONG_MIN = -(2 ** 63)


def dedupe_changes(changes: DataFrame, count_col: str | None = "deliveries") -> DataFrame:
    """One row per change_id (replays are identical copies) with its delivery count."""
    cols = [c for c in changes.columns if c != "change_id"]
    aggs = [F.any_value(F.struct(*cols)).alias("__row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    g = changes.groupBy("change_id").agg(*aggs)
    return g.select("change_id", *[F.col(f"__row.{c}").alias(c) for c in cols],
                    *([count_col] if count_col else []))


def orphan_changes(changes: DataFrame, appointments: DataFrame) -> DataFrame:
    """Changes whose appointment_id appears in no appointment row, replays kept.

    The appointment ids are reduced to distinct values first, so the anti join's
    build side is one row per id however skewed the exports are.
    """
    ids = appointments.select("appointment_id").distinct()
    return changes.join(ids, on="appointment_id", how="left_anti").select(*changes.columns)


def _offer(status: Column, time: Column, priority: int, change_id: Column, source: Column) -> Column:
    return F.struct(time.alias("time"), F.lit(priority).alias("priority"),
                    F.coalesce(change_id, F.lit(_LONG_MIN)).alias("rank_id"),
                    status.alias("status"), source.alias("source"), change_id.alias("change_id"))


def export_offers(appointments: DataFrame, *columns: Column) -> DataFrame:
    """Each export row offers its status at exported_at with the lowest priority. Further ``columns`` are kept beside it."""
    return appointments.select(
        "appointment_id", *columns,
        _offer(F.col("outcome_status"), F.col("exported_at"), 0, F.lit(None).cast("long"),
               F.lit(EXPORT_SOURCE)).alias("offer"),
        F.lit(True).alias("known"))


def change_offers(changes: DataFrame) -> DataFrame:
    """Each change offers its status at changed_at; it beats an export at the same time."""
    return changes.select(
        "appointment_id",
        _offer(F.col("status"), F.col("changed_at"), 1, F.col("change_id"), F.col("source")).alias("offer"),
        F.lit(False).alias("known"))


def current_offers(current: DataFrame) -> DataFrame:
    """Rows of a stored current-status table as offers, so it can be merged again."""
    is_export = F.col("change_id").isNull()
    return current.select(
        "appointment_id",
        F.struct(F.col("status_time").alias("time"), F.when(is_export, 0).otherwise(1).alias("priority"),
                 F.coalesce("change_id", F.lit(_LONG_MIN)).alias("rank_id"),
                 F.col("current_status").alias("status"), F.col("status_source").alias("source"),
                 F.col("change_id").alias("change_id")).alias("offer"),
        F.lit(True).alias("known"))


def resolve_offers(offers: DataFrame) -> DataFrame:
    """Greatest offer per appointment, keeping only appointments with a known base row."""
    g = offers.groupBy("appointment_id").agg(F.max_by("offer", "offer").alias("w"),
                                             F.bool_or("known").alias("known"))
    return g.where("known").select(
        "appointment_id", F.col("w.status").alias("current_status"), F.col("w.time").alias("status_time"),
        F.col("w.source").alias("status_source"), F.col("w.change_id").alias("change_id"))


def upsert_status(appointments: DataFrame, changes: DataFrame) -> DataFrame:
    """Current status per appointment from its exports and its status changes."""
    return resolve_offers(export_offers(appointments).unionByName(change_offers(changes)))


def merge_status(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merges new changes into a stored current-status table; re-merging is a no-op."""
    return resolve_offers(current_offers(current).unionByName(change_offers(changes)))


def normalized_status(c: str | Column = "status") -> Column:
    """Trimmed lower-case status; 'canceled' is 'cancelled'; null is 'unknown'."""
    s = normalized_text(c)
    return F.coalesce(F.when(s == "canceled", F.lit("cancelled")).otherwise(s), F.lit("unknown"))


def consecutive_pairs(df: DataFrame, key: str, time: str, tie: str, value: str,
                      bucket_micros: int = 86_400_000_000) -> DataFrame:
    """(key, from value, to value) for each element and its successor in (time, tie) order.

    A plain window partitioned by ``key`` would send every row of a hot key to
    one task. Instead the sequence of each key is cut into time buckets: pairs
    inside a bucket come from a window partitioned by (key, bucket), and the
    pair joining two buckets comes from each bucket's first and last element,
    aggregated to one row per (key, bucket) and ordered per key. That second
    window holds one row per non-empty bucket of a key, bounded by the time
    span rather than by the row count.
    """
    b = F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_micros))
    src = df.select(F.col(key).alias("k"), b.alias("b"),
                    F.struct(F.col(time).alias("t"), F.col(tie).alias("i")).alias("o"),
                    F.col(value).alias("v"))
    inner_w = Window.partitionBy("k", "b").orderBy("o")
    inner = (src.withColumns({"nv": F.lead("v").over(inner_w), "no": F.lead("o").over(inner_w)})
             .where(F.col("no").isNotNull())
             .select("k", F.col("v").alias("from_v"), F.col("nv").alias("to_v")))
    ends = src.groupBy("k", "b").agg(F.min_by("v", "o").alias("first_v"), F.max_by("v", "o").alias("last_v"))
    outer_w = Window.partitionBy("k").orderBy("b")
    outer = (ends.withColumns({"next_first": F.lead("first_v").over(outer_w),
                               "next_b": F.lead("b").over(outer_w)})
             .where(F.col("next_b").isNotNull())
             .select("k", F.col("last_v").alias("from_v"), F.col("next_first").alias("to_v")))
    return inner.unionByName(outer).withColumnRenamed("k", key)


def transition_counts(changes: DataFrame) -> DataFrame:
    """Transitions between consecutive normalized statuses per appointment, each change once."""
    distinct = dedupe_changes(changes.select("change_id", "appointment_id", "status", "changed_at"),
                              count_col=None)
    norm = distinct.withColumn("__s", normalized_status("status"))
    pairs = consecutive_pairs(norm, "appointment_id", "changed_at", "change_id", "__s")
    return (pairs.groupBy(F.col("from_v").alias("from_status"), F.col("to_v").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("appointment_id").alias("appointments"))
            .orderBy("from_status", "to_status"))
