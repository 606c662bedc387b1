"""Row checks, quarantine, de-duplication, snapshots and category conforming.

Catalogue lookups are plain equi-joins on normalized keys. The catalogues are
small, so Spark's size-based planning (``autoBroadcastJoinThreshold``)
broadcasts them and streams the fact rows; nothing here forces a broadcast
hint, so a catalogue that outgrows the threshold falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from ratelens.functions.sql_text import U, pct_even

from ratelens.functions.columns import nan_to_null, normalized_text, round_half_even, utc_date
from ratelens.schema import APPOINTMENTS, CHANNELS, STATUS_ALIASES, STATUSES

FACT_COLUMNS = [f.name for f in APPOINTMENTS.fields]

# Names of the row checks, in ascending order.
CHECKS = ["center", "channel", "status", "type", "utilization"]


# Reference SQL (DuckDB) for this module, over views named after the tables.

_CHECKED_SQL = f"""
SELECT a.*,
    (c.center_id IS NULL) AS f_center,
    (a.channel IS NULL OR lower(trim(a.channel)) NOT IN ('shop visit', 'mobile van', 'body shop')) AS f_channel,
    (a.outcome_status IS NULL OR lower(trim(a.outcome_status)) NOT IN
        ('completed', 'cancelled', 'canceled', 'rescheduled', 'no show', 'pending')) AS f_status,
    (t.k IS NULL) AS f_type,
    (NOT coalesce({U} >= 0 AND {U} <= 100, false)) AS f_utilization
FROM appointments a
LEFT JOIN (SELECT lower(trim(type_name)) AS k FROM appointment_types GROUP BY 1) t
       ON lower(trim(a.appointment_type)) = t.k
LEFT JOIN service_centers c ON a.center_id = c.center_id
"""

QUARANTINE_SQL = f"""
WITH x AS (
  SELECT appointment_id, exported_at,
         list_filter([CASE WHEN f_center THEN 'center' END, CASE WHEN f_channel THEN 'channel' END,
                      CASE WHEN f_status THEN 'status' END, CASE WHEN f_type THEN 'type' END,
                      CASE WHEN f_utilization THEN 'utilization' END], lambda r: r IS NOT NULL) AS reasons
  FROM ({_CHECKED_SQL}))
SELECT * FROM x WHERE len(reasons) > 0
"""

VALIDATION_SQL = f"""
WITH f AS ({_CHECKED_SQL}),
tot AS (SELECT COUNT(*) AS n FROM appointments),
d AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM appointments)),
late AS (SELECT count_if(date_diff('day', scheduled_date, CAST(timezone('UTC', exported_at) AS DATE)) > 3) AS n
         FROM appointments)
SELECT 'center' AS "check", CAST(count_if(f_center) AS BIGINT) AS failing_rows FROM f
UNION ALL SELECT 'channel', CAST(count_if(f_channel) AS BIGINT) FROM f
UNION ALL SELECT 'status', CAST(count_if(f_status) AS BIGINT) FROM f
UNION ALL SELECT 'type', CAST(count_if(f_type) AS BIGINT) FROM f
UNION ALL SELECT 'utilization', CAST(count_if(f_utilization) AS BIGINT) FROM f
UNION ALL SELECT 'repeated_row', (SELECT n FROM tot) - (SELECT n FROM d)
UNION ALL SELECT 'late_export', CAST((SELECT n FROM late) AS BIGINT)
"""
VALIDATION_SQL = f"""
SELECT v."check", v.failing_rows, (SELECT COUNT(*) FROM appointments) AS total_rows FROM ({VALIDATION_SQL}) v
"""

DEDUPE_SQL = """
SELECT *, COUNT(*) AS copies FROM appointments GROUP BY ALL
"""

_FACT = ("appointment_id, center_id, service_center, appointment_type, channel, scheduled_date, "
         "technician_utilization_pct, outcome_status, vehicle_id, booked_at, exported_at, notes")

LATEST_SNAPSHOT_SQL = f"""
WITH v AS (SELECT appointment_id, COUNT(DISTINCT exported_at) AS versions FROM appointments GROUP BY 1),
l AS (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY exported_at DESC) AS rn FROM appointments)
SELECT {_FACT}, versions FROM l JOIN v USING (appointment_id) WHERE rn = 1
"""

CLEAN_UTILIZATION_SQL = f"""
SELECT appointment_id, exported_at, technician_utilization_pct AS raw_utilization_pct,
       round_even(CASE WHEN {U} < 0 THEN 0.0 WHEN {U} > 100 THEN 100.0 ELSE {U} END * 10, 0) / 10 AS utilization_pct,
       coalesce({U} < 0 OR {U} > 100, false) AS was_clamped
FROM appointments
"""

CONFORM_SQL = """
WITH t AS (SELECT lower(trim(type_name)) AS k, min(type_name) AS type_std FROM appointment_types GROUP BY 1),
cn AS (SELECT lower(trim(center_name)) AS k, min(center_name) AS nm FROM service_centers GROUP BY 1)
SELECT a.appointment_id, a.exported_at, coalesce(sc.center_name, cn.nm) AS service_center_std,
       t.type_std AS appointment_type_std,
       CASE lower(trim(a.channel)) WHEN 'shop visit' THEN 'Shop Visit' WHEN 'mobile van' THEN 'Mobile Van'
            WHEN 'body shop' THEN 'Body Shop' END AS channel_std,
       CASE lower(trim(a.outcome_status)) WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled'
            WHEN 'canceled' THEN 'Cancelled' WHEN 'rescheduled' THEN 'Rescheduled' WHEN 'no show' THEN 'No Show'
            WHEN 'pending' THEN 'Pending' END AS status_std
FROM appointments a
LEFT JOIN service_centers sc ON a.center_id = sc.center_id
LEFT JOIN cn ON lower(trim(a.service_center)) = cn.k
LEFT JOIN t ON lower(trim(a.appointment_type)) = t.k
"""

CLEAN_RATE_BY_CENTER_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY exported_at DESC) AS rn FROM appointments),
k AS (SELECT l.center_id, COUNT(*) AS n,
             CAST(SUM(CASE WHEN lower(trim(outcome_status)) IN ('cancelled', 'canceled') THEN 1 ELSE 0 END) AS BIGINT)
               AS n_cancelled
      FROM l JOIN service_centers s ON l.center_id = s.center_id WHERE rn = 1 GROUP BY 1)
SELECT k.center_id, s.center_name, n, n_cancelled, {pct_even('n_cancelled', 'n')} AS cancellation_rate_pct
FROM k JOIN service_centers s ON k.center_id = s.center_id
"""

LATE_ARRIVALS_SQL = """
SELECT center_id, COUNT(*) AS n, CAST(count_if(d > 3) AS BIGINT) AS late_n, count_if(d > 3) / COUNT(*) AS late_share,
       CAST(max(d) AS INTEGER) AS max_lateness_days
FROM (SELECT center_id, date_diff('day', scheduled_date, CAST(timezone('UTC', exported_at) AS DATE)) AS d
      FROM appointments)
GROUP BY 1
"""


def _literal_lookup(c: Column, mapping: dict[str, str]) -> Column:
    """Canonical value for normalized text ``c`` from a small fixed mapping, else null."""
    out = None
    for key, value in mapping.items():
        cond = c == F.lit(key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def channel_std(c: str | Column = "channel") -> Column:
    """Canonical channel equal to the trimmed value ignoring case, else null."""
    return _literal_lookup(normalized_text(c), {ch.lower(): ch for ch in CHANNELS})


def status_std(c: str | Column = "outcome_status") -> Column:
    """Canonical status of the trimmed value ignoring case; 'Canceled' gives 'Cancelled'."""
    mapping = {s.lower(): s for s in STATUSES}
    mapping.update({k.lower(): v for k, v in STATUS_ALIASES.items()})
    return _literal_lookup(normalized_text(c), mapping)


def _type_keys(types: DataFrame) -> DataFrame:
    """One row per normalized type name with its canonical spelling."""
    return (types.select(normalized_text("type_name").alias("__type_key"), F.col("type_name"))
            .groupBy("__type_key").agg(F.min("type_name").alias("__type_std")))


def _center_ids(centers: DataFrame) -> DataFrame:
    return centers.select(F.col("center_id").alias("__cid"), F.col("center_name").alias("__cid_name")).distinct()


def with_checks(df: DataFrame, centers: DataFrame, types: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of failed checks in ascending order (empty when clean).

    center: center_id known to the catalogue; type: trimmed type equals a
    catalogue name ignoring case; channel and status: trimmed value is in the
    vocabulary ignoring case; utilization: a number within [0, 100]. A null
    value fails its check.
    """
    j = (df.withColumn("__type_key", normalized_text("appointment_type"))
         .join(_type_keys(types), on="__type_key", how="left")
         .join(_center_ids(centers), on=F.col("center_id") == F.col("__cid"), how="left"))
    u = nan_to_null("technician_utilization_pct")
    fails = {
        "center": F.col("__cid").isNull(),
        "channel": channel_std("channel").isNull(),
        "status": status_std("outcome_status").isNull(),
        "type": F.col("__type_std").isNull(),
        "utilization": ~F.coalesce((u >= 0) & (u <= 100), F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(fails[name], F.lit(name)) for name in CHECKS]))
    return j.withColumn("reasons", reasons).drop("__type_key", "__type_std", "__cid", "__cid_name")


def dedupe_rows(df: DataFrame, cols=None, count_col: str = "copies") -> DataFrame:
    """One row per distinct row with the number of copies.

    Grouping compares nulls as equal and NaN as equal to NaN. A hot group of
    copies is combined in the partial aggregate before the shuffle.
    """
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def latest_versions(df: DataFrame, key: str = "appointment_id", order: str = "exported_at",
                    versions_col: str | None = "versions") -> DataFrame:
    """The row with the greatest ``order`` per ``key``, and how many distinct ``order`` values exist.

    An aggregate with ``max_by`` over the whole row: each task sends one row per
    key at most, and rows sharing (key, order) are copies.
    """
    cols = [c for c in df.columns]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("__row")]
    if versions_col:
        aggs.append(F.count_distinct(order).alias(versions_col))
    g = df.groupBy(key).agg(*aggs)
    out = [F.col(f"__row.{c}").alias(c) for c in cols]
    if versions_col:
        out.append(F.col(versions_col))
    return g.select(*out)


def clean_utilization(df: DataFrame, col: str = "technician_utilization_pct") -> DataFrame:
    """Utilization capped to [0, 100] at one decimal; NaN becomes null; clamping flagged."""
    raw = F.col(col)
    u = nan_to_null(raw)
    capped = F.when(u < 0, F.lit(0.0)).when(u > 100, F.lit(100.0)).otherwise(u)
    return df.select("appointment_id", "exported_at", raw.alias("raw_utilization_pct"),
                     round_half_even(capped, 1).alias("utilization_pct"),
                     F.coalesce((u < 0) | (u > 100), F.lit(False)).alias("was_clamped"))


def conform_categories(df: DataFrame, centers: DataFrame, types: DataFrame) -> DataFrame:
    """Canonical center, type, channel and status per row; unknown values become null.

    The center comes from center_id when the catalogue knows it, else from the
    trimmed name ignoring case.
    """
    names = (centers.select(normalized_text("center_name").alias("__center_key"),
                            F.col("center_name").alias("__by_name"))
             .groupBy("__center_key").agg(F.min("__by_name").alias("__by_name")))
    j = (df.withColumns({"__type_key": normalized_text("appointment_type"),
                         "__center_key": normalized_text("service_center")})
         .join(_type_keys(types), on="__type_key", how="left")
         .join(_center_ids(centers), on=F.col("center_id") == F.col("__cid"), how="left")
         .join(names, on="__center_key", how="left"))
    return j.select("appointment_id", "exported_at",
                    F.coalesce("__cid_name", "__by_name").alias("service_center_std"),
                    F.col("__type_std").alias("appointment_type_std"),
                    channel_std("channel").alias("channel_std"),
                    status_std("outcome_status").alias("status_std"))


def validation_report(df: DataFrame, centers: DataFrame, types: DataFrame,
                      late_days: int = 3) -> DataFrame:
    """Failing-row count of each check, seven rows, zero counts included.

    Rows are first collapsed to distinct rows with their copy counts (checks
    depend on row values only), then the catalogue joins and the counting run on
    the distinct rows, weighted by copies.
    """
    groups = dedupe_rows(df.select(*FACT_COLUMNS), count_col="__copies")
    checked = with_checks(groups, centers, types)
    late = F.datediff(utc_date("exported_at"), F.col("scheduled_date")) > late_days
    w = F.col("__copies")
    aggs = [F.sum(F.when(F.array_contains("reasons", name), w).otherwise(0)).alias(name) for name in CHECKS]
    aggs += [F.sum(w - 1).alias("repeated_row"), F.sum(F.when(late, w).otherwise(0)).alias("late_export"),
             F.sum(w).alias("__total")]
    one = checked.agg(*aggs)
    names = CHECKS + ["repeated_row", "late_export"]
    rows = F.array(*[F.struct(F.lit(n).alias("check"),
                              F.coalesce(F.col(n), F.lit(0)).cast("long").alias("failing_rows"),
                              F.coalesce(F.col("__total"), F.lit(0)).cast("long").alias("total_rows"))
                     for n in names])
    return one.select(F.inline(rows))


def late_arrivals(df: DataFrame, late_days: int = 3) -> DataFrame:
    """Per center_id (null a group): rows, rows exported more than ``late_days`` late, maximum lateness."""
    lateness = F.datediff(utc_date("exported_at"), F.col("scheduled_date"))
    g = df.select("center_id", lateness.alias("__late")).groupBy("center_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("__late") > late_days).alias("late_n"),
        F.max("__late").cast("int").alias("max_lateness_days"))
    return g.select("center_id", "n", "late_n", (F.col("late_n") / F.col("n")).alias("late_share"),
                    "max_lateness_days").orderBy("center_id")


def clean_rate_by_center(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Rate per catalogue center over the latest version of each appointment, status normalized.

    The snapshot is aggregated to one row per center before the catalogue join.
    """
    from ratelens.functions.columns import is_cancelled_loose, rate_pct

    latest = latest_versions(df.select("appointment_id", "exported_at", "center_id", "outcome_status"),
                             versions_col=None)
    per_center = (latest.where(F.col("center_id").isNotNull()).groupBy("center_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_cancelled_loose()).alias("n_cancelled")))
    cat = centers.select("center_id", "center_name")
    return (per_center.join(cat, on="center_id", how="inner")
            .select("center_id", "center_name", "n", "n_cancelled",
                    rate_pct("n_cancelled", "n").alias("cancellation_rate_pct"))
            .orderBy("center_id"))
