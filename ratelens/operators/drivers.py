"""What cancellations depend on, why they happen, and whom to call before they do, over curated appointments and the status feed."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.binning import bucket_right_closed
from ratelens.functions.columns import clamp, is_cancelled, is_cancelled_loose, normalized_text, percent, round_half_even
from ratelens.functions.sql_text import U
from ratelens.operators.curated import CURATED_SQL
from ratelens.operators.history import STATUS_HISTORY_SQL, status_at
from ratelens.operators.quality import latest_versions

DRIVERS = ("service_center", "appointment_type", "channel", "utilization_bucket")

# Reference SQL (DuckDB) for these reports, over views named after the tables.
_BUCKETED = f"""v AS (SELECT *, CASE WHEN utilization_pct > 0 AND utilization_pct <= 40 THEN '0-40' WHEN utilization_pct > 40 AND utilization_pct <= 60 THEN '40-60'
  WHEN utilization_pct > 60 AND utilization_pct <= 80 THEN '60-80' WHEN utilization_pct > 80 THEN '80-100' END AS utilization_bucket,
  CASE WHEN status = 'Cancelled' THEN 1.0::DOUBLE ELSE 0 END AS c FROM ({CURATED_SQL}))"""

_SETS = [(name,) for name in DRIVERS] + list(combinations(DRIVERS, 2))
DRIVERS_SQL = f"""
WITH {_BUCKETED}, u AS (SELECT * FROM v WHERE is_complete AND utilization_bucket IS NOT NULL),
t AS (SELECT count(*) AS total, avg(c) AS p FROM u),
g AS ({" UNION ALL ".join(f"SELECT '{' + '.join(keys)}' AS driver, count(*) AS n, avg(c) AS p_g FROM u GROUP BY {', '.join(keys)}" for keys in _SETS)}),
e AS (SELECT driver, count(*) AS groups, sum(n * (p_g - p) ** 2) / nullif(any_value(total * p * (1 - p)), 0) AS explained_share, any_value(total) AS total
      FROM g, t GROUP BY driver)
SELECT driver, groups, explained_share, 1 - (1 - explained_share) * (total - 1) / nullif(total - groups, 0) AS adjusted_share FROM e
"""

REASONS_SQL = f"""
WITH c AS (SELECT appointment_id, arg_max(struct_pack(r := nullif(lower(trim(reason)), '')), (changed_at, change_id)).r AS reason FROM status_changes
           WHERE lower(trim(status)) IN ('cancelled', 'canceled') GROUP BY 1),
a AS (SELECT appointment_id, arg_max(struct_pack(u := {U}), exported_at).u AS raw FROM appointments GROUP BY 1),
j AS (SELECT reason, round_even(CASE WHEN raw < 0 THEN 0 WHEN raw > 100 THEN 100 ELSE raw END * 10, 0) / 10 AS u FROM c JOIN a USING (appointment_id))
SELECT reason, count(*) AS cancellations, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM j) AS share_pct, avg(u) AS avg_utilization_pct,
       100.0::DOUBLE * count(*) FILTER (WHERE u > 80) / nullif(count(u), 0) AS above_80_pct
FROM j GROUP BY reason
"""

CALL_LIST_SQL = f"""
WITH {_BUCKETED}, h AS ({STATUS_HISTORY_SQL}),
b AS (SELECT appointment_id, arg_max(booked_at, exported_at) AS booked_at FROM appointments GROUP BY 1),
k AS (SELECT v.*, h.status AS then_status FROM v JOIN b USING (appointment_id)
      LEFT JOIN h ON h.appointment_id = v.appointment_id AND valid_from <= TIMESTAMPTZ '2026-05-16 00:00:00+00'
                 AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-05-16 00:00:00+00')
      WHERE service_center IS NOT NULL AND appointment_type IS NOT NULL AND utilization_bucket IS NOT NULL
        AND booked_at < TIMESTAMPTZ '2026-05-16 00:00:00+00'),
r AS (SELECT appointment_type, utilization_bucket, count(*) FILTER (WHERE then_status = 'cancelled') / count(*) AS cancel_risk FROM k
      WHERE then_status IS NOT NULL AND scheduled_date <= DATE '2026-05-15' GROUP BY ALL HAVING count(*) >= 30),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY service_center ORDER BY cancel_risk DESC, scheduled_date, appointment_id) AS INTEGER) AS rank
      FROM k JOIN r USING (appointment_type, utilization_bucket)
      WHERE scheduled_date > DATE '2026-05-15' AND scheduled_date <= DATE '2026-05-22' AND then_status IS DISTINCT FROM 'cancelled')
SELECT service_center, rank, appointment_id, scheduled_date, vehicle_id, appointment_type, utilization_bucket, cancel_risk FROM o WHERE rank <= 10
"""


def cancellation_drivers(curated: DataFrame) -> DataFrame:
    """How much of all cancellations each driver and each pair of them explains, from 0 to 1.

    ``explained_share`` is the variance of cancellation between a driver's groups over all of it. ``adjusted_share`` allows
    for the number of groups, which explain something by chance alone. Rows are counted once by all four drivers, and every
    grouping adds those counts up.
    """
    rows = curated.where("is_complete").withColumn("utilization_bucket", bucket_right_closed("utilization_pct")).where("utilization_bucket IS NOT NULL")
    cells = rows.groupBy(*DRIVERS).agg(F.count("*").alias("n"), F.count_if(is_cancelled("status")).alias("c"))
    groups = cells.groupingSets([[F.col(name) for name in keys] for keys in _SETS], *DRIVERS).agg(
        F.sum("n").alias("n"), F.sum("c").cast("double").alias("c"), F.grouping_id(*DRIVERS).alias("id"))
    bit = {name: 1 << k for k, name in enumerate(reversed(DRIVERS))}
    names = {15 - sum(bit[name] for name in keys): " + ".join(keys) for keys in _SETS}
    driver = F.coalesce(*(F.when(F.col("id") == number, name) for number, name in names.items()))
    sums = groups.groupBy(driver.alias("driver")).agg(
        F.count("*").alias("groups"), F.sum("n").alias("total"), F.sum("c").alias("cancelled"), F.sum(F.col("c") * F.col("c") / F.col("n")).alias("between"))
    expected = F.col("cancelled") * F.col("cancelled") / F.col("total")
    explained = F.try_divide(F.col("between") - expected, F.col("cancelled") - expected)
    adjusted = 1 - (1 - F.col("explained_share")) * F.try_divide(F.col("total") - 1, F.col("total") - F.col("groups"))
    return sums.withColumn("explained_share", explained).select(
        "driver", "groups", "explained_share", adjusted.alias("adjusted_share")).orderBy(F.desc_nulls_last("adjusted_share"), "driver")


def cancellation_reasons(changes: DataFrame, appointments: DataFrame, busy: float = 80.0) -> DataFrame:
    """Appointments by the reason of their last cancelling change, and how busy technicians were on them.

    Replays, repeated rows, and the case and spaces of a reason don't matter. Missing reasons are one group.
    """
    reason = F.nullif(normalized_text("reason"), F.lit(""))
    cancelled = (changes.where(is_cancelled_loose("status")).groupBy("appointment_id")
                 .agg(F.max_by(F.struct(reason.alias("reason")), F.struct("changed_at", "change_id")).alias("last")))
    latest = latest_versions(appointments.select("appointment_id", "exported_at", "technician_utilization_pct"), versions_col=None)
    rows = latest.join(cancelled, "appointment_id").select("last.reason", round_half_even(clamp("technician_utilization_pct"), 1).alias("u"))
    counts = rows.groupBy("reason").agg(F.count("*").alias("cancellations"), F.avg("u").alias("avg_utilization_pct"),
                                        percent(F.count_if(F.col("u") > busy), F.count("u")).alias("above_80_pct"))
    total = counts.agg(F.sum("cancellations")).scalar()
    return counts.select("reason", "cancellations", percent(F.col("cancellations"), total).alias("share_pct"), "avg_utilization_pct", "above_80_pct")


def risk_call_list(curated: DataFrame, history: DataFrame, appointments: DataFrame, as_of: dt.date, days: int = 7, min_n: int = 30,
                   calls: int = 10) -> DataFrame:
    """Each center's ``calls`` visits of the next ``days`` days that are likeliest to be cancelled, by what was known when ``as_of`` ended.

    The risk is the cancelled share of past visits of the same type and workload. It is only judged where there were
    ``min_n`` of them.
    """
    end = F.lit(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc) + dt.timedelta(days=1))
    booked = appointments.groupBy("appointment_id").agg(F.max_by("booked_at", "exported_at").alias("booked_at")).where(F.col("booked_at") < end)
    cell = ["appointment_type", "utilization_bucket"]
    known = (curated.drop("status").withColumn("utilization_bucket", bucket_right_closed("utilization_pct"))
             .where("service_center IS NOT NULL AND appointment_type IS NOT NULL AND utilization_bucket IS NOT NULL")
             .join(booked, "appointment_id", "left_semi").join(status_at(history, end), "appointment_id", "left"))
    cancelled = F.col("status").eqNullSafe("cancelled")
    risks = (known.where(F.col("status").isNotNull() & (F.col("scheduled_date") <= F.lit(as_of))).groupBy(*cell)
             .agg(F.count("*").alias("n"), (F.count_if(cancelled) / F.count("*")).alias("cancel_risk")).where(F.col("n") >= min_n))
    coming = known.where((F.col("scheduled_date") > F.lit(as_of)) & (F.col("scheduled_date") <= F.lit(as_of + dt.timedelta(days=days))) & ~cancelled)
    order = Window.partitionBy("service_center").orderBy(F.desc("cancel_risk"), "scheduled_date", "appointment_id")
    return coming.join(risks, cell).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= calls).select(
        "service_center", "rank", "appointment_id", "scheduled_date", "vehicle_id", *cell, "cancel_risk")
