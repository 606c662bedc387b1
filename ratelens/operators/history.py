"""Status periods of appointments, so that reports can be run as things stood at any past time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.changes import normalized_status

# Reference SQL (DuckDB), over views named after the tables.
STATUS_HISTORY_SQL = """
WITH e AS (SELECT appointment_id, exported_at AS t, 0 AS pri, 0 AS change_id, outcome_status AS s FROM appointments
           UNION ALL SELECT appointment_id, changed_at, 1, change_id, status FROM status_changes
           WHERE appointment_id IN (SELECT appointment_id FROM appointments)),
o AS (SELECT *, row_number() OVER (PARTITION BY appointment_id, t ORDER BY pri DESC, change_id DESC) AS rn,
             CASE WHEN s IS NULL THEN 'unknown' WHEN lower(trim(s)) = 'canceled' THEN 'cancelled' ELSE lower(trim(s)) END AS status FROM e),
p AS (SELECT *, lag(status) OVER (PARTITION BY appointment_id ORDER BY t) AS before FROM o WHERE rn = 1),
h AS (SELECT appointment_id, t AS valid_from, lead(t) OVER (PARTITION BY appointment_id ORDER BY t) AS valid_to, status
      FROM p WHERE before IS DISTINCT FROM status)
SELECT *, valid_to IS NULL AS is_current FROM h
"""

#: Days of one appointment's events that are ordered together.
SPAN_DAYS = 30


def status_events(appointments: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per appointment and time at which its status was reported: ``status``, and ``known`` if an export did.

    At the same time a change counts before an export, and the greatest change_id before other changes. Repeated rows and
    replays are combined before anything is shuffled.
    """
    event = lambda time, status, change_id, known: [
        "appointment_id", F.col(time).alias("time"), F.struct(change_id.alias("rank"), normalized_status(status).alias("status")).alias("event"),
        F.lit(known).alias("known")]
    both = (appointments.select(*event("exported_at", "outcome_status", F.lit(None).cast("long"), True))
            .union(changes.select(*event("changed_at", "status", F.col("change_id"), False))))
    return both.groupBy("appointment_id", "time").agg(F.max("event").alias("event"), F.max("known").alias("known")).select(
        "appointment_id", "time", "event.status", "known")


def status_history(appointments: DataFrame, changes: DataFrame, span_days: int = SPAN_DAYS) -> DataFrame:
    """Periods of one status: ``valid_from``, ``valid_to`` (null for the last one), ``status`` and ``is_current``.

    Neighbouring events of equal status form one period. Changes for unknown appointments are left out. Events are ordered
    within spans of days, and what joins the spans of an appointment is worked out from one row for each, so that an
    appointment with very many events is spread over several tasks.
    """
    span = F.floor(F.unix_micros("time") / F.lit(span_days * 86_400_000_000))
    inside = Window.partitionBy("appointment_id", "span").orderBy("time")
    events = (status_events(appointments, changes).withColumn("span", span)
              .withColumn("before", F.lag("status").over(inside)))
    spans = events.groupBy("appointment_id", "span").agg(
        F.min("time").alias("first_time"), F.min_by("status", "time").alias("first_status"), F.max_by("status", "time").alias("last_status"),
        F.min(F.when(F.col("before") != F.col("status"), F.col("time"))).alias("next_inside"), F.max("known").alias("known"))
    whole = Window.partitionBy("appointment_id")
    later = whole.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    joined = spans.withColumn("begins", ~F.lag("last_status").over(whole.orderBy("span")).eqNullSafe(F.col("first_status")))
    joined = joined.select(
        "appointment_id", "span", "begins", F.max("known").over(whole).alias("found"),
        F.min(F.when(F.col("begins"), F.col("first_time")).otherwise(F.col("next_inside"))).over(later).alias("next_outside")).where("found")
    starts = (events.drop("known").join(joined, ["appointment_id", "span"])
              .where(F.when(F.col("before").isNull(), F.col("begins")).otherwise(F.col("before") != F.col("status"))))
    periods = starts.withColumn("valid_to", F.coalesce(F.lead("time").over(inside), "next_outside"))
    return periods.select("appointment_id", F.col("time").alias("valid_from"), "valid_to", "status", F.col("valid_to").isNull().alias("is_current"))


def status_at(history: DataFrame, time: dt.datetime | Column) -> DataFrame:
    """``appointment_id`` and ``status`` of each appointment at a time, if it had one by then."""
    time = time if isinstance(time, Column) else F.lit(time)
    return history.where((F.col("valid_from") <= time) & (F.col("is_current") | (F.col("valid_to") > time))).select("appointment_id", "status")
