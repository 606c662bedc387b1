"""Reports on the status change feed: how late its sources deliver, and how early visits are cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratelens.functions.columns import is_cancelled_loose, normalized_text, percent, utc_date
from ratelens.operators.changes import dedupe_changes
from ratelens.operators.quality import latest_versions

# Reference SQL (DuckDB) for both reports.
CHANGES_BY_SOURCE_SQL = """
WITH d AS (SELECT DISTINCT change_id, source, epoch_us(received_at) - epoch_us(changed_at) AS delay FROM status_changes)
SELECT source, COUNT(*) AS changes, 100.0::DOUBLE * COUNT(*) / (SELECT COUNT(*) FROM d) AS share_pct,
       COUNT(*) FILTER (WHERE delay > 7 * 86400000000) AS late_changes,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE delay > 7 * 86400000000) / COUNT(*) AS late_share_pct,
       AVG(delay / 3600000000.0::DOUBLE) AS avg_delay_hours, MAX(delay / 3600000000.0::DOUBLE) AS max_delay_hours
FROM d GROUP BY source
"""
LEAD_TIME_SQL = """
WITH c AS (SELECT appointment_id, CAST(timezone('UTC', MAX(changed_at)) AS DATE) AS cancelled_on FROM status_changes
           WHERE lower(trim(status)) IN ('cancelled', 'canceled') GROUP BY 1),
a AS (SELECT appointment_id, arg_max(struct_pack(center_id, appointment_type, scheduled_date), exported_at) AS v
      FROM appointments GROUP BY 1),
t AS (SELECT lower(trim(type_name)) AS k, min(type_name) AS type_std FROM appointment_types GROUP BY 1),
l AS (SELECT a.v.center_id AS center_id, t.type_std AS appointment_type, datediff('day', cancelled_on, a.v.scheduled_date) AS lead
      FROM c JOIN a USING (appointment_id) LEFT JOIN t ON lower(trim(a.v.appointment_type)) = t.k)
SELECT center_id, appointment_type, COUNT(*) AS cancellations, AVG(lead) AS avg_lead_days, MIN(lead) AS min_lead_days,
       MAX(lead) AS max_lead_days, COUNT(*) FILTER (WHERE lead IN (0, 1)) AS last_minute, COUNT(*) FILTER (WHERE lead < 0) AS after_visit
FROM l GROUP BY ALL
"""


def changes_by_source(changes: DataFrame, late_days: int = 7) -> DataFrame:
    """Per source: its share of all changes, and the delay from a change to its delivery. Replays count once."""
    hours = (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(3_600_000_000.0)
    per_source = (dedupe_changes(changes.select("change_id", "source", "changed_at", "received_at"), count_col=None)
                  .groupBy("source").agg(F.count("*").alias("changes"), F.count_if(hours > 24 * late_days).alias("late_changes"),
                                         F.avg(hours).alias("avg_delay_hours"), F.max(hours).alias("max_delay_hours")))
    # The window runs over one row for each source.
    total = F.sum("changes").over(Window.partitionBy())
    return per_source.select("source", "changes", percent(F.col("changes"), total).alias("share_pct"), "late_changes",
                             percent("late_changes", "changes").alias("late_share_pct"), "avg_delay_hours", "max_delay_hours")


def cancellation_lead_time(changes: DataFrame, appointments: DataFrame, types: DataFrame) -> DataFrame:
    """Per center and appointment type: days from the last cancelling change to the visit, negative after it."""
    cancelled = (changes.where(is_cancelled_loose("status")).groupBy("appointment_id")
                 .agg(utc_date(F.max("changed_at")).alias("cancelled_on")))
    visits = latest_versions(appointments.select("appointment_id", "exported_at", "center_id", "appointment_type", "scheduled_date"),
                             versions_col=None)
    names = (types.groupBy(normalized_text("type_name").alias("key")).agg(F.min("type_name").alias("type_std")))
    leads = (visits.join(cancelled, "appointment_id").join(names, normalized_text("appointment_type") == F.col("key"), "left")
             .select("center_id", F.col("type_std").alias("appointment_type"), F.datediff("scheduled_date", "cancelled_on").alias("lead")))
    return leads.groupBy("center_id", "appointment_type").agg(
        F.count("*").alias("cancellations"), F.avg("lead").alias("avg_lead_days"), F.min("lead").alias("min_lead_days"),
        F.max("lead").alias("max_lead_days"), F.count_if(F.col("lead").isin(0, 1)).alias("last_minute"),
        F.count_if(F.col("lead") < 0).alias("after_visit"))
