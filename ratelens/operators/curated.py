"""The table that reports start from: one clean row for each appointment, from exports, status feed and catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.columns import clamp, normalized_text, round_half_even
from ratelens.functions.sql_text import U
from ratelens.operators.changes import UPSERT_STATUS_SQL, change_offers, export_offers
from ratelens.operators.quality import channel_std, status_std

# Reference SQL (DuckDB), over views named after the tables.
CURATED_SQL = f"""
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY exported_at DESC) AS latest FROM appointments)
           WHERE latest = 1),
s AS ({UPSERT_STATUS_SQL}),
r AS (
  SELECT b.appointment_id, b.center_id,
         coalesce((SELECT min(center_name) FROM service_centers c WHERE c.center_id = b.center_id),
                  (SELECT min(center_name) FROM service_centers c WHERE lower(trim(c.center_name)) = lower(trim(b.service_center)))) AS service_center,
         (SELECT min(type_name) FROM appointment_types t WHERE lower(trim(t.type_name)) = lower(trim(b.appointment_type))) AS appointment_type,
         CASE lower(trim(b.channel)) WHEN 'shop visit' THEN 'Shop Visit' WHEN 'mobile van' THEN 'Mobile Van' WHEN 'body shop' THEN 'Body Shop' END AS channel,
         b.scheduled_date, b.vehicle_id, round_even(CASE WHEN {U} < 0 THEN 0 WHEN {U} > 100 THEN 100 ELSE {U} END * 10, 0) / 10 AS utilization_pct,
         CASE lower(trim(s.current_status)) WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' WHEN 'canceled' THEN 'Cancelled'
              WHEN 'rescheduled' THEN 'Rescheduled' WHEN 'no show' THEN 'No Show' WHEN 'pending' THEN 'Pending' END AS status,
         s.status_time
  FROM b JOIN s USING (appointment_id))
SELECT *, service_center IS NOT NULL AND appointment_type IS NOT NULL AND channel IS NOT NULL AND utilization_pct IS NOT NULL
          AND status IS NOT NULL AS is_complete
FROM r
"""

_BASE = ["exported_at", "center_id", "service_center", "appointment_type", "channel", "scheduled_date", "vehicle_id",
         "technician_utilization_pct"]


def curate(appointments: DataFrame, changes: DataFrame, centers: DataFrame, types: DataFrame) -> DataFrame:
    """One row per appointment: catalogue names, valid utilization, and the latest status that exports and changes give.

    Exports and changes meet in a single aggregate, which takes the latest export row and the latest status at once, so
    repeated rows, replays and the order of arrival don't matter. Changes for unknown appointments are left out. Names that
    the catalogues don't know are null; where several match, the first in code-point order counts.
    """
    offers = export_offers(appointments, F.struct(*_BASE).alias("base")).unionByName(change_offers(changes), allowMissingColumns=True)
    latest = (offers.groupBy("appointment_id")
              .agg(F.max_by("base", "base.exported_at").alias("base"), F.max_by("offer", "offer").alias("now"))
              .where(F.col("base").isNotNull()))
    first = lambda table, key, name, to: table.groupBy(key.alias(f"{to}_key")).agg(F.min(name).alias(to))
    by_id = first(centers, F.col("center_id"), "center_name", "by_id")
    by_name = first(centers, normalized_text("center_name"), "center_name", "by_name")
    by_type = first(types, normalized_text("type_name"), "type_name", "by_type")
    named = (latest.join(by_id, F.col("base.center_id") == F.col("by_id_key"), "left")
             .join(by_name, normalized_text("base.service_center") == F.col("by_name_key"), "left")
             .join(by_type, normalized_text("base.appointment_type") == F.col("by_type_key"), "left"))
    rows = named.select(
        "appointment_id", "base.center_id", F.coalesce("by_id", "by_name").alias("service_center"), F.col("by_type").alias("appointment_type"),
        channel_std("base.channel").alias("channel"), "base.scheduled_date", "base.vehicle_id",
        round_half_even(clamp("base.technician_utilization_pct"), 1).alias("utilization_pct"),
        status_std("now.status").alias("status"), F.col("now.time").alias("status_time"))
    needed = ("service_center", "appointment_type", "channel", "utilization_pct", "status")
    return rows.withColumn("is_complete", F.expr(" AND ".join(f"{name} IS NOT NULL" for name in needed)))
