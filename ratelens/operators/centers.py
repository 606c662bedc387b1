"""Reports that compare service centers, over the curated appointments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.binning import bucket_right_closed
from ratelens.functions.columns import is_cancelled, outcome_flag
from ratelens.operators.curated import CURATED_SQL

# Reference SQL (DuckDB) for these reports, over views named after the tables.
_BUCKET = ("CASE WHEN utilization_pct > 0 AND utilization_pct <= 40 THEN '0-40' WHEN utilization_pct > 40 AND utilization_pct <= 60 THEN '40-60' "
           "WHEN utilization_pct > 60 AND utilization_pct <= 80 THEN '60-80' WHEN utilization_pct > 80 AND utilization_pct <= 100 THEN '80-100' END")
_ROWS = f"""WITH curated AS ({CURATED_SQL}),
v AS (SELECT *, CASE WHEN status = 'Cancelled' THEN 1 ELSE 0 END AS c, {_BUCKET} AS bucket FROM curated)"""

RETURN_SQL = f"""{_ROWS},
r AS (SELECT *, (SELECT min(w.scheduled_date) FROM v w WHERE w.vehicle_id = v.vehicle_id AND w.status = 'Completed'
                 AND w.scheduled_date > v.scheduled_date) AS back FROM v WHERE c = 1)
SELECT service_center, count(*) AS cancelled, count(back) AS returned, count(back) / count(*) AS returned_share,
       avg(date_diff('day', scheduled_date, back)) AS avg_days_to_return
FROM r GROUP BY ALL
"""

MIX_ADJUSTED_SQL = f"""{_ROWS},
u AS (SELECT *, avg(c) OVER (PARTITION BY appointment_type, bucket) AS expected, avg(c) OVER () AS overall FROM v
      WHERE service_center IS NOT NULL AND appointment_type IS NOT NULL AND bucket IS NOT NULL)
SELECT service_center, count(*) AS n, CAST(sum(c) AS BIGINT) AS n_cancelled, sum(expected) AS expected_cancelled,
       sum(c) / nullif(sum(expected), 0) AS ratio, 100 * sum(c) / nullif(sum(expected), 0) * any_value(overall) AS adjusted_rate_pct
FROM u GROUP BY ALL
"""

WORKLOAD_CAP_SQL = f"""{_ROWS},
k AS (SELECT appointment_type, avg(c) AS capped FROM v WHERE bucket = '60-80' AND service_center IS NOT NULL GROUP BY ALL)
SELECT service_center, count(*) AS n_busy, CAST(sum(c) AS BIGINT) AS cancelled_busy, sum(capped) AS expected_capped,
       sum(c) - sum(capped) AS avoided, 100 * (sum(c) - sum(capped)) / count(*) AS avoided_per_100
FROM v JOIN k USING (appointment_type) WHERE bucket = '80-100' AND service_center IS NOT NULL GROUP BY ALL
"""

LOST_TIME_SQL = f"""{_ROWS},
m AS (SELECT type_name AS appointment_type, arg_min(standard_minutes, type_code) AS minutes FROM appointment_types GROUP BY ALL),
w AS (SELECT service_center, CAST(date_trunc('week', scheduled_date) AS DATE) AS week_start, minutes, status, utilization_pct,
             coalesce(status IN ('Cancelled', 'Rescheduled'), false) AS lost FROM v JOIN m USING (appointment_type))
SELECT service_center, week_start, CAST(sum(minutes) AS BIGINT) AS booked_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE status = 'Cancelled'), 0) AS BIGINT) AS cancelled_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE status = 'Rescheduled'), 0) AS BIGINT) AS rescheduled_minutes,
       CAST(coalesce(sum(minutes) FILTER (WHERE lost AND utilization_pct > 80), 0) AS BIGINT) AS lost_above_80_minutes,
       coalesce(sum(minutes) FILTER (WHERE lost), 0) / nullif(sum(minutes), 0) AS lost_share
FROM w GROUP BY ALL
"""


def _cells(curated: DataFrame, *keys: str) -> DataFrame:
    """Rows and cancelled ones per key and workload bucket, for rows with a known center, type and bucket."""
    rows = curated.withColumn("bucket", bucket_right_closed("utilization_pct")).where(
        "service_center IS NOT NULL AND appointment_type IS NOT NULL AND bucket IS NOT NULL")
    return rows.groupBy(*keys, "bucket").agg(F.count("*").alias("n"), F.count_if(is_cancelled("status")).alias("c"))


def mix_adjusted_rates(curated: DataFrame) -> DataFrame:
    """Per center: its cancellations, those expected from its types and workload at network-wide rates, and their ratio.

    ``adjusted_rate_pct`` is the network's rate times the ratio: what the center's rate would be with the network's mix.
    Windows run over one row for each center, type and bucket.
    """
    cell, every = Window.partitionBy("appointment_type", "bucket"), Window.partitionBy()
    cells = _cells(curated, "service_center", "appointment_type").withColumns({
        "expected": F.col("n") * F.sum("c").over(cell) / F.sum("n").over(cell), "overall": F.sum("c").over(every) / F.sum("n").over(every)})
    ratio = F.try_divide(F.col("n_cancelled").cast("double"), F.col("expected_cancelled"))
    return cells.groupBy("service_center").agg(
        F.sum("n").alias("n"), F.sum("c").alias("n_cancelled"), F.sum("expected").alias("expected_cancelled"), F.max("overall").alias("overall")).select(
        "service_center", "n", "n_cancelled", "expected_cancelled", ratio.alias("ratio"), (100 * ratio * F.col("overall")).alias("adjusted_rate_pct"))


def workload_cap_scenario(curated: DataFrame) -> DataFrame:
    """Per center: cancellations avoided if its appointments above 80 percent workload were cancelled as often as the same types from 60 to 80.

    Types never seen from 60 to 80 percent have nothing to be compared with and are left out.
    """
    cells = _cells(curated, "service_center", "appointment_type")
    capped = cells.where("bucket = '60-80'").groupBy("appointment_type").agg((F.sum("c") / F.sum("n")).alias("capped"))
    busy = cells.where("bucket = '80-100'").join(capped, "appointment_type").groupBy("service_center").agg(
        F.sum("n").alias("n_busy"), F.sum("c").alias("cancelled_busy"), F.sum(F.col("n") * F.col("capped")).alias("expected_capped"))
    avoided = F.col("cancelled_busy") - F.col("expected_capped")
    return busy.withColumns({"avoided": avoided, "avoided_per_100": 100 * avoided / F.col("n_busy")})


def with_minutes(curated: DataFrame, types: DataFrame) -> DataFrame:
    """Appointments of known types with the ``minutes`` planned for them."""
    planned = types.groupBy(F.col("type_name").alias("appointment_type")).agg(F.min_by("standard_minutes", "type_code").alias("minutes"))
    return curated.join(planned, "appointment_type")


def week_start(day: str) -> Column:
    """The Monday on or before a day."""
    return F.date_sub(day, F.weekday(day)).alias("week_start")


def lost_service_time(curated: DataFrame, types: DataFrame, busy: float = 80.0) -> DataFrame:
    """Per center and week: minutes booked, cancelled, rescheduled, and lost either way while workload was above ``busy``."""
    rows = with_minutes(curated, types)
    total = lambda fits: F.coalesce(F.sum(F.when(fits, F.col("minutes"))), F.lit(0)).cast("long")
    rescheduled = outcome_flag("status", "Rescheduled")
    sums = rows.groupBy("service_center", week_start("scheduled_date")).agg(
        total(F.lit(True)).alias("booked_minutes"), total(is_cancelled("status")).alias("cancelled_minutes"), total(rescheduled).alias("rescheduled_minutes"),
        total((is_cancelled("status") | rescheduled) & (F.col("utilization_pct") > busy)).alias("lost_above_80_minutes"))
    lost = (F.col("cancelled_minutes") + F.col("rescheduled_minutes")).cast("double")
    return sums.withColumn("lost_share", F.try_divide(lost, F.col("booked_minutes")))


def return_after_cancellation(curated: DataFrame) -> DataFrame:
    """Per center: cancelled visits, and how many of them a later completed visit of the same vehicle made up for.

    Visits are first counted by vehicle, day and center, so the window that looks for the next completed day holds few rows
    even for a vehicle with very many appointments.
    """
    visits = curated.where(F.col("status").isin("Cancelled", "Completed")).groupBy("vehicle_id", "scheduled_date", "service_center").agg(
        F.count_if(is_cancelled("status")).alias("cancelled"), F.max(outcome_flag("status", "Completed")).alias("completed"))
    day = F.unix_date("scheduled_date")
    later = Window.partitionBy("vehicle_id").orderBy(F.desc(day)).rangeBetween(Window.unboundedPreceding, -1)
    wait = F.min(F.when(F.col("completed") & F.col("vehicle_id").isNotNull(), day)).over(later) - day
    found = visits.withColumn("wait", wait).where("cancelled > 0").withColumn("returned", F.when(F.col("wait").isNotNull(), F.col("cancelled")).otherwise(0))
    sums = found.groupBy("service_center").agg(F.sum("cancelled").alias("cancelled"), F.sum("returned").alias("returned"),
                                               F.sum(F.col("returned") * F.coalesce("wait", F.lit(0))).alias("days"))
    return sums.select("service_center", "cancelled", "returned", (F.col("returned") / F.col("cancelled")).alias("returned_share"),
                       F.try_divide(F.col("days").cast("double"), F.col("returned")).alias("avg_days_to_return"))
