"""Moves appointments from overloaded days to other days of their week."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import is_cancelled
from ratelens.operators.centers import week_start, with_minutes

#: Parts in which appointments of one center, day and length are numbered.
PARTS = 64


def level_weeks(curated: DataFrame, types: DataFrame, parts: int = PARTS) -> DataFrame:
    """A ``planned_date`` for every appointment that isn't cancelled, so that no day of a center is overloaded.

    A day may hold a seventh of its week's minutes and the longest appointment of the week. A day within that keeps all its
    appointments; others keep their shortest ones as long as they fit. What has to move is laid end to end, and so is the
    room that days have below a seventh of the week. Each appointment goes to the day whose room its beginning falls into:
    room enough there is, and an appointment can stick out by no more than its own length.

    All of this is worked out from counts by center, day and length. Single appointments are only numbered, in parts, so a
    center with very many of them isn't planned in one task.
    """
    rows = (with_minutes(curated, types).where(F.col("service_center").isNotNull() & ~is_cancelled("status") & (F.col("minutes") > 0))
            .select("appointment_id", "service_center", "scheduled_date", "minutes", F.pmod(F.xxhash64("appointment_id"), F.lit(parts)).alias("part")))
    kind = ["service_center", "scheduled_date", "minutes"]
    before = lambda value, window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = rows.groupBy(*kind, "part").agg(F.count("*").alias("n"))
    week, day = Window.partitionBy("service_center", "week_start"), Window.partitionBy("service_center", "scheduled_date")
    load = F.col("n") * F.col("minutes")
    # Minutes are compared sevenfold, so that a seventh of the week is a whole number.
    kinds = counted.groupBy(*kind).agg(F.sum("n").alias("n")).select("*", week_start("scheduled_date")).withColumns({
        "total": F.sum(load).over(week), "limit": F.sum(load).over(week) + 7 * F.max("minutes").over(week),
        "day_load": F.sum(load).over(day), "shorter": before(load, day.orderBy("minutes"))})
    fitting = F.floor((F.col("limit") - 7 * F.col("shorter")) / (7 * F.col("minutes")))
    kept = F.when(7 * F.col("day_load") <= F.col("limit"), F.col("n")).otherwise(F.greatest(F.lit(0), F.least("n", fitting)))
    kinds = kinds.withColumn("kept", kept.cast("long")).withColumn(
        "moved_before", before((F.col("n") - F.col("kept")) * F.col("minutes"), week.orderBy("scheduled_date", "minutes")))
    stays = [F.coalesce(F.sum(F.when(F.weekday("scheduled_date") == k, F.col("kept") * F.col("minutes"))), F.lit(0)) for k in range(7)]
    room = [F.greatest(F.lit(0), F.max("total") - 7 * minutes) for minutes in stays]
    rooms = kinds.groupBy("service_center", "week_start").agg(F.array(*accumulate(room)).alias("room_ends"))
    numbered = counted.withColumn("offset", before("n", Window.partitionBy(*kind).orderBy("part"))).drop("n").join(
        kinds.join(rooms, ["service_center", "week_start"]).select(*kind, "week_start", "kept", "moved_before", "room_ends"), kind)
    number = F.col("offset") + F.row_number().over(Window.partitionBy(*kind, "part").orderBy("appointment_id")) - 1
    begins = 7 * (F.col("moved_before") + (F.col("number") - F.col("kept")) * F.col("minutes"))
    planned = rows.join(numbered, [*kind, "part"]).withColumn("number", number).withColumn("begins", begins)
    other = F.date_add("week_start", F.size(F.filter("room_ends", lambda end: end <= F.col("begins"))))
    return planned.select("appointment_id", *kind, F.when(F.col("number") < F.col("kept"), F.col("scheduled_date")).otherwise(other).alias("planned_date"))
