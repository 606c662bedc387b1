"""A live board of every center's days, kept from exports and status changes as they come in.

The state is one row for each appointment: its latest export and its latest status. It is partitioned by a hash of the
appointment, and each partition has its own counts. A batch merges its rows into the partitions that it touches, counts
those anew and publishes the sum of all counts. Merging takes the latest of everything, so replays, a batch that is run
again after a crash, and any order of arrival lead to the same board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.columns import rate_pct
from ratelens.functions.sql_text import pct_even
from ratelens.operators.changes import UPSERT_STATUS_SQL, change_offers, export_offers
from ratelens.operators.quality import status_std
from ratelens.schema import APPOINTMENTS, STATUS_CHANGES
from ratelens.sources.store import latest_run, save_parquet
from ratelens.streaming.common import exists, read_stream, run_available, version_dir

# Reference SQL (DuckDB) for the board after all rows have arrived.
BOARD_SQL = f"""
WITH b AS (SELECT appointment_id, arg_max(struct_pack(c := center_id, d := scheduled_date), exported_at) AS v FROM appointments GROUP BY 1),
s AS (SELECT appointment_id, CASE WHEN lower(trim(current_status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(current_status)) END AS status
      FROM ({UPSERT_STATUS_SQL}))
SELECT v.c AS center_id, v.d AS scheduled_date, count(*) AS appointments, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'rescheduled') AS rescheduled, count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE coalesce(status NOT IN ('cancelled', 'rescheduled', 'completed'), true)) AS other,
       {pct_even("count(*) FILTER (WHERE status = 'cancelled')", "count(*)")} AS cancellation_rate_pct
FROM b JOIN s USING (appointment_id) GROUP BY ALL
"""

COUNTED = {"cancelled": "Cancelled", "rescheduled": "Rescheduled", "completed": "Completed"}
_COUNTS = ["appointments", *COUNTED]


def _count(state: DataFrame, *keys: str) -> DataFrame:
    status = status_std("offer.status")
    return state.where(F.col("base").isNotNull()).groupBy(*keys, "base.center_id", "base.scheduled_date").agg(
        F.count("*").alias("appointments"), *(F.count_if(status == value).alias(name) for name, value in COUNTED.items()))


def _board(counts: DataFrame) -> DataFrame:
    sums = counts.groupBy("center_id", "scheduled_date").agg(*(F.sum(name).alias(name) for name in _COUNTS))
    other = F.col("appointments") - sum((F.col(name) for name in COUNTED), F.lit(0))
    return sums.withColumns({"other": other, "cancellation_rate_pct": rate_pct("cancelled", "appointments")})


def center_board(spark: SparkSession, appointments: str, changes: str, out_dir: str, max_files: int | None = None,
                 buckets: int = 64) -> DataFrame:
    """Reads what has arrived of both sources since the last run and returns the board as it stands.

    A change may arrive before its appointment does; it waits in the state. Every board is published as a new run below
    ``<out_dir>/board``, so readers are never disturbed.
    """
    table, counted, board = f"{out_dir}/appointments", f"{out_dir}/counts", f"{out_dir}/board"
    base = F.struct("exported_at", "center_id", "scheduled_date").alias("base")

    def offers(exports: DataFrame, feed: DataFrame) -> DataFrame:
        both = export_offers(exports, base).unionByName(change_offers(feed), allowMissingColumns=True)
        return both.select("appointment_id", "base", "offer", F.pmod(F.xxhash64("appointment_id"), F.lit(buckets)).cast("int").alias("bucket"))

    def replace(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

    def batch(df: DataFrame, batch_id: int) -> None:
        touched = [r["bucket"] for r in df.select("bucket").distinct().collect()]
        if not touched:
            return
        known = [spark.read.schema(df.schema).parquet(table).where(F.col("bucket").isin(touched)).select(df.columns)] if exists(spark, table) else []
        merged = df.union(known[0]) if known else df
        merged = merged.groupBy("appointment_id", "bucket").agg(F.max_by("base", "base.exported_at").alias("base"), F.max_by("offer", "offer").alias("offer"))
        # The table can't be read while its partitions are replaced, so the merged rows are set down first.
        staged = version_dir(f"{out_dir}/staged", batch_id)
        merged.write.mode("overwrite").parquet(staged)
        merged = spark.read.schema(merged.schema).parquet(staged)
        replace(merged, table)
        replace(_count(merged, "bucket"), counted)
        if exists(spark, counted):
            save_parquet(_board(spark.read.parquet(counted)), board)

    stream = offers(read_stream(spark, appointments, APPOINTMENTS, max_files), read_stream(spark, changes, STATUS_CHANGES, max_files))
    run_available(stream.writeStream.foreachBatch(batch), f"{out_dir}/checkpoint")
    latest = latest_run(spark, board)
    empty = _board(_count(offers(spark.createDataFrame([], APPOINTMENTS), spark.createDataFrame([], STATUS_CHANGES))))
    return spark.read.schema(empty.schema).parquet(latest) if latest else empty
