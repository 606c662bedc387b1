"""The streaming jobs.

* ``ingest_export_lines``: each micro-batch of raw lines is classified once, like
  the batch ingest; valid and invalid lines go to ``kind=<kind>/batch=<id>``
  partitions that a replayed batch overwrites, so each line lands exactly once.
* ``status_upsert``: each batch of changes is merged into the partitions of the
  current-status table that it touches, by the same associative reduction as the
  batch upsert, so a replay changes nothing.
* ``running_rates``: a streaming aggregation whose running totals live in the
  state store of the checkpoint; the whole (small) result is republished after
  each batch.
* ``daily_cancellations``: each batch stores its cancellations by day of change and
  counts the days it touched anew from all that is stored. The stream keeps no
  state, so no change is too old for it and files may arrive in any order.
* ``segment_refresh``: the segment cube as a streaming aggregation, republished
  after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.columns import is_cancelled, is_cancelled_loose, rate_pct, utc_date
from ratelens.operators import changes, exports
from ratelens.plans.cube import CUBE_KEYS, segment_cube
from ratelens.functions.sql_text import CANCEL01, pct_even
from ratelens.schema import APPOINTMENTS, EXPORT_LINES, STATUS_CHANGES
from ratelens.streaming.common import exists, read_stream, run_available, version_dir


# Reference SQL (DuckDB) for the final tables of the two counting streams.
RUNNING_RATES_SQL = f"""
SELECT service_center, COUNT(*) AS n, CAST(SUM({CANCEL01}) AS BIGINT) AS n_cancelled,
       {pct_even(f'SUM({CANCEL01})', 'COUNT(*)')} AS cancellation_rate_pct
FROM appointments WHERE service_center IS NOT NULL GROUP BY 1
"""

DAILY_CANCELLATIONS_SQL = """
WITH d AS (SELECT DISTINCT change_id, changed_at, received_at FROM status_changes
           WHERE lower(trim(status)) IN ('cancelled', 'canceled'))
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_date,
       CAST(count_if(received_at <= changed_at + INTERVAL 7 DAY) AS BIGINT) AS cancellations,
       CAST(count_if(received_at > changed_at + INTERVAL 7 DAY) AS BIGINT) AS late_dropped
FROM d GROUP BY 1
"""


def _write_partition(df: DataFrame, path: str, batch_id: int, *above: str) -> None:
    """Writes one batch as partition ``batch=<id>``, below those of ``above``; a replay of the batch replaces only it."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*above, "batch").parquet(path))


def ingest_export_lines(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Streams raw export lines into ``<out_dir>/lines``, partitioned by kind and batch; returns the valid rows."""
    path = f"{out_dir}/lines"

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_partition(exports.classify_lines(exports.data_lines(df)), path, batch_id, "kind")

    stream = read_stream(spark, source, EXPORT_LINES, max_files)
    run_available(stream.writeStream.foreachBatch(batch), f"{out_dir}/checkpoint")
    schema = exports.classify_lines(spark.createDataFrame([], EXPORT_LINES)).schema
    return exports.parsed_rows(spark.read.schema(schema).parquet(path))


def status_upsert(spark: SparkSession, appointments: DataFrame, source: str, out_dir: str,
                  max_files: int | None = None, buckets: int = 64) -> DataFrame:
    """Streams status changes into the current-status table, which is partitioned by a hash of the appointment.

    A batch rewrites only the partitions that it has changes for. Merging is idempotent, so a batch that is
    replayed after a crash, even halfway through its partitions, leaves the same table.
    """
    table, staged, orphans = f"{out_dir}/current_status", f"{out_dir}/staged", f"{out_dir}/orphans"
    bucket = F.pmod(F.xxhash64("appointment_id"), F.lit(buckets)).cast("int")

    def write(df: DataFrame, replaced: str) -> None:
        (df.withColumn("bucket", bucket).write.mode("overwrite").option("partitionOverwriteMode", replaced)
         .partitionBy("bucket").parquet(table))

    def current() -> DataFrame:
        # Only a static write, as of the first load, leaves the success mark.
        if not exists(spark, f"{table}/_SUCCESS"):
            write(changes.resolve_offers(changes.export_offers(appointments)), "static")
        return spark.read.parquet(table)

    def batch(df: DataFrame, batch_id: int) -> None:
        touched = [r["b"] for r in df.select(bucket.alias("b")).distinct().collect()]
        known = current().where(F.col("bucket").isin(touched))
        _write_partition(changes.orphan_changes(df, known), orphans, batch_id)
        merged = changes.merge_status(known, df)
        # The table can't be read while its partitions are replaced, so the merged rows are set down first.
        merged.write.mode("overwrite").parquet(version_dir(staged, batch_id))
        write(spark.read.schema(merged.schema).parquet(version_dir(staged, batch_id)), "dynamic")

    stream = read_stream(spark, source, STATUS_CHANGES, max_files)
    run_available(stream.writeStream.foreachBatch(batch), f"{out_dir}/checkpoint")
    return current().drop("bucket")


def _republish(path: str):
    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return batch


def running_rates(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Running rows, cancellations and rounded rate per non-null center, republished per batch."""
    table = f"{out_dir}/rates"
    stream = read_stream(spark, source, APPOINTMENTS, max_files)
    agg = (stream.where(F.col("service_center").isNotNull()).groupBy("service_center")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_cancelled()).alias("n_cancelled")))
    agg = agg.withColumn("cancellation_rate_pct", rate_pct("n_cancelled", "n"))
    run_available(agg.writeStream.outputMode("complete").foreachBatch(_republish(table)), f"{out_dir}/checkpoint")
    return spark.read.parquet(table).orderBy("service_center")


DAILY_SCHEMA = "cancellations bigint, late_dropped bigint, change_date date"


def daily_cancellations(spark: SparkSession, source: str, out_dir: str, lateness_days: int = 7,
                        max_files: int | None = None) -> DataFrame:
    """Cancellations per UTC day of change, on time within ``lateness_days``, and late ones, in any order of arrival.

    ``<out_dir>/changes`` holds every cancellation by whether it was late and by day, so ``late=true`` is the side
    output of late ones. A batch recounts only the days that it brought changes for.
    """
    stored, daily = f"{out_dir}/changes", f"{out_dir}/daily"
    late = F.col("received_at") > F.col("changed_at") + F.expr(f"INTERVAL {lateness_days} DAYS")

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = (df.where(is_cancelled_loose("status"))
                .select("*", late.alias("late"), utc_date("changed_at").alias("change_date")))
        days = [r["change_date"] for r in rows.select("change_date").distinct().collect()]
        if not days:
            return
        _write_partition(rows, stored, batch_id, "late", "change_date")
        # A replayed change counts once, and as on time if any of its copies was.
        seen = (spark.read.schema(rows.schema).parquet(stored).where(F.col("change_date").isin(days))
                .groupBy("change_date", "change_id").agg(F.min("late").alias("late")))
        counts = seen.groupBy("change_date").agg(F.count_if(~F.col("late")).alias("cancellations"),
                                                 F.count_if("late").alias("late_dropped"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("change_date").parquet(daily))

    stream = read_stream(spark, source, STATUS_CHANGES, max_files)
    run_available(stream.writeStream.foreachBatch(batch), f"{out_dir}/checkpoint")
    if not exists(spark, daily):
        return spark.createDataFrame([], DAILY_SCHEMA).select("change_date", "cancellations", "late_dropped")
    return (spark.read.schema(DAILY_SCHEMA).parquet(daily)
            .select("change_date", "cancellations", "late_dropped").orderBy("change_date"))


def segment_refresh(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """The segment cube kept current by a streaming aggregation; returns the persisted cube."""
    table = f"{out_dir}/cube"
    stream = read_stream(spark, source, APPOINTMENTS, max_files)
    run_available(segment_cube(stream).writeStream.outputMode("complete").foreachBatch(_republish(table)),
                  f"{out_dir}/checkpoint")
    return spark.read.parquet(table).select(*CUBE_KEYS, "n", "n_cancelled", "util_sum", "util_count")
