"""A stored table of trade-time 5 s bars kept current by merging hourly arrival batches.

The table stores the mergeable partial bar of each (symbol, bucket) with the
order keys of its first and last trade, partitioned by the UTC hour of the
bucket.  Merging a batch:

1. builds the batch's partial bars (one aggregation of that hour's trades);
2. reads only the folders of the stored hours that the batch touches, unions
   them with the batch and merges by key, which is exact because the partials
   carry their order keys;
3. overwrites just those hours (dynamic partition overwrite: the new files are
   staged and swapped in when the job commits, so the old files stay readable
   for the whole job), stamping them with the batch id.

Batches run in order.  Each stored hour knows the last batch merged into it, and
a batch skips the hours that already have it.  So re-running a processed batch
leaves the table unchanged, and one that died while its hours were swapped in
is completed by running it again.  Late trades land in the bucket of their
trade time and revise that bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import session
from tradeflow.functions.time import HOUR_MS, epoch_ms, floor_to
from tradeflow.operators import bars as B
from tradeflow.sources.tables import trade_log

STATE_COLUMNS = ["symbol", "bucket_start_ms", *B.PARTIAL_COLUMNS]


def batch_partials(trades: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Partial bars on trade time for one batch of trade-log rows."""
    timed = B.countable_trades(trades).where(F.col("trade_ts_ms") != 0)
    bucketed = B.with_bucket(timed, window_ms, clock="trade_ts_ms", clock_is_ms=True)
    return B.partial_bars(bucketed)


def applied_batches(spark: SparkSession, table_path: str) -> dict[int, int]:
    """The last batch merged into each stored hour; empty for a new table."""
    stored = session.read_if_written(spark, table_path)
    if stored is None:
        return {}
    return dict(map(tuple, stored.groupBy("hour_ms").agg(F.max("applied_batch")).collect()))


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: int) -> bool:
    """Merge one batch of trade-log rows into the stored bar table; False if all of it was there."""
    partials = with_hour(batch_partials(batch))
    hours = [r[0] for r in partials.select("hour_ms").distinct().collect()]
    return bool(merge_partials(spark, table_path, partials, hours, batch_id, applied_batches(spark, table_path)))


def with_hour(partials: DataFrame) -> DataFrame:
    return partials.withColumn("hour_ms", floor_to("bucket_start_ms", HOUR_MS))


def merge_partials(spark: SparkSession, table_path: str, partials: DataFrame, hours: list[int],
                   batch_id: int, applied: dict[int, int]) -> list[int]:
    """Merge one batch's partial bars (with their ``hour_ms``) into the stored table.

    ``hours`` are those the batch touches and ``applied`` the last batch of each stored
    hour.  Returns the hours that were rewritten: those that lacked the batch.
    """
    due = [hour for hour in hours if hour not in applied or applied[hour] < batch_id]
    if not due:
        return due
    columns = [*STATE_COLUMNS, "hour_ms"]
    partials = partials.where(F.col("hour_ms").isin(due)).select(*columns)
    stored = [f"{table_path}/hour_ms={hour}" for hour in due if hour in applied]
    if stored:
        existing = spark.read.schema(partials.schema).option("basePath", table_path).parquet(*stored)
        partials = partials.unionByName(existing.select(*columns))
    merged = (B.merge_partial_bars(partials, keys=("symbol", "bucket_start_ms", "hour_ms"))
              .withColumn("applied_batch", F.lit(batch_id).cast("bigint")))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour_ms").parquet(table_path))
    return due


def read_bars(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table as finished bars."""
    return B.finish_bars(spark.read.parquet(table_path).select(*STATE_COLUMNS))


def upsert_bars(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the trade log into a stored bar table in hourly arrival batches, in order,
    and return the table's bars.

    Replaying a whole log, the batches' own aggregations are done in one pass:
    partial bars keyed by arrival hour are written once, partitioned by hour,
    to the run's folder under the checkpoint root, and each batch then reads
    its hour's folder and merges it into the stored bars.
    """
    run = session.run_dir(spark, "upsert_bars")
    table_path = table_path or f"{run}/bars"
    trades = trade_log(spark, base_dir).withColumn("_hour", floor_to(epoch_ms("arrival_ts"), HOUR_MS))
    timed = B.countable_trades(trades).where(F.col("trade_ts_ms") != 0)
    bucketed = B.with_bucket(timed, 5000, clock="trade_ts_ms", clock_is_ms=True)
    with_hour(B.partial_bars(bucketed, keys=("_hour", "symbol", "bucket_start_ms"))) \
        .write.partitionBy("_hour").parquet(f"{run}/hourly_partials")
    hourly = spark.read.parquet(f"{run}/hourly_partials")
    touched = {r["_hour"]: sorted(r["hours"]) for r in
               hourly.groupBy("_hour").agg(F.collect_set("hour_ms").alias("hours")).collect()}
    applied = applied_batches(spark, table_path)
    for hour in sorted(touched):
        batch = hourly.where(F.col("_hour") == hour).drop("_hour")
        applied |= dict.fromkeys(merge_partials(spark, table_path, batch, touched[hour], hour, applied), hour)
    return read_bars(spark, table_path)


def _upsert_sql() -> str:
    from tradeflow.plans.bars import EVENT_TIME_BARS_SQL
    return EVENT_TIME_BARS_SQL


# DuckDB statement of upsert_bars: after all batches the table holds the trade-time bars.
UPSERT_BARS_SQL = _upsert_sql()
