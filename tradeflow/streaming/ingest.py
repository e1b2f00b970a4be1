"""Continuous ingest: landed feed frames -> validated trades -> raw topic, rejects -> quarantine.

Each micro-batch is decoded and validated once; accepted frames are keyed
``symbol:aggTradeId`` and published with the JSON value of the raw topic,
rejected frames are written with their reason to the quarantine table.
Copies of a frame row (same frame_seq) are dropped with the help of a stored set of the frames that earlier
batches have handled: intervals of frame_seq per day of receipt, of which a batch reads only the days of its own
frames (``operators/handled.py``).  However late a frame lands, it is published or quarantined.

Exactly once: on files, each micro-batch's output goes to a folder named by
its batch id and is overwritten if the batch is replayed after a failure;
the checkpoint records which batches are done.  On Kafka the sink is
at-least-once (a replayed batch resends), as Spark's Kafka writer is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow import session
from tradeflow.functions.time import utc_day
from tradeflow.operators import frames as FR
from tradeflow.operators import handled as H
from tradeflow.operators import records as R
from tradeflow.sources import topics as TP
from tradeflow.sources.tables import stream_stored_table
from tradeflow.streaming.runner import StreamReport, run_available

__all__ = ["start_ingest", "read_published", "run_ingest", "ingest_stream", "run_available"]


FEEDS_SCHEMA = "stream string, published long, batch_id long"
QUARANTINE_SCHEMA = "frame_seq long, stream string, received_at timestamp, frame string, reject_reason string, " \
                    "batch_id long"


def feed_ends(quarantined: DataFrame) -> DataFrame:
    """Per feed the first frame that could not be used, with its reason."""
    return quarantined.groupBy("stream").agg(F.min("frame_seq").alias("failed_seq"),
                                             F.min_by("reject_reason", "frame_seq").alias("reject_reason"))


def published_records(accepted: DataFrame, topic: str, headers: tuple[str, ...] = ("frame_seq",)) -> DataFrame:
    """Accepted frames as raw-topic records; the columns that place a frame in its feed travel as record headers."""
    return accepted.select(
        F.encode(R.trade_key(), "UTF-8").alias("key"),
        F.encode(R.trade_value(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.array(*(F.struct(F.lit(name).alias("key"), F.encode(F.col(name).cast("string"), "UTF-8").alias("value"))
                  for name in headers)).alias("headers"))


def start_ingest(frames: DataFrame, *, checkpoint: str, quarantine_path: str,
                 records_path: str | None = None, servers: str | None = None,
                 topic: str = R.RAW_TOPIC, end_failed_feeds: bool = False,
                 available_now: bool = True, trigger_interval: str = "5 seconds") -> StreamingQuery:
    """Start the ingest query over a stream of frames (the feed_frames layout).

    By default a rejected frame is quarantined and its feed goes on.  With ``end_failed_feeds`` it ends
    its feed (``stream``): neither it nor any frame of the feed with a greater frame_seq is published.
    """
    spark = frames.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("day", F.coalesce(utc_day("received_at"), F.lit("1970-01-01").cast("date")))
        days = [row["day"] for row in batch.select("day").distinct().collect()]
        handled = H.valid_intervals(spark, f"{quarantine_path}_handled", days, batch_id)
        checked = FR.decode_and_validate(H.unhandled(batch, handled, "frame_seq")).persist()
        rejected = checked.where(F.col("reject_reason").isNotNull()).select(
            "frame_seq", "stream", "received_at", "frame", "reject_reason")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        sent = F.col("reject_reason").isNull()
        outcome = checked
        if end_failed_feeds:
            quarantined = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
            ended = feed_ends(quarantined.where(F.col("batch_id") <= batch_id))
            outcome = checked.join(ended.select("stream", "failed_seq"), "stream", "left")
            sent = sent & (F.col("failed_seq").isNull() | (F.col("frame_seq") < F.col("failed_seq")))
        outcome = outcome.withColumn("published", sent)
        records = published_records(outcome.where("published").withColumn("received_us", F.unix_micros("received_at")),
                                    topic, ("frame_seq", "received_us"))
        if servers:
            records.write.format("kafka").options(**TP.kafka_sink_options(servers, topic)).save()
        else:
            records.write.mode("overwrite").parquet(f"{records_path}/batch_id={batch_id}")
        outcome.groupBy("stream").agg(F.count_if("published").alias("published")).coalesce(1) \
            .write.mode("overwrite").parquet(f"{quarantine_path}_feeds/batch_id={batch_id}")
        H.add_handled(checked, handled, "frame_seq", f"{quarantine_path}_handled", batch_id)
        checked.unpersist()

    writer = frames.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_published(spark: SparkSession, records_path: str) -> DataFrame:
    """Published records read back and decoded: frame_seq, key and the trade fields."""
    records = spark.read.parquet(records_path)
    decoded = R.decode_trades(records.withColumn("frame_seq", R.header("frame_seq").cast("bigint")))
    return decoded.select("frame_seq", F.col("key").cast("string").alias("key"), "symbol",
                          "agg_trade_id", "price", "quantity", "trade_ts_ms", "buyer_is_maker")


def run_ingest(spark: SparkSession, base_dir: str, target: str | None = None,
               max_files_per_trigger: int | None = None,
               end_failed_feeds: bool = False) -> tuple[str, StreamReport]:
    """Run the ingest over the stored frames to the end of its input; return the output folder."""
    target = target or session.run_dir(spark, "ingest_stream")
    frames = stream_stored_table(spark, base_dir, "feed_frames", max_files_per_trigger)
    query = start_ingest(frames, checkpoint=f"{target}/checkpoint",
                         quarantine_path=f"{target}/quarantine", records_path=f"{target}/records",
                         end_failed_feeds=end_failed_feeds)
    return target, run_available(query)


def ingest_stream(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Ingest every stored frame through the streaming job; return the published trades."""
    target, _ = run_ingest(spark, base_dir, target)
    return read_published(spark, f"{target}/records")


def feed_report(spark: SparkSession, target: str) -> DataFrame:
    """Per feed of an ingest that ends failed feeds: the frame that ended it, if any, and the frames published."""
    feeds = spark.read.schema(FEEDS_SCHEMA).parquet(f"{target}/quarantine_feeds").groupBy("stream").agg(
        F.sum("published").alias("published"))
    ended = feed_ends(spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/quarantine"))
    return feeds.join(ended, "stream", "left").select("stream", "failed_seq", "reject_reason", "published")


def ingest_fail_fast(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the stored frames, ending each feed at its first unusable frame; report where each feed ended.

    With the ``target`` folder of an earlier run, only frames that it has not seen are added.
    """
    target, _ = run_ingest(spark, base_dir, target, end_failed_feeds=True)
    return feed_report(spark, target)


def _ingest_sql() -> str:
    from tradeflow.plans.frames import FRAME_CHECKED_SQL
    return f"""
WITH c AS (SELECT * FROM ({FRAME_CHECKED_SQL}) QUALIFY row_number() OVER (PARTITION BY frame_seq) = 1)
SELECT frame_seq, symbol || ':' || CAST(agg_trade_id AS VARCHAR) AS key, symbol, agg_trade_id,
       price, quantity, trade_ts_ms, buyer_is_maker
FROM c WHERE reject_reason IS NULL
"""


# DuckDB statement of ingest_stream: every accepted frame_seq once, keyed symbol:id.
INGEST_STREAM_SQL = _ingest_sql()


def _fail_fast_sql() -> str:
    from tradeflow.plans.frames import FRAME_CHECKED_SQL
    return f"""
WITH c AS (SELECT * FROM ({FRAME_CHECKED_SQL}) QUALIFY row_number() OVER (PARTITION BY frame_seq) = 1),
f AS (SELECT stream, min(frame_seq) AS failed_seq, arg_min(reject_reason, frame_seq) AS reject_reason
      FROM c WHERE reject_reason IS NOT NULL GROUP BY stream)
SELECT c.stream, f.failed_seq, f.reject_reason,
       count(*) FILTER (WHERE f.failed_seq IS NULL OR c.frame_seq < f.failed_seq) AS published
FROM c LEFT JOIN f ON f.stream = c.stream GROUP BY ALL
"""


# DuckDB statement of ingest_fail_fast.
INGEST_FAIL_FAST_SQL = _fail_fast_sql()
