"""Continuous enrichment: raw topic -> 5 s bars per symbol on record time -> enriched topic.

Records are decoded as the processor reads them; records with a null symbol,
price or quantity or an unknown key are written to a quarantine table by a
second, stateless query.  Bars are a watermarked window aggregation in
append mode: a bar is published once, when the watermark passes its window
end, and the checkpoint (state store plus the exactly-once file sink log)
makes a restart neither lose nor repeat a bar.  Records arriving behind the
watermark are dropped by Spark; how many, per batch, is stored beside the bars.

At the end of a finite replay the windows newer than the final watermark are
still open; ``publish_closing_bars`` computes those from the same input in
batch and publishes them, which ends the replay.  A later run leaves them out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradeflow import session
from tradeflow.functions.time import epoch_ms, floor_to
from tradeflow.operators import bars as B
from tradeflow.operators import records as R
from tradeflow.sources import topics as TP
from tradeflow.sources.tables import read_table, stream_stored_table
from tradeflow.streaming.runner import DroppedRows, StreamReport, run_available

WINDOW_MS = 5000


def record_order() -> F.Column:
    """Arrival order inside a bar: aggTradeId, then offset, as one exact DECIMAL(38,0)."""
    return (F.col("agg_trade_id").cast("decimal(38,0)") * F.lit(Decimal(10 ** 19)).cast("decimal(38,0)")
            + F.col("offset").cast("decimal(38,0)")).cast("decimal(38,0)")


def usable() -> F.Column:
    """Records a bar can count: symbol, price and quantity present, no unknown key."""
    return (F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
            & (F.coalesce(F.size("unknown_keys"), F.lit(0)) == 0))


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Decoded records that no bar can count, with the reason."""
    return decoded.where(~usable()).select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"),
        F.coalesce("reject_reason", F.lit("incomplete")).alias("reject_reason"))


def bar_records_with_bucket(bars: DataFrame, topic: str, **headers: F.Column) -> DataFrame:
    """Bars as enriched-topic records; the window start, and other texts if given, travel as record headers."""
    headers = {"bucket_start_ms": F.col("bucket_start_ms").cast("string"), **headers}
    return bars.select(
        F.encode("symbol", "UTF-8").alias("key"),
        F.encode(R.bar_value(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.array(*(F.struct(F.lit(name).alias("key"), F.encode(text, "UTF-8").alias("value"))
                  for name, text in headers.items())).alias("headers"))


def stream_partials(records: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Watermarked partial 5 s bars over a stream of raw-topic records, which may have their watermark already."""
    if watermark_delay:
        records = records.withWatermark("timestamp", watermark_delay)
    decoded = R.decode_trades(records).where(usable())
    windowed = (decoded.withColumn("_order", record_order())
                .groupBy("symbol", F.window("timestamp", f"{WINDOW_MS // 1000} seconds"))
                .agg(*B.partial_aggregates(order="_order")))
    return windowed.withColumn("bucket_start_ms", F.unix_millis(F.col("window.start")))


def to_topic(records: DataFrame, checkpoint: str, path: str | None = None, servers: str | None = None,
             topic: str | None = None) -> DataStreamWriter:
    """Append-mode writer of a stream of topic records: to Kafka with ``servers``, else to the folder ``path``."""
    writer = records.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if servers:
        return writer.format("kafka").options(**TP.kafka_sink_options(servers, topic))
    return writer.format("parquet").option("path", path)


def start_quarantine(records: DataFrame, checkpoint: str, path: str, available_now: bool = False) -> StreamingQuery:
    """Start the stateless query that stores the raw-topic records which no bar can count."""
    writer = (rejected_records(R.decode_trades(records)).writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_enrich(records: DataFrame, *, checkpoint: str, quarantine_path: str,
                 output_path: str | None = None, servers: str | None = None,
                 topic: str = R.ENRICHED_TOPIC, watermark_delay: str = "10 minutes",
                 published: DataFrame | None = None, dropped: DroppedRows | None = None,
                 available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the bar query and the quarantine query over a stream of raw-topic records.

    Bars that ``published`` names were sent outside the stream and are left out.  ``dropped`` stores how many
    records came too late for their bar.
    """
    out = bar_records_with_bucket(B.finish_bars(stream_partials(records, watermark_delay)), topic)
    if published is not None:
        out = without_published(out, published)
    writer = to_topic(out, f"{checkpoint}/bars", output_path, servers, topic)
    writer = writer.trigger(availableNow=True) if available_now else writer
    bars_query = dropped.start(writer) if dropped else writer.start()
    return bars_query, start_quarantine(records, f"{checkpoint}/quarantine", quarantine_path, available_now)


def read_bars(spark: SparkSession, *paths: str) -> DataFrame:
    """Published bar records read back: symbol, bucket and the decoded bar."""
    records = spark.read.schema(PUBLISHED_SCHEMA).parquet(*paths)
    bucket = R.header("bucket_start_ms").cast("bigint")
    decoded = R.decode_bars(records.withColumn("bucket_start_ms", bucket))
    return decoded.select("symbol", "bucket_start_ms", "price", "quantity", "vwap", "total_price",
                          "direction", "window_start", "window_end")


def record_bars(records: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """The same bars as the streams publish, of a table of records."""
    decoded = R.decode_trades(records).where(usable()).withColumn("_order", record_order())
    bucketed = decoded.withColumn("bucket_start_ms", floor_to(epoch_ms("timestamp"), window_ms))
    return B.finish_bars(B.partial_bars(bucketed, order="_order"))


PUBLISHED_SCHEMA = "key binary, value binary, topic string, headers array<struct<key: string, value: binary>>"
BAR_ID = ["key", "headers"]
"""Columns that name a published bar: its symbol and, in the header, its window."""


def without_published(records: DataFrame, published: DataFrame) -> DataFrame:
    """Bar records whose symbol and window ``published`` does not hold."""
    return records.join(published.select(*BAR_ID), BAR_ID, "left_anti").select("key", "value", "topic", "headers")


def closing_bars(spark: SparkSession, target: str) -> DataFrame:
    """Bars that earlier runs with this ``target`` published when their input ended."""
    spark.createDataFrame([], PUBLISHED_SCHEMA).write.mode("append").parquet(f"{target}/closing")
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{target}/closing")


def publish_closing_bars(spark: SparkSession, target: str, stored: DataFrame, clock: str,
                         build: Callable[[DataFrame], DataFrame], topic: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """End a finite replay: publish the bars its stream has left open; return all records in ``target``.

    ``stored`` is the stream's input as a table, ``clock`` its timestamp column, ``build`` makes its bars of
    ``window_ms``.
    """
    streamed = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{target}/bars")
    # The stream closes windows in order of time: all after the last one it sent are open.
    last = streamed.agg(F.max(F.decode(F.col("headers")[0]["value"], "UTF-8").cast("bigint"))).first()[0]
    if last is not None:
        stored = stored.where(F.col(clock) >= F.lit(
            dt.datetime.fromtimestamp((last + window_ms) / 1000, dt.timezone.utc)))
    left = without_published(bar_records_with_bucket(build(stored), topic), closing_bars(spark, target))
    left.write.mode("append").parquet(f"{target}/closing")
    return streamed.unionByName(spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{target}/closing"))


def run_available_pair(bars_query: StreamingQuery, quarantine_query: StreamingQuery) -> StreamReport:
    """Finish both queries of the enrichment; report the bar query."""
    result = run_available(bars_query)
    run_available(quarantine_query)
    return result


def publish_record_bars(spark: SparkSession, arriving: DataFrame, stored: DataFrame, target: str,
                        topic: str = R.ENRICHED_TOPIC, watermark_delay: str = "10 minutes") -> DataFrame:
    """Publish the 5 s bars of all records that have arrived; return every record in ``target`` so far.

    ``arriving`` and ``stored`` are the same records as a stream and as a table.  A later run with the same
    ``target`` continues from the checkpoint and publishes only bars that are new.  Beside ``bars`` and
    ``closing``, ``target`` gets ``quarantine`` and ``dropped`` (rows behind the watermark, per batch).
    """
    dropped = DroppedRows(spark, f"{target}/dropped")
    bars_query, quarantine_query = start_enrich(
        arriving, checkpoint=f"{target}/checkpoint", quarantine_path=f"{target}/quarantine",
        output_path=f"{target}/bars", topic=topic, watermark_delay=watermark_delay,
        published=closing_bars(spark, target), dropped=dropped)
    run_available_pair(bars_query, quarantine_query)
    dropped.wait()
    return publish_closing_bars(spark, target, stored, "timestamp", record_bars, topic)


def enrich_stream(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Run the enrichment over the stored raw topic and return the published bars.

    With the ``target`` folder of an earlier run, only bars that it has not published are added.
    """
    target = target or session.run_dir(spark, "enrich_stream")
    publish_record_bars(spark, stream_stored_table(spark, base_dir, "raw_records"),
                        read_table(spark, base_dir, "raw_records"), target)
    return read_bars(spark, f"{target}/bars", f"{target}/closing")


def stream_trade_bars(trades: DataFrame, watermark_delay: str) -> DataFrame:
    """Watermarked 5 s arrival-time bars over a stream of trade-log rows."""
    windowed = (B.countable_trades(trades)
                .withWatermark("arrival_ts", watermark_delay)
                .groupBy("symbol", F.window("arrival_ts", f"{WINDOW_MS // 1000} seconds"))
                .agg(*B.partial_aggregates()))
    return B.finish_bars(windowed.withColumn("bucket_start_ms", F.unix_millis(F.col("window.start"))))


def start_bar_publisher(trades: DataFrame, *, checkpoint: str, published: DataFrame, output_path: str | None = None,
                        servers: str | None = None, topic: str = R.ENRICHED_TOPIC,
                        watermark_delay: str = "10 minutes", dropped: DroppedRows | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Publish each closed 5 s bar of a trade stream once (append mode, checkpointed).

    Bars that ``published`` names were sent outside the stream and are left out.
    """
    out = without_published(bar_records_with_bucket(stream_trade_bars(trades, watermark_delay), topic), published)
    writer = to_topic(out, checkpoint, output_path, servers, topic)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return dropped.start(writer) if dropped else writer.start()


def publish_trade_bars(spark: SparkSession, arriving: DataFrame, stored: DataFrame, target: str,
                       topic: str = R.ENRICHED_TOPIC, watermark_delay: str = "10 minutes") -> DataFrame:
    """Publish the 5 s bars of all trades that have arrived; return every record in ``target`` so far.

    ``arriving`` and ``stored`` are the same trades as a stream and as a table.  The stream
    publishes the windows that its watermark closes; those still open at the end are computed from the
    table and go to ``target``/closing.  A later run with the same ``target`` continues from the
    checkpoint and leaves those out, so each bar is published once.  Trades of a later run that belong to
    a window already published don't change its record.
    """
    dropped = DroppedRows(spark, f"{target}/dropped")
    run_available(start_bar_publisher(
        arriving, checkpoint=f"{target}/checkpoint", published=closing_bars(spark, target),
        output_path=f"{target}/bars", topic=topic, watermark_delay=watermark_delay, dropped=dropped))
    dropped.wait()
    return publish_closing_bars(spark, target, stored, "arrival_ts", lambda rows: B.trade_bars(rows, WINDOW_MS), topic)


def enriched_topic_sink(spark: SparkSession, base_dir: str, topic: str = R.ENRICHED_TOPIC,
                        watermark_delay: str = "10 minutes", target: str | None = None) -> DataFrame:
    """Publish the 5 s bars of the stored trade log and return the records read back (key, value, topic).

    With the ``target`` folder of an earlier run, only bars that it has not published are added.
    """
    records = publish_trade_bars(spark, stream_stored_table(spark, base_dir, "trade_log"),
                                 read_table(spark, base_dir, "trade_log"),
                                 target or session.run_dir(spark, "enriched_topic_sink"), topic, watermark_delay)
    return records.select("key", "value", "topic")


def enrich_sql(window_ms: int = WINDOW_MS) -> str:
    """DuckDB statement of the bars of ``window_ms`` on record time, in (aggTradeId, offset) order."""
    from tradeflow.plans.bars import bar_sql
    from tradeflow.plans.topics import RAW_DECODED_SQL
    return bar_sql(f'(epoch_us("timestamp") // 1000) // {window_ms} * {window_ms}',
                   where="AND coalesce(len(unknown_keys), 0) = 0",
                   source="(" + RAW_DECODED_SQL + ")",
                   order='CAST(agg_trade_id AS HUGEINT) * 10000000000000000000 + "offset"')


# DuckDB statement of enrich_stream: record-time 5 s bars in (aggTradeId, offset) order.
ENRICH_STREAM_SQL = enrich_sql()
