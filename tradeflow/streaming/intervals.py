"""Bars of several intervals from one read of the raw topic, each interval on a topic of its own.

The raw topic feeds the 5 s bars, these feed the one-minute bars, and those the hourly ones: a chain of queries,
each a watermarked window aggregation that reads the records which the one before it publishes.  A record carries, in
a header, what its bar's JSON value lacks to be merged exactly: the volumes of both sides and the order of the first and last
trade.  So a coarser bar equals one built from the trades themselves, while its query reads a few bars instead of all trades.

A query publishes windows in order of time.  The next one can therefore close a window as soon as it has seen a later bar,
and only the first query can find records too late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow import schemas, session
from tradeflow.operators import bars as B
from tradeflow.operators import records as R
from tradeflow.sources import topics as TP
from tradeflow.sources.tables import read_table, stream_stored_table
from tradeflow.streaming.enrich import (PUBLISHED_SCHEMA, bar_records_with_bucket, enrich_sql,
                                        publish_closing_bars, read_bars, record_bars, start_quarantine, stream_partials,
                                        to_topic)
from tradeflow.streaming.runner import DroppedRows, run_available

INTERVALS_MS = (5_000, 60_000, 3_600_000)
"""Window sizes, each a multiple of the one before it; the first is that of the bars on record time."""
STATE = ["buy_volume", "sell_volume", "first_seq", "last_seq"]
STATE_SCHEMA = "buy_volume {0}, sell_volume {0}, first_seq decimal(38,0), last_seq decimal(38,0)".format(
    schemas.VOLUME.simpleString())


def interval_topic(topic: str, window_ms: int) -> str:
    return f"{topic}.{window_ms // 1000}s"


def mergeable_records(partials: DataFrame, topic: str) -> DataFrame:
    """Partial bars as bar records that can be merged into coarser ones."""
    state = F.to_json(F.struct(*STATE))
    bars = B.finish_bars(partials.withColumn("state", state), (*B.BAR_KEYS, "state"))
    return bar_records_with_bucket(bars, topic, state=F.col("state"))


def coarser_partials(records: DataFrame, window_ms: int) -> DataFrame:
    """Partial bars of ``window_ms`` from a stream of mergeable records of finer ones."""
    finer = (R.decode_bars(records.withColumn("finer", F.timestamp_millis(R.header("bucket_start_ms").cast("bigint")))
                           .withColumn("state", F.from_json(R.header("state"), STATE_SCHEMA)))
             .select("finer", "symbol", "price", "quantity", "total_price", "window_start", "window_end", "state.*"))
    return (finer.withWatermark("finer", "0 seconds")
            .groupBy("symbol", F.window("finer", f"{window_ms} milliseconds")).agg(*B.merge_aggregates())
            .withColumn("bucket_start_ms", F.unix_millis(F.col("window.start"))))


def start_intervals(records: DataFrame, *, target: str, servers: str | None = None, topic: str = R.ENRICHED_TOPIC,
                    intervals_ms: tuple[int, ...] = INTERVALS_MS, watermark_delay: str = "10 minutes",
                    available_now: bool = False) -> list[StreamingQuery]:
    """Start the chain over a stream of raw-topic records: a query per interval, and the one for the quarantine.

    ``target`` holds the checkpoints, the quarantine, per interval the rows ``dropped`` behind the watermark and, without a
    broker, the published ``bars``.  Only complete windows are published, however often the queries are stopped and
    started again.  With ``available_now`` each query runs to the end of its input before the next one starts.
    """
    spark = records.sparkSession
    queries = [start_quarantine(records, f"{target}/checkpoint/quarantine", f"{target}/quarantine", available_now)]
    for finer_ms, window_ms in zip((None, *intervals_ms), intervals_ms):
        if finer_ms is None:
            partials = stream_partials(records, watermark_delay)
        elif servers:
            partials = coarser_partials(TP.stream_topic(spark, servers=servers, topic=interval_topic(topic, finer_ms),
                                                        headers=True), window_ms)
        else:
            partials = coarser_partials(spark.readStream.schema(PUBLISHED_SCHEMA).parquet(f"{target}/{finer_ms}/bars"), window_ms)
        name = interval_topic(topic, window_ms)
        writer = to_topic(mergeable_records(partials, name), f"{target}/checkpoint/{window_ms}",
                          f"{target}/{window_ms}/bars", servers, name)
        dropped = DroppedRows(spark, f"{target}/{window_ms}/dropped")
        queries.append(dropped.start(writer.trigger(availableNow=True) if available_now else writer))
        if available_now:
            run_available(queries[-1])
            dropped.wait()
    return queries


def end_intervals(spark: SparkSession, stored: DataFrame, target: str, topic: str = R.ENRICHED_TOPIC,
                  intervals_ms: tuple[int, ...] = INTERVALS_MS) -> None:
    """The input has ended: publish the windows that are still open, from ``stored``, the input as a table.

    Doing it again publishes nothing more.  The chain is not to be continued afterwards.
    """
    for window_ms in intervals_ms:
        publish_closing_bars(spark, f"{target}/{window_ms}", stored, "timestamp",
                             lambda rows: record_bars(rows, window_ms), interval_topic(topic, window_ms), window_ms)


def read_intervals(spark: SparkSession, target: str, intervals_ms: tuple[int, ...] = INTERVALS_MS) -> DataFrame:
    """All published bars with their ``window_ms``."""
    return reduce(DataFrame.unionByName, (
        read_bars(spark, f"{target}/{window_ms}/bars", f"{target}/{window_ms}/closing")
        .select(F.lit(window_ms).cast("bigint").alias("window_ms"), "*") for window_ms in intervals_ms))


def enrich_intervals(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish the 5 s, one-minute and hourly bars of the stored raw topic, on record time, and return them."""
    target = target or session.run_dir(spark, "enrich_intervals")
    for query in start_intervals(stream_stored_table(spark, base_dir, "raw_records"), target=target, available_now=True):
        run_available(query)
    end_intervals(spark, read_table(spark, base_dir, "raw_records"), target)
    return read_intervals(spark, target)


# DuckDB statement of enrich_intervals.
ENRICH_INTERVALS_SQL = " UNION ALL ".join(
    f"SELECT CAST({window_ms} AS BIGINT) AS window_ms, * FROM ({enrich_sql(window_ms)})" for window_ms in INTERVALS_MS)
