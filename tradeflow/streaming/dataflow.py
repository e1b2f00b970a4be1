"""The whole dataflow: feed frames -> raw topic -> 5 s bars on the enriched topic, every trade counted once.

Two continuous jobs that share nothing but the raw topic.  The ingest (``ingest``) is at-least-once: after a failure it may
send records again.  The enrichment here therefore keeps one record of each frame_seq, which travels as a header, for as long as
the watermark lets copies count.  A frame that the feed itself sent again has a frame_seq of its own and counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow import session
from tradeflow.operators import bars as B
from tradeflow.operators import records as R
from tradeflow.streaming.enrich import (PUBLISHED_SCHEMA, bar_records_with_bucket, closing_bars, publish_closing_bars,
                                        read_bars, record_bars, stream_partials, to_topic, without_published)
from tradeflow.streaming.ingest import run_ingest
from tradeflow.streaming.runner import DroppedRows, run_available

TOPIC_FILES = PUBLISHED_SCHEMA + ", batch_id long"


def stream_published(spark: SparkSession, path: str) -> DataFrame:
    """The records that an ingest publishes to files, as a stream.

    An ingest batch that is run again replaces its files by others with the same records, so a missing file is no loss.
    """
    return spark.readStream.schema(TOPIC_FILES).option("ignoreMissingFiles", "true").parquet(path)


def on_frame_time(records: DataFrame) -> DataFrame:
    """Published records with the time at which their frame was received, and its frame_seq as their order."""
    return records.select("key", "value", R.header("frame_seq").cast("bigint").alias("offset"),
                          F.timestamp_micros(R.header("received_us").cast("bigint")).alias("timestamp"))


def start_frame_bars(records: DataFrame, target: str, *, servers: str | None = None, topic: str = R.ENRICHED_TOPIC,
                     watermark_delay: str = "20 minutes", dropped: DroppedRows | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Start the enrichment over a stream of published records, with their headers.

    ``target`` holds the checkpoint and, without a broker, the published ``bars``.
    """
    once = (on_frame_time(records).withWatermark("timestamp", watermark_delay)
            .dropDuplicatesWithinWatermark(["offset"]))
    bars = bar_records_with_bucket(B.finish_bars(stream_partials(once)), topic)
    bars = without_published(bars, closing_bars(records.sparkSession, target))
    writer = to_topic(bars, f"{target}/checkpoint", f"{target}/bars", servers, topic)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return dropped.start(writer) if dropped else writer.start()


def publish_frame_bars(spark: SparkSession, topic_path: str, target: str) -> DataFrame:
    """Publish the bars of all records on a file-backed raw topic, to the last window; return those in ``target``."""
    dropped = DroppedRows(spark, f"{target}/dropped")
    run_available(start_frame_bars(stream_published(spark, topic_path), target, dropped=dropped, available_now=True))
    dropped.wait()
    stored = on_frame_time(spark.read.schema(TOPIC_FILES).parquet(topic_path)).dropDuplicates(["offset"])
    publish_closing_bars(spark, target, stored, "timestamp", record_bars, R.ENRICHED_TOPIC)
    return read_bars(spark, f"{target}/bars", f"{target}/closing")


def feed_to_bars(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Run both jobs over the stored frames; return the published 5 s bars, on the time of receipt."""
    target = target or session.run_dir(spark, "feed_to_bars")
    run_ingest(spark, base_dir, f"{target}/feed")
    return publish_frame_bars(spark, f"{target}/feed/records", f"{target}/enriched")


def _feed_to_bars_sql() -> str:
    from tradeflow.plans.bars import bar_sql
    from tradeflow.plans.frames import FRAME_CHECKED_SQL
    return bar_sql("(epoch_us(received_at) // 1000) // 5000 * 5000", source=f"""(
SELECT * FROM ({FRAME_CHECKED_SQL}) WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY frame_seq) = 1)""",
                   order="CAST(agg_trade_id AS HUGEINT) * 10000000000000000000 + frame_seq")


# DuckDB statement of feed_to_bars.
FEED_TO_BARS_SQL = _feed_to_bars_sql()
