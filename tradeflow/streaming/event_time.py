"""Streaming trade-time bars with a watermark.

Trades are bucketed on their trade time; a window closes (and its bar is
appended) when the watermark, the greatest trade time seen minus the
allowed delay, passes its end.  Later trades for a closed window are dropped
by Spark; how many, per batch, is stored beside the bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow import session
from tradeflow.operators import bars as B
from tradeflow.sources.tables import stream_stored_table
from tradeflow.streaming.runner import DroppedRows, StreamReport, run_available


def stream_event_time_bars(trades: DataFrame, delay: str, window_ms: int = 5000) -> DataFrame:
    timed = (B.countable_trades(trades).where(F.col("trade_ts_ms") != 0)
             .withColumn("event_ts", F.timestamp_millis("trade_ts_ms")))
    windowed = (timed.withWatermark("event_ts", delay)
                .groupBy("symbol", F.window("event_ts", f"{window_ms} milliseconds"))
                .agg(*B.partial_aggregates()))
    return B.finish_bars(windowed.withColumn("bucket_start_ms", F.unix_millis(F.col("window.start"))))


def start_event_time_bars(trades: DataFrame, *, checkpoint: str, output_path: str,
                          delay: str = "10 seconds", dropped: DroppedRows | None = None) -> StreamingQuery:
    bars = stream_event_time_bars(trades, delay)
    writer = (bars.writeStream.outputMode("append").format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return dropped.start(writer) if dropped else writer.start()


def run_event_time_bars(spark: SparkSession, base_dir: str, delay: str = "10 seconds",
                        max_files_per_trigger: int | None = None) -> tuple[str, StreamReport]:
    target = session.run_dir(spark, "event_time_bars_watermarked")
    trades = stream_stored_table(spark, base_dir, "trade_log", max_files_per_trigger)
    dropped = DroppedRows(spark, f"{target}/dropped")
    result = run_available(start_event_time_bars(trades, checkpoint=f"{target}/checkpoint",
                                                 output_path=f"{target}/bars", delay=delay, dropped=dropped))
    dropped.wait()
    return target, result


def event_time_bars_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the watermarked trade-time bars over the stored trade log; return the closed bars."""
    target, _ = run_event_time_bars(spark, base_dir)
    return spark.read.parquet(f"{target}/bars")
