"""Wall-clock enrichment: raw topic -> 5 s bars on the clock of the run -> enriched topic.

A record belongs to the 5 s of wall-clock time in which the job takes it in.  Every record of a micro-batch is stamped
with the batch's own time, which serves as event time: a watermark closes the windows and Spark's state store
keeps the open ones.  A stream of clock ticks beside the records moves the watermark on while the input is idle, so a bar is
published when its window's time has passed, even if no more records arrive.

Spark logs a batch's time with its offsets.  A batch that died is run again with the same records and the same
time, and so gives the same windows.  On files each bar is published exactly once; a Kafka sink is at-least-once,
as Spark's Kafka writer is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow import schemas, session
from tradeflow.operators import bars as B
from tradeflow.operators import records as R
from tradeflow.sources.tables import stream_stored_table
from tradeflow.streaming.enrich import (WINDOW_MS, bar_records_with_bucket, read_bars, record_order, start_quarantine,
                                        to_topic, usable)
from tradeflow.streaming.runner import event_ms

TICKS = "RateStream"
"""How progress events name the source of clock ticks."""


def wall_clock_bars(records: DataFrame, clock_tolerance: str = "1 second") -> DataFrame:
    """Bars over a stream of raw-topic records, by symbol and the window in which the job takes a record in.

    (aggTradeId, offset) orders the records of a window.  A window closes ``clock_tolerance`` after its end: should
    the clock be set back by more than that, also by a restart on another machine, Spark drops records until it
    has caught up.
    """
    ticks = records.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    trades = R.decode_trades(records).where(usable()).select(
        "symbol", "price", "quantity", "trade_ts_ms", "buyer_is_maker", record_order().alias("_order"))
    rows = trades.unionByName(ticks.select(F.lit(None).cast("string").alias("symbol")), allowMissingColumns=True)
    windowed = (rows.withColumn("taken_in", F.current_timestamp()).withWatermark("taken_in", clock_tolerance)
                .groupBy("symbol", F.window("taken_in", f"{WINDOW_MS // 1000} seconds"))
                .agg(*B.partial_aggregates(order="_order"), F.count("price").alias("trades")))
    # Ticks are told from trades only here: a filter on the symbol would be applied before the watermark sees them.
    return B.finish_bars(windowed.where("trades > 0").withColumn("bucket_start_ms", F.unix_millis(F.col("window.start"))))


def start_wall_clock(records: DataFrame, *, checkpoint: str, quarantine_path: str, output_path: str | None = None,
                     servers: str | None = None, topic: str = R.ENRICHED_TOPIC, clock_tolerance: str = "1 second",
                     trigger_interval: str = "1 second") -> tuple[StreamingQuery, StreamingQuery]:
    """Start the bar query and the quarantine query over a stream of raw-topic records.  Both run until stopped."""
    bars = bar_records_with_bucket(wall_clock_bars(records, clock_tolerance), topic)
    writer = to_topic(bars, f"{checkpoint}/bars", output_path, servers, topic)
    return (writer.trigger(processingTime=trigger_interval).start(),
            start_quarantine(records, f"{checkpoint}/quarantine", quarantine_path))


def wait_for_last_window(query: StreamingQuery) -> None:
    """Wait until a wall-clock query has read all its input and published every window, however long that takes.

    Windows may be open from before the start too, so at least the present one has to pass.
    """
    seen, last_stamp = -1, None
    while query.isActive:
        for batch in query.recentProgress:
            if batch["batchId"] <= seen:
                continue
            seen, times = batch["batchId"], batch["eventTime"]
            records = sum(s["numInputRows"] for s in batch["sources"] if not s["description"].startswith(TICKS))
            if records or last_stamp is None:
                last_stamp = event_ms(times.get("max"))
            elif event_ms(times["watermark"]) >= last_stamp - last_stamp % WINDOW_MS + WINDOW_MS:
                return
        query.awaitTermination(0.2)
    if query.exception() is not None:
        raise query.exception()


def run_to_end(records: DataFrame, target: str, topic: str = R.ENRICHED_TOPIC) -> None:
    """Run until all input is read and every window is published; ``target`` gets ``bars`` and ``quarantine``."""
    bars, quarantine = start_wall_clock(records, checkpoint=f"{target}/checkpoint", quarantine_path=f"{target}/quarantine",
                                        output_path=f"{target}/bars", topic=topic)
    try:
        wait_for_last_window(bars)
        quarantine.processAllAvailable()
    finally:
        bars.stop()
        quarantine.stop()


def processing_time_bars(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish wall-clock bars of the stored raw topic; return them as read back from the enriched topic.

    With the ``target`` folder of an earlier run, the job continues where that run stopped.
    """
    target = target or session.run_dir(spark, "wall_clock")
    run_to_end(stream_stored_table(spark, base_dir, "raw_records"), target)
    return read_bars(spark, f"{target}/bars")


def wall_clock_enrich(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish wall-clock bars of the stored raw topic and sum them up per symbol.

    Which window a trade falls in depends on the clock; a symbol's sums over all its bars do not.
    """
    return processing_time_bars(spark, base_dir, target).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.sum("quantity").cast("decimal(38,8)").alias("quantity"),
        F.sum("total_price").cast(schemas.NOTIONAL).alias("total_price"))
