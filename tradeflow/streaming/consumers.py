"""Streaming consumers of the enriched topic: the market snapshot and price-move alerts."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tradeflow import session
from tradeflow.operators import records as R
from tradeflow.sources.tables import stream_stored_table
from tradeflow.streaming.runner import run_available

SNAPSHOT_FIELDS = ["price", "quantity", "vwap", "total_price", "direction", "window_start", "window_end"]


def start_snapshot(records: DataFrame, *, checkpoint: str, output_path: str,
                   available_now: bool = True) -> StreamingQuery:
    """Update-mode snapshot: each micro-batch writes the symbols whose newest bar changed."""
    latest = R.latest_per_key(records.select("key", "value", "partition", "offset", "timestamp"))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        decoded = R.decode_bars(batch)
        decoded.select(F.col("key").cast("string").alias("symbol"), "offset", *SNAPSHOT_FIELDS) \
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    writer = (latest.writeStream.outputMode("update").foreachBatch(write_updates)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The current snapshot: per symbol, the row of the latest batch that updated it."""
    updates = spark.read.parquet(output_path)
    newest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("batch_id")))
    return updates.withColumn("_n", newest).where("_n = 1").select("symbol", "offset", *SNAPSHOT_FIELDS)


def latest_bar_per_symbol_stream(spark: SparkSession, base_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    target = session.run_dir(spark, "latest_bar_per_symbol")
    records = stream_stored_table(spark, base_dir, "bar_records", max_files_per_trigger)
    run_available(start_snapshot(records, checkpoint=f"{target}/checkpoint", output_path=f"{target}/snapshot"))
    return read_snapshot(spark, f"{target}/snapshot")


ALERT_SCHEMA = ("symbol string, offset bigint, timestamp timestamp, prev_price decimal(18,8), "
                "price decimal(18,8), change double")
ALERT_STATE = "offset bigint, price string"
ALERT_COLUMNS = ["symbol", "offset", "timestamp", "prev_price", "price", "change"]


def alert_function(threshold: float):
    def alerts(key, batches, state):
        rows = pd.concat(list(batches), ignore_index=True).sort_values("offset")
        prev = None
        if state.exists:
            last_offset, last_price = state.get
            prev = None if last_price is None else Decimal(last_price)
        out = []
        for offset, ts, price in zip(rows["offset"], rows["timestamp"], rows["price"]):
            if price is not None and prev is not None and price > 0 and prev > 0:
                change = float(price) / float(prev) - 1.0
                if abs(change) >= threshold:
                    out.append((key[0], int(offset), ts, prev, price, change))
            prev = price
        last = rows.iloc[-1]
        state.update((int(last["offset"]), None if prev is None else str(prev)))
        yield pd.DataFrame(out, columns=ALERT_COLUMNS)
    return alerts


def start_alerts(records: DataFrame, *, checkpoint: str, output_path: str, threshold: float = 0.005,
                 available_now: bool = True) -> StreamingQuery:
    """Alerts emitted once each as records arrive; redeliveries (same key and value
    bytes) are dropped first.  The state keeps 16 bytes of hashes for every bar, so that no
    record is dropped for being late."""
    named = records.withColumn("_key", F.xxhash64("key", "value")).withColumn("_proof", F.xxhash64("value", "key"))
    unique = named.dropDuplicates(["_key", "_proof"]).drop("_key", "_proof")
    decoded = R.decode_bars(unique).select(F.col("key").cast("string").alias("symbol"), "offset",
                                           "timestamp", "price")
    alerts = decoded.groupBy("symbol").applyInPandasWithState(
        alert_function(threshold), ALERT_SCHEMA, ALERT_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = (alerts.writeStream.outputMode("append").format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def price_move_alerts_stream(spark: SparkSession, base_dir: str, threshold: float = 0.005,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    target = session.run_dir(spark, "price_move_alerts")
    records = stream_stored_table(spark, base_dir, "bar_records", max_files_per_trigger)
    run_available(start_alerts(records, checkpoint=f"{target}/checkpoint",
                               output_path=f"{target}/alerts", threshold=threshold))
    return spark.read.parquet(f"{target}/alerts").select(*ALERT_COLUMNS)
