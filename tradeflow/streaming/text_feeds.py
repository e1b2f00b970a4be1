"""Continuous ingest of feeds captured as text files, one JSON frame a line -> raw topic, rejects -> quarantine.

Each feed has a folder ``stream=<name>``, to which its capture adds (compressed) text files whose names are in order.  A frame's
place in its feed is the number of its line, counted across the feed's files and over all lines.

Lines have no number of their own.  Spark numbers the rows of every stretch of a file that a task reads; the
lines of the stretches before it, in this batch and in earlier ones, are added.  The lines that each feed had after a batch are
stored under the batch's number, so that one that died is run again from the same counts.  On files each
frame is published exactly once; a Kafka sink is at-least-once, as Spark's Kafka writer is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow import session
from tradeflow.operators import frames as FR
from tradeflow.operators import records as R
from tradeflow.sources import topics as TP
from tradeflow.streaming.ingest import published_records

STRETCH = ["stream", "file_name", "file_block_start"]
BROADCAST_STRETCHES = 100_000
"""Most stretches of files (about 200 bytes each) whose line counts are broadcast."""


def stream_text_feeds(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of all feeds under ``folder`` as a stream: frame, stream, and the stretch of the file they lie in."""
    reader = spark.readStream.schema("value string, stream string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("value").alias("frame"), "stream", "_metadata.file_name", "_metadata.file_block_start")


def with_positions(lines: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add each line's ``position`` in its feed, from 1; also the lines of each feed so far.

    ``lines`` has the columns of ``STRETCH`` and ``row``, which rises by one from line to line of a stretch.
    ``before`` has the lines of each feed (stream, lines) in earlier batches.
    """
    stretches = lines.groupBy(*STRETCH).agg(F.min("row").alias("first_row"), F.count("*").alias("lines"))
    ahead = F.sum("lines").over(Window.partitionBy("stream").orderBy(*STRETCH[1:]).rowsBetween(Window.unboundedPreceding, -1))
    stretches = (stretches.withColumn("ahead", F.coalesce(ahead, F.lit(0)))
                 .join(before.withColumnRenamed("lines", "earlier"), "stream", "left")
                 .withColumn("ahead", F.col("ahead") + F.coalesce("earlier", F.lit(0))))
    total = before.union(stretches.select("stream", "lines")).groupBy("stream").agg(F.sum("lines").alias("lines"))
    counted = stretches.select(*STRETCH, "first_row", "ahead")
    if counted.count() <= BROADCAST_STRETCHES:
        counted = F.broadcast(counted)
    placed = lines.join(counted, STRETCH).withColumn("position", F.col("row") - F.col("first_row") + F.col("ahead") + 1)
    return placed.drop("first_row", "ahead", "row"), total


def start_text_ingest(lines: DataFrame, target: str, *, servers: str | None = None, topic: str = R.RAW_TOPIC,
                      available_now: bool = True, trigger_interval: str = "5 seconds") -> StreamingQuery:
    """Start the ingest over a stream of lines, as ``stream_text_feeds`` gives them.

    ``target`` holds the checkpoint, the ``quarantine`` (stream, position, frame, reject_reason), the lines of each feed and,
    without a broker, the published ``records``.
    """
    spark = lines.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = session.read_if_written(spark, f"{target}/lines/{batch_id - 1}")
        if before is None:
            before = spark.createDataFrame([], "stream string, lines long")
        checked = FR.decode_and_validate(batch.withColumn("row", F.monotonically_increasing_id())).persist()
        placed, total = with_positions(checked, before)
        placed.where(F.col("reject_reason").isNotNull()).select("stream", "position", "frame", "reject_reason") \
            .write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}")
        records = published_records(placed.where(F.col("reject_reason").isNull()), topic, ("stream", "position"))
        if servers:
            records.write.format("kafka").options(**TP.kafka_sink_options(servers, topic)).save()
        else:
            records.write.mode("overwrite").parquet(f"{target}/records/batch_id={batch_id}")
        total.coalesce(1).write.mode("overwrite").parquet(f"{target}/lines/{batch_id}")
        checked.unpersist()

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", f"{target}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)).start()


def read_feed_trades(spark: SparkSession, target: str) -> DataFrame:
    """Published trades with their place in their feed."""
    records = spark.read.parquet(f"{target}/records")
    decoded = R.decode_trades(records.withColumns({"stream": R.header("stream"), "position": R.header("position").cast("bigint")}))
    return decoded.select("stream", "position", *FR.DECODED_COLUMNS)
