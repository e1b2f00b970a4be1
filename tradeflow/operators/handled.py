"""Which numbered rows a job has handled, kept as intervals of numbers.

A feed numbers its frames in the order of receipt, so what has been handled of a day is a few long intervals, however many
frames it had.  The set is a table partitioned by day; a batch reads and rewrites only the days that its rows belong to.

Each day has two slots.  A batch writes the day's new intervals to the slot that does not hold the valid ones, so
these survive if the batch dies, and the batch can be run again from them.  A slot names the batch that wrote it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK = 2 ** 17
"""Numbers per chunk.  Intervals end at chunk borders, so that chunks of one day can be merged by different tasks."""

SCHEMA = "chunk long, low long, high long, batch_id long, day date, slot int"


def valid_intervals(spark: SparkSession, path: str, days: list[dt.date], batch_id: int) -> DataFrame:
    """Intervals that batches before ``batch_id`` have handled on ``days``.

    The days are literals: only their partitions are read.
    """
    spark.createDataFrame([], SCHEMA).write.mode("append").partitionBy("day", "slot").parquet(path)
    stored = spark.read.schema(SCHEMA).parquet(path).where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
    newest = F.max("batch_id").over(Window.partitionBy("day", "chunk"))
    return stored.withColumn("newest", newest).where("batch_id = newest").drop("newest")


def unhandled(rows: DataFrame, handled: DataFrame, number: str) -> DataFrame:
    """The rows whose ``number`` lies in no interval of its ``day``, each number once.

    Rows and intervals are read together in order of number, so many gaps cost no more than few.
    """
    numbered = rows.withColumn("chunk", F.floor(F.col(number) / CHUNK)).withColumn("low", F.col(number))
    both = numbered.unionByName(handled.select("day", "chunk", "low", "high"), allowMissingColumns=True)
    order = Window.partitionBy("day", "chunk").orderBy("low", F.desc_nulls_last("high"))
    reached = F.coalesce(F.max("high").over(order.rowsBetween(Window.unboundedPreceding, 0)) >= F.col("low"), F.lit(False))
    repeated = F.lag("low").over(order).eqNullSafe(F.col("low")) & F.col("low").isNotNull()
    return (both.withColumn("old", reached | repeated).where("not old and high is null").select(*rows.columns))


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """(day, chunk, low, high) with touching and overlapping intervals of a chunk merged."""
    order = Window.partitionBy("day", "chunk").orderBy("low", "high")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn("starts", F.coalesce(F.col("low") > before + 1, F.lit(True)).cast("int"))
    return (starts.withColumn("interval", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("day", "chunk", "interval").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .drop("interval"))


def add_handled(rows: DataFrame, handled: DataFrame, number: str, path: str, batch_id: int) -> None:
    """Store the intervals of the days of ``rows`` with the numbers of ``rows`` added to the ``handled`` ones."""
    new = rows.where(F.col(number).isNotNull()).select(
        "day", F.floor(F.col(number) / CHUNK).alias("chunk"), F.col(number).alias("low"), F.col(number).alias("high"))
    slots = handled.groupBy("day").agg((1 - F.max("slot")).alias("slot"))
    merged = merge_intervals(new.union(handled.select("day", "chunk", "low", "high")))
    (merged.join(slots, "day", "left").select("chunk", "low", "high", F.lit(batch_id).cast("long").alias("batch_id"),
                                              "day", F.coalesce("slot", F.lit(0)).alias("slot"))
     .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "slot").parquet(path))
