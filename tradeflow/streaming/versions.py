"""A stored trade table kept current from the raw topic, with every correction as a dated version.

The table holds, per key, the records that changed something: the first one, those whose values differ from the record
before, and deletions (null values).  It is partitioned by buckets of keys.  A batch is merged by reading the buckets that it
touches, adding its records in offset order, keeping what is a change, and swapping the new files in when the job
commits.  Merging records that are there already changes nothing, so a batch may be run again at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow import schemas, session
from tradeflow.operators import records as R
from tradeflow.sources.tables import stream_stored_table
from tradeflow.streaming.runner import run_available

VALUES = ["symbol", "agg_trade_id", "price", "quantity", "trade_ts_ms", "buyer_is_maker"]
SCHEMA = (f"key binary, offset long, timestamp timestamp, deleted boolean, symbol string, agg_trade_id long, "
          f"price {schemas.PRICE.simpleString()}, quantity {schemas.QUANTITY.simpleString()}, trade_ts_ms long, "
          "buyer_is_maker boolean, bucket int")
BUCKETS = 256
"""Parts of a new table.  A bucket is the least that a batch rewrites, so large tables want more."""


def changes(records: DataFrame) -> DataFrame:
    """The records that open a version of their key or delete it, in offset order.

    A key's first record opens one unless it is a deletion; redeliveries of the same values open none.
    """
    before = Window.partitionBy("bucket", "key").orderBy("offset")
    state = F.when(~F.col("deleted"), F.struct(*VALUES))
    return records.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(before))).where("_changed").drop("_changed")


def merge_records(spark: SparkSession, path: str, records: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge raw-topic records into the table at ``path``.

    The records of a key must come in offset order from batch to batch, as a topic delivers them.  Records that
    the enrichment would reject are left out.
    """
    decoded = R.decode_trades(records).withColumn("deleted", F.col("value").isNull()).where("deleted or reject_reason is null")
    new = decoded.select("key", "offset", "timestamp", "deleted", *VALUES,
                         F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int").alias("bucket")).persist()
    touched = [row["bucket"] for row in new.select("bucket").distinct().collect()]
    spark.createDataFrame([], SCHEMA).write.mode("append").partitionBy("bucket").parquet(path)
    stored = spark.read.schema(SCHEMA).parquet(path).where(F.col("bucket").isin(touched))
    (changes(stored.unionByName(new)).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
    new.unpersist()


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every trade: its number, its values, and from when to when they held (null: still)."""
    in_order = Window.partitionBy("bucket", "key").orderBy("offset")
    dated = (spark.read.schema(SCHEMA).parquet(path).withColumn("valid_to", F.lead("timestamp").over(in_order))
             .withColumn("version", F.count_if(~F.col("deleted")).over(in_order)))
    return dated.where(~F.col("deleted")).select(F.col("key").cast("string").alias("key"), "version", *VALUES,
                                                 F.col("timestamp").alias("valid_from"), "valid_to")


def start_versions(records: DataFrame, *, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``path`` current from a stream of raw-topic records."""
    writer = (records.writeStream.foreachBatch(lambda batch, _: merge_records(batch.sparkSession, path, batch))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def trade_versions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Take the stored raw topic into a versioned trade table; return all versions."""
    target = target or session.run_dir(spark, "trade_versions")
    run_available(start_versions(stream_stored_table(spark, base_dir, "raw_records"), path=f"{target}/trades",
                                 checkpoint=f"{target}/checkpoint"))
    return read_versions(spark, f"{target}/trades")


def _versions_sql() -> str:
    from tradeflow.plans.topics import RAW_CHECKED_SQL
    values = ", ".join(VALUES)
    return f"""
WITH r AS (SELECT *, ROW({values}) AS now FROM ({RAW_CHECKED_SQL}) WHERE reject_reason IS NULL),
b AS (SELECT *, lag(now) OVER k AS before, lag("offset") OVER k AS earlier FROM r WINDOW k AS (PARTITION BY key ORDER BY "offset")),
c AS (SELECT * FROM b WHERE earlier IS NULL OR before IS DISTINCT FROM now)
SELECT decode(key) AS key, row_number() OVER k AS version, {values}, "timestamp" AS valid_from,
       lead("timestamp") OVER k AS valid_to
FROM c WINDOW k AS (PARTITION BY key ORDER BY "offset")
"""


# DuckDB statement of trade_versions.
TRADE_VERSIONS_SQL = _versions_sql()
