"""Jobs over stored partial bars (several shards per symbol and 5 s window)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.time import DAY_MS, floor_to
from tradeflow.operators import bars as B
from tradeflow.sources.tables import partial_bars


def unique_shards(shards: DataFrame) -> DataFrame:
    """Rows with the same shard_id are exact copies: keep one (a distinct over all
    columns, which stays a hash aggregate)."""
    return shards.distinct()


def merge_partial_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combine the stored shards of each symbol and 5 s window into final bars."""
    return B.finish_bars(B.merge_stored_shards(unique_shards(partial_bars(spark, base_dir))))


def daily_partial_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll stored shards up to one bar per symbol and UTC day (day_start_ms)."""
    shards = unique_shards(partial_bars(spark, base_dir)).withColumn(
        "bucket_start_ms", floor_to("bucket_start_ms", DAY_MS))
    daily = B.finish_bars(B.merge_stored_shards(shards))
    return daily.withColumnRenamed("bucket_start_ms", "day_start_ms")


SHARD_REJECT_REASONS = ["side_mismatch", "no_price", "no_seq"]


def with_shard_defect(shards: DataFrame) -> DataFrame:
    """Add the first defect of each shard, or null: side volumes that do not add up to
    the quantity, a missing price, a missing last arrival key."""
    reason = (F.when(F.col("buy_volume") + F.col("sell_volume") != F.col("quantity"),
                     F.lit("side_mismatch"))
              .when(F.col("price").isNull(), F.lit("no_price"))
              .when(F.col("last_seq").isNull(), F.lit("no_seq")))
    return shards.withColumn("reject_reason", reason)


def partial_bar_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored shard with its first defect, or null."""
    checked = with_shard_defect(unique_shards(partial_bars(spark, base_dir)))
    return checked.select("shard_id", "reject_reason")


def quarantine_shards(spark: SparkSession, base_dir: str, accepted_path: str,
                      rejected_path: str) -> None:
    """Quarantine mode: write accepted shards and rejected shards (with reason) apart."""
    checked = with_shard_defect(unique_shards(partial_bars(spark, base_dir))).cache()
    checked.where(F.col("reject_reason").isNull()).drop("reject_reason") \
        .write.mode("overwrite").parquet(accepted_path)
    checked.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(rejected_path)
    checked.unpersist()


_SHARD_MERGE_SQL = """
WITH s AS (SELECT * FROM partial_bars QUALIFY row_number() OVER (PARTITION BY shard_id) = 1),
a AS (
  SELECT symbol, {bucket} AS b,
         arg_max_null(price, last_seq) FILTER (WHERE last_seq IS NOT NULL) AS price,
         max(last_seq) AS mx,
         sum(quantity) AS q, sum(total_price) AS tp,
         sum(CAST(total_price * 10000000000000000 AS HUGEINT)) AS n16,
         sum(CAST(quantity * 100000000 AS HUGEINT)) AS d8,
         sum(buy_volume) AS buy, sum(sell_volume) AS sell,
         min(window_start) AS ws, max(window_end) AS we
  FROM s GROUP BY symbol, b)
SELECT symbol, CAST(b AS BIGINT) AS {bucket_name}, CAST(price AS DECIMAL(18,8)) AS price,
       CAST(q AS DECIMAL(28,8)) AS quantity,
       CAST(CAST(CASE WHEN d8 > 0 THEN sign(n16) * ((2 * abs(n16) + d8) // (2 * d8)) ELSE 0 END
                 AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(38,8)) AS vwap,
       CAST(tp AS DECIMAL(38,16)) AS total_price,
       CASE WHEN buy >= sell THEN 'BUY' ELSE 'SELL' END AS direction,
       CAST(ws AS BIGINT) AS window_start, CAST(we AS BIGINT) AS window_end
FROM a
"""

# DuckDB statement of merge_partial_bars.  total_price carries 16 places, so the
# VWAP numerator is scaled by 10^16 and the result is again in units of 10^-8.
MERGE_PARTIAL_BARS_SQL = _SHARD_MERGE_SQL.format(bucket="bucket_start_ms",
                                                 bucket_name="bucket_start_ms")

# DuckDB statement of daily_partial_rollup.
DAILY_PARTIAL_ROLLUP_SQL = _SHARD_MERGE_SQL.format(bucket="bucket_start_ms // 86400000 * 86400000",
                                                   bucket_name="day_start_ms")

# DuckDB statement of partial_bar_validate.
PARTIAL_BAR_VALIDATE_SQL = """
SELECT shard_id, CASE WHEN buy_volume + sell_volume <> quantity THEN 'side_mismatch'
                      WHEN price IS NULL THEN 'no_price'
                      WHEN last_seq IS NULL THEN 'no_seq' END AS reject_reason
FROM partial_bars QUALIFY row_number() OVER (PARTITION BY shard_id) = 1
"""
