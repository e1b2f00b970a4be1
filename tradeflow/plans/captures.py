"""Jobs that compare or combine the captures of the same market: trade log, feed frames, mirrored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import session
from tradeflow.operators import frames as FR
from tradeflow.operators import records as R
from tradeflow.plans.frames import FRAME_CHECKED_SQL
from tradeflow.plans.topics import RAW_DECODED_SQL
from tradeflow.sources.tables import feed_frames, mirror_records, trade_log

TRADE_VALUES = ["price", "quantity", "trade_ts_ms", "buyer_is_maker"]
TRADE_ID = ["symbol", "agg_trade_id"]


def matched_trades(log: DataFrame, topic: DataFrame) -> DataFrame:
    """Per (symbol, trade id) of either capture: its rows in each, and whether both hold equal values.

    Both captures are counted per distinct trade and values, then per trade: two hash aggregates and
    no join, so copies are summed up before they are shuffled.
    """
    sides = [side.where(F.col("symbol").isNotNull() & F.col("agg_trade_id").isNotNull())
             .select(*TRADE_ID, *TRADE_VALUES, F.lit(in_log).alias("_log"), F.lit(1 - in_log).alias("_topic"))
             for side, in_log in ((log, 1), (topic, 0))]
    per_value = sides[0].unionByName(sides[1]).groupBy(*TRADE_ID, *TRADE_VALUES).agg(
        F.sum("_log").alias("_log"), F.sum("_topic").alias("_topic"))
    known = F.lit(True)
    for value in TRADE_VALUES:
        known = known & F.col(value).isNotNull()
    return per_value.groupBy(*TRADE_ID).agg(
        F.sum("_log").alias("log_rows"), F.sum("_topic").alias("topic_records"),
        F.max(known & (F.col("_log") > 0) & (F.col("_topic") > 0)).alias("same_values"))


def overlap_by_symbol(matched: DataFrame) -> DataFrame:
    """Per symbol: distinct trades in both captures, only in the log, and only on the topic."""
    in_log, on_topic = F.col("log_rows") > 0, F.col("topic_records") > 0
    return matched.groupBy("symbol").agg(
        F.count_if(in_log & on_topic).alias("in_both"),
        F.count_if(in_log & ~on_topic).alias("only_log"),
        F.count_if(~in_log & on_topic).alias("only_topic"))


def capture_overlap(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Trades that both the trade log and the mirrored topic hold, to see how far the captures agree.

    ``same_values`` tells a trade captured twice from ids that merely coincide.  The counts per symbol
    of trades in both and in only one capture are written to ``<target>/symbols``.
    """
    target = target or session.run_dir(spark, "capture_overlap")
    matched_trades(trade_log(spark, base_dir), R.decode_trades(mirror_records(spark, base_dir))) \
        .write.parquet(f"{target}/trades")
    matched = spark.read.parquet(f"{target}/trades")
    overlap_by_symbol(matched).write.parquet(f"{target}/symbols")
    return matched.where((F.col("log_rows") > 0) & (F.col("topic_records") > 0))


def complete_history(log: DataFrame, frames: DataFrame, topic: DataFrame) -> DataFrame:
    """One row per (symbol, trade id) that any capture holds in usable form.

    The log's first row wins, then the first frame, then the last topic record (a later record
    corrects an earlier one).  A row's values all come from the one source row.
    """
    zero = F.lit(0).cast("bigint")
    decoded = R.decode_trades(topic).where(F.size("unknown_keys") == 0)
    accepted = FR.decode_and_validate(frames).where(F.col("reject_reason").isNull())
    ranked = [
        (log, "trade_log", (F.lit(0), F.col("seq"), zero, zero)),
        (accepted, "feed_frames", (F.lit(1), F.col("frame_seq"), zero, zero)),
        (decoded, "mirror_records", (F.lit(2), -F.unix_micros("timestamp"), -F.col("partition").cast("bigint"),
                                     -F.col("offset"))),
    ]
    rows = None
    for capture, name, (rank, first, second, third) in ranked:
        usable = capture.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                               & F.col("quantity").isNotNull() & (F.col("agg_trade_id") != 0))
        part = usable.select(
            *TRADE_ID, F.struct(*TRADE_VALUES, F.lit(name).alias("source")).alias("_row"),
            F.struct(rank.alias("rank"), first.alias("a"), second.alias("b"), third.alias("c")).alias("_order"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy(*TRADE_ID).agg(F.min_by("_row", "_order").alias("_row")).select(*TRADE_ID, "_row.*")


def trade_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write one complete trade history from all three captures, so that trades one of them missed
    are filled from the others; return the written table."""
    target = target or session.run_dir(spark, "trade_history")
    complete_history(trade_log(spark, base_dir), feed_frames(spark, base_dir),
                     mirror_records(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target)


_MIRROR_SQL = RAW_DECODED_SQL.replace("FROM raw_records", "FROM mirror_records")

# DuckDB statement of capture_overlap.
CAPTURE_OVERLAP_SQL = f"""
WITH m AS (SELECT * FROM ({_MIRROR_SQL}) WHERE symbol IS NOT NULL),
l AS (SELECT symbol, agg_trade_id, count(*) AS log_rows FROM trade_log WHERE symbol IS NOT NULL GROUP BY ALL),
t AS (SELECT symbol, agg_trade_id, count(*) AS topic_records FROM m GROUP BY ALL),
s AS (SELECT DISTINCT m.symbol, m.agg_trade_id, true AS same
      FROM m JOIN trade_log g USING (symbol, agg_trade_id, price, quantity, trade_ts_ms, buyer_is_maker))
SELECT symbol, agg_trade_id, log_rows, topic_records, coalesce(same, false) AS same_values
FROM l JOIN t USING (symbol, agg_trade_id) LEFT JOIN s USING (symbol, agg_trade_id)
"""

# DuckDB statement of trade_history.
TRADE_HISTORY_SQL = f"""
WITH c AS (
  SELECT symbol, agg_trade_id, price, quantity, trade_ts_ms, buyer_is_maker, 'trade_log' AS source,
         0 AS r, seq AS a, 0 AS b, 0 AS c FROM trade_log
  UNION ALL
  SELECT symbol, agg_trade_id, price, quantity, trade_ts_ms, buyer_is_maker, 'feed_frames', 1, frame_seq, 0, 0
  FROM ({FRAME_CHECKED_SQL}) WHERE reject_reason IS NULL
  UNION ALL
  SELECT symbol, agg_trade_id, price, quantity, trade_ts_ms, buyer_is_maker, 'mirror_records', 2,
         -epoch_us("timestamp"), -partition, -"offset" FROM ({_MIRROR_SQL}) WHERE len(unknown_keys) = 0)
SELECT symbol, agg_trade_id, price, quantity, trade_ts_ms, buyer_is_maker, source FROM c
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND agg_trade_id <> 0
QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY r, a, b, c) = 1
"""
