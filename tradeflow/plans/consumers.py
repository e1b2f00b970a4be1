"""Consumers of the enriched topic and of the trade log that need redeliveries removed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import bars as B
from tradeflow.operators import records as R
from tradeflow.operators import sequences as S
from tradeflow.plans.topics import bar_records
from tradeflow.sources.tables import trade_log

# Offsets per chunk of the per-symbol scan over the enriched topic.
OFFSET_CHUNK = 1 << 20


def trade_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trade log with redeliveries removed: each (symbol, trade id) keeps its
    least-seq row, columns unchanged; rows without a symbol are all kept."""
    return B.first_arrivals(trade_log(spark, base_dir))


def first_deliveries(records: DataFrame) -> DataFrame:
    """Drop records whose key and value bytes repeat those of a smaller offset."""
    others = [c for c in records.columns if c not in ("key", "value", "offset")]
    firsts = records.groupBy("key", "value").agg(
        F.min("offset").alias("offset"), *[F.min_by(c, "offset").alias(c) for c in others])
    return firsts.select(*records.columns)


def price_moves(decoded: DataFrame, threshold: float) -> DataFrame:
    """Alerts for decoded bar records whose price moved by at least ``threshold``
    (relative) from the previous record of the same symbol (by offset)."""
    paired = S.with_previous(decoded, ["symbol"], "offset", ["price"],
                             F.floor(F.col("offset") / F.lit(OFFSET_CHUNK)).cast("bigint"))
    change = F.col("price").cast("double") / F.col("prev_price").cast("double") - F.lit(1.0)
    alerts = paired.where((F.col("price") > 0) & (F.col("prev_price") > 0)).withColumn("change", change)
    return alerts.where(F.abs("change") >= threshold).select(
        "symbol", "offset", "timestamp", "prev_price", "price", "change")


def price_move_alerts(spark: SparkSession, base_dir: str, threshold: float = 0.005) -> DataFrame:
    """Enriched-topic bars whose last price moved sharply from the symbol's previous bar.

    Redelivered records (same key and value bytes at a later offset) are skipped;
    the symbol is the record key as text.
    """
    records = first_deliveries(bar_records(spark, base_dir))
    decoded = R.decode_bars(records).withColumn("symbol", F.col("key").cast("string"))
    return price_moves(decoded.select("symbol", "offset", "timestamp", "price"), threshold)


# Width of the time ranges that split a hot symbol's search for the latest bar into tasks.
REFERENCE_CHUNK_US = 600_000_000


def with_latest_bar(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Add to each trade the bar record of its symbol last sent when it arrived (``bar_offset``, ``vwap``).

    Trades and bars are put in one order of time, a bar before the trades of the same instant; the
    greatest (timestamp, offset) so far is then the bar in force.  Trades before the first bar get nulls.
    """
    sent = F.struct("timestamp", F.col("offset").alias("bar_offset"), "vwap")
    marks = bars.select("symbol", (F.unix_micros("timestamp") * 2).alias("_at"), sent.alias("_bar"))
    events = marks.unionByName(trades.withColumn("_at", F.unix_micros("arrival_ts") * 2 + 1),
                               allowMissingColumns=True)
    chunk = F.floor(F.col("_at") / F.lit(2 * REFERENCE_CHUNK_US)).cast("bigint")
    latest = S.prior_max(events, ["symbol"], "_at", "_bar", chunk, "_latest", include_current=True)
    return latest.where(F.col("_bar").isNull()).select(*trades.columns, "_latest.bar_offset", "_latest.vwap")


def off_market_trades(spark: SparkSession, base_dir: str, threshold: str = "0.01") -> DataFrame:
    """Trades priced at least ``threshold`` (relative) away from the VWAP last published for their symbol
    when they arrived: bad prices and stale trades.

    Redelivered bar records and those without a positive VWAP are no reference; trades that arrived
    before their symbol's first bar are left out.
    """
    records = R.decode_bars(first_deliveries(bar_records(spark, base_dir))).withColumn(
        "symbol", F.col("key").cast("string")).where(F.col("vwap") > 0)
    trades = trade_log(spark, base_dir).select("seq", "symbol", "price", "arrival_ts").where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull())
    priced = with_latest_bar(trades, records).where(F.col("vwap").isNotNull())
    # At 28 digits the comparison is exact; a VWAP beyond them is further off than any price can be.
    vwap, share = F.col("vwap").try_cast("decimal(28,8)"), Decimal(threshold)
    far = F.coalesce(F.abs(F.col("price") - vwap) >= F.lit(share) * vwap, F.lit(share < 1))
    deviation = F.col("price").cast("double") / F.col("vwap").cast("double") - 1
    return priced.where(far).select("seq", "symbol", "price", "bar_offset", "vwap", deviation.alias("deviation"))


# DuckDB statement of trade_dedup.
TRADE_DEDUP_SQL = """
SELECT * FROM trade_log WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY seq) = 1
UNION ALL
SELECT * FROM trade_log WHERE symbol IS NULL
"""


def _price_alerts_sql() -> str:
    from tradeflow.plans.topics import BAR_DECODED_SQL
    first = ("(SELECT * FROM bar_records QUALIFY row_number() OVER "
             "(PARTITION BY key, value ORDER BY \"offset\") = 1)")
    decoded = BAR_DECODED_SQL.replace("FROM bar_records", "FROM " + first)
    return f"""
WITH d AS (SELECT decode(key) AS symbol, "offset", "timestamp", price FROM ({decoded})),
p AS (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY "offset") AS prev_price FROM d)
SELECT symbol, "offset", "timestamp", prev_price, price,
       CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1 AS change
FROM p WHERE price > 0 AND prev_price > 0
  AND abs(CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1) >= 0.005
"""


# DuckDB statement of price_move_alerts.
PRICE_MOVE_ALERTS_SQL = _price_alerts_sql()


def _off_market_sql() -> str:
    from tradeflow.plans.topics import BAR_DECODED_SQL
    return f"""
WITH r AS (SELECT * FROM bar_records QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "offset") = 1),
b AS (SELECT decode(key) AS symbol, "offset" AS bar_offset, "timestamp", vwap
      FROM ({BAR_DECODED_SQL.replace("FROM bar_records", "FROM r")}) WHERE vwap > 0),
m AS (SELECT t.seq, t.symbol, t.price, b.bar_offset, b.vwap
      FROM trade_log t JOIN b ON b.symbol = t.symbol AND b."timestamp" <= t.arrival_ts
      WHERE t.price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY b."timestamp" DESC, b.bar_offset DESC) = 1)
SELECT seq, symbol, price, bar_offset, vwap, CAST(price AS DOUBLE) / CAST(vwap AS DOUBLE) - 1 AS deviation
FROM m WHERE abs(CAST(price AS DECIMAL(28,8)) - CAST(vwap AS DECIMAL(28,8))) * 100 >= CAST(vwap AS DECIMAL(28,8))
"""


# DuckDB statement of off_market_trades at its default threshold of 1 %.
OFF_MARKET_TRADES_SQL = _off_market_sql()
