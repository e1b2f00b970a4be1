"""Bar jobs over the trade log: 5 s bars and each of their measures.

All of them count rows with a symbol, price and quantity, count redeliveries
each time, and bucket on arrival time (epoch ms, truncated) unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import bars as B
from tradeflow.sources.tables import trade_log
from tradeflow import session
from tradeflow.functions.time import HOUR_MS, MINUTE_MS

BAR_WINDOW_MS = 5000


def enriched_bars(spark: SparkSession, base_dir: str, window_ms: int = BAR_WINDOW_MS) -> DataFrame:
    """One bar per symbol and arrival window (default 5 s): last price, volume,
    VWAP, notional, dominant side and first/last trade time."""
    return B.trade_bars(trade_log(spark, base_dir), window_ms)


def hourly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same bars over one-hour arrival windows."""
    return B.trade_bars(trade_log(spark, base_dir), HOUR_MS)


def event_time_bars(spark: SparkSession, base_dir: str, window_ms: int = BAR_WINDOW_MS) -> DataFrame:
    """5 s bars on trade time, so a late trade lands in the window it belongs to.

    Trades with an unset (0) trade time cannot be placed and are left out.
    """
    trades = trade_log(spark, base_dir).where(F.col("trade_ts_ms") != 0)
    return B.trade_bars(trades, window_ms, clock="trade_ts_ms", clock_is_ms=True)


def deduplicated_bars(spark: SparkSession, base_dir: str, window_ms: int = BAR_WINDOW_MS) -> DataFrame:
    """5 s bars over trades counted once: each (symbol, trade id) keeps its first arrival."""
    return B.trade_bars(B.first_arrivals(trade_log(spark, base_dir)), window_ms)


def keyed_tumbling_window(spark: SparkSession, base_dir: str,
                          window_ms: int = BAR_WINDOW_MS) -> DataFrame:
    """Assign each trade to its symbol and half-open arrival window; count per window."""
    trades = B.with_bucket(B.countable_trades(trade_log(spark, base_dir)), window_ms)
    return (trades.groupBy("symbol", "bucket_start_ms")
            .agg(F.count(F.lit(1)).alias("trades"))
            .select("symbol", "bucket_start_ms",
                    (F.col("bucket_start_ms") + F.lit(window_ms)).alias("bucket_end_ms"),
                    "trades"))


def total_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact traded volume per symbol and 5 s window."""
    return enriched_bars(spark, base_dir).select("symbol", "bucket_start_ms", "quantity")


def total_notional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact traded value (sum of price x quantity) per symbol and 5 s window."""
    return enriched_bars(spark, base_dir).select("symbol", "bucket_start_ms", "total_price")


def side_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume split by the buyer-is-maker flag: true counts as buy, false as sell."""
    trades = B.with_bucket(B.countable_trades(trade_log(spark, base_dir)), BAR_WINDOW_MS)
    return B.partial_bars(trades).select("symbol", "bucket_start_ms", "buy_volume", "sell_volume")


def last_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price of the last trade to arrive (greatest seq) per symbol and 5 s window."""
    return enriched_bars(spark, base_dir).select("symbol", "bucket_start_ms", "price")


def trade_time_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade times of the first (with a set time) and last arrivals per 5 s window."""
    return enriched_bars(spark, base_dir).select("symbol", "bucket_start_ms",
                                                 "window_start", "window_end")


def vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and 5 s window, half-up to 8 places."""
    return enriched_bars(spark, base_dir).select("symbol", "bucket_start_ms", "vwap")


def dominant_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """BUY or SELL per symbol and 5 s window by the larger side volume; ties are BUY."""
    return enriched_bars(spark, base_dir).select("symbol", "bucket_start_ms", "direction")


ROLLUP_LEVELS_MS = (BAR_WINDOW_MS, MINUTE_MS, HOUR_MS)


def bar_rollup_levels(spark: SparkSession, base_dir: str,
                      levels_ms: tuple[int, ...] = ROLLUP_LEVELS_MS) -> DataFrame:
    """Bars at several arrival window sizes in one output, keyed by ``window_ms``.

    The trade log is scanned and aggregated once, at the finest level; each
    coarser level merges the finer partial bars, which is exact because the
    partial bars carry the order keys of their first and last arrivals.
    The finest level is written once, for every branch of the union to read.
    """
    levels = sorted(levels_ms)
    trades = B.with_bucket(B.countable_trades(trade_log(spark, base_dir)), levels[0])
    finest = session.materialize(spark, B.partial_bars(trades), "finest_bars")
    outputs = []
    current = finest
    for i, width in enumerate(levels):
        if i > 0:
            current = B.rollup(current, width)
        outputs.append(B.finish_bars(current).select(F.lit(width).cast("bigint").alias("window_ms"), "*"))
    result = outputs[0]
    for frame in outputs[1:]:
        result = result.unionByName(frame)
    return result


def bar_sql(bucket: str, where: str = "", source: str = "trade_log", order: str = "seq") -> str:
    return f"""
WITH t AS (
  SELECT symbol, {order} AS ord, price, quantity, trade_ts_ms, buyer_is_maker,
         {bucket} AS bucket_start_ms
  FROM {source}
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL {where}
), a AS (
  SELECT symbol, bucket_start_ms,
         arg_max(price, ord) AS price,
         sum(quantity) AS q,
         sum(CAST(price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(38,8))) AS tp,
         sum(CAST(CAST(price AS DECIMAL(38,8)) * 100000000 AS HUGEINT) * CAST(CAST(quantity AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) AS n16,
         sum(CAST(CAST(quantity AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) AS d8,
         sum(CASE WHEN buyer_is_maker THEN quantity ELSE 0 END) AS buy,
         sum(CASE WHEN buyer_is_maker THEN 0 ELSE quantity END) AS sell,
         coalesce(arg_min(trade_ts_ms, ord) FILTER (WHERE trade_ts_ms <> 0), 0) AS window_start,
         arg_max(trade_ts_ms, ord) AS window_end
  FROM t GROUP BY symbol, bucket_start_ms
)
SELECT symbol, CAST(bucket_start_ms AS BIGINT) AS bucket_start_ms,
       CAST(price AS DECIMAL(18,8)) AS price,
       CAST(q AS DECIMAL(28,8)) AS quantity,
       CAST(CAST(CASE WHEN d8 > 0 THEN sign(n16) * ((2 * abs(n16) + d8) // (2 * d8)) ELSE 0 END
                 AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(38,8)) AS vwap,
       CAST(tp AS DECIMAL(38,16)) AS total_price,
       CASE WHEN buy >= sell THEN 'BUY' ELSE 'SELL' END AS direction,
       CAST(window_start AS BIGINT) AS window_start,
       CAST(window_end AS BIGINT) AS window_end
FROM a
"""


def _arrival_bucket(width_ms: int) -> str:
    return f"(epoch_us(arrival_ts) // 1000) // {width_ms} * {width_ms}"


# DuckDB statement of enriched_bars (5 s arrival windows).
ENRICHED_BARS_SQL = bar_sql(_arrival_bucket(BAR_WINDOW_MS))

# DuckDB statement of hourly_bars.
HOURLY_BARS_SQL = bar_sql(_arrival_bucket(HOUR_MS))

# DuckDB statement of event_time_bars: trade-time windows, unset times left out.
EVENT_TIME_BARS_SQL = bar_sql(f"trade_ts_ms // {BAR_WINDOW_MS} * {BAR_WINDOW_MS}",
                               where="AND trade_ts_ms <> 0")

# DuckDB statement of deduplicated_bars: first arrival per (symbol, trade id) only.
DEDUPLICATED_BARS_SQL = bar_sql(
    _arrival_bucket(BAR_WINDOW_MS),
    source="(SELECT * FROM trade_log "
           "QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY seq) = 1)",
)

# DuckDB statement of bar_rollup_levels: each level computed from the trades.
BAR_ROLLUP_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT CAST({w} AS BIGINT) AS window_ms, * FROM ({bar_sql(_arrival_bucket(w))})"
    for w in ROLLUP_LEVELS_MS)

KEYED_TUMBLING_WINDOW_SQL = f"""
SELECT symbol, {_arrival_bucket(BAR_WINDOW_MS)} AS bucket_start_ms,
       {_arrival_bucket(BAR_WINDOW_MS)} + {BAR_WINDOW_MS} AS bucket_end_ms,
       count(*) AS trades
FROM trade_log
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
"""


def _select_from_bars(columns: str) -> str:
    return f"SELECT symbol, bucket_start_ms, {columns} FROM ({ENRICHED_BARS_SQL})"


TOTAL_QUANTITY_SQL = _select_from_bars("quantity")
TOTAL_NOTIONAL_SQL = _select_from_bars("total_price")
LAST_PRICE_SQL = _select_from_bars("price")
TRADE_TIME_SPAN_SQL = _select_from_bars("window_start, window_end")
VWAP_SQL = _select_from_bars("vwap")
DOMINANT_DIRECTION_SQL = _select_from_bars("direction")

SIDE_VOLUMES_SQL = f"""
SELECT symbol, {_arrival_bucket(BAR_WINDOW_MS)} AS bucket_start_ms,
       CAST(sum(CASE WHEN buyer_is_maker THEN quantity ELSE 0 END) AS DECIMAL(28,8)) AS buy_volume,
       CAST(sum(CASE WHEN buyer_is_maker THEN 0 ELSE quantity END) AS DECIMAL(28,8)) AS sell_volume
FROM trade_log
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
"""
