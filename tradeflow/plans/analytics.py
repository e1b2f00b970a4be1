"""Market analytics over the trade log: sessions, candles, latency, flow and statistics.

Unless stated, a job counts rows with a symbol, price and quantity, counts
redeliveries each time, and uses UTC for hours and days.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions import decimals as D
from tradeflow.functions.time import MINUTE_MS, epoch_ms, floor_to, utc_day, utc_hour
from tradeflow.operators import bars as B
from tradeflow.operators import sequences as S
from tradeflow.sources.tables import feed_frames, trade_log

# Width of the seq ranges that split a hot symbol's ordered scans into tasks.
SEQ_CHUNK = 1 << 20
# Width of the trade-id ranges used to split the id-gap scan.
ID_CHUNK = 1_000_000


def _trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.countable_trades(trade_log(spark, base_dir))


def _seq_chunk(col: str = "seq") -> Column:
    return F.floor(F.col(col) / F.lit(SEQ_CHUNK)).cast("bigint")


def activity_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 30_000) -> DataFrame:
    """Bursts of trading per symbol on trade time, split where the trade time jumps by
    more than ``gap_ms`` (trades with an unset time are left out).

    Trades are first summed per (symbol, trade ms), a hash aggregate whose
    rows are the distinct times.  On those, each time's predecessor and the
    latest session start at or before it come from chunked ordered scans (per
    symbol and trade-time hour), so a busy symbol is spread over many tasks;
    a final aggregate per (symbol, session start) sums the sessions up.
    """
    trades = _trades(spark, base_dir).where(F.col("trade_ts_ms") != 0)
    per_ms = trades.groupBy("symbol", "trade_ts_ms").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").cast(schemas.VOLUME).alias("_q"),
        F.sum(D.notional("price", "quantity")).cast(schemas.NOTIONAL).alias("_tp"))
    hour = F.floor(F.col("trade_ts_ms") / F.lit(3_600_000)).cast("bigint")
    paired = S.with_previous(per_ms, ["symbol"], "trade_ts_ms", [], hour)
    starts = paired.withColumn("_start", F.when(
        F.col("prev_trade_ts_ms").isNull() | (F.col("trade_ts_ms") - F.col("prev_trade_ts_ms") > gap_ms),
        F.col("trade_ts_ms")))
    sessions = S.prior_max(starts, ["symbol"], "trade_ts_ms", "_start", hour, "_session",
                           include_current=True)
    return sessions.groupBy("symbol", "_session").agg(
        F.min("trade_ts_ms").alias("session_start_ms"),
        F.max("trade_ts_ms").alias("session_end_ms"),
        F.sum("_n").alias("trades"),
        F.sum("_q").cast(schemas.VOLUME).alias("quantity"),
        F.sum("_tp").cast(schemas.NOTIONAL).alias("total_price"),
    ).drop("_session")


def approx_distinct_trades(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct trade ids per symbol and arrival day (HyperLogLog++),
    with the exact row count beside it."""
    rows = trade_log(spark, base_dir).where(F.col("symbol").isNotNull())
    return rows.groupBy("symbol", utc_day("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("agg_trade_id", rsd).cast("bigint").alias("distinct_ids"))


def approx_price_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of price per symbol and arrival hour.

    ``percentile_approx`` returns prices that occur in the group, within a
    rank error of n / accuracy, from mergeable map-side sketches.
    """
    trades = _trades(spark, base_dir)
    quantiles = trades.groupBy("symbol", utc_hour("arrival_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("price", [0.5, 0.99], accuracy).alias("_q"))
    return quantiles.select("symbol", "hour_start", "trades",
                            F.col("_q")[0].cast(schemas.PRICE).alias("p50"),
                            F.col("_q")[1].cast(schemas.PRICE).alias("p99"))


def latency_stats(rows: DataFrame, keys: list[str], value: str, count_name: str) -> DataFrame:
    """Count, min, exact nearest-rank p50 and p99, max and mean of ``value`` per ``keys``."""
    stats = S.exact_percentiles(rows, keys, value, 60_000, {"p50_ms": (1, 2), "p99_ms": (99, 100)})
    return stats.select(*keys, F.col("n").alias(count_name), F.col("min").alias("min_ms"),
                        "p50_ms", "p99_ms", F.col("max").alias("max_ms"), F.col("mean").alias("mean_ms"))


def arrival_latency_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed latency (arrival ms - trade ms) per symbol and arrival hour, with exact
    nearest-rank p50 and p99 (the value at position ceil(p * n))."""
    rows = trade_log(spark, base_dir).where(F.col("symbol").isNotNull() & (F.col("trade_ts_ms") != 0))
    lat = rows.select("symbol", utc_hour("arrival_ts").alias("hour_start"),
                      (epoch_ms("arrival_ts") - F.col("trade_ts_ms")).alias("latency_ms"))
    return latency_stats(lat, ["symbol", "hour_start"], "latency_ms", "trades")


def _candle_order() -> Column:
    """(trade_ts_ms, seq) as one exact DECIMAL(38,0) key, keeping the aggregation hash-based."""
    return (F.col("trade_ts_ms").cast("decimal(38,0)") * F.lit(Decimal(10 ** 19)).cast("decimal(38,0)")
            + F.col("seq").cast("decimal(38,0)")).cast("decimal(38,0)")


def candles(trades: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """OHLC candles per symbol on trade time (unset times left out)."""
    timed = trades.where(F.col("trade_ts_ms") != 0).withColumn(
        "minute_start_ms", floor_to("trade_ts_ms", width_ms)).withColumn("_ord", _candle_order())
    return timed.groupBy("symbol", "minute_start_ms").agg(
        F.min_by("price", "_ord").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "_ord").alias("close"),
        F.sum("quantity").cast(schemas.VOLUME).alias("volume"),
        F.count(F.lit(1)).alias("trades"))


def ohlc_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute trade-time candles: open, high, low, close, volume and trade count."""
    return candles(_trades(spark, base_dir))


def candle_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous one-minute candles per symbol from its first to its last candle;
    empty minutes carry the previous close with zero volume and ``filled`` true.

    Each candle learns the minute of the next candle of its symbol (a chunked
    scan per symbol and day) and emits the empty minutes up to it itself, so
    the fill needs no window over a symbol's whole series.
    """
    cndl = candles(_trades(spark, base_dir))
    day = F.floor(F.col("minute_start_ms") / F.lit(86_400_000)).cast("bigint")
    paired = S.with_next(cndl, ["symbol"], "minute_start_ms", day, "_next")
    gaps = paired.where(F.col("_next") - F.col("minute_start_ms") > MINUTE_MS)
    fills = gaps.select(
        "symbol", F.explode(F.sequence(F.col("minute_start_ms") + F.lit(MINUTE_MS),
                                       F.col("_next") - F.lit(MINUTE_MS),
                                       F.lit(MINUTE_MS).cast("bigint"))).alias("minute_start_ms"),
        F.col("close").alias("open"), F.col("close").alias("high"), F.col("close").alias("low"),
        F.col("close"), F.lit(0).cast(schemas.VOLUME).alias("volume"),
        F.lit(0).cast("bigint").alias("trades"), F.lit(True).alias("filled"))
    kept = cndl.select("symbol", "minute_start_ms", "open", "high", "low", "close", "volume", "trades",
                       F.lit(False).alias("filled"))
    return kept.unionByName(fills)


def cumulative_volume_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running buy-minus-sell volume per symbol through each UTC arrival day, by seq
    (a true buyer-is-maker flag counts as buy)."""
    trades = _trades(spark, base_dir).select(
        "seq", "symbol", utc_day("arrival_ts").alias("day"),
        F.when(F.col("buyer_is_maker"), F.col("quantity")).otherwise(-F.col("quantity")).alias("_signed"))
    running = S.running_sum(trades, ["symbol", "day"], "seq", "_signed", _seq_chunk(), "cvd",
                            schemas.VOLUME)
    return running.select("seq", "symbol", "day", "cvd")


def feed_gaps(spark: SparkSession, base_dir: str, gap_seconds: int = 30) -> DataFrame:
    """Silences longer than ``gap_seconds`` between neighbouring receive times of a stream.

    Every frame counts, damaged or not; copies of a row count once.  The scan
    runs on distinct receive times per (stream, second of receipt) -- at most
    a million microsecond values -- with the first receipt of the next
    non-empty second carried back, so a busy stream is spread over many tasks.
    """
    times = feed_frames(spark, base_dir).select("stream", "received_at").distinct()
    paired = S.with_next(times, ["stream"], "received_at", F.date_trunc("second", "received_at"), "_next")
    micros = F.unix_micros("_next") - F.unix_micros("received_at")
    return paired.where(micros > F.lit(gap_seconds * 1_000_000)).select(
        "stream", F.col("received_at").alias("gap_start"), F.col("_next").alias("gap_end"),
        (micros / F.lit(1_000_000.0)).alias("gap_seconds"))


def late_trade_report(spark: SparkSession, base_dir: str, allowed_lateness_ms: int = 10_000,
                      window_ms: int = 5000) -> DataFrame:
    """Trades that arrive after their trade-time window closed plus the allowed lateness
    (a side output of an event-time aggregation)."""
    rows = trade_log(spark, base_dir).where(F.col("trade_ts_ms") != 0)
    arrival = epoch_ms("arrival_ts")
    window_end = floor_to("trade_ts_ms", window_ms) + F.lit(window_ms)
    late = rows.select("seq", "symbol", "agg_trade_id", "trade_ts_ms", arrival.alias("arrival_ms"),
                       (arrival - window_end).alias("lateness_ms"))
    return late.where(F.col("lateness_ms") > allowed_lateness_ms)


def market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's share of the day's trades (UTC arrival day)."""
    per = _trades(spark, base_dir).groupBy(utc_day("arrival_ts").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("trades"))
    day_total = F.sum("trades").over(Window.partitionBy("day"))
    return per.select("day", "symbol", "trades", (F.col("trades") / day_total).alias("share"))


def order_flow_imbalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy- versus sell-flagged volume per symbol and arrival minute:
    (buy - sell) / (buy + sell), null when the denominator is 0."""
    trades = B.with_bucket(_trades(spark, base_dir), MINUTE_MS, name="minute_start_ms")
    flows = B.partial_bars(trades, keys=("symbol", "minute_start_ms"))
    denom = F.col("buy_volume") + F.col("sell_volume")
    imbalance = ((F.col("buy_volume") - F.col("sell_volume")).cast("double")
                 / F.when(denom != 0, denom).cast("double"))
    return flows.select("symbol", "minute_start_ms", "buy_volume", "sell_volume",
                        imbalance.alias("imbalance"))


def out_of_order_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades whose trade time is behind a trade of the same symbol that arrived earlier."""
    rows = trade_log(spark, base_dir).where(F.col("symbol").isNotNull() & (F.col("trade_ts_ms") != 0))
    rows = rows.select("seq", "symbol", "trade_ts_ms")
    with_prior = S.prior_max(rows, ["symbol"], "seq", "trade_ts_ms", _seq_chunk(), "prior_max_ts_ms")
    behind = with_prior.where(F.col("trade_ts_ms") < F.col("prior_max_ts_ms"))
    return behind.select("seq", "symbol", "trade_ts_ms", "prior_max_ts_ms",
                         (F.col("prior_max_ts_ms") - F.col("trade_ts_ms")).alias("behind_ms"))


def sliding_vwap(spark: SparkSession, base_dir: str, width_ms: int = 60_000,
                 slide_ms: int = 5000) -> DataFrame:
    """VWAP per symbol over ``width_ms`` arrival windows sliding every ``slide_ms``.

    Trades are first summed into ``slide_ms`` buckets (one partial aggregate);
    each bucket then feeds the ``width_ms / slide_ms`` windows that contain it,
    so the fan-out is applied to buckets, not to trades.
    """
    steps = width_ms // slide_ms
    trades = B.with_bucket(_trades(spark, base_dir), slide_ms)
    buckets = trades.groupBy("symbol", "bucket_start_ms").agg(
        F.sum("quantity").cast(schemas.VOLUME).alias("q"),
        F.sum(D.notional("price", "quantity")).cast(schemas.NOTIONAL).alias("tp"))
    fanned = buckets.select("symbol", "q", "tp", F.explode(F.sequence(
        F.col("bucket_start_ms") - F.lit((steps - 1) * slide_ms).cast("bigint"),
        F.col("bucket_start_ms"), F.lit(slide_ms).cast("bigint"))).alias("window_start_ms"))
    windows = fanned.groupBy("symbol", "window_start_ms").agg(
        F.sum("q").cast(schemas.VOLUME).alias("quantity"),
        F.sum("tp").cast(schemas.NOTIONAL).alias("total_price"))
    return windows.select("symbol", "window_start_ms", "quantity", "total_price",
                          D.vwap("total_price", "quantity").alias("vwap"))


def symbol_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics per symbol: trades, volume, notional, VWAP, price range,
    first and last price, and side volumes."""
    trades = _trades(spark, base_dir).withColumn("day", utc_day("arrival_ts"))
    is_buy = F.col("buyer_is_maker")
    zero = F.lit(0).cast(schemas.QUANTITY)
    daily = trades.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").cast(schemas.VOLUME).alias("quantity"),
        F.sum(D.notional("price", "quantity")).cast(schemas.NOTIONAL).alias("total_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.min_by("price", "seq").alias("first_price"),
        F.max_by("price", "seq").alias("last_price"),
        F.sum(F.when(is_buy, F.col("quantity")).otherwise(zero)).cast(schemas.VOLUME).alias("buy_volume"),
        F.sum(F.when(is_buy, zero).otherwise(F.col("quantity"))).cast(schemas.VOLUME).alias("sell_volume"))
    return daily.select("symbol", "day", "trades", "quantity", "total_price",
                        D.vwap("total_price", "quantity").alias("vwap"), "high_price", "low_price",
                        "first_price", "last_price", "buy_volume", "sell_volume")


def top_symbols_by_notional(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Per arrival hour, the ``top`` symbols by traded value in their own quote asset
    (ties by symbol).  Ranking runs on the aggregated hour x symbol table."""
    per = _trades(spark, base_dir).groupBy(utc_hour("arrival_ts").alias("hour_start"), "symbol").agg(
        F.sum(D.notional("price", "quantity")).cast(schemas.NOTIONAL).alias("total_price"))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(
        F.desc("total_price"), F.asc("symbol")))
    ranked = per.withColumn("rank", rank.cast("int"))
    return ranked.where(F.col("rank") <= top).select("hour_start", "rank", "symbol", "total_price")


def size_exponent(quantity: Column) -> Column:
    """The integer k with 10^k <= quantity < 10^(k+1), decided on the exact decimal
    (a floating-point guess corrected by exact comparisons); null unless quantity > 0."""
    guess = F.floor(F.log10(quantity.cast("double"))).cast("int")

    def power(k: Column) -> Column:
        return F.concat(F.lit("1E"), k.cast("string")).cast("decimal(38,18)")

    low = F.when(quantity < power(guess), guess - 1).otherwise(guess)
    exact = F.when(quantity >= power(low + 1), low + 1).otherwise(low)
    return F.when(quantity > 0, exact)


def trade_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades and volume per symbol and power-of-ten size class."""
    trades = _trades(spark, base_dir).withColumn("size_exp", size_exponent(F.col("quantity")))
    return trades.groupBy("symbol", "size_exp").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").cast(schemas.VOLUME).alias("quantity"))


def trade_vwap_slippage(spark: SparkSession, base_dir: str, window_ms: int = 5000) -> DataFrame:
    """Each trade's distance from the VWAP of its own 5 s bar, in basis points.

    The bars are aggregated first and joined back on (symbol, bucket); with
    adaptive execution a skewed bucket on the trade side is split across tasks.
    """
    trades = B.with_bucket(_trades(spark, base_dir), window_ms)
    bars = B.finish_bars(B.partial_bars(trades)).select("symbol", "bucket_start_ms", "vwap")
    joined = trades.select("seq", "symbol", "bucket_start_ms", "price").join(
        bars, ["symbol", "bucket_start_ms"])
    # Both sides at DECIMAL(28,8) keep the difference exact (a DECIMAL(38,8)
    # operand would make Spark drop a fractional digit).
    diff = F.col("price").cast(schemas.VOLUME) - F.col("vwap").cast(schemas.VOLUME)
    slip = (diff.cast("double")
            / F.when(F.col("vwap") != 0, F.col("vwap")).cast("double") * F.lit(10_000.0))
    return joined.select("seq", "symbol", "bucket_start_ms", "price", "vwap", slip.alias("slippage_bps"))


def trailing_volume(spark: SparkSession, base_dir: str, span_seconds: int = 60) -> DataFrame:
    """For every trade, trades and volume of its symbol in the ``span_seconds`` of
    arrival time up to and including it (microsecond precision, equal times
    included whatever their seq)."""
    rows = _trades(spark, base_dir).select("seq", "symbol", "quantity",
                                           F.unix_micros("arrival_ts").alias("_t"))
    out = S.trailing_window_sums(rows, ["symbol"], "_t", span_seconds * 1_000_000,
                                 {"trailing_quantity": F.col("quantity")}, counts="trailing_trades",
                                 sum_type=schemas.VOLUME)
    return out.select("seq", "symbol", "trailing_trades",
                      F.col("trailing_quantity").cast(schemas.VOLUME).alias("trailing_quantity"))


def trade_id_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of exchange trade ids per symbol that never arrived."""
    ids = trade_log(spark, base_dir).where(F.col("symbol").isNotNull()).select(
        "symbol", "agg_trade_id").distinct()
    paired = S.with_next(ids, ["symbol"], "agg_trade_id",
                         F.floor(F.col("agg_trade_id") / F.lit(ID_CHUNK)).cast("bigint"), "_next")
    gaps = paired.where(F.col("_next") - F.col("agg_trade_id") > 1)
    return gaps.select("symbol", (F.col("agg_trade_id") + 1).alias("gap_from"),
                       (F.col("_next") - 1).alias("gap_to"),
                       (F.col("_next") - F.col("agg_trade_id") - 1).alias("missing"))


def effective_spread(spark: SparkSession, base_dir: str, max_gap_ms: int = 1000) -> DataFrame:
    """Effective half-spread per symbol and arrival hour, from bid-ask bounce.

    Two neighbouring trades of a symbol (by seq) on opposite sides of the book
    (one buyer-is-maker, one not) within ``max_gap_ms`` of trade time print
    roughly at the bid and at the ask; half the absolute log price move
    between them, in basis points, estimates the half-spread.  One row per
    (symbol, hour_start) with at least one such pair: pairs, mean and
    greatest half-spread.  The previous trade comes from the chunked scan, so
    a hot symbol is spread over many tasks.
    """
    trades = _trades(spark, base_dir).select("seq", "symbol", "price", "trade_ts_ms", "buyer_is_maker",
                                             utc_hour("arrival_ts").alias("hour_start"))
    paired = S.with_previous(trades, ["symbol"], "seq", ["price", "trade_ts_ms", "buyer_is_maker"],
                             _seq_chunk())
    bounce = paired.where(
        (F.col("buyer_is_maker") != F.col("prev_buyer_is_maker"))
        & (F.col("price") > 0) & (F.col("prev_price") > 0)
        & (F.abs(F.col("trade_ts_ms") - F.col("prev_trade_ts_ms")) <= max_gap_ms))
    half = (F.abs(F.log(F.col("price").cast("double") / F.col("prev_price").cast("double")))
            / F.lit(2.0) * F.lit(10_000.0))
    return bounce.groupBy("symbol", "hour_start").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(half).alias("mean_half_spread_bps"),
        F.max(half).alias("max_half_spread_bps"))


def vwap_bands(spark: SparkSession, base_dir: str, width: float = 2.0) -> DataFrame:
    """Hourly VWAP per symbol with volume-weighted standard-deviation bands.

    Over the arrival hour's trades with a positive quantity: vwap (exact,
    half-up to 8 places), sigma = sqrt(sum q (p - vwap)^2 / sum q) and the bands vwap +- width
    x sigma.  The deviations are taken from the finished VWAP in a second pass, so that
    equal prices give exactly 0.
    """
    trades = _trades(spark, base_dir).where(F.col("quantity") > 0).select(
        "symbol", utc_hour("arrival_ts").alias("hour_start"), "price", "quantity")
    hour = ["symbol", "hour_start"]
    hourly = trades.groupBy(*hour).agg(
        F.sum("quantity").cast(schemas.VOLUME).alias("total_quantity"),
        F.sum(D.notional(F.col("price"), F.col("quantity"))).cast(schemas.NOTIONAL).alias("total_price"))
    hourly = hourly.select(*hour, "total_quantity", D.vwap("total_price", "total_quantity").alias("vwap"))
    off = (F.col("price") - F.col("vwap").cast(schemas.PRICE)).cast("double")
    spread = trades.join(hourly, hour).groupBy(*hour).agg(
        F.first("total_quantity").alias("quantity"), F.first("vwap").alias("vwap"),
        F.sqrt(F.sum(F.col("quantity").cast("double") * off * off)
               / F.first("total_quantity").cast("double")).alias("sigma"))
    middle, band = F.col("vwap").cast("double"), F.lit(width) * F.col("sigma")
    return spread.select(*hour, "quantity", "vwap", "sigma", (middle - band).alias("lower_band"),
                         (middle + band).alias("upper_band"))


_COUNTED = "FROM trade_log WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL"
_ARRIVAL_MS = "(epoch_us(arrival_ts) // 1000)"
_NOTIONAL = "CAST(price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(38,8))"


def _vwap_sql(tp: str, q: str) -> str:
    """Half-up VWAP to 8 places in integers (DuckDB's decimal division is floating point)."""
    n = f"CAST({tp} * 10000000000000000 AS HUGEINT)"
    d = f"CAST({q} * 100000000 AS HUGEINT)"
    return (f"CAST(CAST(CASE WHEN {d} > 0 THEN sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) ELSE 0 END "
            f"AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(38,8))")


# DuckDB statement of activity_sessions.
ACTIVITY_SESSIONS_SQL = f"""
WITH t AS (SELECT symbol, trade_ts_ms, quantity, {_NOTIONAL} AS np {_COUNTED} AND trade_ts_ms <> 0),
g AS (SELECT *, CASE WHEN trade_ts_ms - lag(trade_ts_ms) OVER (PARTITION BY symbol ORDER BY trade_ts_ms)
                     > 30000 THEN 1 ELSE 0 END AS brk FROM t),
s AS (SELECT *, sum(brk) OVER (PARTITION BY symbol ORDER BY trade_ts_ms
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT symbol, min(trade_ts_ms) AS session_start_ms, max(trade_ts_ms) AS session_end_ms,
       count(*) AS trades, CAST(sum(quantity) AS DECIMAL(28,8)) AS quantity,
       CAST(sum(np) AS DECIMAL(38,16)) AS total_price
FROM s GROUP BY symbol, sid
"""

# DuckDB statement of arrival_latency_stats (nearest rank at position ceil(p * n)).
ARRIVAL_LATENCY_STATS_SQL = f"""
WITH d AS (SELECT symbol, date_trunc('hour', arrival_ts) AS hour_start,
                  {_ARRIVAL_MS} - trade_ts_ms AS v
           FROM trade_log WHERE symbol IS NOT NULL AND trade_ts_ms <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, hour_start ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY symbol, hour_start) AS n FROM d)
SELECT symbol, hour_start, count(*) AS trades, min(v) AS min_ms,
       max(CASE WHEN rn = (n + 1) // 2 THEN v END) AS p50_ms,
       max(CASE WHEN rn = (99 * n + 99) // 100 THEN v END) AS p99_ms,
       max(v) AS max_ms, avg(v) AS mean_ms
FROM r GROUP BY symbol, hour_start
"""

_CANDLES_SQL = f"""
SELECT symbol, trade_ts_ms // 60000 * 60000 AS minute_start_ms,
       arg_min(price, (trade_ts_ms, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_ts_ms, seq)) AS close,
       CAST(sum(quantity) AS DECIMAL(28,8)) AS volume, count(*) AS trades
{_COUNTED} AND trade_ts_ms <> 0 GROUP BY ALL
"""

# DuckDB statement of ohlc_candles.
OHLC_CANDLES_SQL = _CANDLES_SQL

# DuckDB statement of candle_gap_fill.
CANDLE_GAP_FILL_SQL = f"""
WITH c AS ({_CANDLES_SQL}),
s AS (SELECT symbol, min(minute_start_ms) AS lo, max(minute_start_ms) AS hi FROM c GROUP BY symbol),
g AS (SELECT symbol, unnest(range(lo, hi + 60000, 60000)) AS minute_start_ms FROM s),
j AS (SELECT g.symbol, g.minute_start_ms, c.open, c.high, c.low, c.close, c.volume, c.trades,
             last_value(c.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.minute_start_ms
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pc
      FROM g LEFT JOIN c USING (symbol, minute_start_ms))
SELECT symbol, CAST(minute_start_ms AS BIGINT) AS minute_start_ms,
       coalesce(open, pc) AS open, coalesce(high, pc) AS high, coalesce(low, pc) AS low,
       coalesce(close, pc) AS close, coalesce(volume, CAST(0 AS DECIMAL(28,8))) AS volume,
       coalesce(trades, 0) AS trades, trades IS NULL AS filled
FROM j
"""

# DuckDB statement of cumulative_volume_delta.
CUMULATIVE_VOLUME_DELTA_SQL = f"""
SELECT seq, symbol, CAST(arrival_ts AS DATE) AS day,
       CAST(sum(CASE WHEN buyer_is_maker THEN quantity ELSE -quantity END) OVER (
            PARTITION BY symbol, CAST(arrival_ts AS DATE) ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,8)) AS cvd
{_COUNTED}
"""

# DuckDB statement of feed_gaps.
FEED_GAPS_SQL = """
WITH t AS (SELECT DISTINCT stream, received_at FROM feed_frames),
n AS (SELECT stream, received_at AS gap_start,
             lead(received_at) OVER (PARTITION BY stream ORDER BY received_at) AS gap_end FROM t)
SELECT stream, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM n WHERE epoch_us(gap_end) - epoch_us(gap_start) > 30000000
"""

# DuckDB statement of late_trade_report.
LATE_TRADE_REPORT_SQL = f"""
SELECT seq, symbol, agg_trade_id, trade_ts_ms, {_ARRIVAL_MS} AS arrival_ms,
       {_ARRIVAL_MS} - (trade_ts_ms // 5000 * 5000 + 5000) AS lateness_ms
FROM trade_log
WHERE trade_ts_ms <> 0 AND {_ARRIVAL_MS} - (trade_ts_ms // 5000 * 5000 + 5000) > 10000
"""

# DuckDB statement of market_share.
MARKET_SHARE_SQL = f"""
WITH p AS (SELECT CAST(arrival_ts AS DATE) AS day, symbol, count(*) AS trades {_COUNTED} GROUP BY ALL)
SELECT day, symbol, trades, trades / sum(trades) OVER (PARTITION BY day) AS share FROM p
"""

# DuckDB statement of order_flow_imbalance.
ORDER_FLOW_IMBALANCE_SQL = f"""
WITH f AS (SELECT symbol, {_ARRIVAL_MS} // 60000 * 60000 AS minute_start_ms,
                  CAST(sum(CASE WHEN buyer_is_maker THEN quantity ELSE 0 END) AS DECIMAL(28,8)) AS buy_volume,
                  CAST(sum(CASE WHEN buyer_is_maker THEN 0 ELSE quantity END) AS DECIMAL(28,8)) AS sell_volume
           {_COUNTED} GROUP BY ALL)
SELECT symbol, minute_start_ms, buy_volume, sell_volume,
       CASE WHEN buy_volume + sell_volume <> 0
            THEN CAST(buy_volume - sell_volume AS DOUBLE) / CAST(buy_volume + sell_volume AS DOUBLE) END
            AS imbalance
FROM f
"""

# DuckDB statement of out_of_order_trades.
OUT_OF_ORDER_TRADES_SQL = """
WITH p AS (SELECT seq, symbol, trade_ts_ms,
                  max(trade_ts_ms) OVER (PARTITION BY symbol ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts_ms
           FROM trade_log WHERE symbol IS NOT NULL AND trade_ts_ms <> 0)
SELECT seq, symbol, trade_ts_ms, prior_max_ts_ms, prior_max_ts_ms - trade_ts_ms AS behind_ms
FROM p WHERE trade_ts_ms < prior_max_ts_ms
"""

# DuckDB statement of sliding_vwap: each row joins the 12 windows that contain it.
SLIDING_VWAP_SQL = f"""
WITH t AS (SELECT symbol, {_ARRIVAL_MS} AS ms, quantity, {_NOTIONAL} AS np {_COUNTED}),
w AS (SELECT symbol, ms // 5000 * 5000 - k * 5000 AS window_start_ms, quantity, np
      FROM t, range(12) r(k)),
a AS (SELECT symbol, window_start_ms, sum(quantity) AS q, sum(np) AS tp FROM w GROUP BY ALL)
SELECT symbol, window_start_ms, CAST(q AS DECIMAL(28,8)) AS quantity,
       CAST(tp AS DECIMAL(38,16)) AS total_price, {_vwap_sql("tp", "q")} AS vwap
FROM a
"""

# DuckDB statement of symbol_daily_summary.
SYMBOL_DAILY_SUMMARY_SQL = f"""
WITH a AS (SELECT symbol, CAST(arrival_ts AS DATE) AS day, count(*) AS trades, sum(quantity) AS q,
                  sum({_NOTIONAL}) AS tp, max(price) AS high_price, min(price) AS low_price,
                  arg_min(price, seq) AS first_price, arg_max(price, seq) AS last_price,
                  sum(CASE WHEN buyer_is_maker THEN quantity ELSE 0 END) AS buy,
                  sum(CASE WHEN buyer_is_maker THEN 0 ELSE quantity END) AS sell
           {_COUNTED} GROUP BY ALL)
SELECT symbol, day, trades, CAST(q AS DECIMAL(28,8)) AS quantity, CAST(tp AS DECIMAL(38,16)) AS total_price,
       {_vwap_sql("tp", "q")} AS vwap, high_price, low_price, first_price, last_price,
       CAST(buy AS DECIMAL(28,8)) AS buy_volume, CAST(sell AS DECIMAL(28,8)) AS sell_volume
FROM a
"""

# DuckDB statement of top_symbols_by_notional.
TOP_SYMBOLS_BY_NOTIONAL_SQL = f"""
WITH p AS (SELECT date_trunc('hour', arrival_ts) AS hour_start, symbol,
                  CAST(sum({_NOTIONAL}) AS DECIMAL(38,16)) AS total_price {_COUNTED} GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY total_price DESC, symbol)
                     AS INTEGER) AS rank FROM p)
SELECT hour_start, rank, symbol, total_price FROM r WHERE rank <= 5
"""

# DuckDB statement of trade_size_histogram (exact power-of-ten classes by comparison).
TRADE_SIZE_HISTOGRAM_SQL = f"""
WITH k AS (SELECT range AS e, CAST(pow(10, range) AS DECIMAL(38,18)) AS lo FROM range(-18, 19)),
t AS (SELECT symbol, quantity {_COUNTED}),
c AS (SELECT t.symbol, t.quantity,
             (SELECT CAST(max(e) AS INTEGER) FROM k WHERE k.lo <= t.quantity) AS size_exp FROM t)
SELECT symbol, CASE WHEN quantity > 0 THEN size_exp END AS size_exp, count(*) AS trades,
       CAST(sum(quantity) AS DECIMAL(28,8)) AS quantity
FROM c GROUP BY ALL
"""

# DuckDB statement of trade_vwap_slippage.
TRADE_VWAP_SLIPPAGE_SQL = f"""
WITH t AS (SELECT seq, symbol, price, quantity, {_ARRIVAL_MS} // 5000 * 5000 AS bucket_start_ms {_COUNTED}),
b AS (SELECT symbol, bucket_start_ms, {_vwap_sql("sum(CAST(price AS DECIMAL(38,8)) * CAST(quantity AS DECIMAL(38,8)))", "sum(quantity)")} AS vwap
      FROM t GROUP BY ALL)
SELECT seq, symbol, bucket_start_ms, price, vwap,
       CASE WHEN vwap <> 0 THEN CAST(price - vwap AS DOUBLE) / CAST(vwap AS DOUBLE) * 10000 END
           AS slippage_bps
FROM t JOIN b USING (symbol, bucket_start_ms)
"""

# DuckDB statement of trailing_volume.
TRAILING_VOLUME_SQL = f"""
SELECT seq, symbol,
       count(*) OVER w AS trailing_trades,
       CAST(sum(quantity) OVER w AS DECIMAL(28,8)) AS trailing_quantity
{_COUNTED}
WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(arrival_ts)
             RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW)
"""

# DuckDB statement of trade_id_gaps.
TRADE_ID_GAPS_SQL = """
WITH d AS (SELECT DISTINCT symbol, agg_trade_id FROM trade_log WHERE symbol IS NOT NULL),
n AS (SELECT symbol, agg_trade_id AS a,
             lead(agg_trade_id) OVER (PARTITION BY symbol ORDER BY agg_trade_id) AS b FROM d)
SELECT symbol, a + 1 AS gap_from, b - 1 AS gap_to, b - a - 1 AS missing FROM n WHERE b - a > 1
"""

# DuckDB statement of effective_spread.
EFFECTIVE_SPREAD_SQL = f"""
WITH t AS (SELECT symbol, seq, price, trade_ts_ms, buyer_is_maker,
                  date_trunc('hour', arrival_ts) AS hour_start,
                  lag(price) OVER w AS pp, lag(trade_ts_ms) OVER w AS pt, lag(buyer_is_maker) OVER w AS pm
           {_COUNTED} WINDOW w AS (PARTITION BY symbol ORDER BY seq)),
b AS (SELECT symbol, hour_start, abs(ln(CAST(price AS DOUBLE) / CAST(pp AS DOUBLE))) / 2 * 10000 AS h
      FROM t WHERE buyer_is_maker <> pm AND price > 0 AND pp > 0 AND abs(trade_ts_ms - pt) <= 1000)
SELECT symbol, hour_start, count(*) AS pairs, avg(h) AS mean_half_spread_bps, max(h) AS max_half_spread_bps
FROM b GROUP BY symbol, hour_start
"""

# DuckDB statement of vwap_bands.
VWAP_BANDS_SQL = f"""
WITH t AS (SELECT symbol, date_trunc('hour', arrival_ts) AS hour_start, price, quantity
           {_COUNTED} AND quantity > 0),
a AS (SELECT symbol, hour_start, sum(quantity) AS q, sum({_NOTIONAL}) AS tp FROM t GROUP BY ALL),
v AS (SELECT symbol, hour_start, q, {_vwap_sql("tp", "q")} AS vwap FROM a),
s AS (SELECT symbol, hour_start, any_value(q) AS q, any_value(vwap) AS vwap,
             sqrt(sum(CAST(quantity AS DOUBLE) * CAST(price - vwap AS DOUBLE) ^ 2) / CAST(any_value(q) AS DOUBLE)) AS sigma
      FROM t JOIN v USING (symbol, hour_start) GROUP BY ALL)
SELECT symbol, hour_start, CAST(q AS DECIMAL(28,8)) AS quantity, vwap, sigma,
       CAST(vwap AS DOUBLE) - 2 * sigma AS lower_band, CAST(vwap AS DOUBLE) + 2 * sigma AS upper_band
FROM s
"""
