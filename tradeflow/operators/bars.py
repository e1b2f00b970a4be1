"""Per-symbol bars: the aggregation at the heart of every bar job.

A bar summarises the trades of one symbol in one window:

* ``price``        price of the last trade to arrive (greatest order key)
* ``quantity``     exact sum of quantity, zero and negative included
* ``total_price``  exact sum of price x quantity (the notional)
* ``vwap``         total_price / quantity, half-up to 8 places if quantity > 0, else 0
* ``direction``    BUY if the buy volume is at least the sell volume, else SELL
* ``window_start`` trade time of the first arrival whose trade time is set (non-zero), else 0
* ``window_end``   trade time of the last arrival; start may exceed end

A trade whose ``buyer_is_maker`` flag is true counts as *buy* volume, the
convention the enriched topic's consumers rely on; the usual taker-side
convention would call it a sell.

All measures are built-in aggregate expressions (``sum``, ``max_by``,
``min_by``) sharing one ``agg`` call, so Spark plans a partial hash aggregate
before the shuffle and a final one after it: a hot symbol is pre-aggregated
on every map task and never sent whole to one reducer.

The intermediate *partial bar* keeps the side volumes and the order keys of
the first and last arrival, so partial bars can be merged exactly (finer
windows into coarser ones, shards into windows, batches into a stored table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions import decimals as D
from tradeflow.functions.time import epoch_ms, floor_to

BAR_KEYS = ("symbol", "bucket_start_ms")

# Columns of the mergeable intermediate state.
PARTIAL_COLUMNS = ["price", "quantity", "total_price", "buy_volume", "sell_volume",
                   "window_start", "window_end", "first_seq", "last_seq"]


def countable_trades(trades: DataFrame) -> DataFrame:
    """Rows a bar counts: symbol, price and quantity all present."""
    return trades.where(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                        & F.col("quantity").isNotNull())


def with_bucket(trades: DataFrame, window_ms: int, clock: str = "arrival_ts",
                clock_is_ms: bool = False, name: str = "bucket_start_ms") -> DataFrame:
    """Add the epoch-aligned, half-open window start of each trade, in epoch ms.

    ``clock`` is a timestamp column (arrival time, truncated to ms) or, with
    ``clock_is_ms``, a column already in epoch ms (trade time).
    """
    ms = F.col(clock) if clock_is_ms else epoch_ms(clock)
    return trades.withColumn(name, floor_to(ms, window_ms))


def partial_aggregates(price: str = "price", quantity: str = "quantity",
                       buy_flag: str = "buyer_is_maker", trade_ts: str = "trade_ts_ms",
                       order: Column | str = "seq") -> list[Column]:
    """Aggregate expressions producing the mergeable bar state of a group of trades.

    ``order`` is the arrival order key: a single BIGINT (or DECIMAL) keeps the
    aggregation hash-based.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    p, q, ts = F.col(price), F.col(quantity), F.col(trade_ts)
    is_buy = F.coalesce(F.col(buy_flag), F.lit(False))
    zero = F.lit(0).cast(schemas.QUANTITY)
    set_order = F.when(ts != 0, order_col)
    return [
        F.max_by(p, order_col).alias("price"),
        F.sum(q).cast(schemas.VOLUME).alias("quantity"),
        F.sum(D.notional(p, q)).cast(schemas.NOTIONAL).alias("total_price"),
        F.sum(F.when(is_buy, q).otherwise(zero)).cast(schemas.VOLUME).alias("buy_volume"),
        F.sum(F.when(is_buy, zero).otherwise(q)).cast(schemas.VOLUME).alias("sell_volume"),
        F.coalesce(F.min_by(ts, set_order), F.lit(0).cast("bigint")).alias("window_start"),
        F.max_by(ts, order_col).alias("window_end"),
        F.min(set_order).alias("first_seq"),
        F.max(order_col).alias("last_seq"),
    ]


def partial_bars(trades: DataFrame, keys: Sequence[str] = BAR_KEYS,
                 order: Column | str = "seq", trade_ts: str = "trade_ts_ms") -> DataFrame:
    """Group trades by ``keys`` into mergeable partial bars."""
    return trades.groupBy(*keys).agg(*partial_aggregates(order=order, trade_ts=trade_ts))


def merge_aggregates() -> list[Column]:
    """Aggregate expressions that merge partial bars which carry their arrival order keys, exactly.

    The result equals aggregating the underlying trades directly: the first
    arrival with a set trade time wins the start, the last arrival the end and
    the price.
    """
    return [
        F.max_by("price", "last_seq").alias("price"),
        F.sum("quantity").cast(schemas.VOLUME).alias("quantity"),
        F.sum("total_price").cast(schemas.NOTIONAL).alias("total_price"),
        F.sum("buy_volume").cast(schemas.VOLUME).alias("buy_volume"),
        F.sum("sell_volume").cast(schemas.VOLUME).alias("sell_volume"),
        F.coalesce(F.min_by("window_start", "first_seq"),
                   F.lit(0).cast("bigint")).alias("window_start"),
        F.max_by("window_end", "last_seq").alias("window_end"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    ]


def merge_partial_bars(partials: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Merge the partial bars of each key (see ``merge_aggregates``)."""
    return partials.groupBy(*keys).agg(*merge_aggregates())


def merge_stored_shards(shards: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Merge stored partial bars that only carry the order key of their last trade.

    Sums add up; the price comes from the shard with the greatest non-null
    ``last_seq`` (null when no shard has one, or when that shard's price is
    null); the start is the least start (an unset 0 wins) and the end the
    greatest end, because a stored shard does not record the order key of its
    first trade.
    """
    return shards.groupBy(*keys).agg(
        F.max_by("price", "last_seq").alias("price"),
        F.sum("quantity").cast(schemas.VOLUME).alias("quantity"),
        F.sum("total_price").cast(schemas.NOTIONAL).alias("total_price"),
        F.sum("buy_volume").cast(schemas.VOLUME).alias("buy_volume"),
        F.sum("sell_volume").cast(schemas.VOLUME).alias("sell_volume"),
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.max("last_seq").alias("last_seq"),
    )


def finish_bars(partials: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Turn partial bars into bars: add VWAP and dominant direction."""
    return partials.select(
        *keys,
        F.col("price").cast(schemas.PRICE).alias("price"),
        F.col("quantity"),
        D.vwap("total_price", "quantity").alias("vwap"),
        F.col("total_price"),
        D.direction("buy_volume", "sell_volume").alias("direction"),
        F.col("window_start").cast("bigint").alias("window_start"),
        F.col("window_end").cast("bigint").alias("window_end"),
    )


def trade_bars(trades: DataFrame, window_ms: int = 5000, clock: str = "arrival_ts",
               clock_is_ms: bool = False, order: Column | str = "seq") -> DataFrame:
    """Bars per symbol and epoch-aligned window of ``clock`` from a trade table.

    Rows with a null symbol, price or quantity are left out; redeliveries count
    each time.  Windows are half-open ``[start, start + window_ms)``.
    """
    bucketed = with_bucket(countable_trades(trades), window_ms, clock, clock_is_ms)
    return finish_bars(partial_bars(bucketed, order=order))


def rollup(partials: DataFrame, window_ms: int) -> DataFrame:
    """Re-bucket partial bars to a coarser window that is a multiple of theirs."""
    coarser = partials.withColumn("bucket_start_ms", floor_to("bucket_start_ms", window_ms))
    return merge_partial_bars(coarser)


def first_arrivals(trades: DataFrame, key: Sequence[str] = ("symbol", "agg_trade_id"),
                   order: str = "seq") -> DataFrame:
    """Keep, per trade key, only the columns of its least-``order`` row.

    Built as one hash aggregate of ``min_by`` per column, so redeliveries are
    collapsed on the map side before the shuffle.  Rows whose key has a null
    part are returned unchanged: they cannot be identified.
    """
    others = [c for c in trades.columns if c not in key and c != order]
    keyed = trades.where(F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(False))
    unkeyed = trades.where(F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(True))
    firsts = keyed.groupBy(*key).agg(
        F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in others])
    return firsts.select(*trades.columns).unionByName(unkeyed)
