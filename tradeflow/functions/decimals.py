"""Exact decimal measures.

Spark keeps decimal sums exact as long as the result type has room, and its
decimal division rounds half-up.  The types below keep every step exact until
the one final rounding of VWAP to 8 places, as the bar definition requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow import schemas


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def notional(price: Column | str, quantity: Column | str) -> Column:
    """price x quantity: DECIMAL(18,8) x DECIMAL(18,8) is exactly DECIMAL(37,16)."""
    return col(price) * col(quantity)


def vwap(total_price: Column | str, quantity: Column | str) -> Column:
    """total_price / quantity, half-up to 8 places, when quantity > 0; else 0.

    DECIMAL(38,16) / DECIMAL(28,8) gives DECIMAL(38,8) rounded half-up.  The
    guard keeps the division from ever seeing a zero divisor (ANSI mode).
    """
    q = col(quantity)
    safe_q = F.when(q > 0, q)
    return F.coalesce(
        (col(total_price) / safe_q).cast(schemas.VWAP),
        F.lit(0).cast(schemas.VWAP),
    )


def direction(buy_volume: Column | str, sell_volume: Column | str) -> Column:
    """BUY when buy volume >= sell volume (ties, 0 against 0, are BUY)."""
    return F.when(col(buy_volume) >= col(sell_volume), F.lit("BUY")).otherwise(F.lit("SELL"))

