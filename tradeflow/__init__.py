"""tradeflow: exchange-trade analytics on Spark.

Decodes and validates JSON trade frames, publishes them as keyed topic
records, and turns trades into per-symbol bars (last price, volume, VWAP,
notional, dominant side, first and last trade time) with exact decimal
arithmetic.  Every job is a DataFrame -> DataFrame function, so the same code
serves batch tables and Structured Streaming.
"""

__all__ = ["schemas", "session"]
