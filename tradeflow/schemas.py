"""Declared schemas and decimal types shared by every job.

Decimal widths are chosen so that sums and products stay exact:
price and quantity DECIMAL(18,8) multiply into DECIMAL(37,16) without
rounding, sums widen to DECIMAL(28,8) / DECIMAL(38,16), and the VWAP division
lands on DECIMAL(38,8) rounded half-up.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)
QUANTITY = T.DecimalType(18, 8)
VOLUME = T.DecimalType(28, 8)
NOTIONAL = T.DecimalType(38, 16)
VWAP = T.DecimalType(38, 8)

TRADE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("agg_trade_id", T.LongType()),
    T.StructField("price", PRICE),
    T.StructField("quantity", QUANTITY),
    T.StructField("trade_ts_ms", T.LongType()),
    T.StructField("buyer_is_maker", T.BooleanType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

FEED_FRAMES = T.StructType([
    T.StructField("frame_seq", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

# The columns a topic reader returns (Spark's Kafka source layout).
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

PARTIAL_BARS = T.StructType([
    T.StructField("shard_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bucket_start_ms", T.LongType()),
    T.StructField("price", PRICE),
    T.StructField("quantity", VOLUME),
    T.StructField("total_price", NOTIONAL),
    T.StructField("buy_volume", VOLUME),
    T.StructField("sell_volume", VOLUME),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("last_seq", T.LongType()),
])

TABLES = {
    "trade_log": TRADE_LOG,
    "feed_frames": FEED_FRAMES,
    "raw_records": TOPIC_RECORDS,
    "mirror_records": TOPIC_RECORDS,
    "bar_records": TOPIC_RECORDS,
    "partial_bars": PARTIAL_BARS,
}

# Field names of the raw-topic JSON value, in record order.
RAW_VALUE_FIELDS = ["symbol", "aggTradeId", "price", "quantity", "tradeTimestamp", "isBuyerMarket"]

# Field names of the enriched-topic JSON value, in record order.
BAR_VALUE_FIELDS = ["symbol", "price", "quantity", "vwap", "totalPrice", "direction",
                    "windowStart", "windowEnd"]

# Column layout of a bar as every bar-producing job returns it.
BAR_COLUMNS = ["symbol", "bucket_start_ms", "price", "quantity", "vwap", "total_price",
               "direction", "window_start", "window_end"]
