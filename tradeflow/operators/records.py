"""Topic records: encode trades and bars as keyed JSON records and decode them back.

A topic record has the columns a Kafka reader returns: ``key`` and ``value``
(bytes), ``topic``, ``partition``, ``offset`` and ``timestamp``.

* Raw topic: key ``symbol:aggTradeId`` (``null`` standing for a missing
  symbol), value ``{"symbol", "aggTradeId", "price", "quantity",
  "tradeTimestamp", "isBuyerMarket"}``.
* Enriched topic: key ``symbol``, value ``{"symbol", "price", "quantity",
  "vwap", "totalPrice", "direction", "windowStart", "windowEnd"}``.

Decimals are written as JSON numbers (their notation is not significant) and
read back exactly, rounded half-up to the column's scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions import json_fields as J

RAW_TOPIC = "market.agg-trades.raw"
ENRICHED_TOPIC = "market.agg-trades.enriched"

# Keeps null fields in the JSON value, so every record has all its keys.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def trade_key(symbol: Column | str = "symbol", trade_id: Column | str = "agg_trade_id") -> Column:
    """``symbol:aggTradeId`` as text, with ``null`` for a missing symbol."""
    sym = F.col(symbol) if isinstance(symbol, str) else symbol
    tid = F.col(trade_id) if isinstance(trade_id, str) else trade_id
    return F.concat(F.coalesce(sym, F.lit("null")), F.lit(":"), F.coalesce(tid.cast("string"), F.lit("null")))


def trade_value() -> Column:
    """The raw-topic JSON value of a trade row."""
    return F.to_json(F.struct(
        F.col("symbol").alias("symbol"),
        F.col("agg_trade_id").alias("aggTradeId"),
        F.col("price").alias("price"),
        F.col("quantity").alias("quantity"),
        F.col("trade_ts_ms").alias("tradeTimestamp"),
        F.col("buyer_is_maker").alias("isBuyerMarket"),
    ), JSON_OPTIONS)


def encode_trades(trades: DataFrame) -> DataFrame:
    """Trades -> (seq, key text, value text)."""
    return trades.select("seq", trade_key().alias("key"), trade_value().alias("value"))


def bar_value() -> Column:
    """The enriched-topic JSON value of a bar row (bucket_start_ms stays out)."""
    return F.to_json(F.struct(
        F.col("symbol").alias("symbol"),
        F.col("price").alias("price"),
        F.col("quantity").alias("quantity"),
        F.col("vwap").alias("vwap"),
        F.col("total_price").alias("totalPrice"),
        F.col("direction").alias("direction"),
        F.col("window_start").alias("windowStart"),
        F.col("window_end").alias("windowEnd"),
    ), JSON_OPTIONS)


def encode_bars(bars: DataFrame) -> DataFrame:
    """Bars -> (key = UTF-8 symbol bytes, bucket_start_ms, value text)."""
    return bars.select(F.encode("symbol", "UTF-8").alias("key"), "bucket_start_ms",
                       bar_value().alias("value"))


def header(name: str) -> Column:
    """Text of a record's header."""
    return F.decode(F.filter("headers", lambda h: h["key"] == name)[0]["value"], "UTF-8")


def as_records(keyed: DataFrame, topic: str) -> DataFrame:
    """(key, value) text or bytes -> the (key, value, topic) layout of a topic writer."""
    def to_bytes(c: str) -> Column:
        dtype = dict(keyed.dtypes)[c]
        return F.col(c) if dtype == "binary" else F.encode(F.col(c), "UTF-8")
    return keyed.select(to_bytes("key").alias("key"), to_bytes("value").alias("value"),
                        F.lit(topic).alias("topic"))


RAW_FIELDS = set(schemas.RAW_VALUE_FIELDS)


def decode_trades(records: DataFrame) -> DataFrame:
    """Raw-topic records -> typed trades with the lenient defaults of the processor.

    Adds symbol, agg_trade_id, price, quantity, trade_ts_ms, buyer_is_maker,
    unknown_keys and reject_reason to the record columns:

    * aggTradeId, tradeTimestamp: integers, a quoted integer reads as that
      integer, missing (or JSON null) gives 0;
    * price, quantity: a JSON number (plain or exponent form) or numeric
      string, exact, half-up to 8 places; missing or null give null;
    * isBuyerMarket: missing gives false (a quoted boolean is read);
    * unknown_keys: other top-level keys, sorted;
    * a value that is not a JSON object gives null fields, false and null keys.

    reject_reason is the first of malformed, unknown_key, bad_symbol, bad_id,
    bad_price, bad_quantity that applies, else null: the records the
    enrichment cannot aggregate.
    """
    text = F.col("value").cast("string")
    doc = F.col("_doc")
    parsed = J.with_parsed(records.withColumn("_text", text), F.col("_text"))
    is_obj = J.is_object(doc)

    def lenient_long(key: str) -> Column:
        k = J.kind(doc, key)
        return F.when(is_obj, F.when(k.isNull() | (k == "VOID"), F.lit(0).cast("bigint"))
                      .otherwise(J.as_lenient_long(doc, key)))

    flag_kind = J.kind(doc, "isBuyerMarket")
    flag = F.when(flag_kind == "BOOLEAN", F.try_variant_get(doc, "$.isBuyerMarket", "boolean")) \
        .when(flag_kind == "STRING", F.lower(F.try_variant_get(doc, "$.isBuyerMarket", "string")) == "true")
    known = F.array(*[F.lit(k) for k in schemas.RAW_VALUE_FIELDS])
    decoded = parsed.select(
        "*",
        F.when(is_obj, J.as_string(doc, "symbol")).alias("symbol"),
        lenient_long("aggTradeId").alias("agg_trade_id"),
        J.as_number(doc, "price", schemas.PRICE).alias("price"),
        J.as_number(doc, "quantity", schemas.QUANTITY).alias("quantity"),
        lenient_long("tradeTimestamp").alias("trade_ts_ms"),
        F.coalesce(flag, F.lit(False)).alias("buyer_is_maker"),
        F.when(is_obj, F.array_sort(F.array_except(J.keys(F.col("_text")), known))).alias("unknown_keys"),
        is_obj.alias("_is_obj"),
    )
    reason = (F.when(~F.col("_is_obj"), F.lit("malformed"))
              .when(F.size("unknown_keys") > 0, F.lit("unknown_key"))
              .when(F.col("symbol").isNull(), F.lit("bad_symbol"))
              .when(F.col("agg_trade_id").isNull(), F.lit("bad_id"))
              .when(F.col("price").isNull(), F.lit("bad_price"))
              .when(F.col("quantity").isNull(), F.lit("bad_quantity")))
    return decoded.withColumn("reject_reason", reason).drop("_doc", "_text", "_is_obj")


BAR_NUMBER_TYPES = {
    "price": schemas.PRICE, "quantity": schemas.VOLUME, "vwap": schemas.VWAP,
    "totalPrice": schemas.NOTIONAL,
}


def decode_bars(records: DataFrame) -> DataFrame:
    """Enriched-topic records -> typed bars; missing or null fields give null."""
    doc = F.col("_doc")
    parsed = J.with_parsed(records, F.col("value").cast("string"))

    def number(key: str) -> Column:
        return J.as_number(doc, key, BAR_NUMBER_TYPES[key])

    return parsed.select(
        "*",
        J.as_string(doc, "symbol").alias("symbol"),
        number("price").alias("price"),
        number("quantity").alias("quantity"),
        number("vwap").alias("vwap"),
        number("totalPrice").alias("total_price"),
        J.as_string(doc, "direction").alias("direction"),
        J.as_lenient_long(doc, "windowStart").alias("window_start"),
        J.as_lenient_long(doc, "windowEnd").alias("window_end"),
    ).drop("_doc")


def latest_per_key(records: DataFrame, key: str = "key") -> DataFrame:
    """Keep the newest record of each key, as a compacted topic guarantees.

    A key normally stays in one partition, where the greatest offset is the
    newest.  Should a key span partitions, the greatest (timestamp,
    partition, offset) wins.  One aggregation, usable in batch and in
    update-mode streams.
    """
    cols = [c for c in records.columns if c != key]
    rec = F.struct(*[F.col(c) for c in cols])
    latest = records.groupBy(key).agg(
        F.max_by(rec, "offset").alias("_by_offset"),
        F.max_by(rec, F.struct("timestamp", "partition", "offset")).alias("_by_time"),
        (F.min("partition") == F.max("partition")).alias("_one_partition"),
    )
    chosen = F.when(F.col("_one_partition"), F.col("_by_offset")).otherwise(F.col("_by_time"))
    return latest.select(key, *[chosen[c].alias(c) for c in cols])
