"""Feed frames: decode, validate and deduplicate landed JSON trade frames.

A frame is one JSON object from the exchange's aggregate-trade feed, e.g.
``{"e":..,"E":..,"s":"XXXUSDQ","a":..,"p":"12.50000000",
"q":"0.40000000","f":..,"l":..,"T":..,"m":false,"M":true}``.  Six keys are
kept: ``s`` symbol, ``a`` trade id, ``p`` price, ``q`` quantity, ``T`` trade
time (epoch ms) and ``m`` buyer-is-maker; the rest are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions import json_fields as J

DECODED_COLUMNS = ["symbol", "agg_trade_id", "price", "quantity", "trade_ts_ms", "buyer_is_maker"]

# Reject reasons in the order they are tested; the first that applies wins.
REJECT_REASONS = ["malformed", "bad_symbol", "bad_id", "bad_price", "bad_quantity", "bad_time"]


def decode_and_validate(frames: DataFrame, frame_col: str = "frame") -> DataFrame:
    """Add the six decoded fields and ``reject_reason`` (null when accepted).

    * symbol: ``s`` if a JSON string; trade id and time: ``a`` and ``T`` if JSON
      integers (a quoted number gives null); price and quantity: ``p`` and
      ``q`` as a string or number whose text is a plain decimal fitting
      DECIMAL(18,8) after half-up rounding; buyer_is_maker: true only for a
      JSON ``true``.  A frame that is not a JSON object decodes to nulls and false.
    * reject_reason: ``malformed`` (not an object, or none of s, a, p, q, T
      present), ``bad_symbol`` (missing, null, not a string or empty),
      ``bad_id``, ``bad_price``, ``bad_quantity``, ``bad_time``.  A missing or
      quoted ``m`` is not a reject.

    The frame is parsed once; the parsed value is an intermediate column.
    """
    doc = F.col("_doc")
    parsed = J.with_parsed(frames, F.col(frame_col))
    decoded = parsed.select(
        "*",
        J.as_string(doc, "s").alias("symbol"),
        J.as_strict_long(doc, "a").alias("agg_trade_id"),
        J.as_plain_decimal(doc, "p", schemas.PRICE).alias("price"),
        J.as_plain_decimal(doc, "q", schemas.QUANTITY).alias("quantity"),
        J.as_strict_long(doc, "T").alias("trade_ts_ms"),
        J.is_true(doc, "m").alias("buyer_is_maker"),
        (J.is_object(doc) & (J.present(doc, "s") | J.present(doc, "a") | J.present(doc, "p")
                             | J.present(doc, "q") | J.present(doc, "T"))).alias("_readable"),
    )
    reason = (F.when(~F.col("_readable"), F.lit("malformed"))
              .when(F.col("symbol").isNull() | (F.col("symbol") == ""), F.lit("bad_symbol"))
              .when(F.col("agg_trade_id").isNull(), F.lit("bad_id"))
              .when(F.col("price").isNull(), F.lit("bad_price"))
              .when(F.col("quantity").isNull(), F.lit("bad_quantity"))
              .when(F.col("trade_ts_ms").isNull(), F.lit("bad_time")))
    return decoded.withColumn("reject_reason", reason).drop("_doc", "_readable")


def unique_rows(rows: DataFrame) -> DataFrame:
    """Rows equal in every column count once.

    Copies of a landed row (same frame_seq) are equal in every column, so a
    ``distinct`` over all columns removes them; unlike a deduplication on
    frame_seq alone it needs no aggregation buffer for the wide text columns
    and stays a hash aggregate with a map-side step.
    """
    return rows.distinct()


def first_receipts(frames: DataFrame) -> DataFrame:
    """Collapse frames the feed sent more than once under new frame_seq values.

    Frames with the same stream and byte-identical text are one frame; the
    one with the least frame_seq is kept.  ``copies`` counts the distinct
    frame_seq values merged into it, so exact copies of a row (same
    frame_seq) count once without a separate deduplication pass.
    """
    return (frames.groupBy("stream", "frame")
            .agg(F.min("frame_seq").alias("frame_seq"),
                 F.min_by("received_at", "frame_seq").alias("received_at"),
                 F.count_distinct("frame_seq").alias("copies"))
            .select("frame_seq", "stream", "received_at", "frame", "copies"))
