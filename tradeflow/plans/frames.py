"""Jobs over landed feed frames: scan, decode, validate, deduplicate, land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import session
from tradeflow.functions.time import utc_day, utc_hour
from tradeflow.operators import frames as FR
from tradeflow.sources.tables import stream_stored_table
from tradeflow.sources.tables import feed_frames as stored_frames


def feed_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored frames."""
    return stored_frames(spark, base_dir)


def frame_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed frames with their declared schema, every stored row, text untouched."""
    return stored_frames(spark, base_dir)


def frame_stream(spark: SparkSession, base_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same frames as a stream over the landing folder (declared schema)."""
    return stream_stored_table(spark, base_dir, "feed_frames", max_files_per_trigger)


def frame_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames as typed trades, one row per stored row."""
    decoded = FR.decode_and_validate(feed_frames(spark, base_dir))
    return decoded.select("frame_seq", *FR.DECODED_COLUMNS)


def frame_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored frame with the reason the ingest would reject it, or null."""
    return FR.decode_and_validate(feed_frames(spark, base_dir)).select("frame_seq", "reject_reason")


def frame_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames with re-landed copies and repeated sends removed, first receipt kept."""
    return FR.first_receipts(feed_frames(spark, base_dir))


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected frames per stream, UTC hour of receipt and reason."""
    checked = FR.decode_and_validate(feed_frames(spark, base_dir))
    return (checked.where(F.col("reject_reason").isNotNull())
            .groupBy("stream", utc_hour("received_at").alias("hour_start"), "reject_reason")
            .agg(F.count_distinct("frame_seq").alias("frames")))


class FrameValidationError(RuntimeError):
    """Raised in fail mode for the first rejected frame."""


def fail_fast(checked: DataFrame) -> DataFrame:
    """Fail mode: raise for the first rejected frame (least frame_seq), naming it.

    Only the one offending row reaches the driver.
    """
    first = (checked.where(F.col("reject_reason").isNotNull())
             .orderBy("frame_seq").select("frame_seq", "reject_reason").limit(1).collect())
    if first:
        raise FrameValidationError(
            f"frame {first[0]['frame_seq']} rejected: {first[0]['reject_reason']}")
    return checked


def split_accepted(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarantine mode: (accepted, rejected) as two outputs of the same plan."""
    return (checked.where(F.col("reject_reason").isNull()),
            checked.where(F.col("reject_reason").isNotNull()))


TRADE_COLUMNS = ["seq", "symbol", "agg_trade_id", "price", "quantity", "trade_ts_ms",
                 "buyer_is_maker", "arrival_ts"]


def land_frames(spark: SparkSession, frames: DataFrame, trade_path: str,
                quarantine_path: str) -> None:
    """Land frames into a typed trade table and a quarantine table, idempotently.

    Both tables are partitioned by UTC arrival date and keyed by frame_seq.
    Rows already landed are removed with an anti-join on (date, seq), for which
    only the stored dates that the new frames touch are read.  Re-running over the
    same frames, or over landed frames plus new ones, adds nothing twice.
    """
    # Parsed once, kept for both outputs (memory and disk).
    checked = FR.decode_and_validate(frames).persist()
    accepted, rejected = split_accepted(checked)
    trades = FR.unique_rows(accepted.select(
        F.col("frame_seq").alias("seq"), *FR.DECODED_COLUMNS,
        F.col("received_at").alias("arrival_ts"),
        utc_day("received_at").alias("arrival_date")))
    quarantined = FR.unique_rows(rejected.select(
        "frame_seq", "stream", "received_at", "frame", "reject_reason",
        utc_day("received_at").alias("arrival_date")))
    dates = [row[0] for row in frames.select(utc_day("received_at")).distinct().collect()]
    _upsert(spark, trades, trade_path, ["arrival_date", "seq"], dates)
    _upsert(spark, quarantined, quarantine_path, ["arrival_date", "frame_seq"], dates)
    checked.unpersist()


def landed_on(spark: SparkSession, path: str, dates: list[dt.date]) -> DataFrame | None:
    """The rows of a landed table that arrived on ``dates`` (as literals, so other partitions aren't read)."""
    stored = session.read_if_written(spark, path)
    return None if stored is None else stored.where(F.col("arrival_date").isin(dates))


def _upsert(spark: SparkSession, rows: DataFrame, path: str, key: list[str], dates: list[dt.date]) -> None:
    stored = landed_on(spark, path, dates)
    new_rows = rows if stored is None else rows.join(stored.select(*key), key, "left_anti")
    new_rows.write.mode("append").partitionBy("arrival_date").parquet(path)


def land_trades(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Land all stored frames and return the landed trade table.

    ``target_dir`` holds ``trades/`` and ``quarantine/``; by default a new folder
    under the session's checkpoint root.
    """
    target = target_dir or session.run_dir(spark, "land_trades")
    land_frames(spark, feed_frames(spark, base_dir), f"{target}/trades", f"{target}/quarantine")
    return spark.read.parquet(f"{target}/trades").select(*TRADE_COLUMNS)


FRAME_FIELDS_SQL = """
  WITH v AS (SELECT *, CASE WHEN json_valid(frame) THEN frame ELSE 'null' END AS j FROM feed_frames),
  o AS (SELECT *, json_type(j) = 'OBJECT' AS is_obj,
               CASE WHEN json_type(j) = 'OBJECT' THEN j ELSE '{}' END AS doc FROM v)
  SELECT frame_seq, stream, received_at, frame, is_obj,
         json_type(doc, '$.s') AS ks, json_type(doc, '$.a') AS ka, json_type(doc, '$.p') AS kp,
         json_type(doc, '$.q') AS kq, json_type(doc, '$.T') AS kt, json_type(doc, '$.m') AS km,
         doc->>'$.s' AS vs, doc->>'$.a' AS va, doc->>'$.p' AS vp, doc->>'$.q' AS vq,
         doc->>'$.T' AS vt, doc->>'$.m' AS vm
  FROM o
"""

# Decoded frame fields in DuckDB: the plain-decimal rule for p and q, integer
# types for a and T, string type for s, JSON true for m.
FRAME_DECODED_SQL = f"""
WITH f AS ({FRAME_FIELDS_SQL})
SELECT frame_seq, stream, received_at, frame, is_obj,
       CASE WHEN ks = 'VARCHAR' THEN vs END AS symbol,
       CASE WHEN ka IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(va AS BIGINT) END AS agg_trade_id,
       CASE WHEN kp IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
             AND regexp_full_match(vp, '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(vp AS DECIMAL(38,18)) AS DECIMAL(18,8)) END AS price,
       CASE WHEN kq IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
             AND regexp_full_match(vq, '-?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(vq AS DECIMAL(38,18)) AS DECIMAL(18,8)) END AS quantity,
       CASE WHEN kt IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(vt AS BIGINT) END AS trade_ts_ms,
       coalesce(km = 'BOOLEAN' AND vm = 'true', false) AS buyer_is_maker,
       is_obj AND (ks IS NOT NULL OR ka IS NOT NULL OR kp IS NOT NULL OR kq IS NOT NULL
                   OR kt IS NOT NULL) AS readable
FROM f
"""

FRAME_CHECKED_SQL = f"""
SELECT *, CASE WHEN NOT coalesce(readable, false) THEN 'malformed'
               WHEN symbol IS NULL OR symbol = '' THEN 'bad_symbol'
               WHEN agg_trade_id IS NULL THEN 'bad_id'
               WHEN price IS NULL THEN 'bad_price'
               WHEN quantity IS NULL THEN 'bad_quantity'
               WHEN trade_ts_ms IS NULL THEN 'bad_time' END AS reject_reason
FROM ({FRAME_DECODED_SQL})
"""

# DuckDB statement of frame_decode.
FRAME_DECODE_SQL = f"""
SELECT frame_seq, symbol, agg_trade_id, price, quantity, trade_ts_ms, buyer_is_maker
FROM ({FRAME_DECODED_SQL})
"""

# DuckDB statement of frame_validate.
FRAME_VALIDATE_SQL = f"SELECT frame_seq, reject_reason FROM ({FRAME_CHECKED_SQL})"

# DuckDB statement of frame_scan.
FRAME_SCAN_SQL = "SELECT frame_seq, stream, received_at, frame FROM feed_frames"

# DuckDB statement of frame_dedup.
FRAME_DEDUP_SQL = """
WITH u AS (SELECT DISTINCT ON (frame_seq) * FROM feed_frames)
SELECT min(frame_seq) AS frame_seq, stream, arg_min(received_at, frame_seq) AS received_at,
       frame, count(*) AS copies
FROM u GROUP BY stream, frame
"""

# DuckDB statement of quarantine_report.
QUARANTINE_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({FRAME_CHECKED_SQL}) QUALIFY row_number() OVER (PARTITION BY frame_seq) = 1)
SELECT stream, date_trunc('hour', received_at) AS hour_start, reject_reason,
       count(*) AS frames
FROM c WHERE reject_reason IS NOT NULL
GROUP BY ALL
"""

# DuckDB statement of land_trades.
LAND_TRADES_SQL = f"""
WITH c AS (SELECT * FROM ({FRAME_CHECKED_SQL}) QUALIFY row_number() OVER (PARTITION BY frame_seq) = 1)
SELECT frame_seq AS seq, symbol, agg_trade_id, price, quantity, trade_ts_ms, buyer_is_maker,
       received_at AS arrival_ts
FROM c WHERE reject_reason IS NULL
"""
