"""Jobs over the raw and enriched topics: codecs, compaction, audits and statistics."""

from __future__ import annotations

import time
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import session
from tradeflow.functions.time import epoch_ms, floor_to, utc_hour
from tradeflow.operators import bars as B
from tradeflow.operators import records as R
from tradeflow.plans.bars import BAR_WINDOW_MS, bar_sql
from tradeflow.sources import topics as TP
from tradeflow.sources.tables import bar_records as stored_bar_records
from tradeflow.sources.tables import raw_records as stored_raw_records
from tradeflow.sources.tables import trade_log

def raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored raw-topic records."""
    return stored_raw_records(spark, base_dir)


def bar_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored enriched-topic records."""
    return stored_bar_records(spark, base_dir)


TRADE_COLUMNS = ["symbol", "agg_trade_id", "price", "quantity", "trade_ts_ms", "buyer_is_maker"]
BAR_FIELDS = ["price", "quantity", "vwap", "total_price", "direction", "window_start", "window_end"]


def trade_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade-log row as a raw-topic record: key text and JSON value text."""
    return R.encode_trades(trade_log(spark, base_dir))


def trade_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-topic values back into typed trades, with unknown keys listed."""
    return R.decode_trades(raw_records(spark, base_dir)).select(
        "partition", "offset", *TRADE_COLUMNS, "unknown_keys")


def raw_record_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reason the enrichment would fail on each raw-topic record, or null."""
    return R.decode_trades(raw_records(spark, base_dir)).select("partition", "offset", "reject_reason")


def bar_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s bars of the trade log as enriched-topic records (key, bucket, JSON value)."""
    return R.encode_bars(B.trade_bars(trade_log(spark, base_dir), BAR_WINDOW_MS))


def bar_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched-topic records back into typed bars, one row per record."""
    return R.decode_bars(bar_records(spark, base_dir)).select(
        "partition", "offset", "symbol", *BAR_FIELDS)


def raw_topic_source(spark: SparkSession, base_dir: str, servers: str | None = None,
                     topic: str = R.RAW_TOPIC, group_prefix: str | None = None) -> DataFrame:
    """Every raw-topic record from the earliest offset, value as text.

    With ``servers`` the topic is read from Kafka; otherwise the stored
    records under ``base_dir`` stand in for it.
    """
    records = TP.read_topic(spark, path=f"{base_dir.rstrip('/')}/raw_records.parquet",
                            servers=servers, topic=topic, group_prefix=group_prefix)
    return TP.value_text(records)


def _publish_and_read_back(spark: SparkSession, records: DataFrame, purpose: str,
                           servers: str | None, topic: str, target: str | None) -> DataFrame:
    path = target or session.run_dir(spark, purpose)
    started_ms = time.time_ns() // 1_000_000
    TP.write_records(records, path=path, servers=servers, topic=topic)
    if servers:
        back = TP.read_topic(spark, servers=servers, topic=topic, since_ms=started_ms)
    else:
        back = spark.read.parquet(path)
    return back.select("key", "value", "topic")


def raw_topic_sink(spark: SparkSession, base_dir: str, topic: str = R.RAW_TOPIC,
                   servers: str | None = None, target: str | None = None) -> DataFrame:
    """Publish one keyed record per trade-log row and return the records read back.

    Records handed to the sink but missing from the topic read back are
    written to ``<target>_failed`` (key, value, topic) as the failed sends.
    """
    target = target or session.run_dir(spark, "raw_topic_sink")
    sent = R.as_records(R.encode_trades(trade_log(spark, base_dir)), topic)
    back = _publish_and_read_back(spark, sent, "raw_topic_sink", servers, topic, target)
    failed_sends(sent, back).write.mode("overwrite").parquet(f"{target}_failed")
    return back


KEY_BUCKETS = 4096
"""Parts of a topic, by hash of the key, that are compared by their digests."""


def _key_bucket() -> F.Column:
    return F.pmod(F.xxhash64("key"), F.lit(KEY_BUCKETS))


def differing_buckets(sent: DataFrame, read_back: DataFrame) -> list[int]:
    """Key buckets whose records differ between the two, by their number and the sum of their hashes."""
    def digest(records: DataFrame, name: str) -> DataFrame:
        hashes = F.sum(F.xxhash64("key", "value", "topic").cast("decimal(20,0)"))
        return records.groupBy(_key_bucket().alias("bucket")).agg(F.struct(F.count(F.lit(1)), hashes).alias(name))

    both = digest(sent, "sent").join(digest(read_back, "back"), "bucket", "full")
    return [row["bucket"] for row in both.where(~F.col("sent").eqNullSafe(F.col("back"))).select("bucket").collect()]


def failed_sends(sent: DataFrame, read_back: DataFrame) -> DataFrame:
    """Records handed to the sink that are missing from the topic read back, each missing copy once.

    Only the buckets of keys whose digests differ are compared record by record: if nothing is missing, no record
    is shuffled.
    """
    columns = ["key", "value", "topic"]
    suspect = _key_bucket().isin(differing_buckets(sent, read_back))
    return sent.where(suspect).select(*columns).exceptAll(read_back.where(suspect).select(*columns))


def publish_bar_records(spark: SparkSession, base_dir: str, topic: str = R.ENRICHED_TOPIC,
                        servers: str | None = None, target: str | None = None) -> DataFrame:
    """Backfill: publish one keyed record per 5 s bar in one batch write and return the
    records read back.  (The continuous form is ``streaming.enrich.enriched_topic_sink``.)"""
    bars = R.encode_bars(B.trade_bars(trade_log(spark, base_dir), BAR_WINDOW_MS))
    return _publish_and_read_back(spark, R.as_records(bars, topic), "enriched_topic_sink",
                                  servers, topic, target)


def latest_trade_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest raw-topic record per key (what a compacted topic keeps), as text."""
    latest = R.latest_per_key(raw_records(spark, base_dir))
    return latest.select(F.col("key").cast("string").alias("key"), "partition", "offset",
                         "timestamp", F.col("value").cast("string").alias("value"))


def latest_bar_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current market snapshot: the newest enriched-topic bar per symbol, decoded."""
    latest = R.latest_per_key(bar_records(spark, base_dir))
    decoded = R.decode_bars(latest.drop("symbol") if "symbol" in latest.columns else latest)
    return decoded.select(F.col("key").cast("string").alias("symbol"), "offset", *BAR_FIELDS)


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-topic keys delivered more than once, and whether the value changed."""
    per_key = raw_records(spark, base_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return per_key.where(F.col("records") > 1).select(
        F.col("key").cast("string").alias("key"), "records", "distinct_values",
        (F.col("distinct_values") > 1).alias("changed"), "first_offset", "last_offset")


def topic_partition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, keys, records compaction would remove, offset and time ranges."""
    stats = raw_records(spark, base_dir).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("keys"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    return stats.select("topic", "partition", "records", "keys",
                        (F.col("records") - F.col("keys")).alias("compactable"),
                        "min_offset", "max_offset", "min_timestamp", "max_timestamp")


def delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every trade-log row: whether, how often and where its key reached the raw topic.

    The topic side is aggregated to one row per key first (partial
    aggregation absorbs redeliveries), then joined to the trades on the key.
    Spark picks the join strategy from runtime sizes (adaptive execution):
    a sort-merge join on the key at scale, a broadcast only when the
    aggregated side is measured to be small.
    """
    delivered = raw_records(spark, base_dir).groupBy(F.col("key").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("partition", "offset").alias("partition"),
        F.min("offset").alias("first_offset"),
    )
    trades = trade_log(spark, base_dir).select("seq", R.trade_key().alias("key"))
    audited = trades.join(delivered, "key", "left")
    return audited.select(
        "seq", "key", (F.coalesce(F.col("deliveries"), F.lit(0)) > 0).alias("delivered"),
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        "partition", "first_offset")


def _record_order() -> F.Column:
    """agg_trade_id then offset as one exact DECIMAL(38,0) key (offset < 10^19)."""
    return (F.col("agg_trade_id").cast("decimal(38,0)") * F.lit(Decimal(10 ** 19)).cast("decimal(38,0)")
            + F.col("offset").cast("decimal(38,0)")).cast("decimal(38,0)")


def topic_trades(records: DataFrame) -> DataFrame:
    """Decoded raw-topic records a bar can count, bucketed on record time (5 s).

    Records with a null symbol, price or quantity, or with an unknown JSON
    key, are left out.
    """
    decoded = B.countable_trades(R.decode_trades(records))
    usable = decoded.where(F.coalesce(F.size("unknown_keys"), F.lit(0)) == 0)
    return usable.withColumn("bucket_start_ms", floor_to(epoch_ms("timestamp"), BAR_WINDOW_MS))


def compacted_topic_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s bars from the raw topic as a compacted reader sees it: newest record per key,
    decoded, then aggregated on record time in trade-id order."""
    latest = R.latest_per_key(raw_records(spark, base_dir))
    trades = topic_trades(latest)
    return B.finish_bars(B.partial_bars(trades, order="agg_trade_id"))


def corrected_records(records: DataFrame) -> DataFrame:
    """Each key once: the value of its newest record at the time of its first one."""
    return records.groupBy("key").agg(
        F.max_by("value", "offset").alias("value"), F.min_by("timestamp", "offset").alias("timestamp"),
        F.max("offset").alias("offset"))


def bar_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published 5 s bars that redelivered or corrected trades made wrong, each with the right bar.

    The published bar counts every record, the revised one each key once.  A bar that only
    redeliveries had filled is withdrawn: its revised columns are null.
    """
    records = raw_records(spark, base_dir)

    def bars(source: DataFrame, name: str) -> DataFrame:
        built = B.finish_bars(B.partial_bars(topic_trades(source).withColumn("_order", _record_order()),
                                             order="_order"))
        return built.select(*B.BAR_KEYS, F.struct(*BAR_FIELDS).alias(name))

    both = bars(records, "published").join(bars(corrected_records(records), "revised"), list(B.BAR_KEYS), "full")
    return both.where(~F.col("published").eqNullSafe(F.col("revised"))).select(
        *B.BAR_KEYS, *[F.col(f"revised.{c}").alias(c) for c in BAR_FIELDS],
        F.col("published.quantity").alias("published_quantity"), F.col("published.vwap").alias("published_vwap"))


def publish_lag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Producer lag (record time - trade time) per raw-topic partition and UTC hour,
    with exact nearest-rank p50 and p99 (the value at position ceil(p * n)).

    The percentiles come from counts per distinct lag accumulated in lag
    order, so a busy partition-hour is never gathered into one buffer.
    """
    from tradeflow.plans.analytics import latency_stats
    decoded = R.decode_trades(raw_records(spark, base_dir))
    lagged = (decoded.where(F.col("trade_ts_ms").isNotNull() & (F.col("trade_ts_ms") != 0))
              .select("partition", utc_hour("timestamp").alias("hour_start"),
                      (epoch_ms("timestamp") - F.col("trade_ts_ms")).alias("lag_ms")))
    return latency_stats(lagged, ["partition", "hour_start"], "lag_ms", "records")


# Raw-topic values decoded in DuckDB with the same lenient rules.
RAW_DECODED_SQL = """
WITH v AS (SELECT *, decode(value) AS txt FROM raw_records),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt ELSE 'null' END AS jt FROM v),
o AS (SELECT *, json_type(jt) = 'OBJECT' AS is_obj,
             CASE WHEN json_type(jt) = 'OBJECT' THEN jt ELSE '{}' END AS doc FROM j),
k AS (SELECT *,
        json_type(doc, '$.symbol') AS ks, json_type(doc, '$.aggTradeId') AS ka,
        json_type(doc, '$.price') AS kp, json_type(doc, '$.quantity') AS kq,
        json_type(doc, '$.tradeTimestamp') AS kt, json_type(doc, '$.isBuyerMarket') AS km,
        doc->>'$.aggTradeId' AS va, doc->>'$.price' AS vp, doc->>'$.quantity' AS vq,
        doc->>'$.tradeTimestamp' AS vt, doc->>'$.isBuyerMarket' AS vm
      FROM o)
SELECT key, topic, partition, "offset", "timestamp", is_obj,
  CASE WHEN is_obj AND ks = 'VARCHAR' THEN doc->>'$.symbol' END AS symbol,
  CASE WHEN is_obj THEN CASE WHEN ka IS NULL OR ka = 'NULL' THEN 0
       WHEN ka IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(va AS BIGINT)
       WHEN ka = 'VARCHAR' AND regexp_full_match(trim(va), '-?[0-9]+') THEN TRY_CAST(trim(va) AS BIGINT)
       END END AS agg_trade_id,
  CASE WHEN kp IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
       THEN TRY_CAST(TRY_CAST(trim(vp) AS DECIMAL(38,18)) AS DECIMAL(18,8)) END AS price,
  CASE WHEN kq IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
       THEN TRY_CAST(TRY_CAST(trim(vq) AS DECIMAL(38,18)) AS DECIMAL(18,8)) END AS quantity,
  CASE WHEN is_obj THEN CASE WHEN kt IS NULL OR kt = 'NULL' THEN 0
       WHEN kt IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(vt AS BIGINT)
       WHEN kt = 'VARCHAR' AND regexp_full_match(trim(vt), '-?[0-9]+') THEN TRY_CAST(trim(vt) AS BIGINT)
       END END AS trade_ts_ms,
  coalesce(CASE WHEN km = 'BOOLEAN' THEN vm = 'true' WHEN km = 'VARCHAR' THEN lower(vm) = 'true' END,
           false) AS buyer_is_maker,
  CASE WHEN is_obj THEN list_sort(list_distinct(list_filter(json_keys(doc), lambda x: x NOT IN
       ('symbol', 'aggTradeId', 'price', 'quantity', 'tradeTimestamp', 'isBuyerMarket')))) END
       AS unknown_keys
FROM k
"""

# DuckDB statement of trade_decode.
TRADE_DECODE_SQL = f"""
SELECT partition, "offset", symbol, agg_trade_id, price, quantity, trade_ts_ms, buyer_is_maker,
       unknown_keys
FROM ({RAW_DECODED_SQL})
"""

RAW_CHECKED_SQL = f"""
SELECT *, CASE WHEN NOT is_obj THEN 'malformed'
               WHEN len(unknown_keys) > 0 THEN 'unknown_key'
               WHEN symbol IS NULL THEN 'bad_symbol'
               WHEN agg_trade_id IS NULL THEN 'bad_id'
               WHEN price IS NULL THEN 'bad_price'
               WHEN quantity IS NULL THEN 'bad_quantity' END AS reject_reason
FROM ({RAW_DECODED_SQL})
"""

# DuckDB statement of raw_record_validate.
RAW_RECORD_VALIDATE_SQL = f'SELECT partition, "offset", reject_reason FROM ({RAW_CHECKED_SQL})'

# DuckDB statement of raw_topic_source.
RAW_TOPIC_SOURCE_SQL = 'SELECT partition, "offset", decode(value) AS value FROM raw_records'

BAR_DECODED_SQL = """
WITH v AS (SELECT *, decode(value) AS txt FROM bar_records),
o AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt ELSE '{}' END AS doc
      FROM v)
SELECT key, partition, "offset", "timestamp",
  CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc->>'$.symbol' END AS symbol,
  TRY_CAST(TRY_CAST(doc->>'$.price' AS DECIMAL(38,18)) AS DECIMAL(18,8)) AS price,
  TRY_CAST(TRY_CAST(doc->>'$.quantity' AS DECIMAL(38,18)) AS DECIMAL(28,8)) AS quantity,
  TRY_CAST(TRY_CAST(doc->>'$.vwap' AS DECIMAL(38,18)) AS DECIMAL(38,8)) AS vwap,
  TRY_CAST(doc->>'$.totalPrice' AS DECIMAL(38,16)) AS total_price,
  CASE WHEN json_type(doc, '$.direction') = 'VARCHAR' THEN doc->>'$.direction' END AS direction,
  TRY_CAST(doc->>'$.windowStart' AS BIGINT) AS window_start,
  TRY_CAST(doc->>'$.windowEnd' AS BIGINT) AS window_end
FROM o
"""

# DuckDB statement of bar_decode.
BAR_DECODE_SQL = f"""
SELECT partition, "offset", symbol, price, quantity, vwap, total_price, direction, window_start,
       window_end
FROM ({BAR_DECODED_SQL})
"""

# Newest record per key: greatest offset, or (timestamp, partition, offset) across partitions.
def _latest_sql(table: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, min(partition) OVER (PARTITION BY key) = max(partition) OVER (PARTITION BY key) AS one_p
  FROM {table})
QUALIFY row_number() OVER (PARTITION BY key ORDER BY
  CASE WHEN one_p THEN "offset" END DESC NULLS LAST, "timestamp" DESC, partition DESC, "offset" DESC) = 1
"""


# DuckDB statement of latest_trade_per_key.
LATEST_TRADE_PER_KEY_SQL = f"""
SELECT decode(key) AS key, partition, "offset", "timestamp", decode(value) AS value
FROM ({_latest_sql("raw_records")})
"""

# DuckDB statement of latest_bar_per_symbol.
LATEST_BAR_PER_SYMBOL_SQL = f"""
SELECT decode(key) AS symbol, "offset", price, quantity, vwap, total_price, direction,
       window_start, window_end
FROM ({BAR_DECODED_SQL.replace("FROM bar_records", "FROM (" + _latest_sql("bar_records") + ")")})
"""

# DuckDB statement of redelivery_report.
REDELIVERY_REPORT_SQL = """
SELECT decode(key) AS key, count(*) AS records, count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) > 1 AS changed, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM raw_records GROUP BY key HAVING count(*) > 1
"""

# DuckDB statement of topic_partition_stats.
TOPIC_PARTITION_STATS_SQL = """
SELECT topic, partition, count(*) AS records, count(DISTINCT key) AS keys,
       count(*) - count(DISTINCT key) AS compactable, min("offset") AS min_offset,
       max("offset") AS max_offset, min("timestamp") AS min_timestamp,
       max("timestamp") AS max_timestamp
FROM raw_records GROUP BY topic, partition
"""

# DuckDB statement of delivery_audit.
DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT decode(key) AS key, count(*) AS deliveries,
                  arg_min(partition, "offset") AS partition, min("offset") AS first_offset
           FROM raw_records GROUP BY 1),
t AS (SELECT seq, coalesce(symbol, 'null') || ':' || CAST(agg_trade_id AS VARCHAR) AS key
      FROM trade_log)
SELECT t.seq, t.key, coalesce(d.deliveries, 0) > 0 AS delivered,
       CAST(coalesce(d.deliveries, 0) AS BIGINT) AS deliveries, d.partition, d.first_offset
FROM t LEFT JOIN d ON t.key = d.key
"""

# DuckDB statement of compacted_topic_bars.
COMPACTED_TOPIC_BARS_SQL = bar_sql(
    f"(epoch_us(\"timestamp\") // 1000) // {BAR_WINDOW_MS} * {BAR_WINDOW_MS}",
    where="AND coalesce(len(unknown_keys), 0) = 0",
    source="(" + RAW_DECODED_SQL.replace("FROM raw_records", "FROM (" + _latest_sql("raw_records") + ")") + ")",
    order="agg_trade_id")

# DuckDB statement of publish_lag_stats (nearest rank: position ceil(p * n)).
PUBLISH_LAG_STATS_SQL = f"""
WITH d AS (SELECT partition, date_trunc('hour', "timestamp") AS hour_start,
                  epoch_us("timestamp") // 1000 - trade_ts_ms AS lag_ms
           FROM ({RAW_DECODED_SQL}) WHERE trade_ts_ms IS NOT NULL AND trade_ts_ms <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY partition, hour_start ORDER BY lag_ms) AS rn,
             count(*) OVER (PARTITION BY partition, hour_start) AS n FROM d)
SELECT partition, hour_start, count(*) AS records, min(lag_ms) AS min_ms,
       max(CASE WHEN rn = (n + 1) // 2 THEN lag_ms END) AS p50_ms,
       max(CASE WHEN rn = (99 * n + 99) // 100 THEN lag_ms END) AS p99_ms,
       max(lag_ms) AS max_ms, avg(lag_ms) AS mean_ms
FROM r GROUP BY partition, hour_start
"""


def _record_bars_sql(records: str) -> str:
    return bar_sql(f"(epoch_us(\"timestamp\") // 1000) // {BAR_WINDOW_MS} * {BAR_WINDOW_MS}",
                   where="AND coalesce(len(unknown_keys), 0) = 0",
                   source="(" + RAW_DECODED_SQL.replace("FROM raw_records", f"FROM {records}") + ")",
                   order='CAST(agg_trade_id AS HUGEINT) * 10000000000000000000 + "offset"')


# DuckDB statement of bar_restatements.
BAR_RESTATEMENTS_SQL = f"""
WITH once AS (SELECT key, arg_max(value, "offset") AS value, any_value(topic) AS topic,
                     any_value(partition) AS partition, arg_min("timestamp", "offset") AS "timestamp",
                     max("offset") AS "offset" FROM raw_records GROUP BY key),
p AS ({_record_bars_sql("raw_records")}), r AS ({_record_bars_sql("once")})
SELECT coalesce(r.symbol, p.symbol) AS symbol, coalesce(r.bucket_start_ms, p.bucket_start_ms) AS bucket_start_ms,
       r.price, r.quantity, r.vwap, r.total_price, r.direction, r.window_start, r.window_end,
       p.quantity AS published_quantity, p.vwap AS published_vwap
FROM p FULL JOIN r ON p.symbol = r.symbol AND p.bucket_start_ms = r.bucket_start_ms
WHERE p.symbol IS NULL OR r.symbol IS NULL
   OR (p.price, p.quantity, p.vwap, p.total_price, p.direction, p.window_start, p.window_end)
      IS DISTINCT FROM (r.price, r.quantity, r.vwap, r.total_price, r.direction, r.window_start, r.window_end)
"""
