"""Topic jobs against DuckDB statements, plus codec round trips on hand-made records."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow.operators import records as R
from tradeflow.plans import topics as P
from tradeflow.sources import topics as TP
from tests.support import assert_same_frames, assert_same_rows

CASES = [
    ("trade_decode", P.trade_decode, P.TRADE_DECODE_SQL),
    ("raw_record_validate", P.raw_record_validate, P.RAW_RECORD_VALIDATE_SQL),
    ("raw_topic_source", P.raw_topic_source, P.RAW_TOPIC_SOURCE_SQL),
    ("bar_decode", P.bar_decode, P.BAR_DECODE_SQL),
    ("latest_trade_per_key", P.latest_trade_per_key, P.LATEST_TRADE_PER_KEY_SQL),
    ("latest_bar_per_symbol", P.latest_bar_per_symbol, P.LATEST_BAR_PER_SYMBOL_SQL),
    ("redelivery_report", P.redelivery_report, P.REDELIVERY_REPORT_SQL),
    ("topic_partition_stats", P.topic_partition_stats, P.TOPIC_PARTITION_STATS_SQL),
    ("delivery_audit", P.delivery_audit, P.DELIVERY_AUDIT_SQL),
    ("compacted_topic_bars", P.compacted_topic_bars, P.COMPACTED_TOPIC_BARS_SQL),
    ("publish_lag_stats", P.publish_lag_stats, P.PUBLISH_LAG_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_topic_job_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_sample_trade_record_encodes(spark):
    # A made-up trade: YYYUSDQ trade 4711 at 20.50 for 3.25.
    df = spark.createDataFrame(
        [(1, "YYYUSDQ", 4711, Decimal("20.50"), Decimal("3.25"), 1772409600000, True)],
        "seq long, symbol string, agg_trade_id long, price decimal(18,8), quantity decimal(18,8), "
        "trade_ts_ms long, buyer_is_maker boolean")
    row = R.encode_trades(df).collect()[0]
    assert row.key == "YYYUSDQ:4711"
    value = json.loads(row.value, parse_float=Decimal)
    assert value["symbol"] == "YYYUSDQ" and value["aggTradeId"] == 4711
    assert value["price"] == Decimal("20.5") and value["quantity"] == Decimal("3.25")
    assert set(value) == {"symbol", "aggTradeId", "price", "quantity", "tradeTimestamp", "isBuyerMarket"}


def test_trade_encode_decode_round_trip(spark, sf_small):
    trades = P.trade_log(spark, sf_small)
    records = R.as_records(R.encode_trades(trades), R.RAW_TOPIC).withColumn(
        "offset", F.monotonically_increasing_id()).withColumn("partition", F.lit(0))
    decoded = R.decode_trades(records)
    back = decoded.select(*P.TRADE_COLUMNS)
    original = trades.select(*P.TRADE_COLUMNS)
    assert_same_frames(back, original)


def test_bar_encode_has_exact_keys(spark, sf_small):
    rows = P.bar_encode(spark, sf_small).limit(50).collect()
    for row in rows:
        value = json.loads(row.value)
        assert list(value) == ["symbol", "price", "quantity", "vwap", "totalPrice", "direction",
                               "windowStart", "windowEnd"]
        assert row.key == value["symbol"].encode()


def test_kafka_options():
    opts = TP.kafka_source_options("b1:9092", "t", "g", "latest", 1000)
    assert opts["subscribe"] == "t" and opts["startingOffsets"] == "latest"
    assert opts["groupIdPrefix"] == "g" and "kafka.group.id" not in opts and opts["maxOffsetsPerTrigger"] == "1000"
    assert TP.kafka_sink_options("b1:9092", "t") == {"kafka.bootstrap.servers": "b1:9092", "topic": "t"}


def test_raw_topic_sink_round_trip(spark, sf_small, tmp_path):
    back = P.raw_topic_sink(spark, sf_small, target=str(tmp_path / "raw"))
    assert back.count() == P.trade_log(spark, sf_small).count()
    sent = R.as_records(R.encode_trades(P.trade_log(spark, sf_small)), R.RAW_TOPIC)
    assert P.failed_sends(sent, back).count() == 0


def test_one_lost_copy_is_a_failed_send(spark):
    # Made-up records: two equal copies were sent, one arrived.
    sent = spark.createDataFrame([(b"k", b"v", "t"), (b"k", b"v", "t"), (b"l", b"v", "t")],
                                 "key binary, value binary, topic string")
    back = sent.dropDuplicates()
    assert [bytes(r.key) for r in P.failed_sends(sent, back).collect()] == [b"k"]
