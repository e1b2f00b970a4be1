"""Continuous jobs over stored tables that are folders of several files.  All rows are made up for the test."""

from datetime import datetime, timedelta
from decimal import Decimal

from tradeflow import schemas
from tradeflow.streaming import dataflow, event_time, ingest, versions

START = datetime(2026, 3, 2, 10)


def store(spark, tmp_path, name, rows):
    """Store the rows as a table of a file each; return the folder that holds the table."""
    frame = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), schemas.TABLES[name])
    frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert len(list((tmp_path / f"{name}.parquet").glob("*.parquet"))) >= len(rows)
    return str(tmp_path)


def test_watermarked_bars_read_all_files(spark, tmp_path):
    rows = [(k, "TESTUSDQ", k, Decimal(price), Decimal(1), second * 1000, True, START + timedelta(seconds=second))
            for k, (price, second) in enumerate([(1, 101), (2, 102), (3, 106), (4, 200)])]
    bars = event_time.event_time_bars_watermarked(spark, store(spark, tmp_path, "trade_log", rows)).collect()
    assert {r.bucket_start_ms: r.quantity for r in bars} == {100000: 2, 105000: 1}  # the last one is still open


def frames(spark, tmp_path):
    """Three frames of feed "a", of which the second is broken, and one of feed "b", in a file each."""
    good = '{"s":"TESTUSDQ","a":%d,"p":"1.5","q":"2","T":1000,"m":true}'
    texts = [("a", good % 1), ("a", "{"), ("a", good % 3), ("b", good % 4)]
    return store(spark, tmp_path, "feed_frames", [(k, feed, START, text) for k, (feed, text) in enumerate(texts, 1)])


def test_whole_dataflow_reads_all_files(spark, tmp_path):
    bars = dataflow.feed_to_bars(spark, frames(spark, tmp_path)).collect()
    assert [(r.symbol, r.quantity, r.total_price) for r in bars] == [("TESTUSDQ", 6, 9)]


def test_fail_fast_ingest_reads_all_files(spark, tmp_path):
    report = ingest.ingest_fail_fast(spark, frames(spark, tmp_path)).collect()
    assert sorted(map(tuple, report)) == [("a", 2, "malformed", 1), ("b", None, None, 1)]


def test_ingest_reads_all_files(spark, tmp_path):
    published = ingest.ingest_stream(spark, frames(spark, tmp_path)).collect()
    assert sorted((r.frame_seq, r.key) for r in published) == [(1, "TESTUSDQ:1"), (3, "TESTUSDQ:3"), (4, "TESTUSDQ:4")]


def test_versioned_trades_read_all_files(spark, tmp_path):
    value = '{"symbol":"TESTUSDQ","aggTradeId":1,"price":%d,"quantity":1}'
    rows = [(b"TESTUSDQ:1", (value % price).encode(), "t", 0, k, START + timedelta(minutes=k))
            for k, price in enumerate([10, 10, 11])]
    found = versions.trade_versions(spark, store(spark, tmp_path, "raw_records", rows)).collect()
    assert sorted((r.version, r.price) for r in found) == [(1, 10), (2, 11)]
