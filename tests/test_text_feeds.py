"""Ingest of text files: places of frames across files, batches, restarts and splits of a file."""

import gzip

from pyspark.sql import functions as F

from tradeflow.streaming import text_feeds as T
from tradeflow.streaming.runner import run_available


def frame(trade_id):
    # A made-up frame.
    return '{"s":"TESTUSDQ","a":%d,"p":"1.5","q":"2","T":1000,"m":true}' % trade_id


def test_positions_go_on_across_files_and_restarts(spark, tmp_path):
    landing, target = tmp_path / "landing", str(tmp_path / "out")
    feeds = {"a@x": [[1, 2], [3, None, 4], [5]], "A@x": [[7, None], [], [8]]}  # None: an empty line, [] an empty file
    expected, rejected = set(), set()
    for k in range(3):
        for name, files in feeds.items():
            (landing / f"stream={name}").mkdir(parents=True, exist_ok=True)
            text = "".join(f"{'' if n is None else frame(n)}\n" for n in files[k])
            (landing / f"stream={name}" / f"{k:03}.txt.gz").write_bytes(gzip.compress(text.encode()))
        if k:  # the first two files of a feed land together
            run_available(T.start_text_ingest(T.stream_text_feeds(spark, str(landing)), target))
    for name, files in feeds.items():
        for position, n in enumerate(sum(files, []), 1):
            (rejected if n is None else expected).add((name, position, n))
    got = T.read_feed_trades(spark, target).select("stream", "position", "agg_trade_id").collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    refused = spark.read.parquet(f"{target}/quarantine")
    assert {(r.stream, r.position, None) for r in refused.collect()} == rejected
    assert refused.where("reject_reason <> 'malformed'").isEmpty()


def test_positions_in_a_file_that_several_tasks_read(spark, tmp_path):
    (tmp_path / "stream=s").mkdir()
    (tmp_path / "stream=s" / "0.txt").write_text("".join(f"line {k}\n" for k in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    lines = spark.read.schema("value string, stream string").text(str(tmp_path)).select(
        "value", "stream", "_metadata.file_name", "_metadata.file_block_start").withColumn("row", F.monotonically_increasing_id()).cache()
    assert lines.select("file_block_start").distinct().count() > 3
    placed, total = T.with_positions(lines, spark.createDataFrame([("s", 100)], "stream string, lines long"))
    assert placed.where(F.col("value") != F.concat(F.lit("line "), F.col("position") - 101)).isEmpty()
    assert [tuple(r) for r in total.collect()] == [("s", 20_100)]
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
