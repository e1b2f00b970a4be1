"""Streaming jobs: stream equals batch, restarts neither lose nor repeat, bars flush when idle."""

import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.plans import consumers as PC
from tradeflow.plans import frames as PF
from tradeflow.plans import topics as PT
from tradeflow.streaming import consumers as SC
from tradeflow.streaming import enrich, event_time, ingest, intervals, wallclock
from tradeflow.streaming.runner import DroppedRows
from tests.support import assert_same_frames, assert_same_rows, duckdb_rows, normalised


def _split_table(src_dir, name, dest, parts, order_col):
    """Write one stored table as ``parts`` files of consecutive rows (a landing folder)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_col)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_ingest_stream_matches_sql(spark, odd_dir):
    assert_same_rows(ingest.ingest_stream(spark, odd_dir), odd_dir, ingest.INGEST_STREAM_SQL)


def test_enrich_stream_matches_sql(spark, sf_small):
    assert_same_rows(enrich.enrich_stream(spark, sf_small), sf_small, enrich.ENRICH_STREAM_SQL)


def test_enrich_restart_neither_loses_nor_repeats(spark, sf_small, tmp_path):
    from tradeflow.sources.tables import stream_table
    landing, target = str(tmp_path / "landing"), str(tmp_path / "out")
    files = _split_table(sf_small, "raw_records", str(tmp_path / "all"), 4, "timestamp")
    os.makedirs(landing)
    counts = []
    for new in (files[:2], files[2:], []):
        for path in new:
            os.link(path, os.path.join(landing, os.path.basename(path)))
        stored = spark.read.parquet(landing)
        enrich.publish_record_bars(spark, stream_table(spark, landing, "raw_records"), stored, target)
        got = enrich.read_bars(spark, f"{target}/bars", f"{target}/closing").select("symbol", "bucket_start_ms")
        assert_same_frames(got, enrich.record_bars(stored).select("symbol", "bucket_start_ms"))
        counts.append(got.count())
    assert 0 < counts[0] < counts[1] == counts[2]
    dropped = spark.read.parquet(f"{target}/dropped")
    assert dropped.select("run_id").distinct().count() >= 2
    assert dropped.agg(F.sum("rows_dropped")).first()[0] == 0


def test_ingest_restart_neither_loses_nor_repeats(spark, sf_small, tmp_path):
    files = _split_table(sf_small, "feed_frames", str(tmp_path / "all"), 3, "received_at")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    target = str(tmp_path / "out")
    from tradeflow.sources.tables import stream_table
    for upto in (1, 3):
        for path in files[:upto]:
            dest = os.path.join(landing, os.path.basename(path))
            if not os.path.exists(dest):
                os.link(path, dest)
        frames = stream_table(spark, landing, "feed_frames", max_files_per_trigger=1)
        query = ingest.start_ingest(frames, checkpoint=f"{target}/checkpoint",
                                    quarantine_path=f"{target}/quarantine", records_path=f"{target}/records")
        ingest.run_available(query)
    got = ingest.read_published(spark, f"{target}/records")
    assert got.count() == got.select("frame_seq").distinct().count()
    assert_same_rows(got, sf_small, ingest.INGEST_STREAM_SQL)
    quarantined = spark.read.parquet(f"{target}/quarantine")
    expected_rejects = PF.frame_validate(spark, sf_small).where("reject_reason IS NOT NULL") \
        .select("frame_seq").distinct().count()
    assert quarantined.select("frame_seq").distinct().count() == expected_rejects


def test_frame_scan_stream_equals_table(spark, sf_small):
    stream = PF.frame_stream(spark, sf_small)
    query = stream.writeStream.format("memory").queryName("frames_scan_test").trigger(availableNow=True).start()
    query.awaitTermination()
    assert_same_frames(spark.table("frames_scan_test"), PF.frame_scan(spark, sf_small))


def test_snapshot_stream_equals_batch(spark, sf_small):
    assert_same_frames(SC.latest_bar_per_symbol_stream(spark, sf_small, max_files_per_trigger=1),
                       PT.latest_bar_per_symbol(spark, sf_small))


def test_alert_stream_equals_batch(spark, sf_small):
    assert_same_frames(SC.price_move_alerts_stream(spark, sf_small), PC.price_move_alerts(spark, sf_small))


def test_event_time_bars_close_and_count_drops(spark, tmp_path):
    # One symbol, quantity 1, one file per micro-batch; the fourth file holds a
    # trade behind the watermark.  Rows are made up for the test.
    from decimal import Decimal
    from tradeflow import schemas
    from tradeflow.sources.tables import stream_table
    batches = [[(1, 101), (2, 102)], [(3, 120)], [(4, 140)], [(9, 103)], [(5, 300)]]
    landing = tmp_path / "landing"
    seq = 0
    for i, rows in enumerate(batches):
        data = []
        for price, second in rows:
            seq += 1
            data.append((seq, "TESTUSDQ", seq, Decimal(price), Decimal(1), second * 1000, True, None))
        df = spark.createDataFrame(data, schemas.TRADE_LOG).withColumn(
            "arrival_ts", F.timestamp_millis(F.col("trade_ts_ms")))
        df.coalesce(1).write.parquet(str(landing / f"batch{i}"))
        for f in os.listdir(landing / f"batch{i}"):
            if f.endswith(".parquet"):
                os.link(landing / f"batch{i}" / f, landing / f"file-{i}.parquet")
                os.utime(landing / f"file-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    trades = stream_table(spark, str(landing), "trade_log", max_files_per_trigger=1,
                          file_name="file-*.parquet")
    dropped = DroppedRows(spark, str(tmp_path / "dropped"))
    # Spark keeps one progress event, the stored report has every batch.
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    query = event_time.start_event_time_bars(trades, checkpoint=str(tmp_path / "cp"), output_path=str(tmp_path / "bars"),
                                             delay="0 seconds", dropped=dropped)
    spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    ingest.run_available(query)
    dropped.wait()
    bars = {r.bucket_start_ms: (r.price, r.quantity)
            for r in spark.read.parquet(str(tmp_path / "bars")).collect()}
    assert bars == {100000: (Decimal("2"), Decimal("2")), 120000: (Decimal("3"), Decimal("1")),
                    140000: (Decimal("4"), Decimal("1"))}
    stored = spark.read.parquet(str(tmp_path / "dropped"))
    assert stored.agg(F.sum("rows_dropped")).first()[0] == 1
    assert stored.count() >= len(batches)


def test_wall_clock_bars_flush_when_idle(spark, sf_small, tmp_path):
    target = str(tmp_path / "out")
    bars = wallclock.processing_time_bars(spark, sf_small, target)
    decoded = PT.topic_trades(PT.raw_records(spark, sf_small))
    expected = decoded.groupBy("symbol").agg(F.sum("quantity").alias("q"))
    got = bars.groupBy("symbol").agg(F.sum("quantity").alias("q"))
    assert_same_frames(got, expected)
    assert bars.groupBy("symbol", "bucket_start_ms").count().where("count > 1").isEmpty()
    sent = spark.read.parquet(f"{target}/bars").select(F.decode("key", "UTF-8").alias("symbol"), "value").first()
    assert sorted(json.loads(bytes(sent.value))) == sorted(schemas.BAR_VALUE_FIELDS)
    assert json.loads(bytes(sent.value))["symbol"] == sent.symbol
    unusable = PT.trade_decode(spark, sf_small).where(~enrich.usable()).count()
    assert spark.read.parquet(f"{target}/quarantine").count() == unusable > 0
    # A restart without new input publishes nothing more.
    assert_same_frames(wallclock.processing_time_bars(spark, sf_small, target), bars)


def test_wall_clock_restart_takes_in_only_new_records(spark, sf_small, tmp_path):
    from tradeflow.sources.tables import stream_table
    landing, target = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    for path in _split_table(sf_small, "raw_records", str(tmp_path / "all"), 2, "timestamp"):
        os.link(path, os.path.join(landing, os.path.basename(path)))
        wallclock.run_to_end(stream_table(spark, landing, "raw_records"), target)
    got = enrich.read_bars(spark, f"{target}/bars").groupBy("symbol").agg(F.sum("total_price").alias("tp"))
    expected = PT.topic_trades(PT.raw_records(spark, sf_small)).groupBy("symbol").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("tp"))
    assert_same_frames(got, expected)


def test_fail_fast_ingest_matches_sql_and_restarts(spark, odd_dir, tmp_path):
    for _ in range(2):
        report = ingest.ingest_fail_fast(spark, odd_dir, str(tmp_path / "out"))
        assert_same_rows(report, odd_dir, ingest.INGEST_FAIL_FAST_SQL)
        assert spark.read.parquet(str(tmp_path / "out" / "records")).count() == \
            report.agg(F.sum("published")).first()[0]


def test_failed_feed_stays_ended_in_later_batches(spark, tmp_path):
    # Made-up frames: feed "a" breaks at frame 2; frames of both feeds land again later.
    good = '{"s":"TESTUSDQ","a":%d,"p":"1.5","q":"2","T":1000,"m":true}'
    for run, rows in enumerate([[(1, "a", good % 1), (2, "a", "{"), (3, "a", good % 3), (4, "b", good % 4)],
                                [(5, "a", good % 5), (6, "b", good % 6), (4, "b", good % 4)]]):
        spark.createDataFrame([(seq, feed, dt.datetime(2026, 3, 2, 10, run), frame) for seq, feed, frame in rows],
                              schemas.FEED_FRAMES).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        from tradeflow.sources.tables import stream_table
        ingest.run_available(ingest.start_ingest(
            stream_table(spark, str(tmp_path / "landing"), "feed_frames"), checkpoint=str(tmp_path / "cp"),
            quarantine_path=str(tmp_path / "quarantine"), records_path=str(tmp_path / "records"),
            end_failed_feeds=True))
    report = sorted(map(tuple, ingest.feed_report(spark, str(tmp_path)).collect()))
    assert report == [("a", 2, "malformed", 1), ("b", None, None, 2)]


def test_enriched_topic_sink_publishes_each_bar_once(spark, sf_small):
    from tradeflow.operators import records as R
    back = enrich.enriched_topic_sink(spark, sf_small)
    assert back.where(F.col("topic") != R.ENRICHED_TOPIC).count() == 0
    decoded = R.decode_bars(back.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    bars = PT.bar_encode(spark, sf_small)
    expected = R.decode_bars(bars.withColumn("value", F.encode("value", "UTF-8"))
                             .withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    cols = ["symbol", "price", "quantity", "vwap", "total_price", "direction", "window_start", "window_end"]
    assert_same_frames(decoded.select(*cols), expected.select(*cols))


def test_bar_publisher_restarts_without_repeating_a_bar(spark, sf_small, tmp_path):
    from tradeflow.operators import bars as B
    from tradeflow.sources.tables import stream_table
    landing, target = str(tmp_path / "landing"), str(tmp_path / "out")
    files = _split_table(sf_small, "trade_log", str(tmp_path / "all"), 4, "arrival_ts")
    os.makedirs(landing)
    window = F.decode(F.col("headers")[0]["value"], "UTF-8").cast("long")
    counts = []
    for new in (files[:2], files[2:], []):
        for path in new:
            os.link(path, os.path.join(landing, os.path.basename(path)))
        stored = spark.read.parquet(landing)
        sent = enrich.publish_trade_bars(spark, stream_table(spark, landing, "trade_log"), stored, target)
        got = sorted(map(tuple, sent.select(F.decode("key", "UTF-8"), window).collect()))
        bars = B.trade_bars(stored).select("symbol", "bucket_start_ms")
        assert got == sorted(map(tuple, bars.collect()))
        counts.append(len(got))
    assert 0 < counts[0] < counts[1] == counts[2]


def test_wall_clock_batch_that_died_gives_the_same_windows(spark, sf_small, tmp_path):
    """Only the log of planned batches survives: the first batch is run again, later, with its own time."""
    bars = wallclock.processing_time_bars(spark, sf_small, str(tmp_path / "first"))
    planned, again = tmp_path / "first" / "checkpoint" / "bars", tmp_path / "again" / "checkpoint" / "bars"
    shutil.copytree(planned / "sources", again / "sources")
    (again / "offsets").mkdir()
    shutil.copy(planned / "offsets" / "0", again / "offsets" / "0")
    shutil.copy(planned / "metadata", again / "metadata")
    assert_same_frames(wallclock.processing_time_bars(spark, sf_small, str(tmp_path / "again")), bars)


def test_bars_of_all_intervals_match_sql_after_a_stop(spark, sf_small, tmp_path):
    from tradeflow.sources.tables import stream_table
    landing, target = str(tmp_path / "landing"), str(tmp_path / "out")
    files = _split_table(sf_small, "raw_records", str(tmp_path / "all"), 3, "timestamp")
    os.makedirs(landing)
    expected = normalised(duckdb_rows(sf_small, intervals.ENRICH_INTERVALS_SQL)[1])
    counts = []
    for new in (files[:2], files[2:]):
        for path in new:
            os.link(path, os.path.join(landing, os.path.basename(path)))
        for query in intervals.start_intervals(stream_table(spark, landing, "raw_records"), target=target, available_now=True):
            ingest.run_available(query)
        for window_ms in intervals.INTERVALS_MS:  # a stop publishes complete windows only
            bars = enrich.read_bars(spark, f"{target}/{window_ms}/bars").collect()
            assert normalised((window_ms, *bar) for bar in bars) <= expected
            counts.append(len(bars))
    assert all(0 < before < after for before, after in zip(counts[:3], counts[3:]))
    for _ in range(2):
        intervals.end_intervals(spark, spark.read.parquet(landing), target)
        assert normalised(intervals.read_intervals(spark, target).collect()) == expected
    assert spark.read.parquet(f"{target}/60000/dropped").agg(F.sum("rows_dropped")).first()[0] == 0


def test_bars_of_all_intervals_of_odd_records(spark, odd_dir):
    assert_same_rows(intervals.enrich_intervals(spark, odd_dir), odd_dir, intervals.ENRICH_INTERVALS_SQL)
