"""Jobs across captures: overlap, complete history, restated bars, off-market trades, hourly forecast."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.plans import captures, consumers, models, topics
from tests.support import assert_same_frames, assert_same_rows

JOBS = [
    (captures.capture_overlap, captures.CAPTURE_OVERLAP_SQL),
    (captures.trade_history, captures.TRADE_HISTORY_SQL),
    (consumers.off_market_trades, consumers.OFF_MARKET_TRADES_SQL),
    (topics.bar_restatements, topics.BAR_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, odd_dir, job, sql):
    result = job(spark, odd_dir)
    assert not result.isEmpty()
    assert_same_rows(result, odd_dir, sql)


def test_overlap_counts_per_symbol(spark, tmp_path, sf_small):
    matched = captures.capture_overlap(spark, sf_small, target=str(tmp_path / "overlap"))
    per_symbol = spark.read.parquet(str(tmp_path / "overlap" / "symbols"))
    assert per_symbol.agg(F.sum("in_both")).first()[0] == matched.count()


def test_values_with_a_null_are_never_equal(spark):
    # Made-up trades: id 1 agrees, id 2 has no price in either capture.
    columns = "symbol string, agg_trade_id long, price decimal(18,8), quantity decimal(18,8), " \
              "trade_ts_ms long, buyer_is_maker boolean"
    one = Decimal(1)
    rows = spark.createDataFrame([("TESTUSDQ", 1, one, one, 5, True), ("TESTUSDQ", 2, None, one, 5, True)], columns)
    got = {r.agg_trade_id: (r.log_rows, r.topic_records, r.same_values)
           for r in captures.matched_trades(rows, rows.unionByName(rows)).collect()}
    assert got == {1: (1, 2, True), 2: (1, 2, False)}


def test_restated_bars_replace_the_published_ones(spark, sf_small):
    def bars(records):
        return topics.B.finish_bars(topics.B.partial_bars(
            topics.topic_trades(records).withColumn("_order", topics._record_order()), order="_order"))

    records = topics.raw_records(spark, sf_small)
    restated = topics.bar_restatements(spark, sf_small)
    keys = ["symbol", "bucket_start_ms"]
    kept = bars(records).join(restated.select(*keys), keys, "left_anti")
    added = restated.where(F.col("quantity").isNotNull()).select(*kept.columns)
    assert_same_frames(kept.unionByName(added), bars(topics.corrected_records(records)))


def test_latest_bar_is_the_last_one_sent_before_the_trade(spark):
    # Made-up times in seconds: two bars share second 20; the first trade precedes every bar.
    bars = spark.createDataFrame([("A", 10, 1, 5), ("A", 20, 2, 6), ("A", 20, 3, 7), ("A", 5000, 4, 8)],
                                 "symbol string, s long, offset long, v int").select(
        "symbol", F.timestamp_seconds("s").alias("timestamp"), "offset", F.col("v").cast(schemas.VWAP).alias("vwap"))
    trades = spark.createDataFrame([(1, "A", 9), (2, "A", 10), (3, "A", 20), (4, "A", 4999), (5, "B", 30)],
                                   "seq long, symbol string, s long").select(
        "seq", "symbol", F.timestamp_seconds("s").alias("arrival_ts"))
    got = {r.seq: r.bar_offset for r in consumers.with_latest_bar(trades, bars).collect()}
    assert got == {1: None, 2: 1, 3: 3, 4: 3, 5: None}


def test_forecast_beats_the_hour_before(spark, sf_mid):
    forecast = models.trade_rate_forecast(spark, sf_mid)
    trades = topics.trade_log(spark, sf_mid).where("symbol IS NOT NULL AND trade_ts_ms <> 0")
    hour = F.floor(F.col("trade_ts_ms") / 3_600_000).cast("long") * 3_600_000
    before = trades.groupBy("symbol", (hour + 3_600_000).alias("hour_start_ms")).agg(F.count("*").alias("previous"))
    error, naive = forecast.join(before, ["symbol", "hour_start_ms"], "left").fillna(0, ["previous"]).agg(
        F.sum(F.abs(F.col("forecast") - F.col("trades"))), F.sum(F.abs(F.col("previous") - F.col("trades")))).first()
    assert forecast.count() == 12 * trades.select("symbol").distinct().count()
    assert forecast.where("forecast < 0").isEmpty()
    assert error <= 0.9 * naive
