"""Results of jobs on a few rows whose answer is known by hand.  All rows are made up for the test."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.operators import frames as FR
from tradeflow.operators import sequences as S
from tradeflow.plans import analytics, bar_analytics, markets
from tradeflow.streaming import ingest
from tradeflow.streaming.runner import run_available

START = datetime(2026, 3, 2, 10)


def trades(spark, tmp_path, rows):
    """A stored trade log of (symbol, price, quantity, minute of arrival)."""
    full = [(k, symbol, k, Decimal(price), Decimal(quantity), 1772445600000 + int(60000 * minute), True,
             START + timedelta(minutes=minute, seconds=1)) for k, (symbol, price, quantity, minute) in enumerate(rows)]
    spark.createDataFrame(full, schemas.TABLES["trade_log"]).write.parquet(str(tmp_path / "trade_log.parquet"))
    return str(tmp_path)


def test_band_of_one_price_has_no_width(spark, tmp_path):
    base = trades(spark, tmp_path, [("AAAUSDQ", "0.12345678", "0.7", 0), ("BBBUSDQ", "10", "1", 0), ("BBBUSDQ", "14", "1", 1)])
    found = {r["symbol"]: (r["vwap"], r["sigma"]) for r in analytics.vwap_bands(spark, base).collect()}
    assert found == {"AAAUSDQ": (Decimal("0.12345678"), 0.0), "BBBUSDQ": (Decimal(12), 2.0)}


def test_three_rising_bars_are_a_momentum_pattern(spark, tmp_path):
    bars = {"AAAUSDQ": [("10", "1"), ("11", "2"), ("12", "3"), ("13", "4"), ("14", "4")],  # the last volume doesn't rise
            "BBBUSDQ": [("10", "1"), ("11", "2"), ("11", "3")], "CCCUSDQ": [("10", "1"), ("11", "2"), None, ("12", "3")]}
    base = trades(spark, tmp_path, [(symbol, *bar, k / 12) for symbol, rows in bars.items() for k, bar in enumerate(rows) if bar])
    found = sorted(map(tuple, bar_analytics.momentum_pattern_events(spark, base).collect()))
    start = 1772445600000
    assert found == [("AAAUSDQ", start + 10_000, Decimal(10), Decimal(12)), ("AAAUSDQ", start + 15_000, Decimal(11), Decimal(13))]


def test_constant_returns_have_no_correlation(spark, tmp_path):
    doubling = [("AAAUSDQ", str(Decimal("0.1") * 3**k), "1", k) for k in range(6)]
    moving = [(s, str(p), "1", k) for s in ("BBBUSDQ", "CCCUSDQ") for k, p in enumerate((5, 6, 5, 7, 6, 8))]
    base = trades(spark, tmp_path, doubling + moving)
    found = {(r["symbol_a"], r["symbol_b"]): r["correlation"] for r in markets.return_correlation(spark, base).collect()}
    assert found[("AAAUSDQ", "BBBUSDQ")] is None
    assert found[("BBBUSDQ", "CCCUSDQ")] == pytest.approx(1.0)


def test_long_chain_of_pairs_is_valued(spark, tmp_path):
    chain = ["AAAUSDQ", "BBBAAA", "CCCBBB", "DDDCCC", "EEEDDD"]
    quotes = ("AAA", "BBB", "CCC", "DDD")
    base = trades(spark, tmp_path, [(symbol, "2", "1", 0) for symbol in chain])
    found = {r["asset"]: r["value"] for r in markets.implied_quote_prices(spark, base, other_quotes=quotes).collect()}
    assert found == {"AAA": 2.0, "BBB": 4.0, "CCC": 8.0, "DDD": 16.0, "EEE": 32.0}


def test_mean_keeps_all_digits(spark):
    rows = spark.createDataFrame([("a", 0), ("a", 0), ("a", 1)], "k string, v long")
    assert S.exact_percentiles(rows, ["k"], "v", 100, {"p50": (1, 2)}).collect()[0]["mean"] == 1 / 3


GOOD = '{"s":"XXXUSDQ","a":1,"p":"2.5","q":"1","T":1772445600000,"m":true}'


@pytest.mark.parametrize("frame,reason", [
    (GOOD, None), (f" {GOOD}\n", None), (GOOD + " x", "malformed"), (f"{GOOD},{GOOD}", "malformed"), (f"[{GOOD}]", "malformed"),
    (GOOD.replace('"a":1', '"a":7,"a":1'), None), (GOOD.replace('"2.5"', '"2.5\\n"'), "bad_price")])
def test_frame_is_exactly_one_object(spark, frame, reason):
    row = FR.decode_and_validate(spark.createDataFrame([(1, frame)], "frame_seq long, frame string")).collect()[0]
    assert (row["reject_reason"], row["agg_trade_id"]) == (reason, None if reason == "malformed" else 1)


def test_frames_are_parsed_once(spark):
    frames = spark.createDataFrame([(1, GOOD)], "frame_seq long, frame string")
    rejected = FR.decode_and_validate(frames).where(F.col("reject_reason").isNotNull())
    assert rejected._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") + rejected._jdf.queryExecution().optimizedPlan().toString().count("parse_json") == 1


def test_late_files_are_published(spark, tmp_path):
    landing, target = tmp_path / "landing", tmp_path / "out"
    layout = schemas.TABLES["feed_frames"]
    for seqs, hours in (((1, 1), (0, 0)), ((2,), (2,)), ((3, 4, 1), (-2, -1, 0))):
        rows = [(s, "x", START + timedelta(hours=h), GOOD if s != 4 else "damaged") for s, h in zip(seqs, hours)]
        spark.createDataFrame(rows, layout).coalesce(1).write.mode("append").parquet(str(landing))
        frames = spark.readStream.schema(layout).parquet(str(landing))
        run_available(ingest.start_ingest(frames, checkpoint=f"{target}/checkpoint",
                                          quarantine_path=f"{target}/quarantine", records_path=f"{target}/records"))
    assert sorted(r["frame_seq"] for r in ingest.read_published(spark, f"{target}/records").collect()) == [1, 2, 3]
    assert [r["frame_seq"] for r in spark.read.parquet(f"{target}/quarantine").collect()] == [4]
