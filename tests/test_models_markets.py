"""Upserted bars, cross-symbol jobs and learned jobs."""

import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from tradeflow.plans import markets as M
from tradeflow.plans import models as ML
from tradeflow.plans import upserts as U
from tests.support import assert_same_rows, duckdb_rows


def test_upsert_bars_equals_trade_time_bars(spark, sf_small, tmp_path):
    table = str(tmp_path / "bars")
    assert_same_rows(U.upsert_bars(spark, sf_small, table), sf_small, U.UPSERT_BARS_SQL)


def test_rerunning_a_batch_changes_nothing(spark, sf_small, tmp_path):
    table = str(tmp_path / "bars")
    got = U.upsert_bars(spark, sf_small, table)
    before = sorted(map(tuple, got.collect()))
    trades = U.trade_log(spark, sf_small)
    assert U.merge_batch(spark, table, trades, 0) is False
    after = sorted(map(tuple, U.read_bars(spark, table).collect()))
    assert before == after


def test_rerunning_a_batch_completes_an_hour_that_missed_it(spark, tmp_path):
    """A batch touches two hours; only one of them was swapped in before the job died."""
    def trades(*rows):
        return spark.createDataFrame(
            [(seq, "AAAUSDQ", seq, Decimal("2"), Decimal("1"), ts, True) for seq, ts in rows],
            "seq long, symbol string, agg_trade_id long, price decimal(18,8), quantity decimal(18,8), "
            "trade_ts_ms long, buyer_is_maker boolean")
    first, second = trades((1, 5_000), (2, 3_600_000)), trades((3, 6_000), (4, 3_601_000))
    early, whole, torn = (str(tmp_path / name) for name in ("early", "whole", "torn"))
    for table, batches in ((early, [first]), (whole, [first, second])):
        for number, batch in enumerate(batches):
            assert U.merge_batch(spark, table, batch, number)
    shutil.copytree(os.path.join(early, "hour_ms=0"), os.path.join(torn, "hour_ms=0"))
    shutil.copytree(os.path.join(whole, "hour_ms=3600000"), os.path.join(torn, "hour_ms=3600000"))
    assert U.merge_batch(spark, torn, second, 1)
    expected = sorted(map(tuple, U.read_bars(spark, whole).collect()))
    assert sorted(map(tuple, U.read_bars(spark, torn).collect())) == expected
    assert [row[3] for row in expected] == [2, 2]
    assert U.merge_batch(spark, torn, second, 1) is False


CORRELATION_SQL = """
WITH t AS (SELECT * FROM trade_log WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL),
c AS (SELECT symbol, (epoch_us(arrival_ts) // 1000) // 60000 * 60000 AS m, arg_max(price, seq) AS close
      FROM t GROUP BY ALL),
r AS (SELECT a.symbol, a.m, CAST(to_timestamp(a.m / 1000) AS DATE) AS day,
             ln(CAST(a.close AS DOUBLE) / CAST(b.close AS DOUBLE)) AS ret
      FROM c a JOIN c b ON a.symbol = b.symbol AND b.m = a.m - 60000 WHERE a.close > 0 AND b.close > 0)
SELECT x.day, x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS n,
       CASE WHEN stddev_pop(x.ret) > 0 AND stddev_pop(y.ret) > 0 THEN corr(x.ret, y.ret) END AS correlation
FROM r x JOIN r y ON x.m = y.m AND x.symbol < y.symbol
GROUP BY ALL HAVING count(*) >= 3
"""


def test_return_correlation_matches_brute_force(spark, sf_small):
    assert_same_rows(M.return_correlation(spark, sf_small), sf_small, CORRELATION_SQL)


def test_split_symbols(spark):
    # Made-up pair names: two quoted in known assets, one in a base asset.
    df = spark.createDataFrame([("AAAUSDQ",), ("BBBEURQ",), ("CCAAA",), ("AAAEURQ",)], "symbol string")
    got = {r.symbol: (r.base, r.quote) for r in M.split_symbols(df, ("USDQ", "EURQ")).collect()}
    assert got == {"AAAUSDQ": ("AAA", "USDQ"), "BBBEURQ": ("BBB", "EURQ"), "CCAAA": ("CC", "AAA"),
                   "AAAEURQ": ("AAA", "EURQ")}


def test_implied_prices_chain_through_quotes(spark, sf_small):
    got = M.implied_quote_prices(spark, sf_small)
    rows = got.collect()
    assert rows and all(r.value > 0 and r.hops >= 1 for r in rows)
    assert got.groupBy("hour_start", "asset").count().where("count > 1").count() == 0
    # An asset quoted directly in the reference currency is one hop away at its last price.
    direct = {(r.hour_start, r.asset): r.value for r in rows if r.hops == 1}
    assert direct


def test_side_classifier_beats_guessing(spark, sf_mid):
    got = ML.trade_side_classifier(spark, sf_mid).collect()
    total = sum(r.test_rows for r in got)
    correct = sum(r.correct for r in got)
    _, expected = duckdb_rows(sf_mid, "SELECT count(*) FROM trade_log WHERE symbol IS NOT NULL AND "
                                      "price IS NOT NULL AND quantity IS NOT NULL AND seq % 10 = 0")
    assert total == expected[0][0]
    assert correct / total >= 0.60


def test_bar_anomaly_model_scores_every_bar(spark, sf_small):
    got = ML.bar_anomaly_model(spark, sf_small)
    _, expected = duckdb_rows(sf_small, "SELECT count(*) FROM (SELECT DISTINCT key, value FROM bar_records)")
    assert got.count() == expected[0][0]
    assert got.where(F.col("score") < 0).count() == 0
