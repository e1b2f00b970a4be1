"""Hand-computed bars: one symbol in one window per case, trades in arrival order.

Each case lists trades as (price, quantity, trade_ts_ms, buyer_is_maker) and the
expected bar (price, quantity, vwap, total_price, direction, window_start, window_end).
All trades are made up for the test.
"""

from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.operators import bars as B

CASES = {
    "sample": ([("12.5", "0.4", 1772409600125, True)],
               ("12.5", "0.4", "12.5", "5", "BUY", 1772409600125, 1772409600125)),
    "mixed": ([("100", "1", 1000, True), ("102", "3", 2000, False), ("101", "1", 3000, True)],
              ("101", "5", "101.4", "507", "SELL", 1000, 3000)),
    "tie": ([("10", "2", 1000, True), ("20", "2", 2000, False)],
            ("20", "4", "15", "60", "BUY", 1000, 2000)),
    "zero quantity": ([("10", "0", 1000, False)], ("10", "0", "0", "0", "BUY", 1000, 1000)),
    "negative quantity": ([("10", "-1", 1000, True)], ("10", "-1", "0", "-10", "SELL", 1000, 1000)),
    "half-up": ([("1.00000002", "1", 1000, False), ("1.00000003", "1", 2000, False)],
                ("1.00000003", "2", "1.00000003", "2.00000005", "SELL", 1000, 2000)),
    "repeating": ([("1", "1", 1000, True), ("2", "2", 2000, True)],
                  ("2", "3", "1.66666667", "5", "BUY", 1000, 2000)),
    "16 places": ([("9876.54321987", "0.01357913", 1000, False)],
                  ("9876.54321987", "0.01357913", "9876.54321987", "134.1148643332333131", "SELL",
                   1000, 1000)),
    "out of order": ([("10", "1", 3000, True), ("20", "1", 1000, True)],
                     ("20", "2", "15", "30", "BUY", 3000, 1000)),
    "leading time 0": ([("10", "1", 0, False), ("20", "1", 2000, False)],
                       ("20", "2", "15", "30", "SELL", 2000, 2000)),
    "only time 0": ([("10", "1", 0, False)], ("10", "1", "10", "10", "SELL", 0, 0)),
    "duplicate": ([("10", "1", 1000, True), ("10", "1", 1000, True)],
                  ("10", "2", "10", "20", "BUY", 1000, 1000)),
}


def _trades(spark, case, trades):
    rows = [(i, case, i, Dec(p), Dec(q), ts, m, None) for i, (p, q, ts, m) in enumerate(trades)]
    df = spark.createDataFrame(rows, schemas.TRADE_LOG)
    # All trades of a case arrive in the same 5 s window.
    return df.withColumn("arrival_ts", F.timestamp_millis(F.lit(1_000_000) + F.col("seq")))


@pytest.mark.parametrize("case", sorted(CASES))
def test_golden_bar(spark, case):
    trades, expected = CASES[case]
    row = B.trade_bars(_trades(spark, case, trades)).collect()
    assert len(row) == 1
    r = row[0]
    got = (r.price, r.quantity, r.vwap, r.total_price, r.direction, r.window_start, r.window_end)
    want = (Dec(expected[0]), Dec(expected[1]), Dec(expected[2]), Dec(expected[3]), *expected[4:])
    assert got == want


def test_merge_of_split_out_of_order_case(spark):
    """Merging the two shards of 'out of order' keeps the measures; the stored-shard
    merge takes the least start and greatest end."""
    trades, _ = CASES["out of order"]
    df = _trades(spark, "out of order", trades)
    bucketed = B.with_bucket(df, 5000)
    shards = B.partial_bars(bucketed, keys=("symbol", "bucket_start_ms", "seq"))
    merged = B.finish_bars(B.merge_stored_shards(shards.drop("seq"))).collect()[0]
    assert (merged.price, merged.quantity, merged.vwap, merged.direction) == (Dec("20"), Dec("2"),
                                                                             Dec("15"), "BUY")
    assert (merged.window_start, merged.window_end) == (1000, 3000)
    exact = B.finish_bars(B.merge_partial_bars(shards.drop("seq"))).collect()[0]
    assert (exact.window_start, exact.window_end) == (3000, 1000)
