"""Properties of the bar engine on generated trades (Hypothesis), each checked in one
Spark job over all generated examples at once."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.operators import bars as B
from tradeflow.operators import records as R
from tests.support import assert_same_frames

PRICES = st.decimals(min_value=Decimal("0.00000001"), max_value=Decimal("99999.99999999"), places=8)
QTYS = st.decimals(min_value=Decimal("-5"), max_value=Decimal("99999.99999999"), places=8)
TRADE = st.tuples(st.sampled_from(["AAAUSDQ", "BBBEURQ", "CCC"]), PRICES, QTYS,
                  st.integers(min_value=0, max_value=10_000), st.booleans(),
                  st.integers(min_value=0, max_value=30_000))


def _frame(spark, trades):
    # Generated trades, made up for the test; seq is the arrival order.
    rows = [(i, s, 6_000_000_000 + i, p, q, ts, m, None) for i, (s, p, q, ts, m, _) in enumerate(trades)]
    df = spark.createDataFrame(rows, schemas.TRADE_LOG)
    offsets = spark.createDataFrame([(i, a) for i, (*_, a) in enumerate(trades)], "seq long, a long")
    return df.drop("arrival_ts").join(offsets, "seq").withColumn(
        "arrival_ts", F.timestamp_millis(F.col("a") + F.lit(1_700_000_000_000))).drop("a")


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(TRADE, min_size=1, max_size=60))
def test_bar_laws(spark, trades):
    df = _frame(spark, trades)
    bucketed = B.with_bucket(B.countable_trades(df), 5000)
    partials = B.partial_bars(bucketed)
    prices = bucketed.groupBy("symbol", "bucket_start_ms").agg(
        F.min("price").alias("lo"), F.max("price").alias("hi"), F.min("quantity").alias("qmin"))
    checked = B.finish_bars(partials).join(partials.select("symbol", "bucket_start_ms", "buy_volume",
                                                           "sell_volume"), ["symbol", "bucket_start_ms"]) \
        .join(prices, ["symbol", "bucket_start_ms"])
    bad = checked.where(
        (F.col("buy_volume") + F.col("sell_volume") != F.col("quantity"))
        | ((F.col("qmin") > 0) & ((F.col("vwap") < F.col("lo") - F.lit(Decimal("0.00000001")))
                                  | (F.col("vwap") > F.col("hi") + F.lit(Decimal("0.00000001"))))))
    assert bad.count() == 0


@SETTINGS
@given(st.lists(TRADE, min_size=1, max_size=60))
def test_repartitioning_changes_nothing(spark, trades):
    df = _frame(spark, trades)
    assert_same_frames(B.trade_bars(df.repartition(7)), B.trade_bars(df.coalesce(1)))


@SETTINGS
@given(st.lists(TRADE, min_size=1, max_size=60))
def test_rollup_equals_direct(spark, trades):
    df = _frame(spark, trades)
    fine = B.partial_bars(B.with_bucket(B.countable_trades(df), 5000))
    assert_same_frames(B.finish_bars(B.rollup(fine, 60_000)), B.trade_bars(df, 60_000))


@SETTINGS
@given(st.lists(TRADE, min_size=1, max_size=40))
def test_encode_decode_is_identity(spark, trades):
    df = _frame(spark, trades)
    records = R.as_records(R.encode_trades(df), R.RAW_TOPIC).withColumn(
        "offset", F.monotonically_increasing_id()).withColumn("partition", F.lit(0))
    cols = ["symbol", "agg_trade_id", "price", "quantity", "trade_ts_ms", "buyer_is_maker"]
    assert_same_frames(R.decode_trades(records).select(*cols), df.select(*cols))


@SETTINGS
@given(st.lists(TRADE, min_size=2, max_size=60), st.integers(min_value=2, max_value=5))
def test_shard_merge_laws(spark, trades, shards):
    df = _frame(spark, trades)
    bucketed = B.with_bucket(B.countable_trades(df), 5000).withColumn(
        "shard", F.pmod(F.col("seq"), F.lit(shards)))
    parts = B.partial_bars(bucketed, keys=("symbol", "bucket_start_ms", "shard"))
    # Associative: merging shards in two steps equals merging them at once.
    two_step = B.merge_stored_shards(B.merge_stored_shards(
        parts.withColumn("group", F.col("shard") % 2), keys=("symbol", "bucket_start_ms", "group"))
        .drop("group"))
    one_step = B.merge_stored_shards(parts.drop("shard"))
    assert_same_frames(B.finish_bars(two_step), B.finish_bars(one_step))
    # Shards of time-ordered trades merge to the direct bar, start and end aside.
    cols = ["symbol", "bucket_start_ms", "price", "quantity", "vwap", "total_price", "direction"]
    assert_same_frames(B.finish_bars(one_step).select(*cols), B.trade_bars(df).select(*cols))
