"""Learned jobs: inferring the trade side, and anomaly scores for enriched bars.

Both are fit and applied with aggregations and joins, so training scales
with the data like any other job; the learned tables are small (a few cells
per feature combination or per symbol).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow import session
from tradeflow.functions.time import HOUR_MS, floor_to
from tradeflow.operators import bars as B
from tradeflow.operators import records as R
from tradeflow.operators import sequences as S
from tradeflow.plans.consumers import OFFSET_CHUNK, first_deliveries
from tradeflow.plans.topics import bar_records
from tradeflow.sources.tables import trade_log

SEQ_CHUNK = 1 << 20


def is_test_row(seq: F.Column) -> F.Column:
    """Held-out rows: every tenth seq."""
    return F.pmod(seq, F.lit(10)) == 0


SIDE_FEATURES = ["f_prev", "f_next", "f_prev_side", "f_next_side", "f_prev_raw", "f_next_raw"]


def side_features(trades: DataFrame) -> DataFrame:
    """Features for inferring the buyer-is-maker flag of each trade.

    Prices bounce between bid and ask: a print below its neighbours is usually
    a sell into a resting bid (buyer-is-maker).  For the previous and the next
    trade of the same symbol (by seq) the features are the log price move
    scaled by the symbol's typical move (squashed with tanh), the neighbour's
    own side where it is a training row (+1 maker, -1 taker, 0 unknown), and
    the same two weighted down as the time gap to the neighbour grows.  The
    held-out rows' flags are never used as features.
    """
    known = F.when(~is_test_row(F.col("seq")), F.col("buyer_is_maker").cast("int") * 2 - 1)         .otherwise(F.lit(0))
    base = trades.withColumn("_side", known)
    values = ["price", "trade_ts_ms", "_side"]
    chunk = F.floor(F.col("seq") / F.lit(SEQ_CHUNK)).cast("bigint")
    with_prev = S.with_previous(base, ["symbol"], "seq", values, chunk)
    flipped = with_prev.withColumn("_neg_seq", -F.col("seq"))
    both = S.with_previous(flipped, ["symbol"], "_neg_seq", values,
                           F.floor(F.col("_neg_seq") / F.lit(SEQ_CHUNK)).cast("bigint"), prefix="next_")
    price = F.col("price").cast("double")
    moves = both.select(
        *trades.columns,
        F.coalesce(F.log(price / F.col("prev_price").cast("double")), F.lit(0.0)).alias("_dp"),
        F.coalesce(F.log(price / F.col("next_price").cast("double")), F.lit(0.0)).alias("_dn"),
        F.abs(F.col("trade_ts_ms") - F.col("prev_trade_ts_ms")).alias("_gp"),
        F.abs(F.col("next_trade_ts_ms") - F.col("trade_ts_ms")).alias("_gn"),
        F.coalesce(F.col("prev__side"), F.lit(0)).alias("_sp"),
        F.coalesce(F.col("next__side"), F.lit(0)).alias("_sn"))
    scale = moves.where(F.col("_dp") != 0).groupBy("symbol").agg(
        F.percentile_approx(F.abs("_dp"), 0.5, 1000).alias("_scale"))
    scaled = moves.join(scale, "symbol", "left").withColumn(
        "_scale", F.when(F.col("_scale") > 0, F.col("_scale")).otherwise(F.lit(1.0)))

    def weight(gap: str) -> F.Column:
        return F.coalesce(F.lit(1.0) / (F.lit(1.0) + F.log1p(F.col(gap).cast("double") / 1000.0)), F.lit(0.0))

    tp = F.tanh(F.col("_dp") / F.col("_scale"))
    tn = F.tanh(F.col("_dn") / F.col("_scale"))
    return scaled.select(
        *trades.columns,
        (tp * weight("_gp")).alias("f_prev"), (tn * weight("_gn")).alias("f_next"),
        (F.col("_sp") * weight("_gp")).alias("f_prev_side"), (F.col("_sn") * weight("_gn")).alias("f_next_side"),
        tp.alias("f_prev_raw"), tn.alias("f_next_raw"))


def trade_side_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn the buyer-is-maker flag from prices, trade times and neighbouring sides,
    and report held-out accuracy per symbol (test rows: seq % 10 = 0).

    A logistic regression (Spark ML, trained on the executors) over the
    features of ``side_features``; training uses only rows that are not
    held out.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    trades = B.countable_trades(trade_log(spark, base_dir)).select(
        "seq", "symbol", "price", "trade_ts_ms", "buyer_is_maker")
    computed = session.materialize(spark, side_features(trades), "trade_side_features")
    featured = VectorAssembler(inputCols=SIDE_FEATURES, outputCol="features").transform(
        computed).withColumn("label", F.col("buyer_is_maker").cast("double"))
    train = featured.where(~is_test_row(F.col("seq")))
    test = featured.where(is_test_row(F.col("seq")))
    model = LogisticRegression(maxIter=50, regParam=0.0).fit(train)
    scored = model.transform(test)
    per_symbol = scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum((F.col("prediction") == F.col("label")).cast("bigint")).alias("correct"))
    return per_symbol.select("symbol", "test_rows", "correct",
                             (F.col("correct") / F.col("test_rows")).alias("accuracy"))


def bar_features(decoded: DataFrame) -> DataFrame:
    """Features of each enriched-topic bar: log volume, absolute log return against the
    symbol's previous bar, and the gap between last price and VWAP."""
    paired = S.with_previous(decoded, ["symbol"], "offset", ["price"],
                             F.floor(F.col("offset") / F.lit(OFFSET_CHUNK)).cast("bigint"))
    price, prev, vwap, qty = (F.col(c).cast("double") for c in ("price", "prev_price", "vwap", "quantity"))
    return paired.select(
        "symbol", "offset", "timestamp", "direction",
        F.when(qty > 0, F.log(qty)).alias("log_volume"),
        F.when((price > 0) & (prev > 0), F.abs(F.log(price / prev))).alias("abs_return"),
        F.when(vwap > 0, F.abs(price / vwap - 1.0)).alias("vwap_gap"))


FEATURES = ("log_volume", "abs_return", "vwap_gap")


def fit_bar_model(features: DataFrame) -> DataFrame:
    """Per symbol: mean and standard deviation of each feature and the BUY share."""
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_std")]
    aggs.append(F.avg((F.col("direction") == "BUY").cast("double")).alias("buy_share"))
    return features.groupBy("symbol").agg(*aggs, F.count(F.lit(1)).alias("bars"))


def bar_anomaly_model(spark: SparkSession, base_dir: str, threshold: float = 4.0) -> DataFrame:
    """Learn each symbol's normal bar (volume, move, VWAP gap, side mix) from the
    enriched topic and score every bar: the largest absolute z-score of its
    features; ``anomaly`` when it reaches ``threshold``.  Redeliveries are
    scored once."""
    records = first_deliveries(bar_records(spark, base_dir))
    decoded = R.decode_bars(records).withColumn("symbol", F.col("key").cast("string"))
    features = bar_features(decoded.select("symbol", "offset", "timestamp", "price", "quantity",
                                           "vwap", "direction"))
    model = fit_bar_model(features)
    scored = features.join(model, "symbol")
    zs = []
    for f in FEATURES:
        std = F.col(f"{f}_std")
        zs.append(F.when(std > 0, F.abs(F.col(f) - F.col(f"{f}_mean")) / std).alias(f"{f}_z"))
    # The side as a 0/1 number: its mean is the share of BUY bars, its deviation follows from it.
    share, is_buy = F.col("buy_share"), (F.col("direction") == "BUY").cast("double")
    side = F.when((share > 0) & (share < 1), F.abs(is_buy - share) / F.sqrt(share * (1 - share)))
    scored = scored.select("symbol", "offset", "timestamp", "direction", *zs, side.alias("side_z"), "buy_share")
    score = F.greatest(*[F.col(f"{f}_z") for f in FEATURES], "side_z")
    return scored.withColumn("score", score).withColumn(
        "anomaly", F.coalesce(F.col("score") >= threshold, F.lit(False)))


HOUR_FEATURES = ["last", "recent", "usual", "market"]


def hourly_history(counts: DataFrame) -> DataFrame:
    """Features of each (symbol, hour) from earlier hours alone: the count of the hour before, the mean
    of the last six hours, the mean of all, and the symbol's usual share of the last hour's market."""
    earlier = Window.partitionBy("symbol").orderBy("hour_start_ms")
    so_far = earlier.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("trades").over(Window.partitionBy("hour_start_ms"))
    known = counts.withColumn("_all", total).select(
        "symbol", "hour_start_ms", "trades",
        F.lag("trades").over(earlier).cast("double").alias("last"),
        F.avg("trades").over(earlier.rowsBetween(-6, -1)).alias("recent"),
        F.avg("trades").over(so_far).alias("usual"),
        (F.sum("trades").over(so_far) / F.sum("_all").over(so_far) * F.lag("_all").over(earlier)).alias("market"))
    return known.fillna(0.0, HOUR_FEATURES)


def trade_rate_forecast(spark: SparkSession, base_dir: str, test_hours: int = 12) -> DataFrame:
    """Forecast each symbol's number of trades in each of the last ``test_hours`` hours from the hours
    before it, to plan capacity for the streaming jobs.

    A linear regression (Spark ML) over ``hourly_history``, fitted on the hours before the test hours.
    Trades are counted per symbol and hour first; all later steps work on that small table.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    trades = trade_log(spark, base_dir).where(F.col("symbol").isNotNull() & (F.col("trade_ts_ms") != 0))
    counted = session.materialize(spark, trades.groupBy(
        "symbol", floor_to("trade_ts_ms", HOUR_MS).alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("trades")), "trades_per_hour")
    first, last = counted.agg(F.min("hour_start_ms"), F.max("hour_start_ms")).first()
    if first is None:
        return counted.withColumn("forecast", F.lit(0.0))
    hours = F.sequence(F.lit(first), F.lit(last), F.lit(HOUR_MS).cast("bigint"))
    every = counted.select("symbol").distinct().select("symbol", F.explode(hours).alias("hour_start_ms"))
    counts = every.join(counted, ["symbol", "hour_start_ms"], "left").fillna(0, ["trades"])
    is_test = F.col("hour_start_ms") > last - test_hours * HOUR_MS
    vectors = VectorAssembler(inputCols=HOUR_FEATURES, outputCol="features").transform(
        session.materialize(spark, hourly_history(counts), "trades_per_hour_features"))
    past, ahead = vectors.where(~is_test), vectors.where(is_test)
    if past.isEmpty():  # nothing to learn from: the mean so far is the forecast
        return ahead.select("symbol", "hour_start_ms", "trades", F.col("usual").alias("forecast"))
    model = LinearRegression(labelCol="trades", regParam=0.1).fit(past)
    return model.transform(ahead).select("symbol", "hour_start_ms", "trades",
                                         F.greatest("prediction", F.lit(0.0)).alias("forecast"))
