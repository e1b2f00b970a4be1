"""Analytics over the 5 s bars of the trade log: streaks, averages, patterns, volatility.

Every job starts from the bars of ``enriched_bars`` (arrival windows; rows
with a null symbol, price or quantity left out).  Ordered scans over a
symbol's bars are chunked by UTC day or by bar index, so a symbol's series is
never held by a single task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow import session
from tradeflow.functions.time import DAY_MS, HOUR_MS, epoch_ms, floor_to, ms_to_timestamp
from tradeflow.operators import bars as B
from tradeflow.operators import sequences as S
from tradeflow.plans.bars import BAR_WINDOW_MS, ENRICHED_BARS_SQL
from tradeflow.sources.tables import feed_frames, trade_log


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.trade_bars(trade_log(spark, base_dir), BAR_WINDOW_MS)


def _day_chunk() -> F.Column:
    return F.floor(F.col("bucket_start_ms") / F.lit(DAY_MS)).cast("bigint")


def direction_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of consecutive bars (missing windows skipped) with one direction.

    Gaps and islands: a bar's index among all bars of its symbol minus its
    index among bars of its symbol and direction is constant along a run.
    Both indexes are chunked running counts.
    """
    bars = _bars(spark, base_dir).select("symbol", "bucket_start_ms", "direction")
    indexed = S.row_index(bars, ["symbol"], "bucket_start_ms", _day_chunk(), "_i_all")
    indexed = S.row_index(indexed, ["symbol", "direction"], "bucket_start_ms", _day_chunk(), "_i_dir")
    runs = indexed.groupBy("symbol", "direction", (F.col("_i_all") - F.col("_i_dir")).alias("_run"))
    return runs.agg(F.min("bucket_start_ms").alias("run_start_ms"),
                    F.max("bucket_start_ms").alias("run_end_ms"),
                    F.count(F.lit(1)).alias("bars")).select(
        "symbol", "run_start_ms", "run_end_ms", "direction", "bars")


EWMA_SCHEMA = "symbol string, bucket_start_ms bigint, vwap decimal(38,8), ewma double"


def ewma_bar_price(spark: SparkSession, base_dir: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted moving average of each symbol's bar VWAP, bar by bar
    (bars with quantity > 0): ewma_1 = vwap_1, ewma_i = a*vwap_i + (1-a)*ewma_(i-1).

    The recurrence is affine, so it is split by UTC day: each (symbol, day)
    is reduced to (decay, offset) in a first pass, the per-day maps are
    composed per symbol over the small table of days, and a second pass
    replays each day from its incoming value.  Each pandas group is one
    symbol-day of bars.
    """
    bars = (_bars(spark, base_dir).where(F.col("quantity") > 0)
            .select("symbol", "bucket_start_ms", "vwap", _day_chunk().alias("day")))
    bars = session.materialize(spark, bars, "bars_for_ewma")  # both passes read them
    keep = 1.0 - alpha

    def day_map(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket_start_ms")
        values = pdf["vwap"].astype(float).to_numpy()
        state = 0.0
        for v in values:
            state = alpha * v + keep * state
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "day": [int(pdf["day"].iloc[0])],
                             "decay": [math.pow(keep, len(values))], "offset": [state],
                             "first_vwap": [float(values[0])]})

    maps = bars.groupBy("symbol", "day").applyInPandas(
        day_map, "symbol string, day bigint, decay double, offset double, first_vwap double")

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        incoming, state = [], float(pdf["first_vwap"].iloc[0])
        for decay, offset in zip(pdf["decay"], pdf["offset"]):
            incoming.append(state)
            state = decay * state + offset
        return pd.DataFrame({"symbol": pdf["symbol"], "day": pdf["day"], "incoming": incoming})

    starts = maps.groupBy("symbol").applyInPandas(compose, "symbol string, day bigint, incoming double")

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket_start_ms")
        state = float(pdf["incoming"].iloc[0])
        out = []
        for v in pdf["vwap"].astype(float):
            state = alpha * v + keep * state
            out.append(state)
        return pd.DataFrame({"symbol": pdf["symbol"], "bucket_start_ms": pdf["bucket_start_ms"],
                             "vwap": pdf["vwap"], "ewma": out})

    return bars.join(starts, ["symbol", "day"]).groupBy("symbol", "day").applyInPandas(
        replay, EWMA_SCHEMA)


def momentum_pattern_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars b3 whose symbol also has bars 5 s and 10 s earlier (b2, b1) with strictly
    rising price and rising quantity across b1, b2, b3.  Patterns may overlap.

    Expressed as two equi-joins on (symbol, bucket), so no symbol's series has
    to sit in one task.
    """
    bars = session.materialize(spark, _bars(spark, base_dir).select(
        "symbol", "bucket_start_ms", "price", "quantity"), "bars_for_patterns")
    b2 = bars.select("symbol", (F.col("bucket_start_ms") + BAR_WINDOW_MS).alias("bucket_start_ms"),
                     F.col("price").alias("p2"), F.col("quantity").alias("q2"))
    b1 = bars.select("symbol", (F.col("bucket_start_ms") + 2 * BAR_WINDOW_MS).alias("bucket_start_ms"),
                     F.col("price").alias("p1"), F.col("quantity").alias("q1"))
    joined = bars.join(b2, ["symbol", "bucket_start_ms"]).join(b1, ["symbol", "bucket_start_ms"])
    rising = ((F.col("p1") < F.col("p2")) & (F.col("p2") < F.col("price"))
              & (F.col("q1") < F.col("q2")) & (F.col("q2") < F.col("quantity")))
    return joined.where(rising).select("symbol", "bucket_start_ms", F.col("p1").alias("first_price"),
                                       F.col("price").alias("last_price"))


def realized_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly realized volatility per symbol: sqrt of the summed squared log returns
    between consecutive bars of the hour (both prices > 0); null without returns."""
    bars = _bars(spark, base_dir).select(
        "symbol", "bucket_start_ms", "price",
        ms_to_timestamp(floor_to("bucket_start_ms", HOUR_MS)).alias("hour_start"))
    prev = F.lag("price").over(Window.partitionBy("symbol", "hour_start").orderBy("bucket_start_ms"))
    with_ret = bars.withColumn("_prev", prev)
    ret = F.when((F.col("price") > 0) & (F.col("_prev") > 0),
                 F.log(F.col("price").cast("double") / F.col("_prev").cast("double")))
    hourly = with_ret.withColumn("_r", ret).groupBy("symbol", "hour_start").agg(
        F.count(F.lit(1)).alias("bars"), F.count("_r").alias("returns"),
        F.sum(F.col("_r") * F.col("_r")).alias("_ss"))
    return hourly.select("symbol", "hour_start", "bars", "returns",
                         F.when(F.col("returns") > 0, F.sqrt("_ss")).alias("realized_vol"))


def volume_anomaly_scores(spark: SparkSession, base_dir: str, lookback_bars: int = 60,
                          min_history: int = 20, threshold: float = 4.0) -> DataFrame:
    """Score each bar's quantity against up to ``lookback_bars`` earlier bars of its
    symbol (population mean and standard deviation); bars with fewer than
    ``min_history`` earlier bars are not scored.  anomaly = z >= ``threshold``."""
    bars = _bars(spark, base_dir).select("symbol", "bucket_start_ms", "quantity")
    indexed = S.row_index(bars, ["symbol"], "bucket_start_ms", _day_chunk(), "_i")
    q = F.col("quantity").cast("double")
    scored = S.lookback(indexed, ["symbol"], "_i", lookback_bars, 1024,
                        {"mean_prev": F.avg(q), "std_prev": F.stddev_pop(q)})
    scored = scored.where(F.col("_i") > min_history)
    z = (q - F.col("mean_prev")) / F.when(F.col("std_prev") != 0, F.col("std_prev"))
    return scored.select("symbol", "bucket_start_ms", "quantity", "mean_prev", "std_prev",
                         z.alias("z"), F.coalesce(z >= threshold, F.lit(False)).alias("anomaly"))


_B = ENRICHED_BARS_SQL

# DuckDB statement of direction_streaks.
DIRECTION_STREAKS_SQL = f"""
WITH b AS ({_B}),
i AS (SELECT symbol, bucket_start_ms, direction,
             row_number() OVER (PARTITION BY symbol ORDER BY bucket_start_ms)
             - row_number() OVER (PARTITION BY symbol, direction ORDER BY bucket_start_ms) AS g FROM b)
SELECT symbol, min(bucket_start_ms) AS run_start_ms, max(bucket_start_ms) AS run_end_ms, direction,
       count(*) AS bars
FROM i GROUP BY symbol, direction, g
"""

# DuckDB statement of momentum_pattern_events.
MOMENTUM_PATTERN_EVENTS_SQL = f"""
WITH b AS ({_B})
SELECT b3.symbol, b3.bucket_start_ms, b1.price AS first_price, b3.price AS last_price
FROM b b3 JOIN b b2 ON b2.symbol = b3.symbol AND b2.bucket_start_ms = b3.bucket_start_ms - 5000
          JOIN b b1 ON b1.symbol = b3.symbol AND b1.bucket_start_ms = b3.bucket_start_ms - 10000
WHERE b1.price < b2.price AND b2.price < b3.price
  AND b1.quantity < b2.quantity AND b2.quantity < b3.quantity
"""

# DuckDB statement of realized_volatility.
REALIZED_VOLATILITY_SQL = f"""
WITH b AS (SELECT symbol, bucket_start_ms, price,
                  to_timestamp(bucket_start_ms // 3600000 * 3600) AS hour_start FROM ({_B})),
r AS (SELECT *, lag(price) OVER (PARTITION BY symbol, hour_start ORDER BY bucket_start_ms) AS prev FROM b),
x AS (SELECT *, CASE WHEN price > 0 AND prev > 0 THEN ln(CAST(price AS DOUBLE) / CAST(prev AS DOUBLE)) END
             AS ret FROM r)
SELECT symbol, hour_start, count(*) AS bars, count(ret) AS returns,
       CASE WHEN count(ret) > 0 THEN sqrt(sum(ret * ret)) END AS realized_vol
FROM x GROUP BY symbol, hour_start
"""

# DuckDB statement of volume_anomaly_scores.
VOLUME_ANOMALY_SCORES_SQL = f"""
WITH b AS (SELECT symbol, bucket_start_ms, quantity FROM ({_B})),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bucket_start_ms) AS i,
             avg(CAST(quantity AS DOUBLE)) OVER w AS mean_prev,
             stddev_pop(CAST(quantity AS DOUBLE)) OVER w AS std_prev
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY bucket_start_ms
                          ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT symbol, bucket_start_ms, quantity, mean_prev, std_prev,
       CASE WHEN std_prev <> 0 THEN (CAST(quantity AS DOUBLE) - mean_prev) / std_prev END AS z,
       coalesce(CASE WHEN std_prev <> 0 THEN (CAST(quantity AS DOUBLE) - mean_prev) / std_prev END >= 4,
                false) AS anomaly
FROM s WHERE i > 20
"""


def bar_gap_report(spark: SparkSession, base_dir: str, live_seconds: int = 30) -> DataFrame:
    """Runs of windows without a bar while the symbol's feed was live, to tell quiet markets from lost bars.

    A window is live if a frame of the symbol was received in it, damaged or not, or if it lies between
    two such windows that start at most ``live_seconds`` apart.  ``dropped`` counts the missing windows that
    received frames, ``quiet`` the others.
    """
    bucket, step = F.col("bucket_start_ms"), F.lit(BAR_WINDOW_MS).cast("bigint")
    received = feed_frames(spark, base_dir).select(
        F.upper(F.substring_index("stream", "@", 1)).alias("symbol"),
        floor_to(epoch_ms("received_at"), BAR_WINDOW_MS).alias("bucket_start_ms")).distinct()
    paired = S.with_previous(received, ["symbol"], "bucket_start_ms", [], _day_chunk())
    previous = F.col("prev_bucket_start_ms")
    begin = F.when(bucket - previous <= live_seconds * 1000, previous + step).otherwise(bucket)
    live = paired.select("symbol", bucket.alias("received_ms"),
                         F.explode(F.sequence(begin, bucket, step)).alias("bucket_start_ms"))
    bars = B.with_bucket(B.countable_trades(trade_log(spark, base_dir)), BAR_WINDOW_MS)
    missing = live.join(bars.select("symbol", "bucket_start_ms").distinct(), ["symbol", "bucket_start_ms"], "left_anti")
    indexed = S.row_index(missing, ["symbol"], "bucket_start_ms", _day_chunk(), "_index")
    dropped = F.count_if(bucket == F.col("received_ms"))
    return (indexed.groupBy("symbol", (bucket - F.col("_index") * step).alias("_run"))
            .agg(F.min(bucket).alias("gap_start_ms"), (F.max(bucket) + step).alias("gap_end_ms"),
                 F.count("*").alias("windows"), dropped.alias("dropped"))
            .select("symbol", "gap_start_ms", "gap_end_ms", "windows", "dropped",
                    (F.col("windows") - F.col("dropped")).alias("quiet")))


BAR_GAP_REPORT_SQL = """
WITH received AS (
    SELECT DISTINCT upper(split_part(stream, '@', 1)) AS symbol,
           epoch_us(received_at) // 5000000 * 5000 AS frame_ms
    FROM feed_frames),
paired AS (SELECT *, lag(frame_ms) OVER (PARTITION BY symbol ORDER BY frame_ms) AS previous_ms FROM received),
live AS (
    SELECT symbol, frame_ms, unnest(range(
        CASE WHEN frame_ms - previous_ms <= 30000 THEN previous_ms + 5000 ELSE frame_ms END, frame_ms + 1, 5000)) AS w
    FROM paired),
bars AS (
    SELECT DISTINCT symbol, epoch_us(arrival_ts) // 5000000 * 5000 AS w
    FROM trade_log WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL),
missing AS (
    SELECT *, w - 5000 * row_number() OVER (PARTITION BY symbol ORDER BY w) AS run
    FROM live ANTI JOIN bars USING (symbol, w))
SELECT symbol, min(w) AS gap_start_ms, max(w) + 5000 AS gap_end_ms, count(*) AS windows,
       count(*) FILTER (w = frame_ms) AS dropped, count(*) FILTER (w <> frame_ms) AS quiet
FROM missing GROUP BY symbol, run
"""
