"""Cross-symbol jobs: return correlations and implied prices in one reference currency."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow import session
from tradeflow.functions.time import HOUR_MS, MINUTE_MS, epoch_ms, floor_to, utc_day_of_ms
from tradeflow.operators import bars as B
from tradeflow.sources.tables import trade_log


def minute_closes(trades: DataFrame) -> DataFrame:
    """Per symbol and arrival minute, the price of the greatest-seq trade."""
    bucketed = B.with_bucket(B.countable_trades(trades), MINUTE_MS, name="minute_ms")
    return bucketed.groupBy("symbol", "minute_ms").agg(F.max_by("price", "seq").alias("close"))


def minute_returns(closes: DataFrame) -> DataFrame:
    """ln(close_m / close_(m-1)) where both minutes have a close > 0 (an equi-join on
    the previous minute, so no symbol's series sits in one task)."""
    prev = closes.select("symbol", (F.col("minute_ms") + MINUTE_MS).alias("minute_ms"),
                         F.col("close").alias("prev_close"))
    joined = closes.join(prev, ["symbol", "minute_ms"])
    valid = joined.where((F.col("close") > 0) & (F.col("prev_close") > 0))
    return valid.select("symbol", "minute_ms",
                        utc_day_of_ms("minute_ms").alias("day"),
                        F.log(F.col("close").cast("double") / F.col("prev_close").cast("double")).alias("ret"))


CORRELATION_SCHEMA = "day date, symbol_a string, symbol_b string, n bigint, correlation double"


def pairwise_correlations(min_minutes: int):
    """Pandas function for one day's minute returns (long format) -> one row per pair.

    Returns are laid out as a minutes x symbols matrix with a presence mask;
    the pairwise-complete counts and moments of every pair are matrix
    products of that matrix and mask.
    """
    def correlate(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="minute_ms", columns="symbol", values="ret", aggfunc="first")
        symbols = sorted(wide.columns)
        wide = wide[symbols]
        mask = wide.notna().to_numpy(dtype=float)
        x = np.nan_to_num(wide.to_numpy(dtype=float))
        n = mask.T @ mask
        sx = x.T @ mask                 # sum of a's returns over minutes where b is present
        sxx = (x * x).T @ mask
        sxy = x.T @ x
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_a, mean_b = sx / n, sx.T / n
            var_a = sxx / n - mean_a ** 2
            var_b = sxx.T / n - mean_b ** 2
            cov = sxy / n - mean_a * mean_b
            corr = cov / np.sqrt(var_a * var_b)
        def varies(a: int, b: int) -> bool:
            """Whether a's returns differ over the minutes that b has too (rounding hides it in the moments)."""
            shared = x[(mask[:, a] > 0) & (mask[:, b] > 0), a]
            return shared.min() < shared.max()

        rows = []
        day = pdf["day"].iloc[0]
        for i, a in enumerate(symbols):
            for j in range(i + 1, len(symbols)):
                if n[i, j] >= min_minutes:
                    ok = varies(i, j) and varies(j, i) and np.isfinite(corr[i, j])
                    rows.append((day, a, symbols[j], int(n[i, j]),
                                 float(np.clip(corr[i, j], -1.0, 1.0)) if ok else None))
        return pd.DataFrame(rows, columns=["day", "symbol_a", "symbol_b", "n", "correlation"])
    return correlate


def return_correlation(spark: SparkSession, base_dir: str, min_minutes: int = 3) -> DataFrame:
    """Pearson correlation of one-minute returns for every pair of symbols, per UTC day,
    over the minutes where both have a return (pairs with at least ``min_minutes``).

    Minute closes and returns are Spark aggregates and an equi-join; the
    pairwise statistics are computed per day in one pandas group, whose size
    is bounded by the minutes of a day times the number of symbols (never by
    the number of trades).  No pair rows are generated from the data; the
    pairs are the output.
    """
    returns = minute_returns(minute_closes(trade_log(spark, base_dir)))
    return returns.select("day", "minute_ms", "symbol", "ret").groupBy("day").applyInPandas(
        pairwise_correlations(min_minutes), CORRELATION_SCHEMA)


def split_symbols(symbols: DataFrame, quote_assets: tuple[str, ...]) -> DataFrame:
    """(symbol) -> (symbol, base, quote).

    A symbol ending in one of ``quote_assets`` is split there; any other
    symbol is quoted in an asset that is itself a base of a split symbol and
    ends the symbol.  Suffixes are matched with an equi-join on generated
    suffixes, not by comparing every pair of symbols.
    """
    quotes = F.array(*[F.lit(q) for q in quote_assets])
    direct = symbols.select("symbol", F.filter(quotes, lambda q: F.col("symbol").endswith(q)).alias("_q"))
    known = direct.where(F.size("_q") > 0).select(
        "symbol", F.col("_q")[0].alias("quote"))
    known = known.select("symbol", F.expr("substring(symbol, 1, length(symbol) - length(quote))").alias("base"),
                         "quote")
    bases = known.select(F.col("base").alias("suffix")).distinct()
    rest = direct.where(F.size("_q") == 0).select("symbol")
    suffixes = rest.select("symbol", F.explode(F.sequence(F.lit(2), F.length("symbol") - 1)).alias("_n")) \
        .select("symbol", F.expr("substring(symbol, length(symbol) - _n + 1, _n)").alias("suffix"))
    matched = suffixes.join(bases, "suffix")
    longest = matched.withColumn("_r", F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.length("suffix").desc()))).where("_r = 1")
    via_base = longest.select("symbol", F.expr("substring(symbol, 1, length(symbol) - length(suffix))").alias("base"),
                              F.col("suffix").alias("quote"))
    return known.unionByName(via_base)


def implied_quote_prices(spark: SparkSession, base_dir: str, reference: str = "USDQ",
                         other_quotes: tuple[str, ...] = ("EURQ",)) -> DataFrame:
    """Value every asset in ``reference`` each arrival hour by chaining last prices.

    Each pair's last price in the hour is an edge base -> quote (and its
    inverse).  Starting from the reference at 1, each round values the assets
    one edge away from an already valued one (a join of the hour's edges with
    the valued assets); the shortest chain wins, and among equal chains the one
    through the pair with the most trades that hour.  The rounds end when one
    values no new asset.
    """
    trades = B.countable_trades(trade_log(spark, base_dir)).withColumn(
        "hour_ms", floor_to(epoch_ms("arrival_ts"), HOUR_MS))
    last = trades.groupBy("hour_ms", "symbol").agg(F.max_by("price", "seq").alias("price"),
                                                   F.count(F.lit(1)).alias("trades"))
    split = split_symbols(last.select("symbol").distinct(), (reference, *other_quotes))
    pairs = last.join(split, "symbol").where(F.col("price") > 0)
    edges = pairs.select("hour_ms", F.col("base").alias("asset"), F.col("quote").alias("via"),
                         F.col("price").cast("double").alias("rate"), "trades", "symbol").unionByName(
        pairs.select("hour_ms", F.col("quote").alias("asset"), F.col("base").alias("via"),
                     (F.lit(1.0) / F.col("price").cast("double")).alias("rate"), "trades", "symbol"))
    # The hourly edge table is small (hours x pairs); writing it once to the
    # checkpoint folder cuts the lineage the rounds below would repeat.
    edges = session.materialize(spark, edges, "implied_quote_edges")
    valued = last.select("hour_ms").distinct().select(
        "hour_ms", F.lit(reference).alias("asset"), F.lit(1.0).alias("value"),
        F.lit(0).alias("hops"), F.lit(reference).alias("path"))
    for hop in count(1):
        step = edges.join(valued.select("hour_ms", F.col("asset").alias("via"), F.col("value").alias("_v"),
                                        F.col("path").alias("_p")), ["hour_ms", "via"])
        step = step.join(valued.select("hour_ms", "asset"), ["hour_ms", "asset"], "left_anti")
        best = F.row_number().over(Window.partitionBy("hour_ms", "asset").orderBy(
            F.desc("trades"), F.asc("symbol")))
        step = step.withColumn("_r", best).where("_r = 1").select(
            "hour_ms", "asset", (F.col("rate") * F.col("_v")).alias("value"), F.lit(hop).alias("hops"),
            F.concat_ws(">", "asset", "_p").alias("path"))
        step = session.materialize(spark, step, "implied_quote_values")
        if step.isEmpty():
            break
        valued = valued.unionByName(step)
    return valued.where(F.col("hops") > 0).select(
        F.timestamp_millis("hour_ms").alias("hour_start"), "asset",
        "value", "hops", "path")
