"""Ordered computations per key that stay parallel when one key is hot.

A running total or a "previous row" per symbol is naturally a window over
the whole symbol, which puts every row of that symbol into one task.  These
operators split each key into *chunks* of the order key (a range of seq
numbers, an hour of time) and work per (key, chunk): the rows of a chunk are
windowed locally, each chunk is summarised to one row, the summaries are
scanned per key (a tiny table), and the carry is joined back.  The biggest
task then holds one chunk, whatever the key's share of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, chunk: Column,
                out: str, out_type=None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` with ``order``
    up to and including the row's own (``order`` unique within a key)."""
    keyed = df.withColumn("_chunk", chunk)
    part = [*keys, "_chunk"]
    local_w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.withColumn("_local", F.sum(value).over(local_w))
    totals = local.groupBy(*part).agg(F.max_by("_local", order).alias("_total"))
    carry_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, F.sum("_total").over(carry_w).alias("_carry"))
    joined = local.join(carry, part, "left")
    local_sum, carry_sum = F.col("_local"), F.coalesce(F.col("_carry"), F.lit(0))
    if out_type is not None:
        # Both sides at the output type: adding a wide decimal to another could
        # otherwise give up fractional digits.
        local_sum, carry_sum = local_sum.cast(out_type), carry_sum.cast(out_type)
    total = local_sum + carry_sum
    if out_type is not None:
        total = total.cast(out_type)
    return joined.withColumn(out, total).drop("_chunk", "_local", "_carry")


def prior_max(df: DataFrame, keys: Sequence[str], order: str, value: str | Column, chunk: Column,
              out: str, include_current: bool = False) -> DataFrame:
    """Add ``out`` = greatest ``value`` among rows of the same ``keys`` with a smaller
    ``order`` (null for the first row of a key), or up to and including the row's
    own with ``include_current``."""
    keyed = df.withColumn("_chunk", chunk).withColumn("_value", F.col(value) if isinstance(value, str) else value)
    value = "_value"
    part = [*keys, "_chunk"]
    local_w = Window.partitionBy(*part).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1)
    local = keyed.withColumn("_local", F.max(value).over(local_w))
    totals = keyed.groupBy(*part).agg(F.max(value).alias("_total"))
    carry_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, F.max("_total").over(carry_w).alias("_carry"))
    joined = local.join(carry, part, "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_chunk", "_local", "_carry",
                                                                       "_value")


def with_next(df: DataFrame, keys: Sequence[str], order: str, chunk: Column, out: str) -> DataFrame:
    """Add ``out`` = the next ``order`` value of the same ``keys`` (null for the last).

    ``df`` holds distinct (keys, order) rows.
    """
    keyed = df.withColumn("_chunk", chunk)
    part = [*keys, "_chunk"]
    local = keyed.withColumn("_local", F.lead(order).over(Window.partitionBy(*part).orderBy(order)))
    firsts = keyed.groupBy(*part).agg(F.min(order).alias("_first"))
    following = firsts.select(*part, F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_chunk")).alias("_carry"))
    joined = local.join(following, part, "left")
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_chunk", "_local", "_carry")


def running_sums(df: DataFrame, keys: Sequence[str], order: str, values: dict[str, str],
                 chunk: Column, out_type=None) -> DataFrame:
    """``running_sum`` for several value columns at once: ``values`` maps each output
    column to its input column."""
    keyed = df.withColumn("_chunk", chunk)
    part = [*keys, "_chunk"]
    local_w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.select("*", *[F.sum(v).over(local_w).alias(f"_l_{o}") for o, v in values.items()])
    totals = local.groupBy(*part).agg(*[F.max_by(f"_l_{o}", order).alias(f"_t_{o}") for o in values])
    carry_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[F.sum(f"_t_{o}").over(carry_w).alias(f"_c_{o}") for o in values])
    joined = local.join(carry, part, "left")
    outs = []
    for o in values:
        local_sum, carry_sum = F.col(f"_l_{o}"), F.coalesce(F.col(f"_c_{o}"), F.lit(0))
        if out_type is not None:
            local_sum, carry_sum = local_sum.cast(out_type), carry_sum.cast(out_type)
        total = local_sum + carry_sum
        outs.append((total.cast(out_type) if out_type is not None else total).alias(o))
    return joined.select(*df.columns, *outs)


def trailing_window_sums(df: DataFrame, keys: Sequence[str], time_us: str, span_us: int,
                         sums: dict[str, Column], counts: str, chunk_us: int = 10_000_000,
                         sum_type=None) -> DataFrame:
    """For every row, the row count and sums over rows of the same ``keys`` whose
    ``time_us`` lies in ``[t - span_us, t]`` (both ends included, equal times included).

    Exact prefix differences: rows are summed per distinct time, a running
    total runs over the distinct times in ``chunk_us`` chunks (the chunked
    running sum), and each time also asks for the running total just before
    its window (a query point at ``t - span_us - 1`` placed after the data of
    that instant).  The window total is the difference of the two.  No task
    holds more than one chunk of one key, however hot the key.
    """
    sum_names = list(sums)
    per_t = df.groupBy(*keys, time_us).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(expr).alias(f"_v_{name}") for name, expr in sums.items()])
    measure_cols = ["_n", *[f"_v_{n}" for n in sum_names]]
    data = per_t.select(*keys, F.col(time_us).alias("_t"), (F.col(time_us) * 2).alias("_o"),
                        *measure_cols)
    query = per_t.select(*keys, F.col(time_us).alias("_t"),
                         ((F.col(time_us) - F.lit(span_us + 1)) * 2 + 1).alias("_o"),
                         *[F.lit(0).cast(per_t.schema[c].dataType).alias(c) for c in measure_cols])
    marked = data.withColumn("_q", F.lit(False)).unionByName(query.withColumn("_q", F.lit(True)))
    chunk = F.floor(F.floor(F.col("_o") / F.lit(2)) / F.lit(chunk_us)).cast("bigint")
    totals = running_sums(marked, keys, "_o", {f"_p{c}": c for c in measure_cols}, chunk, sum_type)
    # Each time has one data row (total up to t) and one query row (total before
    # its window); one aggregation per (key, time) puts them side by side.
    paired = totals.groupBy(*keys, "_t").agg(
        *[F.max(F.when(~F.col("_q"), F.col(f"_p{c}"))).alias(f"_u{c}") for c in measure_cols],
        *[F.max(F.when(F.col("_q"), F.col(f"_p{c}"))).alias(f"_b{c}") for c in measure_cols])
    window = paired.select(
        *keys, F.col("_t").alias(time_us),
        (F.col("_u_n") - F.col("_b_n")).cast("bigint").alias(counts),
        *[(F.col(f"_u_v_{n}") - F.col(f"_b_v_{n}")).alias(n) for n in sum_names])
    return df.join(window, [*keys, time_us])


def row_index(df: DataFrame, keys: Sequence[str], order: str, chunk: Column, out: str) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its ``keys`` in ``order``
    (a chunked running count; ``order`` unique within a key)."""
    return running_sum(df.withColumn("_one", F.lit(1).cast("bigint")), keys, order, "_one", chunk,
                       out, "bigint").drop("_one")


def lookback(df: DataFrame, keys: Sequence[str], index: str, rows: int, block: int,
             aggs: dict[str, Column]) -> DataFrame:
    """Aggregates over the ``rows`` rows before each row of the same ``keys``
    (by a dense 1-based ``index``), parallel per block of ``block`` >= ``rows`` rows.

    Each row is a target in its own block and context for the next one, so a
    frame of ``rows`` preceding rows always lies inside one (key, block) task.
    """
    assert block >= rows
    base = df.withColumn("_block", F.floor((F.col(index) - 1) / F.lit(block)).cast("bigint"))
    both = base.withColumn("_target", F.lit(True)).unionByName(
        base.withColumn("_block", F.col("_block") + 1).withColumn("_target", F.lit(False)))
    w = Window.partitionBy(*keys, "_block").orderBy(index).rowsBetween(-rows, -1)
    out = both
    for name, expr in aggs.items():
        out = out.withColumn(name, expr.over(w))
    return out.where("_target").drop("_block", "_target")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                  chunk: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` = the value of ``v`` on the previous row of the same ``keys``
    in ``order`` (nulls for the first row of a key), plus ``prefix + order``.

    Rows are windowed per (key, chunk); the first row of a chunk takes the last
    row of the nearest earlier non-empty chunk of its key.
    """
    keyed = df.withColumn("_chunk", chunk)
    part = [*keys, "_chunk"]
    w = Window.partitionBy(*part).orderBy(order)
    cols = [order, *values]
    local = keyed.select("*", *[F.lag(c).over(w).alias(f"_l_{c}") for c in cols])
    lasts = keyed.groupBy(*part).agg(*[F.max_by(c, order).alias(f"_z_{c}") for c in cols])
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    carry = lasts.select(*part, *[F.lag(f"_z_{c}").over(cw).alias(f"_c_{c}") for c in cols])
    joined = local.join(carry, part, "left")
    first_in_chunk = F.col(f"_l_{order}").isNull()
    out = joined.select(*df.columns, *[
        F.when(first_in_chunk, F.col(f"_c_{c}")).otherwise(F.col(f"_l_{c}")).alias(prefix + c)
        for c in cols])
    return out


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, value_chunk: int,
                      ranks: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank percentiles and summary statistics of ``value`` per ``keys``.

    ``ranks`` maps an output name to a fraction p = num / den; the result is the
    value at position ceil(p * n) in ascending order.  Rows are first counted
    per distinct value (a hash aggregate with a map-side step), the counts are
    accumulated in value order with the chunked running sum, and each rank is
    found where the cumulative count first reaches it.  No group's values are
    ever held in one buffer.  Adds ``n``, ``min``, ``max`` and ``mean`` columns.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    chunk = F.floor(F.col(value) / F.lit(value_chunk)).cast("bigint")
    ordered = running_sum(counts, keys, value, "_c", chunk, "_cum", "bigint")
    totals = counts.groupBy(*keys).agg(
        F.sum("_c").alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
        (F.sum(F.col(value).cast("decimal(38,0)") * F.col("_c")).cast("double") / F.sum("_c").cast("double")).alias("mean"))
    joined = ordered.join(totals.select(*keys, "n"), list(keys))
    picks = []
    for name, (num, den) in ranks.items():
        target = F.floor((F.col("n") * num + (den - 1)) / F.lit(den)).cast("bigint")
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    found = joined.groupBy(*keys).agg(*picks)
    return totals.join(found, list(keys))
