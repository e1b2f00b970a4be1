"""Mix sources to target weights by Poisson replication.

A source's target share of the mixture over its share of the corpus is the mean number
of copies of each of its documents.  A document's number of copies is the inverse of
the Poisson distribution at a uniform number hashed from its id, so it is the same in any run and
needs no coordination; the copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_MEAN = 32.0
"""Greater means are split: a sum of Poisson numbers is Poisson again."""

BROADCAST_SOURCES = 200_000
"""Most sources whose rates are broadcast; beyond it documents are joined with them by shuffle."""


def uniform(*columns: str | Column) -> Column:
    """A number within (0, 1) hashed from the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def poisson_count(mean: Column, *seed: str | Column) -> Column:
    """The Poisson number of the given mean at the uniform number hashed from ``seed``."""
    parts = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1).cast("long"))
    rate = mean / parts

    def inverse(part: Column) -> Column:
        # Beyond 40 + 4 * rate the distribution's tail is below double precision.
        start = F.struct(F.exp(-rate).alias("chance"), F.exp(-rate).alias("reached"), F.lit(0).alias("count"))
        at = uniform(*seed, part)

        def step(state: Column, k: Column) -> Column:
            chance = state["chance"] * rate / k
            return F.struct(chance.alias("chance"), (state["reached"] + chance).alias("reached"),
                            (state["count"] + (state["reached"] < at).cast("int")).alias("count"))
        return F.aggregate(F.sequence(F.lit(1), F.ceil(40 + 4 * rate).cast("int")), start, step, lambda s: s["count"])

    return F.aggregate(F.transform(F.sequence(F.lit(1).cast("long"), parts), inverse), F.lit(0), lambda a, b: a + b)


def mix_sources(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Repeat or drop documents so that sources take their target shares, in random order.

    ``weights`` (source, weight) gives relative shares of the mixture in documents; a source that it
    lacks gets none.  Without it all sources weigh the same.  The expected size is that of ``documents``.
    Null sources form one source.  Rows that repeat a document are drawn together.  The result has the columns
    of ``documents``.
    """
    rows = documents.select("doc_id", "source", F.struct("*").alias("row"))
    sizes = rows.groupBy(F.col("source").alias("mixed_source")).agg(F.count("*").alias("mixed_size"))
    if weights is None:
        targets = sizes.withColumn("mixed_weight", F.lit(1.0))
    else:
        given = weights.groupBy("source").agg(F.sum(F.col("weight").cast("double")).alias("mixed_weight"))
        targets = (sizes.join(given, F.col("mixed_source").eqNullSafe(F.col("source")))
                   .select("mixed_source", "mixed_size", "mixed_weight").where("mixed_weight > 0"))
    whole = targets.agg(F.sum("mixed_weight").alias("mixed_whole")).crossJoin(
        sizes.agg(F.sum("mixed_size").alias("mixed_total")))  # one row each
    rates = targets.crossJoin(whole).select("mixed_source", (
        F.col("mixed_weight") / F.col("mixed_whole") * F.col("mixed_total") / F.col("mixed_size")).alias("mixed_rate"))
    if sizes.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    copies = poisson_count(F.col("mixed_rate"), "doc_id")
    order = F.xxhash64("doc_id", "mixed_copy", F.lit(7))
    return (rows.join(rates, F.col("source").eqNullSafe(F.col("mixed_source")))
            .withColumn("mixed_count", copies).where("mixed_count > 0")
            .withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_count"))))
            .withColumn("mixed_order", order).repartition("mixed_order").sortWithinPartitions("mixed_order")
            .select("row.*"))
