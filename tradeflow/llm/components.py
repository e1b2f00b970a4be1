"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.session import materialize


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(id, component) for every id of ``edges`` (a, b); component is the least id reachable.

    Each round, every vertex points to its neighbour of least random priority
    (or to itself), and the edges are redrawn between the targets, so a constant
    share of the vertices disappears per round, also on long chains.  The pointers
    of all rounds are then followed in turn.  Vertices without edges are not listed.
    """
    left = materialize(spark, edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .where("a <> b").distinct(), "component-edges")
    pointers = []
    while not left.isEmpty():
        def priority(column: str):
            return F.xxhash64(F.lit(len(pointers)), F.col(column))

        both = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min_by("b", priority("b")).alias("b"))
        step = materialize(spark, best.select(
            F.col("a").alias("id"), F.when(priority("b") < priority("a"), F.col("b")).otherwise(F.col("a")).alias("to")),
            "component-pointers")
        pointers.append(step)
        left = materialize(spark, left
                           .join(step.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a")
                           .join(step.select(F.col("id").alias("b"), F.col("to").alias("to_b")), "b")
                           .where("to_a <> to_b")
                           .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                           .distinct(), "component-edges")
    if not pointers:
        return spark.createDataFrame([], "id long, component long")
    found = pointers[0]
    for step in pointers[1:]:
        found = (found.join(step.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left")
                 .select("id", F.coalesce("next", "to").alias("to")))
    found = materialize(spark, found, "component-pointers")
    least = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(least, "to").select("id", "component")
