"""Near-duplicate vectors: an exact range join over cells around pivot vectors.

Within a label, each vector belongs to the cell of its nearest pivot.  Two unit vectors
of cosine c lie sqrt(2 - 2c) apart, so a neighbour of a cell's vector is itself in the cell or,
by the triangle inequality, less than twice that radius closer to its own pivot than to
the cell's.  Vectors are copied to all cells they may be needed in, and the cells are joined
independently.  Large cells are dealt over blocks of both sides.  A task returns the number of
neighbours of its vectors and edges that connect what is linked, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.session import materialize

CELL_ROWS = 8_192
"""Vectors of a label for each of its pivots."""
MOST_PIVOTS = 4_096
"""Pivots of all labels together, which every task holds; blocks share out what a cell has beyond its part."""
BLOCK_ROWS = 2_048


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; none if it is null, zero or has odd components."""
    if vector is None or not len(vector) or any(x is None for x in vector):
        return None
    values = np.asarray(vector, np.float64)
    length = np.linalg.norm(values / (np.abs(values).max() or 1.0)) * np.abs(values).max()
    return values / length if np.isfinite(values).all() and length > 0 else None


def unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [_unit(x) for x in batch.column("embedding").to_pylist()]
        kept = pa.array([x is not None for x in units])
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").filter(kept), batch.column("label").filter(kept),
             pa.array([len(x) for x in units if x is not None], pa.int32()),
             pa.array([x.tobytes() for x in units if x is not None], pa.binary())],
            names=["vec_id", "label", "size", "unit"])


def _cells(pivots: dict[tuple, np.ndarray], radius: float):
    """Give each vector its own cell and those that its neighbours may lie in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes, others = [], []
            for label, size, unit in zip(batch.column("label").to_pylist(), batch.column("size").to_pylist(),
                                         batch.column("unit").to_pylist()):
                around = pivots.get((label, size))
                if around is None:
                    homes.append(0)
                    others.append([0])
                    continue
                far = np.sqrt(np.maximum(2 - 2 * around @ np.frombuffer(unit), 0))
                homes.append(int(far.argmin()))
                others.append(np.flatnonzero(far - far.min() <= 2 * radius + 1e-9))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(homes, pa.int32()), pa.array(others, pa.list_(pa.int32()))],
                names=[*batch.schema.names, "home", "cells"])
    return run


def _joined(linked: np.ndarray) -> np.ndarray:
    """For a boolean link matrix, the least column reachable from each row (or -1)."""
    columns = np.arange(linked.shape[1])
    while True:
        rows = np.where(linked, columns, len(columns)).min(axis=1, initial=len(columns))
        reached = np.minimum(columns, np.where(linked, rows[:, None], len(columns)).min(axis=0))
        if (reached == columns).all():
            return np.where(rows < len(columns), rows, -1)
        columns = reached


def _neighbours(cosine: float):
    """Compare a block of a cell's own vectors with a block of all vectors copied to the cell."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own, all_ = rows[rows["own"]], rows[~rows["own"]]
        if own.empty or all_.empty:
            return pd.DataFrame({"vec_id": [], "links": [], "other": []})
        left, right = (np.frombuffer(b"".join(x["unit"]), np.float64).reshape(len(x), -1) for x in (own, all_))
        ids, others = own["vec_id"].to_numpy(), all_["vec_id"].to_numpy()
        linked = (left @ right.T >= cosine) & (ids[:, None] != others)
        first = _joined(linked)
        parts = [pd.DataFrame({"vec_id": ids, "links": linked.sum(axis=1), "other": np.where(first < 0, ids, others[first])})]
        # Each column also needs an edge to one of its rows, or two rows' common neighbour is lost.
        held = linked.any(axis=0)
        parts.append(pd.DataFrame({"vec_id": others[held], "links": 0, "other": ids[linked.argmax(axis=0)[held]]}))
        found = pd.concat(parts)
        return found[(found["links"] > 0) | (found["vec_id"] != found["other"])]
    return run


def near_vectors(spark: SparkSession, embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    One row per row of ``embeddings`` (vec_id, embedding, label): vec_id, n_links (other vectors
    linked directly), component_id (least vec_id reachable) and kept (vec_id is that one).  Vectors that are null,
    zero or hold null or non-finite components, and those of a null label, link with nothing.  So do
    vectors of different lengths.  Rows that repeat a vec_id count as one vector, by its first label and values.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = rows.where("vec_id is not null and label is not null").dropDuplicates(["vec_id"])
    kind = embeddings.schema["label"].dataType.simpleString()
    units = materialize(spark, usable.mapInArrow(
        unit_vectors, f"vec_id long, label {kind}, size int, unit binary"), "unit-vectors")

    wanted = F.pmod(F.xxhash64("vec_id"), F.lit(CELL_ROWS)) == 0
    pivots: dict[tuple, list] = {}
    for r in units.where(wanted).orderBy(F.xxhash64("vec_id", F.lit(1))).limit(MOST_PIVOTS).collect():
        pivots.setdefault((r["label"], r["size"]), []).append(np.frombuffer(r["unit"]))
    radius = float(np.sqrt(2 - 2 * cosine))
    placed = units.mapInArrow(_cells({k: np.stack(v) for k, v in pivots.items()}, radius),
                              f"vec_id long, label {kind}, size int, unit binary, home int, cells array<int>")
    placed = materialize(spark, placed, "vector-cells")

    cell = ["label", "size", "cell"]
    own = placed.withColumn("cell", F.col("home")).drop("home", "cells")
    copied = placed.withColumn("cell", F.explode("cells")).drop("home", "cells")
    sizes = (copied.groupBy(cell).agg(F.count("*").alias("copies"))
             .join(own.groupBy(cell).agg(F.count("*").alias("members")), cell)
             .select(*cell, F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("rows"),
                     F.ceil(F.col("copies") / BLOCK_ROWS).cast("int").alias("columns")))

    def dealt(side: DataFrame, kept: str, repeated: str, is_own: bool) -> DataFrame:
        return (side.join(sizes, cell).withColumn(kept, F.pmod(F.xxhash64("vec_id"), F.col(kept)).cast("int"))
                .withColumn(repeated, F.explode(F.sequence(F.lit(0), F.col(repeated) - 1)))
                .select(*cell, "rows", "columns", "vec_id", "unit", F.lit(is_own).alias("own")))

    both = dealt(own, "rows", "columns", True).union(dealt(copied, "columns", "rows", False))
    found = materialize(spark, both.groupBy(*cell, "rows", "columns").applyInPandas(
        _neighbours(cosine), "vec_id long, links long, other long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(spark, found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    return (rows.select("vec_id").join(links, "vec_id", "left")
            .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id"))))
