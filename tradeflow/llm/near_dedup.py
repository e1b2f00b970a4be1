"""Near-duplicate documents by MinHash-style SetSketch registers, confirmed on full sets.

1. Each text becomes its set of five-word shingles and a sketch of it
   (``set_sketch``).  Texts of equal sets collapse to one representative.
2. Bands of registers propose: texts that share a band key meet in its bucket.  There the
   likelihood of both sketches rules out pairs that are not similar enough, such as texts that
   share only a boilerplate passage.  What is left connects texts to clusters.  A bucket of
   more than BUCKET_TEXTS texts becomes part of one cluster as a whole.
3. Inside a cluster, the full sets confirm.  A pair is compared only if its
   texts are not yet connected; what leaves a task is a spanning forest, never all pairs.
4. A cluster too large for one task is dealt over blocks, which also share a few anchor
   texts.  That connects nearly all of it; the texts left outside the cluster's main
   component are then compared with every block.

The result has every link between two texts of one cluster; whether texts of
similarity s meet in a cluster is up to the bands: 1 - (1 - s**6)**32 at least,
which is 0.9999997 at 0.85, besides all the paths through third texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.set_sketch import band_keys, may_reach, sketch
from tradeflow.llm.shingles import shingle_set
from tradeflow.session import materialize

BLOCK_WEIGHT = 400_000
"""Shingles (and 200 per text) that one task compares with each other."""
ANCHORS = 48
"""Texts of a large cluster, on average, that all of its blocks share."""
BUCKET_TEXTS = 8_000
"""Texts whose sketches one task compares with each other."""
FREQUENT_SETS = 10_000
"""Most copied sets, which are broadcast; any other set has at most this fraction of all rows."""

SKETCHED = "doc_id long, n_shingles long, set_hash long, set_check long, bands array<long>, registers binary"
SETS = "id long, n long, hashes binary, registers binary"


def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> set size, two hashes that name the set, the band keys and the registers."""
    for batch in batches:
        sizes, names, checks, bands, registers = [], [], [], [], []
        for text in batch.column("text"):
            hashes = shingle_set(text.as_py())
            sizes.append(len(hashes))
            names.append(int(hashes.sum(dtype=np.uint64).view(np.int64)) if len(hashes) else 0)
            checks.append(int(np.bitwise_xor.reduce(hashes * (hashes | np.uint64(1))).view(np.int64))
                          if len(hashes) else 0)
            found = sketch(hashes) if len(hashes) else None
            bands.append([] if found is None else band_keys(found))
            registers.append(None if found is None else found.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
             pa.array(checks, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(registers, pa.binary())],
            names=["doc_id", "n_shingles", "set_hash", "set_check", "bands", "registers"])


def set_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> the full set and its registers as bytes."""
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([sketch(s).tobytes() for s in sets], pa.binary())],
            names=["id", "n", "hashes", "registers"])


class _Forest:
    """Union-find over positions, with labels kept flat so they can be compared as an array."""

    def __init__(self, labels: np.ndarray):
        self.labels = labels

    def join(self, a: int, b: int) -> None:
        self.labels[self.labels == self.labels[b]] = self.labels[a]


def similar_forest(ids: np.ndarray, sets: list[np.ndarray], registers: np.ndarray, known: np.ndarray,
                   percent: int) -> list[tuple[int, int]]:
    """Edges that connect what similar pairs connect; ``known`` labels what is connected already."""
    sizes = np.array([len(s) for s in sets])
    forest, edges = _Forest(np.unique(known, return_inverse=True)[1]), []
    for i in range(1, len(ids)):
        rest = np.flatnonzero(forest.labels[:i] != forest.labels[i])
        if not len(rest):
            continue
        rest = rest[may_reach(registers[i], sizes[i], registers[rest], sizes[rest], percent / 100)]
        rest = rest[np.argsort(-(registers[rest] == registers[i]).sum(axis=1), kind="stable")]
        for j in rest:
            if forest.labels[i] == forest.labels[j]:
                continue
            small, large = sorted((sets[i], sets[j]), key=len)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            shared = int((large[at] == small).sum())
            if 100 * shared >= percent * (len(small) + len(large) - shared):
                forest.join(i, j)
                edges.append((int(ids[i]), int(ids[j])))
    return edges


def likely_forest(ids: np.ndarray, sizes: np.ndarray, registers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges that connect what pairs connect whose sketches leave room for the similarity.

    A text meets the first text of every component before all others, so near copies of one text cost one
    comparison each.
    """
    labels, edges = np.arange(len(ids)), []
    for i in range(1, len(ids)):
        for others in (np.flatnonzero(labels[:i] == np.arange(i)), np.arange(i)):
            others = others[labels[others] != labels[i]]
            if not len(others):
                continue
            near = others[may_reach(registers[i], sizes[i], registers[others], sizes[others], percent / 100)]
            for j in near:
                if labels[i] != labels[j]:
                    low, high = sorted((labels[i], labels[j]))
                    labels[labels == high] = low
                    edges.append((int(ids[i]), int(ids[j])))
    return edges


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if held and held[-1].column("task")[0] != part.column("task")[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _registers(table: pa.Table) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_py(), np.uint16) for x in table.column("registers")])


def _forest_of(tasks: DataFrame, columns: list[str], forest) -> DataFrame:
    """Edges (a, b) that ``forest`` finds in the rows of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            edges = forest(table) if table.num_rows > 1 else []
            if edges:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*edges)], names=["a", "b"])
    return (tasks.select("task", "id", *columns).repartition("task").sortWithinPartitions("task", "id")
            .mapInArrow(run, "a long, b long"))


def _linked(tasks: DataFrame, percent: int) -> DataFrame:
    """Similar pairs found in each task of (task, id, known, hashes, registers)."""
    return _forest_of(tasks, ["known", "hashes", "registers"], lambda table: similar_forest(
        table.column("id").to_numpy(), [np.frombuffer(x.as_py(), np.uint64) for x in table.column("hashes")],
        _registers(table), table.column("known").to_numpy(), percent))


def _proposed(spark: SparkSession, representatives: DataFrame, percent: int, bucket_texts: int) -> DataFrame:
    """(id, cluster): representatives that may be similar, straight or through others.

    Near copies share many bands; of buckets with the same texts, one is searched.
    """
    bands = representatives.select("id", F.explode("bands").alias("band"))
    buckets = (bands.groupBy("band").agg(F.count("*").alias("texts"), F.min("id").alias("first"), F.max("id").alias("last"),
                                         F.bit_xor(F.xxhash64("id")).alias("members"))
               .where("first <> last").groupBy("texts", "first", "last", "members").agg(F.min("band").alias("band")))
    met = materialize(spark, bands.join(buckets.select("band", "texts", "first"), "band"), "text-buckets")
    sketches = representatives.select("id", "n_shingles", "registers")
    likely = _forest_of(
        met.where(F.col("texts") <= bucket_texts).join(sketches, "id").withColumnRenamed("band", "task"),
        ["n_shingles", "registers"], lambda table: likely_forest(
            table.column("id").to_numpy(), table.column("n_shingles").to_numpy(), _registers(table), percent))
    whole = met.where(F.col("texts") > bucket_texts).select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(spark, likely.union(whole)).withColumnRenamed("component", "cluster")


def _with_set(rows: DataFrame, sets: DataFrame, same: list[str]) -> DataFrame:
    """``rows`` joined with their set's row of ``sets``; sets with very many copies are broadcast."""
    frequent = F.broadcast(sets.orderBy(F.desc("copies"), *same).limit(FREQUENT_SETS))
    return rows.join(frequent, same).union(rows.join(frequent.select(*same), same, "left_anti").join(sets, same))


def near_duplicates(spark: SparkSession, documents: DataFrame, percent: int = 85,
                    block_weight: int = BLOCK_WEIGHT, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Group the texts whose shingle sets reach a Jaccard similarity of ``percent`` / 100.

    Returns one row per row of ``documents`` (doc_id, text): doc_id, n_shingles,
    component_id (least doc_id reachable over similar pairs) and kept (doc_id is that
    one).  A null or wordless text has n_shingles 0 and is its own component.  Rows of a null
    doc_id are not compared: component_id is null and they are kept.  Rows that repeat
    a doc_id are linked as one document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = materialize(spark, texts.mapInArrow(sketch_texts, SKETCHED), "text-sketches")
    named = sketched.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_hash", "set_check"]
    representatives = materialize(spark, named.groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
        F.first("registers").alias("registers")), "text-sets")
    clusters = materialize(spark, _proposed(spark, representatives, percent, bucket_texts), "text-clusters")

    candidates = clusters.join(texts.withColumnRenamed("doc_id", "id"), "id").select("id", "text")
    sets = candidates.mapInArrow(set_texts, SETS).where("n > 0")
    members = materialize(spark, sets.join(clusters, "id"), "cluster-sets")
    loads = members.groupBy("cluster").agg(
        F.ceil(F.sum(F.col("n") + 200) / block_weight).alias("blocks"), F.count("*").alias("texts"))
    members = members.join(loads, "cluster")

    def block(column: str):
        return F.pmod(F.xxhash64("id"), F.col(column))

    anchor = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.lit(1), F.floor(F.col("texts") / ANCHORS))) == 0
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = _linked(members
                    .withColumn("at", F.explode(F.when(anchor, everywhere).otherwise(F.array(block("blocks")))))
                    .withColumn("task", F.xxhash64("cluster", "at")).withColumn("known", F.col("id")), percent)
    links = materialize(spark, first, "text-links")

    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(materialize(spark, _across(spark, large, links, block_weight, percent), "text-links"))

    # A doc_id of several rows ties their sets together.
    repeated = named.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    names = representatives.select(*same, "copies", "id")
    ties = _with_set(named.select("doc_id", *same).join(repeated, "doc_id"), names, same).select("doc_id", "id")
    components = connected_components(spark, links.union(ties.where("doc_id <> id").distinct()))
    sets = materialize(spark, names.where("copies > 1").join(components, "id", "left")
                       .select(*same, "copies", F.coalesce("component", "id").alias("component")), "set-components")
    found = (_with_set(named.select("doc_id", *same), sets, same).select("doc_id", "component")
             .union(components).groupBy("doc_id").agg(F.min("component").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketched.join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def _across(spark: SparkSession, large: DataFrame, links: DataFrame, block_weight: int, percent: int) -> DataFrame:
    """Links between the blocks of large clusters that the anchors did not show.

    Texts outside their cluster's main component meet every text of the cluster.
    """
    found = connected_components(spark, links)
    labelled = materialize(spark, large.join(found, "id", "left")
                           .withColumn("known", F.coalesce("component", "id")).drop("component"), "cluster-labels")
    main = (labelled.groupBy("cluster", "known").agg(F.count("*").alias("size"))
            .groupBy("cluster").agg(F.max_by("known", "size").alias("main")))
    labelled = labelled.join(main, "cluster")
    outside = labelled.where("known <> main")
    loads = outside.groupBy("cluster").agg(F.ceil(F.sum(F.col("n") + 200) / block_weight).alias("outer"))
    labelled = labelled.join(loads, "cluster")

    def every(column: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(column) - 1))

    inner = F.pmod(F.xxhash64("id"), F.col("blocks"))
    outer = F.pmod(F.xxhash64("id", F.lit(2)), F.col("outer"))
    rows = labelled.withColumn("i", every("outer")).withColumn("j", inner)
    rows = rows.union(labelled.where("known <> main").withColumn("i", outer).withColumn("j", every("blocks")))
    return _linked(rows.withColumn("task", F.xxhash64("cluster", "i", "j", F.lit(3)))
                   .dropDuplicates(["task", "id"]), percent)
