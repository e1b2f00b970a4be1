"""How document filters interact: what each one removes, in every order in which they may run.

Each part of the corpus keeps one sorted posting list per filter, the ids of the documents that fail it, cut into
ranges of ids.  Within a range the unions of all sets of filters are merged from these lists, and their sizes are
summed over the ranges.  Everything else follows from the sizes: a filter that runs after others removes what
its own list adds to the union of theirs.  No order is ever applied to the documents themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.session import materialize

RANGE_IDS = 65_536
"""Consecutive ids that share a range."""
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def check_texts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, lang, text) as (doc_id, part, and for each of five common quality filters whether it fails).

    short: under 200 words; repetitive: fewer than half of the words are distinct; capitals: more than 3 % of the characters
    are A-Z; symbols: holds one of ``#$%&*|``; repeated: the text equals that of a smaller doc_id
    (never true without a doc_id).
    A null text counts as empty, a null lang as the part "".
    """
    text = F.coalesce("text", F.lit(""))
    words = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"))
    checked = materialize(spark, words.select(
        "doc_id", "part", (F.size("words") < 200).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("repetitive"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 3 * F.length("text")).alias("capitals"),
        F.col("text").rlike("[#$%&*|]").alias("symbols"), F.sha2("text", 256).alias("digest")), "checked-texts")
    firsts = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("first")).distinct()
    return checked.join(firsts, "doc_id", "left").withColumn(
        "repeated", F.col("doc_id").isNotNull() & F.col("first").isNull()).drop("digest", "first")


def missing_from(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The ids that ``other`` lacks, both sorted.

    Each id of the shorter list is searched for in the longer one, so the stretches between them are skipped.
    """
    if not len(ids) or not len(other):
        return ids
    if len(ids) <= len(other):
        at = np.searchsorted(other, ids)
        return ids[other[np.minimum(at, len(other) - 1)] != ids]
    at = np.searchsorted(ids, other)
    return np.delete(ids, at[ids[np.minimum(at, len(ids) - 1)] == other])


def union_sizes(lists: Sequence[np.ndarray], marked: Sequence[np.ndarray]) -> np.ndarray:
    """For every set of lists, by its bits: the size of their union, and how many of each ``marked`` list are in it."""
    unions = [np.empty(0, np.int64)]
    for chosen in range(1, 2 ** len(lists)):
        last = chosen.bit_length() - 1
        union = unions[chosen ^ 1 << last]
        new = missing_from(lists[last], union)
        unions.append(np.insert(union, np.searchsorted(union, new), new))
    return np.array([[len(u), *(len(m) - len(missing_from(m, u)) for m in marked)] for u in unions])


def failing_ids(filters: int, marks: int):
    """(part, doc_id, bits), sorted by part and id, -> posting lists of each stretch of a part's ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column("part").dictionary_encode().indices.to_numpy()
            ids, bits = (batch.column(name).to_numpy() for name in ("doc_id", "bits"))
            cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(parts)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                lists = [ids[a:b][bits[a:b] >> k & 1 == 1] for k in range(filters + marks)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part").slice(a, 1), pa.array([b - a]), pa.array([lists], pa.list_(pa.list_(pa.int64())))],
                    names=["part", "documents", "lists"])
    return run


def merge_lists(filters: int):
    """(part, documents, lists) -> sizes of all unions, added up per part as far as a task sees it."""
    def rows(part: str, documents: int, sizes: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(sizes)), pa.array(range(len(sizes)), pa.int32()), pa.array([documents] * len(sizes)),
             pa.array(sizes.tolist(), pa.list_(pa.int64()))], names=["part", "chosen", "documents", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, documents, sizes = None, 0, 0
        for batch in batches:
            for name, count, lists in zip(batch.column("part").to_pylist(), batch.column("documents").to_pylist(), batch.column("lists")):
                lists = [x.values.to_numpy() if len(x) else np.empty(0, np.int64) for x in lists]
                if part is not None and name != part:
                    yield rows(part, documents, sizes)
                    documents, sizes = 0, 0
                part, documents = name, documents + count
                sizes = sizes + union_sizes(lists[:filters], lists[filters:])
        if part is not None:
            yield rows(part, documents, sizes)
    return run


def _orders(spark: SparkSession, filters: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Every order of the filters, a row per step, with the sets (as bits) of filters done before and after it."""
    rows = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order, 1):
            rows.append((len(rows), "".join(names[i] for i in order), step, filters[k], 1 << k, before, before | 1 << k))
            before |= 1 << k
    return spark.createDataFrame(rows, "number int, filter_order string, step int, filter string, own int, before int, after int")


def filter_interactions(spark: SparkSession, checked: DataFrame, filters: Sequence[str], marks: Sequence[str] = (),
                        names: Sequence[str] | None = None) -> DataFrame:
    """What every filter removes from each part of the corpus, at every step of every order of the filters.

    ``checked`` has doc_id, part and a boolean column per filter (true: the document fails it) and per mark (a property
    whose loss is to be counted); null counts as false.  ``names`` are the filters' names in ``filter_order``.
    Returns part, filter_order, step, filter, kept (documents left after the step), removed (by it), redundant (failing the filter,
    but removed earlier), unique_fails (failing this filter only), <mark>_lost for each mark (removed here) and
    shapley (removed by the filter, over all orders and at any step).

    Rows that repeat a doc_id within a part are one document, which fails what any of them fails; so are rows without an id.
    There are n! orders, so this is for up to seven filters.
    """
    if len(filters) > 7:
        raise ValueError(f"{math.factorial(len(filters))} orders of {len(filters)} filters are too many")
    bits = sum((F.when(F.col(name), 1 << k).otherwise(0) for k, name in enumerate([*filters, *marks])), F.lit(0))
    doc_id = F.coalesce("doc_id", F.lit(-2**63))
    rows = checked.groupBy("part", doc_id.alias("doc_id")).agg(F.bit_or(bits).alias("bits"))
    lists = (rows.repartition("part", F.floor(F.col("doc_id") / RANGE_IDS)).sortWithinPartitions("part", "doc_id")
             .mapInArrow(failing_ids(len(filters), len(marks)), "part string, documents long, lists array<array<long>>"))
    sizes = lists.mapInArrow(merge_lists(len(filters)), "part string, chosen int, documents long, sizes array<long>")
    summed = sizes.groupBy("part", "chosen").agg(
        F.sum("documents").alias("documents"), F.array(*(F.sum(F.get("sizes", F.lit(k))) for k in range(1 + len(marks)))).alias("sizes"))
    parts = summed.groupBy("part").agg(F.first("documents").alias("documents"), F.map_from_entries(  # an entry per set of filters
        F.collect_list(F.struct("chosen", "sizes"))).alias("union"))

    def size(chosen, k: int = 0):
        return F.get(F.col("union")[chosen], F.lit(k))

    orders = _orders(spark, filters, names or filters)
    every, after, before = F.lit(2 ** len(filters) - 1), F.col("after"), F.col("before")
    steps = parts.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(len(filters) * math.factorial(len(filters)) - 1))))
    removed = steps.join(F.broadcast(orders), "number").select(
        "part", "filter_order", "step", "filter", (F.col("documents") - size(after)).alias("kept"),
        (size(after) - size(before)).alias("removed"),
        (size(F.col("own")) - size(after) + size(before)).alias("redundant"),
        (size(every) - size(every - F.col("own"))).alias("unique_fails"),
        *((size(after, k) - size(before, k)).alias(f"{mark}_lost") for k, mark in enumerate(marks, 1)))
    shapley = removed.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return removed.join(shapley, ["part", "filter"]).select(*removed.columns, "shapley")
