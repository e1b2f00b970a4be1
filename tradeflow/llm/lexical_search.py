"""Ranked search of a set of queries over all documents, term by term with a limited set of accumulators.

The documents are indexed in blocks: for each term of the queries, a posting list of the block's documents that
hold it.  Every task ranks all queries over its own blocks, so only the best few documents of each query leave it.

A query's terms are taken rarest first.  A document gets an accumulator when a term first finds it.  Once the
terms that are left cannot lift a new document to the k-th best score seen so far, no more accumulators are made; the
posting lists of the other, more frequent terms are then only searched for the documents that have one.  These get exact
scores, so the ranking is that of a full evaluation.

Scores are integers.  With N documents that have terms, L terms in all of them, n terms in the document at hand and df
documents with the term, a term of frequency tf adds w * ((10**9 * tf) div (1000 * tf + 12 * m)), where
w = floor(1000 * ln((2 N + 2) / (2 df + 1))) and m = 75 + (25 n N) div L: a BM25 with k1 = 1.2 and b = 0.25.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.session import materialize

BLOCK_DOCS = 8192
QUERY_BYTES = 32_000_000
"""Most text of queries that is searched for at once; further queries take further passes."""

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
KEPT = bytes(range(48, 58)) + UPPER + LOWER + bytes(range(128, 256))
TO_TERMS = bytes(c + 32 * (c in UPPER) if c in KEPT else 32 for c in range(256))

NO_ID = np.iinfo(np.int64).max

LISTS = {"doc_ids": np.int64, "lengths": np.int64, "terms": np.int64, "sizes": np.int64, "docs": np.int32, "counts": np.int32}
"""Arrays of a block's row: ids and numbers of terms of its documents; its terms, how many documents hold each,
which ones (by place) and how often."""


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with only A-Z lower-cased; none for null."""
    return (text or "").encode().translate(TO_TERMS).split()


def index_block(vocabulary: dict[bytes, int], doc_ids: pa.Array, texts: pa.Array) -> dict[str, np.ndarray]:
    """Posting lists of one block of documents for the terms of ``vocabulary``."""
    lengths, docs, found = [], [], []
    for k, text in enumerate(texts):
        words = terms(text.as_py())
        held = [term for term in map(vocabulary.get, words) if term is not None]
        lengths.append(len(words))
        docs.append(np.full(len(held), k))
        found.append(np.array(held, np.int64))
    pairs, counts = np.unique(np.concatenate(found) * len(texts) + np.concatenate(docs), return_counts=True)
    present, sizes = np.unique(pairs // len(texts), return_counts=True)
    return {"doc_ids": doc_ids.fill_null(NO_ID).to_numpy(), "lengths": np.array(lengths), "terms": present, "sizes": sizes,
            "docs": pairs % len(texts), "counts": counts}


def index_documents(vocabulary: dict[bytes, int]):
    """(doc_id, text) -> a row of posting lists per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                block = index_block(vocabulary, part.column("doc_id"), part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block[name].astype(kind).tobytes()], pa.binary()) for name, kind in LISTS.items()], names=list(LISTS))
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: np.frombuffer(batch.column(name)[k].as_py(), kind) for name, kind in LISTS.items()}


DOCUMENTS, TERMS = -1, -2
"""Keys of the counts of documents with terms, and of all their terms, beside those of single terms."""


def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term, as far as a task sees."""
    counts = Counter()
    for block in _blocks(batches):
        counts.update(dict(zip(block["terms"].tolist(), block["sizes"].tolist())))
        counts[DOCUMENTS] += int((block["lengths"] > 0).sum())
        counts[TERMS] += int(block["lengths"].sum())
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                     names=["term", "count"])


class Ranking:
    """The best ``k`` documents of each query so far."""

    def __init__(self, queries: list[dict[int, int]], counts: dict[int, int], k: int):
        self.documents, self.all_terms, self.k = counts.get(DOCUMENTS, 0), max(1, counts.get(TERMS, 0)), k
        self.queries = []
        for query in queries:
            # Terms that no document holds play no part; the rarest come first.
            held = sorted((counts[term], term) for term in query if term in counts)
            weights = [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) * query[term] for df, term in held]
            self.queries.append((np.array([term for _, term in held], np.int64), np.array(weights, np.int64)))
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def add(self, block: dict[str, np.ndarray]) -> None:
        m = 75 + 25 * block["lengths"] * self.documents // self.all_terms
        docs, counts = block["docs"], block["counts"].astype(np.int64)
        gains = 10**9 * counts // (1000 * counts + 12 * m[docs])
        ends = np.cumsum(block["sizes"])
        starts = ends - block["sizes"]
        most = np.maximum.reduceat(gains, starts) if len(starts) else ends
        for number, (wanted, weights) in enumerate(self.queries):
            at = np.searchsorted(block["terms"], wanted)
            here = np.flatnonzero(block["terms"][np.minimum(at, len(ends) - 1)] == wanted) if len(ends) else at[:0]
            lists = [(docs[starts[i]:ends[i]], gains[starts[i]:ends[i]], weight) for i, weight in zip(at[here], weights[here])]
            scores = self._scores(lists, most[at[here]] * weights[here], len(m), number)
            self._keep(number, block["doc_ids"], scores)

    def _scores(self, lists: list, bounds: np.ndarray, size: int, number: int) -> np.ndarray:
        """Exact scores of all documents of a block that can be among the best (0 or partial ones for the rest)."""
        scores, holders = np.zeros(size, np.int64), None
        left = np.cumsum(bounds[::-1])[::-1]  # what each term and those after it can add to a score
        least = self.best[number][0][-1] if len(self.best[number][0]) == self.k else 0
        for (docs, gains, weight), bound in zip(lists, left):
            if holders is None and size >= self.k and scores.max() > bound:
                least = max(least, np.partition(scores, -self.k)[-self.k])
            if holders is None and bound < least:
                holders = np.flatnonzero(scores)
            if holders is None:
                scores[docs] += gains * weight
            elif len(holders):
                at = np.minimum(np.searchsorted(docs, holders), len(docs) - 1)
                held = docs[at] == holders
                scores[holders[held]] += gains[at[held]] * weight
        return scores

    def _keep(self, number: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        best, ids = self.best[number]
        new = np.flatnonzero(scores >= (best[-1] if len(best) == self.k else 1))
        if len(new):
            best, ids = np.append(best, scores[new]), np.append(ids, doc_ids[new])
            order = np.lexsort((ids, -best))[:self.k]
            self.best[number] = best[order], ids[order]


def rank_blocks(numbers: list[int], queries: list[dict[int, int]], counts: dict[int, int], k: int):
    """Posting lists -> the best documents of each query (query, doc_id, score) that a task sees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(queries, counts, k)
        for block in _blocks(batches):
            ranking.add(block)
        for number, (scores, ids) in zip(numbers, ranking.best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                                 names=["query", "doc_id", "score"])
    return run


def search(spark: SparkSession, documents: DataFrame, queries: DataFrame, query_id: str, k: int = 20,
           query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents (doc_id, text) of highest score for each row of ``queries`` (``query_id``, text).

    Returns ``query_id``, rank (from 1), doc_id and score.  Only scores above 0 count; equal ones rank by doc_id, nulls last.
    Null and term-less texts find nothing and are not found.  Every row of ``queries`` is ranked by itself, also if
    its id or text repeats; a term that a query repeats counts as often.
    """
    numbered = materialize(spark, queries.select(F.monotonically_increasing_id().alias("query"), query_id,
                                                 F.coalesce("text", F.lit("")).alias("text")), "queries")
    passes = 1 + (numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for number in range(passes):
        rows = numbered.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).select("query", "text").collect()
        vocabulary: dict[bytes, int] = {}
        wanted = [Counter(vocabulary.setdefault(term, len(vocabulary)) for term in terms(r.text)) for r in rows]
        lists = materialize(spark, texts.mapInArrow(index_documents(vocabulary), ", ".join(f"{x} binary" for x in LISTS)),
                            "posting-lists")
        counted = lists.mapInArrow(count_documents, "term long, count long").groupBy("term").agg(F.sum("count").alias("count"))
        counts = {r["term"]: r["count"] for r in counted.collect()}  # at most a row per term of these queries
        best = lists.mapInArrow(rank_blocks([r["query"] for r in rows], wanted, counts, k), "query long, doc_id long, score long")
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(numbered.select("query", query_id), "query").select(query_id, "rank", "doc_id", "score")
