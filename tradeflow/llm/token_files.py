"""Token ids of a corpus in a compact file format, and back.

A stored corpus is a folder with two Parquet tables:

* ``codes`` (token, bits): code lengths of one canonical Huffman code for all ids, from
  their counts in the whole corpus.  The codes follow from the lengths.
* ``blocks`` (part, block, first_token, doc_ids, doc_tokens, n_tokens, bits, checkpoints): whole
  documents, in ascending order of id (nulls first) or as their rows came.  Each block can be decoded alone, and from each
  of its checkpoints (bit offsets).  ``first_token`` counts from the start of the part.

Parquet keeps the blocks readable from any store that Spark reads, and a lost task writes
its part again.  A block ends with the document that fills it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.bpe import encoder
from tradeflow.llm.huffman import Code, code_lengths
from tradeflow.session import materialize

BLOCK_TOKENS = 65_536
SLICE_BYTES = 2**21
"""Text that is encoded together.  A worker needs many times this much memory."""
HEAD = "part int, block int, first_token long, doc_ids array<long>, doc_tokens array<long>, n_tokens long"
NAMES = ["part", "block", "first_token", "doc_ids", "doc_tokens", "n_tokens"]


def _row(values: dict, **binary: bytes) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
    columns = [pa.array([values[name]], kind) for name, kind in zip(NAMES, types)]
    return pa.RecordBatch.from_arrays([*columns, *(pa.array([x], pa.binary()) for x in binary.values())],
                                      names=[*NAMES, *binary])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in stretches of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start < end:
                yield batch.slice(start, end - start)


def _pack(tokenizer_path: str, end_id: int):
    """(doc_id, text) in order -> blocks of ids, two bytes each where that is enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_path), TaskContext.get().partitionId()
        ids, docs, counts, first, block = [], [], [], 0, 0

        def row() -> pa.RecordBatch:
            tokens = np.concatenate(ids)
            width = "<u2" if tokens.max() < 2**16 else "<u4"
            return _row({"part": part, "block": block, "first_token": first, "doc_ids": docs,
                         "doc_tokens": counts, "n_tokens": len(tokens)}, ids=tokens.astype(width).tobytes())

        held = 0
        for batch in _slices(batches):
            found, sizes = encode.encode_all(batch.column("text"))
            found = np.insert(found, np.cumsum(sizes), np.uint32(end_id))
            ends = np.cumsum(sizes + 1).tolist()
            begin = 0
            for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), [0, *ends], ends):
                docs.append(doc_id)
                counts.append(end - start)
                held += end - start
                if held >= BLOCK_TOKENS:
                    ids.append(found[begin:end])
                    yield row()
                    first, block, begin = first + held, block + 1, end
                    ids, docs, counts, held = [], [], [], 0
            ids.append(found[begin:])
        if docs:
            yield row()
    return run


def _ids(row: dict) -> np.ndarray:
    return np.frombuffer(row["ids"], f"<u{len(row['ids']) // row['n_tokens']}")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a task's blocks."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for row in batch.select(["ids", "n_tokens"]).to_pylist():
            found = np.bincount(_ids(row), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["token", "count"])


def _compress(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                bits, checkpoints = code.encode(_ids(row))
                yield _row(row, bits=bits, checkpoints=checkpoints)
    return run


def write_tokens(spark: SparkSession, documents: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 keep_order: bool = False) -> None:
    """Store the ids of every whole text of ``documents`` (doc_id, text), each followed by ``end_id``.

    A null text is empty.  Rows that repeat a doc_id are stored as often as they come.
    They are sorted by doc_id, unless ``keep_order`` asks for the order that ``documents`` has, such as that of a mixture.
    """
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not keep_order:
        order = ["doc_id", F.xxhash64("text")]
        ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    plain = materialize(spark, ordered.mapInArrow(_pack(tokenizer_path, end_id), f"{HEAD}, ids binary"), "token-ids")
    counted = (plain.select("ids", "n_tokens").mapInArrow(_count_ids, "token long, count long")
               .groupBy("token").agg(F.sum("count").alias("count")).collect())  # a row per vocabulary entry at most
    counts = np.zeros(1 + max((r["token"] for r in counted), default=0), np.int64)
    for r in counted:
        counts[r["token"]] = r["count"]
    lengths = code_lengths(counts)
    codes = [(int(token), int(lengths[token])) for token in np.flatnonzero(lengths)]
    spark.createDataFrame(codes, "token long, bits int").coalesce(1).write.parquet(f"{path}/codes")
    plain.mapInArrow(_compress(lengths), f"{HEAD}, bits binary, checkpoints binary").write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, each, result: str) -> DataFrame:
    """Decode a stored corpus and give one row per document: doc_id, start, n_tokens and ``value``.

    ``start`` is the number of tokens of all documents before it.  ``each`` makes the value, of
    Spark type ``result``, from a document's ids (a uint32 array).
    """
    codes = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(1 + max((r["token"] for r in codes), default=0), np.uint8)
    for r in codes:
        lengths[r["token"]] = r["bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = code.decode(row["bits"], row["checkpoints"], row["n_tokens"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts + row["first_token"]), pa.array(ends - starts),
                     pa.array([each(ids[a:b]) for a, b in zip(starts, ends)])],
                    names=["part", "doc_id", "start", "n_tokens", "value"])

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size")).orderBy("part").collect()  # a row per file
    before = np.cumsum([0, *(r["size"] for r in sizes)]).tolist()
    offsets = spark.createDataFrame([(r["part"], b) for r, b in zip(sizes, before)], "part int, before long")
    return (blocks.mapInArrow(run, f"part int, doc_id long, start long, n_tokens long, value {result}")
            .join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "value"))
