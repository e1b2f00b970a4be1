"""Documents whose texts are the same but for white space, and which one of each to keep.

1. Every text becomes a SHA-256 digest of itself without white space.  One aggregate gives each distinct
   digest the size of its group and its winner.
2. Digests that stand for several texts, or that earlier corpora hold, go into an index: shards of at most about
   ``SHARD_ROWS`` entries, each a minimal perfect hash whose slots hold full digests and winner locators.
3. Every document is looked up in its shard, and all bytes of its digest are compared with the slot's.  Members
   belong to the winner found there; all other texts occur once and are groups of their own.

The documents of a shard that a much repeated text makes large are dealt over several tasks, each with a copy
of the shard, so neither the driver nor a task ever holds more than a bounded share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.perfect_hash import build, numbers
from tradeflow.session import materialize

SHARD_ROWS = 200_000
"""Documents that a task looks up, and texts that a shard stands for, on average."""
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NO_ID = np.iinfo(np.int64).min

SLOTS = ["winner", "keep_id", "size"]
INDEX = "shard long, levels array<binary>, digest binary, winner binary, keep_id binary, size binary"
FOUND = "doc_id long, keep_id long, group_size long, kept boolean, digest binary"


def text_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, row, digest, n_chars) of ``documents`` (doc_id, text); a null text counts as empty.

    Write the result before use: ``row`` numbers the rows as they come.  The written table can also be kept as the
    history that later documents are compared with.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
        F.length(text).cast("long").alias("n_chars"))


def _digests(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The digests of a table's rows (n x 32 bytes), and the halves of each one's end as keys to hash."""
    digests = np.frombuffer(b"".join(rows.column("digest").to_pylist()), np.uint8).reshape(-1, 32)
    return digests, np.ascontiguousarray(digests[:, 16:]).view(np.uint64)


def index_shard(entries: pa.Table) -> pa.Table:
    """One shard (digest, winner, keep_id, size) as a perfect hash and its slots."""
    digests, keys = _digests(entries)
    levels = build(keys)
    order = np.argsort(numbers(levels, keys))
    slots = [digests[order], *(entries.column(name).to_numpy()[order] for name in SLOTS)]
    return pa.Table.from_arrays(
        [entries.column("shard").slice(0, 1), pa.array([levels], pa.list_(pa.binary())),
         *(pa.array([slot.tobytes()], pa.binary()) for slot in slots)],
        names=["shard", "levels", "digest", *SLOTS])


def look_up(documents: pa.Table, shard: pa.Table) -> pa.Table:
    """Each document with the winner of its text; a text that the shard doesn't hold is its own."""
    rows = documents.column("row").to_numpy()
    ids = documents.column("doc_id").fill_null(NO_ID).to_numpy()
    winner, keep_id, size = rows.copy(), ids.copy(), np.ones(len(rows), np.int64)
    if shard.num_rows and len(rows):
        entry = shard.to_pylist()[0]
        digests, keys = _digests(documents)
        at = numbers(entry["levels"], keys)
        member = (at >= 0) & (np.frombuffer(entry["digest"], np.uint8).reshape(-1, 32)[at] == digests).all(axis=1)
        for found, name in zip((winner, keep_id, size), SLOTS):
            found[member] = np.frombuffer(entry[name], np.int64)[at[member]]
    return pa.Table.from_arrays(
        [documents.column("doc_id"), pa.array(keep_id, mask=keep_id == NO_ID), pa.array(size), pa.array(winner == rows),
         documents.column("digest")], names=["doc_id", "keep_id", "group_size", "kept", "digest"])


def exact_duplicates(spark: SparkSession, documents: DataFrame, history: DataFrame | None = None,
                     shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Group the rows of ``documents`` (doc_id, text) whose texts are equal without white space.

    Returns one row per row: doc_id, keep_id (doc_id of the row that stays), group_size, kept and text_sha256
    (of the text without white space).  Of equal texts the one with most characters stays, then that of least
    doc_id (nulls last), then the first row.  Null texts count as empty.

    ``history`` has earlier documents, as ``text_digests`` gives them.  New copies of their texts are not kept:
    keep_id names the earlier document, and group_size counts both.
    """
    digests = materialize(spark, text_digests(documents), "text-digests")
    known = digests.withColumn("new", F.lit(True))
    if history is not None:
        known = known.unionByName(history.withColumn("new", F.lit(False)))
    best = F.min(F.struct("new", -F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    repeated = known.groupBy("digest").agg(best, F.count("*").alias("size")).where("size > 1 or not best.new").select(
        "digest", F.when(F.col("best.new"), F.col("best.row")).otherwise(-1).alias("winner"),
        F.coalesce("best.doc_id", F.lit(NO_ID)).alias("keep_id"), "size")

    shards = max(1, -(-known.count() // shard_rows))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    index = repeated.select(shard, "digest", *SLOTS).groupBy("shard").applyInArrow(index_shard, INDEX)

    rows = digests.select(shard, "doc_id", "row", "digest")
    copies = F.broadcast(rows.groupBy("shard").agg(F.ceil(F.count("*") / shard_rows).alias("copies")))  # a row per shard
    dealt = rows.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("row"), "copies")).drop("copies")
    index = index.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")
    found = dealt.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")).applyInArrow(look_up, FOUND)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
