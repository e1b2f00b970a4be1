"""Remove lines that repeat, exactly or within a few edits, an earlier line of the corpus.

Similar lines are found by a segment-partition join.  A line is cut into ``edits`` + 1
segments; a line at most ``edits`` insertions, deletions and substitutions away, and not
shorter, holds one of them unchanged, shifted by a few characters at most.  Hashes of the
segments and of the substrings in those places are matched first.  Only lines that share one
are read again with their text and compared by a banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.session import materialize

EDITS = 2
LEAST_CHARS = 20
"""Shorter lines only match exactly: a few edits would turn many of them into each other."""

BROADCAST_KEYS = 4_000_000
"""Most segment hashes (8 bytes each) that are broadcast."""


def _with_stretches(lines: DataFrame, edits: int) -> DataFrame:
    """Add a line's size, and around each of its segments a stretch that holds all substrings near it.

    Finding a character's place takes a walk from the start of the text, so the many
    substrings near a segment are cut from this short stretch.  For lines up to ``edits``
    characters shorter than this one (``gap``), the cuts between segments are added too:
    as columns, so that each is computed once and the generated code stays small enough to be compiled.
    """
    count, slack = edits + 1, 3 * edits
    sized = lines.withColumn("size", F.length("line"))
    sized = sized.withColumns({f"cut{gap}_{i}": ((F.col("size") - gap) * i / count).cast("int")
                               for gap in range(count) for i in range(count + 1)})
    sized = sized.withColumns({f"begin{i}": F.greatest(F.col(f"cut0_{i}") - slack, F.lit(0)) for i in range(count)})
    widest = (F.col("size") / count).cast("int") + 1 + 2 * slack
    return sized.withColumns({f"near{i}": F.substring("line", F.col(f"begin{i}") + 1, widest) for i in range(count)})


def segment_keys(edits: int) -> list[Column]:
    """Hashes of a line's own ``edits`` + 1 segments, then of the substrings that may be segments of others.

    Expects the columns of ``_with_stretches``.
    For a line ``gap`` characters shorter, segment i can only lie within i characters
    of its place, counted from the left, and ``edits`` - i, counted from the right.
    """
    def key(gap: int, i: int, shift: int) -> Column:
        start, end = F.col(f"cut{gap}_{i}"), F.col(f"cut{gap}_{i + 1}")
        return F.xxhash64(F.col("size") - gap, F.lit(i),
                          F.substring(f"near{i}", start - F.col(f"begin{i}") + (shift + 1), end - start))

    own = [key(0, i, 0) for i in range(edits + 1)]
    others = [key(gap, i, shift) for gap in range(edits + 1) for i in range(edits + 1)
              for shift in range(max(-i, gap - edits + i), min(i, gap + edits - i) + 1) if gap or shift]
    return own + others


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that is not blank: its document, place and two hashes of its text."""
    return (documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n"))
                             .alias("position", "line"))
            .where(F.trim("line") != "")
            .withColumn("id", F.xxhash64("line")).withColumn("proof", F.xxhash64(F.lit(1), "line")))


def _similar_to_earlier(spark: SparkSession, lines: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """(id, proof) of the lines that lie within ``edits`` of one that comes first."""
    long = _with_stretches(lines.where(F.length("line") >= LEAST_CHARS), edits)
    keys = F.posexplode(F.array(*segment_keys(edits))).alias("which", "key")
    own = (F.col("which") <= edits).alias("own")
    # A key matters if two different lines have it and it is a segment of one of them.
    shared = (long.select("id", keys).groupBy("key")
              .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.max(F.col("which") <= edits).alias("own"))
              .where("own and low <> high").select("key"))
    shared = materialize(spark, shared, "line-segments")
    if shared.count() <= BROADCAST_KEYS:
        found = long.select("id", "proof", "line", keys).select("id", "proof", "line", "key", own).join(
            F.broadcast(shared), "key")
    else:  # only hashes are shuffled, and each text once
        found = long.select("id", "proof", keys).select("id", "proof", "key", own).join(shared, "key").distinct()
        found = found.join(long.select("id", "proof", "line").distinct(), ["id", "proof"])
    found = found.dropDuplicates(["key", "own", "id", "proof"]).join(firsts, ["id", "proof"])
    found = materialize(spark, found, "similar-lines")
    segments, probes = found.where("own").alias("a"), found.alias("b")
    close = f"levenshtein(a.line, b.line, {edits}) >= 0"  # -1 beyond the threshold
    return (segments.join(probes, F.expr(f"a.key = b.key and b.first < a.first and {close}"), "left_semi")
            .select("id", "proof")
            .union(probes.join(segments, F.expr(f"a.key = b.key and a.first < b.first and {close}"), "left_semi")
                   .select("id", "proof"))
            .distinct())


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """Keep the first of all equal lines, unless one within ``edits`` comes before it.

    Lines are in order of doc_id (nulls first) and place.  One row per row of ``documents`` (doc_id, text):
    doc_id, n_lines (not blank), n_kept and text (the kept lines, without blank ones).  A null or blank
    text has none and becomes empty.  Rows that repeat both doc_id and text count as one document.
    """
    lines = _lines(documents.select("doc_id", "text"))
    firsts = materialize(spark, lines.groupBy("id", "proof").agg(
        F.min(F.struct("doc_id", "doc", "position")).alias("first")), "first-lines")
    similar = _similar_to_earlier(spark, lines, firsts, edits)
    kept = (firsts.join(similar, ["id", "proof"], "left_anti")
            .groupBy(F.col("first.doc").alias("doc")).agg(F.sort_array(F.collect_set("first.position")).alias("kept")))
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc")).join(kept, "doc", "left")
    split = rows.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))
    kept_lines = F.transform(F.coalesce("kept", F.array().cast("array<int>")), lambda i: F.get("lines", i))
    return split.select("doc_id", F.size(F.filter("lines", lambda line: F.trim(line) != "")).cast("long").alias("n_lines"),
                        F.coalesce(F.size("kept"), F.lit(0)).cast("long").alias("n_kept"),
                        F.array_join(kept_lines, "\n").alias("text"))
