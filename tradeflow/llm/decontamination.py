"""Find passages of benchmark items in training documents by shared word windows.

Benchmark texts are cut into windows of consecutive normalised words.  Their hashes are
broadcast as a hash set (or joined by shuffle once they outgrow it), the windows of all documents
are looked up in the same pass that reads the texts, and a second, independent hash
verifies each hit, so that only windows equal in 128 bits count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 500_000
"""Most distinct benchmark windows (about 100 bytes each) that are broadcast."""
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: str | Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with only A-Z lower-cased; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # lower() changes letters beyond A-Z too, but is much faster on plain ASCII.
    plain = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(plain, NOT_A_WORD), "")


def _windows(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per word position and window length that fits, of rows with ``n_words`` and ``hashes``.

    Each row of the input also gives one row of position -1 without a window.
    """
    at = rows.withColumn("position", F.explode(F.sequence(
        F.lit(-1), F.greatest(F.lit(-1), F.col("n_words") - min(lengths)).cast("int"))))
    if len(lengths) > 1:
        at = at.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    else:
        at = at.withColumn("length", F.lit(lengths[0]))

    def hashed(*seed: Column) -> Column:
        return F.coalesce(*(
            F.when((F.col("length") == n) & (F.col("position") >= 0) & (F.col("position") + n <= F.col("n_words")),
                   F.xxhash64(*seed, *(F.get("hashes", F.col("position") + k) for k in range(n))))
            for n in lengths))
    return at.withColumn("window", hashed()).withColumn("proof", hashed(F.lit("proof")))


def _hashed_words(rows: DataFrame, text: str) -> DataFrame:
    return (rows.withColumn("words", normalised_words(text)).withColumn("n_words", F.size("words").cast("long"))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words", text))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(window, proof, length, items) of ``benchmark`` (item_id, text), one row per distinct window.

    An item of fewer words is one window; a wordless item has none.
    """
    items = _hashed_words(benchmark.select("item_id", "text"), "text").where("n_words > 0")
    found = _windows(items, list(range(1, window_words + 1)))
    found = found.where(F.col("window").isNotNull()
                        & (F.col("length") == F.least(F.col("n_words"), F.lit(window_words))))
    return found.groupBy("window", "proof", "length").agg(F.collect_set("item_id").alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Which documents hold windows of which benchmark items.

    One row per row of ``documents`` (doc_id, text): doc_id, text_hash, n_words, n_hit (words inside an
    occurring window), items (sorted as strings) and contaminated.  Null texts have no words.  Items
    of null id count as hits but aren't named.
    """
    windows = benchmark_windows(benchmark, window_words).persist()
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # window_words at most
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text",
                            F.monotonically_increasing_id().alias("row"))
    looked_up = _windows(_hashed_words(rows, "text"), lengths or [window_words]).drop("hashes")
    hits = (looked_up.join(windows, ["window", "proof", "length"], "left")
            .where("position = -1 or items is not null"))
    by_row = hits.groupBy("row").agg(
        *(F.first(name).alias(name) for name in ("doc_id", "text_hash", "n_words")),
        F.collect_list(F.when(F.col("items").isNotNull(), F.struct("position", "length"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))

    def covered(state: Column, span: Column) -> Column:
        end = span["position"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(state["end"], span["position"]))
        return F.struct(F.greatest(state["end"], end).alias("end"), (state["words"] + new).alias("words"))

    n_hit = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
                        covered, lambda state: state["words"].cast("long"))
    return by_row.select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
                         F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"),
                         (F.size("spans") > 0).alias("contaminated"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that hold a benchmark window."""
    found = (contamination(documents, benchmark, window_words).where("contaminated")
             .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")))
    same = documents["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(documents["text"]) == found["found_hash"])
    return documents.join(found, same, "left_anti")
