"""Jobs over stored tables, each ``(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``documents.parquet`` and the other tables a job names.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.decontamination import contamination
from tradeflow.llm.exact_dedup import exact_duplicates
from tradeflow.llm.filter_audit import check_texts, filter_interactions
from tradeflow.llm.lexical_search import search
from tradeflow.llm.line_dedup import remove_repeated_lines
from tradeflow.llm.mixing import mix_sources
from tradeflow.llm.near_dedup import near_duplicates
from tradeflow.llm.personal_data import BASE_KINDS, find_personal_data, listed
from tradeflow.llm.token_counts import token_count
from tradeflow.llm.token_files import read_tokens, write_tokens
from tradeflow.llm.toxicity import fit_toxicity, toxicity
from tradeflow.llm.vector_dedup import near_vectors
from tradeflow.session import run_dir

END_ID = 2
"""Id that closes each document in stored tokens."""


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near-identical texts of every document, and which one of each to keep."""
    return near_duplicates(spark, _table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document.

    The labels of one document in five (by crc32 of its id) are never learned from, so
    that ``held_out`` rows measure the model.
    """
    documents, labels = (_table(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus redrawn so that every source has the same expected number of documents."""
    return mix_sources(_table(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    documents = _table(spark, base_dir, "documents")
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             token_count("text", tokenizer_file()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 512))


def ids_crc32(ids) -> int:
    """Checksum of a document's ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def stored_tokens(spark: SparkSession, documents: DataFrame, keep_order: bool = False) -> DataFrame:
    """Write the documents' token ids to new files and read back where each lies, with a checksum."""
    path = run_dir(spark, "tokens")
    write_tokens(spark, documents, path, tokenizer_file(), END_ID, keep_order)
    return read_tokens(spark, path, ids_crc32, "long").withColumnRenamed("value", "ids_crc32")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the stored token ids of the corpus."""
    return stored_tokens(spark, _table(spark, base_dir, "documents"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the basic kinds."""
    found = find_personal_data(_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("personal_data", lambda s: s["kind"].isin(BASE_KINDS))
    counts = [F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and a digest of the items they come from."""
    found = contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of nearly parallel vectors of every embedding, and which one of each to keep."""
    return near_vectors(spark, _table(spark, base_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one up to two edits."""
    return remove_repeated_lines(spark, _table(spark, base_dir, "documents"))


def quality_filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each language in every order, and what good and toxic text goes with it."""
    labels = _table(spark, base_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    checked = check_texts(spark, _table(spark, base_dir, "documents")).join(labels, "doc_id", "left")
    return filter_interactions(spark, checked, ["short", "repetitive", "capitals", "symbols", "repeated"], ["good", "toxic"], "ABCDE")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of every document, white space aside, and which one of each to keep."""
    return exact_duplicates(spark, _table(spark, base_dir, "documents"))


def documents_nearest_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that rank highest for the text of each benchmark item."""
    return search(spark, _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), "item_id")
