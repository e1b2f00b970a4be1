"""From raw documents to stored training tokens, stage by stage.

Each stage is a function of (spark, docs, base_dir) that returns the rows it keeps, and reads
what its predecessor wrote.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.decontamination import remove_contaminated
from tradeflow.llm.mixing import mix_sources
from tradeflow.llm.near_dedup import near_duplicates
from tradeflow.llm.queries import stored_tokens
from tradeflow.llm.toxicity import fit_toxicity, toxicity
from tradeflow.session import materialize


SIMILAR_PERCENT = 80
"""Jaccard similarity of word shingles from which two texts count as near duplicates."""


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    model = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.where(toxicity(docs["text"], model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document of least id of each group of near-identical texts, once.

    Documents of null id can't be told apart and stay.
    """
    dropped = near_duplicates(spark, docs, SIMILAR_PERCENT).where("not kept").select("doc_id").distinct()
    rest = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    return rest.where("doc_id is not null").dropDuplicates(["doc_id"]).union(rest.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or dropped so that all sources weigh the same, in random order."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place and checksum of each document in the token ids, which are stored in the mixture's random order."""
    return stored_tokens(spark, docs, keep_order=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each writes its result for the next one."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
