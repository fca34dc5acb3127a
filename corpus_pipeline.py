"""Prepare a document corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage is a function of (spark, docs, sf_dir): ``docs`` is the result of the stage before, ``sf_dir`` the folder
with the labels and the benchmark.  All stages but the last return documents with their columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import decontamination, near_duplicates, quality, repeated_lines, similarity_packing
from creditlens.llm.queries import tokenizer_path
from creditlens.operators.lineage import checkpoint_dir
from creditlens.sources.tables import read_table

# Documents that are less likely than this to be of good quality go.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from all labels."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs.select("text", F.struct("*").alias("document")), model)
    return scored.where(F.col("score") >= LEAST_QUALITY).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that at least three of them share; ``n_chars`` follows the text."""
    others = {c: f"document_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    kept = repeated_lines.drop_repeated_lines(docs.withColumnsRenamed(others))
    if "n_chars" in others:
        kept = kept.withColumn(others["n_chars"], F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select([F.col(others.get(c, c)).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences that similar documents share."""
    return similarity_packing.pack_similar(docs, tokenizer_path(), end_id=2)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written beside the session's checkpoints and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
