"""Ready-made runs of the corpus operators over the tables in a folder, with digests in place of long results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import decontamination, exact_search, fitted_packing, near_duplicates, quality, repeated_lines, repeated_passages, similarity_packing, toxicity, warc
from creditlens.operators.lineage import checkpoint_dir
from creditlens.sources.tables import read_table

TOKENIZER, END_OF_TEXT = "word_bpe_49k.json", 49407


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document: words, words inside passages and a digest of the items found."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and after removing those that several documents share, with a digest of the text that stays."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and runs removed because earlier documents hold the same 50 bytes, with a digest of the bytes that stay."""
    kept = repeated_passages.without_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of each document, at a similarity of 85 %."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), percent=85)


def documents_in_fitted_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096, packed for little padding with documents kept whole."""
    return fitted_packing.pack_fitted(read_table(spark, root, "documents"), tokenizer_path(), END_OF_TEXT)


def documents_in_similar_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens shared by similar documents, with a checksum of their ids."""
    packed = similarity_packing.pack_similar(read_table(spark, root, "documents"), tokenizer_path(), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth vector id."""
    return exact_search.nearest(exact_search.whole_vectors(read_table(spark, root, "embeddings")), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder beside the session's checkpoints and return what the archives then hold."""
    folder = warc.new_folder(checkpoint_dir(spark))
    files = warc.write_archives(read_table(spark, root, "pages"), folder, date="2025-01-01T00:00:00Z")
    page = lambda c: F.split(c, ":")[2].try_cast("long")
    records = warc.read_archives(spark, folder, files)
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def _scored(documents: DataFrame, folds: int, held_out: int) -> tuple[DataFrame, Column]:
    """Documents with a column that tells which are held out, and the condition for rows whose labels may be learned."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    rows = documents.select("doc_id", "text", F.coalesce(fold == held_out, F.lit(False)).alias("held_out"))
    return rows, fold != held_out


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labels."""
    documents, learned = _scored(read_table(spark, root, "documents"), 5, 0)
    labels = read_table(spark, root, "labels").where(learned).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity and offending spans of each document, learned from three quarters of the labels."""
    documents, learned = _scored(read_table(spark, root, "documents"), 4, 2)
    labels = read_table(spark, root, "labels").where(learned).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    return scored.select("doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"), "toxicity.spans")
