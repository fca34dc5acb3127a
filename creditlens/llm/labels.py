"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``doc_id``, ``label`` and ``text`` of about ``max_rows`` documents at most, chosen by a hash of ``doc_id``.

    Repeated label rows count once; a document with both labels has both rows.
    """
    known = (labels.where("doc_id is not null and label in (0, 1)")
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).distinct())
    share = max_rows / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000) if share < 1 else known
    # The sample's size is bounded, so it can go to every task.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
