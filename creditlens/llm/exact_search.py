"""Exact search for the vectors with the highest inner product, without an index.

Vectors are made integers and packed into blocks.  For each block of queries and block of candidates, one term (vector
component) after the other adds its products to a dense array of scores; the best of each query are selected by
partition and merged over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.lineage import cut_lineage

# Bytes of a block's vectors, and queries whose scores are held at once.
BLOCK_BYTES, QUERIES_AT_ONCE = 4 << 20, 64
# Bytes of the queries that one task compares with its candidates.
TASK_BYTES = 64 << 20

_BLOCK = "ids binary, vectors binary, width int"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (``vec_id``, ``vector``) into blocks, each sorted by id, with one row of numbers per component."""
    for batch in batches:
        ids = batch.column("vec_id").to_numpy()
        lists = batch.column("vector")
        sizes = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy()
        width = max(int(sizes.max(initial=0)), 1)
        dense = np.zeros((len(ids), width), np.int64)
        dense[np.arange(width) < sizes[:, None]] = values
        rows = max(BLOCK_BYTES // (8 * width), 1)
        for i in range(0, len(ids), rows):
            order = i + np.argsort(ids[i:i + rows], kind="stable")
            yield pa.RecordBatch.from_pydict({"ids": [ids[order].tobytes()], "vectors": [dense[order].T.tobytes()],
                                              "width": pa.array([width], pa.int32())})


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, earlier places first among equals."""
    least = np.partition(scores, -k)[-k] if len(scores) > k else scores.min(initial=0)
    at = np.flatnonzero(scores >= least)
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda c: batch.column(c)[row].as_py()
                query_ids, ids = np.frombuffer(value("query_ids"), np.int64), np.frombuffer(value("ids"), np.int64)
                queries = np.frombuffer(value("query_vectors"), np.int64).reshape(value("query_width"), -1)
                postings = np.frombuffer(value("vectors"), np.int64).reshape(value("width"), -1)
                found = []
                for i in range(0, len(query_ids), QUERIES_AT_ONCE):
                    part = queries[:, i:i + QUERIES_AT_ONCE]
                    scores = np.zeros((part.shape[1], len(ids)), np.int64)
                    for weights, posting in zip(part, postings):
                        for q in np.flatnonzero(weights):
                            scores[q] += weights[q] * posting
                    for query, own in zip(query_ids[i:i + QUERIES_AT_ONCE], scores):
                        others = np.flatnonzero(ids != query)
                        if len(others):
                            at = others[_best(own[others], k)]
                            found.append((np.full(len(at), query), ids[at], own[at]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return search


def whole_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down; rows with null or non-finite components go."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best other rows for each row of ``vectors`` (``vec_id``, ``vector`` of integers) with ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product; ties go to the smaller
    ``vec_id``, and fewer than ``k`` rows come back if there are fewer others.  Exact repeats of a row count once.  If
    different vectors share an id, they aren't candidates for each other's queries, which are then one query with the
    best scores of all.  Missing components of shorter vectors count as 0.  Scores must fit 64 bits.  Every block of queries meets every block of
    candidates, so the work is that of the full comparison that exact search is.
    """
    vectors = vectors.dropDuplicates(["vec_id", "vector"])
    candidates = cut_lineage(vectors.mapInArrow(_blocks, _BLOCK))
    # Each part of the queries meets each part of the candidates in a task of its own, so few queries go to few parts.
    queries = cut_lineage(vectors.where(is_query))
    numbers = queries.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    queries = cut_lineage(queries.coalesce(numbers * 8 // TASK_BYTES + 1).mapInArrow(_blocks, _BLOCK)
                          .toDF("query_ids", "query_vectors", "query_width"))
    found = candidates.crossJoin(queries).mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
