"""Hard negatives: vectors of other labels that come close to an anchor, but not as close as its positives.

Every vector is stored with the means and deviations of its segments: the whole vector, its quarters and its sixteenths.
For two vectors, the segments' means multiplied give their inner product up to the deviations multiplied, so each finer
level narrows the bounds and rules out rows, and few are left for the exact score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.lineage import cut_lineage

SEGMENTS = (1, 4, 16)
# Bytes of a block's vectors, and of the anchors that one task compares with its candidates.
BLOCK_BYTES, TASK_BYTES = 2 << 20, 32 << 20

_BLOCK = ("ids array<bigint>, labels array<bigint>, limits array<array<bigint>>, vectors array<bigint>, "
          "means array<double>, deviations array<double>")
_COLUMNS = ("ids", "labels", "limits", "vectors", "means", "deviations")


class Block(NamedTuple):
    """Rows in the order of their ids; ``limits`` are the positive scores of anchors."""

    ids: np.ndarray
    labels: np.ndarray
    limits: list[list[int]]
    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def segment_summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of the segments on all levels, scaled so that their products bound inner products."""
    n, width = vectors.shape
    padded = np.zeros((n, -(-width // SEGMENTS[-1]) * SEGMENTS[-1]))
    padded[:, :width] = vectors
    parts = [padded.reshape(n, s, -1) for s in SEGMENTS]
    return tuple(np.concatenate([f(p, axis=2) * p.shape[2] ** 0.5 for p in parts], axis=1) for f in (np.mean, np.std))


def _blocks(width: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(BLOCK_BYTES // (8 * width), 1)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                part = part.take(pc.sort_indices(part.column("vec_id")))
                lists = part.column("vector")
                sizes = pc.list_value_length(lists).to_numpy()
                vectors = np.zeros((len(sizes), width), np.int64)
                vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
                own = [part.column("vec_id"), part.column("label"), part.column("limits"), *map(pa.array, (vectors.ravel(), *(x.ravel() for x in segment_summaries(vectors))))]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in own], list(_COLUMNS))

    return blocks


def _block(batch: pa.RecordBatch, row: int, prefix: str) -> Block:
    values = [batch.column(prefix + c)[row].values for c in _COLUMNS]
    ids, labels, vectors, means, deviations = (v.to_numpy() for v in values[:2] + values[3:])
    return Block(ids, labels, values[2].to_pylist(), *(x.reshape(len(ids), -1) for x in (vectors, means, deviations)))


def _best(anchors: Block, i: int, rows: Block, alive: np.ndarray, ranges: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores, the ``k`` best of the ``alive`` rows within it, and their scores."""
    at = 0
    for s in SEGMENTS:
        level = slice(at, at + s)
        middle = rows.means[alive, level] @ anchors.means[i, level]
        spread = rows.deviations[alive, level] @ anchors.deviations[i, level]
        spread += 1e-9 * (np.abs(middle) + spread) + 1e-6  # what rounding may add
        low, high = middle - spread, middle + spread
        wanted = np.zeros(len(alive), bool)
        for least, most in ranges:
            sure = low[(low >= least) & (high <= most)]
            cut = np.partition(sure, -k)[-k] if len(sure) >= k else least
            wanted |= (high >= cut) & (low <= most)
        alive, at = alive[wanted], at + s
    scores = rows.vectors[alive] @ anchors.vectors[i]
    out = []
    for least, most in ranges:
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        inside = inside[np.argsort(-scores[inside], kind="stable")[:k]]
        out.append((alive[inside], scores[inside]))
    return out


def _search(k: int, percent: tuple[int, int] | None):
    """The best rows of the anchor's label, or, with ``percent``, those of other labels whose scores are between these
    shares of a positive score."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                anchors, rows, found = _block(batch, row, "anchor_"), _block(batch, row, ""), []
                for i, (own, label, limits) in enumerate(zip(anchors.ids, anchors.labels, anchors.limits)):
                    if percent:
                        alive = np.flatnonzero(rows.labels != label)
                        ranges = [(-(-percent[0] * p // 100), percent[1] * p // 100) for p in limits]
                    else:
                        alive, limits, ranges = np.flatnonzero((rows.labels == label) & (rows.ids != own)), [0], [(-2**63, 2**63 - 1)]
                    for limit, (at, scores) in zip(limits, _best(anchors, i, rows, alive, ranges, k)):
                        found.append((np.full(len(at), own), np.full(len(at), limit), rows.ids[at], scores))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["anchor_id", "limit", "vec_id", "score"])

    return search


def labelled_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the components times ``scale``, rounded down; rows that lack any of these go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where("vec_id is not null and label is not null and embedding is not null").where(finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .dropDuplicates(["vec_id"]))


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives for each row of ``embeddings`` (``vec_id``, whole-numbered ``label``, ``embedding``) with ``is_anchor``.

    A row's score is the inner product of its vector with the anchor's, both made whole numbers by ``scale``; scores must
    fit 64 bits.  The ``positives`` best other rows of the anchor's label are its positives.  For each of them, the
    ``negatives`` best rows of other labels whose score is between the two shares (``percent``) of the positive's are
    returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Ties go to the smaller id, and fewer rows come back if there are fewer.  A positive with a negative score has none.
    Rows with a null id, label, vector or component, or one that isn't finite, take no part; of rows with one id, any one
    does.  Missing components of shorter vectors count as 0.  Every block of anchors meets every block of rows.
    """
    vectors = cut_lineage(labelled_vectors(embeddings, scale))
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    anchors = vectors.where(is_anchor)
    tasks = anchors.count() * width * 8 // TASK_BYTES + 1
    rows = cut_lineage(vectors.withColumn("limits", F.array().cast("array<bigint>")).mapInArrow(_blocks(width), _BLOCK))

    def best(asked: DataFrame, k: int, shares: tuple[int, int] | None) -> DataFrame:
        blocks = cut_lineage(asked.coalesce(tasks).mapInArrow(_blocks(width), _BLOCK).toDF(*(f"anchor_{c}" for c in _COLUMNS)))
        found = rows.crossJoin(blocks).mapInArrow(_search(k, shares), "anchor_id bigint, limit bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = cut_lineage(best(anchors.withColumn("limits", F.array().cast("array<bigint>")), positives, None)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    limits = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("limits"))
    far = best(anchors.join(limits, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "limits"), negatives, percent)
    far = far.select("anchor_id", F.col("limit").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
