"""Nearest vectors against all inner products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from creditlens.llm import exact_search as es


def brute_force(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    out = []
    for q in (i for i in vectors if i % 100 == 0):
        scores = sorted((-sum(x * y for x, y in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_nearest_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(es, "QUERIES_AT_ONCE", 2)
    random = np.random.default_rng(5)
    rows = [(i, (random.integers(-3, 4, 6) / 7).tolist()) for i in range(500)]  # few values, so there are many ties
    odd = [(600, None), (700, [1.0, None]), (800, [math.nan] * 6), (900, [math.inf] * 6), (None, [1.0] * 6), (1000, []), (1100, [0.5, 0.25]), (1101, [1e4] * 6)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    vectors = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows + odd[5:]}
    got = es.nearest(es.whole_vectors(table.withColumn("rank", F.lit("clash"))), F.col("vec_id") % 100 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(vectors, 10)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [-2.0])], "vec_id long, embedding array<double>")
    search = lambda t: [tuple(r) for r in es.nearest(es.whole_vectors(t), F.col("vec_id") % 100 == 0).collect()]
    assert search(table) == [(0, 1, 1, -2 * 1024**2)]
    assert search(table.where("vec_id = 0")) == search(table.limit(0)) == []
