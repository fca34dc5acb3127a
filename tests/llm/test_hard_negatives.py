"""Hard negatives against all inner products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from creditlens.llm import hard_negatives as hn


def brute_force(rows: dict[int, tuple[int, list[int]]]) -> list[tuple]:
    out = []
    for a in (i for i in rows if i % 20 == 0):
        label, vector = rows[a]
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in rows.items() if i != a)
        for p, positive in [(-s, i) for s, i in ranked if rows[i][0] == label][:5]:
            fits = [(-s, i) for s, i in ranked if rows[i][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def mined(table) -> list[tuple]:
    return sorted(tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 20 == 0).collect())


def test_matches_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 21))
    rows = [(i, i % 3, (np.round(centres[i % 4] + random.normal(size=21), 1) / 5).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[i][2]) for i in range(30)]  # ties
    odd = [(1000, None, [1.0]), (1020, 1, None), (1040, 1, [1.0, None]), (1060, 1, [math.nan]), (1080, 1, [math.inf]), (None, 1, [1.0]), (1100, 1, []), (1120, 2, [0.5, 0.25])]
    schema = "vec_id long, label int, embedding array<float>"
    table = spark.createDataFrame(rows + odd + rows[:5], schema).withColumns({"limits": F.lit(1), "rank": F.lit("clash")})
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows + odd[-2:]}
    longest = {i: (label, v + [0] * (21 - len(v))) for i, (label, v) in whole.items()}
    want = brute_force(longest)
    assert len(want) > 500 and mined(table.repartition(5)) == want


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0]), (2, 0, [0.5]), (3, 0, [1.0])], "vec_id long, label int, embedding array<double>")
    assert mined(table) == [(0, 1, 1, 2, 65536, 32768)]
    assert mined(table.where("label = 1")) == mined(table.where("vec_id < 1")) == mined(table.limit(0)) == []


def test_segment_summaries_bound_inner_products():
    vectors = np.random.default_rng(1).integers(-300, 300, (60, 50))
    means, deviations = hn.segment_summaries(vectors)
    at, width = 0, []
    for s in hn.SEGMENTS:
        middle, spread = (x[:, at:at + s] @ x[:, at:at + s].T for x in (means, deviations))
        assert (np.abs(vectors @ vectors.T - middle) <= spread + 1e-6).all()
        width.append(spread.mean())
        at += s
    assert width == sorted(width, reverse=True)
