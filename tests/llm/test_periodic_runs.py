"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import prose

from creditlens.llm import periodic_runs as pr


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs."""
    out = {}
    for q in range(1, len(words) // 4 + 1):
        a = 0
        while a + q < len(words):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            if b + q - a >= max(6, 4 * q):
                out.setdefault((a, b + q - a), q)  # a smaller period of the same stretch comes first
            a = b + 1
    return sorted((a, n, q) for (a, n), q in out.items())


def collapsed(words: list, runs: list) -> str:
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(seed: int) -> list[int]:
    """Words from a small alphabet with stretches that repeat, also within each other."""
    r = random.Random(seed)
    words: list[int] = []
    while len(words) < r.choice([5, 40, 300]):
        unit = [r.randrange(r.choice([2, 3, 50])) for _ in range(r.choice([1, 1, 2, 3, 5, 8, 17]))]
        if r.random() < 0.3:
            unit = unit * r.randrange(1, 9) + [r.randrange(50)]
        words += unit * r.choice([1, 1, 3, 4, 5, 9])
    return words


@pytest.mark.parametrize("part", range(4))
def test_runs_match_brute_force(part):
    texts = [made_up(1000 * part + i) for i in range(150)] + [[], [7], [1] * 200, [1, 2] * 64]
    first = np.cumsum([0] + [len(t) for t in texts])
    words = pr.mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(1))
    begin, end, period = pr.find_runs(words, first)
    text = np.searchsorted(first, begin, "right") - 1
    found = [[] for _ in texts]
    for t, a, b, q in zip(text, begin, end, period):
        found[t].append((a - first[t], b - a, q))
    assert [[tuple(map(int, r)) for r in runs] for runs in found] == [brute_force(t) for t in texts]


def test_texts_are_collapsed(spark, odd_texts):
    texts = [*odd_texts, "so  so\tso so so so\nend", "x " * 5, "x " * 6, prose(4, 2000) + " " + (prose(5, 700) + " ") * 5 + "z",
             " ".join(f"w{w}" for w in made_up(3)), "A a A a A a A a", "é é " * 9]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("period", F.lit("clash"))
    rows = {r.doc_id: r for r in pr.collapse_runs(table).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words) if len(words) < 20_000 else []
        assert ([tuple(r) for r in rows[i].runs], rows[i].text) == (runs, collapsed(words, runs))
    assert pr.collapse_runs(table.limit(0)).collect() == []


def test_the_run_with_most_periods_is_reported(spark):
    table = spark.createDataFrame([(1, "a b a b a b a b c c c c c c"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in pr.run_digests(table).collect()}
    assert rows == {1: (2, 8, 6, 1, 6000), 2: (0, None, None, None, None)}
