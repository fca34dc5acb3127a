"""Groups of near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from texts import changed, prose

from creditlens.llm import near_duplicates as nd
from creditlens.llm.components import components


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def brute_force(rows: list[tuple], percent: int) -> dict[int, int]:
    """Smallest id that each id reaches."""
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in group}


@pytest.fixture(scope="module")
def rows(odd_texts):
    out = []
    for g in range(12):  # groups whose members drift apart step by step
        text = prose(g, 90 + 20 * g)
        for k in range(6):
            out.append((1000 - 10 * g - k, text))
            text = changed(text, *(7 * k + 13 * j for j in range(g % 4)))
    hub = prose(50, 150)  # a large group: every member differs from the first in one place of its own
    out += [(2000 + i, changed(hub, i)) for i in range(140)]
    out += [(3000 + i, prose(60, 40)) for i in range(30)]  # exact copies
    out += [(4000 + i, t) for i, t in enumerate(odd_texts)]
    out += [(5000, "only Three words"), (5001, "ONLY three words"), (5002, "only three"), (5003, prose(60, 40).upper())]
    return out


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, rows, percent):
    got = {r.doc_id: r for r in nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id int, text string"), percent).collect()}
    want = brute_force(rows, percent)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (i == want[i]) for i, r in got.items())


def fringe(size: int) -> list[tuple]:
    """A text and ``size`` versions with words of their own, too far from it to be linked; every tenth has a near copy."""
    random = np.random.default_rng(8)
    centre = prose(70, 150)
    out = [(0, centre)]
    for i in range(1, size + 1):
        text = changed(centre, *random.choice(np.arange(5, 145, 5), 5, replace=False).tolist()).replace("other", f"own{i}x")
        out.append((i, text))
        if i % 10 == 0:
            out.append((10_000 + i, changed(text, 2)))
    return out


def test_links_on_the_fringe_of_a_large_group_are_found(spark):
    rows = fringe(200)
    got = {r.doc_id: r.component_id for r in nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows, 80)
    assert sum(i != c for i, c in got.items()) >= 20


def test_pairs_on_the_fringe_do_not_grow_with_its_square(spark):
    number = {}
    rows = [(i, [number.setdefault(s, len(number)) for s in sorted(shingles(t))]) for i, t in fringe(300)]
    sets = spark.createDataFrame(rows, "node long, shingles array<long>")
    met = spark.createDataFrame([(i, i, 0, 1) for i, _ in rows if i], "node long, component long, reference long, fringe int")
    pairs = {frozenset((r.a, r.b)) for r in nd._pairs_by_differences(met, sets, 80).collect()}
    assert {frozenset((i, 10_000 + i)) for i in range(10, 301, 10)} <= pairs
    assert len(pairs) < 2 * len(rows)


def test_every_row_comes_back_with_nulls_and_repeated_ids(spark):
    text = prose(1, 50)
    rows = [(None, text), (None, text), (5, text), (5, text), (5, prose(2, 50)), (9, prose(2, 50)), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in nd.near_duplicate_groups(docs).select("doc_id", "component_id", "kept").collect() if r.doc_id is not None)
    assert got == [(5, 5, True)] * 3 + [(7, 7, True)] * 2 + [(9, 5, False)]
    alone = [r for r in nd.near_duplicate_groups(docs).collect() if r.doc_id is None]
    assert len(alone) == 2 and all(r.kept and r.component_id is None for r in alone)
    assert nd.near_duplicate_groups(docs.limit(0)).count() == 0


def test_versions_of_one_document_link_by_their_own_sets(spark):
    short, long = prose(3, 30), prose(3, 30) + " " + prose(4, 300)
    rows = [(1, short), (1, long), (2, changed(long, 3)), (3, prose(3, 30) + " " + prose(5, 40))]
    got = {r.doc_id: r.component_id for r in nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = prose(1, 50)
    docs = spark.createDataFrame([(1, text, "a", 4), (2, text, "b", 5), (3, None, "c", 6)], "doc_id long, text string, gone_id string, component_id int")
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(1, text, "a", 4), (3, None, "c", 6)]


def test_registers_of_a_union_are_the_maxima_of_both_and_estimate_similarity():
    random = np.random.default_rng(3)
    shared, a, b = (random.integers(0, 1 << 63, n, np.uint64) for n in (900, 50, 50))
    x, y, both = (np.unique(np.concatenate(s)) for s in ([shared, a], [shared, b], [shared, a, b]))
    rx, ry, rb = nd._registers([x, y, both])
    assert (np.maximum(rx, ry) == rb).all()
    grid = np.linspace(0.01, 0.99, 99)
    likelihood = nd.log_likelihood((rx > ry).sum(), (rx < ry).sum(), np.float64(950), np.float64(950), grid)
    assert abs(grid[likelihood.argmax()] - 0.9) < 0.1


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 300: 300, 301: 300}
