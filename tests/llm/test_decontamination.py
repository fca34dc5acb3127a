"""Benchmark passages against a search for every window in every document."""

from __future__ import annotations

import re

import pytest
from texts import prose

from creditlens.llm.decontamination import find_passages, without_passages


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text: str | None, items: list[tuple], span: int) -> tuple[int, int, list]:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(span, len(w))
        for i in range(len(w) - size + 1) if w else ():
            for j in range(len(own) - size + 1):
                if own[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    items = [(i, prose(100 + i, 8 + 3 * i)) for i in range(8)] + [(20, "two words"), (21, "TWO, words!"), (22, None), (23, ""), (24, "?!"), (25, "lone")]
    docs = [(i, f"{prose(i, 15)}\n{items[i % 8][1]} {prose(i + 50, 9)} {items[(i + 3) % 8][1][:60]}") for i in range(20)]
    docs += [(30, "here: two-words, two words; Two words"), (31, None), (32, ""), (33, "..."), (34, "lone"), (35, prose(7, 500)), (36, "word"), (36, "lone"),
             (37, " ".join(items[4][1].split(" ")[2:12])), (38, " ".join(items[4][1].split(" ")[2:11])), (None, items[5][1])]
    return docs, items


@pytest.mark.parametrize("span", [10, 5])
def test_passages_match_brute_force(spark, tables, span):
    docs, items = tables
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), span)
    key = lambda row: tuple((x is None, x) for x in row[:3])
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=key)
    assert got == sorted(((i, *brute_force(t, items, span)) for i, t in docs), key=key)


def test_other_columns_and_empty_tables(spark, tables):
    docs, items = tables
    benchmark = spark.createDataFrame([(str(i), t, "x") for i, t in items], "item_id string, text string, doc_id string")
    documents = spark.createDataFrame([(i, t, i) for i, t in docs if i], "doc_id long, text string, hit_id long")
    clean = without_passages(documents, benchmark)
    assert clean.columns == documents.columns
    bad = {i for i, t in docs if brute_force(t, items, 10)[1]}  # an id goes with all its rows
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, _ in docs if i and i not in bad)
    assert without_passages(documents, benchmark.limit(0)).count() == documents.count()
    assert find_passages(documents.limit(0), benchmark).count() == 0
