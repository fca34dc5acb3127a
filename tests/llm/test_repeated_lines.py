"""Removal of repeated lines against a plain count of all lines."""

from __future__ import annotations

import re
from collections import defaultdict

from creditlens.llm.repeated_lines import drop_repeated_lines


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def brute_force(rows: list[tuple]) -> list[tuple]:
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_lines_match_brute_force(spark, odd_texts):
    common, nineteen, accents = "All rights reserved, year 2020", "x" * 19, "é" * 19 + "z"
    rows = [(i, f"own line of document number {i}\n  {common.upper() if i % 2 else common}\t\r\n{nineteen}\n{accents}\n{common}") for i in range(30)]
    rows += [(100 + i, t) for i, t in enumerate(odd_texts)]
    rows += [(200, "a line that just two documents hold"), (201, "a line that just two documents hold"), (201, common), (201, common)]
    rows += [(300 + i, "copied from one page to another") for i in range(3)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == brute_force(rows)


def test_null_ids_clashing_columns_and_empty_tables(spark):
    line = "a line of more than twenty characters"
    docs = spark.createDataFrame([(None, line, 1, "a"), (1, line, 2, "b"), (2, line, 3, "c")], "doc_id long, text string, n_lines int, key string")
    got = {r.key: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got == {"a": ("", 1, 1), "b": ("", 1, 1), "c": (line, 1, 0)}
    assert drop_repeated_lines(docs.limit(0)).count() == 0
