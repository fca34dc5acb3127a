"""Removed passages against a search through all earlier documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from texts import changed, prose

from creditlens.llm import queries
from creditlens.llm import repeated_passages as rp


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    """(id, size, removed runs, bytes left) of each row."""
    seen: dict[bytes, int] = {}
    key = lambda i: -1 if i is None else i
    texts = sorted(((key(i), (t or "").encode()) for i, t in rows))
    for i, data in texts:
        for a in range(len(data) - length + 1):
            seen.setdefault(data[a:a + length], i)
    out = []
    for i, data in texts:
        gone = bytearray(len(data))
        for a in range(len(data) - length + 1):
            if seen[data[a:a + length]] < i:
                gone[a:a + length] = b"\1" * length
        edges = [a for a in range(len(data) + 1) if (gone[a] if a < len(data) else 0) != (gone[a - 1] if a else 0)]
        out.append((i, len(data), tuple(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def found(df) -> list[tuple]:
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, tuple(tuple(x) for x in r.removed), bytes(r.kept)) for r in df.collect())


@pytest.mark.parametrize("length", [32, 50])
def test_removes_what_earlier_documents_hold(spark, odd_texts, monkeypatch, length):
    monkeypatch.setattr(rp, "_PART_BYTES", 2000)  # read on the machine that plans the query, like the length
    base, shared = prose(1, 300), prose(2, 14)
    rows = [(i, t) for i, t in enumerate(odd_texts[:-1])]
    rows += [(20, base), (21, changed(base, 40, 41, 150)), (22, base), (23, base[100:800]), (24, "x" * 400), (25, "x" * 333 + base[:60])]
    rows += [(100 + i, f"{prose(50 + i, 20)} {shared}{chr(97 + i % 26)}{prose(90 + i, 20)}") for i in range(60)]  # one passage, other ends
    rows += [(19, base[:200]), (None, base[300:420]), (30, base), (30, base), (31, base[-49:]), (32, base[-50:] + base[:50])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"place": F.lit(1), "kept": F.lit(2)})
    result = rp.without_repeated_passages(table.repartition(7), length)
    assert result.columns == ["doc_id", "place", "n_bytes", "removed", "kept"]
    assert found(result) == brute_force(rows, length)


def test_no_documents_and_short_lengths(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert found(rp.without_repeated_passages(empty)) == []
    with pytest.raises(ValueError):
        rp.without_repeated_passages(empty, 31)


def test_digests_of_a_folder_of_tables(spark, tmp_path):
    rows = [(1, prose(3, 40)), (2, None), (3, prose(3, 40) + "é end"), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = [(i, n, sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept).hexdigest()) for i, n, runs, kept in brute_force(rows, 50)]
    assert sorted(tuple(r) for r in queries.documents_without_repeated_passages(spark, str(tmp_path)).collect()) == want
