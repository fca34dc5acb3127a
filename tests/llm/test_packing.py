"""Packed sequences hold every token of every document once."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from texts import prose
from tokenizers import Tokenizer

from creditlens.llm import fitted_packing as fp
from creditlens.llm import similarity_packing as sp
from creditlens.llm.tokens import TextEncoder, read_tokenizer

END = 2


@pytest.fixture(scope="module")
def rows(odd_texts):
    out = [(i, prose(i, 5 + 37 * i % 900)) for i in range(150)] + [(200 + i, t) for i, t in enumerate(odd_texts)]
    return out + [(300, "with <|endoftext|> inside"), (301, "it's 12,5% (A.B.) don't#x")] + [(400 + i, prose(1, 100)) for i in range(50)] + [(None, "no id"), (500, "twice"), (500, "twice")]


@pytest.fixture(scope="module")
def expected(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return sorted((i or -1, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (END,)) for i, t in rows)


def joined(pieces: list[tuple]) -> list[tuple]:
    """Documents put together from their pieces: (doc_id, start, ids)."""
    docs = defaultdict(list)
    for i, start, ids in sorted(pieces, key=lambda p: (p[0] or -1, p[1])):
        if start == 0:
            docs[i or -1].append([])
        whole = next(d for d in docs[i or -1] if len(d) == start or start == 0 and not d)
        whole.extend(ids)
    return sorted((i, tuple(d)) for i, found in docs.items() for d in found)


def test_similar_documents_fill_sequences(spark, rows, expected, tokenizer_file):
    found = sp.pack_similar(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file, END, 512).collect()
    ids = lambda r: np.frombuffer(r["ids"], "<u4").tolist()
    assert joined([(r.doc_id, r.start, ids(r)) for r in found]) == expected
    sequences = defaultdict(list)
    for r in found:
        assert r.length == len(ids(r))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 512 and ends[-1] & ends[-1] - 1 == 0
    assert sp.pack_similar(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, END).count() == 0


def test_fitted_sequences_keep_documents_whole(spark, rows, expected, tokenizer_file):
    table = fp.pack_fitted(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file, END, 512).orderBy("sequence_id").toArrow()
    matrix, positions = fp.matrices(table, 512, 0)
    pieces = []
    for row, places, r in zip(matrix, positions, table.to_pylist()):
        assert r["cumulative_lengths"][-1] == r["n_tokens"] <= 512
        assert r["position_resets"] == np.flatnonzero(places[:r["n_tokens"]] == 0).tolist()
        for doc, start, a, b in zip(r["doc_ids"], r["starts"], r["cumulative_lengths"], r["cumulative_lengths"][1:]):
            pieces.append((doc, start, row[a:b].tolist()))
            assert places[a:b].tolist() == list(range(b - a))
    assert joined(pieces) == expected
    assert len(pieces) == sum(-(-len(ids) // 512) for _, ids in expected)
    assert fp.pack_fitted(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, END).count() == 0


@pytest.mark.parametrize("texts", [[""], ["", None, ""], [" \n"], ["", " "], ["a", ""], ["", "a"]])
def test_batches_with_empty_texts_are_encoded(texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids, counts = TextEncoder(read_tokenizer(tokenizer_file)).encode(pa.array(texts, pa.string()))
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(x) for x in want] and ids.tolist() == sum(want, [])


def test_documents_without_text_are_packed(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, ""), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.doc_id for r in sp.pack_similar(docs, tokenizer_file, END).collect()) == [1, 2, 3]
    assert sorted(i for r in fp.pack_fitted(docs, tokenizer_file, END).collect() for i in r.doc_ids) == [1, 2, 3]


def test_best_fit_uses_the_fullest_sequence_with_room():
    lengths = np.random.default_rng(1).integers(1, 65, 300)
    rooms, count = [], 0
    for n in sorted(lengths.tolist(), reverse=True):  # the same rule by a search over all open sequences
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - n)
        else:
            rooms.append(64 - n)
            count += 1
    found = fp.best_fit_decreasing(lengths, 64)
    assert len(found) == count and sorted(i for s in found for i in s) == list(range(300))
    assert sorted(64 - int(lengths[s].sum()) for s in found) == sorted(rooms)


def test_hilbert_curve_visits_each_cell_next_to_the_last():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = sp.hilbert_key(points, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_sequences_bring_documents_on_one_subject_together(spark, tokenizer_file):
    # Made-up subjects with few words of their own; the ids give no hint of a document's subject.
    rows = [(i, " ".join(f"w{i % 6}{c}" for c in np.random.default_rng(i).choice(list("abcdefgh"), 60))) for i in range(240)]
    found = sp.pack_similar(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file, END, 1024).collect()
    subjects = defaultdict(set)
    for r in found:
        subjects[r.sequence_id].add((r.doc_id, r.doc_id % 6))
    pairs = [a[1] == b[1] for docs in subjects.values() for a in docs for b in docs if a[0] < b[0]]
    assert len(pairs) > 100 and np.mean(pairs) > 3 / 6  # three times as often as by chance


def test_larger_inputs_get_more_ranges(spark, rows, expected, tokenizer_file, monkeypatch):
    monkeypatch.setattr(sp, "RANGE_BYTES", 10_000)
    packed = sp.pack_similar(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file, END, 512)
    found = packed.withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found}) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert joined([(r.doc_id, r.start, np.frombuffer(r["ids"], "<u4").tolist()) for r in found]) == expected
