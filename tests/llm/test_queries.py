"""The ready-made runs over a small folder of tables, with every digest and id computed apart from the library."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from texts import prose
from tokenizers import Tokenizer

from creditlens.llm import queries

LINE = "A line that several documents share"
ITEMS = [(i, prose(500 + i, 14)) for i in range(12)] + [(12, "só few")]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rows = [(i, f"{prose(i, 30)}\n  {LINE.upper() if i % 2 else LINE}\t\n{ITEMS[i % 12][1] if i % 3 == 0 else 'short'}\n{prose(900 + i, 5)}") for i in range(40)]
    return rows + [(40, None), (41, ""), (42, "two words Só, FEW!"), (43, LINE), (44, "é 文字 🙂 2024\0 we\nin 2024 we"), (45, prose(3, 9000))]


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    pages = [(i, f"http://x/{i}", None if i == 3 else f"<p>{prose(i % 4, 200 if i % 2 else 5)}é</p>") for i in range(12)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 46, 2)]
    for name, rows, schema in (("documents", docs, "doc_id long, text string"), ("benchmark", ITEMS, "item_id long, text string"),
                               ("pages", pages, "page_id long, url string, html string"), ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_benchmark_passages(spark, folder, docs):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, text in docs:
        own, hit, items = words(text), set(), set()
        for item, passage in ITEMS:
            w = words(passage)
            size = min(10, len(w))
            windows = {tuple(w[a:a + size]) for a in range(len(w) - size + 1)}
            for a in range(len(own) - size + 1):
                if tuple(own[a:a + size]) in windows:
                    hit |= set(range(a, a + size))
                    items.add(str(item))
        want[i] = (len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in queries.benchmark_passages(spark, folder).collect()} == want
    assert sum(w[4] for w in want.values()) == 15


def test_repeated_lines(spark, folder, docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert {r[0]: tuple(r)[1:] for r in queries.documents_without_repeated_lines(spark, folder).collect()} == want
    assert want[43][1] == 0 and want[5][1] == 1


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    want = {}
    for i, payload in pages.items():
        last = max(j for j, other in pages.items() if other == payload)
        revisit = len(payload) >= 1000 and last != i
        want[i] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None)
    assert {r[0]: tuple(r)[1:5] for r in queries.archived_pages(spark, folder).collect()} == want
    assert {w[2] for w in want.values()} == {"revisit", "response"}


def test_documents_in_similar_sequences(spark, folder, docs, tokenizer_file):
    tokenizer, pieces, sequences = Tokenizer.from_file(tokenizer_file), defaultdict(list), defaultdict(list)
    for r in queries.documents_in_similar_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in docs:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for r in sorted(pieces.pop(i), key=lambda r: r.start):
            own = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(own), len(ids))
            at += r.length
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096


@pytest.mark.parametrize("run, folds, held_out", [(queries.document_quality, 5, 0), (queries.document_toxicity, 4, 2)])
def test_held_out_documents(spark, folder, docs, run, folds, held_out):
    found = {r.doc_id: r for r in run(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % folds == held_out for i, _ in docs}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())


def test_similar_documents_lie_together(spark, tokenizer_file, tmp_path):
    # Ten subjects with words of their own, in mixed order: most sequences should hold few subjects.
    r = random.Random(4)
    subject = lambda s: [f"{a}{b}" for a in prose(s, 6).split(" ") for b in "abcdefgh"]
    rows = [(i, " ".join(r.choices(subject(i % 10), k=400))) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    members = defaultdict(set)
    for p in queries.documents_in_similar_sequences(spark, str(tmp_path)).collect():
        members[p.sequence_id].add(p.doc_id % 10)
    assert sum(map(len, members.values())) / len(members) < 3
