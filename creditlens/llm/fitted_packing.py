"""Pack documents into id matrices with as little padding as possible, keeping documents whole where they fit.

Tasks tokenize their documents and pack them a few million tokens at a time by best fit decreasing: each document,
longest first, goes to the sequence with the least room that still holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm import words as w
from creditlens.llm.tokens import TextEncoder, read_tokenizer, with_end

# Tokens packed together: enough for a good fit, few enough for a task's memory.
PACKED_TOGETHER = 4 << 20


class Capacities:
    """Open sequences by the room they have left, in a segment tree over all possible amounts of room."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self._open[room].append(sequence)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``needed``, and its room."""
        node, count = needed + self._leaves, self._count
        while not count[node]:
            while node & 1:  # nothing in or right of this subtree under its parent: go up
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self._leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Items of each sequence, given the items' lengths (1 to ``size``)."""
    sequences: list[list[int]] = []
    room_left = Capacities(size)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        sequence, room = room_left.take(length) or (len(sequences), size)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(item)
        if room > length:
            room_left.add(sequence, room - length)
    return sequences


def _pack(docs: pa.Array, counts: np.ndarray, ids: np.ndarray, size: int, id_type: type) -> pa.RecordBatch:
    """Rows of packed sequences from documents that lie in a row."""
    pieces = -(-counts // size)  # an overlong document becomes full sequences and a rest
    doc = np.repeat(np.arange(len(counts)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
    length = np.minimum(counts[doc] - start, size)
    begin = (np.cumsum(counts) - counts)[doc] + start
    sequences = best_fit_decreasing(length, size)
    order = np.array([i for s in sequences for i in s])
    first = np.concatenate([[0], np.cumsum([len(s) for s in sequences])]).astype(np.int32)
    ids = ids.astype(id_type)
    rows, ends = [], []
    for s in sequences:
        row = np.concatenate([ids[begin[i]:begin[i] + length[i]] for i in s])
        rows.append(row.tobytes())
        ends.append(np.concatenate([[0], np.cumsum(length[s])]).astype(np.int32))
    lists = lambda values: pa.ListArray.from_arrays(pa.array(first), values)
    return pa.RecordBatch.from_arrays(
        [pa.array([int(e[-1]) for e in ends], pa.int32()), pa.array(rows, pa.binary()), pa.array(ends, pa.list_(pa.int32())),
         lists(docs.take(pa.array(doc[order]))), lists(pa.array(start[order]))],
        ["n_tokens", "ids", "cumulative_lengths", "doc_ids", "starts"])


def _packer(definition: str, end_id: int, size: int, id_type: type):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, docs, counts, ids = TextEncoder.of(definition), [], [], []
        for batch in batches:
            for i, part in w.slices(batch.column("text"), 8 << 20):
                new, each = with_end(*encoder.encode(part), end_id)
                docs.append(batch.column("doc_id").slice(i, len(part)))
                counts.append(each)
                ids.append(new)
                if sum(map(len, ids)) >= PACKED_TOGETHER:
                    yield _pack(pa.concat_arrays(docs), np.concatenate(counts), np.concatenate(ids), size, id_type)
                    docs, counts, ids = [], [], []
        if docs:
            yield _pack(pa.concat_arrays(docs), np.concatenate(counts), np.concatenate(ids), size, id_type)

    return pack


def pack_fitted(documents: DataFrame, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """Token ids of ``documents`` (``doc_id``, ``text``) packed into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer's JSON file; ``end_id`` follows each document.  A document of at most
    ``size`` tokens stays in one piece; a longer one becomes full sequences and a rest.  Returns one row per sequence:
    ``sequence_id``, ``n_tokens``, ``ids`` (little-endian, unsigned, 16-bit if all ids fit, else 32-bit),
    ``cumulative_lengths`` (0 and the end of each segment), ``doc_ids`` and ``starts`` (each segment's document and its tokens
    before the segment) and ``position_resets`` (where positions start again at 0).  ``matrices`` makes padded matrices of
    such rows.  Null and empty texts have just ``end_id``; rows that repeat a ``doc_id`` are packed each on its own.
    """
    definition = read_tokenizer(tokenizer)
    largest = max(TextEncoder.of(definition).largest_id, end_id)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text")
            .mapInArrow(_packer(definition, end_id, size, np.uint16 if largest < 1 << 16 else np.uint32),
                        f"n_tokens int, ids binary, cumulative_lengths array<int>, doc_ids array<{id_type}>, starts array<bigint>")
            .select(F.monotonically_increasing_id().alias("sequence_id"), "*",
                    F.slice("cumulative_lengths", 1, F.size("cumulative_lengths") - 1).alias("position_resets")))


def matrices(rows: pa.Table, size: int, pad_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Padded matrices of token ids and of positions, which restart with each segment."""
    ids = np.full((len(rows), size), pad_id, np.uint32)
    positions = np.zeros((len(rows), size), np.int32)
    for i, (data, ends) in enumerate(zip(rows.column("ids").to_pylist(), rows.column("cumulative_lengths").to_pylist())):
        n = ends[-1]
        ids[i, :n] = np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.uint32)
        positions[i, :n] = np.arange(n) - np.repeat(ends[:-1], np.diff(ends))
    return ids, positions
