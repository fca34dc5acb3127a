"""Pack documents into training sequences so that similar documents share a sequence.

A document's hashed bag of words is projected to a few dimensions.  A Hilbert curve through that space puts documents
that lie close together next to each other; Spark sorts the documents along it into ranges, and each task fills
sequences with the documents of its range in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm import words as w
from creditlens.llm.tokens import TextEncoder, read_tokenizer, with_end

DIMENSIONS, BITS = 3, 12
# Bytes of text in each range of the curve when the session's usual number of shuffle partitions would make larger ones.
RANGE_BYTES = 128 << 20


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (one row each, coordinates of ``bits`` bits)."""
    x = points.T.astype(np.int64)  # a copy; one row per dimension
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrorings of the enclosing cells
        low = (1 << level) - 1
        for i in range(n):
            upper = (x[i] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def _curve(texts: pa.Array) -> pa.Array:
    keys = [np.empty(0, np.int64)]
    for _, part in w.slices(pc.fill_null(texts, "")):
        words = w.split(part)
        filled = np.flatnonzero(np.diff(words.first))
        vectors = np.zeros((len(part), DIMENSIONS))
        for i in range(DIMENSIONS if len(filled) else 0):  # each word's hash holds its coordinates
            value = (words.hashes >> np.uint64(20 * i) & np.uint64(0xFFFFF)).astype(np.float64) - 0x7FFFF
            vectors[filled, i] = np.add.reduceat(value, words.first[filled])
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        keys.append(hilbert_key(np.clip((vectors + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1), BITS))
    return pa.array(np.concatenate(keys))


def _cut(doc_ids: pa.Array, start: np.ndarray, length: np.ndarray, total: np.ndarray, ids: np.ndarray, marks: np.ndarray,
         first_sequence: int) -> pa.RecordBatch:
    """Pieces of documents that lie in a row, cut where sequences begin (``marks``, with the end of the last one)."""
    begins = np.concatenate([[0], np.cumsum(length)])
    cuts = np.union1d(begins[begins <= marks[-1]], marks)
    at, sizes = cuts[:-1], np.diff(cuts)
    doc = np.searchsorted(begins, at, "right") - 1
    sequence = np.searchsorted(marks, at, "right") - 1
    pieces = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(ids)])
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(doc)), pa.array(start[doc] + at - begins[doc]), pa.array(sizes), pieces, pa.array(total[doc]),
         pa.array(first_sequence + sequence), pa.array(at - marks[sequence])],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def _fill(definition: str, end_id: int, size: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = TextEncoder.of(definition), TaskContext.get().partitionId() << 36
        docs, ids = None, np.empty(0, np.uint32)  # documents of the sequence that is still open
        start = length = total = np.empty(0, np.int64)
        for batch in batches:
            for i, part in w.slices(batch.column("text"), 8 << 20):
                new_ids, counts = with_end(*encoder.encode(part), end_id)
                new_docs = batch.column("doc_id").slice(i, len(part))
                docs = new_docs if docs is None else pa.concat_arrays([docs, new_docs])
                start, length = np.concatenate([start, np.zeros_like(counts)]), np.concatenate([length, counts])
                total, ids = np.concatenate([total, counts]), np.concatenate([ids, new_ids])
                full = len(ids) // size
                if full:
                    yield _cut(docs, start, length, total, ids, np.arange(full + 1) * size, sequence)
                    sequence += full
                    ends = np.cumsum(length)
                    left = int(np.searchsorted(ends, full * size, "right"))  # the first document not yet used up
                    used = full * size - (ends[left] - length[left]) if left < len(ends) else 0
                    docs, start, length, total, ids = docs.slice(left), start[left:].copy(), length[left:].copy(), total[left:], ids[full * size:]
                    if len(start):
                        start[0] += used
                        length[0] -= used
        if len(ids):  # the rest fills sequences whose sizes are powers of two, which need no padding
            powers = [1 << b for b in reversed(range(len(ids).bit_length())) if len(ids) >> b & 1]
            yield _cut(docs, start, length, total, ids, np.concatenate([[0], np.cumsum(powers)]), sequence)

    return fill


def pack_similar(documents: DataFrame, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pack the tokens of ``documents`` (``doc_id``, ``text``) into sequences of ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer's JSON file; ``end_id`` follows each document.  Documents are cut where a
    sequence is full.  The rest of each task's range, less than one sequence, fills shorter ones whose sizes are powers
    of two.  Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).  Null and
    empty texts have just ``end_id``.  Rows that repeat a ``doc_id`` are packed each on its own.  Copies of one text
    share a place on the curve, where ``doc_id`` orders them, so any number of them spreads over tasks.
    """
    curve = F.arrow_udf(_curve, "bigint")
    along = documents.select("doc_id", "text").withColumn("curve", curve("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    ranges = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    usual = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Without a number, Spark merges small ranges at run time.
    number = [ranges] if ranges > usual else []
    return (along.repartitionByRange(*number, "curve", "doc_id").sortWithinPartitions("curve", "doc_id", F.xxhash64("text")).select("doc_id", "text")
            .mapInArrow(_fill(read_tokenizer(tokenizer), end_id, size),
                        f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"))
