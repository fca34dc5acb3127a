"""Remove passages that a document shares with earlier documents, to the byte.

The method is that of building a suffix array by bucket-pointer refinement, stopped at the depth of the shortest
passage.  A bucket holds positions whose next bytes are equal.  The buckets of 8 bytes are refined by the identifiers
that hold at later offsets: two neighbouring identifiers of 8 bytes make one of 16, two of these one of 32, and so on.
Identifiers are hashes, so a task refines its own documents alone, and only buckets that several documents share
have to meet:

1. Every stretch of ``length`` bytes has its least 16-byte bucket; neighbouring stretches with the same one are a piece.
   Sorted by bucket, all but the first document of equal pieces lose them.
2. Where a bucket holds different pieces, their bytes meet and are refined to full depth.
3. Buckets of very many pieces are refined in parts; one position per part and full-depth bucket is compared once more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import mix, offsets, slices
from creditlens.operators.lineage import checkpoint_dir

_BUCKET_BYTES, _STEP = 16, np.uint64(0xC2B2AE3D27D4EB4F)
# Texts that a task refines at once: small arrays stay in the processor's cache.
_SLICE_BYTES = 1 << 19
# Bytes of pieces that are refined at once.
_PART_BYTES = 4 << 20
# Column that takes the pieces to remove to the rows of their document.
_OWN = "pieces_to_remove"


class Stretches(NamedTuple):
    """All stretches of ``length`` bytes within texts, and the pieces they form."""

    at: np.ndarray  # first byte of each text and the end of the last
    ids: np.ndarray  # full-depth bucket from each byte on, even where it reaches into the next text
    first: np.ndarray  # first stretch of each piece
    last: np.ndarray  # last stretch of each piece
    text: np.ndarray  # text of each piece
    buckets: np.ndarray  # 16-byte bucket of each piece
    pieces: np.ndarray  # identifier of each piece's bytes


def _refine(ids: np.ndarray, later: int, n: int) -> np.ndarray:
    """Identifiers of the first ``n`` positions and what follows ``later`` bytes after them."""
    return mix(ids[:n] * _STEP + ids[later:later + n])


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` neighbouring values."""
    done = 1
    while done * 2 <= span:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (span - done)], values[span - done:])


def _stretches(texts: pa.Array, length: int) -> Stretches:
    at = offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    n = len(data) - length + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return Stretches(at, np.empty(0, np.uint64), none, none, none, none, none)
    ids = mix(np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), 0, (1,)))
    depth = 8
    while depth * 2 <= length:
        ids = _refine(ids, depth, len(ids) - depth)
        depth *= 2
        if depth == _BUCKET_BYTES:
            least = _least(ids, length - depth + 1)
    if depth < length:
        ids = _refine(ids, length - depth, n)
    edge = np.zeros(n + 1, bool)
    edge[0] = edge[n] = True
    edge[1:n] = least[1:] != least[:-1]
    edge[at[at < n]] = True
    first = np.flatnonzero(edge)
    # Longer runs, as in a repeated character, are cut, so that the first and last stretch of a piece cover it.
    extra = np.diff(first) > length
    if extra.any():
        cuts = [np.arange(a, b, length) for a, b in zip(first[:-1][extra], first[1:][extra])]
        first = np.unique(np.concatenate([first, *cuts]))
    first, last = first[:-1], first[1:] - 1
    text = np.searchsorted(at, first, "right") - 1
    last = np.minimum(last, at[text + 1] - length)  # what would reach into the next text is none
    inside = last >= first
    first, last, text = first[inside], last[inside], text[inside]
    pieces = mix((ids[first] + (last - first).astype(np.uint64)) * _STEP + ids[last])
    return Stretches(at, ids, first, last, text, least[first].view(np.int64), pieces.view(np.int64))


def _places(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``begin[i]`` and the ``sizes[i] - 1`` numbers after it, for all i in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - sizes), sizes)


def _pieces(length: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("place").to_numpy()
            for start, texts in slices(batch.column("text"), _SLICE_BYTES):
                s = _stretches(texts, length)
                yield pa.RecordBatch.from_arrays([pa.array(s.buckets), pa.array(s.pieces), pa.array(ids[start + s.text])],
                                                 ["bucket", "piece", "place"])

    return pieces


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces that earlier documents hold, and the first of each piece in a bucket of different ones (``is_open``).

    Rows come sorted by bucket, piece and document.  A bucket at an end of the partition may go on in the next one, so
    its first pieces are open too.
    """
    schema = pa.schema([("place", pa.int64()), ("piece", pa.int64()), ("is_open", pa.bool_())])
    bucket = piece = document = held = None
    for batch in batches:
        b, p, d = (batch.column(c).to_numpy() for c in ("bucket", "piece", "place"))
        if not len(b):
            continue
        new_bucket, new_piece = np.empty(len(b), bool), np.empty(len(b), bool)
        new_bucket[1:], new_piece[1:] = b[1:] != b[:-1], p[1:] != p[:-1]
        new_bucket[0] = bucket is not None and b[0] != bucket
        new_piece[0] = bucket is None or p[0] != piece
        new_piece |= new_bucket
        heads = np.flatnonzero(new_piece)
        firsts = np.concatenate([[d[0] if document is None else document], d[heads]])
        gone = np.flatnonzero(d > firsts[np.cumsum(new_piece)])
        is_open = ~new_bucket[heads]
        if held and len(heads):
            if is_open[0]:
                yield pa.RecordBatch.from_pylist([held], schema)
            held = None
        is_open[:-1] |= ~new_bucket[heads[1:]]
        if len(heads) and not is_open[-1]:
            held = {"place": int(d[heads[-1]]), "piece": int(p[heads[-1]]), "is_open": True}
        rows = np.concatenate([gone, heads[is_open]])
        yield pa.RecordBatch.from_arrays([pa.array(d[rows]), pa.array(p[rows]), pa.array(np.arange(len(rows)) >= len(gone))], schema=schema)
        bucket, piece, document = b[-1], p[-1], firsts[-1]
    if held:
        yield pa.RecordBatch.from_pylist([held], schema)


def _listed(lists: pa.Array, start: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in a slice of lists, and which list each is from."""
    part = lists.slice(start, size)
    sizes = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
    return part.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(size), sizes)


def _within(ids: np.ndarray, texts: np.ndarray, listed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether the list of its text holds each identifier."""
    own = lambda x, t: mix(x.view(np.uint64) + t.astype(np.uint64) * _STEP)
    return pd.Series(own(ids, texts)).isin(own(*listed)).to_numpy()


def _open_texts(length: int):
    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").to_numpy()
            for start, texts in slices(batch.column("text"), _SLICE_BYTES):
                s = _stretches(texts, length)
                wanted = np.flatnonzero(_within(s.pieces, s.text, _listed(batch.column("pieces"), start, len(texts))))
                sizes = s.last[wanted] - s.first[wanted] + length
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets(texts)[0]:]
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                found = pa.Array.from_buffers(pa.binary(), len(wanted), [None, pa.py_buffer(ends), pa.py_buffer(data[_places(s.first[wanted], sizes)])])
                yield pa.RecordBatch.from_arrays([pa.array(s.buckets[wanted]), found, pa.array(places[start + s.text[wanted]])],
                                                 ["bucket", "bytes", "place"])

    return texts_of


def _deepen(length: int, part_bytes: int):
    """Full-depth buckets of pieces that share a 16-byte bucket: stretches that earlier documents hold.

    Rows come sorted by bucket and are refined in parts.  As the first and last bucket of a part may go on in another
    one, the first document of each of their full-depth buckets is returned as well (``is_open``).
    """
    def part(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        bucket, place = rows["bucket"].to_numpy(), rows["place"].to_numpy()
        s = _stretches(rows["bytes"].chunk(0), length)
        sizes = s.last - s.first + 1
        row = np.repeat(s.text, sizes)
        ids, d, b = s.ids[_places(s.first, sizes)].view(np.int64), place[row], bucket[row]
        order = np.lexsort((d, ids, b))
        ids, d, b = ids[order], d[order], b[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (b[1:] != b[:-1])
        gone = d > d[new][np.cumsum(new) - 1]
        is_open = new & ((b == bucket[0]) | (b == bucket[-1]))
        keep = np.flatnonzero(gone | is_open)
        return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (b, ids, d, is_open)], ["bucket", "piece", "place", "is_open"])

    def deepen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= part_bytes:
                yield part(held)
                held, size = [], 0
        if held:
            yield part(held)

    return deepen


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text"), _SLICE_BYTES):
                listed = _listed(batch.column(_OWN), start, len(texts))
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets(texts)[0]:offsets(texts)[-1]]
                at = offsets(texts) - offsets(texts)[0]
                change = np.zeros(len(data) + 1, np.int64)
                if len(listed[0]):
                    s = _stretches(texts, length)
                    sizes = s.last - s.first + 1
                    whole = _within(s.pieces, s.text, listed)
                    # Single stretches can only be listed where their piece isn't.
                    rest = np.flatnonzero(~whole & np.isin(s.text, listed[1]))
                    single = _places(s.first[rest], sizes[rest])
                    single = single[_within(s.ids[single], np.repeat(s.text[rest], sizes[rest]), listed)]
                    np.add.at(change, np.concatenate([s.first[whole], single]), 1)
                    np.add.at(change, np.concatenate([s.last[whole], single]) + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
                cut = np.unique(at[(at > 0) & (at < len(data))])
                cut = cut[gone[cut] & gone[cut - 1]]  # runs that end with their text
                begin = np.sort(np.concatenate([np.flatnonzero(edges == 1), cut]))
                end = np.sort(np.concatenate([np.flatnonzero(edges == -1), cut]))
                text = np.searchsorted(at, begin, "right") - 1
                spans = pa.ListArray.from_arrays(np.searchsorted(begin, at).astype(np.int32), pa.StructArray.from_arrays(
                    [pa.array(begin - at[text]), pa.array(end - at[text])], ["begin", "end"]))
                left = np.concatenate([[0], np.cumsum(~gone)])[at]
                kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])
                rows = batch.slice(start, len(texts))
                out = {n: rows.column(n) for n in batch.schema.names if n not in (_OWN, "text")}
                yield pa.RecordBatch.from_pydict(out | {"n_bytes": pa.array(np.diff(at)), "removed": spans, "kept": kept})

    return remove


def without_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """``documents`` (``doc_id``, a whole number, and ``text``) without the bytes that lie in a passage of at least
    ``length`` bytes (32 or more) which also starts in a document with a smaller ``doc_id``.

    Passages are looked up in the texts as given, not in what is left of them, and never cross documents.  Returns every
    row with its columns but ``text``, and ``n_bytes`` (of the whole text in UTF-8), ``removed`` (first byte and end of
    each removed run) and ``kept`` (the other bytes in a row; a cut may fall inside a character); columns of these names
    are replaced.  A null text is empty.  Rows with the same ``doc_id`` are one document and take nothing from each
    other; a null ``doc_id`` comes before all others.
    """
    if length < 2 * _BUCKET_BYTES:
        raise ValueError(f"passages must have at least {2 * _BUCKET_BYTES} bytes")
    spark = documents.sparkSession
    folder = f"{checkpoint_dir(spark)}/passages-{uuid.uuid4()}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    texts = documents.select(place.alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges of bucket, piece and document split a bucket that very many documents share.
    pieces = (texts.mapInArrow(_pieces(length), "bucket bigint, piece bigint, place bigint")
              .repartitionByRange("bucket", "piece", "place").sortWithinPartitions("bucket", "piece", "place"))
    met = stored(pieces.mapInArrow(_meet, "place bigint, piece bigint, is_open boolean"), "met")
    lists = lambda rows: rows.groupBy("place").agg(F.collect_list("piece").alias("pieces"))
    deep = (texts.join(lists(met.where("is_open")), "place").mapInArrow(_open_texts(length), "bucket bigint, bytes binary, place bigint")
            .repartitionByRange("bucket", "place").sortWithinPartitions("bucket"))
    deep = stored(deep.mapInArrow(_deepen(length, _PART_BYTES), "bucket bigint, piece bigint, place bigint, is_open boolean"), "deep")
    parts = deep.where("is_open").select("bucket", "piece", "place")
    first = stored(parts.groupBy("bucket", "piece").agg(F.min("place").alias("first")), "first")
    late = parts.join(first, ["bucket", "piece"]).where("place > first")
    gone = met.where("not is_open").select("place", "piece").union(deep.where("not is_open").select("place", "piece")).union(late.select("place", "piece"))
    rows = documents.drop("n_bytes", "removed", "kept", _OWN).withColumn("text", F.coalesce("text", F.lit("")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    gone = lists(gone).select(F.col("place").alias("gone_place"), F.col("pieces").alias(_OWN))
    return rows.join(gone, place == gone["gone_place"], "left").drop(gone["gone_place"]).mapInArrow(
        _remove(length), f"{schema}, n_bytes bigint, removed array<struct<begin: bigint, end: bigint>>, kept binary")
