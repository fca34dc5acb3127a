"""Find passages of benchmark items in training documents by winnowing.

A window is ``span`` consecutive words of an item (all words of a shorter item).  Of the k-grams in a window the one
with the smallest hash is its fingerprint; neighbouring windows mostly share one, so few are kept.  Equal windows have equal
fingerprints, so joining the fingerprints of items and documents meets every shared window.  Each hit is then extended word
by word, and counts if at least a window's length agrees.

Documents are read once.  A bitmap of the benchmark's fingerprints, whose size is fixed whatever the benchmark holds,
travels to the tasks, so that only fingerprints that may match leave them; the join decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm import words as w
from creditlens.operators.lineage import cut_lineage

BITMAP_BITS = 1 << 24

_FINGERPRINT = pa.struct([("at", pa.int32()), ("size", pa.int32()), ("fingerprint", pa.int64()), ("around", pa.list_(pa.int64()))])


def _fingerprints(words: w.Words, size: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the k-grams that are fingerprints of windows of ``size`` words in the ``wanted`` texts."""
    at = w.whole(words, size)
    at = at[wanted[np.searchsorted(words.first, at, "right") - 1]]
    gram = (size + 1) // 2
    grams = w.rolling(words, gram)
    least, place = grams[at], at.copy()
    for i in range(1, size - gram + 1):
        smaller = grams[at + i] < least
        least[smaller], place[smaller] = grams[at + i][smaller], at[smaller] + i
    place = np.unique(place)
    return place, grams[place]


def _around(words: w.Words, place: np.ndarray, size: int, outside: int) -> pa.Array:
    """Hashes of the words in all windows around each fingerprint, with ``outside`` where its text has none."""
    gram = (size + 1) // 2
    text = np.searchsorted(words.first, place, "right") - 1
    at = place[:, None] + np.arange(gram - size, size)
    inside = (at >= words.first[text][:, None]) & (at < words.first[text + 1][:, None])
    hashes = np.where(inside, words.hashes[np.clip(at, 0, max(len(words.hashes) - 1, 0))].view(np.int64), outside)
    return pa.ListArray.from_arrays(np.arange(0, hashes.size + 1, hashes.shape[1], dtype=np.int32), pa.array(hashes.ravel()))


def _by_text(words: w.Words, at: np.ndarray, size: np.ndarray, fingerprints: np.ndarray, around: pa.Array) -> pa.Array:
    """One list of fingerprints per text."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    text = np.searchsorted(words.first, at, "right") - 1
    rows = pa.StructArray.from_arrays(
        [pa.array((at - words.first[text]).astype(np.int32)), pa.array(size[order].astype(np.int32)),
         pa.array(fingerprints[order].view(np.int64)), around.take(pa.array(order))], fields=list(_FINGERPRINT))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first).astype(np.int32)), rows)


def _scan(column: str, sizes: list[int], keep: np.ndarray | None, item_span: int = 0):
    """A task function that replaces ``text`` by its number of words and its fingerprints.

    For documents, ``sizes`` are the window sizes to look for and ``keep`` is the bitmap of wanted fingerprints.  For
    items, ``item_span`` is given and each item has windows of one size only.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for start, part in w.slices(texts):
                words = w.split(part, w.ALPHANUMERIC)
                counts = np.diff(words.first)
                found, around = [], []
                for size in sizes:
                    wanted = np.minimum(counts, item_span) == size if keep is None else np.ones(len(counts), bool)
                    at, fingerprints = _fingerprints(words, size, wanted)
                    if keep is not None:
                        bit = fingerprints & np.uint64(BITMAP_BITS - 1)
                        good = (keep[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                        at, fingerprints = at[good], fingerprints[good]
                    found.append((at, np.full(len(at), size), fingerprints))
                    # What lies outside an item never equals what lies outside a document.
                    around.append(_around(words, at, size, -1 if keep is None else -2))
                windows = _by_text(words, *map(np.concatenate, zip(*found)), pa.concat_arrays(around))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(column).slice(start, len(part)), pa.array(counts), windows],
                    [column, "n_words", "windows"])

    return scan


_WINDOWS_TYPE = "array<struct<at: int, size: int, fingerprint: bigint, around: array<bigint>>>"


def _extended() -> Column:
    """The run of equal words that holds a hit, if it has a window's length at least: its first word and its length."""
    gram = F.expr("int((size + 1) div 2)")
    equal = F.zip_with("around", "item_around", lambda a, b: a == b)
    beside = F.col("size") - gram
    agreeing = lambda side: F.coalesce(F.nullif(F.array_position(side, False), F.lit(0)) - 1, beside).cast("int")  # before the first that differs
    before, after = agreeing(F.reverse(F.slice(equal, 1, beside))), agreeing(F.slice(equal, F.col("size") + 1, beside))
    whole = ~F.array_contains(F.slice(equal, beside + 1, gram), False) & (before + gram + after >= F.col("size"))
    return F.when(whole, F.struct((F.col("at") - before).alias("at"), (before + gram + after).alias("size")))


def _bitmap(windows: DataFrame) -> np.ndarray:
    """The bitmap of fingerprints: at most BITMAP_BITS / 64 rows reach the driver."""
    bit = F.col("fingerprint").bitwiseAND(F.lit(BITMAP_BITS - 1))
    rows = (windows.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(fingerprint & 63 as int))").alias("bits"))
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(BITMAP_BITS // 64, np.uint64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Benchmark passages in ``documents`` (``doc_id``, ``text``), looked up in ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any passage), ``items`` (distinct item ids with a passage in the
    document) and ``spans`` (first word and number of words of each matching window).  Null and empty texts have no
    words and match nothing; items without words are never found; items that repeat an id count as one; an empty
    benchmark leaves every document clean.  Other columns of the inputs are ignored.
    """
    items = (benchmark.select("item_id", "text")
             .mapInArrow(_scan("item_id", list(range(1, span + 1)), None, span),
                         f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, n_words bigint, windows {_WINDOWS_TYPE}")
             .select("item_id", F.inline("windows")))
    # Written before the join, so that Spark can split the join of a passage that very many documents hold.
    windows = cut_lineage(items.groupBy("size", "fingerprint", F.col("around").alias("item_around")).agg(F.collect_set("item_id").alias("items")))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most ``span`` rows
    scanned = (documents.select("doc_id", "text")
               .mapInArrow(_scan("doc_id", sizes or [span], _bitmap(items)),
                           f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, windows {_WINDOWS_TYPE}")
               .withColumn("row", F.monotonically_increasing_id()))
    # A document without fingerprints keeps one row; its own number as the key spreads such rows over all tasks.
    candidates = (scanned.select("row", "doc_id", "n_words", F.explode_outer("windows").alias("window"))
                  .select("row", "doc_id", "n_words", "window.at", F.coalesce("window.size", F.lit(0)).alias("size"),
                          F.coalesce("window.fingerprint", "row").alias("fingerprint"), "window.around"))
    found = candidates.join(windows, ["size", "fingerprint"], "left").withColumn("run", _extended())
    items_found = F.when(F.col("run").isNotNull(), F.col("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["at"] + s["size"]).alias("end"),
                              (a["n"] + F.greatest(s["at"] + s["size"] - F.greatest(a["end"], s["at"]), F.lit(0))).alias("n")),
        lambda a: a["n"])
    return (found.groupBy("row", "doc_id", "n_words")
            .agg(F.sort_array(F.collect_set("run")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set(items_found)))).alias("items"))
            .select("doc_id", "n_words", covered.alias("n_hit"), "items", "spans"))


def without_passages(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark passage, with all their columns.

    Rows are told apart by ``doc_id``: if one of several rows with the same id holds a passage, all of them go.
    """
    found = find_passages(documents, benchmark, span).where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct()
    return documents.join(found, documents["doc_id"].eqNullSafe(found["hit_id"]), "left_anti")
