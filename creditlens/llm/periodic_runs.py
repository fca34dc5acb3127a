"""Find and collapse runs of words that repeat with a period, such as one phrase written many times over.

Texts are compressed to a grammar first: Re-Pair replaces frequent pairs of neighbouring symbols by a new symbol, round
after round.  A run lies within some symbol and crosses the boundary between its two halves, or crosses a boundary
between symbols that were left over.  So each boundary of the grammar is examined once, and what is found there holds
wherever the symbol was derived.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import mix, slices, split

_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_SLICE_BYTES = 1 << 20
# Rounds of pair replacement end when fewer than one symbol in this many was replaced.
_LEAST_GAIN = 100
MIN_WORDS, MIN_PERIODS = 6, 4


class Grammar(NamedTuple):
    """Boundaries to examine, each within words ``begin`` to ``end``, and all places where its symbol was derived."""

    begin: np.ndarray
    boundary: np.ndarray
    end: np.ndarray
    symbol: np.ndarray  # number of a boundary, for each derived place
    place: np.ndarray  # where the boundary's ``begin`` lies there


def _chosen(weight: np.ndarray) -> np.ndarray:
    """Pairs to replace: those that outweigh the pairs they overlap, and every second one where a symbol repeats."""
    n = len(weight)
    before, after = np.concatenate([[0], weight[:-1]]), np.concatenate([weight[1:], [0]])
    run = np.maximum.accumulate(np.where(weight != before, np.arange(n), 0))  # where equal weights began
    return np.flatnonzero((weight > 0) & (weight >= before) & (weight >= after) & ((np.arange(n) - run) % 2 == 0))


def compressed(words: np.ndarray, first: np.ndarray) -> Grammar:
    """Re-Pair over all texts at once; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""
    n = len(words)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    symbols, at = pd.factorize(words)[0], np.arange(n)
    count, boundaries, places = int(symbols.max(initial=-1)) + 1, [], []
    numbered = 0
    while len(symbols) > 1:
        pairs = symbols[:-1] * count + symbols[1:]
        codes, distinct = pd.factorize(pairs)
        often = np.bincount(codes)
        # The most frequent pair goes first; among equally frequent ones, that which was met first.
        weight = np.where(often > 1, often * len(distinct) - np.arange(len(distinct)), 0)[codes]
        weight[text[at[1:]] != text[at[:-1]]] = 0
        chosen = _chosen(weight)
        if len(chosen) * _LEAST_GAIN < len(symbols):
            break
        rule, example = np.unique(codes[chosen], return_index=True)
        number = np.empty(len(distinct), np.int64)
        number[rule] = np.arange(len(rule))
        ends = np.append(at[1:], n)
        example = chosen[example]
        boundaries.append((at[example], at[example + 1], ends[example + 1]))
        places.append((numbered + number[codes[chosen]], at[chosen]))
        numbered += len(rule)
        symbols[chosen] = count + number[codes[chosen]]
        count += len(rule)
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        symbols, at = symbols[left], at[left]
    between = at[1:][text[at[1:]] == text[at[:-1]]] if n else at
    boundaries.append((first[text[between]], between, first[text[between] + 1]))
    places.append((numbered + np.arange(len(between)), first[text[between]]))
    return Grammar(*map(np.concatenate, zip(*boundaries)), *map(np.concatenate, zip(*places)))


def _levels(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of 1, 2, 4, ... words from each position on."""
    levels = [words]
    while 2 << (len(levels) - 1) <= longest:
        width, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(mix(last[:-width] * _STEP + last[width:]))
    return levels


def _next(hashes: np.ndarray) -> np.ndarray:
    """Distance to the next equal hash, 0 without one."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), np.int64)
    out[order[:-1][same]] = order[1:][same] - order[:-1][same]
    return out


def _crossing(levels: list[np.ndarray], g: Grammar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Boundary, begin, end and period of the runs that cross each boundary within its symbol.

    Where ``width`` words recur next after ``q`` words, with q at most ``width``, q is the least period there.  A run with
    a period above half of ``width`` holds such words at one of a few places around the boundary.
    """
    found = []
    for level, hashes in enumerate(levels):
        width = 1 << level
        after = _next(hashes)
        after[(after > width) | (2 * after <= width)] = 0
        for back in {0, width // 2, width, width + width // 2, 2 * width}:
            i = g.boundary - back
            some = np.flatnonzero((i >= g.begin) & (i < len(after)))
            some = some[after[i[some]] > 0]
            q = after[i[some]]
            inside = i[some] + q + width <= g.end[some]
            found.append((some[inside], i[some][inside], q[inside]))
    boundary, a, q = map(np.concatenate, zip(*found))
    a, end = a.copy(), a + q
    begins, ends = g.begin[boundary], g.end[boundary]
    for level in reversed(range(len(levels))):  # as far as words q apart are equal
        width, hashes = 1 << level, levels[level]
        fits = np.flatnonzero(end + width <= ends)
        fits = fits[hashes[end[fits]] == hashes[end[fits] - q[fits]]]
        end[fits] += width
        fits = np.flatnonzero(a - width >= begins)
        fits = fits[hashes[a[fits] - width] == hashes[a[fits] - width + q[fits]]]
        a[fits] -= width
    good = (end - a >= np.maximum(MIN_WORDS, MIN_PERIODS * q)) & (a < g.boundary[boundary]) & (end > g.boundary[boundary])
    return boundary[good], a[good], end[good], q[good]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and period of all maximal runs in the texts, sorted by begin and period."""
    g = compressed(words, first)
    boundary, begin, end, period = _crossing(_levels(words, int(np.diff(first).max(initial=1))), g)
    # To every place where the boundary's symbol was derived.
    order = np.argsort(g.symbol, kind="stable")
    where = np.searchsorted(g.symbol[order], np.arange(len(g.boundary) + 1))
    copies = (where[1:] - where[:-1])[boundary]
    row = np.repeat(np.arange(len(boundary)), copies)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
    shift = g.place[order[where[boundary[row]] + nth]] - g.begin[boundary[row]]
    begin, end, period = begin[row] + shift, end[row] + shift, period[row]
    # Of runs with one period, those inside another go.
    order = np.lexsort((-end, begin, period))
    begin, end, period = begin[order], end[order], period[order]
    reach = period * (len(words) + 1) + end
    maximal = np.ones(len(end), bool)
    maximal[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    begin, end, period = begin[maximal], end[maximal], period[maximal]
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def _may_repeat(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts that may hold a run: in one, at least four pairs of words in a row have occurred before."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(words) < MIN_WORDS:
        return np.empty(0, np.int64)
    pairs = mix((words[:-1] * _STEP + words[1:]) * _STEP + text[:-1].astype(np.uint64))
    again = pd.Series(pairs).duplicated().to_numpy() & (text[1:] == text[:-1])
    return np.unique(text[:-4][again[:-3] & again[1:-2] & again[2:-1] & again[3:]])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(pc.fill_null(batch.column("text"), ""), _SLICE_BYTES):
            words = split(texts, lower=False)
            sizes = np.diff(words.first)
            some = _may_repeat(words.hashes, words.first)
            # The words of texts that may hold runs, one text after another.
            first = np.concatenate([[0], np.cumsum(sizes[some])])
            own = np.arange(first[-1]) + np.repeat(words.first[some] - first[:-1], sizes[some])
            begin, end, period = find_runs(words.hashes[own], first)
            change = np.bincount(begin + period, minlength=len(own) + 1) - np.bincount(end, minlength=len(own) + 1)
            stays = np.cumsum(change)[:len(own)] == 0
            out = [b" ".join(t.split()) for t in texts.cast(pa.binary()).to_pylist()]
            for i, a, b in zip(some.tolist(), first[:-1].tolist(), first[1:].tolist()):
                if not stays[a:b].all():
                    out[i] = b" ".join(compress(texts[i].as_py().encode().split(), stays[a:b].tolist()))
            text = np.searchsorted(first, begin, "right") - 1
            counts = np.zeros(len(texts), np.int64)
            counts[some] = np.bincount(text, minlength=len(some))
            runs = pa.StructArray.from_arrays([pa.array(begin - first[text]), pa.array(end - begin), pa.array(period)], ["start", "length", "period"])
            rows = batch.slice(start, len(texts))
            result = {n: rows.column(n) for n in batch.schema.names}
            result["text"] = pa.array(out, pa.binary()).cast(pa.string())
            result["runs"] = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), runs)
            yield pa.RecordBatch.from_pydict(result)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` and with ``text`` cut down to the first period of each run.

    Words are what white space separates, compared as written.  A run is a stretch of words in which those ``period``
    apart are equal, for the least such period, that holds at least 4 periods and 6 words and can't be extended.  ``runs``
    lists ``start`` (number of its first word), ``length`` and ``period``, sorted by start and period.  ``text`` becomes
    the other words, one space between them; a null or blank text becomes empty.  Rows are independent of each other;
    a column named ``runs`` is replaced.
    """
    documents = documents.drop("runs")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(_collapse, f"{schema}, runs array<struct<start: bigint, length: bigint, period: bigint>>")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most periods, and digests of all runs and of the text left."""
    found = collapse_runs(documents.select("doc_id", "text"))
    longer = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.aggregate("runs", none, longer)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
