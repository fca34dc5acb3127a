"""Quality of texts by a generalised additive model with pairwise interactions.

The model adds up one lookup table per feature and a few tables for pairs of features.  Shallow trees fitted in turn,
feature by feature, build the tables on a bounded sample of labelled documents.  Scoring is a lookup per feature and
document in numpy, and every table can be read or plotted to see what the model holds against a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm import words as w
from creditlens.llm.labels import labelled_sample

FEATURES = ("log_bytes", "log_words", "word_bytes", "upper", "digits", "punctuation", "symbols", "exclamations", "bars", "lines",
            "beyond_ascii", "distinct_words", "distinct_runs", "words_with_symbols")
BINS, COARSE_BINS = 32, 8

_CHARACTER_SETS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "punctuation": ".,;:?'\"-()", "symbols": "#$%&*+/<=>@[\\]^_`{}~",
                   "exclamations": "!", "bars": "|", "lines": "\n"}


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; an empty text has 0 everywhere."""
    words = w.split(texts)
    at = w.offsets(texts)
    size, counts = np.diff(at), np.diff(words.first)
    out = np.zeros((len(FEATURES), len(texts)))
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    filled, some = np.flatnonzero(size), np.flatnonzero(counts)
    out[0], out[1], out[2] = np.log1p(size), np.log1p(counts), size / np.maximum(counts, 1)
    masks = {name: np.isin(np.arange(256), list(chars.encode())) for name, chars in _CHARACTER_SETS.items()}
    masks["beyond_ascii"] = np.arange(256) >= 0x80
    for name, mask in masks.items():
        if len(filled):
            out[FEATURES.index(name), filled] = np.add.reduceat(mask[data], (at - at[0])[filled], dtype=np.int64) / size[filled]
    runs = w.rolling(words, 3)
    for i in some:
        a, b = words.first[i], words.first[i + 1]
        out[11, i] = len(np.unique(words.hashes[a:b])) / (b - a)
        out[12, i] = len(np.unique(runs[a:b - 2])) / (b - a - 2) if b - a > 2 else 1
    if len(some):
        out[13, some] = np.add.reduceat((masks["symbols"] | masks["exclamations"])[words.data[words.end - 1]], words.first[:-1][some], dtype=np.int64) / counts[some]
    return out.T


@dataclass
class AdditiveModel:
    """Log-odds as a sum of table entries."""

    edges: list[np.ndarray]  # bounds between each feature's bins
    base: float
    tables: np.ndarray  # features x BINS
    pairs: list[tuple[int, int, np.ndarray]]  # two features and the table over their coarse bins

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        at = self.bins(x)
        odds = np.full(len(x), self.base)
        for table, b in zip(self.tables, at):
            odds += table[b]
        for i, j, table in self.pairs:
            odds += table[_coarse(at[i]), _coarse(at[j])]
        return 1 / (1 + np.exp(-odds))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * COARSE_BINS // BINS


def _tree(gradient: np.ndarray, weight: np.ndarray, penalty: float = 5.0) -> np.ndarray:
    """Values of a tree with up to four leaves over ordered bins, for their sums of gradients and weights."""
    out, parts = np.zeros(len(gradient)), [(0, len(gradient))]
    for _ in range(2):
        halves = []
        for a, b in parts:
            g, h = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            gain = g**2 / (h + penalty) + (g[-1] - g) ** 2 / (h[-1] - h + penalty)
            cut = a + int(np.argmax(gain)) + 1
            halves += [(a, cut), (cut, b)] if cut < b else [(a, b)]
        parts = halves
    for a, b in parts:
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + penalty)
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray, penalty: float = 5.0) -> tuple[float, np.ndarray]:
    """The best tree that cuts a pair's table once along each axis: its gain and values."""
    best, out = 0.0, np.zeros_like(gradient)
    for a in range(1, len(gradient)):
        for b in range(1, len(gradient)):
            corners = [(slice(None, a), slice(None, b)), (slice(None, a), slice(b, None)), (slice(a, None), slice(None, b)), (slice(a, None), slice(b, None))]
            sums = [(gradient[c].sum(), weight[c].sum() + penalty) for c in corners]
            gain = sum(g * g / h for g, h in sums)
            if gain > best:
                best, out = gain, np.zeros_like(gradient)
                for c, (g, h) in zip(corners, sums):
                    out[c] = g / h
    return best, out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 6) -> AdditiveModel:
    """Fit the model to rows ``x`` with labels ``y`` (0 or 1).  Without rows every score is 0.5."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((x.shape[1], BINS)), [])
    if not len(y):
        return model
    at = model.bins(x)
    odds = np.full(len(y), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for table, b in zip(model.tables, at):
            gradient, weight = residual()
            step = rate * _tree(np.bincount(b, gradient, BINS), np.bincount(b, weight, BINS))
            table += step
            odds += step[b]

    cells = lambda i, j: _coarse(at[i]) * COARSE_BINS + _coarse(at[j])
    square = lambda cell, v: np.bincount(cell, v, COARSE_BINS**2).reshape(COARSE_BINS, -1)
    gradient, weight = residual()
    gains = sorted(((_quadrants(square(c := cells(i, j), gradient), square(c, weight))[0], i, j)
                    for i in range(len(at)) for j in range(i)), reverse=True)
    model.pairs += [(i, j, np.zeros((COARSE_BINS, COARSE_BINS))) for _, i, j in gains[:n_pairs]]
    for _ in range(rounds // 5):
        for i, j, table in model.pairs:
            gradient, weight = residual()
            step = rate * _quadrants(square(c := cells(i, j), gradient), square(c, weight))[1]
            table += step
            odds += step.ravel()[c]
    return model


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, part in w.slices(pc.fill_null(batch.column("text"), "")):
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(start, len(part)), pa.array(list(features(part)), pa.list_(pa.float64()))],
                                             ["label", "features"])


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model to about ``max_rows`` labelled documents at most.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with nulls or without a document take no part.
    """
    rows = labelled_sample(documents, labels, max_rows).mapInArrow(_features_of, "label int, features array<double>").toArrow()
    x = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(x, rows.column("label").to_numpy())


def score_quality(texts: DataFrame, model: AdditiveModel) -> DataFrame:
    """``texts`` with a column ``score`` from 0 to 1 (one of that name is replaced); null texts score as empty ones."""
    def of(column: pa.Array) -> pa.Array:
        parts = [model.score(features(part)) for _, part in w.slices(pc.fill_null(column, ""))]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return texts.withColumn("score", F.arrow_udf(of, "double")("text"))
