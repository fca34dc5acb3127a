"""Toxic spans and document scores by a linear-chain conditional random field.

Labels say whether a document is toxic, not which words make it so.  Words that occur in toxic documents far more often
than chance allows label the tokens of a bounded sample; the field learns from these sequences, with each token's word
and its neighbours as features.  Forward and backward messages then give every word's probability of being toxic.  Words
with high ones make up the offending spans, and all of them together give the document's score, which is calibrated on
the labelled sample.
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

FEATURE_BITS = 18
# Texts are tagged in segments side by side; messages start this many words before and after a segment.
SEGMENT, CONTEXT = 256, 24
# Sequences for learning: their length, and the share of those kept that hold no labelled token.
SEQUENCE, PLAIN_SHARE = 48, 0.02


@dataclass
class ToxicityModel:
    weights: np.ndarray  # feature position (this word, the one before, the one after) x hashed word
    base: float  # log-odds of a toxic token without features
    transitions: np.ndarray  # 2 x 2 factors between neighbouring tags
    calibration: tuple[float, float, float]  # log-odds of a document: constant, factor of its evidence, and of its words' number


def _features(words: w.Words) -> np.ndarray:
    """Hashed words; 0 stands for the edge of a text."""
    return (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) | 1


def _evidence(words: w.Words, model: ToxicityModel) -> np.ndarray:
    """Factor by which each word favours the toxic tag."""
    own = _features(words)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    edges = words.first[:-1][np.diff(words.first) > 0]
    before[edges] = 0
    after[words.first[1:][np.diff(words.first) > 0] - 1] = 0
    total = model.weights[0][own] + model.weights[1][before] + model.weights[2][after] + np.float32(model.base)
    return np.exp(np.clip(total, -30, 30))


def _messages(factors: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages as odds of the toxic tag, for sequences in columns.

    The forward message includes the word's own factor, the backward one doesn't.
    """
    (a, b), (c, d) = transitions.astype(factors.dtype)
    forward, backward = np.empty_like(factors), np.ones_like(factors)
    forward[0] = factors[0]
    for t in range(1, len(factors)):
        before = forward[t - 1]
        forward[t] = factors[t] * (b + d * before) / (a + c * before)
    for t in range(len(factors) - 2, -1, -1):
        after = factors[t + 1] * backward[t + 1]
        backward[t] = (c + d * after) / (a + b * after)
    return forward, backward


def _marginals(words: w.Words, model: ToxicityModel) -> np.ndarray:
    """Probability of the toxic tag for each word."""
    n = len(words.hashes)
    counts = np.diff(words.first)
    pieces = -(-counts // SEGMENT)
    begin = np.repeat(words.first[:-1], pieces) + (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
    low, high = np.repeat(words.first[:-1], pieces), np.repeat(words.first[1:], pieces)
    out = np.empty(n, np.float32)
    if not n:
        return out
    factors = np.append(_evidence(words, model), np.float32(1e-13))  # the last one pads: surely not toxic
    longest = int(min(counts.max(), SEGMENT + 2 * CONTEXT))
    steps = np.arange(-CONTEXT, SEGMENT + CONTEXT) if longest > SEGMENT or counts.max() > SEGMENT else np.arange(longest)
    at = begin + steps[:, None]
    inside = (at >= low) & (at < high)
    forward, backward = _messages(factors[np.where(inside, at, n)], model.transitions)
    odds = forward * backward
    own = inside & (steps >= 0)[:, None] & (steps < SEGMENT)[:, None]
    out[at[own]] = (odds / (1 + odds))[own]
    return out


def _document_evidence(words: w.Words, marginals: np.ndarray) -> np.ndarray:
    """Logs of each text's evidence of toxic words and of its number of words.

    Squares of the probabilities are added up, so that many harmless words don't weigh as much as a toxic one.
    """
    total = np.concatenate([[0], np.cumsum(np.square(marginals, dtype=np.float64))])
    expected = total[words.first[1:]] - total[words.first[:-1]]
    return np.stack([np.log(np.maximum(expected, 0) + 0.01), np.log1p(np.diff(words.first))])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression on the rows of ``x``, slightly held towards 0."""
    x = np.vstack([np.ones(x.shape[1]), x])
    beta = np.zeros(len(x))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(len(x)), x @ (y - p) - 0.1 * beta)
        beta += step / max(1, np.abs(step).max())
    return beta


def fit_field(sequences: np.ndarray, tags: np.ndarray, rounds: int = 120, rate: float = 2.0) -> ToxicityModel:
    """Fit the field to sequences of hashed words in columns (0: none) and their tags (0 or 1)."""
    size = 1 << FEATURE_BITS
    around = np.zeros((3, *sequences.shape), np.int32)
    around[0], around[1, 1:], around[2, :-1] = sequences, sequences[:-1], sequences[1:]
    there = sequences > 0
    share = (tags.sum() + 1) / (there.sum() + 2)
    weights, base, pairs = np.zeros((3, size)), float(np.log(share / (1 - share))), np.zeros((2, 2))
    seen = np.full((3, size), 1e-6)
    linked = there[1:] & there[:-1]
    counted = np.array([[(linked & (tags[:-1] == i) & (tags[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    for _ in range(rounds):
        logits = weights[0][around[0]] + weights[1][around[1]] + weights[2][around[2]] + base
        factors = np.exp(np.clip(np.where(there, logits, -30), -30, 30))
        forward, backward = _messages(factors, np.exp(pairs))
        odds = forward * backward
        error = np.where(there, tags - odds / (1 + odds), 0)
        after = factors[1:] * backward[1:]
        joint = np.exp(pairs)[:, :, None, None] * np.array([[np.ones_like(after), after], [forward[:-1], forward[:-1] * after]])
        expected = (joint / joint.sum((0, 1)) * linked).sum((2, 3))
        for i in range(3):
            gradient = np.bincount(around[i].ravel(), error.ravel(), size) - 0.02 * weights[i]
            seen[i] += gradient**2
            weights[i] += rate * gradient / np.sqrt(seen[i])
        base += rate * error.sum() / max(there.sum(), 1)
        pairs += rate * (counted - expected - 0.02 * pairs) / max(there.sum(), 1) * 10
    weights[:, 0] = 0
    return ToxicityModel(weights.astype(np.float32), base, np.exp(pairs), (0.0, 1.0, 0.0))


def _places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct hashed words of each text with their neighbours."""
    for batch in batches:
        for start, part in w.slices(pc.fill_null(batch.column("text"), "")):
            words = w.split(part, w.ALPHANUMERIC)
            own = _features(words).astype(np.int64)
            around = np.zeros(len(own), np.int64)  # the word before and after, in the low bits
            around[1:] += own[:-1] * 31
            around[:-1] += own[1:]
            places = own << 32 | around & 0xFFFFFFFF
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(part)), batch.column("label").slice(start, len(part)),
                 pa.array([np.unique(places[a:b]) for a, b in zip(words.first[:-1], words.first[1:])], pa.list_(pa.int64()))],
                ["doc_id", "label", "places"])


def _sequences(toxic_words: np.ndarray):
    """Sequences of hashed words that hold a token labelled toxic, and some of the others, drawn by document and position."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in w.slices(pc.fill_null(batch.column("text"), "")):
                words = w.split(part, w.ALPHANUMERIC)
                own, label = _features(words), batch.column("label").slice(start, len(part)).to_numpy()
                found = np.isin(own, toxic_words)
                rows: dict[str, list] = {"words": [], "tags": [], "draw": []}
                documents = w.mix(batch.column("doc_id").slice(start, len(part)).to_numpy().view(np.uint64))
                for document, y, a, b in zip(documents, label, words.first[:-1], words.first[1:]):
                    begins = np.arange(a, b, SEQUENCE)
                    draws = w.mix(document + (begins - a).astype(np.uint64)).view(np.int64)
                    for i, draw in zip(begins, draws):
                        j = min(i + SEQUENCE, b)
                        if found[i:j].any() or draw & 0xFFFF < PLAIN_SHARE * 0x10000:
                            rows["words"].append(own[i:j])
                            rows["tags"].append((found[i:j] & (y == 1)).astype(np.int32))
                            rows["draw"].append(draw)
                yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64() if k == "draw" else pa.list_(pa.int32())) for k, v in rows.items()})

    return cut


def _evidence_of(model: ToxicityModel):
    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in w.slices(pc.fill_null(batch.column("text"), "")):
                words = w.split(part, w.ALPHANUMERIC)
                toxic, size = _document_evidence(words, _marginals(words, model))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(start, len(part)), pa.array(toxic), pa.array(size)],
                                                 ["label", "toxic", "size"])

    return evidence


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_sequences: int = 40_000) -> ToxicityModel:
    """Fit the model to about ``max_rows`` labelled documents and ``max_sequences`` sequences of their words at most.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic, or 0); rows with nulls or without a document take no part.
    Without labels, or if no word tells toxic documents apart, all documents score alike.
    """
    rows = labelled_sample(documents, labels, max_rows)
    to_calibrate = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0  # their words are new to the field
    sample, others = rows.where(~to_calibrate), rows.where(to_calibrate).select("label", "text")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}  # two rows
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    share = (toxic + 1) / (toxic + clean + 2)
    # Copies share their words' neighbours.  A word with the same neighbours in several documents counts for one of them.
    places = (sample.mapInArrow(_places_of, "doc_id bigint, label int, places array<bigint>")
              .select("doc_id", "label", F.explode("places").alias("place")).groupBy("place").agg(F.min(F.struct("doc_id", "label")).alias("first")))
    # Words found in toxic documents so often that it can't be chance: 4.8 standard deviations over their share.
    counts = (places.select(F.shiftright("place", 32).cast("int").alias("word"), "first").distinct()
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("first.label").alias("toxic")))
    telling = (counts.where((F.col("n") >= 3) & (F.col("toxic") > 0.5 * F.col("n")))
               .where(F.col("toxic") - share * F.col("n") > 4.8 * F.sqrt(share * (1 - share) * F.col("n"))).select("word").toArrow())
    # In the order of a hash, so that neither the choice nor the model depends on which tasks end first.
    cut = (sample.select("doc_id", "label", "text").mapInArrow(_sequences(telling.column("word").to_numpy()), "words array<int>, tags array<int>, draw bigint")
           .orderBy("draw", "words").limit(max_sequences).toArrow())
    sequences, tags = np.zeros((SEQUENCE, len(cut)), np.int32), np.zeros((SEQUENCE, len(cut)), np.int32)
    for i, (words, own) in enumerate(zip(cut.column("words").to_pylist(), cut.column("tags").to_pylist())):
        sequences[:len(words), i], tags[:len(own), i] = words, own
    model = fit_field(sequences, tags)
    known = others.mapInArrow(_evidence_of(model), "label int, toxic double, size double").toArrow().sort_by([("toxic", "ascending"), ("size", "ascending"), ("label", "ascending")])
    x = np.stack([known.column("toxic").to_numpy(), known.column("size").to_numpy()])
    model.calibration = tuple(_logistic(x, known.column("label").to_numpy()).tolist())
    return model


def _spans(words: w.Words, text_start: np.ndarray, marginals: np.ndarray) -> list[list[dict[str, int]]]:
    """Character offsets of runs of toxic words in each text."""
    out: list[list[dict[str, int]]] = [[] for _ in range(len(text_start))]
    flagged = np.flatnonzero(marginals >= 0.5)
    texts = np.searchsorted(words.first, flagged, "right") - 1
    for text in np.unique(texts):
        own = flagged[texts == text]
        begin = text_start[text]
        characters = np.cumsum((words.data[begin:words.end[own[-1]]] & 0xC0) != 0x80)
        for run in np.split(own, np.flatnonzero(np.diff(own) > 1) + 1):
            first, last = words.begin[run[0]] - begin, words.end[run[-1]] - begin
            out[text].append({"start": int(characters[first]) - 1, "end": int(characters[last - 1])})
    return out


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity``: a ``score`` from 0 to 1 and the ``spans`` of offending words.

    Spans are character offsets, the end not included.  Null and empty texts score as texts without toxic words.
    """
    def of(column: pa.Array) -> pa.Array:
        scores, spans = [np.empty(0)], []
        for _, part in w.slices(pc.fill_null(column, "")):
            words = w.split(part, w.ALPHANUMERIC)
            marginals = _marginals(words, model)
            a, b, c = model.calibration
            toxic, size = _document_evidence(words, marginals)
            scores.append(1 / (1 + np.exp(-np.clip(a + b * toxic + c * size, -30, 30))))
            at = w.offsets(part)
            spans += _spans(words, at[:-1] - at[0], marginals)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, _SPANS)], ["score", "spans"])

    return documents.withColumn("toxicity", F.arrow_udf(of, "score double, spans array<struct<start: int, end: int>>")("text"))
