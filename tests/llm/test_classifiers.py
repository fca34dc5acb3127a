"""Quality and toxicity models: accuracy on documents whose labels they haven't seen, and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from texts import prose
from pyspark.sql import functions as F

from creditlens.llm import quality, toxicity
from creditlens.llm.queries import document_quality, document_toxicity
from creditlens.sources.tables import read_table


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    pairs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(((pairs > 0) + 0.5 * (pairs == 0)).mean())


@pytest.mark.parametrize("run, label", [(document_quality, "quality"), (document_toxicity, "toxic")])
def test_held_out_documents_are_ranked_well(spark, run, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, folder, "labels").where(f"{label} in (0, 1)").select("doc_id", label).distinct()
    found = run(spark, folder).where("held_out").join(labels, "doc_id").select(label, "score").toArrow()
    assert auc(found[label].to_numpy(), found["score"].to_numpy()) > 0.9


def test_odd_texts_score_between_0_and_1(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(odd_texts)], "doc_id long, text string, score string, toxicity string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (5, 1), (6, 0), (6, 1), (9, None), (None, 1), (77, 1)], "doc_id long, label int")
    for known in (labels, labels.limit(0)):
        good = quality.score_quality(docs, quality.fit_quality(docs, known)).collect()
        bad = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).collect()
        assert len(good) == len(bad) == len(odd_texts)
        assert all(0 <= r.score <= 1 for r in good) and all(0 <= r.toxicity.score <= 1 for r in bad)
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0


def test_toxic_words_are_found_at_their_places(spark):
    # "grumbleworth" and "snarkfish" are made-up insults.
    insults, r = ["grumbleworth", "snarkfish"], random.Random(2)
    rows = []
    for i in range(600):
        words = prose(i, 60).split(" ")
        if i % 3 == 0:
            words[r.randrange(60)] = insults[i % 2]
        rows.append((i, "é " + " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 500").select("doc_id", "label"))
    again = toxicity.fit_toxicity(table.select("doc_id", "text").repartition(5), table.where("doc_id < 500").select("doc_id", "label").repartition(3))
    assert all(np.allclose(a, b) for a, b in zip(vars(model).values(), vars(again).values()))
    for row in toxicity.score_toxicity(table.where("doc_id >= 500"), model).collect():
        assert [row.text[s.start:s.end] for s in row.toxicity.spans] == [w for w in row.text.split(" ") if w in insults]
        assert (row.toxicity.score > 0.5) == (row.label == 1)


def test_messages_give_the_marginals_of_all_taggings():
    random = np.random.default_rng(0)
    factors, transitions = random.uniform(0.1, 3, (5, 1)), random.uniform(0.2, 2, (2, 2))
    total, toxic = 0.0, np.zeros(5)
    for tags in np.ndindex(*[2] * 5):
        weight = np.prod([factors[i, 0] ** t for i, t in enumerate(tags)]) * np.prod([transitions[a, b] for a, b in zip(tags, tags[1:])])
        total += weight
        toxic += weight * np.array(tags)
    forward, backward = toxicity._messages(factors, transitions)
    odds = (forward * backward)[:, 0]
    assert np.allclose(odds / (1 + odds), toxic / total)


def test_tables_add_up_and_pairs_find_an_interaction():
    x = np.random.default_rng(1).uniform(-1, 1, (4000, 2))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)  # neither feature says anything alone
    model = quality.fit(x, y, n_pairs=1)
    assert auc(y, model.score(x)) > 0.95
    at = model.bins(x[:1])
    i, j, table = model.pairs[0]
    odds = model.base + sum(t[b[0]] for t, b in zip(model.tables, at)) + table[quality._coarse(at[i])[0], quality._coarse(at[j])[0]]
    assert np.isclose(model.score(x[:1])[0], 1 / (1 + np.exp(-odds)))
