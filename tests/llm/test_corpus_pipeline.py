"""The corpus pipeline as a whole, on its tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from texts import prose
from pyspark.sql import functions as F

from creditlens.sources.tables import read_table


def test_stages_keep_the_columns_and_take_effect(spark, sf_tiny, tokenizer_file):
    docs = read_table(spark, sf_tiny, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_tiny).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0
    packed = corpus_pipeline.run(spark, sf_tiny)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in docs.select("doc_id").collect()}


def test_stages_take_odd_rows_and_clashing_columns(spark, sf_tiny, tokenizer_file, odd_texts):
    rows = [(i, t, 0.5, i, "x") for i, t in enumerate([*odd_texts, prose(1, 80), prose(1, 80)])] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, n_lines int, gone_id string")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, sf_tiny)
            assert table.columns == docs.columns
        assert table.where(F.col("score") != 0.5).count() == 0
        assert corpus_pipeline.packed(spark, table, sf_tiny).count() >= 0
