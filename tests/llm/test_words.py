"""Word hashes tell words apart that differ only by what fills up short words."""

from __future__ import annotations

import pyarrow as pa
from tokenizers import Tokenizer

from creditlens.llm import near_duplicates
from creditlens.llm import words as w
from creditlens.llm.tokens import TextEncoder, read_tokenizer


def test_words_that_end_in_nul_are_words_of_their_own():
    texts = ["4", "4\0", "4\0\0", "12345678", "12345678\0", "x" * 300, "x" * 300 + "\0"]
    assert len(set(w.split(pa.array(texts)).hashes.tolist())) == len(texts)


def test_ids_stay_right_after_a_text_with_nul(tokenizer_file):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file), TextEncoder(read_tokenizer(tokenizer_file))
    for text in ("in 2024\0 we", "in 2024 we"):
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_shingles_with_a_final_nul_differ(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e\0"), (3, "a b c d e")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 2, 3: 1}
