"""Fixtures of the corpus tests: a tokenizer and odd texts."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from texts import prose


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty and blank texts, single words, characters of several bytes, and a very long text."""
    return [None, "", "   ", "\n", "\n\n \t\n", "word", "Ünï çødé 文字 🙂 A-b_c's", "\x00 nul", "a b c", prose(99, 60_000)]
