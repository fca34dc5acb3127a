"""Token ids of many texts at once.

Corpora repeat their words, and most tokenizers treat the words between white space, and letters apart from what
follows them, one by one.  A tokenizer for which that holds encodes each distinct word once per process; ids of whole
texts are then put together in numpy.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from creditlens.llm import words as w

# Distinct words that a process remembers.
_KNOWN_WORDS = 3_000_000
_LOADED: dict[str, TextEncoder] = {}

_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_ENDS = (_LETTER, ~_LETTER & w.NOT_SPACE & (np.arange(256) < 0x80))


def read_tokenizer(path: str) -> str:
    """The JSON definition of a tokenizer, read where the job starts, so that tasks need no access to the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes Arrow arrays of texts with the tokenizer that a JSON definition describes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        whole, parts = self._whole(["Ab c,d\n 7é! it's"]), self._whole(["Ab", "c", ",d", "7é!", "it", "'s"])
        self._by_word = np.array_equal(whole[0], parts[0])
        self._lower = np.array_equal(self._whole(["ABC"])[0], self._whole(["abc"])[0])
        self._forget()

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        """The encoder of this process for ``definition``."""
        if definition not in _LOADED:
            _LOADED[definition] = cls(definition)
        return _LOADED[definition]

    def _forget(self) -> None:
        self._keys, self._first, self._sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.array([len(x) for x in ids], np.int64)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words, a few thousand in one call, and remember their ids."""
        ids, sizes = [self._ids], []
        for i in range(0, len(words), 20_000):
            part = words[i:i + 20_000]
            encoded = self._tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
            sizes.append(np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part)))
        new = np.concatenate(sizes)
        all_keys = np.concatenate([self._keys, keys])
        order = np.argsort(all_keys)
        self._keys = all_keys[order]
        self._first = np.concatenate([self._first, len(self._ids) + np.cumsum(new) - new])[order]
        self._sizes = np.concatenate([self._sizes, new])[order]
        self._ids = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has.  Null texts have none."""
        texts = pc.fill_null(texts, "")
        if not self._by_word or any(pc.any(pc.match_substring(texts, t)).as_py() for t in self._added):
            return self._whole(texts.to_pylist())
        words = w.split(texts, lower=self._lower, ends=_ENDS)
        codes, distinct = pd.factorize(words.hashes)
        if len(self._keys) + len(distinct) > _KNOWN_WORDS:
            self._forget()
        new = np.flatnonzero(~self._known(distinct))
        if len(new):
            example = np.empty(len(distinct), np.int64)
            example[codes] = np.arange(len(codes))
            data = words.data.tobytes()
            places = zip(words.begin[example[new]].tolist(), words.end[example[new]].tolist())
            self._learn(distinct[new], [data[a:b].decode() for a, b in places])
        at = np.searchsorted(self._keys, distinct)
        first, counts = self._first[at][codes], self._sizes[at][codes]
        ends = np.cumsum(counts)
        places = np.repeat(first - (ends - counts), counts)
        places += np.arange(len(places))
        return self._ids[places], np.diff(np.concatenate([[0], ends])[words.first])

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.zeros(len(keys), bool)
        return self._keys[np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)] == keys


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
