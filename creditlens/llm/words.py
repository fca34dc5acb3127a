"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Tasks receive texts as Arrow arrays.  The functions here work on an array's UTF-8 buffer as a whole, so no Python
code runs per word.  What counts as a word is given by the set of bytes that words consist of; all bytes of
non-ASCII characters belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Words between white space: everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
# Words of letters and digits: ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_MULTIPLIER, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # the low n bytes
_LONG_WORD = 256


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray  # uint64
    first: np.ndarray  # int64, one more than there are texts
    begin: np.ndarray  # int64, first byte of each word in ``data``
    end: np.ndarray  # int64, byte after each word
    data: np.ndarray  # uint8, the lower-cased texts


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of consecutive texts of about ``max_bytes`` each (one text at least), with the position of their first."""
    if len(texts) == 0:
        return
    sizes = np.cumsum(np.diff(offsets(texts)))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in their buffer."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffer = texts.buffers()[1]
    if buffer is None or len(texts) == 0:
        return np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(buffer, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    return x ^ (x >> np.uint64(29))


def split(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True,
          ends: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Words of ``texts``, by default with A-Z lower-cased.  Null texts must have been replaced before.

    With ``ends``, a word also ends between a byte of the first set and one of the second.
    """
    at = offsets(texts)
    size = int(at[-1] - at[0])
    data = np.zeros(size + 8, np.uint8)  # eight zero bytes more, so that a word's end can be read as a whole block
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[at[0]:at[-1]]
        if lower:
            data[:size] = _LOWER[data[:size]]
    at = at - at[0]
    inside = word_bytes[data[:size]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < size)]  # words end where their text ends
    if ends and size:
        edges = np.concatenate([edges, np.flatnonzero(ends[0][data[:size - 1]] & ends[1][data[1:size]]) + 1])
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(_hashes(data, begin, end), np.searchsorted(begin, at), begin, end, data)


def _hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the words eight bytes at a time; each round handles only the words that have bytes left."""
    blocks = np.ndarray(max(len(data) - 7, 0), np.uint64, data, 0, (1,))  # the eight bytes from each position on
    length = end - begin
    # The length takes part, as the bytes that fill up a short word may also end a word of their own.
    out = mix((blocks[begin] & _KEPT[np.minimum(length, 8)]) + length.astype(np.uint64) * _STEP)
    left = np.flatnonzero((length > 8) & (length <= _LONG_WORD))
    done = 8
    while len(left):
        out[left] = mix(out[left] * _STEP + (blocks[begin[left] + done] & _KEPT[np.minimum(length[left] - done, 8)]))
        done += 8
        left = left[length[left] > done]
    for i in np.flatnonzero(length > _LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(data[begin[i]:end[i]])
    return out


def rolling(words: Words, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, even where they reach into the next text."""
    n = max(len(words.hashes) - length + 1, 0)
    out = words.hashes[:n].copy()
    for i in range(1, length):
        out *= _STEP
        out += words.hashes[i:i + n]
    return mix(out)


def whole(words: Words, length: int) -> np.ndarray:
    """Positions from which ``length`` words follow within one text."""
    inside = np.ones(max(len(words.hashes) - length + 1, 0), bool)
    counts = np.diff(words.first)
    for i in range(1, length):
        last = words.first[1:][counts >= i] - i
        inside[last[last < len(inside)]] = False
    return np.flatnonzero(inside)
