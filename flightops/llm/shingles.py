"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. The hash of a word is a polynomial over its
bytes modulo 2**64. Prefix sums of the polynomial give all words of a stretch of text at
once, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed at once; bounds the memory that very long texts take.
STRETCH = 1 << 20

_random = np.random.default_rng(20240601)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _random.integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, STRETCH), _powers(_INVERSE, STRETCH)


def _stretch_words(text: np.ndarray) -> np.ndarray:
    """Hashes of the words of ``text``, which no word enters or leaves."""
    global _UP, _DOWN
    if len(text) > len(_UP):
        up, down = _powers(_BASE, len(text)), _powers(_INVERSE, len(text))
    else:
        up, down = _UP, _DOWN
    gap = np.concatenate(([True], _SEPARATOR[text], [True]))
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[text] * up[: len(text)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: np.ndarray) -> np.ndarray:
    """One hash per word of a text given as its UTF-8 bytes, in order."""
    parts, start = [], 0
    while len(text) - start > STRETCH:
        end = start + STRETCH
        while end < len(text) and not len(found := np.flatnonzero(_SEPARATOR[text[end : end + STRETCH]])):
            end += STRETCH
        end = end + int(found[0]) if end < len(text) else len(text)
        parts.append(_stretch_words(text[start:end]))
        start = end
    parts.append(_stretch_words(text[start:]))
    return np.concatenate(parts)


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Sorted hashes of the distinct shingles of five consecutive words.

    A text of one to four words has one shingle, its whole sequence of words; a text
    without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    if len(words) < SHINGLE_WORDS:
        counted = np.append(words, np.uint64(len(words)))
        whole = (counted * np.append(_PLACE[: len(words)], _PLACE[-1])).sum(keepdims=True, dtype=np.uint64)
        return mix(whole)
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total += words[k : k + n] * _PLACE[k]
    return np.unique(mix(total))


def utf8_texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every value of a string column; a null gives no bytes."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    present = column.is_valid().to_numpy(zero_copy_only=False)
    for start, end, there in zip(offsets[:-1], offsets[1:], present, strict=True):
        yield data[start:end] if there else data[:0]


def count_words(text: np.ndarray) -> int:
    """Number of words of a text given as its UTF-8 bytes."""
    gap = _SEPARATOR[text]
    return int(np.count_nonzero(gap[:-1] & ~gap[1:])) + int(len(gap) > 0 and not gap[0])
