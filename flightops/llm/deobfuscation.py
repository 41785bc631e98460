"""Restore disguised words: figures for letters, letters set apart, letters repeated.

Who wants to get "idiot" past a word list writes "1d10t", "i d i o t" or "idiooooot". Such
writing is taken as a noisy channel. Each disguised stretch spans a lattice of what could
have been meant, and the Viterbi algorithm finds the likeliest path under a model of
letters, which is counted over the whole corpus. All other text has but one path through
its lattice and stays as it is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.llm.batches import in_parts
from flightops.llm.source_divergence import terms_of

#: Longest stretch of bytes that is counted.
ORDER = 4
#: Stretches are counted in 2 to the power of this many buckets, so the model never grows.
BUCKET_BITS = 18
#: Weight of shorter stretches where longer ones are rare.
BACKING = 4.0
#: Words, and stretches of letters, that a task remembers.
REMEMBERED = 200_000

#: Letters that figures and signs are written for.
STANDS_FOR = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
#: Natural logarithms of how readily writers swap a letter for a sign, or repeat one.
SWAPPED, REPEATED = math.log(0.1), math.log(0.1)

_MULTIPLIER = 0x9E3779B97F4A7C15
_letter, _sign = r"[^\W\d_]", "[" + re.escape("".join(STANDS_FOR)) + "]"
_apart = rf"(?<!\w)(?:{_letter}|{_sign})(?:[ .\-_](?:{_letter}|{_sign})){{2,}}(?!\w)"
#: Three or more single characters set apart; the quick search finds all that spaces set apart.
_set_apart, _maybe_apart = re.compile(_apart), re.compile(r" \S \S \S(?!\S)")
#: Also a sign before or between letters, or a letter three times.
_disguised = re.compile(
    rf"{_apart}|(?:{_letter}|{_sign})*{_sign}{_letter}(?:{_letter}|{_sign})*|{_letter}*({_letter})\1\1{_letter}*",
    re.IGNORECASE,
)
#: No word without one of these is disguised; saves most words the search above.
_hint = re.compile(rf"{_sign}|(.)\1\1|\w[.\-_]\w[.\-_]\w", re.IGNORECASE)
_runs = re.compile(r"(.)\1*", re.DOTALL)


def _buckets(text: np.ndarray, length: int) -> np.ndarray:
    """The bucket of each stretch of ``length`` bytes."""
    n = len(text) - length + 1
    packed = np.full(max(n, 0), length, np.uint64)
    for k in range(length if n > 0 else 0):
        packed = (packed << np.uint64(8)) | text[k : k + n]
    return ((packed * np.uint64(_MULTIPLIER)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def count_letters(docs: DataFrame) -> np.ndarray:
    """Count all stretches of one to four bytes in all texts, by bucket.

    Reads ``text``. Words are folded to lower case and separated by one space. The driver
    gets one number per bucket, however large the corpus is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in in_parts(batches):
            words = [b" ".join(terms_of(text.as_py())) for text in batch.column("text")]
            joined = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
            for length in range(1, ORDER + 1):
                counts += np.bincount(_buckets(joined, length), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "count"])

    counted = docs.where("text is not null").select("text").mapInArrow(run, "bucket long, count long")
    totals = np.zeros(1 << BUCKET_BITS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("count").alias("total")).toLocalIterator():
        totals[row.bucket] = row.total
    return totals


class Restorer(dict):
    """Restores disguised words under the letter counts of a corpus; remembers each word's restored form."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        self._known: dict[bytes, float] = {}

    def _count(self, stretch: bytes) -> int:
        packed = int.from_bytes(bytes([len(stretch)]) + stretch, "big")
        return int(self._counts[((packed * _MULTIPLIER) & (2**64 - 1)) >> (64 - BUCKET_BITS)])

    def likelihood(self, stretch: bytes) -> float:
        """Logarithm of the chance that the last byte of ``stretch`` follows the others."""
        known = self._known.get(stretch)
        if known is None:
            chance = 1 / 64
            for start in range(len(stretch) - 2, -1, -1):
                before = self._count(stretch[start:-1])
                here = min(self._count(stretch[start:]), before)
                chance = (here + BACKING * chance) / (before + BACKING)
            if len(self._known) > REMEMBERED:
                self._known.clear()
            self._known[stretch] = known = math.log(chance)
        return known

    @staticmethod
    def lattice(written: str) -> list[list[tuple[str, str, float]]]:
        """For each run of equal characters what it may stand for: text, letters in it, cost.

        A character that is kept as no letter counts as a space.
        """
        steps = []
        for run in _runs.finditer(written):
            run, char = run[0], run[0][0]
            if char.isalpha():
                options = [(char, char, 0.0 if len(run) == 1 else REPEATED)]
                if len(run) > 1:
                    options.append((char * 2, char * 2, 0.0 if len(run) == 2 else REPEATED))
            else:
                options = [(run, " ", 0.0)]
                for letter in STANDS_FOR.get(char, ""):
                    options += [(letter * n, letter * n, SWAPPED) for n in {1, min(len(run), 2)}]
                if char in " .-_":
                    options.append(("", "", 0.0))
            steps.append(options)
        return steps

    def decode(self, written: str) -> str:
        """The likeliest text behind one disguised stretch."""
        paths: dict[bytes, tuple[float, tuple | None]] = {b" ": (0.0, None)}
        for options in [*self.lattice(written.lower()), [("", " ", 0.0)]]:
            ahead: dict[bytes, tuple[float, tuple | None]] = {}
            for context, (score, path) in paths.items():
                for text, letters, cost in options:
                    total, state = score + cost, context
                    for byte in letters.encode():
                        if byte == 32 and state.endswith(b" "):
                            continue
                        state += bytes([byte])
                        total += self.likelihood(state)
                        state = state[1 - ORDER :]
                    if state not in ahead or total > ahead[state][0]:
                        ahead[state] = total, (path, text)
            paths = ahead
        path, parts = max(paths.values(), key=lambda found: found[0])[1], []
        while path:
            path, text = path
            parts.append(text)
        return "".join(reversed(parts))

    def __missing__(self, word: str) -> str:
        restored = _disguised.sub(lambda match: self.decode(match[0]), word) if _hint.search(word) else word
        if len(word) < 100:
            self[word] = restored
        return restored

    def restore(self, text: str) -> str:
        """``text`` with all disguised stretches decoded, in lower case; the rest stays as it is."""
        if len(self) > REMEMBERED:
            self.clear()
        if _maybe_apart.search(f" {text}"):
            text = _set_apart.sub(lambda match: self.decode(match[0]), text)
        return " ".join(map(self.__getitem__, text.split(" ")))


def restore_texts(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add ``restored``, the text without disguises.

    Reads ``text``; a null stays null. ``counts`` comes from ``count_letters``. Other
    columns stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(counts)
        for batch in in_parts(batches):
            texts = [None if text is None else restorer.restore(text) for text in batch.column("text").to_pylist()]
            yield batch.append_column("restored", pa.array(texts, pa.string()))

    kept = docs.drop("restored")
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("restored", T.StringType())]))
