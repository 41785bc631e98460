"""Exact sentencepiece token counts at every prefix of a text.

Byte-pair encoding has a useful property: the tokens of a text, without the last one,
are the tokens of the remaining shorter text. A dynamic programme therefore finds the
count at each prefix from the counts at shorter ones: it looks for the piece that ends
there and can stand behind the last piece of the prefix before it. With the counts
stored, "how many tokens are the first n characters" and "how much of this text fits
into a budget" need no further encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from flightops.llm.batches import in_parts

SPACE = "▁"
#: Words and pairs of pieces remembered by a task, and the longest word among them; bounds its memory.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 40


class _Totals(dict):
    """Token count of whole segments, computed when first asked for."""

    def __init__(self, counter: PrefixCounter):
        self._counter = counter

    def __missing__(self, segment: str) -> int:
        total = self._counter.segment_counts(segment)[-1]
        if len(segment) <= LONGEST_REMEMBERED:
            self[segment] = total
        return total


def _require_plain(model: sentencepiece_model_pb2.ModelProto) -> None:
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    kept = not normalizer.precompiled_charsmap and not normalizer.remove_extra_whitespaces
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
        raise ValueError("only byte-pair models with byte fallback are supported")
    if not kept or not normalizer.escape_whitespaces or not normalizer.add_dummy_prefix:
        raise ValueError("models that change texts, apart from a space in front, are not supported")


class PrefixCounter:
    """Counts the tokens of a byte-pair sentencepiece model at prefixes of texts.

    The model must leave texts as they are, apart from a space put in front, and encode
    characters that no piece has as one token for each of their UTF-8 bytes. Any other
    model is refused.
    """

    def __init__(self, model: bytes):
        plain = sentencepiece_model_pb2.ModelProto.FromString(model)
        _require_plain(plain)
        plain.normalizer_spec.add_dummy_prefix = False
        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())
        odd = ("is_unknown", "is_control", "is_byte", "is_unused")
        ids = range(self._encoder.get_piece_size())
        self._pieces = {
            self._encoder.id_to_piece(i): i for i in ids if not any(getattr(self._encoder, kind)(i) for kind in odd)
        }
        self._longest = max(map(len, self._pieces))
        if any(SPACE in piece.lstrip(SPACE) for piece in self._pieces):
            raise ValueError("pieces that run on into the next word are not supported")
        # No piece crosses these, so what lies between them is counted on its own.
        joined = "".join(self._pieces)
        alone = re.escape("".join(c for c in "\n\r\t" if c not in joined))
        self._segments = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else "")).findall
        self._follows: dict[tuple[int, int], bool] = {}
        self._totals = _Totals(self)

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether the model keeps these two pieces apart when one stands behind the other."""
        if len(self._follows) > REMEMBERED:
            self._follows.clear()
        expected = [before, piece] if before >= 0 else [piece]
        known = self._encoder.encode("".join(map(self._encoder.id_to_piece, expected))) == expected
        self._follows[before, piece] = known
        return known

    def segment_counts(self, segment: str) -> list[int]:
        """Token count of each prefix of ``segment``, from one character on."""
        pieces, follows, longest = self._pieces.get, self._follows.get, self._longest
        counts, last = [0], [-1]
        for end in range(1, len(segment) + 1):
            for start in range(end - longest if end > longest else 0, end):
                piece = pieces(segment[start:end])
                if piece is not None:
                    before = last[start]
                    fits = follows((before, piece))
                    if fits or (fits is None and self._may_follow(before, piece)):
                        counts.append(counts[start] + 1)
                        last.append(piece)
                        break
            else:
                counts.append(counts[-1] + len(segment[end - 1].encode()))
                last.append(-1)
        return counts[1:]

    def count(self, text: str) -> int:
        """Number of tokens of the whole text."""
        if not text:
            return 0
        if len(self._totals) > REMEMBERED:
            self._totals.clear()
        return sum(map(self._totals.__getitem__, self._segments(SPACE + text.replace(" ", SPACE))))

    def prefix_counts(self, text: str) -> np.ndarray:
        """Number of tokens of the first 0, 1, ... len(text) characters."""
        counts, before = [0], 0
        for segment in self._segments(SPACE + text.replace(" ", SPACE)) if text else ():
            here = self.segment_counts(segment)
            counts += [before + n for n in here]
            before += here[-1]
        counts = counts[:1] + counts[2:]  # the space in front is no character of the text
        return np.array(counts, np.int32)


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PrefixCounter:
    """The counter of a Python worker, which keeps what it knows from task to task."""
    return PrefixCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document's whole text.

    Reads ``doc_id`` and ``text``; a null text counts as empty and has no tokens.
    ``model`` is the content of a sentencepiece model file. ``over_limit`` tells
    whether the text has more than ``limit`` tokens. Repeated rows are each answered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in in_parts(batches):
            counts = [counter.count(text.as_py() or "") for text in batch.column("text")]
            sizes = pc.binary_length(batch.column("text")).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    counted = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def store_prefix_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``prefix_tokens``: the token counts of the first 0, 1, ... characters of ``text``.

    A null text gets the counts of an empty one, a single 0. Other columns stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in in_parts(batches):
            counts = [counter.prefix_counts(text.as_py() or "") for text in batch.column("text")]
            yield batch.append_column("prefix_tokens", pa.array(counts, pa.list_(pa.int32())))

    kept = docs.drop("prefix_tokens")
    counts = T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))
    return kept.mapInArrow(run, T.StructType([*kept.schema, counts]))


def truncate_to_budget(counted: DataFrame, budget: int) -> DataFrame:
    """Cut each ``text`` to its longest prefix of at most ``budget`` tokens.

    ``counted`` comes from ``store_prefix_counts``; nothing is encoded again.
    """
    fits = F.expr(f"array_max(filter(sequence(0, size(prefix_tokens) - 1), n -> prefix_tokens[n] <= {int(budget)}))")
    return counted.withColumn("text", F.substring("text", F.lit(1), fits)).drop("prefix_tokens")
