"""Fill-in-the-middle examples by rotating blocks of a text in place.

A text is cut between lines into prefix, middle and suffix. Sentinels are inserted before
each part, and one exchange of neighbouring blocks brings the middle to the end, so that a
model learns to write it from what stands before and after. The exchange reverses both
blocks and then the two together. Exchanging the blocks again and taking the sentinels out
gives the text back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flightops.llm.batches import in_parts
from flightops.llm.shingles import utf8_texts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The orders of the parts: prefix first, suffix first, or the text as it was.
PREFIX_FIRST, SUFFIX_FIRST, PLAIN = "psm", "spm", "plain"

EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class FillPolicy:
    """How many texts in a hundred are rearranged, and how many of these have the suffix first."""

    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7


@dataclass(frozen=True)
class Example:
    """A rearranged text; ``lines`` is the number of its lines, the lengths count code points."""

    lines: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def exchange(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks ``start:middle`` and ``middle:end`` in place by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for first, last in ((start, middle), (middle, end), (start, end)):
        view[first:last] = view[first:last][::-1]


def line_ends(text: np.ndarray) -> np.ndarray:
    """0, then the end of each line; a line keeps its line feed."""
    ends = np.flatnonzero(text == 10) + 1
    if len(text) and (not len(ends) or ends[-1] != len(text)):
        ends = np.append(ends, len(text))
    return np.insert(ends, 0, 0)


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def rearrange(text: np.ndarray, key: str, policy: FillPolicy) -> Example:
    """Cut a text, given as UTF-8 bytes, where the hash of ``key`` says, and move its middle to the end."""
    ends = line_ends(text)
    lines, data = len(ends) - 1, bytearray(text)
    digits = hashlib.sha256(f"{policy.seed}:{key}".encode()).hexdigest()
    one, two, chosen, order = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if not lines or chosen % 100 >= policy.percent or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Example(lines, PLAIN, None, None, bytes(data))
    first, last = (int(ends[n]) for n in sorted((one % (lines + 1), two % (lines + 1))))
    data[last:last], data[first:first], data[:0] = SUFFIX, MIDDLE, PREFIX
    middle, suffix = first + len(PREFIX), last + len(PREFIX + MIDDLE)
    form = SUFFIX_FIRST if order % 100 < policy.suffix_first_percent else PREFIX_FIRST
    exchange(data, 0 if form == SUFFIX_FIRST else middle, suffix, len(data))
    return Example(lines, form, _characters(text[:first]), _characters(text[first:last]), bytes(data))


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` made ``output`` from."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    if form == SUFFIX_FIRST:
        exchange(data, 0, data.index(PREFIX), len(data))
    else:
        exchange(data, data.index(SUFFIX), data.index(MIDDLE), len(data))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        place = data.index(mark)
        del data[place : place + len(mark)]
    return bytes(data)


def _rearranged(batches: Iterator[pa.RecordBatch], policy: FillPolicy) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        keys = ("" if i is None else str(i) for i in batch.column("doc_id").to_pylist())
        made = [rearrange(t, k, policy) for t, k in zip(utf8_texts(batch.column("text")), keys, strict=True)]
        numbers = [pa.array([getattr(e, c) for e in made], pa.int64()) for c in ("lines", "prefix_chars", "middle_chars")]
        forms, outputs = pa.array([e.form for e in made], pa.string()), pa.array([e.output for e in made], pa.binary())
        columns = [batch.column("doc_id"), numbers[0], forms, *numbers[1:], outputs.cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in EXAMPLES.split(", ")])


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        pairs = zip(utf8_texts(batch.column("output")), batch.column("form").to_pylist(), strict=True)
        texts = pa.array([restore(output.tobytes(), form) for output, form in pairs], pa.binary())
        yield batch.append_column("restored", texts.cast(pa.string()))


def fill_in_middle(docs: DataFrame, policy: FillPolicy | None = None) -> DataFrame:
    """Turn every document into a fill-in-the-middle example.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``n``, the number of lines,
    ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix, prefix, middle; ``plain``),
    the length of prefix and middle in code points, and ``output``. Null and empty texts
    and those that contain a sentinel stay plain, without lengths. The hash of the doc_id
    decides cuts and order, so repeated rows get equal examples; a null doc_id counts as
    an empty one. Other columns are ignored.
    """
    policy = policy or FillPolicy()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _rearranged(batches, policy), EXAMPLES)


def restore_documents(examples: DataFrame) -> DataFrame:
    """Add ``restored``, the text rebuilt from ``output`` and ``form`` alone."""
    kept = examples.drop("restored")
    return kept.mapInArrow(_restored, T.StructType([*kept.schema, T.StructField("restored", T.StringType())]))


def round_trip(docs: DataFrame, policy: FillPolicy | None = None) -> DataFrame:
    """``restore_documents`` of ``fill_in_middle``, with one Python worker per task instead of two."""
    policy = policy or FillPolicy()
    rows, schema = docs.select("doc_id", "text"), f"{EXAMPLES}, restored string"
    return rows.mapInArrow(lambda batches: _restored(_rearranged(batches, policy)), schema)
