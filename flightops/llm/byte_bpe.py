"""Byte-level byte-pair encoding and decoding by way of sentencepiece.

A rank file lists byte strings with their ranks. Each becomes a piece of a sentencepiece
model, its bytes written as letters and its score the negative rank, so the library
merges in the order of the ranks. The model changes nothing else about its input. Texts
are first split by a pattern, each match is encoded on its own, and decoding puts the
bytes of the pieces together again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from flightops.llm.batches import in_parts

#: How byte-level vocabularies of this kind split a text before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Matches remembered by a task, and the longest among them; bounds its memory.
REMEMBERED, LONGEST_REMEMBERED = 60_000, 40
#: The letter that stands for byte 0; the other bytes follow in order.
FIRST_LETTER = 0x4E00


def parse_ranks(content: bytes) -> list[bytes]:
    """The byte strings of a rank file, in the order of their ranks 0, 1, ..."""
    ranked = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, content.splitlines())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


def _letters(data: bytes) -> str:
    return "".join(chr(FIRST_LETTER + b) for b in data)


def build_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece model whose ids are the ranks of ``pieces``."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=_letters(piece), score=-float(rank))
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    model.pieces.add(piece="<unk>", score=0.0, type=kinds.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteEncoder(dict):
    """Encodes texts to ids; remembers the ids of each match as packed 32-bit integers."""

    def __init__(self, pieces: list[bytes], pattern: str = SPLIT_PATTERN):
        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=build_model(pieces))
        self._whole = {piece: rank for rank, piece in enumerate(pieces)}
        self._split = regex.compile(pattern).findall

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        whole = self._whole.get(data)
        ids = [whole] if whole is not None else self._encoder.encode(_letters(data))
        packed = np.array(ids, "<u4").tobytes()
        if len(match) <= LONGEST_REMEMBERED:
            self[match] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, self._split(text)))


def _encode(
    batches: Iterator[pa.RecordBatch], pieces: list[bytes], pattern: str, keep_text: bool = False
) -> Iterator[pa.RecordBatch]:
    encoder = ByteEncoder(pieces, pattern)
    for batch in in_parts(batches):
        ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
        counts = pa.array([len(packed) // 4 for packed in ids], pa.int64())
        columns = [batch.column("doc_id"), counts, pa.array(ids, pa.binary())]
        encoded = pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])
        yield encoded.append_column("text", batch.column("text")) if keep_text else encoded


def _decode(batches: Iterator[pa.RecordBatch], pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        ids = (np.frombuffer(packed.as_py() or b"", "<u4").tolist() for packed in batch.column("ids"))
        decoded = [b"".join(map(pieces.__getitem__, known)) for known in ids]
        yield batch.append_column("decoded", pa.array(decoded, pa.binary()))


def encode_documents(docs: DataFrame, pieces: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document's whole text.

    Reads ``doc_id`` and ``text``; a null text counts as empty and has no ids. ``ids``
    packs the ids as little-endian unsigned 32-bit integers. ``pieces`` comes from
    ``parse_ranks``. Repeated rows are each answered.
    """
    schema = "doc_id long, n_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encode(batches, pieces, pattern), schema)


def decode_documents(encoded: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the packed ``ids`` of each row stand for."""
    kept = encoded.drop("decoded")
    schema = T.StructType([*kept.schema, T.StructField("decoded", T.BinaryType())])
    return kept.mapInArrow(lambda batches: _decode(batches, pieces), schema)


def round_trip(docs: DataFrame, pieces: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``decode_documents`` of ``encode_documents``, with one Python worker per task instead of two."""
    schema = "doc_id long, n_tokens long, ids binary, decoded binary"
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(lambda batches: _decode(_encode(batches, pieces, pattern), pieces), schema)


def encode_checked(docs: DataFrame, pieces: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``encode_documents``, which fails if the ids of any text do not decode to that text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decode(_encode(batches, pieces, pattern, keep_text=True), pieces):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"")
            if texts != batch.column("decoded"):
                raise ValueError("ids do not decode to the text that they were made from")
            yield batch.select(["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")
