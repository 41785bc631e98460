"""Token counts and byte-level encodings against the tokenizers' own libraries."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from sentencepiece import sentencepiece_model_pb2

from flightops.llm.byte_bpe import SPLIT_PATTERN, ByteEncoder, decode_documents, encode_documents, parse_ranks
from flightops.llm.jobs import BYTE_RANKS, PIECE_MODEL, encoded_digests, tokenizer_file
from flightops.llm.token_counts import PrefixCounter, count_tokens, store_prefix_counts, truncate_to_budget
from tests.llm.rows import documents, prose

PARTS = ["a", "the", "ing", "tion", " ", "  ", "\n", "\t", "\r\n", "▁", "é", "日", "́", "\U0001f600", "1",
         "23", "<s>", "</s>", "<unk>", "<0x0A>", "'s", "\x00", " ", "\u0085", "\x1c", ".", "||", "²", "_", "​"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    made = {i: "".join(draw.choice(PARTS) for _ in range(draw.randrange(40))) for i in range(1500)}
    return made | {2000: None, 2001: "", 2002: "x" * 5000, 2003: " " * 300, 2004: prose(1, 20_000)}


def test_counts_equal_those_of_the_library(spark, texts):
    model = tokenizer_file(PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: r for r in count_tokens(documents(spark, texts), model).collect()}
    assert {i: r.n_tokens for i, r in rows.items()} == {i: len(library.encode(t or "")) for i, t in texts.items()}
    assert {i: r.n_bytes for i, r in rows.items()} == {i: len((t or "").encode()) for i, t in texts.items()}
    assert rows[2004].over_limit and not rows[2001].over_limit


def test_every_prefix_has_its_exact_count(texts):
    model = tokenizer_file(PIECE_MODEL)
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=model), PrefixCounter(model)
    for text in list(texts.values())[:150]:
        assert counter.prefix_counts(text).tolist() == [len(library.encode(text[:n])) for n in range(len(text) + 1)]


def test_stored_counts_answer_budgets(spark):
    model = tokenizer_file(PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = {1: prose(2, 50), 2: "short", 3: "", 4: None}
    cut = truncate_to_budget(store_prefix_counts(documents(spark, texts), model), 20)
    cut = {r.doc_id: r.text for r in cut.collect()}
    best = max(n for n in range(len(texts[1]) + 1) if len(library.encode(texts[1][:n])) <= 20)
    assert cut == {1: texts[1][:best], 2: "short", 3: "", 4: None}


def test_models_that_would_be_counted_wrongly_are_refused():
    for change in ("byte_fallback", "add_dummy_prefix", "escape_whitespaces"):
        model = sentencepiece_model_pb2.ModelProto.FromString(tokenizer_file(PIECE_MODEL))
        setattr(model.trainer_spec if change == "byte_fallback" else model.normalizer_spec, change, False)
        with pytest.raises(ValueError, match="supported"):
            PrefixCounter(model.SerializeToString())


def test_long_words_are_not_remembered(spark, pieces):
    counter, encoder = PrefixCounter(tokenizer_file(PIECE_MODEL)), ByteEncoder(pieces)
    assert counter.count("x" * 5000 + " short") > 2 and len(encoder.encode("x" * 5000 + " short")) > 8
    assert max(map(len, counter._totals)) < 50 and max(map(len, encoder)) < 50


def test_repeated_rows_are_each_answered(spark, pieces):
    docs = documents(spark, {1: "one text", 2: None})
    twice = docs.unionByName(docs).selectExpr("*", "'theirs' as ids", "0 as n_tokens")
    for found in (count_tokens(twice, tokenizer_file(PIECE_MODEL)), encode_documents(twice, pieces)):
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == 4 and len(set(map(str, rows))) == 2


@pytest.fixture(scope="module")
def pieces():
    return parse_ranks(tokenizer_file(BYTE_RANKS))


def test_ids_equal_those_of_the_library_and_decode(spark, texts, pieces):
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_documents(encode_documents(documents(spark, texts), pieces), pieces).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text) and row.n_tokens == len(ids)
        assert bytes(row.decoded) == text.encode()


def test_each_piece_is_its_own_encoding(pieces):
    encoder = ByteEncoder(pieces)
    model = encoder._encoder
    assert model.get_piece_size() == len(pieces) + 1
    words = [p for p in pieces[256:] if p.isalpha()][:3000]
    assert all(np.frombuffer(encoder.encode(w.decode()), "<u4").tolist() == [pieces.index(w)] for w in words[::50])


def test_digests_of_an_empty_text_and_an_empty_table(spark, pieces):
    nothing = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    rows = encoded_digests(documents(spark, {1: None, 2: ""}), pieces).collect()
    assert {tuple(r)[1:] for r in rows} == {(0, nothing, nothing)}
    empty = documents(spark, {1: ""}).where("false")
    assert encoded_digests(empty, pieces).count() == 0
    assert count_tokens(empty, tokenizer_file(PIECE_MODEL)).count() == 0


def test_ranks_need_no_gaps():
    with pytest.raises(ValueError):
        parse_ranks(b"YQ== 0\nYg== 2")
