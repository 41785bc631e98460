"""The corpus pipeline: each stage's decisions take effect and clean documents stay."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from flightops.llm.byte_bpe import encode_checked, parse_ranks
from flightops.llm.jobs import BYTE_RANKS, tokenizer_file
from tests.llm.rows import documents, prose


def test_stages_one_by_one(spark):
    texts = {i: prose(i, 120) for i in range(60)}
    texts |= {100 + i: texts[i] + " end" for i in range(10)} | {200: None, 201: "", 202: "12 34"}
    docs = documents(spark, texts, {i: "ab"[i % 2] for i in texts}).select("doc_id", "text", "lang", "source", "n_chars")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(Counter(r.doc_id for r in docs.collect()))
    assert set(kept[0]) == {i for i in texts if i < 200}
    assert set(kept[1]) == set(range(60))
    assert set(kept[2]) <= set(range(60)) and 80 <= sum(kept[2].values()) <= 100 and max(kept[2].values()) == 2
    encoded = corpus_pipeline.STAGES[3][1](spark, docs, "")
    assert encoded.count() == sum(kept[2].values()) and encoded.where("n_tokens = 0").count() == 0


def test_an_empty_corpus(spark):
    docs = documents(spark, {1: "a"}).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_a_whole_run(spark, scratch):
    """Odd rows among clean ones: repeated rows, missing ids, a very long text, columns of the user's own."""
    texts = {i: prose(i, 150) for i in range(40)} | {50: prose(50, 30_000), 51: texts_end(prose(3, 150)), 52: "42"}
    docs = documents(spark, texts, {i: "ab"[i % 2] for i in texts})
    rows = docs.selectExpr("doc_id", "text", "lang", "source", "n_chars", "1D as score", "'x' as _1", "2 as uses")
    nameless = rows.where("doc_id in (7, 52)").selectExpr("cast(null as long) as doc_id", *rows.columns[1:])
    rows = rows.unionByName(rows.where("doc_id < 5")).unionByName(nameless)
    rows.write.parquet(os.path.join(scratch, "documents.parquet"))

    kept = rows
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        kept = stage(spark, kept, scratch).checkpoint()
        assert kept.columns == rows.columns
        ids = Counter(r.doc_id for r in kept.collect())
        if number == 0:  # the row without letters goes, with or without a doc_id
            assert ids == Counter([*range(40), 50, 51, *range(5), None])
        if number == 1:
            assert ids == Counter([*range(40), 50, None])

    pieces = parse_ranks(tokenizer_file(BYTE_RANKS))
    found = corpus_pipeline.run(spark, scratch).collect()
    assert 40 <= len(found) and max(Counter(r.doc_id for r in found).values()) <= 2
    for r in found:
        ids = np.frombuffer(r.ids, "<u4")
        decoded = b"".join(pieces[i] for i in ids).decode()
        assert decoded == texts[7 if r.doc_id is None else r.doc_id] and len(ids) == r.n_tokens
        assert 0 <= r.shard < corpus_pipeline.SHARDS and 0 <= r.position < 1


def texts_end(text: str) -> str:
    return text + " end"


def test_wrong_ids_stop_the_run(spark):
    """Pieces made up so that two of them decode wrongly."""
    pieces = [bytes([i]) for i in range(256)]
    docs = documents(spark, {1: "abc", 2: None})
    assert {r.doc_id: r.n_tokens for r in encode_checked(docs, pieces).collect()} == {1: 3, 2: 0}

    class Wrong(list):
        def __getitem__(self, i):
            return b"?"

    with pytest.raises(Exception, match="do not decode"):
        encode_checked(docs, Wrong(pieces)).collect()
