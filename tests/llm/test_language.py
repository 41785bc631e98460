"""The language network: held-out accuracy, gradients and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flightops.llm.jobs import document_languages
from flightops.llm.language_id import identify_languages, learn_languages, to_windows, train
from flightops.llm.tables import documents as read_documents
from tests.conftest import folder
from tests.llm.rows import documents


def test_accuracy_on_documents_that_were_not_learned_from(spark):
    docs = read_documents(spark, folder("sf0.1")).where("lang is not null").select("doc_id", "lang")
    found = document_languages(spark, folder("sf0.1")).where("held_out").join(docs, "doc_id")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert rows > 1500 and right > 0.97


def test_odd_texts_and_missing_models(spark):
    texts = {1: "the river and the bridge " * 3, 2: None, 3: "", 4: "123 ...", 5: "der fluss und die brücke " * 4000, 6: "日本"}
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 5, "de").when(F.col("doc_id") == 1, "en"))
    model = learn_languages(docs)
    assert model.languages == ["de", "en"]
    rows = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert {i: r.lang_pred for i, r in rows.items() if i != 6} == {1: "en", 2: "und", 3: "und", 4: "und", 5: "de"}
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert learn_languages(docs.where("lang is null")) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(docs.where("false"), model).count() == 0


def test_training_is_repeatable_and_long_texts_count_whole():
    texts, labels = [b"aaa bbb aab", b"xyz zyx xxy"] * 40, ["a", "x"] * 40
    one, two = (train(texts, labels, epochs=3) for _ in range(2))
    assert np.array_equal(one.kernels, two.kernels)
    windows = to_windows(np.frombuffer(b"q" * 1000, np.uint8))
    assert windows.shape == (4, 256) and (windows != 0).sum() == 1000
    chances = one.probabilities(to_windows(np.frombuffer(b"aab aaa bbb", np.uint8)))
    assert abs(chances.sum() - 1) < 1e-5 and chances[0, 0] > 0.5


