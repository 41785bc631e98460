"""Disguised words are restored, and held-out toxic texts found, however they are written.

All texts are made up for the tests, insults and disguises included.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from flightops.llm.deobfuscation import Restorer, count_letters, restore_texts
from flightops.llm.toxicity import learn_toxicity, score_toxicity
from tests.llm.rows import documents, prose

INSULTS = ("idiot", "loser", "stupid", "worthless")


@pytest.fixture(scope="module")
def corpus(spark):
    texts = {i: prose(i, 80) + f" you {INSULTS[i % 4] if i % 3 == 0 else 'friend'} go home" for i in range(300)}
    return documents(spark, texts).selectExpr("*", "0 as toxic", "'theirs' as terms")


@pytest.fixture(scope="module")
def letters(corpus):
    return count_letters(corpus)


def test_disguised_words_are_restored(spark, letters):
    written = {
        "you 1d10t": "you idiot",
        "i d i o t": "idiot",
        "a W.O.R.T.H.L.E.S.S one": "a worthless one",
        "l0s3r, $tupid!": "loser, stupid!",
        "st*pid idiooooooot": "stupid idiot",
        "River 2023 and winter12, all at 10:30": "River 2023 and winter12, all at 10:30",
        "": "",
    }
    restorer = Restorer(letters)
    assert {text: restorer.restore(text) for text in written} == written
    rows = restore_texts(documents(spark, dict(enumerate([*written, None]))), letters).collect()
    assert [r.restored for r in sorted(rows, key=lambda r: r.doc_id)] == [*written.values(), None]


def test_decoding_finds_the_likeliest_path(letters):
    restorer = Restorer(letters)
    for written in ("1d10t", "l 0 s", "gr33n", "aaa1t"):
        paths = []
        for path in itertools.product(*restorer.lattice(written)):
            total, context = sum(cost for _, _, cost in path), b" "
            for byte in "".join(letter for _, letter, _ in path).encode() + b" ":
                if byte != 32 or not context.endswith(b" "):
                    context = context[-3:] + bytes([byte])
                    total += restorer.likelihood(context)
            paths.append((total, "".join(text for text, _, _ in path)))
        best = max(total for total, _ in paths)
        assert restorer.decode(written) in {text for total, text in paths if total > best - 1e-9}


def test_letters_are_counted_over_the_whole_corpus(spark, letters):
    one, two = (count_letters(documents(spark, texts)) for texts in ({1: "ab AB", 2: None}, {1: "ab AB", 2: "ab"}))
    assert Restorer(one)._count(b"ab") == 2 and Restorer(two)._count(b"ab") == 3
    assert Restorer(one)._count(b" ab ") == 2 and letters.sum() > 300 * 80 * 5
    assert not count_letters(documents(spark, {1: "a"}).where("false")).any()


def test_held_out_texts_are_told_apart(spark, corpus, letters):
    labels = corpus.selectExpr("doc_id", "1 as quality", "cast(doc_id % 3 = 0 as int) as toxic", "'x' as text")
    odd = spark.createDataFrame([(None, 1, 1, ""), (7, 1, None, ""), (999, 1, 1, "")], labels.schema)
    model = learn_toxicity(corpus, labels.where("doc_id % 5 != 0").unionByName(odd), letters)
    found = {r.doc_id: r for r in score_toxicity(corpus, letters, model).collect()}
    assert all(found[i].predicted == (i % 3 == 0) and 0 <= found[i].score <= 1 for i in range(300))

    clean = prose(999, 90)
    texts = {1: clean, 2: f"{clean} 1D10T", 3: f"s t u p i d {clean}", 4: None, 5: "", 6: "2023", 7: f"{clean * 300} l0ser"}
    rows = documents(spark, texts)
    scored = {r.doc_id: r.predicted for r in score_toxicity(rows.unionByName(rows), letters, model).collect()}
    assert scored == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 1}
    assert score_toxicity(rows, letters, model).unionByName(score_toxicity(rows, letters, model)).count() == 14


def test_without_labels_nothing_is_toxic(spark, corpus):
    none = corpus.selectExpr("doc_id", "0 as toxic").where("false")
    model = learn_toxicity(corpus, none, np.zeros(1 << 18, np.int64))
    assert max(r.score for r in score_toxicity(corpus, np.zeros(1 << 18, np.int64), model).collect()) < 1e-9
