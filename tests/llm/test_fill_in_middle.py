"""Fill-in-the-middle examples against a plain version by string slices, and back again."""

from __future__ import annotations

import hashlib
import re

import pytest

from flightops.llm.fill_in_middle import FillPolicy, exchange, fill_in_middle, restore, restore_documents, round_trip
from tests.llm.rows import documents, prose

TEXTS = {i: "\n".join(prose(i * 50 + k, 9) for k in range(i % 7)) + "\n" * (i % 3) for i in range(80)} | {
    100: None,
    101: "",
    102: "one line <S> with a sentinel",
    103: "grün ß\n中文\r\n\n\nlast",
    104: "\n",
    105: prose(1, 60_000).replace(" seven", "\n"),
    106: "<\nP>\n<S\n>",
}


def expected(doc_id: int | None, text: str | None, suffix_first: int = 50) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_version(spark):
    docs = documents(spark, TEXTS).selectExpr("*", "'theirs' as form", "'theirs' as output", "1 as n")
    found = {r[0]: tuple(r[1:]) for r in fill_in_middle(docs).collect()}
    assert found == {i: expected(i, text) for i, text in TEXTS.items()}
    assert {row[1] for row in found.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("policy", [FillPolicy(), FillPolicy(percent=0), FillPolicy(suffix_first_percent=0)])
def test_texts_come_back(spark, policy):
    docs = documents(spark, TEXTS)
    for rows in (restore_documents(fill_in_middle(docs, policy)), round_trip(docs, policy)):
        assert {r.doc_id: r.restored for r in rows.collect()} == {i: text or "" for i, text in TEXTS.items()}
    forms = {r.form for r in fill_in_middle(docs, policy).collect()}
    assert forms == {0: {"plain"}}.get(policy.percent, {"plain", "psm"} | ({"spm"} if policy == FillPolicy() else set()))


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "a\nb\nc")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, *r[1:]) for r in fill_in_middle(rows).collect())
    assert found == [(0, *expected(None, "a\nb\nc")), (1, *expected(1, "a\nb")), (1, *expected(1, "a\nb"))]
    assert round_trip(rows.where("false")).count() == 0


def test_blocks_change_places():
    for start, middle, end in ((0, 3, 10), (2, 2, 7), (4, 9, 9), (1, 5, 10)):
        data = bytearray(b"abcdefghij")
        exchange(data, start, middle, end)
        assert data == b"abcdefghij"[:start] + b"abcdefghij"[middle:end] + b"abcdefghij"[start:middle] + b"abcdefghij"[end:]
        exchange(data, start, start + end - middle, end)
        assert data == b"abcdefghij"
    assert restore(b"<S>c<P>a<M>b", "spm") == restore(b"<P>a<S>c<M>b", "psm") == b"abc"
