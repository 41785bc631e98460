"""Distances of sources against a plain version that goes through every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from flightops.llm import source_divergence as sd
from tests.llm.rows import DOCUMENTS, prose


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((v or "" for v in row) for row in rows):
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        spread[lang].update(set(terms))
    result = set()
    for lang, source in counts:
        kept = {term for term, n in spread[lang].items() if n >= least}
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def part(count: Counter, term: str, kept=kept) -> int:
            return 1 + 10**9 * (count[term] + 2) // (sum(count[t] for t in kept) + 2 * len(kept))

        def distance(one: Counter, two: Counter, term: str) -> int:
            p, q = part(one, term), part(two, term)
            return (p - q) ** 2 // (p + q)

        own, whole = counts[lang, source], sum(sources.values(), Counter())
        pairs = [(s, sum(distance(own, c, t) for t in kept)) for s, c in sources.items() if s != source]
        terms = [(t, distance(own, whole, t)) for t in kept if own[t] and part(own, t) > part(whole, t)]
        for name, items, limit in (("pair", pairs, None), ("term", terms, top)):
            order = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
            result |= {(lang, source, name, item, value, rank) for rank, (item, value) in enumerate(order, 1)}
    return result


def test_equals_a_plain_version(spark):
    draw = random.Random(3)
    rows = [(prose(i, draw.randrange(60)).title(), draw.choice("ab"), draw.choice("wxyz")) for i in range(150)]
    # Made-up odd rows: nulls, texts without terms, letters beyond ASCII, a source of its own, a repeated row.
    rows += [(None, "a", "blank"), ("12 34", None, "x"), ("", "c", "x"), ("", "c", "y"), ("ÄÖ Äö_äö", "a", None)]
    rows += [("Été-été ÉTÉ\x7f中文", "b", "w")] * 5 + [("long " * 30_000, "a", "w")]
    table = [(i, text, lang, source, 0) for i, (text, lang, source) in enumerate(rows)]
    docs = spark.createDataFrame(table, DOCUMENTS).selectExpr("*", "'theirs' as term", "1 as count", "2 as terms")
    found = sd.source_divergence(docs, least_documents=4, top_terms=7).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == expected(rows, 4, 7)


def test_without_terms_or_rows(spark):
    docs = spark.createDataFrame([(1, "few words", "a", s, 0) for s in "xy"], DOCUMENTS)
    found = {tuple(row) for row in sd.source_divergence(docs).collect()}
    assert found == {("a", "x", "pair", "y", 0, 1), ("a", "y", "pair", "x", 0, 1)}
    assert sd.source_divergence(docs.where("false")).count() == 0


def test_runs_give_the_sum_over_all_terms():
    draw = np.random.default_rng(1)
    one, two = (np.sort(draw.integers(0, 4, 500)) for _ in range(2))
    lengths = draw.integers(1, 9, 500)
    p, q = sd.shares(one, 10**13, 900), sd.shares(two * 10**11, 10**13, 900)
    runs = [sd.encode_runs(values) for values in (p, q)]
    assert max(len(starts) for starts, _ in runs) <= 4
    whole = sum(int(a - b) ** 2 // int(a + b) * int(n) for a, b, n in zip(p, q, lengths, strict=True))
    assert sd.run_distance(*runs, np.append(0, np.cumsum(lengths))) == whole
