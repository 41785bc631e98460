"""Near-duplicate documents and vectors against brute force over all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from flightops.llm import groups, minhash_dedup, similar, vector_dedup
from flightops.llm.minhash_dedup import near_duplicates
from flightops.llm.vector_dedup import near_duplicate_vectors
from tests.llm.rows import documents, prose


def smallest_reachable(ids, links):
    """The smallest id that links reach from each id."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b), near[b].add(a)
    found = {}
    for start in sorted(ids):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo += near[at]
    return found


def shingles(text):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans(upper, upper.lower())))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return sets, smallest_reachable(sets, links)


def edited(text, seed, changes):
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base = {i: prose(i, 5 + 17 * i) for i in range(30)}
    passage = prose(999, 60)
    made = dict(base)
    for i in range(30):
        made[100 + i] = edited(base[i], i, 1 + i // 8)  # near and not so near copies
        made[200 + i] = base[i].upper() if i % 3 else base[i].replace(" ", "\n\t")
        made[300 + i] = f"{passage} {prose(5000 + i, 90)}"  # a shared passage alone links nothing
    made |= {400: None, 401: "", 402: " \n\t", 403: "one", 404: "ONE", 405: "one two three", 406: "one two"}
    made |= {407: "cafÉ noir", 408: "café noir", 409: prose(7, 30_000), 410: edited(prose(7, 30_000), 1, 50)}
    return made


def test_documents_match_brute_force(spark, texts):
    sets, components = expected_groups(texts)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == components
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_groups_are_compared_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(similar, "BUCKET_BLOCK", 2)
    monkeypatch.setattr(minhash_dedup, "CONFIRM_SHINGLES", 300)
    few = {i: edited(prose(3, 80), i, 3) for i in range(25)} | {i: t for i, t in texts.items() if i >= 400}
    _, components = expected_groups(few)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(spark, few)).collect()} == components


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, {3: prose(1, 40), 5: prose(1, 40)})
    odd = docs.unionByName(docs.where("doc_id = 5")).unionByName(docs.where("doc_id = 3").selectExpr(
        "cast(null as long) as doc_id", *[c for c in docs.columns if c != "doc_id"]))
    rows = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(odd).collect())
    assert rows == [(0, None, True), (3, 3, True), (5, 3, False), (5, 3, False)]
    assert near_duplicates(docs.where("false")).count() == 0


def test_registers_are_a_function_of_the_smallest_hash():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, dtype=np.uint64)
    packed = minhash_dedup.registers(hashes)
    assert len(packed) == minhash_dedup.REGISTERS and (packed != minhash_dedup.EMPTY).all()
    assert (minhash_dedup.registers(hashes[:2]) != minhash_dedup.EMPTY).sum() <= 2
    # Adding hashes can only lower the smallest one, which never has fewer leading zeros.
    more = minhash_dedup.registers(np.append(hashes, hashes[:100] + np.uint64(1)))
    assert ((more >> 10) >= (packed >> 10)).all()


def test_sketches_let_links_pass_and_tell_short_texts_apart():
    draw = np.random.default_rng(4)

    def sketches(sizes, shared):
        common = draw.integers(0, 2**64, shared, dtype=np.uint64)
        sets = [np.append(common, draw.integers(0, 2**64, n - shared, dtype=np.uint64)) for n in sizes]
        made = [minhash_dedup.estimate_sketch(minhash_dedup.registers(s), len(s)) for s in sets]
        return np.frombuffer(b"".join(made), np.uint8).reshape(len(sets), -1)

    for sizes, shared in [((3, 4), 3), ((7, 7), 6), ((70, 70), 60), ((3000, 4000), 3000), ((1, 1), 1)]:
        for _ in range(50):
            one, other = sketches(sizes, shared)
            assert minhash_dedup.looks_similar(one, other[None]).all()
    # Many short texts with one phrase in common would otherwise all be compared in full.
    phrase = sketches([3] * 500, 1)
    assert np.mean(minhash_dedup.looks_similar(phrase[0], phrase[1:])) < 0.02


def test_spanning_links_connect_what_all_links_connect():
    random_links = np.random.default_rng(1).random((60, 60)) < 0.02
    random_links |= random_links.T
    found = groups.spanning_links(60, lambda i, others: random_links[i, others])
    every = [(i, j) for i in range(60) for j in range(i) if random_links[i, j]]
    assert smallest_reachable(range(60), found) == smallest_reachable(range(60), every)
    assert len(found) == 60 - len(set(smallest_reachable(range(60), every).values()))


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(2)
    centers = draw.normal(size=(60, 24))
    rows = {i: c for i, c in enumerate(centers)}
    for i in range(400):
        rows[100 + i] = centers[i % 20] + draw.normal(size=24) * draw.choice([0.05, 0.2, 0.35])
    rows = {i: [float(np.float32(x)) for x in v] for i, v in rows.items()}
    rows |= {600: rows[0], 601: [2 * x for x in rows[0]], 602: [-x for x in rows[0]]}
    odd = {700: None, 701: [0.0] * 24, 702: [float("nan")] * 24, 703: [float("inf")] * 24, 704: [None] * 24, 705: []}
    return rows, odd


def expected_links(rows):
    ids = list(rows)
    units = np.array([rows[i] for i in ids])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    components = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in np.argwhere(linked)])
    return {i: (int(n), components[i]) for i, n in zip(ids, linked.sum(axis=1), strict=True)}


@pytest.mark.parametrize("block", [2048, 16])
def test_vectors_match_brute_force(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "COMPARE_BLOCK", block)
    monkeypatch.setattr(similar, "BUCKET_BLOCK", block)
    rows, odd = vectors
    table = spark.createDataFrame([(i, v, 0) for i, v in (rows | odd).items()], VECTORS)
    rows_found = near_duplicate_vectors(table.selectExpr("*", "1 as component", "'x' as sketch", "0 as id")).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows_found)
    found = {r.vec_id: (r.n_links, r.component_id) for r in rows_found}
    expected = expected_links(rows)
    assert {i: found[i] for i in odd} == {i: (0, i) for i in odd}
    assert all(found[i][0] <= n for i, (n, _) in expected.items())
    assert sum(found[i][1] == component for i, (_, component) in expected.items()) >= 0.99 * len(expected)
    total = sum(n for n, _ in expected.values())
    assert sum(found[i][0] for i in expected) >= 0.99 * total > 0


def test_repeated_vectors_count_as_others(spark):
    rows = [(4, [1.0, 0.0]), (4, [1.0, 0.0]), (2, [1.0, 0.01]), (9, [0.0, 1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(tuple(r) for r in found) == [(2, 2, 2, True), (4, 2, 2, False), (4, 2, 2, False), (9, 0, 9, True)]


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    nulls = spark.createDataFrame([(1, None, 0), (None, [1.0, 0.0], 0), (2, [1.0, 0.0], 0)], VECTORS)
    rows = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(nulls).collect()}
    assert rows == {(1, 0, 1, True), (None, 0, None, True), (2, 0, 2, True)}
