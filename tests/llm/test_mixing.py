"""Mixing sources and dealing documents to shards."""

from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from flightops.llm import mixing
from flightops.llm.mixing import MixPolicy, mix_sources, plan_mix, repeat_documents, source_targets, split_blocks
from flightops.llm.sharding import shard_documents
from tests.llm.rows import documents, prose


@pytest.fixture(scope="module")
def docs(spark):
    texts = {i: prose(i, 1 + i * 7 % 300) for i in range(3000)} | {5000: None, 5001: " \n", 5002: prose(1, 20_000)}
    names = {i: "abcde"[min(4, i % 11)] for i in texts}
    names |= {i: None for i in range(0, 3000, 13)} | {5002: "b"}
    return texts, names, documents(spark, texts, names)


def test_targets_follow_weights_until_a_source_is_used_up():
    policy = MixPolicy(weights=(5, 2, 1), volume=1.5, most_passes=2)
    assert source_targets([1000, 1000, 1000], policy) == [2000, pytest.approx(2500 * 2 / 3), pytest.approx(2500 / 3)]
    assert source_targets([100, 10_000, 10_000], policy)[0] == 200
    assert source_targets([], policy) == [] and source_targets([0, 0], policy) == [0, 0]
    assert sum(source_targets([7, 900, 31, 5, 5000], policy)) == pytest.approx(1.5 * 5943)


def test_the_mix_meets_its_targets(docs):
    texts, names, table = docs
    rows = mix_sources(table).collect()
    assert len(rows) == len(texts)
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    taken, total, target = Counter(), Counter(), {}
    for r in rows:
        source = names[r.doc_id]
        assert r.source == source and 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
        total[source] += r["size"]
        target[source] = (r.source_size, r.target)
    for source, (size, wanted) in target.items():
        assert size == total[source] and abs(taken[source] - wanted) <= 1
    assert sum(taken.values()) == pytest.approx(1.5 * sum(sizes.values()), abs=5)


def test_equals_a_plain_version(docs):
    """Documents in the order of their hash, taken from the front until the target is met."""
    texts, names, table = docs
    found = {r.doc_id: r for r in mix_sources(table).collect()}
    hashes = {i: xxhash.xxh64_intdigest(struct.pack("<q", i), 42) for i in texts}
    draw = {i: xxhash.xxh64_intdigest(struct.pack("<i", 11), h) >> 33 for i, h in hashes.items()}
    for source in set(names.values()):
        own = sorted((i for i in texts if names[i] == source), key=lambda i: (draw[i], i))
        size, left = found[own[0]].source_size, round(found[own[0]].target)
        full, left = divmod(left, size)
        for i in own:
            part = min(left, found[i]["size"])
            left -= part
            assert found[i].taken == full * found[i]["size"] + part


def test_only_what_a_shard_gets_is_taken(docs, monkeypatch):
    """The mix follows the tree: blocks that it deals to nobody are missing, others move with it."""
    whole = {r.doc_id: r for r in mix_sources(docs[2]).collect()}
    split = mixing.split_blocks

    def half_of_them(blocks, shards, random):  # the tree calls itself with fewer shards
        return split(blocks // 2, shards, random)[::-1] if shards == 16 else split(blocks, shards, random)

    monkeypatch.setattr(mixing, "split_blocks", half_of_them)
    half = {r.doc_id: r for r in mix_sources(docs[2]).collect()}
    taken = [sum(r.taken for r in rows.values()) for rows in (whole, half)]
    assert 0.35 < taken[1] / taken[0] < 0.6
    assert sum(whole[i].uses != half[i].uses for i in whole) > len(whole) / 2


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "d e", "x"), (None, "f", None), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as block", "'' as uses")
    found = mix_sources(table).collect()
    assert len(found) == 5 and all(0 <= r.taken <= 2 * r["size"] for r in found)
    assert len({tuple(r.uses) for r in found if r.doc_id == 1}) == 1
    again = repeat_documents(table, plan_mix(table))
    assert again.columns == table.columns and 4 <= again.count() <= 8


def test_reruns_and_other_partitions_give_the_same_mix(docs):
    table = docs[2]
    first, second = ({r.doc_id: r for r in mix_sources(t).collect()} for t in (table, table.repartition(7)))
    assert first == second


def test_shards_get_equal_parts(docs):
    words = Counter()
    for r in mix_sources(docs[2], MixPolicy(shards=4)).collect():
        for use in r.uses:
            words[use["shard"]] += use["words"]
    assert sorted(words) == [0, 1, 2, 3]
    assert max(words.values()) - min(words.values()) < 4096 * 8 + 20_000


def test_the_tree_splits_all_blocks():
    blocks = np.array([100, 7, 0, 53])
    dealt = split_blocks(blocks, 5, np.random.default_rng(1))
    assert dealt.sum(axis=0).tolist() == blocks.tolist()
    assert dealt.sum(axis=1).tolist() == [32] * 5


def test_documents_are_repeated_whole(docs):
    texts, _, table = docs
    repeated = repeat_documents(table, plan_mix(table))
    assert repeated.columns == table.columns
    counts = Counter(r.doc_id for r in repeated.select("doc_id", "text").collect())
    for r in mix_sources(table).collect():
        assert abs(counts[r.doc_id] * r["size"] - r.taken) <= r["size"] / 2


def test_mixing_nothing(docs):
    assert mix_sources(docs[2].where("false")).count() == 0
    assert {r.taken for r in mix_sources(docs[2].where("text is null")).collect()} == {0}


def test_shards_are_even_stable_and_numbered(spark, docs):
    texts, _, table = docs
    now = {r.doc_id: r for r in shard_documents(table, 16).collect()}
    slots = defaultdict(list)
    for r in now.values():
        slots[r.shard].append(r.slot)
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 120 < min(map(len, slots.values())) and max(map(len, slots.values())) < 260
    grown = {r.doc_id: r.shard for r in shard_documents(table, 17).collect()}
    moved = [i for i in now if grown[i] != now[i].shard]
    assert {i: r.grown_shard for i, r in now.items()} == grown
    assert {grown[i] for i in moved} == {16} and 100 < len(moved) < 260


def test_sharding_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, None)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert len(found) == 4 and len({(r.shard, r.slot) for r in found}) == 4
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 2).count() == 0
