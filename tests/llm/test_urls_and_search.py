"""URL verdicts on hand-made addresses, and top-k search against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightops.llm import vector_topk
from flightops.llm.shingles import mix
from flightops.llm.url_filter import (
    ALLOWED_URLS,
    BLOCKED_URLS,
    FEATURES,
    NGRAMS,
    block_probabilities,
    judge_urls,
    ngram_features,
    train_weights,
)
from flightops.llm.vector_topk import cover_tree, top_matches

URLS = {
    "http://a.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "http://example.net/de/x": ("example.net", "/de/x", "net/", "block"),
    "https://shop.example.com/de/": ("shop.example.com", "/de/", "example.com/de/", "block"),
    "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
    "http://x.org/fr/?/a": ("x.org", "/fr/", "org/fr/", "allow"),
    "http://x.org/fr": ("x.org", "/fr", None, None),
    "http://x.org?u=http://y.net/": ("x.org", "", None, None),
    "http://x.net#top/": ("x.net", "", None, None),
    "http://x.net:80/": ("x.net:80", "/", None, None),
    "x.net/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
    "http://É.net/Ä": ("É.net", "/Ä", "net/", "block"),
    "http://long.net/" + "a" * 100_000: ("long.net", "/" + "a" * 100_000, "net/", "block"),
}


def test_rules_and_parts(spark):
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(URLS)], "page_id long, url string")
    pages = pages.withColumn("host", F.lit("theirs")).withColumn("rule", F.lit(1))
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(URLS.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        expected = verdict or ("block" if rows[i].block_probability > 0.5 else "allow")
        assert rows[i].verdict == expected
    assert judge_urls(pages.where("false")).count() == 0


def chances(urls, weights):
    return block_probabilities([np.frombuffer(url.encode(), np.uint8) for url in urls], weights)


def test_hosts_that_are_not_in_the_table():
    weights = train_weights()
    assert (chances(ALLOWED_URLS, weights) < 0.5).all() and (chances(BLOCKED_URLS, weights) > 0.5).all()
    unseen = ["m.ads-track.example.com/es/3", "adult-x.example.org/fr/9", "best-casino.example.com/", "pills.example.net/en/buy"]
    assert not {url.split("/")[0] for url in unseen} & {url.split("/")[0] for url in BLOCKED_URLS}
    assert (chances(unseen, weights) > 0.5).all()
    assert (chances(["library.example.org/en/books", "blog.gardening.example.com/en/328/"], weights) < 0.5).all()


def test_leaving_urls_out_of_training():
    """Each URL judged by a model that has not seen it."""
    right = 0
    for i in range(10):
        kept = [[url for n, url in enumerate(urls) if n % 10 != i] for urls in (ALLOWED_URLS, BLOCKED_URLS)]
        weights = train_weights(*kept, rounds=1000)
        right += int((chances(ALLOWED_URLS[i::10], weights) < 0.5).sum())
        right += int((chances(BLOCKED_URLS[i::10], weights) > 0.5).sum())
    assert right >= 0.8 * len(ALLOWED_URLS + BLOCKED_URLS)


def test_features_and_scores_equal_a_plain_version():
    urls, weights = ["a.b/c", "ab", "", "a.b/a.b/a.b", "münchen.de/ß"], np.random.default_rng(1).normal(size=FEATURES + 1)
    rows, features = ngram_features([np.frombuffer(url.encode(), np.uint8) for url in urls])
    for number, url in enumerate(urls):
        data, counts = url.encode(), Counter()
        for n in NGRAMS:
            for start in range(len(data) - n + 1):
                packed = int.from_bytes(bytes([n]) + data[start : start + n], "big")
                counts[int(mix(np.array([packed], np.uint64))[0]) % FEATURES] += 1
        assert Counter(features[rows == number].tolist()) == counts
        length = max(sum(c * c for c in counts.values()) ** 0.5, 1)
        total = sum(c * weights[f] for f, c in counts.items()) / length + weights[-1]
        assert chances(urls, weights)[number] == pytest.approx(1 / (1 + np.exp(-total)))


def test_own_rules_and_labelled_urls(spark):
    """Made-up lists turn the verdicts around."""
    pages = spark.createDataFrame([(1, "http://casino.example.com/slots"), (2, "http://library.example.com/books")], "page_id long, url string")
    found = judge_urls(pages, rules=(("example.com", "/none", "allow"),), allowed=BLOCKED_URLS, blocked=ALLOWED_URLS)
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "allow", 2: "block"}
    assert judge_urls(pages.unionByName(pages)).count() == 4


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("size", [1.0, 1e-3, 1e5, 2e5])
def test_matches_are_exact(spark, size):
    draw = np.random.default_rng(3)
    vectors = np.vstack([draw.normal(size=(400, 12)), np.repeat(draw.normal(size=(5, 12)), 30, axis=0)]) * size
    vectors = vectors.astype(np.float32)
    odd = [(900, None, 0), (910, [float("nan")] * 12, 0), (920, [None] + [1.0] * 11, 0), (None, [1.0] * 12, 0)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 as score", "2 as rank")
    whole = [[int(np.floor(float(x) * 1024)) for x in v] for v in vectors]
    expected = set()
    for query in range(0, len(vectors), 10):
        others = [(i, other) for i, other in enumerate(whole) if i != query]
        scores = sorted((-sum(a * b for a, b in zip(whole[query], other, strict=True)), i) for i, other in others)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in top_matches(table, F.col("vec_id") % 10 == 0, block=90).collect()} == expected


def test_few_and_no_candidates(spark):
    few = spark.createDataFrame([(10, [1.0], 0), (1, [0.5], 0), (1, [0.5], 0), (10, [1.0], 0)], VECTORS)
    found = top_matches(few, F.col("vec_id") % 10 == 0).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 524288), (2, 1, 524288)]
    assert top_matches(few.where("false"), F.lit(True)).count() == 0


def test_large_scores(spark):
    rows = [(0, [4e6, 0.0], 0), (1, [1.0, 3e30], 0), (2, [-4e6, 1.0], 0), (3, [2.0, -1e38], 0)]
    found = top_matches(spark.createDataFrame(rows[:3], VECTORS), F.col("vec_id") == 0, k=1).first()
    assert (found.vec_id, found.score) == (1, 4_000_000 * 1024 * 1024)
    found = top_matches(spark.createDataFrame(rows[:2] + rows[3:], VECTORS), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 2 * 4_000_000 * 1024 * 1024), (1, 4_000_000 * 1024 * 1024)]
    for odd in ([4e6, 0.0], [-4e6, 0.0]):
        with pytest.raises(Exception, match="does not fit a long"):
            top_matches(spark.createDataFrame([rows[0], (5, odd, 0)], VECTORS), F.col("vec_id") == 0).collect()


def test_groups_out_of_reach_do_not_meet(spark, monkeypatch):
    """On clustered vectors most pairs of groups are never brought together."""
    met, decide = [], vector_topk.promising_pairs

    def watched(centers, *rest):
        pairs = decide(centers, *rest)
        met.append((len(pairs), len(centers)))
        return pairs

    monkeypatch.setattr(vector_topk, "promising_pairs", watched)
    draw = np.random.default_rng(9)
    centers = draw.normal(size=(20, 16))
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    vectors = np.repeat(centers, 50, axis=0) + draw.normal(size=(1000, 16)) * 0.01
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], VECTORS)
    found = top_matches(table, F.col("vec_id") % 10 == 0, block=50).collect()
    assert len(found) == 1000 and all(r.vec_id // 50 == r.query_id // 50 for r in found)
    (pairs, groups), = met
    assert groups == 20 and pairs < groups * (groups - 1) / 10


def test_tree_covers_and_separates():
    draw = np.random.default_rng(4)
    points = np.repeat(draw.normal(size=(40, 5)), 50, axis=0) + draw.normal(size=(2000, 5)) * 0.01
    todo, leaves = [cover_tree(points)], []
    assert todo[0].children
    while todo:
        node = todo.pop()
        assert (np.linalg.norm(points[node.rows] - node.center, axis=1) <= node.radius + 1e-9).all()
        for i, child in enumerate(node.children):
            assert child.radius <= node.radius / 2
            assert all(np.linalg.norm(child.center - c.center) > node.radius / 2 for c in node.children[:i])
        assert not node.children or (node.children[0].center == node.center).all()
        todo += node.children
        leaves += [] if node.children else node.rows.tolist()
    assert sorted(leaves) == list(range(2000))
