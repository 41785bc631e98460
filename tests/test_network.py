"""Graph queries against brute-force versions on the collected route lists."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightops.operators.graph import bfs_hops, connected_components, pagerank
from flightops.plans import network
from flightops.star import load_star
from tests.conftest import folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def star(spark, request):
    return load_star(spark, folder(request.param))


def _airports(star):
    return {r.airport_id: (r.city, r.country) for r in star.airports.collect()}


def test_components_match_union_find(star):
    airports = _airports(star)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in star.flight_facts.where(F.col("flights") > 0).select("origin_id", "dest_id").collect():
        o, d = airports.get(r.origin_id), airports.get(r.dest_id)
        if o and d and None not in o and None not in d:
            a, b = find(o), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {(r.city, r.country): ((r.component_city, r.component_country), r.cities) for r in network.city_network_components(star).collect()}
    assert got == expected


def test_hops_match_breadth_first_search(star):
    airports = _airports(star)
    facts = star.flight_facts.collect()
    departures = {}
    for f in facts:
        if f.origin_id in airports and f.flights is not None:
            departures[f.origin_id] = departures.get(f.origin_id, 0) + f.flights
    hub = min(departures, key=lambda a: (-departures[a], a))
    operated = {}
    for f in facts:
        o, d = airports.get(f.origin_id), airports.get(f.dest_id)
        if o and d and None not in o and None not in d and f.flights is not None and f.cancelled is not None:
            operated[(o, d)] = operated.get((o, d), 0) + f.flights - f.cancelled
    graph = {}
    for (o, d), n in operated.items():
        if n > 0:
            graph.setdefault(o, set()).add(d)
    start = airports[hub]
    hops = {start: 0}
    queue = deque([start])
    while queue:
        c = queue.popleft()
        for nxt in graph.get(c, ()):
            if nxt not in hops:
                hops[nxt] = hops[c] + 1
                queue.append(nxt)
    got = {(r.city, r.country): r.hops for r in network.hop_distance_from_hub(star).collect()}
    assert got == hops


def test_pagerank_matches_dense_solution(star):
    ids = sorted(r.airport_id for r in star.airports.collect())
    index = {a: i for i, a in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for f in star.flight_facts.collect():
        if f.origin_id in index and f.dest_id in index and f.origin_id != f.dest_id and f.flights:
            w[index[f.origin_id], index[f.dest_id]] += f.flights
    w[w < 0] = 0
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out <= 0].sum()
        r = 0.15 / n + 0.85 * (p.T @ r + dangling / n)
    got = {row.airport_id: row.rank for row in network.airport_pagerank(star).collect()}
    assert set(got) == set(ids)
    for a in ids:
        assert got[a] == pytest.approx(r[index[a]], rel=1e-3)
    assert sum(got.values()) == pytest.approx(1.0)


def test_graph_operators_on_small_graphs(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 5), (6, 6)], "src long, dst long")
    comps = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    hops = {r.vertex: r.hops for r in bfs_hops(edges, spark.createDataFrame([(2,)], "vertex long")).collect()}
    assert hops == {2: 0, 3: 1}
    verts = spark.createDataFrame([(i,) for i in range(1, 4)], "vertex long")
    weighted = spark.createDataFrame([(1, 2, 1.0)], "src long, dst long, weight double")
    ranks = {r.vertex: r.rank for r in pagerank(verts, weighted).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    assert ranks[2] > ranks[1] == pytest.approx(ranks[3])


def test_long_chains_are_followed_to_their_end(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    hops = bfs_hops(edges.where("src < 12"), spark.createDataFrame([(0,)], "vertex long")).collect()
    assert {r.vertex: r.hops for r in hops} == {i: i for i in range(13)}


def test_ranks_that_do_not_settle_are_an_error(spark):
    vertices = spark.createDataFrame([(1,), (2,), (3,)], "vertex long")
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 5.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        pagerank(vertices, edges, max_rounds=2, tolerance=1e-12)
