"""Operators against brute-force versions on small generated inputs with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flightops.operators.cumulative import descending_running_totals
from flightops.operators.ranking import best_per_group, top_k


def test_running_totals_match_a_sorted_scan(spark):
    rng = random.Random(5)
    values = rng.sample(range(1, 100_000), 3000)
    rows = [(v, rng.randint(1, 50), v * 2) for v in values]
    df = spark.createDataFrame(rows, "value long, routes long, flights long")
    totals = descending_running_totals(df, "value", ["routes", "flights"], 16)
    got = {r.value: (r.routes_before, r.flights_before) for r in totals.collect()}
    before_routes = before_flights = 0
    for v, routes, flights in sorted(rows, reverse=True):
        assert got[v] == (before_routes, before_flights)
        before_routes += routes
        before_flights += flights


def test_rankings_break_ties_the_same_way(spark):
    rows = [(g, i % 3, f"n{i:02d}") for g in range(4) for i in range(12)]
    df = spark.createDataFrame(rows, "g long, score long, name string")
    order = [F.col("score").desc(), F.col("name").asc(), F.col("g").asc()]
    first = [tuple(r) for r in top_k(df.repartition(5), order, 7).collect()]
    again = [tuple(r) for r in top_k(df.repartition(3, "name"), order, 7).collect()]
    assert first == again == sorted(rows, key=lambda r: (-r[1], r[2], r[0]))[:7]
    best = best_per_group(df, ["g"], order, 2, place_column="place").collect()
    assert sorted((r.g, r.place, r.name) for r in best) == sorted(
        (g, p + 1, name) for g in range(4) for p, name in enumerate(["n02", "n05"])
    )
