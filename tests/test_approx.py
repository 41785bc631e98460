"""Approximate aggregates stay within their error bounds of the exact answers."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightops.plans import facts, legs
from flightops.sources.files import read_table
from tests.conftest import folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, request):
    return read_table(spark, folder(request.param), "flight_legs")


def test_delay_quantiles_have_rank_error_below_one_percent(raw):
    clean = facts.clean_legs(raw)
    values = defaultdict(list)
    for r in legs.reported_departures(clean).select("origin_id", "delay_minutes").collect():
        values[r.origin_id].append(r.delay_minutes)
    got = legs.delay_quantiles_approx(clean).collect()
    assert {r.origin_id for r in got} == set(values)
    for r in got:
        vs = values[r.origin_id]
        n = len(vs)
        assert r.reported == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= 1 if exact < 20 else abs(approx - exact) <= round(0.05 * exact)


def test_distinct_routes_per_carrier(raw):
    clean = facts.clean_legs(raw)
    exact = {r[0]: r[1] for r in clean.groupBy("carrier_id").agg(F.countDistinct("origin_id", "dest_id")).collect()}
    approx = {r[0]: r[1] for r in legs.distinct_routes_per_carrier_approx(clean).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_distinct_flight_numbers(raw):
    valid = raw.where(facts.is_valid_leg())
    exact = {r[0]: r[1] for r in valid.groupBy("origin_id").agg(F.countDistinct("carrier_id", "flight_number")).collect()}
    approx = {r[0]: r[1] for r in legs.distinct_flight_numbers_approx(raw).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)
