"""Names, levels, yearly effects and critical airports on small inputs, by hand or by brute force."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from flightops import jobs, schemas
from flightops.operators.cut_vertices import cut_vertices
from flightops.plans import changes, names, network
from flightops.plans.book import AGGREGATE_VIEWS, register_aggregate_views
from flightops.star import load_star
from tests.conftest import folder
from tests.edge_star import edge_star
from tests.test_series_edge import star


def test_each_name_gets_one_spelling(spark):
    cities = ["Porto", "PORTO", " porto", "PORTO", "São  Tomé", "São Tomé", "Sao Tome", None, "AB", "Ab", "\tx\n y "]
    rows = [(i, None, "A", city, "X") for i, city in enumerate(cities)]
    stored = edge_star(spark).replaced(airports=spark.createDataFrame(rows, schemas.AIRPORTS))
    spellings = names.name_spellings(stored)
    found = {(r.stored_text, r.clean_text, r.rows) for r in spellings.where("column_name = 'city'").collect()}
    assert found == {
        ("Porto", "PORTO", 1), (" porto", "PORTO", 1), ("São  Tomé", "São Tomé", 1), ("AB", "Ab", 1), ("\tx\n y ", "x y", 1)
    }
    clean = names.with_clean_names(stored, spellings)
    written = {r.airport_id: r.city for r in clean["airports"].collect()}
    assert written == dict(enumerate(["PORTO"] * 4 + ["São Tomé"] * 2 + ["Sao Tome", None, "Ab", "Ab", "x y"]))
    assert clean["airports"].columns == stored.airports.columns
    assert names.name_spellings(stored.replaced(**clean)).count() == 0


def test_clean_names_leave_clean_reports_alone(spark):
    rows = jobs.reports_on_clean_names(spark, folder("sf0.001")).collect()
    assert len({r.report for r in rows}) == 17
    assert len({(r.report, r.place) for r in rows}) == len(rows)
    # Merging names can only make the busiest route busier.
    first = next(r for r in rows if r.report == "busiest_routes" and r.place == 1)
    assert first.clean_value >= first.stored_value
    delays = [r for r in rows if r.report == "top_cancel_reasons"]
    assert sum(r.clean_value or 0 for r in delays) >= sum(r.stored_value or 0 for r in delays)


def test_yearly_effects_by_hand(spark):
    facts = [(2015, 1, 1, 2, 60, 6), (2015, 1, 2, 1, 40, 8), (2015, 2, 1, 2, 99, 99), (2015, 1, 1, 2, 5, None)]
    facts += [(2016, 1, 1, 2, 50, 10), (2016, 1, None, 1, 50, 5), (2016, 1, 2, 1, 0, 0), (2018, 1, 1, 2, 9, 1)]
    found = {r.origin_id: tuple(r) for r in changes.delay_change_explained(star(spark, facts)).collect()}
    # The rate fell from 14 to 15 percent of 100 flights in January; the middle of both is 14.5.
    assert found[1] == pytest.approx((2016, 1, 50, 60, 0.55 * 10, -0.1 * (15 - 14.5)))
    assert found[2] == pytest.approx((2016, 2, 0, 40, 0, -0.4 * (20 - 14.5)))
    assert found[None][2:] == pytest.approx((50, 0, 0, 0.5 * (10 - 14.5))) and len(found) == 3
    assert sum(r[4] + r[5] for r in found.values()) == pytest.approx(15 - 14)


def cut_cost(flights, delayed, cuts):
    rate = sum(delayed) / sum(flights)
    total = 10 * len(cuts)
    for start, end in zip(cuts, [*cuts[1:], len(flights)], strict=True):
        own = sum(delayed[start:end]) / sum(flights[start:end])
        total += sum(f * (d / f - own) ** 2 for f, d in zip(flights[start:end], delayed[start:end], strict=True)) / (rate * (1 - rate))
    return total


def test_cuts_are_the_cheapest_of_all():
    draw = np.random.default_rng(1)
    months = draw.integers(1, 10, 60)
    flights = draw.integers(1, 200, (60, 9)).astype(float)
    delayed = np.floor(flights * np.where(np.arange(9) < draw.integers(0, 9, (60, 1)), 0.1, 0.5) * draw.random((60, 9)))
    for row, cuts in enumerate(changes.period_starts(flights, delayed, months)):
        f, d = (table[row, : months[row]].tolist() for table in (flights, delayed))
        if not 0 < sum(d) < sum(f):
            assert cuts == [0]
            continue
        every = ([0, *rest] for n in range(len(f)) for rest in itertools.combinations(range(1, len(f)), n))
        assert cut_cost(f, d, cuts) == pytest.approx(min(cut_cost(f, d, other) for other in every))


def test_a_lasting_change_starts_a_period(spark):
    lasting = [(2015, m, 1, 2, 100, 10 if m < 7 else 40) for m in range(1, 13)]
    one_bad_month = [(2015, m, 2, 1, 20, 8 if m == 5 else 3) for m in range(1, 13)]
    never = [(2015, 3, 1, 3, 10, 0), (2016, 1, 1, 3, 10, 0), (2016, 2, 1, 3, 0, 0), (2016, 3, 1, 3, 5, None)]
    rows = [tuple(r) for r in changes.route_delay_levels(star(spark, lasting + one_bad_month + never)).collect()]
    assert {(r[0], r[2], *r[4:]) for r in rows} == {
        ("Aville", "Btown", 2015, 1, 6, 600, 60, 10.0),
        ("Aville", "Btown", 2015, 7, 6, 600, 240, 40.0),
        ("Btown", "Aville", 2015, 1, 12, 240, 41, 17.08),
        ("Aville", "Cport", 2015, 3, 2, 20, 0, 0.0),
    }


def parts_without(edges, gone):
    """Sizes of the parts that the component of ``gone`` falls into, largest last."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b), near[b].add(a)
    sizes, seen = [], {gone}
    for start in near[gone]:
        todo, size = [start] if start not in seen else [], 0
        seen |= set(todo)
        while todo:
            size += 1
            fresh = near[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        sizes += [size] if size else []
    return sorted(sizes)


def test_cut_vertices_match_removing_each():
    draw = random.Random(5)
    for _ in range(60):
        n = draw.randrange(2, 25)
        edges = {tuple(sorted(draw.sample(range(100, 100 + n), 2))) for _ in range(draw.randrange(1, 2 * n))}
        one, two = np.array(sorted(edges)).T
        expected = {v: sum(p[:-1]) for v in {v for e in edges for v in e} if len(p := parts_without(edges, v)) > 1}
        assert cut_vertices(one, two) == expected
    chain = np.arange(50_000)
    assert cut_vertices(chain[:-1], chain[1:])[10] == 10


def test_critical_airports_by_hand(spark):
    facts = [(2015, 1, 1, 2, 5, 0), (2015, 1, 3, 1, 5, 0), (2015, 1, 3, 99, 5, 0), (2015, 1, 2, 2, 5, 0)]
    facts += [(2015, 2, 1, 2, 5, 0), (2015, 2, 1, 3, 5, 0), (2015, 2, 3, 2, 5, 0), (2015, 3, 1, 2, 5, 0), (2015, 3, 1, 3, 0, 0)]
    assert [tuple(r) for r in network.critical_airports(star(spark, facts)).collect()] == [(2015, 1, 1, "A", 1)]


def test_views_sum_before_they_join(spark):
    register_aggregate_views(spark, load_star(spark, folder("sf0.001")))
    for name in AGGREGATE_VIEWS:
        plan = spark.table(name)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.rindex("Aggregate") > plan.rindex("Join"), name
