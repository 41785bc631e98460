"""The seventeen reports on the hand-made edge star, against results worked out by hand."""

from __future__ import annotations

import pytest

from flightops.plans import aggregates, reports
from tests.edge_star import edge_star

A = ("Aville", "X")
B = ("Btown", "X")
CX = ("Cport", "X")
CY = ("Cport", "Y")
D = ("Dburg", "Y")
E = ("Eham", "Y")
INF = float("inf")


def route(o, d):
    return (*o, *d)


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_busiest_routes(star):
    expected = [
        (*route(A, B), 60, 30.0),
        (*route(CX, E), 40, 20.0),
        (*route(B, A), 32, 16.0),
        (*route(CY, A), 30, 15.0),
        (*route(CX, A), 10, 5.0),
        (*route(A, E), 8, 4.0),
        (*route(D, A), 5, 2.5),
        (*route(B, B), 4, 2.0),
    ]
    assert rows(reports.busiest_routes(star)) == expected


def names(df):
    return sorted(r[0] for r in df.collect())


def test_carriers_on_busiest_routes(star):
    assert names(reports.carriers_on_busiest_routes(star)) == ["Blue", "Green", "Red"]
    assert names(reports.carriers_on_busiest_routes(star, k=1)) == ["Red"]
    assert names(reports.carriers_on_busiest_routes(star, k=1, either_direction=True)) == ["Green", "Red"]


def test_delay_rate_rankings(star):
    highest = [("Beta South", 25.0), ("Alpha", 20.27), ("Twin", 11.25), ("Beta North", 3.13), ("Ghost", 0.0)]
    assert rows(reports.highest_delay_airports(star)) == highest
    assert rows(reports.lowest_delay_airports(star)) == highest[::-1]


def test_route_rankings(star):
    cancelled = [(CY, A, 15), (B, A, 8), (D, A, 5), (A, B, 4), (B, B, 1), (A, E, 0), (CX, A, 0), (CX, E, 0)]
    assert rows(reports.most_cancelled_routes(star)) == [(*route(o, d), n) for o, d, n in cancelled]
    delayed = [(A, B, 12), (CX, A, 5), (CX, E, 4), (B, A, 1), (B, B, 1), (A, E, 0), (CY, A, 0), (D, A, 0)]
    assert rows(reports.most_delayed_routes(star)) == [(*route(o, d), n) for o, d, n in delayed]
    minutes = [5.83, 10.0, 1.0, 1.41, 2.5, 0.0, 0.0, 0.0]
    expected = [(*route(o, d), n, m) for (o, d, n), m in zip(delayed, minutes)]
    assert rows(reports.route_added_minutes(star)) == expected


def test_airport_route_rankings(star):
    names = ["Twin", "Beta North", "Ghost", "Alpha", "Beta South", "Alpha", "Twin", "Twin"]
    cancelled = [(CY, A, 15), (B, A, 8), (D, A, 5), (A, B, 4), (B, B, 1), (A, E, 0), (CX, A, 0), (CX, E, 0)]
    expected = [(name, *route(o, d), n) for name, (o, d, n) in zip(names, cancelled)]
    assert rows(reports.most_cancelled_airport_routes(star)) == expected
    delayed = [(A, B, 12), (CX, A, 5), (CX, E, 4), (B, A, 1), (B, B, 1), (A, E, 0), (CY, A, 0), (D, A, 0)]
    names = ["Alpha", "Twin", "Twin", "Beta North", "Beta South", "Alpha", "Twin", "Ghost"]
    minutes = [29.166666666666668, 20.0, 10.0, 45.0, 10.0, None, None, None]
    expected = [(name, *route(o, d), n, m) for name, (o, d, n), m in zip(names, delayed, minutes)]
    assert rows(reports.most_delayed_airport_routes(star)) == expected


def test_cancel_rate_rankings(star):
    highest = [("Ghost", 100.0), ("Twin", 50.0), ("Beta North", 25.0), ("Beta South", 25.0), ("Alpha", 9.46), ("Twin", 0.0)]
    assert rows(reports.highest_cancel_airports(star)) == highest
    lowest = [("Twin", 0.0), ("Alpha", 9.46), ("Beta North", 25.0), ("Beta South", 25.0), ("Twin", 50.0), ("Ghost", 100.0)]
    assert rows(reports.lowest_cancel_airports(star)) == lowest


def test_reason_rankings(star):
    assert rows(reports.top_cancel_reasons(star)) == [("WEATHER", 5), ("TECHNICAL", 4)]
    assert rows(reports.cancel_reasons_at_worst_airports(star)) == [("WEATHER", 5), ("TECHNICAL", 3)]
    assert rows(reports.cancel_reasons_at_worst_airports(star, k_airports=2)) == [("TECHNICAL", 3), ("WEATHER", 2)]


def test_worst_airports(star):
    assert rows(reports.worst_airport_by_month(star)) == [
        (1, "Beta North", 1200.0, 20.0),
        (2, "Ghost", 2500.0, INF),
        (3, None, 100.0, 25.0),
    ]
    assert rows(reports.worst_airport_by_year_month(star)) == [
        (1, 2015, "Beta North", 1200.0, 20.0),
        (2, 2015, "Ghost", 2500.0, INF),
        (1, 2016, "Beta South", 50.0, 33.33333333333333),
        (2, 2016, "Alpha", 300.0, 100.0),
        (3, 2016, None, 100.0, 25.0),
    ]


def test_best_airports(star):
    assert rows(reports.best_airport_by_month(star)) == [
        (1, "Sink", 0.0, 0.0, 9600.0),
        (2, "Twin", 4500.0, 69.23076923076923, 6500.0),
        (3, None, 100.0, 25.0, 400.0),
    ]
    assert rows(reports.best_airport_by_year_month(star)) == [
        (1, 2015, "Beta South", 0.0, 0.0, 2400.0),
        (2, 2015, "Twin", 4500.0, 69.23076923076923, 6500.0),
        (1, 2016, "Sink", 0.0, 0.0, 9600.0),
        (2, 2016, "Alpha", 300.0, 100.0, 300.0),
        (3, 2016, None, 100.0, 25.0, 400.0),
    ]


def test_both_ends_counting(star):
    stats = {(r.year, r.month, r.airport_name): r.flights for r in aggregates.airport_period_stats(star, ["year", "month"]).collect()}
    assert len(stats) == 12
    # February 2016: the only row has a known origin and an unknown destination.
    assert [k for k in stats if k[:2] == (2016, 2)] == [(2016, 2, "Alpha")]
    # March 2016: both ends unknown, counted once under a NULL name.
    assert stats[(2016, 3, None)] == 5
    # January 2016: Beta South flies to itself and is counted once.
    assert stats[(2016, 1, "Beta South")] == 4
    # Namesakes merge: Twin in two countries.
    assert stats[(2015, 2, "Twin")] == 40


def test_route_share_denominator_is_whole_table(star):
    total = sum(r.share_pct for r in aggregates.route_share(star).collect())
    assert total == pytest.approx(94.5)
