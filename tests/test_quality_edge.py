"""Load checks, scorecards and monthly sums on the hand-made edge star, worked out by hand."""

from __future__ import annotations

import pytest

from flightops import schemas
from flightops.plans import quality, series
from tests.edge_star import edge_star

A, B, CX, CY, D, E = ("Aville", "X"), ("Btown", "X"), ("Cport", "X"), ("Cport", "Y"), ("Dburg", "Y"), ("Eham", "Y")


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_every_rule_counts_stored_rows(spark, star):
    facts = [
        *[(2015, 1, 1, 2, 1, 10, 1, 0, 5, 100.0, 100.0)] * 3,
        (2015, 1, 1, None, 1, 0, 0, 0, 0, 0.0, 0.0),
        (2015, 1, 77, 2, 1, 5, 0, 6, 0, 10.0, 0.0),
        *[(2015, 1, 1, 2, 1, 5, 4, 2, None, 10.0, 20.0)] * 2,
    ]
    broken = star.replaced(flight_facts=spark.createDataFrame(facts, schemas.FLIGHT_FACTS))
    assert dict(quality.fact_quality_checks(broken).collect()) == {
        "unknown_origin": 1,
        "unknown_dest": 1,
        "zero_flights": 1,
        "cancelled_over_flights": 1,
        "delayed_over_flown": 3,
        "flown_over_scheduled": 2,
        "null_measure": 2,
        "repeated_row": 3,
    }
    ends = quality.unknown_airport_facts(broken).select("origin_id", "dest_id", "unknown_end")
    assert rows(ends) == {(1, None, "dest"), (77, 2, "origin")}
    none = star.replaced(flight_facts=spark.createDataFrame([], schemas.FLIGHT_FACTS))
    assert {r["rows"] for r in quality.fact_quality_checks(none).collect()} == {0}


def test_unknown_ends_and_shared_names(star):
    ends = quality.unknown_airport_facts(star).select("origin_id", "dest_id", "unknown_end")
    assert rows(ends) == {(1, 99, "dest"), (98, 99, "both")}
    assert rows(quality.airport_namesakes(star)) == {("Twin", 2, 1)}
    texts = {r[0]: (r[1], r[2]) for r in quality.reason_text_groups(star).collect()}
    assert texts == {"TECHNICAL": (1, [1]), "WEATHER": (2, [2, 3]), "HOLIDAY": (1, [4])}


def test_records_against_reported_cancellations(star):
    found = quality.cancellation_records_reconcile(star)
    assert rows(found.where("recorded > 0")) == {
        (1, 2015, 1, 3, 4, -1), (2, 2015, 1, 1, 8, -7), (5, 2015, 1, 2, 0, 2), (6, 2015, 1, 4, 0, 4)
    }
    assert rows(found.where("recorded = 0 AND reported > 0")) == {
        (5, 2015, 2, 0, 15, -15), (6, 2015, 2, 0, 5, -5), (3, 2016, 1, 0, 1, -1), (1, 2016, 2, 0, 3, -3), (98, 2016, 3, 0, 1, -1)
    }
    assert rows(quality.top_reason_per_airport(star)) == {
        (6, "Ghost", "TECHNICAL", 3, 4), (5, "Twin", "WEATHER", 1, 1), (1, "Alpha", "WEATHER", 3, 3)
    }


def test_scorecards(star):
    cards = {r.airport_id: tuple(r)[4:] for r in quality.airport_scorecard(star).collect()}
    assert cards == {
        1: (74, 77, 20.27, 9.46, 3),
        2: (32, 40, 3.13, 25.0, 1),
        3: (4, 24, 25.0, 25.0, 0),
        4: (50, 0, 18.0, 0.0, 0),
        5: (30, 0, 0.0, 50.0, 2),
        6: (5, 0, 0.0, 100.0, 4),
        7: (0, 48, None, None, 0),
    }
    assert rows(quality.carrier_performance(star)) == {
        (1, "Red", 55, 14, 9, 370, 25.45, 16.36, 6.73),
        (2, "Blue", 93, 9, 20, 140, 9.68, 21.51, 1.51),
        (3, "Red", 20, 2, 0, 50, 10.0, 0.0, 2.5),
        (4, "Green", 32, 1, 8, 45, 3.13, 25.0, 1.41),
    }


def test_expected_delays_follow_airport_and_month(star):
    found = {r.carrier_id: (r.flights, r.delayed, r.expected_delayed) for r in quality.carrier_delay_adjusted(star).collect()}
    # In January 12 of the 68 flights from the first airport left late.
    assert found == {
        1: (55, 14, pytest.approx(40 * 12 / 68 + 3 + 1)),
        2: (93, 9, pytest.approx(8 * 12 / 68 + 4 + 5)),
        3: (20, 2, pytest.approx(20 * 12 / 68)),
        4: (32, 1, pytest.approx(1)),
    }


def test_competition_and_city_pairs(star):
    shares = {tuple(r)[:4]: tuple(r)[4:] for r in quality.competing_carriers_per_route(star).collect()}
    assert shares.pop((*A, *B)) == pytest.approx((2, 2 / 3, 5 / 9))
    assert len(shares) == 7 and set(shares.values()) == {(1, 1.0, 1.0)}
    assert rows(quality.route_pair_totals(star)) == {
        (*A, *B, 92, 13, 12, 395),
        (*A, *CX, 10, 5, 0, 100),
        (*A, *CY, 30, 0, 15, 0),
        (*A, *D, 5, 0, 5, 0),
        (*A, *E, 8, 0, 0, 0),
        (*B, *B, 4, 1, 1, 10),
        (*CX, *E, 40, 4, 0, 40),
    }


def test_monthly_sums(star):
    assert rows(series.monthly_network_totals(star)) == {
        (2015, 1, 92, 13, 12, 395, 9600.0, 8400.0, 13.04),
        (2015, 2, 45, 5, 20, 100, 13500.0, 6500.0, 44.44),
        (2016, 1, 52, 5, 1, 50, 9800.0, 9750.0, 1.92),
        (2016, 2, 6, 3, 3, 60, 600.0, 300.0, 50.0),
        (2016, 3, 5, 0, 1, 0, 500.0, 400.0, 20.0),
    }
    rates = rows(series.carrier_month_cancel_rate(star).where("carrier_id IN (2, 4)"))
    assert rates == {(2, 2015, 2, 45, 20, 44.44), (2, 2016, 1, 48, 0, 0.0), (4, 2015, 1, 32, 8, 25.0)}
    assert rows(series.busiest_routes_per_carrier(star)) == {
        (1, 1, *A, *B, 40), (1, 2, *B, *B, 4),
        (2, 1, *CX, *E, 40), (2, 2, *CY, *A, 30), (2, 3, *CX, *A, 10),
        (3, 1, *A, *B, 20),
        (4, 1, *B, *A, 32),
    }
