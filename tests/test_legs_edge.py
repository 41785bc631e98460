"""Analytics on individual flights, against results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from flightops.plans import legs
from tests.edge_star import edge_star
from tests.made_flights import clean, leg, raw

MINUTE = 1 / 60
# Airport 1 lies in Aville; 2 and 3 lie in Btown.
FLIGHTS = [
    leg(1, 1, 2, 8, 9),
    leg(1, 1, 2, 8, 9),  # the same record again counts once
    leg(2, 1, 2, 8.5, 9.5, late=6 * MINUTE),  # a minute too late to be on time
    leg(3, 1, 2, 8, 9, "CANCELLED"),
    leg(4, 1, 2, 8, 9, late=None),  # not reported
    leg(5, 1, 3, 9, 10, carrier=2, late=-0.5),
    leg(6, 2, 1, 23, 24, carrier=2, late=2.5),
    leg(7, 1, 2, 9, 10, carrier=2, late=5 * MINUTE),  # just on time
    leg(8, 2, 1, 24, 25, "CANCELLED", carrier=3),
    leg(9, 3, 1, 30, 31, " cancelled", carrier=3),
]
OUT, BACK = ("Aville", "X", "Btown", "X"), ("Btown", "X", "Aville", "X")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_punctuality_of_departures(spark):
    flights = clean(spark, FLIGHTS)
    assert rows(legs.on_time_by_carrier(flights)) == {(1, 4, 1, 2, 1, 50.0), (2, 3, 0, 3, 2, 66.67), (3, 2, 2, 0, 0, None)}
    assert rows(legs.delay_by_hour(flights)) == {(8, 2, 1, 50.0, 6.0), (9, 2, 0, 0.0, None), (23, 1, 1, 100.0, 150.0)}
    bands = {(1, "0-5", 1), (1, "6-15", 1), (2, "early", 1), (2, "0-5", 1), (2, "over_120", 1)}
    assert rows(legs.delay_histogram_by_carrier(flights)) == bands


def test_punctuality_of_arrivals(spark):
    late = [leg(10, 1, 2, 8, 9, carrier=4, late=minutes * MINUTE) for minutes in (15, 16)]
    found = legs.arrival_on_time_by_carrier(clean(spark, FLIGHTS + late, "scheduled_arrival", "actual_arrival"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        1: (2, 2, 100.0, 3.0),
        2: pytest.approx((3, 2, 66.67, 125 / 3)),
        4: (2, 1, 50.0, 15.5),
    }


def test_departures_of_routes(spark):
    flights, star = clean(spark, FLIGHTS), edge_star(spark)
    assert rows(legs.carrier_route_on_time(flights, star)) == {
        (1, *OUT, 2, 1, 50.0), (2, *OUT, 2, 2, 100.0), (2, *BACK, 1, 0, 0.0)
    }
    # Delays of 0, 6, -30 and 5 minutes out, and of 150 back.
    assert {tuple(r)[:4]: tuple(r)[4:] for r in legs.delay_stats_by_route(flights, star).collect()} == {
        OUT: pytest.approx((4, -4.75, (961 / 4 - 4.75**2) ** 0.5, 6)),
        BACK: (1, 150.0, 0.0, 150),
    }


def test_days_and_closed_months(spark):
    flights = clean(spark, FLIGHTS)
    monday, tuesday = date(2017, 3, 6), date(2017, 3, 7)
    assert rows(legs.daily_departures(flights)) == {(1, monday, 6, 1), (2, monday, 1, 0), (2, tuesday, 1, 1), (3, tuesday, 1, 1)}
    assert rows(legs.airport_closure_months(flights)) == {(3, 2017, 3, 1)}


def test_streaks_end_with_a_flight_or_a_day_without_any(spark):
    def day(number, dest=2, status="CANCELLED"):
        return leg(100 * number + dest, 1, dest, 24 * number + 8, 24 * number + 9, status)

    # Day 1 has a flight to the other airport of the city, day 4 has none at all.
    found = legs.route_cancellation_streaks(
        clean(spark, [day(0), day(1), day(1, 3, "FLOWN"), day(2), day(3), day(3, 3), day(5), day(6)]), edge_star(spark)
    )
    assert rows(found) == {(*OUT, 2, date(2017, 3, 8), 5)}


def test_feed_lag_counts_distinct_records_and_invalid_ones(spark):
    week = 7 * 24
    feed = [
        leg(1, 1, 2, 8, 9),
        leg(1, 1, 2, 8, 9),
        leg(2, None, 2, 8, 9, lag=week),  # not yet late
        leg(3, 1, 2, 8, 9, "LOST", lag=week + MINUTE),
        leg(4, 1, 2, 26 * 24, 26 * 24 + 1, lag=-1),  # 1 April, recorded before it left
    ]
    assert rows(legs.feed_lag_by_month(raw(spark, feed))) == {(2017, 3, 3, 1, week), (2017, 4, 1, 0, -1)}
