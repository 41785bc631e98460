"""Flights in the air at once: made-up flights worked out by hand, and a minute-by-minute count of the feed."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from flightops.plans.airborne import carrier_peak_airborne
from flightops.plans.facts import clean_legs
from flightops.sources.files import read_table
from tests.conftest import folder
from tests.made_flights import at, clean, leg

TIMES = ("scheduled_arrival", "actual_arrival")


def peaks(df):
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


def test_peaks_worked_out_by_hand(spark):
    night = 25 * 24 + 23  # 23:00 on 31 March
    flights = [
        leg(1, 10, 20, 8, 10),
        leg(2, 10, 20, 9, 10, late=0.5),  # in the air from 9:30 to 10:30
        leg(3, 20, 10, 10, 12),  # leaves as the first lands
        leg(4, 20, 10, 9, 12, "CANCELLED"),
        leg(5, 10, 20, night, night + 3, late=None),  # as scheduled, into April
        leg(6, 10, 20, 9, 9, carrier=2),  # no time in the air
        leg(7, 10, 20, 20, 21, carrier=3),
    ]
    assert peaks(carrier_peak_airborne(clean(spark, flights, *TIMES))) == {
        (1, 2017, 3): (2, at(9.5), 60.0, 6.0),
        (1, 2017, 4): (1, datetime(2017, 4, 1), 120.0, 2.0),
        (3, 2017, 3): (1, at(20), 60.0, 1.0),
    }
    assert carrier_peak_airborne(clean(spark, [], *TIMES)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_peaks_match_a_count_of_every_minute(spark, name):
    flights = clean_legs(read_table(spark, folder(name), "flight_legs"), extra_columns=TIMES)
    minute, airborne = timedelta(minutes=1), Counter()
    for r in flights.where("status = 'FLOWN'").collect():
        known = r.actual_departure and r.actual_arrival
        now, lands = (r.actual_departure, r.actual_arrival) if known else (r.scheduled_departure, r.scheduled_arrival)
        assert now.second == now.microsecond == lands.second == lands.microsecond == 0
        while now < lands:
            airborne[r.carrier_id, now] += 1
            now += minute
    months = defaultdict(list)
    for (carrier, now), number in airborne.items():
        months[carrier, now.year, now.month].append((number, now))
    expected = {}
    for month, counts in months.items():
        most = max(number for number, _ in counts)
        at_most = [now for number, now in counts if number == most]
        expected[month] = (most, min(at_most), len(at_most), pytest.approx(sum(n for n, _ in counts) / 60))
    assert peaks(carrier_peak_airborne(flights)) == expected
