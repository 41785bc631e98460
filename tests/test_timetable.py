"""Services, connections and rebooking on a few hand-worked flights (made up for the tests)."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

from flightops.plans import facts, rebooking, timetable
from tests.made_flights import at, clean, leg, raw


def test_timetable_joins_the_days_of_a_service(spark):
    rows = [
        leg(1, 10, 20, 8, 9),
        leg(1, 10, 20, 8, 9),  # the same record again counts once
        leg(2, 10, 20, 8, 9, "CANCELLED"),  # a second record of the same day
        leg(3, 10, 20, 8 + 48, 9 + 48),
        leg(4, 10, 20, 8 + 7 * 24, 9 + 7 * 24),
        leg(5, 10, 20, 8.5, 9.5),  # another time of day is another service
        leg(6, 10, 20, 8, 9, number="0100A"),
    ]
    found = sorted(tuple(r) for r in timetable.timetable(clean(spark, rows, "flight_number")).collect())
    monday = date(2017, 3, 6)
    assert found == [
        (1, "0100", 10, 20, "08:00", monday, monday + timedelta(7), 3, [1, 3], 4, 1),
        (1, "0100", 10, 20, "08:30", monday, monday, 1, [1], 1, 0),
        (1, "0100A", 10, 20, "08:00", monday, monday, 1, [1], 1, 0),
    ]


def test_connections_break_by_delay_and_cancellation(spark):
    rows = [
        leg(1, 10, 50, 8, 9, late=1.0),  # arrives at 10:00 instead of 9:00
        leg(2, 11, 50, 8, 9, "CANCELLED"),
        leg(3, 50, 20, 9.5, 11),  # exactly 30 minutes after both: missed by the first
        leg(4, 50, 21, 13, 14),  # exactly 240 minutes: reached by the first
        leg(5, 50, 22, 13.25, 14),  # too late to connect
        leg(6, 50, 10, 10, 11),  # back to where the first came from: connects with the second only
        leg(7, 50, 23, 10, 11, carrier=2),  # another carrier
        leg(8, 50, 24, 12, 13, late=None),  # not reported
    ]
    found = timetable.missed_connections(clean(spark, rows, "scheduled_arrival", "actual_arrival")).collect()
    # First: to 20, 21 and 24; second, cancelled: to 20, 21, 10 and 24.
    assert [tuple(r) for r in found] == [(50, 7, 4, 2, 1, 50.0)]


def test_connections_match_trying_every_pair(spark):
    """Random flights on a grid of half hours, so many connections are as short or as long as allowed."""
    draw = random.Random(3)
    rows = []
    for number in range(300):
        origin, dest = draw.choices((10, 10, 20, 30), k=2)
        leaves = draw.randrange(0, 60) / 2
        status, late = draw.choice(("FLOWN", "FLOWN", "CANCELLED")), draw.choice((None, -0.5, 0.0, 0.0, 2.0))
        carrier = draw.choice((1, 1, 2, None))
        row = list(leg(number, origin, dest, leaves, leaves + 1, status, carrier=carrier, late=late))
        if not number % 10:
            row[draw.choice((5, 7))] = None  # departs or arrives at no known time
        rows += [tuple(row)] * draw.choice((1, 1, 2))
        if not number % 7:
            rows.append((1000 + number, *row[1:]))  # reported under a second record id
    expected = {}
    legs = sorted(set(rows), key=str)
    for a in legs:
        for b in legs:
            known = None not in (a[1], a[7], b[5]) and a[1] == b[1]
            if not known or a[4] != b[3] or b[4] == a[3] or not timedelta(minutes=30) <= b[5] - a[7] <= timedelta(minutes=240):
                continue
            counts = expected.setdefault(a[4], [0, 0, 0, 0])
            counts[0] += 1
            if "CANCELLED" in (a[9], b[9]):
                counts[1] += 1
            elif None not in (a[8], b[6]):
                counts[2] += 1
                counts[3] += b[6] - a[8] < timedelta(minutes=30)
    found = timetable.missed_connections(clean(spark, rows, "scheduled_arrival", "actual_arrival")).collect()
    assert len(expected) == 3
    assert {r.airport_id: [r.connections, r.cancelled, r.reported, r.missed] for r in found} == expected


def test_connections_clean_the_feed_once(spark, scratch):
    feed = f"{scratch}/feed"
    raw(spark, [leg(1, 10, 50, 8, 9), leg(2, 50, 20, 10, 11)]).write.parquet(feed)
    legs = facts.clean_legs(spark.read.parquet(feed), ("scheduled_arrival", "actual_arrival"))
    found = timetable.missed_connections(legs)
    assert [tuple(r) for r in found.collect()] == [(50, 1, 0, 1, 0, 0.0)]
    assert not any(feed in file for file in found.inputFiles())  # both ends read the cleaned legs


def rebooked(spark, rows):
    found = rebooking.rebook_cancelled(clean(spark, rows, "scheduled_arrival")).collect()
    return sorted((tuple(r) for r in found), key=lambda r: r[0])


def test_rebooking_takes_the_earliest_arrival_then_the_fewest_changes(spark):
    rows = [
        leg(1, 10, 20, 8, 9, "CANCELLED"),
        leg(2, 10, 20, 7.9, 8.9),  # has left already
        leg(3, 10, 20, 20, 21),
        leg(4, 10, 30, 8, 9, carrier=2),  # leaves at the very minute
        leg(5, 30, 20, 9.25, 10),  # too short a change
        leg(6, 30, 20, 9.5, 12, carrier=3),
        leg(7, 10, 20, 13, 14, "CANCELLED"),  # nothing through 30 any more
        leg(8, 10, 40, 14, 15),
        leg(9, 40, 20, 16, 21),  # no earlier than the direct flight
    ]
    assert rebooked(spark, rows) == [(1, at(12), 1, 180), (7, at(21), 0, 420)]


def test_rebooking_waits_three_days_and_no_longer(spark):
    rows = [
        leg(1, 10, 20, 8, 9, "CANCELLED"),
        leg(1, 10, 20, 8, 9, "CANCELLED"),
        leg(2, 10, 20, 79, 81),  # 72 hours late
        leg(3, 11, 20, 8, 9, "CANCELLED"),
        leg(4, 11, 20, 79, 81 + 1 / 60),
        leg(5, 12, 999, 8, 9, "CANCELLED"),
        leg(6, 13, 20, 8, 9, "CANCELLED"),
        leg(7, 13, 14, 30, 31),
        leg(8, 14, 20, 80, 81),  # two nights at the airport of change
    ]
    none = (None, None, None)
    assert rebooked(spark, rows) == [(1, at(81), 0, 4320), (3, *none), (5, *none), (6, at(81), 1, 4320)]


def test_rebooking_without_flights(spark):
    assert rebooked(spark, []) == []
    assert rebooked(spark, [leg(1, 10, 20, 8, 9, "CANCELLED")]) == [(1, None, None, None)]


def test_rebooking_matches_trying_every_way(spark):
    """Random flights; some are scheduled to arrive before they leave, as a feed may say."""
    draw = random.Random(5)
    rows = []
    for number in range(160):
        origin, dest = draw.sample((10, 10, 10, 20, 30, 40, 50), 2)
        leaves = draw.randrange(0, 400) / 2
        status = draw.choice(("FLOWN", "FLOWN", "CANCELLED"))
        rows.append(leg(number, origin, dest, leaves, leaves + draw.choice((-6, 0.5, 1, 2, 5)), status))
    legs = [(r[0], r[3], r[4], r[5], r[7], r[9]) for r in rows]
    flown = [r for r in legs if r[5] == "FLOWN"]
    expected = []
    for number, origin, dest, leaves, arrives, status in legs:
        if status == "FLOWN":
            continue
        first = [f for f in flown if f[1] == origin and f[3] >= leaves]
        ways = [(f[4], 0) for f in first if f[2] == dest]
        ways += [
            (g[4], 1)
            for f in first
            for g in flown
            if (g[1], g[2]) == (f[2], dest) and g[3] >= f[4] + timedelta(minutes=30)
        ]
        arrival, changes = min((w for w in ways if w[0] <= arrives + timedelta(hours=72)), default=(None, None))
        expected.append((number, arrival, changes, arrival and (arrival - arrives) // timedelta(minutes=1)))
    assert {0, 1} <= {changes for _, _, changes, _ in expected}
    assert rebooked(spark, rows) == expected


def test_rebooking_counts_an_airports_flights_from_its_routes(spark, capsys):
    rows = [leg(1, 10, 20, 8, 9, "CANCELLED"), leg(2, 10, 30, 8, 9), leg(3, 30, 20, 10, 11)]
    found = rebooking.rebook_cancelled(clean(spark, rows, "scheduled_arrival"))
    found.explain("extended")
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
    flights = re.findall(r"Relation \[leg_id[^]]*leaves", plan)
    # As cancelled flight, first and second leg, onwards and backwards; and once for the result.
    assert len(flights) == 7


def test_rebooking_keeps_flights_without_times_apart(spark):
    """Flights whose scheduled times are missing (made up here) are no way to travel and find none."""
    rows = [list(leg(n, 10, 20, 8 + n, 9 + n, "FLOWN" if n > 2 else "CANCELLED")) for n in range(1, 6)]
    rows[1][7] = rows[2][7] = None  # a cancelled and a flown leg arrive at no known time
    rows[3][5] = None  # a flown leg leaves at no known time
    assert rebooked(spark, [tuple(r) for r in rows]) == [(1, at(14), 0, 240), (2, None, None, None)]


def test_rebooking_does_not_pair_a_hubs_flights_with_its_cancellations(spark, monkeypatch):
    followed = []
    look_up = rebooking.earliest_arrival

    def counted(travellers, *others):
        followed.append(travellers.count())
        return look_up(travellers, *others)

    monkeypatch.setattr(rebooking, "earliest_arrival", counted)
    places = range(100, 140)
    rows = [leg(place, 10, place, 8, 9, "CANCELLED") for place in places]
    rows += [leg(1000 + place, 10, place, 30, 31) for place in places]
    assert rebooked(spark, rows) == [(place, at(31), 0, 1320) for place in places]
    assert sum(followed) <= 2 * len(rows)
