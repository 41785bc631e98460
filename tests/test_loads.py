"""Feed arrival, comparison of fact tables and rebuilt reports, against plain Python on the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flightops import jobs, schemas
from flightops.plans import facts, loads
from flightops.sources.files import read_table
from tests.conftest import folder


@pytest.fixture(scope="module")
def legs(spark):
    return read_table(spark, folder("odd"), "flight_legs")


def test_copy_delays_count_from_the_first_copy(spark):
    start = datetime(2016, 3, 31, 12)
    hours = {1: [0], 2: [0, 1, 5], 3: [0, 0], 4: [20, 44]}  # record 4 first arrives in April
    rows = [(i * 10 + k, i, start + timedelta(hours=h)) for i, hs in hours.items() for k, h in enumerate(hs[::-1])]
    table = spark.createDataFrame(rows, schemas.FEED_DELIVERIES)
    found = sorted(tuple(r) for r in loads.feed_copy_delay(table).collect())
    assert found == [(2016, 3, 2, 3, 2.0, 5.0), (2016, 4, 1, 1, 24.0, 24.0)]


def test_double_reports(legs):
    clean = facts.clean_legs(legs, extra_columns=("flight_number",))
    flights = defaultdict(list)
    for r in clean.collect():
        flights[r.carrier_id, r.flight_number, r.origin_id, r.scheduled_departure].append(r)
    expected = {
        key: (sorted({r.leg_id for r in rows}), len({r.dest_id for r in rows}) > 1 or len({r.status for r in rows}) > 1)
        for key, rows in flights.items()
        if len({r.leg_id for r in rows}) > 1
    }
    found = {tuple(r)[:4]: tuple(r)[4:] for r in loads.double_reported_flights(clean).collect()}
    assert found == expected and expected


def test_revisions_end_with_everything_known(legs):
    clean = facts.clean_legs(legs)
    rows = sorted(tuple(r) for r in loads.month_revisions(clean).collect())
    last = {r[:2]: r for r in rows}
    totals = clean.groupBy("year", "month").agg(F.count("*"), F.sum((F.col("status") == "CANCELLED").cast("int"))).collect()
    assert {k: r[5:] for k, r in last.items()} == {(t[0], t[1]): (t[2], t[3], 100.0) for t in totals}
    assert sum(r[4] for r in rows) == clean.count()


def test_open_months_are_estimated_from_what_was_known(spark, legs):
    """Better than taking the known counts as final, and blind to all that was recorded later."""
    clean = facts.clean_legs(legs)
    rows = {tuple(r)[:2]: r for r in loads.open_month_estimate(clean).collect()}
    final, known = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for r in clean.select("year", "month", "status", "recorded_at").collect():
        counts = [1, int(r.status == "CANCELLED")]
        ends = datetime(r.year + r.month // 12, r.month % 12 + 1, 1)
        for table in (final, known) if r.recorded_at < ends else (final,):
            table[r.year, r.month] = [a + b for a, b in zip(table[r.year, r.month], counts)]
    assert set(rows) == {m for m in final if m >= (2016, 7)}
    assert {m: [r.known_flights, r.known_cancelled] for m, r in rows.items()} == {m: known[m] for m in rows}
    assert all(r.estimated_flights >= r.known_flights and r.estimated_cancelled >= r.known_cancelled for r in rows.values())
    for i, column in enumerate(("estimated_flights", "estimated_cancelled")):
        missing = sum(final[m][i] - known[m][i] for m in rows)
        assert sum(abs(r[column] - final[m][i]) for m, r in rows.items()) <= 0.75 * missing
    earlier = loads.open_month_estimate(clean.where("recorded_at < '2017-01-01'")).where("year = 2016").collect()
    assert {tuple(r) for r in earlier} == {tuple(r) for m, r in rows.items() if m[0] == 2016}


def test_open_month_of_a_steady_feed(spark):
    """One flight a day, recorded a day later: the last day of each month is missing."""
    start = datetime(2016, 6, 1, 12)
    days = [start + timedelta(days=i) for i in range(61)]
    rows = [(i, "FLOWN", d.year, d.month, d, d + timedelta(days=1)) for i, d in enumerate(days)]
    schema = "leg_id long, status string, year int, month int, scheduled_departure timestamp, recorded_at timestamp"
    (july,) = loads.open_month_estimate(spark.createDataFrame(rows, schema)).collect()
    assert tuple(july)[:4] == (2016, 7, 30, 0) and july.estimated_cancelled == 0
    assert july.estimated_flights == pytest.approx(31)


def test_comparison_finds_exactly_what_differs(spark, legs):
    built = facts.build_flight_facts(facts.clean_legs(legs))
    assert loads.compare_facts(built, built).count() == 0
    row = (2016, 1, None, 2, 3, 10, 1, None, 7, 0.0, 0.0)
    one = spark.createDataFrame([row, (2016, 2, 1, 2, 3, 0, 0, 0, 0, 0.0, 0.0)], schemas.FLIGHT_FACTS)
    other = spark.createDataFrame([(*row[:5], 4, 1, 0, 7, 0.0, 0.0), (*row[:5], 4, 0, 0, 0, 0.0, 0.0)], schemas.FLIGHT_FACTS)
    found = sorted(tuple(r) for r in loads.compare_facts(one, other).collect())
    assert found == [(2016, 1, None, 2, 3, True, True, 2, 0, 0, 0), (2016, 2, 1, 2, 3, True, False, 0, 0, 0, 0)]


def test_expected_delays_add_up_to_all_delays(spark):
    rows = jobs.carrier_delay_adjusted(spark, folder("odd")).collect()
    assert sum(r.expected_delayed for r in rows) == pytest.approx(sum(r.delayed for r in rows))
    assert all(r.delay_index == pytest.approx(r.delayed / r.expected_delayed) for r in rows if r.expected_delayed)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_is_about_as_good_as_the_mean_or_better(spark, scale):
    known = read_table(spark, folder(scale), "flight_facts").where("origin_id is not null")
    traffic = {tuple(r)[:3]: r.n or 0 for r in known.groupBy("origin_id", "year", "month").agg(F.sum("flights").alias("n")).collect()}
    mean = defaultdict(float)
    for (airport, year, _), n in traffic.items():
        mean[airport] += n / 24 if year < 2017 else 0
    rows = jobs.airport_traffic_forecast(spark, folder(scale)).collect()
    assert len(rows) == 8 * sum(n > 0 for n in mean.values())
    errors = [(r.predicted_flights - traffic.get(tuple(r)[:3], 0), mean[r.origin_id] - traffic.get(tuple(r)[:3], 0)) for r in rows]
    assert sum(a * a for a, _ in errors) <= 1.05 * sum(b * b for _, b in errors)


def test_reports_on_a_rebuilt_fact_table(spark):
    rows = jobs.reports_from_feed(spark, folder("sf0.001")).collect()
    values = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.report, r.place)):
        values[r.report].append(r.value)
    assert len(values) == 17
    assert values["busiest_routes"] == sorted(values["busiest_routes"], reverse=True)
    assert all(0 <= v <= 100 for v in values["worst_airport_by_month"]) and len(values["best_airport_by_month"]) == 12
