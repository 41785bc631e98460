"""Series over hand-made facts whose results are worked out by hand."""

from __future__ import annotations

import pytest

from flightops import schemas
from flightops.plans import reports, series
from flightops.plans.aggregates import airport_period_stats
from flightops.star import star_from_frames
from tests.edge_star import edge_star

AIRPORTS = [(1, None, "A", "Aville", "X"), (2, None, "B", "Btown", "X"), (3, None, "C", "Cport", None)]


def star(spark, facts):
    """A star with ``facts`` given as (year, month, origin, dest, flights, delayed)."""
    rows = [(y, m, o, d, 1, flights, delayed, 0, 0, 0.0, 0.0) for y, m, o, d, flights, delayed in facts]
    empty = spark.createDataFrame([], schemas.CANCELLATIONS)
    carriers, reasons = (spark.createDataFrame([], s) for s in (schemas.CARRIERS, schemas.REASONS))
    airports = spark.createDataFrame(AIRPORTS, schemas.AIRPORTS)
    return star_from_frames(airports, carriers, reasons, spark.createDataFrame(rows, schemas.FLIGHT_FACTS), empty)


def test_only_rates_above_the_line_are_anomalies(spark):
    steady = [(2015, m, 1, 2, 10, 1) for m in range(1, 7)]
    # One delayed month in ten lies exactly three deviations above the mean.
    on_the_line = [(2015, m, 2, 1, 10, 10 if m == 10 else 0) for m in range(1, 11)]
    clear = [(2015 + m // 12, m % 12 + 1, 1, 3, 10, 10 if m == 19 else 0) for m in range(20)]
    too_few = [(2015, m, 3, 1, 10, 10 if m == 5 else 0) for m in range(1, 6)]
    odd = [(2015, 11, 1, 2, 0, 0), (2015, 12, 1, 2, 10, None)]
    found = series.route_delay_anomalies(star(spark, steady + on_the_line + clear + too_few + odd)).collect()
    assert [tuple(r)[:6] for r in found] == [("Aville", "X", "Cport", None, 2016, 8)]
    assert tuple(found[0])[6:] == pytest.approx((1.0, 0.05, 0.05 * 19**0.5))


def test_year_over_year_leaves_gaps_open(spark):
    facts = [(2015, 1, 1, 2, 10, 0), (2016, 1, 1, 2, 15, 0), (2018, 1, 1, 2, 30, 0), (2018, 2, 1, 2, None, 0)]
    rows = {r.year: (r.flights, r.prev_flights, r.change_pct) for r in series.route_year_over_year(star(spark, facts)).collect()}
    assert rows == {2015: (10, None, None), 2016: (15, 10, 50.0), 2018: (30, None, None)}


def test_three_worst_airports_of_each_month(spark):
    rows = [tuple(r) for r in reports.worst_airports_top3_by_month(edge_star(spark)).collect() if r.month == 2]
    assert [r[:3] for r in sorted(rows)] == [(2, 1, "Ghost"), (2, 2, "Alpha"), (2, 3, "Twin")]
    assert [r[3] for r in sorted(rows)] == pytest.approx([100, 100 * 23 / 51, 37.5])
    assert [r[4] for r in sorted(rows)] == [2500, 7300, 4500]


def test_month_statistics_count_both_ends(spark):
    # flights, flown and unflown distance, percentages cancelled and not flown
    february = {
        "Ghost": (5, 0.0, 2500.0, 100.0, float("inf")),
        "Twin": (40, 6500.0, 4500.0, 37.5, 100 * 4500 / 6500),
        "Alpha": (51, 6800.0, 7300.0, 100 * 23 / 51, 100 * 7300 / 6800),
    }
    pooled = airport_period_stats(edge_star(spark), ["month"]).where("month = 2").collect()
    assert {r[1]: tuple(r)[2:] for r in pooled} == {name: pytest.approx(values) for name, values in february.items()}
    yearly = airport_period_stats(edge_star(spark), ["year", "month"]).where("month = 2 and airport_name = 'Alpha'")
    assert {r[0]: tuple(r)[3:] for r in yearly.collect()} == {
        2015: pytest.approx((45, 6500.0, 7000.0, 100 * 20 / 45, 100 * 7000 / 6500)),
        2016: pytest.approx((6, 300.0, 300.0, 50.0, 100.0)),
    }
