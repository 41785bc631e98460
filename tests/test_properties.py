"""Properties that tie the queries together and hold for any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightops.plans import aggregates, facts, legs, reports, series
from flightops.schemas import FACT_COLUMNS, ROUTE
from flightops.sources.files import read_table
from flightops.star import load_star, star_from_frames
from tests.compare import assert_same_rows
from tests.conftest import folder


@pytest.fixture(scope="module")
def star(spark):
    return load_star(spark, folder("odd"))


def _with_facts(star, facts_df):
    return star_from_frames(star.airports, star.carriers, star.reasons, facts_df, star.cancellations)


def test_splitting_fact_rows_changes_no_report(star):
    # Every row becomes two rows whose integer measures add up to the original; distances
    # are split into halves of multiples of 0.25, so sums stay exact.
    counts = ("flights", "delayed", "cancelled", "delay_minutes")
    distances = ("scheduled_distance", "flown_distance")
    half = star.flight_facts.select(
        *[F.col(c) for c in FACT_COLUMNS[:5]],
        *[(F.col(m) - F.floor(F.col(m) / 2)).cast("long").alias(m) for m in counts],
        *[(F.col(m) / 2).alias(m) for m in distances],
    )
    rest = star.flight_facts.select(
        *[F.col(c) for c in FACT_COLUMNS[:5]],
        *[F.floor(F.col(m) / 2).cast("long").alias(m) for m in counts],
        *[(F.col(m) / 2).alias(m) for m in distances],
    )
    split = _with_facts(star, half.unionByName(rest).repartition(5))
    for build in (aggregates.route_totals, aggregates.airport_route_totals, reports.most_delayed_routes):
        assert_same_rows(build(split).collect(), build(star).collect())
    month = aggregates.airport_period_stats(split, ["month"]).select("month", "airport_name", "flights", "unflown_distance")
    base = aggregates.airport_period_stats(star, ["month"]).select("month", "airport_name", "flights", "unflown_distance")
    assert_same_rows(month.collect(), base.collect())


def test_repartitioned_facts_give_the_same_reports(star):
    shuffled = _with_facts(star, star.flight_facts.repartition(7, "carrier_id"))
    for build in (reports.busiest_routes, reports.worst_airport_by_year_month, reports.highest_cancel_airports):
        assert_same_rows(build(shuffled).collect(), build(star).collect())


def test_added_minutes_extend_most_delayed_routes(star):
    added = reports.route_added_minutes(star).drop("minutes_per_flight").collect()
    assert [tuple(r) for r in added] == [tuple(r) for r in reports.most_delayed_routes(star).collect()]


def test_airport_route_totals_add_up_to_route_totals(star):
    by_route = aggregates.airport_route_totals(star).groupBy(*ROUTE).agg(F.sum("cancelled"), F.sum("delayed"))
    assert_same_rows(by_route.collect(), aggregates.route_totals(star).select(*ROUTE, "cancelled", "delayed").collect())


def test_month_series_add_up_to_route_totals(star):
    monthly = series.route_month_series(star)
    series_sum = monthly.groupBy(*ROUTE).agg(F.sum("flights"), F.sum("delayed"), F.sum("cancelled"))
    totals = aggregates.route_totals(star).select(*ROUTE, "flights", "delayed", "cancelled")
    assert_same_rows(series_sum.collect(), totals.collect())


def test_yearly_airport_stats_add_up_to_pooled_months(star):
    measures = ["flights", "flown_distance", "unflown_distance"]
    yearly = aggregates.airport_period_stats(star, ["year", "month"])
    pooled = yearly.groupBy("month", "airport_name").agg(*[F.sum(m).alias(m) for m in measures])
    direct = aggregates.airport_period_stats(star, ["month"]).select("month", "airport_name", *measures)
    assert_same_rows(pooled.collect(), direct.collect())


def test_top3_starts_with_the_worst_airport(star):
    first = reports.worst_airports_top3_by_month(star).where(F.col("place") == 1).select("month", "airport_name")
    assert_same_rows(first.collect(), reports.worst_airport_by_month(star).select("month", "airport_name").collect())


def test_histogram_bands_add_up_to_reported_departures(spark):
    clean = facts.clean_legs(read_table(spark, folder("odd"), "flight_legs"))
    bands = legs.delay_histogram_by_carrier(clean).groupBy("carrier_id").agg(F.sum("legs").alias("reported"))
    on_time = legs.on_time_by_carrier(clean).where(F.col("reported") > 0).select("carrier_id", "reported")
    assert_same_rows(bands.collect(), on_time.collect())


def test_either_direction_contains_outbound_carriers(star):
    outbound = {r[0] for r in reports.carriers_on_busiest_routes(star).collect()}
    either = {r[0] for r in reports.carriers_on_busiest_routes(star, either_direction=True).collect()}
    assert outbound <= either
