"""Physical plans: pruned scans, no nested loops over airports, top-k without a full sort, no Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightops.plans import aggregates, facts, quality, reports, series
from flightops.plans.merge import write_months
from flightops.sources.files import read_table
from flightops.star import load_star
from tests.conftest import folder


@pytest.fixture(scope="module")
def star(spark):
    return load_star(spark, folder("sf0.001"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    reports.busiest_routes,
    reports.carriers_on_busiest_routes,
    reports.highest_delay_airports,
    reports.most_delayed_airport_routes,
    reports.top_cancel_reasons,
    reports.cancel_reasons_at_worst_airports,
    reports.worst_airport_by_year_month,
    reports.best_airport_by_month,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_no_nested_loop_over_airports(star, report):
    text = plan(report(star))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text
    for line in text.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "Cross" in line


def test_top_k_keeps_only_k_rows_per_task(star):
    assert "TakeOrderedAndProject" in plan(reports.busiest_routes(star))
    assert "TakeOrderedAndProject" in plan(reports.most_cancelled_airport_routes(star))


def test_both_ends_join_is_an_equi_join(star):
    text = plan(aggregates.airport_period_stats(star, ["month"]))
    assert "BroadcastNestedLoopJoin" not in text
    assert text.count("BroadcastHashJoin") == 2


def test_scan_reads_only_needed_columns(star):
    df = aggregates.route_totals(star, measures=["flights"])
    explained = df._jdf.queryExecution().executedPlan().toString()
    assert "delay_minutes" not in explained and "scheduled_distance" not in explained


def test_winner_is_limited_before_the_shuffle(star):
    assert "WindowGroupLimit" in plan(reports.worst_airport_by_month(star))


ONCE = [
    aggregates.route_share,
    reports.carriers_on_busiest_routes,
    quality.airport_scorecard,
    series.route_share_cumulative,
]


@pytest.mark.parametrize("plan_of", ONCE, ids=lambda f: f.__name__)
def test_shared_sums_are_written_once_and_facts_not_read_again(star, plan_of):
    """The one scan of the facts is over when the plan is built; what is left reads their sums."""
    assert "flight_facts.parquet" not in plan(plan_of(star))


def test_month_rebuild_pushes_time_ranges_to_the_scan(spark):
    legs = read_table(spark, folder("sf0.001"), "flight_legs")
    ranged = facts.legs_in_months(legs, [(2015, 12), (2016, 1), (2017, 3)])
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(scheduled_departure,2015-12-01" in plan(ranged)
    months = {(r[0], r[1]) for r in facts.clean_legs(ranged).select("year", "month").distinct().collect()}
    assert months == {(2015, 12), (2016, 1), (2017, 3)}
    assert facts.legs_in_months(legs, []).count() == 0


def test_month_writes_follow_the_data_not_the_tasks(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "2015 as year", "cast(id % 3 + 1 as int) as month").repartition(16)
    write_months(rows, scratch + "/months")
    files = spark.read.parquet(scratch + "/months").select(F.input_file_name()).distinct().count()
    assert files == 3
