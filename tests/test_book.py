"""Table and view registration, the report book and its output formats."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightops import jobs
from flightops.plans import aggregates, book, reports
from flightops.star import load_star, star_from_frames
from tests.compare import assert_same_rows
from tests.conftest import folder
from tests.edge_star import edge_star


def test_star_tables_load_registers_and_counts(spark):
    path = folder("odd")
    counts = {r.table_name: r.row_count for r in jobs.star_tables_load(spark, path).collect()}
    star = load_star(spark, path)
    assert counts == {name: df.count() for name, df in star.tables().items()}
    assert spark.sql("SELECT COUNT(*) FROM flight_facts").first()[0] == counts["flight_facts"]
    again = {r.table_name: r.row_count for r in jobs.star_tables_load(spark, path).collect()}
    assert again == counts


def test_aggregate_views_follow_the_registered_tables(spark):
    star = load_star(spark, folder("sf0.01"))
    counts = {r.view_name: r.row_count for r in book.register_aggregate_views(spark, star).collect()}
    assert counts["route_totals"] == aggregates.route_totals(star).count()
    assert counts["airport_cancel_rate"] == aggregates.airport_cancel_rate(star).count()
    assert_same_rows(spark.table("route_share").collect(), aggregates.route_share(star).collect())
    assert_same_rows(spark.table("airport_delay_rate").collect(), aggregates.airport_delay_rate(star).collect())
    # Registering smaller facts under the same name changes what the views return.
    star.flight_facts.where(F.col("year") == 2015).createOrReplaceTempView("flight_facts")
    later = spark.table("route_totals").agg(F.sum("flights")).first()[0]
    facts_2015 = star.flight_facts.where(F.col("year") == 2015)
    smaller = star_from_frames(star.airports, star.carriers, star.reasons, facts_2015, star.cancellations)
    assert later == aggregates.route_totals(smaller).agg(F.sum("flights")).first()[0]


def test_ranked_values_worked_out_by_hand(spark, scratch):
    found = defaultdict(list)
    for r in sorted(book.ranked_values(spark, edge_star(spark), os.path.join(scratch, "ranked")).collect()):
        found[r.report].append(r.value)
    cancelled, delayed, rates = [15, 8, 5, 4, 1, 0, 0, 0], [12, 5, 4, 1, 1, 0, 0, 0], [25.0, 20.27, 11.25, 3.13, 0.0]
    assert found == {
        "busiest_routes": [60, 40, 32, 30, 10, 8, 5, 4],
        "carriers_on_busiest_routes": [None] * 3,
        "highest_delay_airports": rates,
        "lowest_delay_airports": rates[::-1],
        "most_cancelled_routes": cancelled,
        "most_delayed_routes": delayed,
        "route_added_minutes": delayed,
        "most_cancelled_airport_routes": cancelled,
        "most_delayed_airport_routes": delayed,
        "highest_cancel_airports": [100.0, 50.0, 25.0, 25.0, 9.46, 0.0],
        "lowest_cancel_airports": [0.0, 9.46, 25.0, 25.0, 50.0, 100.0],
        "top_cancel_reasons": [5, 4],
        "cancel_reasons_at_worst_airports": [5, 3],
        # Cancelled among all flights from and to the winner of each month.
        "worst_airport_by_month": pytest.approx([100 * 12 / 72, 100, 20]),
        "best_airport_by_month": pytest.approx([0, 37.5, 20]),
        "worst_airport_by_year_month": pytest.approx([100 * 12 / 72, 100, 25, 50, 20]),
        "best_airport_by_year_month": pytest.approx([0, 37.5, 0, 50, 20]),
    }


@pytest.mark.parametrize("scale", ["odd", "edge"])
def test_reports_are_the_same_on_summed_tables(spark, scale):
    star = edge_star(spark) if scale == "edge" else load_star(spark, folder(scale))
    sums, flown = aggregates.summed_star(star)
    for name, build, _ in book.REPORTS:
        given = {"triples": flown} if build is reports.carriers_on_busiest_routes else {}
        report = build(sums, **given)
        assert "flight_facts.parquet" not in report._jdf.queryExecution().executedPlan().toString(), name
        assert_same_rows(report.collect(), build(star).collect())


def test_text_export_lines_follow_the_row_format(spark, scratch):
    star = load_star(spark, folder("sf0.01"))
    lines = [r.line for r in book.text_export(spark, reports.busiest_routes(star), os.path.join(scratch, "t")).collect()]
    rows = reports.busiest_routes(star).collect()
    assert len(lines) == len(rows) == 10
    expected = {
        f"Row(origin_city='{r.origin_city}', origin_country='{r.origin_country}', dest_city='{r.dest_city}', "
        f"dest_country='{r.dest_country}', flights={r.flights}, share_pct=Decimal('{r.share_pct:.4f}'))"
        for r in rows
    }
    assert set(lines) == expected
