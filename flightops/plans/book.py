"""Catalog registration, the report book and report exports."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightops.operators.materialize import Scratch, materialize
from flightops.plans import reports
from flightops.plans.aggregates import summed_star
from flightops.schemas import STAR_TABLES
from flightops.sinks.csv import read_csv, write_csv
from flightops.sinks.text import read_lines, write_labelled_text
from flightops.sources.files import read_table, register_tables
from flightops.star import Star

# Columns printed as Decimal('...') in labelled text lines, with their decimal places.
TEXT_DECIMALS = {"share_pct": 4, "delay_pct": 2, "cancel_pct": 2}


def _union_counts(spark: SparkSession, names: tuple[str, ...], label: str) -> DataFrame:
    parts = [f"SELECT '{n}' AS {label}, COUNT(*) AS row_count FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))


def load_and_register_star(spark: SparkSession, folder: str) -> DataFrame:
    """Read the five star tables with declared schemas, register each under its name
    (replacing earlier registrations) and return each table's stored row count."""
    register_tables({name: read_table(spark, folder, name) for name in STAR_TABLES})
    return _union_counts(spark, STAR_TABLES, "table_name")


# The shared aggregates as SQL over the registered table names, so a view always
# reads whatever is registered under those names when it is queried. Facts are summed
# by airport id before airports are joined, so joins see one row per airport pair. Rates are
# rounded half up exactly from integer sums (see flightops.functions.arithmetic).
AGGREGATE_VIEWS = {
    "route_totals": """
        SELECT o.city AS origin_city, o.country AS origin_country,
               d.city AS dest_city, d.country AS dest_country,
               SUM(f.delay_minutes) AS delay_minutes, SUM(f.cancelled) AS cancelled,
               SUM(f.delayed) AS delayed, SUM(f.flights) AS flights
        FROM (SELECT origin_id, dest_id, SUM(delay_minutes) AS delay_minutes, SUM(cancelled) AS cancelled,
                     SUM(delayed) AS delayed, SUM(flights) AS flights
              FROM flight_facts GROUP BY origin_id, dest_id) f
        JOIN airports o ON f.origin_id = o.airport_id
        JOIN airports d ON f.dest_id = d.airport_id
        GROUP BY o.city, o.country, d.city, d.country
    """,
    "route_share": """
        SELECT r.*,
               CASE WHEN t.total <> 0 THEN
                 CAST((2 * CAST(r.flights AS DECIMAL(38,0)) * 1000000 + t.total) div (2 * t.total) AS DOUBLE) / 10000
               END AS share_pct
        FROM route_totals r CROSS JOIN (SELECT SUM(flights) AS total FROM flight_facts) t
        ORDER BY share_pct DESC NULLS LAST
    """,
    "airport_delay_rate": """
        SELECT airport_name,
               CASE WHEN flights <> 0 THEN
                 CAST((2 * CAST(delayed AS DECIMAL(38,0)) * 10000 + flights) div (2 * flights) AS DOUBLE) / 100
               END AS delay_pct
        FROM (SELECT a.airport_name, SUM(f.delayed) AS delayed, SUM(f.flights) AS flights
              FROM (SELECT origin_id, SUM(delayed) AS delayed, SUM(flights) AS flights
                    FROM flight_facts GROUP BY origin_id) f
              JOIN airports a ON f.origin_id = a.airport_id
              GROUP BY a.airport_name)
    """,
    "airport_cancel_rate": """
        SELECT airport_id, airport_name,
               CASE WHEN flights <> 0 THEN
                 CAST((2 * CAST(cancelled AS DECIMAL(38,0)) * 10000 + flights) div (2 * flights) AS DOUBLE) / 100
               END AS cancel_pct
        FROM (SELECT a.airport_id, a.airport_name, SUM(f.cancelled) AS cancelled, SUM(f.flights) AS flights
              FROM (SELECT origin_id, SUM(cancelled) AS cancelled, SUM(flights) AS flights
                    FROM flight_facts GROUP BY origin_id) f
              JOIN airports a ON f.origin_id = a.airport_id
              GROUP BY a.airport_id, a.airport_name)
    """,
}


def register_aggregate_views(spark: SparkSession, star: Star) -> DataFrame:
    """Register the four shared aggregates and the two tables they read as named views,
    replacing old ones; return each view's row count."""
    register_tables({name: star.table(name) for name in ("flight_facts", "airports")})
    for name, sql in AGGREGATE_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return _union_counts(spark, tuple(AGGREGATE_VIEWS), "view_name")


# Report name, builder and output format. Rankings and name lists are written as
# labelled text lines to new folders; airport-route and best/worst airport reports
# as CSV with a header, replacing older output.
REPORTS: tuple[tuple[str, Callable[[Star], DataFrame], str], ...] = (
    ("busiest_routes", reports.busiest_routes, "text"),
    ("carriers_on_busiest_routes", reports.carriers_on_busiest_routes, "text"),
    ("highest_delay_airports", reports.highest_delay_airports, "text"),
    ("lowest_delay_airports", reports.lowest_delay_airports, "text"),
    ("most_cancelled_routes", reports.most_cancelled_routes, "text"),
    ("most_delayed_routes", reports.most_delayed_routes, "text"),
    ("route_added_minutes", reports.route_added_minutes, "text"),
    ("most_cancelled_airport_routes", reports.most_cancelled_airport_routes, "csv"),
    ("most_delayed_airport_routes", reports.most_delayed_airport_routes, "csv"),
    ("highest_cancel_airports", reports.highest_cancel_airports, "text"),
    ("lowest_cancel_airports", reports.lowest_cancel_airports, "text"),
    ("top_cancel_reasons", reports.top_cancel_reasons, "text"),
    ("cancel_reasons_at_worst_airports", reports.cancel_reasons_at_worst_airports, "text"),
    ("worst_airport_by_month", reports.worst_airport_by_month, "csv"),
    ("worst_airport_by_year_month", reports.worst_airport_by_year_month, "csv"),
    ("best_airport_by_month", reports.best_airport_by_month, "csv"),
    ("best_airport_by_year_month", reports.best_airport_by_year_month, "csv"),
)


def write_report(spark: SparkSession, df: DataFrame, fmt: str, path: str) -> int:
    """Write one report in its format and return the number of rows written.

    A report holds at most ``k`` rows or one row per period, so it is written as one
    file, which keeps its row order for readers.
    """
    single = materialize(df.coalesce(1))
    if fmt == "text":
        write_labelled_text(single, path, TEXT_DECIMALS)
    else:
        write_csv(single, path)
    return single.count()


def _run_reports(star: Star, run: Callable[[Star, str, DataFrame, str], object], parallel: int) -> list:
    """``run(star, name, report, format)`` for all seventeen reports, in order of ``REPORTS``.

    The facts and cancellations are summed once and all reports derived from these sums.
    Reports are submitted as concurrent Spark jobs from ``parallel`` threads so small
    reports share the cluster instead of queueing. Any failing report fails the run with
    its error.
    """
    with Scratch(star.flight_facts.sparkSession) as scratch:
        sums, flown = summed_star(star, scratch.keep)
        given = {"carriers_on_busiest_routes": {"triples": flown}}

        def one(item: tuple[str, Callable[..., DataFrame], str]) -> object:
            name, build, fmt = item
            return run(sums, name, build(sums, **given.get(name, {})), fmt)

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            return list(pool.map(one, REPORTS))


def run_report_book(spark: SparkSession, star: Star, output: str, parallel: int = 4) -> DataFrame:
    """Run all seventeen reports on one star, each into ``output/<report>``; return the rows written per report."""

    def write(_: Star, name: str, report: DataFrame, fmt: str) -> tuple[str, int]:
        return name, write_report(spark, report, fmt, os.path.join(output, name))

    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows_written", T.LongType())])
    return spark.createDataFrame(_run_reports(star, write, parallel), schema)


# The column each report ranks by; the list of carriers has none. The reports on the best
# and worst airport of a period rank by a cancellation rate that they do not show.
RANKED_BY = {
    "busiest_routes": "flights",
    "highest_delay_airports": "delay_pct",
    "lowest_delay_airports": "delay_pct",
    "most_cancelled_routes": "cancelled",
    "most_delayed_routes": "delayed",
    "route_added_minutes": "delayed",
    "most_cancelled_airport_routes": "cancelled",
    "most_delayed_airport_routes": "delayed",
    "highest_cancel_airports": "cancel_pct",
    "lowest_cancel_airports": "cancel_pct",
    "top_cancel_reasons": "cancellations",
    "cancel_reasons_at_worst_airports": "cancellations",
}


WINNER_PERIODS = {
    "worst_airport_by_month": (["month"], True),
    "worst_airport_by_year_month": (["year", "month"], True),
    "best_airport_by_month": (["month"], False),
    "best_airport_by_year_month": (["year", "month"], False),
}


def ranked_values(spark: SparkSession, star: Star, output: str, parallel: int = 4) -> DataFrame:
    """Write all seventeen reports like ``run_report_book``; return place and value of each row.

    Reports are short by definition, so their rows pass through the driver.
    """

    def values(sums: Star, name: str, report: DataFrame, fmt: str) -> list[tuple[str, int, float | None]]:
        rows = report.collect()
        write_report(spark, spark.createDataFrame(rows, report.schema), fmt, os.path.join(output, name))
        if name in WINNER_PERIODS:
            ranked = [row.cancel_rate for row in reports.winning_rates(sums, *WINNER_PERIODS[name]).collect()]
        else:
            ranked = [row[RANKED_BY[name]] if name in RANKED_BY else None for row in rows]
        return [(name, place, None if v is None else float(v)) for place, v in enumerate(ranked, 1)]

    found = [row for report in _run_reports(star, values, parallel) for row in report]
    return spark.createDataFrame(found, "report string, place int, value double")


def compare_reports(spark: SparkSession, stored: Star, clean: Star, output: str) -> DataFrame:
    """Run all seventeen reports on two stars; return what each place is ranked by in either run.

    Reports go to ``output/stored`` and ``output/clean``. A place that one run does not fill is NULL there.
    """
    runs = {name: ranked_values(spark, star, os.path.join(output, name)) for name, star in (("stored", stored), ("clean", clean))}
    values = [df.withColumnRenamed("value", f"{name}_value") for name, df in runs.items()]
    return values[0].join(values[1], ["report", "place"], "full")


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a (small, bounded) report as one CSV file with a header, replacing
    ``path``, and read it back with its schema, in the same row order."""
    write_csv(df.coalesce(1), path)
    return read_csv(spark, path, df.schema)


def text_export(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a (small, bounded) report as labelled text lines in one file in the new
    folder ``path`` and read the lines back in order."""
    write_labelled_text(df.coalesce(1), path, TEXT_DECIMALS)
    return read_lines(spark, path)
