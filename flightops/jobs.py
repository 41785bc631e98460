"""Runnable jobs: each takes a Spark session and the folder holding the tables.

A job reads the tables it needs with their declared schemas, runs one plan and
returns the result DataFrame. Jobs whose purpose includes an output (a text or CSV
report, a written table) also write it, into a new folder under the session's
checkpoint folder (see ``flightops.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators.materialize import Scratch, materialize
from flightops.plans import (
    aggregates,
    airborne,
    book,
    changes,
    facts,
    legs,
    loads,
    models,
    names,
    network,
    quality,
    rebooking,
    reports,
    series,
    timetable,
)
from flightops.plans.merge import read_facts, write_months
from flightops.sinks.csv import read_csv, write_csv
from flightops.sinks.text import write_labelled_text
from flightops.sources.files import read_table, stream_source
from flightops.star import Star, load_star, star_from_frames
from flightops.workspace import checkpoint_root, new_folder

from flightops.plans.book import TEXT_DECIMALS


def _text_report(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Compute the report once (checkpointed), write its text lines, return its rows."""
    rows = materialize(df)
    write_labelled_text(rows, new_folder(spark, name), TEXT_DECIMALS)
    return rows


def _csv_report(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write the report as one CSV file and return the rows read back from it.

    Reports hold at most ``k`` rows or one row per period, so a single file is small;
    it keeps the report's row order when read back.
    """
    path = new_folder(spark, name)
    write_csv(df.coalesce(1), path)
    return read_csv(spark, path, df.schema)


def _star(spark: SparkSession, folder: str) -> Star:
    checkpoint_root(spark)
    return load_star(spark, folder)


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, folder, "flight_legs")


# Shared aggregates.


def route_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Delay minutes, cancelled, delayed and scheduled flights per directed city route."""
    return aggregates.route_totals(_star(spark, folder))


def route_share(spark: SparkSession, folder: str) -> DataFrame:
    """Route totals with each route's share of all scheduled flights, largest first."""
    return aggregates.route_share(_star(spark, folder))


def airport_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of departures that left late, per origin airport name."""
    return aggregates.airport_delay_rate(_star(spark, folder))


def airport_cancel_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of departures cancelled, per origin airport id."""
    return aggregates.airport_cancel_rate(_star(spark, folder))


def airport_route_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled and delayed flights and minutes per delayed flight, per origin airport and city route."""
    return aggregates.airport_route_totals(_star(spark, folder))


def airport_month_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, cancellation rate and distance not flown per calendar month and airport name, both ends counted."""
    return aggregates.airport_period_stats(_star(spark, folder), ["month"])


def airport_year_month_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The both-ends airport statistics per year and month."""
    return aggregates.airport_period_stats(_star(spark, folder), ["year", "month"])


# The seventeen reports, each written in its output format.


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest routes and their share of all flights; written as labelled text lines."""
    return _text_report(spark, "busiest_routes", reports.busiest_routes(_star(spark, folder)))


def carriers_on_busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers flying one of the ten busiest routes outbound; written as labelled text lines."""
    df = reports.carriers_on_busiest_routes(_star(spark, folder))
    return _text_report(spark, "carriers_on_busiest_routes", df)


def carriers_on_busiest_routes_either_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers flying one of the ten busiest routes outbound or on the return leg."""
    return reports.carriers_on_busiest_routes(_star(spark, folder), either_direction=True)


def highest_delay_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The ten airport names with the highest share of delayed departures; written as text lines."""
    return _text_report(spark, "highest_delay_airports", reports.highest_delay_airports(_star(spark, folder)))


def lowest_delay_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The ten airport names with the lowest share of delayed departures; written as text lines."""
    return _text_report(spark, "lowest_delay_airports", reports.lowest_delay_airports(_star(spark, folder)))


def most_cancelled_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten routes with the most cancelled flights; written as labelled text lines."""
    return _text_report(spark, "most_cancelled_routes", reports.most_cancelled_routes(_star(spark, folder)))


def most_delayed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten routes with the most delayed flights; written as labelled text lines."""
    return _text_report(spark, "most_delayed_routes", reports.most_delayed_routes(_star(spark, folder)))


def route_added_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most delayed routes with delay minutes per scheduled flight; written as text lines."""
    return _text_report(spark, "route_added_minutes", reports.route_added_minutes(_star(spark, folder)))


def most_cancelled_airport_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten (origin airport, route) pairs with the most cancellations; written as CSV."""
    df = reports.most_cancelled_airport_routes(_star(spark, folder))
    return _csv_report(spark, "most_cancelled_airport_routes", df)


def most_delayed_airport_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten (origin airport, route) pairs with the most delayed flights; written as CSV."""
    df = reports.most_delayed_airport_routes(_star(spark, folder))
    return _csv_report(spark, "most_delayed_airport_routes", df)


def highest_cancel_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The ten origin airports with the highest cancellation rate; written as text lines."""
    return _text_report(spark, "highest_cancel_airports", reports.highest_cancel_airports(_star(spark, folder)))


def lowest_cancel_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The ten origin airports with the lowest cancellation rate; written as text lines."""
    return _text_report(spark, "lowest_cancel_airports", reports.lowest_cancel_airports(_star(spark, folder)))


def top_cancel_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent cancellation justification texts; written as text lines."""
    return _text_report(spark, "top_cancel_reasons", reports.top_cancel_reasons(_star(spark, folder)))


def cancel_reasons_at_worst_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Justification ranking at the ten airports with the highest cancellation rate; text lines."""
    df = reports.cancel_reasons_at_worst_airports(_star(spark, folder))
    return _text_report(spark, "cancel_reasons_at_worst_airports", df)


def worst_airport_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month, the airport with the highest cancellation rate; written as CSV."""
    return _csv_report(spark, "worst_airport_by_month", reports.worst_airport_by_month(_star(spark, folder)))


def worst_airport_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and month, the airport with the highest cancellation rate; written as CSV."""
    df = reports.worst_airport_by_year_month(_star(spark, folder))
    return _csv_report(spark, "worst_airport_by_year_month", df)


def best_airport_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month, the airport with the lowest cancellation rate; written as CSV."""
    return _csv_report(spark, "best_airport_by_month", reports.best_airport_by_month(_star(spark, folder)))


def best_airport_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and month, the airport with the lowest cancellation rate; written as CSV."""
    df = reports.best_airport_by_year_month(_star(spark, folder))
    return _csv_report(spark, "best_airport_by_year_month", df)


def worst_airports_top3_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The three airports with the highest cancellation rate in each calendar month."""
    return reports.worst_airports_top3_by_month(_star(spark, folder))


# The raw feed: cleaning, quarantine and the fact build.


def _write_split_feed(raw: DataFrame, out: str, partition_clean: bool) -> None:
    """Remove exact repeats once, then write the quarantine and the clean legs from that result."""
    with Scratch(raw.sparkSession) as scratch:
        clean, quarantine = facts.split_feed(scratch.keep(raw.distinct()))
        quarantine.write.parquet(f"{out}/quarantine")
        if partition_clean:
            write_months(clean, f"{out}/clean_legs")
        else:
            clean.write.parquet(f"{out}/clean_legs")


def leg_feed_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean legs and the quarantine; return the clean legs as written."""
    out = new_folder(spark, "leg_feed")
    _write_split_feed(_legs(spark, folder), out, partition_clean=False)
    return spark.read.parquet(f"{out}/clean_legs").select(*facts.CLEAN_COLUMNS)


def leg_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rejected feed records with the first validation rule each breaks."""
    return facts.quarantined_legs(_legs(spark, folder))


def flight_facts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the fact table and its cancellations side output.

    Repeats are removed by one shuffle; the clean legs are written once and both
    outputs are computed from that table, so later stages restart from files.
    """
    from flightops.schemas import FACT_COLUMNS, FLIGHT_FACTS

    out = new_folder(spark, "flight_facts_build")
    _write_split_feed(_legs(spark, folder), out, partition_clean=True)
    clean = spark.read.parquet(f"{out}/clean_legs")
    write_months(facts.build_flight_facts(clean), f"{out}/flight_facts")
    facts.cancellation_records(clean).write.parquet(f"{out}/cancellations")
    return spark.read.schema(FLIGHT_FACTS).parquet(f"{out}/flight_facts").select(*FACT_COLUMNS)


def cancellation_records_build(spark: SparkSession, folder: str) -> DataFrame:
    """One cancellation record per cancelled clean leg, written as the cancellations table."""
    out = new_folder(spark, "cancellations")
    facts.cancellation_records(facts.clean_legs(_legs(spark, folder))).write.parquet(out)
    return spark.read.parquet(out)


# Analytics on individual flights.


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return facts.clean_legs(_legs(spark, folder))


def leg_on_time_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """On-time departure performance of every carrier from individual flights."""
    return legs.on_time_by_carrier(_clean(spark, folder))


def leg_delay_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Reported and delayed departures and their mean delay per scheduled UTC hour."""
    return legs.delay_by_hour(_clean(spark, folder))


def daily_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled and cancelled departures per origin airport and UTC day."""
    return legs.daily_departures(_clean(spark, folder))


def feed_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed records, late records and the largest lag in hours per month flown."""
    return legs.feed_lag_by_month(_legs(spark, folder))


def delay_histogram_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Reported departures per carrier in fixed delay bands."""
    return legs.delay_histogram_by_carrier(_clean(spark, folder))


def delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per origin airport."""
    return legs.delay_quantiles_approx(_clean(spark, folder))


def distinct_routes_per_carrier_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct airport pairs per carrier."""
    return legs.distinct_routes_per_carrier_approx(_legs(spark, folder))


def distinct_flight_numbers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct flight numbers departing each airport."""
    return legs.distinct_flight_numbers_approx(_legs(spark, folder))


def delay_stats_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, standard deviation and worst departure delay per city route."""
    return legs.delay_stats_by_route(_clean(spark, folder), _star(spark, folder))


def carrier_route_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """On-time departures per carrier and city route."""
    return legs.carrier_route_on_time(_clean(spark, folder), _star(spark, folder))


def arrival_on_time_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival punctuality per carrier with a fifteen-minute tolerance."""
    arrivals = facts.clean_legs(_legs(spark, folder), extra_columns=("scheduled_arrival", "actual_arrival"))
    return legs.arrival_on_time_by_carrier(arrivals)


def route_cancellation_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of fully cancelled days per city route."""
    return legs.route_cancellation_streaks(_clean(spark, folder), _star(spark, folder))


def airport_closure_months(spark: SparkSession, folder: str) -> DataFrame:
    """Origin airports and months in which every scheduled departure was cancelled."""
    return legs.airport_closure_months(_clean(spark, folder))


def timetable_build(spark: SparkSession, folder: str) -> DataFrame:
    """Every recurring service with its period, weekdays and cancellations."""
    return timetable.timetable(facts.clean_legs(_legs(spark, folder), extra_columns=("flight_number",)))


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Connections that each airport's schedule offers, and how many were cancelled or missed."""
    arrivals = ("scheduled_arrival", "actual_arrival")
    return timetable.missed_connections(facts.clean_legs(_legs(spark, folder), extra_columns=arrivals))


def carrier_peak_airborne(spark: SparkSession, folder: str) -> DataFrame:
    """The most flights each carrier had in the air at once, per month."""
    times = ("scheduled_arrival", "actual_arrival")
    return airborne.carrier_peak_airborne(facts.clean_legs(_legs(spark, folder), extra_columns=times))


# Series, quality checks and scorecards over the star.


def monthly_network_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide sums and cancellation rate per year and month."""
    return series.monthly_network_totals(_star(spark, folder))


def route_month_series(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, delayed and cancelled per city route, year and month."""
    return series.route_month_series(_star(spark, folder))


def carrier_month_cancel_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate of every carrier in every month."""
    return series.carrier_month_cancel_rate(_star(spark, folder))


def route_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly flights per city route with the change against the previous year."""
    return series.route_year_over_year(_star(spark, folder))


def route_delay_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Route months with a delay rate far above the route's own usual level."""
    return series.route_delay_anomalies(_star(spark, folder))


def route_share_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's rank and cumulative share of all flights, busiest first."""
    return series.route_share_cumulative(_star(spark, folder))


def busiest_routes_per_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Each carrier's three busiest city routes."""
    return series.busiest_routes_per_carrier(_star(spark, folder))


def fact_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows breaking each consistency rule, all eight rules listed."""
    return quality.fact_quality_checks(_star(spark, folder))


def unknown_airport_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose origin or destination names no airport, with the unknown end."""
    return quality.unknown_airport_facts(_star(spark, folder))


def airport_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Airport names held by more than one airport id."""
    return quality.airport_namesakes(_star(spark, folder))


def reason_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Justification ids sharing each text."""
    return quality.reason_text_groups(_star(spark, folder))


def cancellation_records_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded cancellations against the facts' cancelled counts per airport and month."""
    return quality.cancellation_records_reconcile(_star(spark, folder))


def top_reason_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Each airport's most frequent cancellation justification."""
    return quality.top_reason_per_airport(_star(spark, folder))


def airport_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One line per airport: departures, arrivals, delay and cancellation rates, recorded cancellations."""
    return quality.airport_scorecard(_star(spark, folder))


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, delay and cancellation rates and minutes per flight for every carrier."""
    return quality.carrier_performance(_star(spark, folder))


def competing_carriers_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers per city route, the largest carrier's share and the HHI of their flights."""
    return quality.competing_carriers_per_route(_star(spark, folder))


def route_pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per unordered city pair, both directions pooled."""
    return quality.route_pair_totals(_star(spark, folder))


# The route network as a graph.


def city_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the city route network."""
    return network.city_network_components(_star(spark, folder))


def hop_distance_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest route hops from the busiest airport's city to every reachable city."""
    return network.hop_distance_from_hub(_star(spark, folder))


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every airport over routes weighted by scheduled flights."""
    return network.airport_pagerank(_star(spark, folder))


# Periodic loads and streams.

# Feed records recorded before this instant form the first load of the month merge.
DEFAULT_MERGE_CUTOFF = "2017-03-01T00:00:00Z"


def flight_facts_month_merge(spark: SparkSession, folder: str, cutoff: str = DEFAULT_MERGE_CUTOFF) -> DataFrame:
    """First load the legs recorded before ``cutoff``, then merge the rest as a new batch,
    replacing only the months it touches; return the target table afterwards."""
    from flightops.plans.merge import load_facts, merge_batch

    raw = _legs(spark, folder)
    target = new_folder(spark, "flight_facts_merge")
    before = F.col("recorded_at") < F.to_timestamp(F.lit(cutoff))
    load_facts(raw.where(before), target)
    merge_batch(raw, raw.where(~before), target)
    return read_facts(spark, target)


def flight_facts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fact upkeep stream over the feed until it has caught up; return its table."""
    from flightops.streaming.facts import read_feed_stream, read_stream_facts, start_flight_facts_stream

    state = new_folder(spark, "flight_facts_stream")
    feed = read_feed_stream(spark, *stream_source(spark, folder, "flight_legs"))
    start_flight_facts_stream(feed, state, f"{state}/_checkpoint").awaitTermination()
    return read_stream_facts(spark, state)


def cancel_reason_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the running reason counts over the cancellation records; return the counts."""
    from flightops.streaming.counts import read_cancellations_stream, reason_counts_stream, start_reason_counts

    state = new_folder(spark, "cancel_reason_counts")
    stream = read_cancellations_stream(spark, *stream_source(spark, folder, "cancellations"))
    counts = reason_counts_stream(stream, read_table(spark, folder, "reasons"))
    start_reason_counts(counts, f"{state}/counts", f"{state}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{state}/counts")


def hourly_departures_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly departure windows over the feed; return all windows with late records apart."""
    from flightops.streaming.counts import read_hourly_departures, start_hourly_departures
    from flightops.streaming.facts import read_feed_stream

    state = new_folder(spark, "hourly_departures")
    feed = read_feed_stream(spark, *stream_source(spark, folder, "flight_legs"))
    start_hourly_departures(feed, state, f"{state}/_checkpoint").awaitTermination()
    return read_hourly_departures(spark, state)


# How records arrive, and whole rebuilds.


def feed_copy_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long after the first copy the other copies of feed records arrived, per month."""
    return loads.feed_copy_delay(read_table(spark, folder, "feed_deliveries"))


def double_reported_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights reported under several record ids, which the fact build counts more than once."""
    return loads.double_reported_flights(facts.clean_legs(_legs(spark, folder), extra_columns=("flight_number",)))


def month_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each flown month's counts grew as late records came in."""
    return loads.month_revisions(_clean(spark, folder))


def open_month_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """A month's final flights and cancellations, as estimated when it has just ended."""
    return loads.open_month_estimate(_clean(spark, folder))


def cancelled_flight_rebooking(spark: SparkSession, folder: str) -> DataFrame:
    """When passengers of each cancelled flight could still have arrived, and with how many changes."""
    return rebooking.rebook_cancelled(facts.clean_legs(_legs(spark, folder), extra_columns=("scheduled_arrival",)))


def flight_facts_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the facts rebuilt from the feed and the stored ones."""
    return loads.compare_facts(facts.build_flight_facts(_clean(spark, folder)), _star(spark, folder).flight_facts)


def carrier_delay_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Delays of each carrier against those usual at its airports and in its months."""
    return quality.carrier_delay_adjusted(_star(spark, folder))


def airport_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled departures of every airport expected from January to August 2017."""
    return series.airport_traffic_forecast(_star(spark, folder))


def reports_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact tables from the feed, run all seventeen reports on them and return their values."""
    out = new_folder(spark, "reports_from_feed")
    _write_split_feed(_legs(spark, folder), out, partition_clean=False)
    clean = spark.read.parquet(f"{out}/clean_legs")
    write_months(facts.build_flight_facts(clean), f"{out}/flight_facts")
    facts.cancellation_records(clean).write.parquet(f"{out}/cancellations")
    stored = _star(spark, folder)
    built = read_facts(spark, f"{out}/flight_facts")
    cancellations = spark.read.parquet(f"{out}/cancellations")
    star = star_from_frames(stored.airports, stored.carriers, stored.reasons, built, cancellations)
    return book.ranked_values(spark, star, f"{out}/reports")


def _write_clean_names(spark: SparkSession, star: Star, out: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the cleaned dimension tables below ``out``; return the changed spellings and the written tables."""
    spellings = materialize(names.name_spellings(star))
    for table, df in names.with_clean_names(star, spellings).items():
        df.write.parquet(f"{out}/{table}.parquet")
    return spellings, {table: read_table(spark, out, table) for table in names.NAME_COLUMNS}


def star_names_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Give each name of the dimension tables one spelling, write the cleaned tables, return the changes."""
    return _write_clean_names(spark, _star(spark, folder), new_folder(spark, "clean_names"))[0]


def reports_on_clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Run all reports on stored and on cleaned names; return the ranked values of both side by side."""
    star, out = _star(spark, folder), new_folder(spark, "reports_on_clean_names")
    _, tables = _write_clean_names(spark, star, out)
    return book.compare_reports(spark, star, star.replaced(**tables), f"{out}/reports")


def delay_change_explained(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each year's change in delays came from worse airports, and how much from moved traffic."""
    return changes.delay_change_explained(_star(spark, folder))


def route_delay_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each route's delay rate kept one level."""
    return changes.route_delay_levels(_star(spark, folder))


def critical_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airports whose closure would have cut others off, per month."""
    return network.critical_airports(_star(spark, folder))


# Learned models.


def _model_legs(spark: SparkSession, folder: str) -> DataFrame:
    return facts.clean_legs(_legs(spark, folder), extra_columns=models.RAW_FEATURES)


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation probability of the latest flights, learned from earlier ones."""
    return models.cancellation_risk(_model_legs(spark, folder))


def delay_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted departure delay of the latest flights, learned from earlier ones."""
    return models.delay_prediction(_model_legs(spark, folder))


# Catalog, report book and exports.


def star_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Register the five star tables under their names and count their rows."""
    return book.load_and_register_star(spark, folder)


def aggregate_views_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register the shared aggregates as named SQL views and count their rows."""
    return book.register_aggregate_views(spark, _star(spark, folder))


def report_book(spark: SparkSession, folder: str) -> DataFrame:
    """Run and write all seventeen reports; rows written per report."""
    return book.run_report_book(spark, _star(spark, folder), new_folder(spark, "report_book"))


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-month worst-airport report as CSV and read it back unchanged."""
    report = reports.worst_airport_by_year_month(_star(spark, folder))
    return book.csv_round_trip(spark, report, new_folder(spark, "csv_export"))


def report_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the busiest-routes report as labelled text lines and read the lines back."""
    return book.text_export(spark, reports.busiest_routes(_star(spark, folder)), new_folder(spark, "text_export"))
