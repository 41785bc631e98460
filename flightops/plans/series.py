"""Time series and concentration views over the monthly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.arithmetic import pct_half_up
from flightops.operators.cumulative import descending_running_totals
from flightops.operators.ranking import asc_nulls_last, best_per_group
from flightops.plans.aggregates import route_totals, routes_with_total, sum_by
from flightops.operators.materialize import materialize
from flightops.schemas import ROUTE
from flightops.star import Star

NETWORK_MEASURES = ("flights", "delayed", "cancelled", "delay_minutes", "scheduled_distance", "flown_distance")


def monthly_network_totals(star: Star) -> DataFrame:
    """Network-wide sums and cancellation rate per year and month, every fact row included."""
    sums = sum_by(star.flight_facts, ["year", "month"], NETWORK_MEASURES)
    return sums.withColumn("cancel_pct", pct_half_up("cancelled", "flights", 2))


def route_month_series(star: Star) -> DataFrame:
    """Flights, delayed and cancelled per directed city route, year and month."""
    rows = route_totals(star, extra_keys=["year", "month"], measures=["flights", "delayed", "cancelled"])
    return rows.select(*ROUTE, "year", "month", "flights", "delayed", "cancelled")


def carrier_month_cancel_rate(star: Star) -> DataFrame:
    """Flights, cancellations and cancellation rate per carrier id (as stored), year and month."""
    sums = sum_by(star.flight_facts, ["carrier_id", "year", "month"], ["flights", "cancelled"])
    return sums.withColumn("cancel_pct", pct_half_up("cancelled", "flights", 2))


def route_year_over_year(star: Star) -> DataFrame:
    """Yearly flights per city route with the change against the year before.

    A route has at most one row per year, so the window per route holds a handful of
    rows; a missing previous year gives NULL rather than an older year.
    """
    yearly = route_totals(star, extra_keys=["year"], measures=["flights"])
    w = Window.partitionBy(*ROUTE).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("flights").over(w))
    with_prev = yearly.select(*ROUTE, "year", "flights", prev.alias("prev_flights"))
    change = pct_half_up(F.col("flights") - F.col("prev_flights"), F.col("prev_flights"), 2)
    return with_prev.withColumn("change_pct", change)


# Rates are fractions of 1; their means and deviations are exact to far more than this.
ROUNDING = 1e-12


def route_delay_anomalies(star: Star, min_months: int = 6, sigmas: float = 3.0) -> DataFrame:
    """Route months whose delay rate lies more than ``sigmas`` standard deviations
    above the route's own mean over at least ``min_months`` months.

    A rate that exceeds that line by no more than ``ROUNDING`` lies on it: the mean of
    equal rates differs from them in the last digit.
    """
    monthly = route_totals(star, extra_keys=["year", "month"], measures=["flights", "delayed"])
    rated = monthly.where((F.col("flights") > 0) & F.col("delayed").isNotNull()).select(
        *ROUTE, "year", "month", (F.col("delayed") / F.col("flights")).alias("delay_rate")
    )
    w = Window.partitionBy(*ROUTE)
    stats = rated.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_months"),
        F.avg("delay_rate").over(w).alias("mean_rate"),
        F.stddev_pop("delay_rate").over(w).alias("sd_rate"),
    )
    flagged = stats.where(
        (F.col("_months") >= min_months) & (F.col("delay_rate") - F.col("mean_rate") > sigmas * F.col("sd_rate") + ROUNDING)
    )
    return flagged.select(*ROUTE, "year", "month", "delay_rate", "mean_rate", "sd_rate")


def route_share_cumulative(star: Star) -> DataFrame:
    """Each route's rank by flights and cumulative share of all flights, busiest first.

    Ties share a rank and are accumulated together. The running totals are computed
    over the distinct flight values with a distributed prefix sum, so no single task
    has to see every route.
    """
    with_total = materialize(routes_with_total(star, ["flights"]))
    routes = with_total.drop("total_flights").where(F.col("flights").isNotNull())
    per_value = routes.groupBy("flights").agg(F.count(F.lit(1)).alias("_routes"), F.sum("flights").alias("_flights"))
    running = descending_running_totals(per_value, "flights", ["_routes", "_flights"])
    ranked = running.select(
        "flights",
        (F.col("_routes_before") + 1).alias("flights_rank"),
        (F.col("_flights_before") + F.col("_flights")).alias("cum_flights"),
    )
    total = with_total.select("total_flights").limit(1)
    joined = routes.join(ranked, "flights").crossJoin(F.broadcast(total))
    return joined.select(
        *ROUTE,
        "flights",
        "flights_rank",
        "cum_flights",
        pct_half_up("cum_flights", "total_flights", 4).alias("cum_share_pct"),
    )


def busiest_routes_per_carrier(star: Star, k: int = 3) -> DataFrame:
    """Each carrier's ``k`` busiest city routes by scheduled flights."""
    per_carrier = route_totals(star, extra_keys=["carrier_id"], measures=["flights"]).where(
        F.col("flights").isNotNull()
    )
    order = [F.col("flights").desc(), *asc_nulls_last(ROUTE)]
    ranked = best_per_group(per_carrier, ["carrier_id"], order, k, place_column="route_rank")
    return ranked.select("carrier_id", "route_rank", *ROUTE, "flights")


def airport_traffic_forecast(star: Star, learn_years: tuple[int, int] = (2015, 2016), months: int = 8) -> DataFrame:
    """Scheduled departures of every airport in the first ``months`` months after ``learn_years``.

    The forecast is the airport's mean month, moved half as far as the whole network's
    traffic in that calendar month lies from its mean. Single airports' own seasons are
    mostly chance and predict worse.
    """
    first, last = learn_years
    known = star.flight_facts.where(F.col("year").between(first, last) & F.col("origin_id").isNotNull())
    monthly = materialize(sum_by(known, ["origin_id", "month"], ["flights"]))
    traffic = monthly.groupBy("origin_id").agg(F.sum("flights").alias("total")).where("total > 0")
    network = {row.month: row.flights or 0 for row in sum_by(monthly, ["month"], ["flights"]).collect()}
    mean = sum(network.values()) / 12
    season = {m: (1 + network.get(m, 0) / mean) / 2 if mean else 1.0 for m in range(1, months + 1)}
    ahead = F.explode(F.create_map(*[F.lit(v) for pair in season.items() for v in pair])).alias("month", "season")
    forecast = F.col("total") / (12 * (last - first + 1)) * F.col("season")
    return traffic.select("origin_id", "total", ahead).select(
        "origin_id", F.lit(last + 1).alias("year"), "month", forecast.alias("predicted_flights")
    )
