"""The seventeen flight reports: route volume, delay, cancellation and best/worst airports.

Each report is a function of the star returning a DataFrame. Rankings add ascending
tie-break keys (NULLs last) after the measure, so a report gives the same rows on
every run and reports built on another report's ranking agree with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions.arithmetic import pct_half_up, ratio_half_up
from flightops.operators.joins import bounded
from flightops.operators.materialize import materialize
from flightops.operators.ranking import asc_nulls_last, best_per_group, top_k
from flightops.plans import aggregates as agg
from flightops.schemas import ROUTE
from flightops.star import Star


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def _asc(c: str):
    return F.col(c).asc_nulls_first()


def busiest_routes(star: Star, k: int = 10, pairs: DataFrame | None = None) -> DataFrame:
    """The ``k`` directed city routes with the most scheduled flights and their share of all flights.

    ``pairs`` may supply the facts' flights already summed per airport pair.
    """
    share = pct_half_up("flights", "total_flights", 4).alias("share_pct")
    shares = agg.routes_with_total(star, ["flights"], pairs).select(*ROUTE, "flights", share)
    return top_k(shares, [_desc("flights"), *asc_nulls_last(ROUTE)], k)


def _airport_pairs(star: Star, routes: DataFrame) -> DataFrame:
    """The (origin_id, dest_id) airport pairs of the given city routes.

    Plain equality on the four texts, so a route with a NULL text matches no airport.
    The result is bounded by the routes times the airports of their cities.
    """
    origin = star.dim(
        "airports",
        F.col("airport_id").alias("origin_id"),
        F.col("city").alias("origin_city"),
        F.col("country").alias("origin_country"),
    )
    dest = star.dim(
        "airports",
        F.col("airport_id").alias("dest_id"),
        F.col("city").alias("dest_city"),
        F.col("country").alias("dest_country"),
    )
    pairs = routes.join(origin, ["origin_city", "origin_country"]).join(dest, ["dest_city", "dest_country"])
    return pairs.select("origin_id", "dest_id")


def carriers_on_busiest_routes(
    star: Star, k: int = 10, either_direction: bool = False, triples: DataFrame | None = None
) -> DataFrame:
    """Distinct names of carriers with a fact row on one of the ``k`` busiest routes.

    Routes match by plain equality, so a NULL city or country never matches. With
    ``either_direction`` a fact row on the reversed route also matches. Flights are
    summed once per (airport pair, carrier) and written; the ranking and the carrier
    match both read that table, so the facts are read once. The top routes are turned into
    their airport-id pairs, a bounded set that filters the aggregate by broadcast.
    ``triples`` may supply that table.
    """
    if triples is None:
        triples = materialize(agg.sum_by(star.flight_facts, ["origin_id", "dest_id", "carrier_id"], ["flights"]))
    pairs = agg.sum_by(triples, ["origin_id", "dest_id"], ["flights"])
    top = busiest_routes(star, k, pairs).select(*ROUTE)
    if either_direction:
        reverse = top.select(
            F.col("dest_city").alias("origin_city"),
            F.col("dest_country").alias("origin_country"),
            F.col("origin_city").alias("dest_city"),
            F.col("origin_country").alias("dest_country"),
        )
        top = top.unionByName(reverse)
    top_pairs = bounded(_airport_pairs(star, top).distinct())
    flown = triples.join(top_pairs, ["origin_id", "dest_id"], "left_semi").select("carrier_id").distinct()
    carriers = star.dim("carriers", "carrier_id", "carrier_name")
    return flown.join(carriers, "carrier_id").select("carrier_name").distinct()


def highest_delay_airports(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` airport names with the highest share of delayed departures."""
    return top_k(agg.airport_delay_rate(star), [_desc("delay_pct"), *asc_nulls_last(["airport_name"])], k)


def lowest_delay_airports(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` airport names with the lowest share of delayed departures (NULL rates first)."""
    return top_k(agg.airport_delay_rate(star), [_asc("delay_pct"), *asc_nulls_last(["airport_name"])], k)


def most_cancelled_routes(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` directed city routes with the most cancelled flights."""
    routes = agg.route_totals(star, measures=["cancelled"])
    return top_k(routes, [_desc("cancelled"), *asc_nulls_last(ROUTE)], k)


def _most_delayed(star: Star, k: int) -> DataFrame:
    routes = agg.route_totals(star)
    return top_k(routes, [_desc("delayed"), *asc_nulls_last(ROUTE)], k)


def most_delayed_routes(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` directed city routes with the most delayed flights."""
    return _most_delayed(star, k).select(*ROUTE, "delayed")


def route_added_minutes(star: Star, k: int = 10) -> DataFrame:
    """The routes of ``most_delayed_routes`` with delay minutes averaged over all their flights."""
    minutes = ratio_half_up("delay_minutes", "flights", 2)
    return _most_delayed(star, k).select(*ROUTE, "delayed", minutes.alias("minutes_per_flight"))


_AIRPORT_ROUTE = ["airport_id", *ROUTE]


def most_cancelled_airport_routes(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` (origin airport, route) pairs with the most cancellations, one global ranking."""
    rows = agg.airport_route_totals(star)
    ranked = top_k(rows, [_desc("cancelled"), *asc_nulls_last(_AIRPORT_ROUTE)], k)
    return ranked.select("airport_name", *ROUTE, "cancelled")


def most_delayed_airport_routes(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` (origin airport, route) pairs with the most delayed flights and minutes per delayed flight."""
    rows = agg.airport_route_totals(star)
    ranked = top_k(rows, [_desc("delayed"), *asc_nulls_last(_AIRPORT_ROUTE)], k)
    return ranked.select("airport_name", *ROUTE, "delayed", "minutes_per_delayed")


def _worst_cancel_airports(star: Star, k: int) -> DataFrame:
    return top_k(agg.airport_cancel_rate(star), [_desc("cancel_pct"), *asc_nulls_last(["airport_id"])], k)


def highest_cancel_airports(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` origin airports with the highest cancellation rate (a name may repeat)."""
    return _worst_cancel_airports(star, k).select("airport_name", "cancel_pct")


def lowest_cancel_airports(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` origin airports with the lowest cancellation rate (NULL rates first)."""
    ranked = top_k(agg.airport_cancel_rate(star), [_asc("cancel_pct"), *asc_nulls_last(["airport_id"])], k)
    return ranked.select("airport_name", "cancel_pct")


def reason_counts(star: Star, cancellations: DataFrame | None = None) -> DataFrame:
    """Cancellations per justification text; ids sharing a text merge.

    Rows count once each, or as often as their column ``cancellations`` says.
    """
    rows = star.cancellations if cancellations is None else cancellations
    number = F.col("cancellations") if "cancellations" in rows.columns else F.lit(1)
    by_id = rows.where(F.col("reason_id").isNotNull()).groupBy("reason_id").agg(F.sum(number).alias("cancellations"))
    reasons = star.dim("reasons", "reason_id", "reason")
    return by_id.join(reasons, "reason_id").groupBy("reason").agg(F.sum("cancellations").alias("cancellations"))


def top_cancel_reasons(star: Star, k: int = 10, cancellations: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent cancellation justifications, grouped by text."""
    counts = reason_counts(star, cancellations)
    return top_k(counts, [_desc("cancellations"), *asc_nulls_last(["reason"])], k)


def cancel_reasons_at_worst_airports(star: Star, k_airports: int = 10, k: int = 10) -> DataFrame:
    """``top_cancel_reasons`` restricted to the ``k_airports`` airports with the highest cancellation rate."""
    worst = _worst_cancel_airports(star, k_airports).select("airport_id")
    at_worst = star.cancellations.join(bounded(worst), "airport_id", "left_semi")
    return top_cancel_reasons(star, k, at_worst)


def _period_winner(star: Star, period: list[str], worst: bool) -> DataFrame:
    stats = agg.airport_period_stats(star, period)
    if worst:
        weight = (F.col("flights") * F.col("unflown_distance")).desc_nulls_last()
        order = [F.col("cancel_rate").desc_nulls_last(), weight]
    else:
        weight = (F.col("flights") * F.col("flown_distance")).desc_nulls_last()
        order = [F.col("cancel_rate").asc_nulls_first(), weight]
    return best_per_group(stats, period, [*order, F.col("airport_name").asc_nulls_last()])


def winning_rates(star: Star, period: list[str], worst: bool) -> DataFrame:
    """The cancellation rate of the airport that the reports below name for each period, in their order."""
    return _period_winner(star, period, worst).orderBy(*period).select("cancel_rate")


def worst_airport_by_month(star: Star) -> DataFrame:
    """Per calendar month, years pooled, the airport with the highest cancellation rate."""
    winners = _period_winner(star, ["month"], worst=True)
    return winners.select("month", "airport_name", "unflown_distance", "unflown_pct").orderBy("month")


def worst_airport_by_year_month(star: Star) -> DataFrame:
    """Per year and month, the airport with the highest cancellation rate."""
    winners = _period_winner(star, ["year", "month"], worst=True)
    return winners.select("month", "year", "airport_name", "unflown_distance", "unflown_pct").orderBy("year", "month")


def best_airport_by_month(star: Star) -> DataFrame:
    """Per calendar month, years pooled, the airport with the lowest cancellation rate."""
    winners = _period_winner(star, ["month"], worst=False)
    cols = ["month", "airport_name", "unflown_distance", "unflown_pct", "flown_distance"]
    return winners.select(*cols).orderBy("month")


def best_airport_by_year_month(star: Star) -> DataFrame:
    """Per year and month, the airport with the lowest cancellation rate."""
    winners = _period_winner(star, ["year", "month"], worst=False)
    cols = ["month", "year", "airport_name", "unflown_distance", "unflown_pct", "flown_distance"]
    return winners.select(*cols).orderBy("year", "month")


def worst_airports_top3_by_month(star: Star, places: int = 3) -> DataFrame:
    """The ``places`` airports with the highest cancellation rate in each calendar month, years pooled."""
    stats = agg.airport_period_stats(star, ["month"])
    order = [
        F.col("cancel_rate").desc_nulls_last(),
        (F.col("flights") * F.col("unflown_distance")).desc_nulls_last(),
        F.col("airport_name").asc_nulls_last(),
    ]
    ranked = best_per_group(stats, ["month"], order, places, place_column="place")
    cols = ["month", "place", "airport_name", "cancel_rate", "unflown_distance", "unflown_pct"]
    return ranked.select(*cols).orderBy("month", "place")
