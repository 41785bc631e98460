"""Shared route and airport aggregates over the monthly facts.

Every aggregate first sums the facts by integer keys (airport ids, periods), which
Spark does map-side before the shuffle, so the shuffle carries one partial sum per
key and task however many fact rows there are, and a hot hub airport costs no more
than any other key. The much smaller sums are then joined to the airport dimension
and, where names or cities merge several airports, summed again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions.arithmetic import pct_half_up, safe_divide
from flightops.operators.endpoints import explode_airport_ends
from flightops.schemas import ROUTE
from flightops.operators.materialize import materialize
from flightops.star import Star

ROUTE_MEASURES = ("delay_minutes", "cancelled", "delayed", "flights")


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` by ``keys``; a sum is NULL only when all its inputs are NULL."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def with_route(df: DataFrame, star: Star, origin_attrs: Sequence[str] = ()) -> DataFrame:
    """Inner-join ``df`` (with ``origin_id`` and ``dest_id``) to the airports at both
    ends, adding the route's four texts and ``origin_attrs`` of the origin airport.

    Rows whose origin or destination is not a known airport drop out.

    The keys are compared null-safely against the dimension's non-NULL ids, which
    matches exactly the same rows as plain equality but lets Spark reuse one
    aggregate of ``df`` for several branches of a plan (plain equality would push a
    different NOT NULL filter into each branch).
    """
    known = star.airports.where(F.col("airport_id").isNotNull())
    origin = known.select(
        F.col("airport_id").alias("_o_id"),
        *[F.col(a).alias(a) for a in origin_attrs],
        F.col("city").alias("origin_city"),
        F.col("country").alias("origin_country"),
    )
    dest = known.select(
        F.col("airport_id").alias("_d_id"), F.col("city").alias("dest_city"), F.col("country").alias("dest_country")
    )
    if star.is_small("airports"):
        origin, dest = F.broadcast(origin), F.broadcast(dest)
    joined = df.join(origin, df["origin_id"].eqNullSafe(origin["_o_id"])).join(dest, df["dest_id"].eqNullSafe(dest["_d_id"]))
    return joined.drop("_o_id", "_d_id")


def airport_pair_sums(star: Star, measures: Sequence[str] = ROUTE_MEASURES, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Facts summed per (origin_id, dest_id) and ``extra_keys``, unknown and NULL ids included."""
    return sum_by(star.flight_facts, [*extra_keys, "origin_id", "dest_id"], measures)


def routes_from_pairs(pairs: DataFrame, star: Star, measures: Sequence[str], extra_keys: Sequence[str] = ()) -> DataFrame:
    """Pair sums joined to both airports and summed per city route (unknown ends drop out)."""
    return sum_by(with_route(pairs, star), [*ROUTE, *extra_keys], measures)


def with_unflown_distance(facts: DataFrame) -> DataFrame:
    """Add the scheduled distance that was not flown, unless the facts are sums that have it already."""
    if "unflown_distance" in facts.columns:
        return facts
    return facts.withColumn("unflown_distance", F.col("scheduled_distance") - F.col("flown_distance"))


def summed_star(star: Star, keep: Callable[[DataFrame], DataFrame] = materialize) -> tuple[Star, DataFrame]:
    """A star of sums for running many reports, and flights per (origin_id, dest_id, carrier_id).

    One pass over the facts sums them per month and airport pair and, without the month,
    per carrier; one pass over the cancellations counts them per airport and reason. Both
    are written by ``keep``, and the reports on the returned star read only these.
    """
    month, carrier = ["year", "month", "origin_id", "dest_id"], ["origin_id", "dest_id", "carrier_id"]
    measures = [*ROUTE_MEASURES, "flown_distance", "unflown_distance"]
    keys = ["year", "month", "origin_id", "dest_id", "carrier_id"]
    sums = with_unflown_distance(star.flight_facts).groupingSets([month, carrier], *keys)
    both = keep(sums.agg(F.grouping("carrier_id").alias("monthly"), *[F.sum(m).alias(m) for m in measures]))
    reasons = star.cancellations.groupBy("airport_id", "reason_id").agg(F.count(F.lit(1)).alias("cancellations"))
    facts = both.where("monthly = 1").select(*month, *measures)
    flown = both.where("monthly = 0").select(*carrier, "flights")
    return star.replaced(flight_facts=facts, cancellations=keep(reasons)), flown


def route_totals(star: Star, extra_keys: Sequence[str] = (), measures: Sequence[str] = ROUTE_MEASURES) -> DataFrame:
    """Per directed city route: summed delay minutes, cancelled, delayed and flights.

    Both airports must exist; texts are taken exactly as stored and NULL forms its
    own group. ``extra_keys`` (fact columns such as ``year``) refine the grouping.
    """
    return routes_from_pairs(airport_pair_sums(star, measures, extra_keys), star, measures, extra_keys)


def total_flights(pairs: DataFrame) -> DataFrame:
    """One row, one column: the flights of all pair sums, unknown airports included."""
    return pairs.agg(F.sum("flights").alias("total_flights"))


def routes_with_total(star: Star, measures: Sequence[str] = ROUTE_MEASURES, pairs: DataFrame | None = None) -> DataFrame:
    """Route sums with the fact table's total flights on every row.

    Routes and total come from one pair-level aggregate (``pairs``, by default the
    facts summed per airport pair and written once), so the facts are read once; the
    total keeps the pairs whose airports are unknown.
    """
    pairs = materialize(airport_pair_sums(star, measures)) if pairs is None else pairs
    routes = routes_from_pairs(pairs, star, measures)
    return routes.crossJoin(F.broadcast(total_flights(pairs)))


def route_share(star: Star) -> DataFrame:
    """``route_totals`` plus each route's share of all flights, largest first.

    The denominator is the whole fact table, so rows with unknown airports lower
    every share and the shares can add up to less than 100.
    """
    share = pct_half_up("flights", "total_flights", 4)
    return (
        routes_with_total(star)
        .select(*ROUTE, *ROUTE_MEASURES, share.alias("share_pct"))
        .orderBy(F.col("share_pct").desc_nulls_last())
    )


def _departures(star: Star, measures: Sequence[str]) -> DataFrame:
    """Facts summed per origin airport and joined to it (departures only)."""
    sums = sum_by(star.flight_facts, ["origin_id"], measures)
    airports = star.dim("airports", F.col("airport_id").alias("origin_id"), "airport_name")
    return sums.join(airports, "origin_id").withColumnRenamed("origin_id", "airport_id")


def airport_delay_rate(star: Star) -> DataFrame:
    """Percentage of departures that left late, per airport name (namesakes merge)."""
    by_name = sum_by(_departures(star, ["delayed", "flights"]), ["airport_name"], ["delayed", "flights"])
    return by_name.select("airport_name", pct_half_up("delayed", "flights", 2).alias("delay_pct"))


def airport_cancel_rate(star: Star) -> DataFrame:
    """Percentage of departures cancelled, per airport id."""
    return _departures(star, ["cancelled", "flights"]).select(
        "airport_id", "airport_name", pct_half_up("cancelled", "flights", 2).alias("cancel_pct")
    )


def airport_route_totals(star: Star) -> DataFrame:
    """Cancelled and delayed flights and minutes per delayed flight, per origin airport and route."""
    measures = ["cancelled", "delayed", "delay_minutes"]
    pairs = sum_by(star.flight_facts, ["origin_id", "dest_id"], measures)
    routed = with_route(pairs, star, origin_attrs=("airport_name",)).withColumnRenamed("origin_id", "airport_id")
    sums = sum_by(routed, ["airport_id", "airport_name", *ROUTE], measures)
    return sums.select(
        "airport_id",
        "airport_name",
        *ROUTE,
        "cancelled",
        "delayed",
        safe_divide("delay_minutes", "delayed").alias("minutes_per_delayed"),
    )


def airport_period_stats(star: Star, period: Sequence[str]) -> DataFrame:
    """Per period and airport name, counting each flight at both of its ends.

    ``period`` is ``["month"]`` (years pooled) or ``["year", "month"]``. Measures:
    flights, flown_distance, unflown_distance (scheduled minus flown, summed over
    rows where both are known), cancel_rate (unrounded percentage, NULL without
    flights) and unflown_pct (+Infinity when nothing was flown).
    """
    measures = ["flights", "cancelled", "flown_distance", "unflown_distance"]
    pairs = sum_by(with_unflown_distance(star.flight_facts), [*period, "origin_id", "dest_id"], measures)
    airports = star.dim("airports", "airport_id", "airport_name")
    ends = explode_airport_ends(pairs, airports, ["airport_name"])
    sums = sum_by(ends, [*period, "airport_name"], measures)
    cancel_rate = F.when(F.col("flights") != 0, (F.col("cancelled") / F.col("flights")) * 100)
    unflown_pct = F.when(
        F.col("flown_distance") == 0, F.lit(float("inf"))
    ).otherwise((F.col("unflown_distance") / F.col("flown_distance")) * 100)
    return sums.select(
        *period,
        "airport_name",
        "flights",
        "flown_distance",
        "unflown_distance",
        cancel_rate.alias("cancel_rate"),
        unflown_pct.alias("unflown_pct"),
    )
