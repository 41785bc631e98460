"""The route network as a graph: reachability, hops from the hub and airport importance."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.operators.cut_vertices import cut_vertices
from flightops.operators.graph import bfs_hops, connected_components, pagerank
from flightops.operators.joins import bounded
from flightops.operators.ranking import top_k
from flightops.plans.aggregates import sum_by, with_route
from flightops.star import Star


def _city(city: str, country: str) -> F.Column:
    return F.struct(F.col(city).alias("city"), F.col(country).alias("country"))


def _known_cities(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("origin_city").isNotNull()
        & F.col("origin_country").isNotNull()
        & F.col("dest_city").isNotNull()
        & F.col("dest_country").isNotNull()
    )


def city_network_components(star: Star) -> DataFrame:
    """Per city on at least one route: the smallest city of its connected part of the
    network (city, then country, binary order) and how many cities that part has."""
    pairs = star.flight_facts.where(F.col("flights") > 0).select("origin_id", "dest_id").distinct()
    routes = _known_cities(with_route(pairs, star))
    edges = routes.select(
        _city("origin_city", "origin_country").alias("src"), _city("dest_city", "dest_country").alias("dst")
    ).distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cities"))
    return labels.join(sizes, "component").select(
        F.col("vertex.city").alias("city"),
        F.col("vertex.country").alias("country"),
        F.col("component.city").alias("component_city"),
        F.col("component.country").alias("component_country"),
        "cities",
    )


def hub_airport(star: Star, pairs: DataFrame | None = None) -> DataFrame:
    """The known airport with the most departing flights (smallest id among ties): one row.

    ``pairs`` may supply the facts' flights already summed per airport pair.
    """
    source = star.flight_facts if pairs is None else pairs
    departures = sum_by(source, ["origin_id"], ["flights"]).where(F.col("flights").isNotNull())
    ids = star.dim("airports", "airport_id").where(F.col("airport_id").isNotNull())
    known = departures.join(ids, departures["origin_id"].eqNullSafe(ids["airport_id"]))
    return top_k(known, [F.col("flights").desc(), F.col("origin_id").asc()], 1).select("airport_id")


def hop_distance_from_hub(star: Star) -> DataFrame:
    """Fewest directed route hops from the hub airport's city to every reachable city.

    An edge joins two cities when the route's flights minus cancellations, summed
    over its fact rows, is above zero.
    """
    facts = star.flight_facts.select(
        "origin_id", "dest_id", "flights", (F.col("flights") - F.col("cancelled")).alias("operated")
    )
    pairs = sum_by(facts, ["origin_id", "dest_id"], ["flights", "operated"])
    routes = _known_cities(with_route(pairs, star))
    per_route = routes.groupBy("origin_city", "origin_country", "dest_city", "dest_country").agg(
        F.sum("operated").alias("operated")
    )
    edges = per_route.where(F.col("operated") > 0).select(
        _city("origin_city", "origin_country").alias("src"), _city("dest_city", "dest_country").alias("dst")
    )
    hub_city = (
        bounded(hub_airport(star, pairs))
        .join(star.airports, "airport_id")
        .where(F.col("city").isNotNull() & F.col("country").isNotNull())
        .select(_city("city", "country").alias("vertex"))
    )
    hops = bfs_hops(edges, hub_city)
    return hops.select(
        F.col("vertex.city").alias("city"), F.col("vertex.country").alias("country"), F.col("hops").cast("int")
    )


def airport_pagerank(star: Star, damping: float = 0.85) -> DataFrame:
    """PageRank of every airport over routes weighted by scheduled flights."""
    facts = star.flight_facts.where(F.col("origin_id") != F.col("dest_id"))
    weights = sum_by(facts, ["origin_id", "dest_id"], ["flights"])
    origin = star.dim("airports", F.col("airport_id").alias("origin_id"))
    dest = star.dim("airports", F.col("airport_id").alias("dest_id"))
    edges = (
        weights.join(origin, "origin_id")
        .join(dest, "dest_id")
        .where(F.col("flights") > 0)
        .select(
            F.col("origin_id").alias("src"),
            F.col("dest_id").alias("dst"),
            F.col("flights").cast("double").alias("weight"),
        )
    )
    vertices = star.airports.select(F.col("airport_id").alias("vertex"))
    ranks = pagerank(vertices, edges, damping=damping)
    return ranks.select(F.col("vertex").alias("airport_id"), "rank")


def critical_airports(star: Star) -> DataFrame:
    """Airports whose closure would have cut others off from the network, month by month.

    Two airports are linked in a month if any flight between them took place. ``cut_off``
    counts the airports that lose their connection to the largest remaining part.

    The flights are summed per pair of airports first, so a month's network has at most a
    row per pair, however many facts there are; each month is one task.
    """
    known = star.flight_facts.where("origin_id != dest_id and flights is not null and cancelled is not null")
    ends = known.select(
        "year",
        "month",
        F.least("origin_id", "dest_id").alias("one"),
        F.greatest("origin_id", "dest_id").alias("two"),
        (F.col("flights") - F.col("cancelled")).alias("flown"),
    )
    links = sum_by(ends, ["year", "month", "one", "two"], ["flown"]).where("flown > 0")
    for end in ("one", "two"):
        links = links.join(star.dim("airports", F.col("airport_id").alias(end)), end, "left_semi")

    def critical(key: tuple, month: pd.DataFrame) -> pd.DataFrame:
        found = cut_vertices(month["one"].to_numpy(), month["two"].to_numpy())
        rows = [(*key, airport, lost) for airport, lost in found.items()]
        return pd.DataFrame(rows, columns=["year", "month", "airport_id", "cut_off"])

    schema = "year int, month int, airport_id long, cut_off long"
    found = links.groupBy("year", "month").applyInPandas(critical, schema)
    named = found.join(star.dim("airports", "airport_id", "airport_name"), "airport_id")
    return named.select("year", "month", "airport_id", "airport_name", "cut_off")
