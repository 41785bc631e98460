"""How passengers of cancelled flights could still have reached their destination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightops.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_divide
from flightops.operators.joins import broadcast_if_small
from flightops.operators.materialize import materialize
from flightops.plans.facts import CANCELLED
from flightops.plans.timetable import SHORTEST_CONNECTION

# Passengers give up when they would arrive more than this many hours late.
LATEST_ARRIVAL_HOURS = 72


def _day(at: Column | str) -> Column:
    return floor_divide(F.col(at) if isinstance(at, str) else at, MICROS_PER_DAY)


def earliest_arrival(travellers: DataFrame, services: DataFrame, name: str) -> DataFrame:
    """Add as ``name`` when travellers ready at ``ready`` arrive at the earliest, NULL if nothing leaves any more.

    Both take ``origin_id`` and ``dest_id``; services have ``leaves`` and ``arrives``. Travellers
    and services are sorted together by time, so the work doesn't depend on how long anyone waits.
    """
    offers = services.select(
        "origin_id", "dest_id", F.col("leaves").alias("_at"), F.col("arrives").alias("_arrives"), F.lit(True).alias("_offer")
    )
    both = travellers.withColumn("_at", F.col("ready")).unionByName(offers, allowMissingColumns=True)
    return both.withColumn(name, F.min("_arrives").over(_from_then_on("_at"))).where("_offer IS NULL").drop(
        "_at", "_arrives", "_offer"
    )


def _from_then_on(at: str) -> WindowSpec:
    """The rows of the same route at the same time or later."""
    route = Window.partitionBy("origin_id", "dest_id").orderBy(F.desc(at))
    return route.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _backwards(rows: DataFrame, starts: str, ends: str) -> DataFrame:
    """Journeys or wishes as seen by someone who travels back in time from the destination."""
    return rows.select(
        F.col("dest_id").alias("origin_id"), F.col("origin_id").alias("dest_id"),
        (-F.col(ends)).alias(starts), (-F.col(starts)).alias(ends),
    )


def ways_with_change(wanted: DataFrame, services: DataFrame, slack: int) -> DataFrame:
    """For each first leg that leaves while its route is ``wanted``, the earliest arrival with one change.

    ``wanted`` has ``origin_id``, ``dest_id`` and the times ``ready`` and ``until`` between which
    somebody wants to travel; a first leg may leave up to ``slack`` later. First legs are looked
    up by airport and day, and only within the hours wanted on that day.
    """
    latest = F.col("until") + slack
    days = F.explode(F.sequence(_day("ready"), _day(latest)))
    hours = (
        wanted.where(F.col("ready") <= latest)
        .select(F.col("origin_id").alias("start_id"), "dest_id", "ready", latest.alias("latest"), days.alias("day"))
        .groupBy("start_id", "dest_id", "day")
        .agg(F.min("ready").alias("earliest"), F.max("latest").alias("latest"))
    )
    first = services.select(
        F.col("origin_id").alias("start_id"),
        F.col("dest_id").alias("origin_id"),
        F.col("leaves").alias("started"),
        (F.col("arrives") + SHORTEST_CONNECTION * MICROS_PER_MINUTE).alias("ready"),
        _day("leaves").alias("day"),
    )
    changing = first.join(hours, ["start_id", "day"]).where("started BETWEEN earliest AND latest").drop("day", "earliest")
    onward = earliest_arrival(changing, services, "arrives").where("arrives <= latest")
    return onward.select(F.col("start_id").alias("origin_id"), "dest_id", F.col("started").alias("leaves"), "arrives")


def rebook_cancelled(clean: DataFrame) -> DataFrame:
    """The earliest scheduled arrival still possible for every cancelled flight.

    ``clean`` holds clean legs with ``scheduled_arrival``. Passengers take one flown leg of
    any carrier, or two with at least 30 minutes to change, no earlier than their own
    flight. ``new_arrival``, ``changes`` and ``added_minutes`` are NULL if that would bring
    them more than 72 hours late, or not at all.

    Changes are only looked for until the next direct flight arrives, and from the quieter
    end of the route: from the origin onwards or from the destination backwards. So a hub's
    flights are not paired with all the places that its cancelled flights were bound for.

    Flights are summed per route once; how busy an airport is follows from its routes.
    """
    legs = clean.select(
        "leg_id", "origin_id", "dest_id",
        F.unix_micros("scheduled_departure").alias("leaves"),
        F.unix_micros("scheduled_arrival").alias("arrives"),
        (F.col("status") == CANCELLED).alias("cancelled"),
    )
    flown_arrival = F.when(~F.col("cancelled"), F.col("arrives"))
    legs = legs.withColumn("direct", F.min(flown_arrival).over(_from_then_on("leaves")))
    # A flown leg is no use if a later one arrives earlier.
    legs = materialize(legs.where("cancelled OR arrives = direct"))
    services = legs.where("NOT cancelled").select("origin_id", "dest_id", "leaves", "arrives")
    routes = materialize(
        services.groupBy("origin_id", "dest_id").agg(
            F.count(F.lit(1)).alias("flights"), F.max(F.col("leaves") - F.col("arrives")).alias("ahead")
        )
    )
    # Only legs scheduled to arrive before they leave let a way start after its end.
    slack = 2 * max(routes.agg(F.max("ahead")).first()[0] or 0, 0)

    limit = F.col("arrives") + LATEST_ARRIVAL_HOURS * MICROS_PER_HOUR
    cancelled = legs.where("cancelled").withColumnRenamed("leaves", "ready").drop("cancelled")
    departures = broadcast_if_small(routes.groupBy("origin_id").agg(F.sum("flights").alias("departures")))
    arrivals = broadcast_if_small(routes.groupBy("dest_id").agg(F.sum("flights").alias("arrivals")))
    wanted = (
        cancelled.select("origin_id", "dest_id", "ready", F.least("direct", limit).alias("until"))
        .join(departures, "origin_id")
        .join(arrivals, "dest_id")
    )
    onwards = ways_with_change(wanted.where("departures <= arrivals"), services, slack)
    back = ways_with_change(
        _backwards(wanted.where("departures > arrivals"), "ready", "until"), _backwards(services, "leaves", "arrives"), slack
    )
    one_change = onwards.unionByName(_backwards(back, "leaves", "arrives"))

    new_arrival = F.least("direct", "changed")
    found = earliest_arrival(cancelled, one_change, "changed").withColumn("_new", F.when(new_arrival <= limit, new_arrival))
    return found.select(
        "leg_id",
        F.timestamp_micros("_new").alias("new_arrival"),
        F.when(F.col("_new") == F.col("direct"), 0).when(F.col("_new").isNotNull(), 1).alias("changes"),
        floor_divide(F.col("_new") - F.col("arrives"), MICROS_PER_MINUTE).alias("added_minutes"),
    )
