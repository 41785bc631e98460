"""The timetable behind the flight feed, and the connections it offers.

Both plans take clean legs (``facts.clean_legs``) with the extra columns that they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions.arithmetic import integral_divide, pct_half_up
from flightops.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE, floor_divide, utc_date
from flightops.operators.materialize import materialize
from flightops.plans.facts import CANCELLED

SERVICE = ("carrier_id", "flight_number", "origin_id", "dest_id", "departs")

# Minutes between a scheduled arrival and the departures that connect with it.
SHORTEST_CONNECTION, LONGEST_CONNECTION = 30, 240


def timetable(clean: DataFrame) -> DataFrame:
    """Every recurring service with its period, its weekdays and its cancellations.

    ``clean`` needs ``flight_number``. A service is a flight number of a carrier between
    two airports at one UTC time of day. Legs are summed per day first, so days can be
    counted without keeping a set of them.
    """
    minute = integral_divide(F.pmod(F.unix_micros("scheduled_departure"), F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_MINUTE))
    departs = F.format_string("%02d:%02d", integral_divide(minute, F.lit(60)), minute % 60)
    days = (
        clean.select(*SERVICE[:-1], departs.alias("departs"), utc_date("scheduled_departure").alias("date"), "status")
        .groupBy(*SERVICE, "date")
        .agg(F.count(F.lit(1)).alias("legs"), F.count(F.when(F.col("status") == CANCELLED, 1)).alias("cancelled"))
    )
    flown_on = [F.bool_or(F.weekday("date") == day).alias(f"_{day}") for day in range(7)]
    services = days.groupBy(*SERVICE).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("legs").alias("legs"),
        F.sum("cancelled").alias("cancelled"),
        *flown_on,
    )
    weekdays = F.array_compact(F.array(*[F.when(F.col(f"_{day}"), day + 1) for day in range(7)]))
    return services.select(
        *SERVICE, "first_date", "last_date", "days", weekdays.alias("weekdays"), "legs", "cancelled"
    )


def missed_connections(clean: DataFrame) -> DataFrame:
    """Per airport: same-carrier connections, and how many cancellations and delays broke.

    ``clean`` needs ``scheduled_arrival`` and ``actual_arrival``. An arrival connects with
    the departures scheduled 30 to 240 minutes later that do not lead back to where it came
    from. It was missed if less than 30 minutes were left between the actual times.

    Legs that are alike in all of this are counted and written once, and joined as one.
    Time is cut into periods as long as an arrival's wait for connections, so these lie in
    two periods, and a busy airport is spread over as many keys as it has periods.
    """
    legs = clean.select(
        "carrier_id",
        "origin_id",
        "dest_id",
        F.unix_micros("scheduled_departure").alias("leaves"),
        F.unix_micros("actual_departure").alias("left"),
        F.unix_micros("scheduled_arrival").alias("due"),
        F.unix_micros("actual_arrival").alias("arrived"),
        (F.col("status") == CANCELLED).alias("cancelled"),
    )
    legs = materialize(legs.groupBy(*legs.columns).agg(F.count(F.lit(1)).alias("legs")))

    first, last = (F.col("due") + minutes * MICROS_PER_MINUTE for minutes in (SHORTEST_CONNECTION, LONGEST_CONNECTION))
    length = (LONGEST_CONNECTION - SHORTEST_CONNECTION) * MICROS_PER_MINUTE
    period = floor_divide(first, length)
    arrivals = legs.select(
        "carrier_id",
        F.col("dest_id").alias("airport_id"),
        F.explode(F.array(period, period + 1)).alias("period"),
        F.col("origin_id").alias("came_from"),
        "due",
        "arrived",
        "cancelled",
        F.col("legs").alias("arrivals"),
    )
    departures = legs.select(
        "carrier_id",
        F.col("origin_id").alias("airport_id"),
        floor_divide(F.col("leaves"), length).alias("period"),
        F.col("dest_id").alias("goes_to"),
        "leaves",
        "left",
        F.col("cancelled").alias("next_cancelled"),
        F.col("legs").alias("departures"),
    )
    pairs = arrivals.join(departures, ["carrier_id", "airport_id", "period"]).where(
        F.col("leaves").between(first, last) & (F.col("goes_to") != F.col("came_from"))
    )
    number = F.col("arrivals") * F.col("departures")
    broken = F.col("cancelled") | F.col("next_cancelled")
    reported = ~broken & F.col("arrived").isNotNull() & F.col("left").isNotNull()
    missed = reported & (F.col("left") - F.col("arrived") < SHORTEST_CONNECTION * MICROS_PER_MINUTE)
    return (
        pairs.groupBy("airport_id")
        .agg(
            F.sum(number).alias("connections"),
            *[
                F.sum(F.when(kind, number).otherwise(0)).alias(name)
                for name, kind in (("cancelled", broken), ("reported", reported), ("missed", missed))
            ],
        )
        .withColumn("missed_pct", pct_half_up("missed", "reported", 2))
    )
