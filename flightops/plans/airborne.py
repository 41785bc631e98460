"""How many flights of a carrier are in the air at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_divide, utc_month, utc_year
from flightops.plans.facts import FLOWN


def _times_in_the_air(clean: DataFrame) -> DataFrame:
    """When each flown leg left and landed: its actual times if both are known, else the scheduled ones."""
    known = F.col("actual_departure").isNotNull() & F.col("actual_arrival").isNotNull()
    leaves = F.when(known, F.col("actual_departure")).otherwise(F.col("scheduled_departure"))
    lands = F.when(known, F.col("actual_arrival")).otherwise(F.col("scheduled_arrival"))
    times = clean.where(F.col("status") == FLOWN).select(
        "carrier_id", F.unix_micros(leaves).alias("leaves"), F.unix_micros(lands).alias("lands")
    )
    return times.where("lands > leaves")


def carrier_peak_airborne(clean: DataFrame) -> DataFrame:
    """Per carrier and UTC month: the most flights in the air at once, when and for how long.

    That is the least number of aircraft the carrier needed. ``clean`` needs
    ``scheduled_arrival`` and ``actual_arrival``. A flight is in the air from the moment it
    leaves until just before it lands; one that lands no later than it leaves is left out.

    Flights are cut at midnight, so every day of a carrier is counted by itself. Take-offs
    and landings of the same moment are summed before that, which leaves a busy carrier no
    more rows a day than the day has minutes.
    """
    days = F.sequence(floor_divide(F.col("leaves"), MICROS_PER_DAY), floor_divide(F.col("lands") - 1, MICROS_PER_DAY))
    start = F.col("day") * MICROS_PER_DAY
    changes = F.array(
        F.struct(F.greatest("leaves", start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("lands", start + MICROS_PER_DAY).alias("at"), F.lit(-1).alias("change")),
    )
    moments = (
        _times_in_the_air(clean)
        .withColumn("day", F.explode(days))
        .select("carrier_id", "day", F.inline(changes))
        .groupBy("carrier_id", "day", "at")
        .agg(F.sum("change").alias("change"))
    )
    day = Window.partitionBy("carrier_id", "day").orderBy("at")
    levels = moments.select(
        "carrier_id",
        F.timestamp_micros(start).alias("date"),
        "at",
        F.sum("change").over(day).alias("airborne"),
        (F.lead("at").over(day) - F.col("at")).alias("lasts"),
    ).where("airborne > 0")
    per_level = levels.groupBy("carrier_id", utc_year("date").alias("year"), utc_month("date").alias("month"), "airborne").agg(
        F.min("at").alias("first"), F.sum("lasts").alias("lasts")
    )
    peak = F.max_by(F.struct("airborne", "first", "lasts"), "airborne").alias("peak")
    flown = F.sum(F.col("airborne") * F.col("lasts")).alias("flown")
    return per_level.groupBy("carrier_id", "year", "month").agg(peak, flown).select(
        "carrier_id",
        "year",
        "month",
        F.col("peak.airborne").alias("most_airborne"),
        F.timestamp_micros("peak.first").alias("first_at"),
        (F.col("peak.lasts") / MICROS_PER_MINUTE).alias("minutes_at_most"),
        (F.col("flown") / MICROS_PER_HOUR).alias("hours_flown"),
    )
