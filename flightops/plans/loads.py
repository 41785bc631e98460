"""How the feed's records arrive, repeat and revise months already reported.

These plans help to decide when a month is final, to find records that count twice and
to accept a rebuilt fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.arithmetic import pct_half_up
from flightops.functions.time import MICROS_PER_HOUR, utc_date, utc_month, utc_year
from flightops.operators.materialize import materialize
from flightops.plans.facts import CANCELLED
from flightops.schemas import FACT_KEY


def feed_copy_delay(deliveries: DataFrame) -> DataFrame:
    """How long after its first copy the later copies of a record arrived, per month.

    The month is that of the first copy. Sums, counts and extremes per record are enough,
    so copies are combined in each task before they are shuffled.
    """
    at = F.unix_micros("delivered_at")
    records = deliveries.groupBy("leg_id").agg(
        F.min("delivered_at").alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.sum(at.cast("decimal(20,0)")).alias("total"),
        F.max(at).alias("last"),
    )
    first = F.unix_micros("first")
    repeated = records.where("copies > 1").select(
        utc_year("first").alias("year"),
        utc_month("first").alias("month"),
        (F.col("copies") - 1).alias("later"),
        (F.col("total") - first.cast("decimal(20,0)") * F.col("copies")).cast("double").alias("delay"),
        (F.col("last") - first).alias("longest"),
    )
    return repeated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("later").alias("later_copies"),
        (F.sum("delay") / F.sum("later") / MICROS_PER_HOUR).alias("mean_delay_hours"),
        (F.max("longest") / MICROS_PER_HOUR).alias("max_delay_hours"),
    )


def double_reported_flights(clean: DataFrame) -> DataFrame:
    """Flights whose clean legs carry several record ids, and whether these disagree.

    ``clean`` needs ``flight_number``. A flight is a carrier, flight number, origin and
    scheduled departure; records in conflict differ in destination or status.
    """
    flight = ["carrier_id", "flight_number", "origin_id", "scheduled_departure"]
    differ = (F.min("dest_id") != F.max("dest_id")) | (F.min("status") != F.max("status"))
    flights = clean.groupBy(*flight).agg(
        F.array_sort(F.collect_set("leg_id")).alias("leg_ids"), differ.alias("conflict")
    )
    return flights.where(F.size("leg_ids") > 1).select(*flight, "leg_ids", "conflict")


def month_revisions(clean: DataFrame) -> DataFrame:
    """How each flown month's counts grew with every month in which records came in."""
    loads = clean.groupBy(
        "year", "month", utc_year("recorded_at").alias("load_year"), utc_month("recorded_at").alias("load_month")
    ).agg(
        F.count(F.lit(1)).alias("new_flights"),
        F.count(F.when(F.col("status") == CANCELLED, F.lit(1))).alias("new_cancelled"),
    )
    month = Window.partitionBy("year", "month")
    so_far = month.orderBy("load_year", "load_month")
    flights = F.sum("new_flights").over(so_far)
    return loads.select(
        "year",
        "month",
        "load_year",
        "load_month",
        "new_flights",
        flights.alias("flights"),
        F.sum("new_cancelled").over(so_far).alias("cancelled"),
        F.sum("new_flights").over(month).alias("_all"),
    ).select(
        "year", "month", "load_year", "load_month", "new_flights", "flights", "cancelled",
        pct_half_up("flights", "_all", 2).alias("known_pct"),
    )


def compare_facts(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Where two fact tables differ: grains on one side only or with other sums.

    Differences are ``built`` minus ``stored``. Both sides are summed in one aggregation,
    the stored one with a negative sign, so no join has to match NULL ids.
    """
    measures = ["flights", "delayed", "cancelled", "delay_minutes"]

    def side(facts: DataFrame, sign: int) -> DataFrame:
        signed = [(F.coalesce(m, F.lit(0)) * sign).alias(m) for m in measures]
        return facts.select(*FACT_KEY, F.lit(sign > 0).alias("new"), *signed)

    grains = side(built, 1).unionByName(side(stored, -1)).groupBy(*FACT_KEY).agg(
        F.bool_or("new").alias("in_feed"),
        F.bool_or(~F.col("new")).alias("in_stored"),
        *[F.sum(m).alias(f"{m}_diff") for m in measures],
    )
    same = F.col("in_feed") & F.col("in_stored")
    for measure in measures:
        same = same & (F.col(f"{measure}_diff") == 0)
    return grains.where(~same)


def open_month_estimate(clean: DataFrame, first_month: str = "2016-07-01") -> DataFrame:
    """A month's final flights and cancellations, estimated when it has just ended.

    For every month from ``first_month`` on: the legs known when the next month begins,
    and those expected once all records are in. Nothing recorded later is used.

    How many legs of a day are known after so many days is estimated from all earlier
    legs. Recent ones could not have been seen late yet, so each delay counts only against
    legs old enough to show it (the product-limit estimate for truncated data). A month's
    known legs are then divided by the mean known share of its days. Legs are counted per
    day of departure and day of record first; there are no more such pairs than the
    calendar has.
    """
    days = materialize(
        clean.groupBy(
            utc_date("scheduled_departure").alias("departed"), utc_date("recorded_at").alias("recorded")
        ).agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(F.col("status") == CANCELLED, F.lit(1))).alias("cancelled"),
        )
    )
    starts = F.trunc("departed", "month")
    months = days.select(starts.alias("starts")).distinct().where(F.col("starts") >= F.lit(first_month).cast("date"))
    months = months.withColumn("ends", F.add_months("starts", 1))
    known = days.join(F.broadcast(months), (F.col("recorded") < F.col("ends")) & (F.col("departed") < F.col("ends")))
    shares = _known_shares(known, months)
    in_month = F.col("departed") >= F.col("starts")
    counts = known.where(in_month).groupBy("starts").agg(
        F.sum("flights").alias("known_flights"), F.sum("cancelled").alias("known_cancelled")
    )
    known_counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("known_flights", "known_cancelled")]
    return (
        months.join(counts, "starts", "left")
        .join(shares, "starts", "left")
        .select("starts", F.when(F.col("share") > 0, F.col("share")).otherwise(1.0).alias("share"), *known_counts)
        .select(
            F.year("starts").alias("year"),
            F.month("starts").alias("month"),
            "known_flights",
            "known_cancelled",
            (F.col("known_flights") / F.col("share")).alias("estimated_flights"),
            (F.col("known_cancelled") / F.col("share")).alias("estimated_cancelled"),
        )
    )


def _known_shares(known: DataFrame, months: DataFrame) -> DataFrame:
    """The mean share of a day's legs known at the end of each month, over the month's days.

    A leg recorded after ``delay`` days could have been seen with any delay up to the age of
    its day: it is at risk from its own delay to that age.
    """
    delay = F.greatest(F.datediff("recorded", "departed"), F.lit(0))
    age = F.datediff("ends", "departed")

    def event(day: Column, seen: Column, at_risk: Column) -> Column:
        return F.struct(day.alias("day"), seen.cast("long").alias("seen"), at_risk.cast("long").alias("at_risk"))

    legs, none = F.col("flights"), F.lit(0)
    changes = known.select("starts", "ends", F.explode(F.array(event(delay, legs, legs), event(age, none, -legs))))
    length = F.datediff("ends", "starts")
    every_day = months.select("starts", "ends", F.explode(F.sequence(F.lit(0), length - 1)).alias("day"))
    changes = changes.unionByName(every_day.select("starts", "ends", event(F.col("day"), none, none).alias("col")))
    delays = changes.groupBy("starts", "ends", "col.day").agg(F.sum("col.seen").alias("seen"), F.sum("col.at_risk").alias("change"))
    month = Window.partitionBy("starts")
    at_risk = F.sum("change").over(month.orderBy("day"))
    delays = delays.withColumn("at_risk", at_risk)
    earlier = F.when(F.col("seen") < F.col("at_risk"), F.log(1 - F.col("seen") / F.col("at_risk")))
    longer = month.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    shortest = F.min(F.when(F.col("seen") > 0, F.col("day"))).over(month)
    share = F.when(F.col("day") < shortest, 0.0).otherwise(F.exp(F.coalesce(F.sum(earlier).over(longer), F.lit(0.0))))
    # Decimals add up to the same sum in any order.
    shares = delays.select("starts", "day", length.alias("days"), share.cast("decimal(20,15)").alias("share"))
    return shares.where("day < days").groupBy("starts").agg((F.sum("share").cast("double") / F.max("days")).alias("share"))
