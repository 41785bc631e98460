"""Analytics on individual flights, from the clean feed.

These functions take clean legs (``facts.clean_legs``); a pipeline materialises that
table once and runs them all on it. Aggregations are keyed on carrier, airport or
hour and aggregate partially in every task before the shuffle, so the hub airport's
share of the feed does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.arithmetic import pct_half_up
from flightops.functions.time import (
    MICROS_PER_DAY,
    utc_date,
    utc_hour,
    utc_month,
    utc_year,
    whole_hours_between,
    whole_minutes_between,
)
from flightops.plans.aggregates import with_route
from flightops.plans.facts import CANCELLED, DELAY_TOLERANCE_MINUTES, FLOWN, is_valid_leg
from flightops.schemas import ROUTE
from flightops.star import Star

# Lateness of a feed record beyond which it counts as late, in days.
LATE_RECORD_DAYS = 7

# An arrival counts as on time up to this many minutes after its scheduled time.
ARRIVAL_TOLERANCE_MINUTES = 15

# Departure delay bands in minutes: label, lowest and highest delay (inclusive).
DELAY_BANDS = (
    ("early", None, -1),
    ("0-5", 0, 5),
    ("6-15", 6, 15),
    ("16-30", 16, 30),
    ("31-60", 31, 60),
    ("61-120", 61, 120),
    ("over_120", 121, None),
)


def reported_departures(clean: DataFrame) -> DataFrame:
    """Flown legs whose actual departure is known."""
    return clean.where((F.col("status") == FLOWN) & F.col("actual_departure").isNotNull())


def on_time_by_carrier(clean: DataFrame, tolerance_minutes: int = DELAY_TOLERANCE_MINUTES) -> DataFrame:
    """Per carrier: legs, cancelled, reported departures and those within the tolerance."""
    reported = (F.col("status") == FLOWN) & F.col("actual_departure").isNotNull()
    on_time = reported & (F.col("delay_minutes") <= tolerance_minutes)
    counts = clean.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count(F.when(F.col("status") == CANCELLED, F.lit(1))).alias("cancelled"),
        F.count(F.when(reported, F.lit(1))).alias("reported"),
        F.count(F.when(on_time, F.lit(1))).alias("on_time"),
    )
    return counts.withColumn("on_time_pct", pct_half_up("on_time", "reported", 2))


def delay_by_hour(clean: DataFrame, tolerance_minutes: int = DELAY_TOLERANCE_MINUTES) -> DataFrame:
    """Per scheduled hour of day (UTC): reported departures, delayed ones and their mean delay."""
    late = F.col("delay_minutes") > tolerance_minutes
    counts = (
        reported_departures(clean)
        .groupBy(utc_hour("scheduled_departure").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("reported"),
            F.count(F.when(late, F.lit(1))).alias("delayed"),
            F.avg(F.when(late, F.col("delay_minutes"))).alias("mean_delay_of_delayed"),
        )
    )
    return counts.select(
        "hour", "reported", "delayed", pct_half_up("delayed", "reported", 2).alias("delayed_pct"), "mean_delay_of_delayed"
    )


def daily_departures(clean: DataFrame) -> DataFrame:
    """Scheduled and cancelled departures per origin airport and UTC calendar day."""
    return clean.groupBy("origin_id", utc_date("scheduled_departure").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count(F.when(F.col("status") == CANCELLED, F.lit(1))).alias("cancelled"),
    )


def feed_lag_by_month(legs: DataFrame, late_days: int = LATE_RECORD_DAYS) -> DataFrame:
    """Per month flown: distinct feed records, those recorded more than ``late_days``
    after departure, and the largest lag in whole hours. Invalid rows count too."""
    rows = legs.distinct()
    lag_micros = F.unix_micros("recorded_at") - F.unix_micros("scheduled_departure")
    return rows.groupBy(
        utc_year("scheduled_departure").alias("year"), utc_month("scheduled_departure").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(lag_micros > late_days * MICROS_PER_DAY, F.lit(1))).alias("late_records"),
        F.max(whole_hours_between("scheduled_departure", "recorded_at")).alias("max_lag_hours"),
    )


def _band() -> F.Column:
    d = F.col("delay_minutes")
    expr = None
    for label, low, high in DELAY_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (d >= low)
        if high is not None:
            cond = cond & (d <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def delay_histogram_by_carrier(clean: DataFrame) -> DataFrame:
    """Reported departures per carrier and delay band."""
    return reported_departures(clean).groupBy("carrier_id", _band().alias("band")).agg(F.count(F.lit(1)).alias("legs"))


def delay_quantiles_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per origin airport.

    ``percentile_approx`` keeps a mergeable sketch per airport, so the hub airport is
    summarised in every task before the shuffle; its rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    stats = reported_departures(clean).groupBy("origin_id").agg(
        F.count(F.lit(1)).alias("reported"), q.alias("_q")
    )
    return stats.select(
        "origin_id",
        "reported",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def distinct_routes_per_carrier_approx(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct directed airport pairs per carrier (HyperLogLog++).

    Takes raw or clean legs: repeated records do not change a distinct count, so the
    valid rows are counted without removing exact repeats first (no shuffle of rows;
    each task merges into one sketch per carrier).
    """
    pair = F.struct("origin_id", "dest_id")
    estimate = F.approx_count_distinct(pair, rsd).alias("approx_pairs")
    return legs.where(is_valid_leg()).groupBy("carrier_id").agg(estimate)


def distinct_flight_numbers_approx(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (carrier, flight number) departing each airport.

    Repeated records do not change a distinct count, so valid raw rows are used
    without removing exact repeats first.
    """
    number = F.struct("carrier_id", "flight_number")
    return legs.where(is_valid_leg()).groupBy("origin_id").agg(F.approx_count_distinct(number, rsd).alias("approx_numbers"))


def delay_stats_by_route(clean: DataFrame, star: Star) -> DataFrame:
    """Mean, population standard deviation and largest departure delay per city route.

    Legs are summed per airport pair before any airport is joined. Delays are whole
    minutes, so their sums and sums of squares are exact and give the deviation without
    a second look at the legs.
    """
    delay = F.col("delay_minutes")
    pairs = reported_departures(clean).groupBy("origin_id", "dest_id").agg(
        F.count(F.lit(1)).alias("reported"),
        F.sum(delay).alias("total"),
        F.sum((delay * delay).cast("decimal(20,0)")).alias("squares"),
        F.max(delay).alias("longest"),
    )
    routes = with_route(pairs, star).groupBy(*ROUTE).agg(
        F.sum("reported").alias("reported"),
        F.sum("total").alias("total"),
        F.sum("squares").cast("decimal(24,0)").alias("squares"),
        F.max("longest").alias("max_delay"),
    )
    flights, total = F.col("reported").cast("decimal(14,0)"), F.col("total").cast("decimal(18,0)")
    spread = (F.col("squares") * flights - total * total).cast("double")
    return routes.select(
        *ROUTE,
        "reported",
        (F.col("total") / F.col("reported")).alias("mean_delay"),
        (F.sqrt(spread) / F.col("reported")).alias("sd_delay"),
        "max_delay",
    )


def carrier_route_on_time(clean: DataFrame, star: Star, tolerance_minutes: int = DELAY_TOLERANCE_MINUTES) -> DataFrame:
    """On-time departures per carrier and directed city route (both airports known),
    so carriers competing on one route can be compared flight by flight."""
    reported = reported_departures(clean).select("carrier_id", "origin_id", "dest_id", "delay_minutes")
    per_pair = reported.groupBy("carrier_id", "origin_id", "dest_id").agg(
        F.count(F.lit(1)).alias("reported"),
        F.count(F.when(F.col("delay_minutes") <= tolerance_minutes, F.lit(1))).alias("on_time"),
    )
    per_route = with_route(per_pair, star).groupBy("carrier_id", *ROUTE).agg(
        F.sum("reported").alias("reported"), F.sum("on_time").alias("on_time")
    )
    return per_route.withColumn("on_time_pct", pct_half_up("on_time", "reported", 2))


def airport_closure_months(clean: DataFrame) -> DataFrame:
    """Origin airports and months (UTC) in which every scheduled departure was cancelled."""
    per_month = clean.groupBy("origin_id", "year", "month").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count(F.when(F.col("status") == CANCELLED, F.lit(1))).alias("cancelled"),
    )
    return per_month.where(F.col("cancelled") == F.col("scheduled")).select(
        F.col("origin_id").alias("airport_id"), "year", "month", "scheduled"
    )


def arrival_on_time_by_carrier(clean: DataFrame, tolerance_minutes: int = ARRIVAL_TOLERANCE_MINUTES) -> DataFrame:
    """Arrival punctuality per carrier: flown legs with a known actual arrival, those
    arriving at most ``tolerance_minutes`` late, their share and the mean arrival delay
    in whole minutes (rounded down per leg)."""
    arrived = clean.where((F.col("status") == FLOWN) & F.col("actual_arrival").isNotNull())
    delay = whole_minutes_between("scheduled_arrival", "actual_arrival")
    counts = arrived.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("reported"),
        F.count(F.when(delay <= tolerance_minutes, F.lit(1))).alias("on_time"),
        F.avg(delay).alias("mean_arrival_delay"),
    )
    return counts.select(
        "carrier_id", "reported", "on_time", pct_half_up("on_time", "reported", 2).alias("on_time_pct"), "mean_arrival_delay"
    )


def route_cancellation_streaks(clean: DataFrame, star: Star) -> DataFrame:
    """Per directed city route, the longest run of consecutive UTC days with scheduled
    departures on which every departure was cancelled, the first day of the earliest
    such run, and the number of fully cancelled days; routes without one have no row.

    Legs are counted per airport pair and day before the airport join; the run search
    (gaps and islands) is a window per route over its fully cancelled days only.
    """
    per_pair = clean.groupBy("origin_id", "dest_id", utc_date("scheduled_departure").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count(F.when(F.col("status") == CANCELLED, F.lit(1))).alias("cancelled"),
    )
    per_route = with_route(per_pair, star).groupBy(*ROUTE, "flight_date").agg(
        F.sum("scheduled").alias("scheduled"), F.sum("cancelled").alias("cancelled")
    )
    closed = per_route.where(F.col("cancelled") == F.col("scheduled")).select(*ROUTE, "flight_date")
    order = Window.partitionBy(*ROUTE).orderBy("flight_date")
    island = F.date_sub(F.col("flight_date"), F.row_number().over(order))
    runs = closed.withColumn("_island", island).groupBy(*ROUTE, "_island").agg(
        F.count(F.lit(1)).alias("days"), F.min("flight_date").alias("start")
    )
    best = Window.partitionBy(*ROUTE).orderBy(F.col("days").desc(), F.col("start").asc())
    ranked = runs.select(
        *ROUTE,
        "days",
        "start",
        F.row_number().over(best).alias("_place"),
        F.sum("days").over(Window.partitionBy(*ROUTE)).alias("cancelled_days"),
    )
    return ranked.where(F.col("_place") == 1).select(
        *ROUTE,
        F.col("days").alias("longest_streak"),
        F.col("start").alias("streak_start"),
        F.col("cancelled_days").cast("long").alias("cancelled_days"),
    )
