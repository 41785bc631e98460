"""Load checks, dimension audits and per-entity scorecards over the star schema."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.arithmetic import pct_half_up, ratio_half_up
from flightops.operators.ranking import best_per_group
from flightops.plans.aggregates import route_totals, sum_by
from flightops.operators.materialize import materialize
from flightops.schemas import FACT_COLUMNS, ROUTE
from flightops.star import Star

# The consistency rules of the fact table, in reporting order.
FACT_RULES = (
    "unknown_origin",
    "unknown_dest",
    "zero_flights",
    "cancelled_over_flights",
    "delayed_over_flown",
    "flown_over_scheduled",
    "null_measure",
    "repeated_row",
)

_MEASURES = ("flights", "delayed", "cancelled", "delay_minutes", "scheduled_distance", "flown_distance")


def _with_known_ends(star: Star, facts: DataFrame | None = None, extra: list[str] | None = None) -> DataFrame:
    """Fact rows with two flags: whether origin and destination name a known airport."""
    rows = star.flight_facts if facts is None else facts
    origin = star.dim("airports", F.col("airport_id").alias("_o"), F.lit(True).alias("_origin_known"))
    dest = star.dim("airports", F.col("airport_id").alias("_d"), F.lit(True).alias("_dest_known"))
    joined = rows.join(origin, F.col("origin_id") == F.col("_o"), "left").join(dest, F.col("dest_id") == F.col("_d"), "left")
    return joined.select(
        *FACT_COLUMNS,
        *(extra or []),
        F.coalesce("_origin_known", F.lit(False)).alias("origin_known"),
        F.coalesce("_dest_known", F.lit(False)).alias("dest_known"),
    )


def fact_quality_checks(star: Star) -> DataFrame:
    """Number of fact rows breaking each rule; all rules always present.

    The facts are grouped once by every column (copies collapse inside each task
    before the shuffle); each distinct row then counts as many times as it was
    stored for the row rules, and its extra copies make the repeated-row count.
    """
    copies = star.flight_facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    f = _with_known_ends(star, copies, ["_copies"])
    n = F.col("_copies")

    def rows(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0).cast("long"))

    wide = f.agg(
        rows(~F.col("origin_known")).alias("unknown_origin"),
        rows(~F.col("dest_known")).alias("unknown_dest"),
        rows(F.col("flights") == 0).alias("zero_flights"),
        rows(F.col("cancelled") > F.col("flights")).alias("cancelled_over_flights"),
        rows(F.col("delayed") + F.col("cancelled") > F.col("flights")).alias("delayed_over_flown"),
        rows(F.col("flown_distance") > F.col("scheduled_distance")).alias("flown_over_scheduled"),
        rows(reduce(or_, [F.col(m).isNull() for m in _MEASURES])).alias("null_measure"),
        F.coalesce(F.sum(n - 1), F.lit(0).cast("long")).alias("repeated_row"),
    )
    stack = ", ".join(f"'{r}', {r}" for r in FACT_RULES)
    return wide.select(F.expr(f"stack({len(FACT_RULES)}, {stack}) AS (rule, rows)"))


def unknown_airport_facts(star: Star) -> DataFrame:
    """Fact rows whose origin or destination is NULL or names no airport, with which end."""
    f = _with_known_ends(star).where(~F.col("origin_known") | ~F.col("dest_known"))
    end = (
        F.when(~F.col("origin_known") & ~F.col("dest_known"), F.lit("both"))
        .when(~F.col("origin_known"), F.lit("origin"))
        .otherwise(F.lit("dest"))
    )
    return f.select(*FACT_COLUMNS, end.alias("unknown_end"))


def airport_namesakes(star: Star) -> DataFrame:
    """Airport names (exact text) held by two or more airport ids, with their distinct cities."""
    by_name = star.airports.groupBy("airport_name").agg(
        F.count("airport_id").alias("airports"), F.countDistinct("city").alias("cities")
    )
    return by_name.where(F.col("airports") > 1)


def reason_text_groups(star: Star) -> DataFrame:
    """Per justification text: how many ids share it and which, ascending.

    The reasons table is a small fixed list, so collecting its ids per text is bounded.
    """
    return star.reasons.groupBy("reason").agg(
        F.count("reason_id").alias("ids"), F.sort_array(F.collect_list("reason_id")).alias("reason_ids")
    )


def cancellation_records_reconcile(star: Star) -> DataFrame:
    """Recorded cancellations against the facts' cancelled counts per airport and month."""
    keys = ["airport_id", "year", "month"]
    recorded = (
        star.cancellations.where(F.col("airport_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("recorded"))
    )
    reported = (
        star.flight_facts.where(F.col("origin_id").isNotNull())
        .groupBy(F.col("origin_id").alias("airport_id"), "year", "month")
        .agg(F.sum("cancelled").alias("reported"))
    )
    both = recorded.join(reported, keys, "full_outer")
    rec = F.coalesce("recorded", F.lit(0).cast("long"))
    rep = F.coalesce("reported", F.lit(0).cast("long"))
    return both.select(*keys, rec.alias("recorded"), rep.alias("reported"), (rec - rep).alias("difference"))


def top_reason_per_airport(star: Star) -> DataFrame:
    """Each airport's most frequent cancellation justification text and its count."""
    by_id = star.cancellations.groupBy("airport_id", "reason_id").agg(F.count(F.lit(1)).alias("_n"))
    reasons = star.dim("reasons", "reason_id", "reason")
    airports = star.dim("airports", "airport_id", "airport_name")
    named = by_id.join(reasons, "reason_id").join(airports, "airport_id")
    by_text = sum_by(named, ["airport_id", "airport_name", "reason"], ["_n"])
    with_total = by_text.withColumn("total", F.sum("_n").over(Window.partitionBy("airport_id")))
    best = best_per_group(with_total, ["airport_id"], [F.col("_n").desc(), F.col("reason").asc()])
    return best.select("airport_id", "airport_name", "reason", F.col("_n").alias("reason_count"), "total")


def airport_scorecard(star: Star) -> DataFrame:
    """One row per airport: departures, arrivals, departure delay and cancellation
    rates and recorded cancellations; airports without traffic included.

    Departures and arrivals are both summed from one written aggregate per airport
    pair, so the facts are read once."""
    pairs = materialize(sum_by(star.flight_facts, ["origin_id", "dest_id"], ["flights", "delayed", "cancelled"]))
    dep = pairs.groupBy(F.col("origin_id").alias("airport_id")).agg(
        F.sum("flights").alias("_dep"), F.sum("delayed").alias("_delayed"), F.sum("cancelled").alias("_cancelled")
    )
    arr = pairs.groupBy(F.col("dest_id").alias("airport_id")).agg(F.sum("flights").alias("_arr"))
    rec = star.cancellations.groupBy("airport_id").agg(F.count(F.lit(1)).alias("_rec"))
    base = star.airports.select("airport_id", "airport_name", "city", "country")
    joined = base.join(dep, "airport_id", "left").join(arr, "airport_id", "left").join(rec, "airport_id", "left")
    departures = F.coalesce("_dep", F.lit(0).cast("long"))
    return joined.select(
        "airport_id",
        "airport_name",
        "city",
        "country",
        departures.alias("departures"),
        F.coalesce("_arr", F.lit(0).cast("long")).alias("arrivals"),
        pct_half_up("_delayed", departures, 2).alias("delay_pct"),
        pct_half_up("_cancelled", departures, 2).alias("cancel_pct"),
        F.coalesce("_rec", F.lit(0).cast("long")).alias("cancellation_records"),
    )


def carrier_performance(star: Star) -> DataFrame:
    """Flights, delay and cancellation rates and minutes per flight per known carrier."""
    sums = sum_by(star.flight_facts, ["carrier_id"], ["flights", "delayed", "cancelled", "delay_minutes"])
    carriers = star.dim("carriers", "carrier_id", "carrier_name")
    return sums.join(carriers, "carrier_id").select(
        "carrier_id",
        "carrier_name",
        "flights",
        "delayed",
        "cancelled",
        "delay_minutes",
        pct_half_up("delayed", "flights", 2).alias("delay_pct"),
        pct_half_up("cancelled", "flights", 2).alias("cancel_pct"),
        ratio_half_up("delay_minutes", "flights", 2).alias("minutes_per_flight"),
    )


def competing_carriers_per_route(star: Star) -> DataFrame:
    """Carriers sharing each city route, the largest carrier's share and the
    Herfindahl-Hirschman index of their flights."""
    per_carrier = route_totals(star, extra_keys=["carrier_id"], measures=["flights"]).where(F.col("flights") > 0)
    f = F.col("flights").cast("double")
    per_route = per_carrier.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("carriers"),
        F.sum("flights").alias("_total"),
        F.max("flights").alias("_top"),
        F.sum(f * f).alias("_squares"),
    )
    total = F.col("_total").cast("double")
    return per_route.where(F.col("_total") > 0).select(
        *ROUTE,
        "carriers",
        (F.col("_top") / total).alias("top_share"),
        (F.col("_squares") / (total * total)).alias("hhi"),
    )


def route_pair_totals(star: Star) -> DataFrame:
    """Traffic per unordered city pair, both directions pooled.

    The smaller (city, country) end, comparing texts in binary order with NULL
    smallest, becomes end a.
    """
    routes = route_totals(star)
    origin = F.struct(F.col("origin_city").alias("c"), F.col("origin_country").alias("k"))
    dest = F.struct(F.col("dest_city").alias("c"), F.col("dest_country").alias("k"))
    origin_first = F.when(F.col("origin_city").isNull() & F.col("dest_city").isNotNull(), True).when(
        F.col("dest_city").isNull() & F.col("origin_city").isNotNull(), False
    ).when(F.col("origin_city") != F.col("dest_city"), F.col("origin_city") < F.col("dest_city")).when(
        F.col("origin_country").isNull(), True
    ).when(F.col("dest_country").isNull(), False).otherwise(F.col("origin_country") <= F.col("dest_country"))
    a = F.when(origin_first, origin).otherwise(dest)
    b = F.when(origin_first, dest).otherwise(origin)
    paired = routes.select(
        a.getField("c").alias("city_a"),
        a.getField("k").alias("country_a"),
        b.getField("c").alias("city_b"),
        b.getField("k").alias("country_b"),
        "flights", "delayed", "cancelled", "delay_minutes",
    )
    measures = ["flights", "delayed", "cancelled", "delay_minutes"]
    return sum_by(paired, ["city_a", "country_a", "city_b", "country_b"], measures)


def carrier_delay_adjusted(star: Star) -> DataFrame:
    """Delayed flights per carrier against those usual where and when it flies.

    What is usual is the delay rate of an origin in a calendar month over all carriers. An
    index above 1 means more delays than that.
    """
    facts = star.flight_facts.where("flights is not null and delayed is not null")
    parts = sum_by(facts, ["origin_id", "month", "carrier_id"], ["flights", "delayed"])
    everyone = Window.partitionBy("origin_id", "month")
    rated = parts.select(
        "*", F.sum("flights").over(everyone).alias("_flights"), F.sum("delayed").over(everyone).alias("_delayed")
    ).where("_flights <> 0")
    expected = F.sum(F.col("flights") * (F.col("_delayed") / F.col("_flights")))
    sums = rated.groupBy("carrier_id").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"), expected.alias("expected_delayed")
    )
    index = F.when(F.col("expected_delayed") != 0, F.col("delayed") / F.col("expected_delayed"))
    return sums.withColumn("delay_index", index)
