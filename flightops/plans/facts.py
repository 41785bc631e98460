"""From the raw per-flight feed to the monthly fact table.

The feed delivers some records twice and carries invalid rows. A leg is valid when
both airports are given and its status, trimmed and upper-cased, is FLOWN or
CANCELLED. Exact repeated rows count once; rows that differ in any column count
separately. ``distinct`` aggregates partially before its shuffle, so even a row
repeated a huge number of times collapses inside each task first, and the shuffle
hashes whole rows, so no airport or carrier lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions.time import utc_month, utc_year, whole_minutes_between
from flightops.schemas import FACT_COLUMNS, FACT_KEY

# Valid flight statuses after trimming and upper-casing.
FLOWN = "FLOWN"
CANCELLED = "CANCELLED"
# A departure counts as delayed when it is more than this many minutes late.
DELAY_TOLERANCE_MINUTES = 5

CLEAN_COLUMNS = (
    "leg_id",
    "carrier_id",
    "origin_id",
    "dest_id",
    "scheduled_departure",
    "actual_departure",
    "status",
    "reason_id",
    "distance_km",
    "recorded_at",
    "year",
    "month",
    "delay_minutes",
)


def normalised_status(status: Column | str = "status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.upper(F.trim(c))


def is_valid_leg() -> Column:
    """Both airports given and a known status."""
    return (
        F.col("origin_id").isNotNull()
        & F.col("dest_id").isNotNull()
        & normalised_status().isin(FLOWN, CANCELLED)
    )


def reject_reason() -> Column:
    """The first validation rule a raw record breaks, NULL for a valid record."""
    status = normalised_status()
    return (
        F.when(F.col("origin_id").isNull(), F.lit("null_origin"))
        .when(F.col("dest_id").isNull(), F.lit("null_dest"))
        .when(status.isNull() | ~status.isin(FLOWN, CANCELLED), F.lit("bad_status"))
    )


def clean_legs(legs: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One record per distinct valid feed row, with normalised status, UTC year and
    month of the scheduled departure and the departure delay in whole minutes.

    ``extra_columns`` keeps further raw columns (such as ``flight_number``) at the end.
    """
    return _clean_columns(legs.where(is_valid_leg()).distinct(), extra_columns)


def _clean_columns(distinct_valid: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    return distinct_valid.select(
        "leg_id",
        "carrier_id",
        "origin_id",
        "dest_id",
        "scheduled_departure",
        "actual_departure",
        normalised_status().alias("status"),
        "reason_id",
        "distance_km",
        "recorded_at",
        utc_year("scheduled_departure").alias("year"),
        utc_month("scheduled_departure").alias("month"),
        whole_minutes_between("scheduled_departure", "actual_departure").alias("delay_minutes"),
        *extra_columns,
    )


def quarantined_legs(legs: DataFrame) -> DataFrame:
    """One record per distinct rejected feed row with the first rule it breaks."""
    return _quarantine_columns(legs.where(reject_reason().isNotNull()).distinct())


def _quarantine_columns(distinct_rejected: DataFrame) -> DataFrame:
    return distinct_rejected.select("leg_id", "origin_id", "dest_id", "status", reject_reason().alias("reject_reason"))


def split_feed(distinct_rows: DataFrame, extra_columns: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Clean legs and quarantined records from feed rows that are already distinct.

    Every row is either valid or breaks a rule, so the two outputs partition the
    input; a pipeline removes repeats once and writes both from that result.
    """
    clean = _clean_columns(distinct_rows.where(is_valid_leg()), extra_columns)
    quarantine = _quarantine_columns(distinct_rows.where(reject_reason().isNotNull()))
    return clean, quarantine


def build_flight_facts(clean: DataFrame, tolerance_minutes: int = DELAY_TOLERANCE_MINUTES) -> DataFrame:
    """Roll clean legs up to monthly statistics per origin, destination and carrier.

    flights counts legs, cancelled counts CANCELLED legs; a flown leg with a known
    departure more than ``tolerance_minutes`` late is delayed and adds its minutes;
    distances are summed over all legs (scheduled) and over flown legs (flown).
    """
    cancelled = F.col("status") == CANCELLED
    delayed = ~cancelled & F.col("delay_minutes").isNotNull() & (F.col("delay_minutes") > tolerance_minutes)
    facts = clean.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(delayed, F.lit(1))).alias("delayed"),
        F.count(F.when(cancelled, F.lit(1))).alias("cancelled"),
        F.coalesce(F.sum(F.when(delayed, F.col("delay_minutes"))), F.lit(0).cast("long")).alias("delay_minutes"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("scheduled_distance"),
        F.coalesce(F.sum(F.when(~cancelled, F.col("distance_km"))), F.lit(0.0)).alias("flown_distance"),
    )
    return facts.select(*FACT_COLUMNS)


def cancellation_records(clean: DataFrame) -> DataFrame:
    """One cancellation record per cancelled clean leg, charged to its origin airport."""
    return clean.where(F.col("status") == CANCELLED).select(
        "leg_id",
        "year",
        "month",
        F.col("origin_id").alias("airport_id"),
        "carrier_id",
        "reason_id",
    )


def months_touched(batch: DataFrame) -> DataFrame:
    """Distinct (year, month) of the valid legs in ``batch``."""
    valid = batch.where(is_valid_leg())
    return valid.select(
        utc_year("scheduled_departure").alias("year"), utc_month("scheduled_departure").alias("month")
    ).distinct()


def legs_in_months(legs: DataFrame, months: Iterable[tuple[int, int]]) -> DataFrame:
    """Raw legs scheduled in one of the (year, month) pairs ``months``, in UTC.

    The months become literal ranges of ``scheduled_departure``, which the Parquet reader
    uses to skip row groups; months that follow each other share a range.
    """
    spans: list[list[int]] = []
    for number in sorted({12 * year + month - 1 for year, month in months}):
        if spans and spans[-1][1] == number:
            spans[-1][1] = number + 1
        else:
            spans.append([number, number + 1])

    def starts(number: int) -> Column:
        first = datetime(number // 12, number % 12 + 1, 1, tzinfo=timezone.utc)
        return F.timestamp_seconds(F.lit(int(first.timestamp())))

    at = F.col("scheduled_departure")
    return legs.where(reduce(or_, [(at >= starts(a)) & (at < starts(b)) for a, b in spans], F.lit(False)))


def rebuild_months(all_legs: DataFrame, batch: DataFrame) -> DataFrame:
    """Facts of every month that a valid leg of ``batch`` falls in, rebuilt from ``all_legs``.

    The months are collected first; there are never more than the calendar has.
    """
    months = [(row.year, row.month) for row in months_touched(batch).collect()]
    return build_flight_facts(clean_legs(legs_in_months(all_legs, months)))
