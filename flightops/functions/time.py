"""Calendar parts of timestamps, always in UTC.

Spark's ``year``/``month``/``hour`` follow the session time zone. Flight dates are
defined in UTC, so these expressions work on the epoch microseconds instead and
give the same answer in any session. Floor division keeps negative intervals
(early departures) rounding down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightops.functions.arithmetic import integral_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_divide(a: Column, unit: int) -> Column:
    """``floor(a / unit)`` for a long ``a`` and a positive constant ``unit``, exactly."""
    u = F.lit(unit)
    return integral_divide(a - F.pmod(a, u), u)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = floor_divide(F.unix_micros(_col(ts)), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    within_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return integral_divide(within_day, F.lit(MICROS_PER_HOUR)).cast("int")


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole minutes, rounded down; NULL if either is NULL."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return floor_divide(diff, MICROS_PER_MINUTE)


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole hours, rounded down; NULL if either is NULL."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return floor_divide(diff, MICROS_PER_HOUR)
