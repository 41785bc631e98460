"""Feed rows made up for the tests, with times given in hours after a Monday's midnight."""

from __future__ import annotations

from datetime import datetime, timedelta

from flightops.plans import facts
from flightops.schemas import FLIGHT_LEGS

START = datetime(2017, 3, 6)  # a Monday


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def leg(leg_id, origin, dest, leaves, arrives, status="FLOWN", carrier=1, number="0100", late=0.0, lag=5.0):
    """A feed row that leaves and arrives ``late`` hours late (None: not reported), recorded ``lag`` hours after departure."""
    flown = status == "FLOWN" and late is not None
    actual = (at(leaves + late), at(arrives + late)) if flown else (None, None)
    times = (at(leaves), actual[0], at(arrives), actual[1])
    return (leg_id, carrier, number, origin, dest, *times, status, None, 100.0, at(leaves + lag), None)


def raw(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_LEGS)


def clean(spark, rows, *extra):
    return facts.clean_legs(raw(spark, rows), extra_columns=extra)
