"""A hand-made star whose report results are worked out by hand.

It has two airports in one city, two airports named Twin in different countries,
an airport whose every flight is cancelled, an arrivals-only airport, a flight from
an airport to itself, facts with one or both ends unknown, justification texts
shared by two ids, and cancellations with NULL or unknown keys.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from flightops import schemas
from flightops.star import Star, star_from_frames

AIRPORTS = [
    (1, None, "Alpha", "Aville", "X"),
    (2, None, "Beta North", "Btown", "X"),
    (3, None, "Beta South", "Btown", "X"),
    (4, None, "Twin", "Cport", "X"),
    (5, None, "Twin", "Cport", "Y"),
    (6, None, "Ghost", "Dburg", "Y"),
    (7, None, "Sink", "Eham", "Y"),
]

# year, month, origin, dest, carrier, flights, delayed, cancelled, delay_minutes, scheduled, flown
FACTS = [
    (2015, 1, 1, 2, 1, 40, 10, 4, 300, 4000.0, 3600.0),
    (2015, 1, 1, 3, 3, 20, 2, 0, 50, 2400.0, 2400.0),
    (2015, 1, 2, 1, 4, 32, 1, 8, 45, 3200.0, 2400.0),
    (2015, 2, 4, 1, 2, 10, 5, 0, 100, 2000.0, 2000.0),
    (2015, 2, 5, 1, 2, 30, 0, 15, 0, 9000.0, 4500.0),
    (2015, 2, 6, 1, 2, 5, 0, 5, 0, 2500.0, 0.0),
    (2016, 1, 3, 3, 1, 4, 1, 1, 10, 200.0, 150.0),
    (2016, 1, 1, 7, 2, 8, 0, 0, 0, 5600.0, 5600.0),
    (2016, 1, 4, 7, 2, 40, 4, 0, 40, 4000.0, 4000.0),
    (2016, 2, 1, 99, 1, 6, 3, 3, 60, 600.0, 300.0),
    (2016, 3, 98, 99, 1, 5, 0, 1, 0, 500.0, 400.0),
]

CARRIERS = [
    (1, None, "Red", None),
    (2, None, "Blue", None),
    (3, None, "Red", None),
    (4, None, "Green", None),
    (5, None, "Idle", None),
]

REASONS = [(1, "TE", "TECHNICAL"), (2, "WA", "WEATHER"), (3, "WB", "WEATHER"), (4, "HO", "HOLIDAY")]

# airport_id, reason_id
CANCELLATION_KEYS = [(6, 1), (6, 1), (6, 1), (6, 2), (5, 3), (5, None), (1, 2), (1, 2), (1, 3), (2, 99), (None, 1)]


def edge_star(spark: SparkSession) -> Star:
    cancellations = [(i, 2015, 1, a, 1, r) for i, (a, r) in enumerate(CANCELLATION_KEYS)]
    return star_from_frames(
        spark.createDataFrame(AIRPORTS, schemas.AIRPORTS),
        spark.createDataFrame(CARRIERS, schemas.CARRIERS),
        spark.createDataFrame(REASONS, schemas.REASONS),
        spark.createDataFrame(FACTS, schemas.FLIGHT_FACTS),
        spark.createDataFrame(cancellations, schemas.CANCELLATIONS),
    )
