"""Declared schemas of the flight-operations tables.

Every reader in the library passes these schemas instead of inferring them, so a
file or database with a drifted layout fails fast instead of silently changing
the reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

AIRPORTS = T.StructType(
    [
        T.StructField("airport_id", T.LongType()),
        T.StructField("icao_code", T.StringType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

CARRIERS = T.StructType(
    [
        T.StructField("carrier_id", T.LongType()),
        T.StructField("icao_code", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

REASONS = T.StructType(
    [
        T.StructField("reason_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

FLIGHT_FACTS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("origin_id", T.LongType()),
        T.StructField("dest_id", T.LongType()),
        T.StructField("carrier_id", T.LongType()),
        T.StructField("flights", T.LongType()),
        T.StructField("delayed", T.LongType()),
        T.StructField("cancelled", T.LongType()),
        T.StructField("delay_minutes", T.LongType()),
        T.StructField("scheduled_distance", T.DoubleType()),
        T.StructField("flown_distance", T.DoubleType()),
    ]
)

CANCELLATIONS = T.StructType(
    [
        T.StructField("cancellation_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("airport_id", T.LongType()),
        T.StructField("carrier_id", T.LongType()),
        T.StructField("reason_id", T.LongType()),
    ]
)

FLIGHT_LEGS = T.StructType(
    [
        T.StructField("leg_id", T.LongType()),
        T.StructField("carrier_id", T.LongType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("origin_id", T.LongType()),
        T.StructField("dest_id", T.LongType()),
        T.StructField("scheduled_departure", T.TimestampType()),
        T.StructField("actual_departure", T.TimestampType()),
        T.StructField("scheduled_arrival", T.TimestampType()),
        T.StructField("actual_arrival", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason_id", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("remarks", T.StringType()),
    ]
)

FEED_DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("leg_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "airports": AIRPORTS,
    "carriers": CARRIERS,
    "reasons": REASONS,
    "flight_facts": FLIGHT_FACTS,
    "cancellations": CANCELLATIONS,
    "flight_legs": FLIGHT_LEGS,
    "feed_deliveries": FEED_DELIVERIES,
}

# The five tables of the star schema that the reports read.
STAR_TABLES = ("airports", "carriers", "reasons", "flight_facts", "cancellations")

# A directed route joins two (city, country) pairs, not two airports.
ROUTE = ("origin_city", "origin_country", "dest_city", "dest_country")

# Columns of the monthly fact table, in order.
FACT_COLUMNS = tuple(f.name for f in FLIGHT_FACTS.fields)
FACT_KEY = ("year", "month", "origin_id", "dest_id", "carrier_id")
