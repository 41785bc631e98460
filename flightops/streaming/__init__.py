"""Structured Streaming jobs: fact upkeep from the feed, running reason counts, hourly departures."""

from flightops.streaming.counts import (
    read_hourly_departures,
    read_cancellations_stream,
    reason_counts_stream,
    start_hourly_departures,
    start_reason_counts,
)
from flightops.streaming.facts import read_feed_stream, read_stream_facts, start_flight_facts_stream

__all__ = [
    "read_hourly_departures",
    "read_cancellations_stream",
    "read_feed_stream",
    "read_stream_facts",
    "reason_counts_stream",
    "start_flight_facts_stream",
    "start_hourly_departures",
    "start_reason_counts",
]
