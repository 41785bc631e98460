"""flightops: flight-operations analytics on Spark.

Reports on route volume, delay and cancellation over a star schema of monthly flight
facts, cancellation records and airport, carrier and reason dimensions; the fact
build and feed analytics over the raw per-flight feed; streaming upkeep of the facts;
network analytics over the route graph. Every job is a DataFrame plan that Spark
optimises and distributes.
"""

__version__ = "0.1.0"
