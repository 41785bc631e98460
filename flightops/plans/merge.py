"""Periodic loads of the fact table that replace whole months.

The fact table is stored partitioned by year and month. A new batch of feed records
touches a set of months; each of those months is rebuilt from all legs of that
month and written with dynamic partition overwrite, so only those month folders are
replaced and every other month stays untouched. Rebuilding is a pure function of
the legs, so running the same merge again writes the same months again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.plans.facts import build_flight_facts, clean_legs, rebuild_months
from flightops.schemas import FACT_COLUMNS, FLIGHT_FACTS


def write_months(facts: DataFrame, target: str) -> None:
    """Replace in ``target`` the months that ``facts`` has rows of.

    Rows are first dealt out by month in parts of an even size, so the number of files
    follows the data and not the number of tasks.
    """
    (
        facts.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(target)
    )


def load_facts(legs: DataFrame, target: str) -> None:
    """First load: build the facts of ``legs`` and write them as the target table."""
    write_months(build_flight_facts(clean_legs(legs)), target)


def merge_batch(all_legs: DataFrame, batch: DataFrame, target: str) -> None:
    """Replace in ``target`` every month a valid leg of ``batch`` falls in, rebuilt from ``all_legs``.

    ``all_legs`` holds every leg loaded so far, the batch included.
    """
    write_months(rebuild_months(all_legs, batch), target)


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    """The target fact table in its column order."""
    return spark.read.schema(FLIGHT_FACTS).parquet(target).select(*FACT_COLUMNS)
