"""Running counts from streams: cancellations per justification text and hourly departures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightops.functions.time import MICROS_PER_HOUR
from flightops.operators.joins import broadcast_if_small
from flightops.schemas import CANCELLATIONS
from flightops.streaming.facts import land_new_rows

WINDOWS, LATEST = "hourly_counts", "latest_departure"
WINDOW_COUNTS = "origin_id long, start long, late boolean, departures long, latest long, batch long"


def read_cancellations_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Cancellation records arriving as files in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(CANCELLATIONS).option("pathGlobFilter", file_glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def reason_counts_stream(cancellations: DataFrame, reasons: DataFrame) -> DataFrame:
    """Running count of cancellations per justification text.

    A stream-static join to the (small, fixed) reasons table drops records with a
    NULL or unknown reason; the count per text is kept in the stream's state store.
    """
    named = cancellations.join(broadcast_if_small(reasons.select("reason_id", "reason")), "reason_id")
    return named.groupBy("reason").agg(F.count(F.lit(1)).alias("cancellations"))


def start_reason_counts(counts: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``output`` equal to the current counts, rewritten after every micro-batch.

    The result has one row per justification text, so rewriting it whole is cheap,
    and a replayed batch rewrites the same rows.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_hourly_departures(
    feed: DataFrame, state: str, checkpoint: str, allowance_hours: int = 72, available_now: bool = True
) -> StreamingQuery:
    """Count valid departures per origin airport and hour of scheduled time, losing none.

    A window closes once earlier micro-batches have seen a departure scheduled
    ``allowance_hours`` after its end. Records that come later are counted apart as late.
    Copies of a record count once however far apart they arrive. Each micro-batch adds
    its own counts under ``batch=<n>`` and writes them anew if it runs again.
    """
    spark = feed.sparkSession
    landed, windows, latest = (os.path.join(state, name) for name in ("landed_legs", WINDOWS, LATEST))

    def count(batch: DataFrame, batch_id: int) -> None:
        new = land_new_rows(batch, landed, batch_id)
        horizon = None
        if batch_id:  # what all earlier micro-batches reached stands with the last of them
            horizon = spark.read.schema("latest long").parquet(os.path.join(latest, f"batch={batch_id - 1}")).first()[0]
        micros = F.unix_micros("scheduled_departure")
        hours = new.select("origin_id", (micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))).alias("start"), micros.alias("at"))
        closes = F.col("start") + (1 + allowance_hours) * MICROS_PER_HOUR
        late = F.lit(False) if horizon is None else closes <= horizon
        counts = hours.groupBy("origin_id", "start", late.alias("late")).agg(
            F.count(F.lit(1)).alias("departures"), F.max("at").alias("latest")
        )
        own = os.path.join(windows, f"batch={batch_id}")
        counts.write.mode("overwrite").parquet(own)
        reached = F.greatest(F.max("latest"), F.lit(horizon).cast("long")).alias("latest")
        spark.read.schema(counts.schema).parquet(own).agg(reached).write.mode("overwrite").parquet(os.path.join(latest, f"batch={batch_id}"))

    writer = feed.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_departures(spark: SparkSession, state: str, allowance_hours: int = 72) -> DataFrame:
    """The windows counted so far, open ones included.

    ``departures`` arrived while the window was open and ``late_departures`` after that;
    together they are all clean departures of the hour. ``closed`` tells whether further
    records would be late.
    """
    counts = spark.read.schema(WINDOW_COUNTS).parquet(os.path.join(state, WINDOWS))
    horizon = counts.agg(F.max("latest").alias("horizon"))
    known = counts.groupBy("origin_id", "start").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("departures"))), F.lit(0)).alias("departures"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("departures"))), F.lit(0)).alias("late_departures"),
    )
    end = F.col("start") + MICROS_PER_HOUR
    return known.crossJoin(F.broadcast(horizon)).select(
        "origin_id",
        F.timestamp_micros("start").alias("window_start"),
        F.timestamp_micros(end).alias("window_end"),
        "departures",
        "late_departures",
        (end + allowance_hours * MICROS_PER_HOUR <= F.col("horizon")).alias("closed"),
    )
