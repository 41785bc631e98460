"""Keep the monthly fact table current from the flight feed read as a stream.

Late records (up to months after departure) must still update their month, and a
record delivered twice must count once however far apart the copies arrive, so no
watermark may drop anything. Each micro-batch ``n``:

1. takes its distinct valid rows and keeps those not already landed by an earlier
   batch in the same months (the batch's rows are compared against the landed rows of
   only the months it touches, broadcast when the batch is small, so the landed store
   is scanned in place and never shuffled);
2. adds those new rows to the landed store and their fact sums to the delta store
   (both written anew if the batch runs again). Both keep the number of files per month
   small however many micro-batches there were (``streaming.batch_store``);
3. rebuilds each month of the fact table that has new rows as the sum of that month's
   deltas and replaces exactly those months (dynamic partition overwrite).

Step 1 only looks at batches before ``n``, so replaying a batch after a failure or a
restart recomputes the same rows, deltas and months; progress lives in the stream
checkpoint. Distances are multiples of 0.25 km, so summing deltas gives the same
doubles as summing the legs at once.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from flightops.functions.time import utc_month, utc_year
from flightops.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from flightops.plans.facts import build_flight_facts, is_valid_leg, split_feed
from flightops.plans.merge import write_months
from flightops.schemas import FACT_COLUMNS, FACT_KEY, FLIGHT_FACTS, FLIGHT_LEGS
from flightops.streaming.batch_store import BatchStore

LANDED = "landed_legs"
DELTAS = "fact_deltas"
FACTS = "flight_facts"
FACT_MEASURES = [c for c in FACT_COLUMNS if c not in FACT_KEY]


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """The feed files in ``folder`` matching ``file_glob`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(FLIGHT_LEGS).option("pathGlobFilter", file_glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def in_months(months: list[tuple[int, int]]) -> Column:
    """Rows of the given (year, month) pairs, as a filter that selects partitions."""
    return reduce(or_, [(F.col("year") == year) & (F.col("month") == month) for year, month in months])


def _months(rows: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) pairs of ``rows``, a list bounded by the calendar."""
    return sorted((r.year, r.month) for r in rows.select("year", "month").distinct().collect())


def land_new_rows(
    batch: DataFrame, landed: str, batch_id: int, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Land and return the valid rows of a micro-batch that no earlier batch landed.

    They are added to the store at ``landed``, anew if the batch runs again. Only landed rows
    of the batch's months are read. The first batch, often the whole feed so far, has
    nothing to be compared with and goes straight to the store.
    """
    columns = FLIGHT_LEGS.fieldNames()
    year, month = utc_year("scheduled_departure").alias("year"), utc_month("scheduled_departure").alias("month")
    rows = batch.where(is_valid_leg()).select(*columns).distinct().select(*columns, year, month)
    store = BatchStore(batch.sparkSession, landed, rows.schema)
    if batch_id == 0:
        return store.add(batch_id, rows)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = _months(rows)
        new = _unseen(rows, store.before(batch_id).where(in_months(months)), broadcast_rows) if months else rows
        return store.add(batch_id, new)
    finally:
        rows.unpersist()


def _unseen(rows: DataFrame, earlier: DataFrame, broadcast_rows: int) -> DataFrame:
    """Rows of a batch that are not among ``earlier`` (exact, NULL-safe comparison)."""
    probe = broadcast_if_small(rows, broadcast_rows)
    keys = rows.columns
    seen = earlier.join(probe, reduce(and_, [earlier[c].eqNullSafe(probe[c]) for c in keys]), "left_semi")
    return rows.join(seen, reduce(and_, [rows[c].eqNullSafe(seen[c]) for c in keys]), "left_anti")


def _sum_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*FACT_KEY).agg(*[F.sum(m).alias(m) for m in FACT_MEASURES]).select(*FACT_COLUMNS)


def _upsert_batch(spark: SparkSession, state: str, broadcast_rows: int):
    landed = os.path.join(state, LANDED)
    deltas = BatchStore(spark, os.path.join(state, DELTAS), FLIGHT_FACTS, _sum_facts)
    facts = os.path.join(state, FACTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = land_new_rows(batch, landed, batch_id, broadcast_rows)
        sums = deltas.add(batch_id, build_flight_facts(split_feed(new.select(*FLIGHT_LEGS.fieldNames()))[0]))
        if sums.isEmpty():
            return
        if batch_id:
            sums = _sum_facts(deltas.before(batch_id + 1).where(in_months(_months(sums))))
        write_months(sums, facts)

    return apply


def start_flight_facts_stream(
    feed: DataFrame,
    state: str,
    checkpoint: str,
    available_now: bool = True,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> StreamingQuery:
    """Start the upkeep of the fact table in ``state`` from the stream ``feed``.

    A micro-batch of at most ``broadcast_rows`` distinct valid rows is broadcast when
    it is compared with the landed rows; larger batches are joined by shuffle.
    """
    spark = feed.sparkSession
    upsert = _upsert_batch(spark, state, broadcast_rows)
    writer = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_facts(spark: SparkSession, state: str) -> DataFrame:
    """The fact table kept by the stream, in the fact table's column order."""
    path = os.path.join(state, FACTS)
    return spark.read.schema(FLIGHT_FACTS).parquet(path).select(*FACT_COLUMNS)
