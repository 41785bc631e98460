"""Distributed running totals in descending order of a value.

A window ordered over a whole table without a partition runs in one task. Instead
the rows are range-partitioned by the value, each range gets its running totals
from a window over that range only, and every range is offset by the totals of the
ranges before it; those offsets come from one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.materialize import materialize

DEFAULT_RANGES = 64


def descending_running_totals(
    df: DataFrame, value: str, measures: Sequence[str], ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Add ``<m>_before`` for every measure ``m``: the sum of ``m`` over rows whose
    ``value`` is strictly larger. ``value`` must be unique in ``df``.

    The range of each row is fixed by writing the range-partitioned rows once to the
    checkpoint folder, so the totals per range and the rows they are added to
    always agree.
    """
    ranged = df.repartitionByRange(ranges, F.col(value).desc()).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged)
    per_range = ranged.groupBy("_range").agg(*[F.sum(m).alias(f"_range_{m}") for m in measures])
    order_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        *[F.coalesce(F.sum(f"_range_{m}").over(order_ranges), F.lit(0)).alias(f"_offset_{m}") for m in measures],
    )
    within = Window.partitionBy("_range").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(m).over(within), F.lit(0)).alias(f"_local_{m}") for m in measures]
    )
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.select(
        *df.columns,
        *[(F.col(f"_offset_{m}") + F.col(f"_local_{m}")).alias(f"{m}_before") for m in measures],
    )
