"""Top-k and winner-per-group operators.

``top_k`` keeps the sort beside the limit so Spark plans a ``TakeOrderedAndProject``:
each task keeps its own k best rows and only those reach the final merge, so the
cost does not depend on how many rows share a value. ``best_per_group`` filters on
``row_number``; Spark turns that into a ``WindowGroupLimit`` that drops losing rows
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    """Ascending tie-break keys with NULLs last, so ties always resolve the same way."""
    return [F.col(c).asc_nulls_last() for c in cols]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(k)


def best_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    place_column: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``; ``place_column`` keeps the place."""
    window = Window.partitionBy(*partition_by).orderBy(*order)
    place = place_column or "_place"
    ranked = df.withColumn(place, F.row_number().over(window)).where(F.col(place) <= n)
    return ranked if place_column else ranked.drop(place)
