"""Join helpers: size-checked broadcasts and the dimension joins of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped whole to every task. The airport
# dimension stays in the thousands as the facts grow; far beyond this bound the join
# falls back to Spark's own choice (a shuffled sort-merge join, re-planned by AQE).
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it costs the same however
    large ``df`` is.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def dimensions_within(max_rows: int = DEFAULT_BROADCAST_ROWS, **tables: DataFrame) -> dict[str, bool]:
    """For each named DataFrame, whether it has at most ``max_rows`` rows, in one job.

    Each count reads at most ``max_rows + 1`` rows.
    """
    counts = None
    for name, df in tables.items():
        one = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias(name))
        counts = one if counts is None else counts.crossJoin(one)
    row = counts.first() if counts is not None else None
    return {name: row[name] <= max_rows for name in tables} if row is not None else {}


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a relation whose size is bounded by construction (a top-k, a fixed list)."""
    return F.broadcast(df)
