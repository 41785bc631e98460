"""Compare the rows of a group with each other without ever holding a group whole.

Groups here are hash buckets or sets of probably similar rows; one of them may hold a
third of a table. ``pair_blocks`` cuts large groups into blocks and brings every two
blocks together once, ``map_groups`` feeds such bounded groups to numpy code, and
``spanning_links`` keeps of all similar pairs only as many as connect the rows, so
output grows with the rows and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.operators.materialize import Scratch


def pair_blocks(
    rows: DataFrame, group: str, member: str, limit: int, scratch: Scratch, weight: str | None = None
) -> DataFrame:
    """Add ``_low``, ``_high`` and ``_block`` so that every two members of a group meet.

    A group whose weights (rows, unless ``weight`` names a column) sum to more than
    ``limit`` is cut into blocks of about that much by the hash of ``member``. Rows
    with equal (group, _low, _high) belong together: one block if _low = _high, else
    two, whose rows ``_block`` tells apart. Two members of one block meet in the
    former, of two blocks in the latter, each pair once.
    """
    size = F.sum(weight) if weight else F.count(F.lit(1))
    large = rows.groupBy(group).agg(size.alias("_size")).where(F.col("_size") > limit)
    large = scratch.keep(large.select(group, F.ceil(F.col("_size") / limit).cast("long").alias("_blocks")))
    blocks = F.coalesce("_blocks", F.lit(1))
    return (
        rows.join(large, group, "left")
        .withColumn("_block", F.pmod(F.xxhash64(member), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("_low", F.least("_block", "_other"))
        .withColumn("_high", F.greatest("_block", "_other"))
        .drop("_other", "_blocks")
    )


def group_starts(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Where each run of rows with equal, never null integer ``keys`` starts."""
    if not table.num_rows:
        return np.empty(0, np.int64)
    changed = np.zeros(table.num_rows, bool)
    changed[0] = True
    for key in keys:
        values = np.asarray(table.column(key))
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def map_groups(
    rows: DataFrame, keys: list[str], function: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Call ``function`` with tables of whole groups and the rows at which they start.

    Many small groups come in one call, which keeps the cost of a group near that of
    its rows. A task holds one Arrow batch and the group that it ends in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = int(group_starts(batch, keys)[-1])
            same = bool(held) and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
            if last == 0 and same:
                held.append(batch)
                continue
            ready = [*held, batch.slice(0, last)] if last else held
            if ready:
                table = pa.Table.from_batches(ready)
                yield from function(table, group_starts(table, keys))
            held = [batch.slice(last)]
        if held:
            table = pa.Table.from_batches(held)
            yield from function(table, group_starts(table, keys))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect rows 0 to n - 1 exactly as all their links would.

    ``linked(i, others)`` tells which of the rows ``others`` row i links with. Rows
    already connected are not compared, so a group of near copies costs one comparison
    per row.
    """
    label, parts, found = np.arange(n), n, []
    for i in range(n - 1):
        if parts == 1:
            break
        others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        if not len(others):
            continue
        hits = others[linked(i, others)]
        labels, first = np.unique(label[hits], return_index=True)
        for other, j in zip(labels, hits[first], strict=True):
            found.append((i, int(j)))
            label[label == other] = label[i]
            parts -= 1
    return found
