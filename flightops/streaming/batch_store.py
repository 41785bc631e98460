"""Rows kept per micro-batch and month, in a number of files that stays small.

A stream that must look back at earlier micro-batches would read one more file per month
after each of them. So every ``SPAN`` micro-batches are written once more as one block,
every ``SPAN`` such blocks as a larger one, and so on. The rows of all batches before ``n``
then lie in fewer than ``SPAN`` blocks of each size, which is a few dozen after a million
batches, and each row is rewritten once per size.

Which blocks cover the batches before ``n`` follows from ``n`` alone, and a batch only
writes blocks that end with it. One that runs again therefore reads what it read before
and writes the same blocks anew.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPAN = 16


def covering_blocks(first: int, end: int) -> list[tuple[int, int]]:
    """The fewest blocks (size, end) that hold the batches from ``first`` up to, not including, ``end``."""
    blocks = []
    while first < end:
        size = 1
        while first % (size * SPAN) == 0 and first + size * SPAN <= end:
            size *= SPAN
        first += size
        blocks.append((size, first))
    return blocks


class BatchStore:
    """The rows of ``schema``, with ``year`` and ``month``, that each micro-batch adds at ``path``.

    ``merge`` may combine the rows of several batches when they are written as one block;
    without it all rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def _folder(self, size: int, end: int) -> str:
        return os.path.join(self.path, f"size={size}", f"end={end}")

    def _read(self, blocks: list[tuple[int, int]]) -> DataFrame:
        if not blocks:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[self._folder(*block) for block in blocks]).select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, size: int, end: int) -> None:
        rows = rows.select(*self.schema.fieldNames()).hint("rebalance", "year", "month")
        rows.write.mode("overwrite").partitionBy("year", "month").parquet(self._folder(size, end))

    def before(self, batch_id: int) -> DataFrame:
        """The rows of all micro-batches before ``batch_id``."""
        return self._read(covering_blocks(0, batch_id))

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write the rows of a micro-batch, and the larger blocks that it completes; return its rows."""
        end = batch_id + 1
        self._write(rows, 1, end)
        size = SPAN
        while end % size == 0:
            parts = [(size // SPAN, end - size + (i + 1) * size // SPAN) for i in range(SPAN)]
            self._write(self.merge(self._read(parts)), size, end)
            size *= SPAN
        return self._read([(1, end)])
