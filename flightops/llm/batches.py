"""Arrow batches in parts, for work whose results are as large as its input."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Rows of long texts that a task works on, and returns, at once.
ROWS = 512


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """Each batch as slices of at most ``rows`` rows; memory that work on a slice has freed is given back."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
            pa.default_memory_pool().release_unused()
