"""Shared course of the two near-duplicate operators: from hash buckets to components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.groups import map_groups, pair_blocks, spanning_links
from flightops.operators.graph import connected_components
from flightops.operators.joins import fits_broadcast
from flightops.operators.materialize import Scratch

#: Rows of a bucket that are compared at once.
BUCKET_BLOCK = 2048

_LINKS = pa.schema([("src", pa.int64()), ("dst", pa.int64())])


def links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=_LINKS)


def sketch_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long, never null binary values as the rows of a byte matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def candidate_components(
    buckets: DataFrame, similar: Callable[[np.ndarray, np.ndarray], np.ndarray], scratch: Scratch
) -> DataFrame:
    """Connect rows that share a bucket and whose sketches look similar.

    ``buckets`` has a row (bucket long, id long, sketch binary) for each bucket that an
    id falls into. ``similar(sketch, sketches)`` tells which sketches are near enough
    to one for a full comparison; it must let every true link pass. Returns (id,
    component) of all ids with a possible link. As only connections are kept, every
    pair that shares a bucket and looks similar ends up in one component.
    """

    def compare(table: pa.Table, starts: np.ndarray):
        sizes = np.diff(np.append(starts, table.num_rows))
        if not (sizes > 1).any():
            return
        ids, sketches, found = table["id"].to_numpy(), sketch_matrix(table["sketch"]), []
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            rows = sketches[start : start + size]
            links = spanning_links(size, lambda i, others, rows=rows: similar(rows[i], rows[others]))
            found += [(ids[start + i], ids[start + j]) for i, j in links]
        if found:
            yield links_batch(found)

    keys = ["bucket", "_low", "_high"]
    blocks = pair_blocks(buckets, "bucket", "id", BUCKET_BLOCK, scratch).select(*keys, "id", "sketch")
    links = map_groups(blocks, keys, compare, "src long, dst long")
    return connected_components(links).select(F.col("vertex").alias("id"), "component")


def candidates_only(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is among the candidates', found without a shuffle.

    With more candidates than can be broadcast all rows are returned; the join that
    follows drops the others.
    """
    ids = candidates.select("id")
    return rows.join(F.broadcast(ids), "id", "left_semi") if fits_broadcast(ids) else rows
