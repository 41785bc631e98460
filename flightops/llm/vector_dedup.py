"""Near-duplicate embeddings by cross-polytope hashing.

A random rotation, made of three rounds of random signs and a fast Hadamard transform,
turns a vector; its hash is the axis, with sign, that it then lies nearest to. A table
joins the hashes of several rotations. Each vector also probes the bucket it missed by
the least. Vectors that share a bucket are compared by sketches of one byte a
component, and the groups so found on the full vectors in double precision.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.groups import map_groups, pair_blocks, spanning_links
from flightops.llm.shingles import mix
from flightops.llm.similar import candidate_components, candidates_only
from flightops.llm.vectors import to_matrix, widest
from flightops.operators.graph import connected_components
from flightops.operators.materialize import Scratch, materialize

#: Smallest cosine of linked vectors.
THRESHOLD = 0.9
#: Chance to miss a pair that lies exactly at the threshold.
MISS = 0.0015
#: Vectors per bucket that unrelated vectors may fill on average.
CHANCE_MATES = 64
#: Vectors of a group that are compared at once.
COMPARE_BLOCK = 2048


def table_sizes(rows: int, width: int) -> tuple[int, int]:
    """(tables, rotations per table) for ``rows`` vectors.

    More vectors need longer hashes to keep buckets small, and then more tables for the
    same recall. At the threshold a pair shares one of its two probes of a table with a
    probability of about 0.48, 0.25, 0.13 for two, three, four rotations (measured for
    64 components).
    """
    rotations = max(2, math.ceil(math.log(max(rows, 1) / CHANCE_MATES + 1) / math.log(2 * max(width, 2))))
    shared = 1.7 * 0.53**rotations
    return math.ceil(math.log(MISS) / math.log(1 - shared)), rotations


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the length is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, width // (2 * half), 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        half *= 2
    return rows


def probe_buckets(units: np.ndarray, tables: int, rotations: int, seed: int = 7) -> np.ndarray:
    """Two buckets per table for each vector: its own and the one it missed by the least."""
    n, width = units.shape
    axes = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((n, axes), np.float32)
    padded[:, :width] = units
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (tables, rotations, 3, axes))
    row, buckets = np.arange(n), []
    for table in range(tables):
        own, second, gaps = [], [], []
        for rotation in range(rotations):
            turned = padded
            for flips in signs[table, rotation]:
                turned = hadamard(turned * flips)
            size = np.abs(turned)
            best = size.argmax(axis=1)
            top = size[row, best]
            size[row, best] = -1
            next_best = size.argmax(axis=1)
            own.append(2 * best + (turned[row, best] > 0))
            second.append(2 * next_best + (turned[row, next_best] > 0))
            gaps.append((top - size[row, next_best]) / np.maximum(top, 1e-30))
        nearest = np.argmin(gaps, axis=0)
        for probe in (0, 1):
            code = np.full(n, table, np.uint64)
            for rotation in range(rotations):
                swap = (nearest == rotation) & (probe == 1)
                code = code * np.uint64(2 * axes) + np.where(swap, second[rotation], own[rotation]).astype(np.uint64)
            buckets.append(mix(code).view(np.int64))
    return np.stack(buckets, axis=1)


def _units(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1, and which had a length at all; huge and tiny ones are scaled first."""
    scale = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(scale > 0, scale, 1)
    length = np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    return scaled / np.where(length > 0, length, 1), scale[:, 0] > 0


def _sketches(units: np.ndarray) -> np.ndarray:
    largest = np.abs(units).max(axis=1, keepdims=True)
    return np.rint(units * (127 / np.where(largest > 0, largest, 1))).astype(np.int8)


def sketches_similar(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the cosine may reach the threshold, given what rounding to bytes can hide."""
    a, b = one.view(np.int8).astype(np.float64), others.view(np.int8).astype(np.float64)
    lengths = np.sqrt((b * b).sum(axis=1)), math.sqrt(float(a @ a))
    # Rounding moves a vector by at most half a unit per component.
    moved = math.sqrt(len(a)) / 2
    slack = moved / np.maximum(lengths[0], 1) + moved / max(lengths[1], 1)
    return (b @ a) / np.maximum(lengths[0] * lengths[1], 1e-30) >= THRESHOLD - 2 * slack


def _sketch_vectors(vectors: DataFrame, width: int, tables: int, rotations: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, _ = to_matrix(batch.column("embedding"), width)
            units, usable = _units(matrix)  # unusable vectors are zero here, without a length
            buckets, sketches = probe_buckets(units, tables, rotations), _sketches(units)
            exact = matrix + 0.0  # makes -0.0 equal to 0.0
            keys = [hashlib.blake2b(vector.tobytes(), digest_size=16).digest() for vector in exact]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(keys, pa.binary(), mask=~usable),
                    pa.array(list(buckets), pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                ["vec_id", "key", "buckets", "sketch"],
            )

    schema = "vec_id long, key binary, buckets array<long>, sketch binary"
    return vectors.select("vec_id", "embedding").mapInArrow(run, schema)


def _compare(candidates: DataFrame, vectors: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """(id, links, linked_to): link counts, and links that connect what all links connect."""

    def compare(table: pa.Table, starts: np.ndarray):
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        low, high, block = (table[c].to_numpy() for c in ("_low", "_high", "_block"))
        counted, sums, src, dst = [], [], [], []
        for start, end in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
            here = slice(start, end)
            units, _ = _units(to_matrix(table["embedding"].slice(start, end - start), width)[0])
            linked = units @ units.T >= THRESHOLD
            np.fill_diagonal(linked, False)
            if low[start] != high[start]:  # pairs within a block are compared elsewhere
                linked &= block[here, None] != block[None, here]
            counted.append(ids[here]), sums.append(linked @ copies[here])
            for i, j in spanning_links(end - start, lambda i, others, linked=linked: linked[i, others]):
                src.append(ids[start + i]), dst.append(ids[start + j])
        counted, sums = np.concatenate(counted), np.concatenate(sums)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(counted, np.array(src, np.int64))),
                pa.array(np.append(sums, np.zeros(len(src), np.int64))),
                pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(dst, pa.int64())]),
            ],
            ["id", "links", "linked_to"],
        )

    blocks = pair_blocks(candidates, "component", "id", COMPARE_BLOCK, scratch)
    full = candidates_only(vectors.select(F.col("vec_id").alias("id"), "embedding"), candidates).dropDuplicates(["id"])
    schema = "id long, links long, linked_to long"
    return map_groups(blocks.join(full, "id"), ["component", "_low", "_high"], compare, schema)


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors with a cosine of at least 0.9 and group what links connect.

    Reads ``vec_id`` and ``embedding``. Returns a row per vector with ``n_links``, the
    number of other vectors linked with it, ``component_id``, the smallest vec_id that
    links reach, and ``kept``, true for the vector that stands for its group. Null and
    zero vectors, vectors with a null, NaN or infinite component and rows without a
    vec_id link with nothing. Shorter vectors count as filled up with zeros. Equal
    vectors are treated as one until the end; a repeated row counts as another vector.
    """
    spark = vectors.sparkSession
    width, rows = widest(vectors)
    tables, rotations = table_sizes(rows, width)
    with Scratch(spark) as scratch:
        sketches = scratch.keep(_sketch_vectors(vectors, width, tables, rotations))
        classes = scratch.keep(
            sketches.where("key is not null and vec_id is not null")
            .groupBy("key")
            .agg(
                F.min("vec_id").alias("id"),
                F.count("*").alias("copies"),
                F.first("buckets").alias("buckets"),
                F.first("sketch").alias("sketch"),
            )
        )
        buckets = classes.select(F.explode(F.array_distinct("buckets")).alias("bucket"), "id", "sketch")
        candidates = candidate_components(buckets, sketches_similar, scratch)
        candidates = scratch.keep(candidates.join(classes.select("id", "copies"), "id"))
        compared = scratch.keep(_compare(candidates, vectors, width, scratch))
        components = connected_components(
            compared.where("linked_to is not null").select(F.col("id").alias("src"), F.col("linked_to").alias("dst"))
        ).withColumnRenamed("vertex", "id")
        links = compared.groupBy("id").agg(F.sum("links").alias("links"))
        grouped = scratch.keep(
            classes.select("key", "id", "copies")
            .join(links, "id", "left")
            .join(components, "id", "left")
            .select(
                "key",
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "id").alias("component"),
            )
            .where("n_links > 0")
        )
        component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
        links = F.when(F.col("vec_id").isNotNull(), F.col("n_links"))
        return materialize(
            sketches.select("vec_id", "key")
            .join(grouped, "key", "left")
            .select("vec_id", F.coalesce(links, F.lit(0)).alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        )
