"""Exact top-k search by inner product with cover trees over queries and candidates.

Points chosen farthest first from a sample form the top of one cover tree for all vectors;
every vector joins the group of the nearest. Each query is first answered within its own
group. What the worst k-th score of a group of queries is then decides which other groups
can still hold a better match: only those meet it. Where two groups meet, both are indexed
further by cover trees, and pairs of nodes are left out by the same bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.llm.groups import map_groups
from flightops.llm.vectors import to_matrix, widest
from flightops.operators.materialize import Scratch, materialize

#: Vectors of a side that one task compares, and the most groups that vectors are sorted into.
BLOCK, MOST_GROUPS = 8192, 1024
#: Sampled vectors per group, among which the centers are chosen.
SAMPLE_PER_GROUP = 16
#: Nodes of a tree with at most this many points are not split, nor are those that need more children.
LEAF, MOST_CHILDREN = 64, 32
#: Queries multiplied with a leaf at once.
SLICE = 512
#: Components are multiplied by this and rounded down.
SCALE = 1024

NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def farthest_first(points: np.ndarray, most: int, within: float = 0.0) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Centers chosen farthest first, the nearest center of each point and its distance.

    Starts from the first point and ends when all points lie ``within`` that distance of a
    center, or with ``most`` centers. Centers are at least as far from each other as any
    point is from its own.
    """
    centers, nearest = [0], np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(centers) < most and distance.max() > within:
        centers.append(int(distance.argmax()))
        away = np.sqrt(((points - points[centers[-1]]) ** 2).sum(axis=1))
        closer = away < distance
        nearest[closer], distance[closer] = len(centers) - 1, away[closer]
    return centers, nearest, distance


@dataclass
class Node:
    """Points within ``radius`` of the first of them, either split among children or a leaf."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A cover tree of ``points``.

    The children of a node have at most half its radius and centers more than that far
    apart; the first has the center of the node itself. A node whose points do not gather
    around a few such centers is a leaf, since no bound could tell them apart.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    node = Node(rows, own[0], float(np.sqrt(((own - own[0]) ** 2).sum(axis=1)).max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    centers, nearest, distance = farthest_first(own, MOST_CHILDREN, node.radius / 2)
    if distance.max() <= node.radius / 2:
        for child, center in enumerate(centers):
            members = np.flatnonzero(nearest == child)
            node.children.append(cover_tree(points, rows[np.append(center, members[members != center])]))
    return node


def highest_products(
    one: np.ndarray, one_radius: np.ndarray, two: np.ndarray, two_radius: np.ndarray
) -> np.ndarray:
    """For each ball of the one side and each of the other: no inner product of their points is larger."""
    norms = [np.sqrt((side**2).sum(axis=1)) for side in (one, two)]
    reach = np.outer(norms[0] + one_radius, norms[1] + two_radius)
    # |q||c| + what the radii add, less the centers' own product of lengths, plus room for rounding.
    return one @ two.T + (reach - np.outer(*norms)) + 1e-9 * reach + 1e-6


def _products(queries: np.ndarray, candidates: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact whenever they fit 64 bits; an allowed one above that is an error."""
    rough = queries @ candidates.T
    width, largest = queries.shape[1], float(np.abs(queries).max()) * float(np.abs(candidates).max())
    if width * largest < 2**53:
        return rough.astype(np.int64)
    if (allowed & (rough >= 2**63)).any():
        raise OverflowError("a score does not fit a long")
    # Sums modulo 2**64 are right at the end even if they overflow on the way.
    exact = _modular(queries) @ _modular(candidates).T
    exact[rough < -(2**63)] = NO_SCORE
    return exact


def _modular(values: np.ndarray) -> np.ndarray:
    """Whole numbers of any size modulo 2**64, as signed 64-bit integers."""
    rest = np.fmod(values, 2.0**64)
    return np.where(rest < 0, rest + 2.0**64 * (rest < -(2.0**63)), rest - 2.0**64 * (rest >= 2.0**63)).astype(np.int64)


def search(
    queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of each query's k best candidates other than itself.

    Both inputs hold whole numbers. Higher scores come first, then smaller ids; missing
    places have the id ``NO_ID``. Candidates below a query's ``least`` score may be missing.
    """
    scores, found = np.full((len(queries), k), NO_SCORE), np.full((len(queries), k), NO_ID)

    def meet(q: np.ndarray, c: np.ndarray) -> None:
        allowed = query_ids[q][:, None] != ids[c][None, :]
        products = _products(queries[q], candidates[c], allowed)
        useful = (allowed & (products >= np.maximum(scores[q, -1], least[q])[:, None])).any(axis=0)
        both = np.hstack((scores[q], np.where(allowed, products, NO_SCORE)[:, useful]))
        names = np.where(allowed, ids[c][None, :], NO_ID)[:, useful]
        names = np.hstack((found[q], names))
        order = np.lexsort((names, ~both), axis=1)[:, :k]
        scores[q], found[q] = (np.take_along_axis(values, order, axis=1) for values in (both, names))

    todo = [(math.inf, cover_tree(queries), cover_tree(candidates))]
    while todo:
        highest, q, c = todo.pop()
        if highest < np.maximum(scores[q.rows, -1], least[q.rows]).min():
            continue
        if not q.children and not c.children:
            for start in range(0, len(q.rows), SLICE):
                meet(q.rows[start : start + SLICE], c.rows)
            continue
        split_query = bool(q.children) and (not c.children or q.radius > c.radius)
        ones, others = (q.children, [c]) if split_query else ([q], c.children)
        sides = [(np.stack([n.center for n in side]), np.array([n.radius for n in side])) for side in (ones, others)]
        bounds = highest_products(*sides[0], *sides[1]).ravel()
        pairs = [(x, y) for x in ones for y in others]
        # The most promising pair is taken next and raises the k-th best scores early.
        todo += [(bounds[i], *pairs[i]) for i in np.argsort(bounds, kind="stable")]
    return scores, found


def promising_pairs(
    centers: np.ndarray, query_radius: np.ndarray, candidate_radius: np.ndarray, worst: np.ndarray
) -> list[tuple[int, int]]:
    """Pairs (group of queries, other group of candidates) that may hold one of the k best scores.

    A negative radius marks a group that has no queries, or no candidates. ``worst`` is
    the smallest k-th score that a query of each group has found at home.
    """
    highest = highest_products(centers, np.maximum(query_radius, 0), centers, np.maximum(candidate_radius, 0))
    open_ = (highest >= worst[:, None]) & (query_radius >= 0)[:, None] & (candidate_radius >= 0)[None, :]
    np.fill_diagonal(open_, False)
    return [(int(q), int(c)) for q, c in np.argwhere(open_)]


def _whole(column: pa.ChunkedArray | pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    matrix, usable = to_matrix(column, width)
    return np.floor(matrix * SCALE), usable


def _grouped(known: DataFrame, centers: np.ndarray, width: int) -> DataFrame:
    """Usable vectors with the ``group`` of their nearest center and how far ``away`` that is."""

    def run(batches):
        for batch in batches:
            matrix, usable = _whole(batch.column("embedding"), width)
            squares = (centers**2).sum(axis=1)[None, :] - 2 * matrix @ centers.T
            group = squares.argmin(axis=1)
            away = np.sqrt(((matrix - centers[group]) ** 2).sum(axis=1))
            batch = batch.append_column("group", pa.array(group)).append_column("away", pa.array(away))
            yield batch.filter(pa.array(usable))

    added = [T.StructField("group", T.LongType()), T.StructField("away", T.DoubleType())]
    return known.mapInArrow(run, T.StructType([*known.schema, *added]))


def _compare(width: int, k: int) -> Callable:
    def compare(table: pa.Table, starts: np.ndarray):
        for start, end in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
            block = table.slice(start, end - start)
            asks, ids = block["asks"].to_numpy(), block["vec_id"].to_numpy()
            if asks.all() or not asks.any():
                continue
            matrix, least = _whole(block["embedding"], width)[0], block["least"].to_numpy()
            scores, found = search(matrix[asks], ids[asks], matrix[~asks], ids[~asks], k, least[asks])
            there = found < NO_ID
            if (scores[there] == NO_SCORE).any():
                raise OverflowError("a score does not fit a long")
            names = np.broadcast_to(ids[asks][:, None], found.shape)
            columns = [pa.array(names[there]), pa.array(found[there]), pa.array(scores[there])]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return compare


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The k rows with the highest scores for every row that ``is_query`` selects.

    The score is the inner product of the vectors' components times 1024, rounded down; it
    is exact, and one that does not fit a long raises an error. Reads ``vec_id`` and
    ``embedding``; returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go
    to the smaller vec_id; a row is no match of itself. Null vectors, vectors with a null,
    NaN or infinite component and rows without a vec_id take no part. Shorter vectors
    count as filled up with zeros. A repeated query is answered once, a repeated candidate
    may match twice. Tasks compare at most about ``block`` queries and candidates at once.
    """
    spark = vectors.sparkSession
    width, rows = widest(vectors)
    known = vectors.where("vec_id is not null and embedding is not null").select("vec_id", "embedding")
    groups = min(MOST_GROUPS, math.ceil(max(rows, 1) / block))
    draw = F.shiftrightunsigned(F.xxhash64("vec_id", F.lit(5)), 33) / F.lit(2.0**31)
    sample = known.where(draw < SAMPLE_PER_GROUP * groups / max(rows, 1)) if groups > 1 else known.limit(0)
    chosen = sample.orderBy("vec_id").toArrow()
    points, usable = _whole(chosen["embedding"], width)
    points = points[usable] if usable.any() else np.zeros((1, width))
    centers = points[farthest_first(points, groups)[0]]

    with Scratch(spark) as scratch:
        queries = known.where(is_query).dropDuplicates(["vec_id"]).withColumn("asks", F.lit(True))
        both = queries.unionByName(known.withColumn("asks", F.lit(False)))
        placed = scratch.keep(_grouped(both, centers, width))
        size, radius = np.zeros((2, len(centers)), np.int64), np.full((2, len(centers)), -1.0)
        for row in placed.groupBy("asks", "group").agg(F.count("*").alias("n"), F.max("away").alias("r")).collect():
            size[int(row.asks), row.group], radius[int(row.asks), row.group] = row.n, row.r
        blocks = np.ceil(size / block).astype(int)

        def meet(pairs: list[tuple[int, int]], asked: DataFrame) -> DataFrame:
            """Answers of the queries ``asked`` from the groups that ``pairs`` names; large groups come in blocks."""
            plan = spark.createDataFrame(
                [(q, c, int(blocks[1, q]), int(blocks[0, c])) for q, c in pairs],
                "query_group int, candidate_group int, query_blocks int, candidate_blocks int",
            )

            def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
                own_block = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
                others = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
                met = side.join(F.broadcast(plan), side["group"] == F.col(f"{own}_group"))
                return met.select(*keys[:2], "vec_id", "embedding", "asks", "least", own_block, others)

            keys = ["query_group", "candidate_group", "query_block", "candidate_block"]
            offered = placed.where("not asks").withColumn("least", F.lit(NO_SCORE))
            rows = dealt(asked, "query", "candidate").unionByName(dealt(offered, "candidate", "query"))
            return map_groups(rows, keys, _compare(width, k), "query_id long, vec_id long, score long")

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

        def best(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

        asked = placed.where("asks")
        home = scratch.keep(best(meet([(g, g) for g in range(len(centers))], asked.withColumn("least", F.lit(NO_SCORE)))))
        if len(centers) == 1:
            return materialize(home.select("query_id", "rank", "vec_id", "score"))
        kth = home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
        asked = scratch.keep(asked.join(kth, "vec_id", "left").na.fill(NO_SCORE, ["least"]))
        worst = np.full(len(centers), float(NO_SCORE))
        for row in asked.groupBy("group").agg(F.min("least").alias("least")).collect():
            worst[row.group] = row.least
        away = meet(promising_pairs(centers, radius[1], radius[0], worst), asked)
        return materialize(
            best(home.drop("rank").unionByName(away)).select("query_id", "rank", "vec_id", "score")
        )
