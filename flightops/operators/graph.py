"""Iterative graph algorithms as repeated DataFrame joins.

Each round is a join of the current vertex values with the edge list and an
aggregation per vertex, so every round is distributed like any other shuffle. The
edge list, computed from the whole fact table, is written once to the checkpoint
folder; the small per-vertex state is checkpointed there every round or every few
rounds, which cuts the growing lineage and lets a lost executor resume from the
last checkpoint instead of from the first round. Vertices are a single column of any
orderable type (a struct of city and country, an id).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.operators.joins import DEFAULT_BROADCAST_ROWS
from flightops.operators.materialize import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex on an edge with the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst``; direction is ignored. Returns
    ``vertex`` and ``component``.

    Every edge is kept as (child, parent) with the smaller vertex as parent. A round
    first moves each child to its parent's own smallest neighbour, then moves all
    parents of a vertex, and the vertex itself, below the smallest of them. Both
    steps keep the components and shorten paths as pointer jumping does, so a chain
    of n vertices takes about log n rounds. The loop ends when a round changes
    nothing: every component is then a star around its smallest vertex.
    """
    spark = edges.sparkSession
    child, parent = F.greatest("src", "dst"), F.least("src", "dst")
    with Scratch(spark) as scratch:
        links = scratch.keep(edges.select(child.alias("child"), parent.alias("parent")).distinct())
        pairs, state = links.where("child != parent"), None
        while True:
            lowest = pairs.groupBy(F.col("child").alias("parent")).agg(F.min("parent").alias("low"))
            raised = pairs.join(lowest, "parent", "left").select(
                "child", F.coalesce("low", "parent").alias("parent")
            )
            smallest = raised.groupBy("child").agg(F.min("parent").alias("low"))
            below = raised.join(smallest, "child")
            moved = below.select("child", F.col("low").alias("parent")).unionByName(
                below.where("parent != low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
            )
            pairs = scratch.keep(moved.distinct())
            seen = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(child, parent))")).first()
            if seen == state:
                break
            state = seen
        roots = links.select(F.col("parent").alias("vertex")).join(
            pairs.select(F.col("child").alias("vertex")), "vertex", "left_anti"
        )
        labels = pairs.select(F.col("child").alias("vertex"), F.col("parent").alias("component")).unionByName(
            roots.distinct().select("vertex", F.col("vertex").alias("component"))
        )
        return materialize(labels)


def bfs_hops(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest directed hops from ``source`` (one column ``vertex``) to every reachable vertex.

    Returns ``vertex`` and ``hops`` (an int, 0 for the sources). Each round expands the
    frontier by one hop, keeps the vertices not reached before and adds them to the
    table of reached vertices as a part of its own; it ends when there are none.
    """
    spark = edges.sparkSession
    with Scratch(spark) as scratch:
        links = scratch.keep(edges.select(F.col("src").alias("vertex"), "dst").distinct())
        table = os.path.join(scratch.folder, "reached")
        schema = T.StructType([*source.select("vertex").schema, T.StructField("hops", T.IntegerType())])
        reached = spark.read.schema(schema)
        source.select("vertex").distinct().write.parquet(os.path.join(table, "hops=0"))
        hop = 0
        while True:
            known = reached.parquet(table)
            step = known.where(F.col("hops") == hop).join(links, "vertex").select(F.col("dst").alias("vertex"))
            fresh = step.distinct().join(known.select("vertex"), "vertex", "left_anti")
            hop += 1
            fresh.write.parquet(os.path.join(table, f"hops={hop}"))
            if reached.parquet(table).where(F.col("hops") == hop).isEmpty():
                return materialize(known)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_rounds: int = 500,
    check_every: int = 10,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Weighted PageRank with dangling vertices spreading their rank evenly.

    ``vertices`` has one column ``vertex``; ``edges`` has ``src``, ``dst`` and a
    positive ``weight``. rank(d) = (1 - damping) / N + damping x (sum over edges into
    d of rank(s) x w(s, d) / W(s) + D / N), W(s) being s's outgoing weight and D the
    rank held by vertices without outgoing edges. Returns ``vertex`` and ``rank``.

    Teleport and dangling rank are both spread evenly, so the ranks are proportional
    to the fixed point of y = (1 - damping) / N + damping x P'y, which needs neither
    D nor any other global sum per round; one normalisation at the end makes the
    ranks sum to 1. Each round therefore reads the previous values once: one join
    with the transitions and one aggregation per vertex. Iteration stops when the
    values change by less than ``tolerance`` relative to their sum between checks;
    the remaining error is then below damping / (1 - damping) times that change.

    With at most ``broadcast_rows`` vertices the per-vertex values are broadcast, so
    a round shuffles only the per-vertex sums; beyond that Spark plans the joins.
    """
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(None).cast("double"))
    edges = materialize(edges.select("src", "dst", "weight"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")).checkpoint()
    )
    nodes = vertices.select("vertex").distinct().checkpoint()
    small = n <= broadcast_rows
    spread = F.broadcast if small else (lambda df: df)
    base = (1.0 - damping) / n
    values = nodes.select("vertex", F.lit(1.0 / n).alias("y")).checkpoint()
    previous = values
    for i in range(1, max_rounds + 1):
        flow = (
            transitions.join(spread(values.select(F.col("vertex").alias("src"), "y")), "src")
            .groupBy(F.col("dst").alias("vertex"))
            .agg(F.sum(F.col("y") * F.col("p")).alias("_in"))
        )
        values = nodes.join(spread(flow), "vertex", "left").select(
            "vertex", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("y")
        )
        if i % check_every == 0 or i == max_rounds:
            values = values.checkpoint()
            change, size = (
                values.join(previous.select("vertex", F.col("y").alias("_prev")), "vertex")
                .agg(F.sum(F.abs(F.col("y") - F.col("_prev"))), F.sum("y"))
                .first()
            )
            previous = values
            if change is not None and change < tolerance * size:
                break
    else:
        raise RuntimeError(f"ranks still change by more than {tolerance} after {max_rounds} rounds")
    total = values.agg(F.sum("y").alias("_total"))
    return values.crossJoin(F.broadcast(total)).select("vertex", (F.col("y") / F.col("_total")).alias("rank"))
