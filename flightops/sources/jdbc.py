"""Relational-database source.

Without partitioning options Spark reads a JDBC table through one connection in one
task. Given a numeric column, its bounds and a partition count, Spark splits the
read into ranged queries that run in parallel. The bounds only decide the stride:
the first range also takes values below the lower bound and NULLs, the last range
takes values above the upper bound, so every stored row comes back exactly once
whatever bounds or partition count are chosen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightops.schemas import TABLES


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect: a JDBC URL plus driver properties (user, password, driver)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RangePartitioning:
    """Parallel ranged read on a numeric column."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def quoted(table: str) -> str:
    """Double-quote a table name so case-sensitive names survive the database."""
    return table if table.startswith('"') else f'"{table}"'


def read_jdbc_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partitioning: RangePartitioning | None = None,
    schema: T.StructType | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC, optionally in parallel ranges of a numeric column.

    ``schema`` (by default the declared schema of ``table``, if it is one of the
    library's tables) is applied as column types with ``customSchema`` so the
    database's own types cannot drift into the reports.
    """
    declared = schema or TABLES.get(table)
    reader = spark.read.format("jdbc").option("url", conn.url).option("dbtable", quoted(table))
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in conn.properties.items():
        reader = reader.option(key, value)
    if declared is not None:
        reader = reader.option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in declared))
    if partitioning is not None:
        reader = (
            reader.option("partitionColumn", partitioning.column)
            .option("lowerBound", str(partitioning.lower_bound))
            .option("upperBound", str(partitioning.upper_bound))
            .option("numPartitions", str(partitioning.num_partitions))
        )
    df = reader.load()
    if declared is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared])
    return df
