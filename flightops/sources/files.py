"""Parquet sources with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightops.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table from ``<folder>/<name>.parquet`` with its declared schema.

    The schema is passed to the reader, never inferred; column pruning and filter
    pushdown still reach the Parquet scan.
    """
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where a stream finds the files of table ``name``: a folder and a pattern of file names.

    A table is either one file in ``folder`` or a folder of part files that keeps growing.
    """
    path = table_path(folder, name)
    return (path, "*.parquet") if is_folder(spark, path) else (folder, f"{name}.parquet")


def register_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Expose each DataFrame to SQL under its name, replacing an earlier view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
