"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("airports", "carriers", "reasons", "flight_facts", "cancellations", "flight_legs")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("flightops-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flightops-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="flightops-test-")


def duck(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables in ``path`` registered under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con
