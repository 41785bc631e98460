"""Readers: Parquet files and JDBC tables, always with declared schemas."""

from flightops.sources.files import read_table, register_tables, table_path
from flightops.sources.jdbc import JdbcConnection, RangePartitioning, read_jdbc_table

__all__ = [
    "JdbcConnection",
    "RangePartitioning",
    "read_jdbc_table",
    "read_table",
    "register_tables",
    "table_path",
]
