"""Labelled text lines: one ``Row(name=value, ...)`` line per report row.

The line is built in the JVM with column expressions, so writing never moves rows
through Python. Format: columns in order, separated by comma and space; texts in
single quotes with a backslash before any quote or backslash inside; NULL as
``None``; integers plain; columns listed in ``decimals`` as ``Decimal('x.xx')``
with exactly that many places; other doubles in their shortest form.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def quote_text(c: Column) -> Column:
    """A string as a single-quoted literal, escaping backslashes and quotes."""
    escaped = F.regexp_replace(F.regexp_replace(c, r"\\", r"\\\\"), "'", r"\\'")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def _double_text(c: Column) -> Column:
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .otherwise(c.cast("string"))
    )


def _value_text(field: T.StructField, decimals: Mapping[str, int]) -> Column:
    c = F.col(field.name)
    dtype = field.dataType
    if field.name in decimals:
        fixed = c.cast(f"decimal(38,{decimals[field.name]})").cast("string")
        text = F.concat(F.lit("Decimal('"), fixed, F.lit("')"))
    elif isinstance(dtype, T.StringType):
        text = quote_text(c)
    elif isinstance(dtype, _INTEGRAL):
        text = c.cast("string")
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = _double_text(c)
    else:
        text = quote_text(c.cast("string"))
    return F.coalesce(text, F.lit("None"))


def labelled_lines(df: DataFrame, decimals: Mapping[str, int] | None = None) -> DataFrame:
    """One string column ``line`` holding each row as ``Row(name=value, ...)``."""
    decimals = decimals or {}
    parts: list[Column] = []
    for i, field in enumerate(df.schema.fields):
        prefix = ("" if i == 0 else ", ") + f"{field.name}="
        parts += [F.lit(prefix), _value_text(field, decimals)]
    return df.select(F.concat(F.lit("Row("), *parts, F.lit(")")).alias("line"))


def write_labelled_text(df: DataFrame, path: str, decimals: Mapping[str, int] | None = None) -> None:
    """Write ``df`` as labelled text lines to ``path``, failing if ``path`` exists."""
    labelled_lines(df, decimals).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text lines back as one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
