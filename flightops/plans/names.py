"""Give each name of the dimension tables one spelling.

Reports group by names, so a city stored as "Porto", "PORTO" and "Porto " makes three cities.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.joins import broadcast_if_small
from flightops.star import Star

#: The columns that hold names, each cleaned on its own.
NAME_COLUMNS = {
    "airports": ("airport_name", "city", "country"),
    "carriers": ("carrier_name", "country"),
    "reasons": ("reason",),
}


def name_spellings(star: Star) -> DataFrame:
    """Texts that cleaning changes: table, column, stored and clean text, and rows with the stored one.

    White space at the ends goes, and inner white space becomes one space. Of texts that
    then differ only in case, the one on most rows stands for all; among equals the last
    in code-point order, which prefers mixed case to capitals.
    """
    stored = reduce(
        DataFrame.unionByName,
        [
            star.table(table)
            .groupBy(F.col(column).alias("stored_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "stored_text", "rows")
            for table, columns in NAME_COLUMNS.items()
            for column in columns
        ],
    ).where("stored_text is not null")
    spaced = F.regexp_replace(F.regexp_replace("stored_text", r"(?U)\s+", " "), "^ | $", "")
    name = ["table_name", "column_name", F.lower("spaced")]
    per_spelling = Window.partitionBy(*name[:2], "spaced")
    ranked = stored.withColumn("spaced", spaced).withColumn("held_by", F.sum("rows").over(per_spelling))
    clean = F.max(F.struct("held_by", "spaced")).over(Window.partitionBy(*name))["spaced"]
    changed = ranked.withColumn("clean_text", clean).where("clean_text != stored_text")
    return changed.select("table_name", "column_name", "stored_text", "clean_text", "rows")


def with_clean_names(star: Star, spellings: DataFrame) -> dict[str, DataFrame]:
    """The dimension tables with every stored text replaced by its clean one; rows, ids and other columns stay."""
    tables = {}
    for table, columns in NAME_COLUMNS.items():
        df = star.table(table)
        for column in columns:
            own = spellings.where((F.col("table_name") == table) & (F.col("column_name") == column))
            own = broadcast_if_small(own.select(F.col("stored_text").alias("_stored"), F.col("clean_text").alias("_clean")))
            joined = df.join(own, df[column] == own["_stored"], "left")
            df = joined.withColumn(column, F.coalesce("_clean", column)).select(*df.columns)
        tables[table] = df
    return tables
