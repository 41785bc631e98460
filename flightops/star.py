"""The star schema the reports read: two fact tables and three dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators.joins import DEFAULT_BROADCAST_ROWS, dimensions_within
from flightops.schemas import STAR_TABLES
from flightops.sources.files import read_table

DIMENSIONS = ("airports", "carriers", "reasons")


class Star:
    """Five DataFrames: ``flight_facts`` and ``cancellations`` plus the airport, carrier
    and reason dimensions, opened on first use.

    ``dim(name, *cols)`` hands out a projection of a dimension, marked for broadcast
    once the dimension's row count has been checked against ``broadcast_rows``; one
    small job checks all three dimensions the first time any is needed. Beyond the
    bound the join is left to Spark (sort-merge, re-planned at run time by AQE).
    """

    def __init__(
        self,
        tables: dict[str, DataFrame | Callable[[], DataFrame]],
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ) -> None:
        missing = set(STAR_TABLES) - set(tables)
        if missing:
            raise ValueError(f"star tables missing: {sorted(missing)}")
        self._sources = dict(tables)
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        self.broadcast_rows = broadcast_rows

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source if isinstance(source, DataFrame) else source()
        return self._frames[name]

    @property
    def airports(self) -> DataFrame:
        return self.table("airports")

    @property
    def carriers(self) -> DataFrame:
        return self.table("carriers")

    @property
    def reasons(self) -> DataFrame:
        return self.table("reasons")

    @property
    def flight_facts(self) -> DataFrame:
        return self.table("flight_facts")

    @property
    def cancellations(self) -> DataFrame:
        return self.table("cancellations")

    def is_small(self, name: str) -> bool:
        if name not in self._small:
            unknown = {d: self.table(d) for d in DIMENSIONS if d not in self._small}
            self._small.update(dimensions_within(self.broadcast_rows, **unknown))
        return self._small[name]

    def dim(self, name: str, *cols: Column | str) -> DataFrame:
        df = self.table(name)
        if cols:
            df = df.select(*cols)
        return F.broadcast(df) if self.is_small(name) else df

    def replaced(self, **tables: DataFrame) -> Star:
        """This star with other tables in place of those named; what is known of the dimensions stays."""
        self.is_small(DIMENSIONS[0])
        other = Star({**self._sources, **self._frames, **tables}, self.broadcast_rows)
        other._small.update({name: small for name, small in self._small.items() if name not in tables})
        return other

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}


def load_star(spark: SparkSession, folder: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> Star:
    """The five star tables of ``folder``, each read with its declared schema when first used."""

    def reader(name: str) -> Callable[[], DataFrame]:
        return lambda: read_table(spark, folder, name)

    return Star({name: reader(name) for name in STAR_TABLES}, broadcast_rows)


def star_from_frames(
    airports: DataFrame,
    carriers: DataFrame,
    reasons: DataFrame,
    flight_facts: DataFrame,
    cancellations: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> Star:
    """Build a star from DataFrames obtained elsewhere (JDBC, a fact build, tests)."""
    tables = {
        "airports": airports,
        "carriers": carriers,
        "reasons": reasons,
        "flight_facts": flight_facts,
        "cancellations": cancellations,
    }
    return Star(tables, broadcast_rows)
