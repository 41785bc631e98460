"""Cut a DataFrame's lineage by writing it to the session's checkpoint folder.

The rows are written once as Parquet to a new folder under the checkpoint folder
(a shared file system on a cluster) and read back, so the plan before this point
runs exactly once and a lost executor costs a re-read, not a recomputation.
``DataFrame.checkpoint()`` would compute the plan twice (once for its eager count,
once to write the files) unless the rows were also cached.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from flightops.workspace import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the checkpoint folder and read back."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "materialized", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one computation, removed together when it is over.

    ``with Scratch(spark) as scratch:`` gives a folder of its own under the checkpoint
    folder. ``scratch.keep(df)`` writes ``df`` there and reads it back;
    ``scratch.drop(df)`` removes one such table before the end. Whatever must outlive
    the block has to be materialised outside it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = os.path.join(checkpoint_root(spark), "scratch", uuid.uuid4().hex)
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._delete(self.folder)

    def keep(self, df: DataFrame) -> DataFrame:
        path = os.path.join(self.folder, uuid.uuid4().hex)
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = (kept, path)
        return kept

    def drop(self, df: DataFrame) -> None:
        self._delete(self._paths.pop(id(df))[1])

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
