"""Where jobs keep their outputs and intermediate tables.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(or an explicit ``flightops.output.dir``), so outputs and lineage cuts survive the
loss of any executor. Only when neither is set, as in a local session, a fresh
temporary folder is taken and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "flightops.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only when none is set.

    A machine-local folder is only taken in local mode; on a cluster an unset
    ``spark.checkpoint.dir`` is an error, since executors could not share it.
    """
    sc = spark.sparkContext
    root = _conf(spark, "spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
        root = tempfile.mkdtemp(prefix="flightops-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    return _conf(spark, OUTPUT_DIR_KEY) or checkpoint_root(spark)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, unique to this call, under the output root."""
    return os.path.join(output_root(spark), "flightops", f"{name}-{uuid.uuid4().hex}")
