"""The shared folder for checkpoints and intermediate tables.

On a cluster this is ``spark.checkpoint.dir``, a folder every executor can
reach, so checkpoints and written intermediates survive lost executors. A
local-mode session without the setting (tests, a laptop) gets a fresh
temporary folder; a cluster session without it is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, also registered for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="clinspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def shared_dir(spark: SparkSession, name: str) -> str:
    """The folder ``name`` under the session's checkpoint folder."""
    return os.path.join(checkpoint_root(spark), name)


def _located(spark: SparkSession, path: str) -> tuple:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever store Spark reads it from."""
    store, location = _located(spark, path)
    return store.getFileStatus(location).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path`` in whatever store Spark reads it from."""
    store, location = _located(spark, path)
    return store.exists(location)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once: written to the shared folder as a table and read back."""
    path = shared_dir(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
