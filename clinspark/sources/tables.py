"""Access to the Parquet tables a job reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<dir>/<name>.parquet``).

    Parquet keeps column pruning and predicate pushdown available to every
    job built on top of the returned frame.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
