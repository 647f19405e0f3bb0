"""A warehouse table loaded batch by batch, in which every batch is stored once however often it is loaded.

A load writes its rows and the list of its batches to new folders and then,
as its last step, one row to the table of commits. Readers take each batch
from its latest committed load. So a load that stops part-way is as if it had
not begun, a repeated load replaces its batches and no others, and nothing is
deleted or overwritten in place. One load runs at a time.

Layout under the table's folder: ``rows/load=<id>``, ``batches/load=<id>``,
``commits`` (``load``, ``number``).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators.joins import broadcast_if_small
from clinspark.operators.records import upsert_by_key
from clinspark.sources.scratch import exists

ROWS, BATCHES, COMMITS = "rows", "batches", "commits"


def commits(spark: SparkSession, folder: str) -> DataFrame:
    """Finished loads (``load``, ``number``), the latest with the largest number."""
    path, schema = os.path.join(folder, COMMITS), "load string, number long"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def stage(rows: DataFrame, batches: DataFrame, folder: str, by: Sequence[str] = ()) -> str:
    """Write the rows (in folders ``by`` some columns) and the batches of a load and return its id.

    Nothing changes for readers before ``commit``.
    """
    load = uuid.uuid4().hex
    rows.write.partitionBy(*by).parquet(os.path.join(folder, ROWS, f"load={load}"))
    batches.distinct().write.parquet(os.path.join(folder, BATCHES, f"load={load}"))
    return load


def commit(spark: SparkSession, folder: str, load: str) -> None:
    """Put a staged load in place, with one small file."""
    number = (commits(spark, folder).agg(F.max("number")).first()[0] or 0) + 1
    done = spark.createDataFrame([(load, number)], "load string, number long")
    done.coalesce(1).write.mode("append").parquet(os.path.join(folder, COMMITS))


def load_batches(rows: DataFrame, batches: DataFrame, folder: str) -> None:
    """Replace what the table in ``folder`` holds of ``batches`` (one column, also in ``rows``) by ``rows``.

    Batches without rows are stored as empty ones. Rows of other batches
    than those listed are not read back.
    """
    commit(rows.sparkSession, folder, stage(rows, batches, folder))


def latest_loads(spark: SparkSession, folder: str, batch: str) -> DataFrame:
    """Each stored batch with the load that holds it."""
    stored = spark.read.parquet(os.path.join(folder, BATCHES)).join(F.broadcast(commits(spark, folder)), "load")
    return stored.groupBy(batch).agg(F.max_by("load", "number").alias("load"))


def read_batches(spark: SparkSession, folder: str, batch: str) -> DataFrame:
    """The table's rows, each batch as it was loaded last."""
    rows = spark.read.parquet(os.path.join(folder, ROWS))
    return rows.join(broadcast_if_small(latest_loads(spark, folder, batch)), ["load", batch], "left_semi").drop("load")


BUCKET = "bucket"


def _bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def _load_buckets(rows: DataFrame, numbers: DataFrame, folder: str) -> None:
    # A bucket's rows meet in one task, so that each load writes one file a bucket.
    commit(rows.sparkSession, folder, stage(rows.repartition(BUCKET), numbers, folder, by=[BUCKET]))


def create_keyed_table(rows: DataFrame, key: str, folder: str, buckets: int = 256) -> None:
    """Store ``rows`` as a table that ``upsert_rows`` can change, in ``buckets`` parts by a hash of ``key``.

    An upsert rewrites the parts that it touches: choose as many as give
    parts of a few hundred megabytes.
    """
    numbers = rows.sparkSession.range(buckets).select(F.col("id").cast("int").alias(BUCKET))
    _load_buckets(_bucketed(rows, key, buckets), numbers, folder)


def read_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a keyed table as of its last finished change."""
    return read_batches(spark, folder, BUCKET).drop(BUCKET)


def upsert_rows(updates: DataFrame, key: str, folder: str, ord: str | None = None, insert: bool = False) -> None:
    """Replace rows of a keyed table by ``updates``, the last by ``ord`` winning; without ``insert`` new keys are ignored.

    Only buckets that hold one of the keys are written anew, and a change
    that stops part-way leaves the table as it was.
    """
    spark = updates.sparkSession
    buckets = latest_loads(spark, folder, BUCKET).count()
    touched = F.broadcast(_bucketed(updates, key, buckets).select(BUCKET).distinct())  # at most one row a bucket
    current = read_batches(spark, folder, BUCKET).join(touched, BUCKET, "left_semi").drop(BUCKET)
    _load_buckets(_bucketed(upsert_by_key(current, updates, key, ord, insert), key, buckets), touched, folder)
