"""Streaming jobs over ``report_files`` and ``search_envelopes``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from clinspark.sources.scratch import is_folder, shared_dir
from clinspark.streaming import envelope_stream, index_stream


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter by which a stream reads a table, be it a folder of part files or a single file."""
    table = os.path.join(data_dir, f"{name}.parquet")
    return (table, None) if is_folder(spark, table) else (data_dir, f"{name}.parquet")


def report_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk index actions produced by the incremental load over the report files.

    The stream reads the ``report_files.parquet`` table from ``data_dir``, a
    folder of part files or a single file, writes actions under a new folder of the session's checkpoint directory, runs
    once more to show that a restart adds nothing, and returns what the
    sink holds.
    """
    run = shared_dir(spark, f"index-stream-{uuid.uuid4().hex}")
    sink, checkpoint = os.path.join(run, "actions"), os.path.join(run, "checkpoint")
    source, glob = stream_source(spark, data_dir, "report_files")
    for _ in range(2):
        index_stream.run_index_load(spark, source, sink, checkpoint, glob=glob)
    return index_stream.read_index_actions(spark, sink)


def envelope_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index after the envelopes arrived as a stream, file by file, with a stop and a restart."""
    run = shared_dir(spark, f"envelope-stream-{uuid.uuid4().hex}")
    index, checkpoint = os.path.join(run, "index"), os.path.join(run, "checkpoint")
    source, glob = stream_source(spark, data_dir, "search_envelopes")
    for _ in range(2):
        envelope_stream.run_envelope_load(spark, source, index, checkpoint, glob=glob)
    return envelope_stream.current_index(spark, index)
