"""Incremental search-index load: framed report files in, bulk index actions out.

A Structured Streaming query over a folder of report tables (Parquet rows
of ``file_id, raw_text``). Each micro-batch cuts and parses its files and
appends the bulk lines of its index actions to a file sink; progress lives in a checkpoint,
so a restart takes only files that arrived since, and the file sink's
commit log keeps every action exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clinspark.operators import reports
from clinspark.sources.bulk import bulk_lines, read_bulk

REPORT_FILE_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("file_name", StringType()), StructField("raw_text", StringType())]
)


def actions_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Streaming index actions from report tables arriving in the folder ``source``.

    ``glob`` limits the files taken (for a folder shared with other tables).
    """
    reader = spark.readStream.schema(REPORT_FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source).select("file_id", "raw_text")
    docs = reports.report_documents(reports.parse_blocks(reports.cut_blocks(files)))
    return reports.bulk_actions(docs)


def run_index_load(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> None:
    """Process everything that has arrived, then stop (``availableNow``); safe to rerun."""
    query = (
        bulk_lines(actions_stream(spark, source, max_files_per_trigger, glob))
        .writeStream.format("text")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_index_actions(spark: SparkSession, sink: str) -> DataFrame:
    """The actions the sink holds (only committed files are read)."""
    return read_bulk(spark, sink)
