"""Search-index loads from stored envelopes (``search_envelopes``, in load order ``envelope_no``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators import envelopes
from clinspark.sources.bulk import write_bulk
from clinspark.sources.tables import read_table


def read_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope entry with its subject, as JSON text."""
    return envelopes.envelope_entries(read_table(spark, data_dir, "search_envelopes"))


def envelope_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index after all envelopes are loaded: one document per subject, the last one."""
    return envelopes.final_documents(read_json_envelope(spark, data_dir))


def write_envelope_index(spark: SparkSession, data_dir: str, out_dir: str, batch_size: int = 20_000) -> DataFrame:
    """Write the index as bulk files of at most ``batch_size`` documents; return what could not be loaded and why."""
    write_bulk(envelope_index_job(spark, data_dir), out_dir, batch_size)
    return envelopes.unloadable(read_table(spark, data_dir, "search_envelopes"))


def search_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field value of the search index's documents, one row each."""
    return envelopes.document_fields(envelope_index_job(spark, data_dir))


def write_document_fields(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the field values as Parquet; return the envelopes that are not valid JSON."""
    search_document_fields(spark, data_dir).write.parquet(out_dir)
    return envelopes.unloadable(read_table(spark, data_dir, "search_envelopes")).filter("entry_no IS NULL").select("envelope_no", "reason")
