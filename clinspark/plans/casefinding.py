"""Casefinding over ``report_files`` and the registry extract ``abstracts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators import casefinding
from clinspark.operators.reports import cut_blocks, parse_blocks
from clinspark.sources.files import write_delimited
from clinspark.sources.tables import read_table


def casefinding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient with a pathology report, and what the registry holds of them."""
    parsed = parse_blocks(cut_blocks(read_table(spark, data_dir, "report_files").select("file_id", "raw_text")))
    return casefinding.find_cases(parsed, read_table(spark, data_dir, "abstracts"))


def write_missing_patients(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the patients with reports that the registry lacks as delimited text."""
    write_delimited(casefinding_job(spark, data_dir).filter("NOT in_registry").drop("in_registry", "first_dx"), out_dir)
