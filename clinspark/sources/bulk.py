"""Search-index bulk files: an action line and a source line per record, in bounded files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ACTION_START = '{"index":{'


def bulk_lines(actions: DataFrame) -> DataFrame:
    """Each action as two JSON lines in one text value: the index action, then the document."""
    action = F.to_json(F.struct(F.struct(F.col("_index"), F.col("_type"), F.col("_id")).alias("index")))
    return actions.select(F.concat(action, F.lit("\n"), F.col("source")).alias("value"))


def read_bulk(spark: SparkSession, path: str) -> DataFrame:
    """The actions that bulk files hold: ``_index``, ``_type``, ``_id`` and ``source``."""
    # A record is two lines, and only a record's first line begins with an index action.
    records = spark.read.option("lineSep", "\n" + ACTION_START).text(path)
    whole = F.regexp_replace(F.regexp_replace("value", r"\n\z", ""), "^" + re.escape(ACTION_START), "")
    action = F.from_json(F.concat(F.lit(ACTION_START), F.substring_index(whole, "\n", 1)), "index struct<_index string, _type string, _id string>")
    return records.select(action.alias("action"), F.substring_index(whole, "\n", -1).alias("source")).select("action.index.*", "source")


def write_bulk(actions: DataFrame, path: str, batch_size: int = 10_000, mode: str = "error") -> None:
    """Write every action, at most ``batch_size`` records per file; the last partial batch included."""
    bulk_lines(actions).write.mode(mode).option("maxRecordsPerFile", batch_size).text(path)
