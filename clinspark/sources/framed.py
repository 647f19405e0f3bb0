"""Framed report files of any size, read in splits.

Spark cuts a large file into splits at line breaks, and each task cuts its
lines into pieces at the end markers. Whole blocks inside a split are ready
there. What stands before a split's first end marker belongs to a block that
began earlier, and what follows its last one to a block that goes on: only
these border pieces, two a split at most, are shuffled and joined. Block
numbers come from the number of blocks in each split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinspark.operators.joins import broadcast_if_small
from clinspark.operators.reports import END, judge_blocks
from clinspark.sources.scratch import stored

PIECES = "file string, split long, place long, number long, closed boolean, lines array<string>"
SCHEMA = pa.schema([
    ("file", pa.string()), ("split", pa.int64()), ("place", pa.int64()), ("number", pa.int64()), ("closed", pa.bool_()), ("lines", pa.list_(pa.string())),
])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines cut after every end marker. ``place`` counts a split's pieces from 0, ``number`` those after the first that aren't blank."""
    at, lines, place, number = None, [], 0, 0

    def piece(closed: bool) -> dict:
        return {"file": at[0], "split": at[1], "place": place, "number": number, "closed": closed, "lines": lines}

    for batch in batches:
        out = []
        for file, split, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (file, split) != at:
                if at:
                    out.append(piece(False))
                at, lines, place, number = (file, split), [], 0, 0
            lines.append(line.removesuffix("\r"))
            if lines[-1] == END:
                # A piece that ends with a marker is never blank.
                number += place > 0
                out.append(piece(True))
                lines, place = [], place + 1
        yield pa.RecordBatch.from_pylist(out, schema=SCHEMA)
    if at:
        yield pa.RecordBatch.from_pylist([piece(False)], schema=SCHEMA)


def read_report_blocks(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The blocks of all framed files under ``path``, as ``cut_blocks`` gives them for whole files.

    Returns ``file_id``, ``file_name``, ``block_no``, ``lines``, ``n_start``
    and ``accepted``. A line break at the end of a file makes no line. A
    block may span any number of splits; ``options`` go to the text reader.
    """
    lines = spark.read.options(**options).option("lineSep", "\n").text(path)
    located = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    pieces = stored(located.mapInArrow(_pieces, PIECES))
    whole = pieces.filter("closed AND place > 0")

    # Each split has one piece that ends what came before; the open ones before it belong to the same block.
    border = pieces.filter("place = 0 OR NOT closed")
    ended = F.sum(F.col("closed").cast("int")).over(Window.partitionBy("file").orderBy("split", "place").rowsBetween(Window.unboundedPreceding, -1))
    chained = border.withColumn("chain", F.coalesce(ended, F.lit(0)))
    parts = F.array_sort(F.collect_list(F.struct("split", "place", "lines")))
    joined = chained.groupBy("file", "chain").agg(
        F.max("split").alias("split"), F.bool_or("closed").alias("closed"), F.flatten(F.transform(parts, lambda p: p["lines"])).alias("lines")
    )
    joined = stored(joined.filter(F.exists("lines", lambda line: line.rlike(r"\S"))))

    # A block is numbered after those inside earlier splits and the joined ones that end no later than its own split.
    inside = whole.groupBy("file", "split").agg(F.count(F.lit(1)).alias("inside"))
    ending = joined.filter("closed").groupBy("file", "split").agg(F.count(F.lit(1)).alias("ending"))
    splits = pieces.select("file", "split").distinct().join(inside, ["file", "split"], "left").join(ending, ["file", "split"], "left").fillna(0)
    so_far = Window.partitionBy("file").orderBy("split")
    counts = splits.select("file", "split", "inside", (F.sum("inside").over(so_far) - F.col("inside") + F.sum("ending").over(so_far)).alias("before"))
    counts = broadcast_if_small(counts)
    own = whole.join(counts, ["file", "split"]).select("file", F.col("before") + F.col("number"), "lines")
    # An open block is what remains at the end of its file.
    last = F.when(F.col("closed"), F.col("before")).otherwise(F.col("before") + F.col("inside") + 1)
    both = own.toDF("file", "block_no", "lines").unionByName(joined.join(counts, ["file", "split"]).select("file", last.alias("block_no"), "lines"))
    name = F.element_at(F.split("file", "/"), -1)
    return judge_blocks(both.select(F.xxhash64("file").alias("file_id"), name.alias("file_name"), F.col("block_no").cast("int").alias("block_no"), "lines"))
