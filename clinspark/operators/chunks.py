"""Report texts exported in chunks: rebuild one report per run of chunks.

A run is a maximal sequence of consecutive chunks (in file order) sharing a
record number; a number that returns later starts a new run. A chunk starts
a run when the previous chunk of its file has another number (or there is
none); the running count of starts along the file is then both the run's
number and its grouping key. Both steps work in buckets of the position
(:mod:`clinspark.operators.ranking`), so neither a very large file nor a very
frequent record number is handled inside one task. Positions are unique within
a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.operators.ranking import DEFAULT_WIDTH, previous_within, running_within
from clinspark.operators.reports import frame_pipe


def assemble_reports(
    chunks: DataFrame,
    within: str = "file_name",
    key: str = "medipac_mrn",
    text: str = "note_text",
    ord: str = "chunk_no",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """One row per run: run_no, key, first and last position, chunk count and the joined text.

    The text joins the run's chunks in order with no separator, null as ''.
    A null key forms runs like any other value. ``width`` is the bucket
    width of the position used by the window steps.
    """
    # Runs are numbered from keys and positions alone; texts are then moved to their numbers and to their runs.
    rows = chunks.select(within, key, ord)
    prev = previous_within(rows, [within], [ord], [key], width=width)
    starts = (~F.col("_has_prev") | ~F.col(key).eqNullSafe(F.col(f"_prev_{key}"))).cast("long")
    numbered = running_within(prev.withColumn("_s", starts), [within], [ord], "run_no", weight=F.col("_s"), width=width)
    texts = chunks.select(F.col(within).alias("_within"), F.col(ord).alias("_ord"), F.coalesce(F.col(text), F.lit("")).alias("_t"))
    placed = numbered.join(texts, F.col(within).eqNullSafe(F.col("_within")) & (F.col(ord) == F.col("_ord")))
    runs = placed.groupBy(within, F.col("run_no").cast("int").alias("run_no")).agg(
        F.min_by(key, ord).alias(key),
        F.min(ord).alias("first_chunk"),
        F.max(ord).alias("last_chunk"),
        F.count(F.lit(1)).cast("int").alias("n_chunks"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col(ord), F.col("_t")))), lambda s: s["_t"]), "").alias("text"),
    )
    return runs.select(within, "run_no", key, "first_chunk", "last_chunk", "n_chunks", "text")


def frame_runs(runs: DataFrame, within: str = "file_name", key: str = "medipac_mrn") -> DataFrame:
    """Each run framed with a pipe-style header and terminated exactly once."""
    return runs.select(within, "run_no", key, frame_pipe(F.col(key), F.col("text")).alias("framed"))
