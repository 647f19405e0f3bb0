"""Search index kept at its final state while envelopes arrive, in any order.

Envelopes say by their number which entry of a subject is the last one; an
older envelope may still arrive later. A streaming aggregation holds the last
entry of every subject as keyed state. Each micro-batch appends the subjects
that it touched, with the position of their entry, to a table of changes, and
the index is the last change of each subject. A batch that is repeated after a
stop appends the same changes once more, which alters nothing, so a restart
neither loses nor doubles a document and no file is ever replaced.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import envelopes

STORED_ENVELOPES = "envelope_no long, file_name string, envelope string"
POSITION = ["envelope_no", "entry_no"]
CHANGES, REJECTED = "changes", "rejected"


def arriving_envelopes(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Envelope tables as they arrive in the folder ``source``; ``glob`` limits the files taken."""
    reader = spark.readStream.schema(STORED_ENVELOPES)
    for name, value in (("pathGlobFilter", glob), ("maxFilesPerTrigger", max_files_per_trigger)):
        if value:
            reader = reader.option(name, value)
    return reader.parquet(source)


def last_entries(arrived: DataFrame) -> DataFrame:
    """The last entry of each subject so far, as keyed state over all micro-batches."""
    named = envelopes.envelope_entries(arrived).filter("subject != ''")
    last = named.groupBy("subject").agg(F.max_by(F.struct(*POSITION, "entry"), F.struct(*POSITION)).alias("last"))
    return last.select("subject", "last.*")


def run_envelope_load(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> None:
    """Load every envelope that has arrived into the index under ``out_dir``, then stop; safe to stop and to run again.

    Envelopes that are not valid JSON and entries without a subject are
    listed (``rejected_envelopes``) and don't stop the load.
    """
    arrived = arriving_envelopes(spark, source, max_files_per_trigger, glob)

    def append(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(os.path.join(out_dir, CHANGES))

    def run(stream: DataFrame, mode: str, name: str, target: Callable) -> None:
        writer = stream.writeStream.outputMode(mode).option("checkpointLocation", os.path.join(checkpoint, name)).trigger(availableNow=True)
        target(writer).awaitTermination()

    run(last_entries(arrived), "update", CHANGES, lambda writer: writer.foreachBatch(append).start())
    rejected = os.path.join(out_dir, REJECTED)
    run(envelopes.unloadable(arrived), "append", REJECTED, lambda writer: writer.format("parquet").start(rejected))


def current_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """The search index as loaded so far: one document per subject."""
    schema = "subject string, envelope_no long, entry_no int, entry string"
    return envelopes.final_documents(spark.read.schema(schema).parquet(os.path.join(out_dir, CHANGES)))


def rejected_envelopes(spark: SparkSession, out_dir: str) -> DataFrame:
    """What could not be loaded, and why; an envelope that arrived twice is listed once."""
    return spark.read.parquet(os.path.join(out_dir, REJECTED)).distinct()
