"""Note transfer jobs over ``note_chunks`` (report text exported in chunks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import chunks
from clinspark.sources.tables import read_table


def assemble_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report texts rebuilt from runs of consecutive chunks of one record number."""
    return chunks.assemble_reports(read_table(spark, data_dir, "note_chunks"))


def assemble_epic_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt reports framed with a pipe-style header, ready to write per input file."""
    return chunks.frame_runs(assemble_reports(spark, data_dir))


def write_framed_runs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the framed reports of each input file under ``<out_dir>/file_name=<name>/``, runs in order.

    Rows are range-partitioned on (file, run) and sorted within each task,
    so a large file is written by several tasks and reading a folder's part
    files in name order gives its runs in order.
    """
    framed = assemble_epic_reports_job(spark, data_dir)
    # Each framed report ends with a line break, which the text writer adds back.
    value = F.regexp_replace(F.col("framed"), r"\n\z", "")
    (
        framed.repartitionByRange("file_name", "run_no")
        .sortWithinPartitions("file_name", "run_no")
        .select("file_name", value.alias("value"))
        .write.partitionBy("file_name")
        .text(out_dir)
    )


_RUNS = """
  o AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY chunk_no)
                  - row_number() OVER (PARTITION BY file_name, medipac_mrn ORDER BY chunk_no) AS island
        FROM note_chunks),
  r AS (SELECT file_name, medipac_mrn, min(chunk_no) AS first_chunk, max(chunk_no) AS last_chunk,
               CAST(count(*) AS INT) AS n_chunks,
               string_agg(coalesce(note_text, ''), '' ORDER BY chunk_no) AS text
        FROM o GROUP BY file_name, medipac_mrn, island)
"""

ASSEMBLE_REPORTS_SQL = f"""WITH {_RUNS}
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY first_chunk) AS INT) AS run_no,
       medipac_mrn, first_chunk, last_chunk, n_chunks, coalesce(text, '') AS text
FROM r
"""

ASSEMBLE_EPIC_REPORTS_JOB_SQL = f"""WITH {_RUNS}
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY first_chunk) AS INT) AS run_no,
       medipac_mrn,
       'S_O_H' || chr(10) || '|' || coalesce(medipac_mrn, '') || repeat('|', 66) || chr(10) || 'E_O_H' || chr(10)
         || coalesce(text, '') || chr(10) || 'E_O_R' || chr(10) AS framed
FROM r
"""
