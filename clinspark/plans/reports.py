"""Pathology report jobs over ``report_files`` (one framed text file per row).

Blocks are cut and parsed once per job; every job below starts from the
accepted blocks and their parsed header map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import reports
from clinspark.sources.tables import read_table

METADATA_ATTRIBUTES = ["patientid", "recordtype", "subtype", "facility", "principaldate"]
HEADER_CHANGES = {"facility": "FAC000", "source": "registry"}


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files").select("file_id", "raw_text")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_blocks(reports.cut_blocks(_files(spark, data_dir)))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report document per accepted block."""
    return reports.report_documents(_parsed(spark, data_dir))


def framed_report_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank block of every file, flagged accepted or not."""
    blocks = reports.cut_blocks(_files(spark, data_dir))
    return blocks.select("file_id", "block_no", "accepted", "n_start")


def quarantined_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks whose markers do not balance, with file, position, start-marker count and text.

    These are the pieces the report reader rejects; keeping them whole
    lets a person see exactly what was not loaded.
    """
    return _rejected(reports.cut_blocks(_files(spark, data_dir)))


def _rejected(blocks: DataFrame) -> DataFrame:
    return blocks.filter(~F.col("accepted")).select(
        "file_id", "block_no", "n_start", F.array_join("lines", "\n").alias("text")
    )


def parse_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header attributes of accepted blocks as (name, value) rows."""
    parsed = _parsed(spark, data_dir)
    return parsed.select("file_id", "block_no", F.explode("headers").alias("name", "value"))


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors and defaulted subtype and facility per report."""
    v = reports.with_validation(_parsed(spark, data_dir))
    return v.select("file_id", "block_no", "errors", "subtype", "facility")


def parse_report_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO date and time of each report."""
    return reports.report_datetime(_parsed(spark, data_dir))


def report_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents with their validation errors, ready to write as JSON."""
    return documents(spark, data_dir)


def report_headers_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers-only export: patient, subtype and record type per report."""
    return documents(spark, data_dir).select("file_id", "block_no", "patient_id", "rsub_type", "rtype")


def infer_record_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record type implied by each report's checksum."""
    return reports.infer_record_type(_parsed(spark, data_dir))


def scrub_patient_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-token main patient identifiers cut to their first token."""
    return reports.scrub_patient_identifier(_parsed(spark, data_dir))


def audit_frame_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker lines that break the start/end alternation."""
    return reports.audit_frame_markers(_files(spark, data_dir))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports sharing their checksum with another report."""
    return reports.duplicate_reports(_parsed(spark, data_dir), "checksum")


def attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patient ids and the distinct record types over all reports."""
    return reports.attribute_cardinality(_parsed(spark, data_dir), "patientid")


def check_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum uniqueness and report count of the batch."""
    return reports.check_batch(_parsed(spark, data_dir))


def edit_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header maps with the standard changes applied."""
    return reports.edit_report_headers(_parsed(spark, data_dir), HEADER_CHANGES)


def select_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose checksum is in a request set.

    The request set here is every checksum that starts with 'SP' together
    with one value no report holds, derived from the same files by Spark,
    so the job runs over the whole table and nothing passes through the
    driver.
    """
    parsed = _parsed(spark, data_dir)
    wanted = (
        parsed.select(reports.header("checksum").alias("v"))
        .filter(F.col("v").startswith("SP"))
        .unionByName(spark.createDataFrame([("NO-SUCH-CHECKSUM",)], "v string"))
    )
    return reports.select_reports(parsed, wanted, on="checksum")


def new_report_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header metadata triples not yet stored (nothing stored yet)."""
    return reports.new_report_metadata(_parsed(spark, data_dir), METADATA_ATTRIBUTES, existing=None)


def frame_reports_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reports rendered back to framed text."""
    parsed = reports.with_validation(_parsed(spark, data_dir))
    ok = parsed.filter(F.size("errors") == 0)
    return reports.frame_tab(ok)


def report_index_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk search-index actions, one per report document."""
    return reports.bulk_actions(documents(spark, data_dir))


def filter_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents whose record type is SP."""
    out = reports.filter_documents(documents(spark, data_dir), "rtype", ["SP"])
    return out.select("file_id", "block_no", "report_id", "rtype")


def write_report_json(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Write report documents as JSON and quarantine rejected blocks; return row counts per output.

    ``<out_dir>/documents`` holds one JSON object per accepted report (null
    fields omitted). ``<out_dir>/quarantine`` holds every block whose
    markers do not balance, with its file, position and text, so nothing
    read is lost silently. In strict mode the run fails before writing when
    any report has validation errors.
    """
    files = _files(spark, data_dir)
    blocks = reports.cut_blocks(files)
    docs = reports.report_documents(reports.parse_blocks(blocks))
    if strict:
        reports.raise_on_errors(docs)
    rejected = _rejected(blocks)
    docs_path, quarantine_path = f"{out_dir}/documents", f"{out_dir}/quarantine"
    docs.write.json(docs_path)
    rejected.write.json(quarantine_path)
    counts = [
        spark.read.schema(df.schema).json(path).groupBy().count().select(F.lit(name).alias("output"), F.col("count").alias("rows"))
        for name, df, path in (("documents", docs, docs_path), ("quarantine", rejected, quarantine_path))
    ]
    return counts[0].unionByName(counts[1])
