"""Clinical case jobs over ``case_xml`` (manifest entries, XML documents, pathology reports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.columns import strip_non_ascii as strip_col
from clinspark.operators import clinical_xml as cx
from clinspark.operators import records
from clinspark.sources import batches
from clinspark.sources.files import write_delimited, write_documents
from clinspark.sources.scratch import checkpoint_root
from clinspark.sources.tables import read_table


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_xml")


def flatten_clinical_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per XML element with text, and one error row per document that fails to parse."""
    return cx.flatten_clinical_xml(_cases(spark, data_dir))


def pivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per (document, tag), the last repeated value winning."""
    return cx.pivot_fields(flatten_clinical_xml(spark, data_dir))


def manifest_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load status of every manifest entry that names an XML file."""
    cases = _cases(spark, data_dir)
    return cx.load_status(cases, cx.flatten_clinical_xml(cases))


def tag_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient barcode as SSN with the cohort's disease as tag."""
    cases = _cases(spark, data_dir)
    return cx.tag_cohort(cx.pivot_fields(cx.flatten_clinical_xml(cases)), cases)


def clinical_xml_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows of manifest-listed XML: (SSN, field, value, cohort_tag)."""
    cases = _cases(spark, data_dir).filter(F.col("manifest_name").contains(".xml"))
    return cx.cohort_export(cx.pivot_fields(cx.flatten_clinical_xml(cases)), cases).drop("doc_id")


def attach_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient document, the first report file named after its barcode."""
    cases = _cases(spark, data_dir)
    patients = cx.barcodes(cx.pivot_fields(cx.flatten_clinical_xml(cases)))
    return cx.attach_reports(patients, cases).select("doc_id", "barcode", "report_name")


def extract_element_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and definition in every stored data-element document."""
    return cx.extract_element_metadata(read_table(spark, data_dir, "element_docs"))


def data_element_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical XML fields with the label and definition of their data element."""
    fields = flatten_clinical_xml(spark, data_dir).filter(F.col("error").isNull())
    elements = cx.latest_metadata(extract_element_metadata(spark, data_dir))
    return cx.enrich_data_elements(fields, elements).select("doc_id", "pos", "tag", "value", "cde", "label", "definition")


def clinical_config_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loader configuration rows for the exported fields of every manifest-listed XML document."""
    cases = _cases(spark, data_dir).filter(F.col("manifest_name").contains(".xml"))
    return cx.loader_config(cx.flatten_clinical_xml(cases), cx.latest_metadata(extract_element_metadata(spark, data_dir)))


def write_clinical_config(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the loader configuration as delimited text and return the manifest entries that failed to load.

    The flattened fields are checkpointed, so that every document is parsed once.
    """
    cases = _cases(spark, data_dir).filter(F.col("manifest_name").contains(".xml"))
    checkpoint_root(spark)
    fields = cx.flatten_clinical_xml(cases).checkpoint(eager=True)
    write_delimited(cx.loader_config(fields, cx.latest_metadata(extract_element_metadata(spark, data_dir))), out_dir)
    return cx.load_status(cases, fields).filter(F.col("status") != "loaded")


def write_cohort_files(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one wide delimited file set per disease and return the manifest entries that failed to load.

    ``<out_dir>/<disease>`` has SSN first, one column per field found in
    that disease's documents (sorted by name) and the disease as ``tag``
    last. Of documents that share a barcode, the smallest id's value counts.
    The flattened fields are checkpointed once, so the documents are parsed
    once for all diseases. The field lists brought to the driver are element
    names, bounded by the XML schema, not by the number of documents.
    """
    cases = _cases(spark, data_dir).filter(F.col("manifest_name").contains(".xml"))
    checkpoint_root(spark)
    fields = cx.flatten_clinical_xml(cases).checkpoint(eager=True)
    export = cx.cohort_export(cx.pivot_fields(fields), cases)
    by_disease: dict[str, list[str]] = {}
    for r in export.select("cohort_tag", "field").distinct().collect():
        by_disease.setdefault(r["cohort_tag"], []).append(r["field"])
    for disease, names in sorted(by_disease.items()):
        names = sorted(names)
        clash = {"SSN", "tag"} & set(names)
        if clash:
            raise ValueError(f"fields {sorted(clash)} of {disease!r} clash with the export's own columns")
        wide = export.filter(F.col("cohort_tag") == disease).groupBy("SSN").pivot("field", names).agg(F.min_by("value", "doc_id"))
        write_delimited(wide.select("SSN", *names, F.lit(disease).alias("tag")), f"{out_dir}/{disease}")
    return cx.load_status(cases, fields).filter(F.col("status") != "loaded")


def observation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """HL7 OBX segments, one per non-empty report line."""
    return cx.observation_segments(_cases(spark, data_dir))


def hl7_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HL7 ORU^R01 message per patient."""
    cases = _cases(spark, data_dir)
    return cx.hl7_messages(cx.pivot_fields(cx.flatten_clinical_xml(cases)), cases)


def line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines with their word counts."""
    return cx.line_records(_cases(spark, data_dir))


def write_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report texts to write as one named document each."""
    return cx.report_documents(_cases(spark, data_dir))


def write_reports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every pathology report text under its name."""
    write_documents(write_report_documents(spark, data_dir), out_dir)


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report texts with every non-ASCII character deleted."""
    return _cases(spark, data_dir).select("doc_id", strip_col("report_text").alias("report_text"))


def changed_texts(texts: DataFrame) -> DataFrame:
    """(``doc_id``, ``report_text``) of the texts that lose characters when non-ASCII ones are deleted."""
    cleaned = strip_col("report_text")
    return texts.filter(~cleaned.eqNullSafe(F.col("report_text"))).select("doc_id", cleaned.alias("report_text"))


def cleaned_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored (doc_id, report_text) table after the cleaned texts are upserted by key."""
    target = _cases(spark, data_dir).select("doc_id", "report_text")
    return records.upsert_by_key(target, changed_texts(target), "doc_id", insert=False)


def clean_stored_texts(spark: SparkSession, table_dir: str) -> None:
    """Clean a keyed text table in place; only its buckets with changed texts are written anew."""
    batches.upsert_rows(changed_texts(batches.read_keyed_table(spark, table_dir)), "doc_id", table_dir)


def write_cleaned_texts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the cleaned text table; cleaning what was written changes nothing."""
    cleaned_text_table(spark, data_dir).write.parquet(out_dir)


def clean_text_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose text changes when non-ASCII characters are stripped, with old and new text."""
    target = _cases(spark, data_dir).select("doc_id", F.col("report_text").alias("old_text"))
    return target.select("doc_id", "old_text", strip_col("old_text").alias("new_text")).filter(
        ~F.col("new_text").eqNullSafe(F.col("old_text"))
    )


OBSERVATION_SEGMENTS_SQL = """
WITH l AS (
  SELECT doc_id, unnest(list_filter(string_split(report_text, chr(10)), lambda x: x <> '')) AS line,
         unnest(generate_series(1, len(list_filter(string_split(report_text, chr(10)), lambda x: x <> '')))) AS seq
  FROM case_xml WHERE report_text IS NOT NULL)
SELECT doc_id, CAST(seq AS INT) AS seq,
       'OBX|' || seq || '||DIAGNOSIS:^PATHOLOGY||'
         || replace(replace(replace(replace(replace(line, '\\', '\\E\\'), '|', '\\F\\'), '^', '\\S\\'), '&', '\\T\\'), '~', '\\R\\')
         || '||||||F|||201801090940' AS segment
FROM l
"""

WRITE_REPORT_DOCUMENTS_SQL = """
SELECT report_name AS name, report_text AS text, CAST(length(report_text) AS INT) AS n_chars
FROM case_xml WHERE report_name IS NOT NULL AND report_text IS NOT NULL
"""

STRIP_NON_ASCII_SQL = """
SELECT doc_id, regexp_replace(report_text, '[^\\x00-\\x7F]', '', 'g') AS report_text FROM case_xml
"""

CLEAN_TEXT_UPSERT_JOB_SQL = """
SELECT doc_id, report_text AS old_text, regexp_replace(report_text, '[^\\x00-\\x7F]', '', 'g') AS new_text
FROM case_xml
WHERE report_text IS NOT NULL AND regexp_replace(report_text, '[^\\x00-\\x7F]', '', 'g') <> report_text
"""
