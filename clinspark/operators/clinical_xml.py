"""Clinical XML cases: flatten per-patient XML, pivot per document, build HL7 messages.

Flattening needs namespace prefixes (``admin``, ``nte``, ``<disease>_nte``
elements are skipped), which Spark's XML functions do not expose, so it is
the one step that runs Python on the executors: an Arrow UDF over batches of
documents using the standard library's expat parser.
Everything after it is built-in Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from clinspark.functions.columns import hl7_escape, non_empty_lines, stem
from clinspark.operators.joins import broadcast_if_small

FIELD_SCHEMA = "array<struct<pos:int,tag:string,value:string,cde:string,error:string>>"
FIELD_TYPE = pa.list_(pa.struct([("pos", pa.int32()), *[(name, pa.string()) for name in ("tag", "value", "cde", "error")]]))
METADATA_TYPE = pa.struct([("label", pa.string()), ("definition", pa.string())])
PARSE_ERROR = "parse_error"
#: Documents whose fields are Python objects at the same time; those of the rest of a batch are Arrow data.
SLICE_ROWS = 100


def flatten_document(xml: str, disease: str | None) -> list[dict]:
    """Elements with their own text, in document order, as (pos, tag, value, cde, error) dicts.

    Skips the root, the root's ``patient`` child and elements whose prefix
    is ``admin``, ``nte`` or ``<disease>_nte``; children of a skipped
    element in another namespace still count. A document that is not
    well-formed, or uses an undeclared prefix, gives one error entry.
    """
    skipped_prefixes = {"admin", "nte", f"{disease}_nte"}
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.namespace_prefixes = True
    stack: list[dict] = []
    found: list[dict] = []

    def start(name, attrs):
        parts = name.split(" ")
        local = parts[1] if len(parts) >= 2 else parts[0]
        prefix = parts[2] if len(parts) == 3 else None
        if stack:
            stack[-1]["open"] = False
        depth = len(stack)
        skip = depth == 0 or (depth == 1 and local == "patient") or (prefix in skipped_prefixes)
        node = {"local": local, "cde": attrs.get("cde"), "text": [], "open": True, "skip": skip}
        stack.append(node)
        if not skip:
            found.append(node)

    def end(_name):
        stack.pop()

    def chars(data):
        if stack and stack[-1]["open"]:
            stack[-1]["text"].append(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return [{"pos": 0, "tag": None, "value": None, "cde": None, "error": PARSE_ERROR}]
    out = []
    for node in found:
        value = "".join(node["text"]).strip()
        if value:
            out.append({"pos": len(out) + 1, "tag": node["local"], "value": value, "cde": node["cde"], "error": None})
    return out


def read_in_slices(read: Callable[..., Any], kind: pa.DataType, *columns: pa.Array) -> pa.Array:
    """``read`` of each row of ``columns``, as Arrow data of type ``kind``."""
    parts = [
        pa.array([read(*row) for row in zip(*[c.slice(at, SLICE_ROWS).to_pylist() for c in columns], strict=True)], kind)
        for at in range(0, len(columns[0]), SLICE_ROWS)
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _flatten_batch(xml: pa.Array, disease: pa.Array) -> pa.Array:
    return read_in_slices(lambda x, d: flatten_document(x, d) if x is not None else [], FIELD_TYPE, xml, disease)


def _flatten_udf():
    # Built on use: the return type is parsed by the active session.
    return arrow_udf(_flatten_batch, FIELD_SCHEMA)


def flatten_clinical_xml(cases: DataFrame, doc: str = "doc_id", xml: str = "xml", disease: str = "disease") -> DataFrame:
    """One row per element with text: (doc, pos, tag, value, cde, error); failures as pos-0 error rows."""
    docs = cases.filter(F.col(xml).isNotNull()).select(doc, _flatten_udf()(F.col(xml), F.col(disease)).alias("_f"))
    # A plain inline would make Spark parse every document once more, to leave out those without elements.
    rows = docs.select(doc, F.inline_outer("_f")).filter(F.col("pos").isNotNull())
    return rows.select(doc, "pos", "tag", "value", "cde", "error")


def pivot_fields(fields: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Long form of the wide record: one value per (doc, tag), the last repeated value winning."""
    ok = fields.filter(F.col("error").isNull())
    return ok.groupBy(doc, "tag").agg(F.max_by("value", "pos").alias("value"))


def load_status(cases: DataFrame, fields: DataFrame, doc: str = "doc_id", name: str = "manifest_name") -> DataFrame:
    """Per manifest entry naming an XML file: missing, parse_error or loaded."""
    listed = cases.filter(F.col(name).contains(".xml")).select(doc, name, F.col("xml").isNull().alias("_missing"))
    failed = fields.filter(F.col("error").isNotNull()).select(doc).distinct().withColumn("_failed", F.lit(True))
    return listed.join(failed, doc, "left").select(
        doc,
        name,
        F.when(F.col("_missing"), F.lit("missing"))
        .when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit(PARSE_ERROR))
        .otherwise(F.lit("loaded"))
        .alias("status"),
    )


def barcodes(pivoted: DataFrame, doc: str = "doc_id", tag: str = "bcr_patient_barcode") -> DataFrame:
    return pivoted.filter(F.col("tag") == tag).select(doc, F.col("value").alias("barcode"))


def tag_cohort(pivoted: DataFrame, cases: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Barcode first under the name SSN, the document's disease as tag."""
    return barcodes(pivoted, doc).join(cases.select(doc, "disease"), doc).select(
        doc, F.col("barcode").alias("SSN"), F.col("disease").alias("tag")
    )


def cohort_export(pivoted: DataFrame, cases: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Long export rows (doc, SSN, field, value, cohort_tag) for the delimited per-disease files.

    The fields of a document are grouped with its barcode, so documents are parsed once.
    """
    is_barcode = F.col("tag") == "bcr_patient_barcode"
    grouped = pivoted.groupBy(doc).agg(
        F.max(F.when(is_barcode, F.col("value"))).alias("SSN"),
        F.collect_list(F.when(~is_barcode, F.struct(F.col("tag").alias("field"), "value"))).alias("_fields"),
    )
    tagged = grouped.filter(F.col("SSN").isNotNull()).join(cases.select(doc, F.col("disease").alias("cohort_tag")), doc)
    return tagged.select(doc, "SSN", F.inline("_fields"), "cohort_tag")


def first_reports(cases: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Per barcode (a report's name stem), the report with text and the smallest doc id: (barcode, report_name, report_doc)."""
    named = cases.filter(F.col("report_name").isNotNull() & F.col("report_text").isNotNull())
    return named.groupBy(stem("report_name").alias("barcode")).agg(
        F.min_by("report_name", doc).alias("report_name"), F.min(doc).alias("report_doc")
    )


def attach_reports(patients: DataFrame, cases: DataFrame, doc: str = "doc_id") -> DataFrame:
    """Per patient, the first report named after the barcode, if any."""
    return patients.join(first_reports(cases, doc), "barcode", "left").select(doc, "barcode", "report_name", "report_doc")


def observation_segments(cases: DataFrame, obs_time: str = "201801090940", doc: str = "doc_id") -> DataFrame:
    """One HL7 OBX segment per non-empty report line, numbered from 1; lines kept whole, delimiters escaped."""
    lines = cases.filter(F.col("report_text").isNotNull()).select(
        doc, F.posexplode(non_empty_lines("report_text")).alias("_i", "line")
    )
    seq = (F.col("_i") + 1).cast("int")
    segment = F.concat(
        F.lit("OBX|"), seq.cast("string"), F.lit("||DIAGNOSIS:^PATHOLOGY||"), hl7_escape(F.col("line")),
        F.lit("||||||F|||"), F.lit(obs_time),
    )
    return lines.select(doc, seq.alias("seq"), segment.alias("segment"))


def title_case(c: Column) -> Column:
    """Capitalise each run of letters (also after a hyphen), lower-case the rest."""
    parts = F.split(F.lower(c), r"(?<=\P{L})(?=\p{L})|(?<=\p{L})(?=\P{L})", -1)
    return F.array_join(F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))), "")


def hl7_messages(
    pivoted: DataFrame,
    cases: DataFrame,
    sending_app: str = "clinspark",
    receiving_app: str = "TCGA",
    message_time: str = "201801081056",
    obs_time: str = "201801090940",
    birth_date: str = "20000101",
    doc: str = "doc_id",
) -> DataFrame:
    """One ORU^R01 (v2.3) message per patient: MSH, PID, OBR, then OBX segments of the attached report.

    Segments are joined by carriage returns, the HL7 segment terminator.
    Patients without a report get MSH, PID and OBR only.
    """
    fields = pivoted.groupBy(doc).agg(
        F.max(F.when(F.col("tag") == "bcr_patient_barcode", F.col("value"))).alias("barcode"),
        F.max(F.when(F.col("tag") == "gender", F.col("value"))).alias("gender"),
        F.max(F.when(F.col("tag") == "race", F.col("value"))).alias("race"),
    ).filter(F.col("barcode").isNotNull())
    obx = (
        observation_segments(cases, obs_time, doc)
        .groupBy(F.col(doc).alias("report_doc"))
        .agg(F.array_sort(F.collect_list(F.struct("seq", "segment"))).alias("_obx"))
    )
    pid = hl7_escape(F.col("barcode"))
    msh = F.concat(
        F.lit(f"MSH|^~\\&|{sending_app}||{receiving_app}||{message_time}||ORU^R01|"), F.col(doc).cast("string"), F.lit("|P|2.3")
    )
    pid_seg = F.concat(
        F.lit("PID|1||"), pid, F.lit("||"), pid, F.lit("^"), pid, F.lit(f"||{birth_date}|"),
        F.coalesce(hl7_escape(F.col("gender")), F.lit("")), F.lit("||"),
        F.coalesce(hl7_escape(title_case(F.col("race"))), F.lit("")), F.lit("||||||||||"), pid,
    )
    obr = F.concat(
        F.lit("OBR|||"), pid, F.lit(f"^Reports^{message_time[:8]}|DIAGNOSIS:^PATHOLOGY|||{message_time}|||||||||||||"),
        pid, F.lit(f"||{message_time}|||F"),
    )
    # Segments meet their report before its patient: patients without a report would otherwise share one null key.
    joined = fields.join(first_reports(cases, doc).join(obx, "report_doc", "left"), "barcode", "left")
    segments = F.concat(F.array(msh, pid_seg, obr), F.coalesce(F.transform("_obx", lambda s: s["segment"]), F.array().cast("array<string>")))
    return joined.select(doc, "barcode", "report_name", F.array_join(segments, "\r").alias("message"))


def line_records(cases: DataFrame) -> DataFrame:
    """Lines of each report with at least one word: (docref, line_no, text, wordcnt)."""
    rows = cases.filter(F.col("report_text").isNotNull() & F.col("report_name").isNotNull()).select(
        F.col("report_name").alias("docref"), F.posexplode(F.split("report_text", "\n", -1)).alias("_i", "text")
    )
    words = F.regexp_count(F.col("text"), F.lit(r"(?U)\S+")).cast("int")
    return rows.select("docref", (F.col("_i") + 1).cast("int").alias("line_no"), "text", words.alias("wordcnt")).filter(
        F.col("wordcnt") > 0
    )


def report_documents(cases: DataFrame) -> DataFrame:
    """Named report texts to write one output each: (name, text, n_chars in code points)."""
    return cases.filter(F.col("report_name").isNotNull() & F.col("report_text").isNotNull()).select(
        F.col("report_name").alias("name"), F.col("report_text").alias("text"), F.length("report_text").cast("int").alias("n_chars")
    )


def element_metadata(xml: str | None) -> dict[str, str | None]:
    """Text of the last ``longName`` and ``preferredDefinition`` field of a metadata document; none if it is malformed."""
    try:
        fields = {f.get("name"): "".join(f.itertext()) for f in ElementTree.fromstring(xml or "").iter("field")}
    except ElementTree.ParseError:
        fields = {}
    return {"label": fields.get("longName"), "definition": fields.get("preferredDefinition")}


def _metadata_batch(xml: pa.Array) -> pa.Array:
    return read_in_slices(element_metadata, METADATA_TYPE, xml)


def extract_element_metadata(stored: DataFrame, xml: str = "xml") -> DataFrame:
    """``stored`` with each document replaced by its element's ``label`` and ``definition``.

    Documents that lack either, or are null or malformed, are dropped.
    """
    read = arrow_udf(_metadata_batch, "label string, definition string")
    out = stored.withColumn("_m", read(F.col(xml))).select(*[c for c in stored.columns if c != xml], "_m.label", "_m.definition")
    return out.filter((F.col("label") != "") & (F.col("definition") != ""))


def latest_metadata(metadata: DataFrame, cde: str = "cde", ord: str = "entry_no") -> DataFrame:
    """One row per data element: the label and definition stored last."""
    last = metadata.groupBy(cde).agg(F.max_by(F.struct("label", "definition"), ord).alias("_m"))
    return last.select(cde, "_m.label", "_m.definition")


def enrich_data_elements(fields: DataFrame, elements: DataFrame, cde: str = "cde") -> DataFrame:
    """Fields with the label and definition of their data element; fields without either are dropped."""
    return fields.filter(F.col(cde).isNotNull()).join(broadcast_if_small(elements), cde)


def loader_config(fields: DataFrame, elements: DataFrame, doc: str = "doc_id", key_tag: str = "bcr_patient_barcode") -> DataFrame:
    """Loader configuration of each document's exported fields: position, name, PHI flag, type, label, definition.

    The patient barcode comes first, at position 0. The other fields are
    numbered by their tag's first appearance and described by the element
    id where the tag's value won, i.e. its last one; fields without stored
    metadata keep their number but give no row.
    """
    tags = fields.filter(F.col("error").isNull()).groupBy(doc, "tag").agg(F.min("pos").alias("_first"), F.max_by("cde", "pos").alias("cde"))
    is_key = F.col("tag") == key_tag
    key = tags.filter(is_key).select(
        doc, F.lit(0).alias("position"), F.lit("ssn").alias("name"), F.lit(True).alias("phi"),
        F.lit("Patient ID").alias("label"), F.lit(" ").alias("definition"),
    )
    # A window holds the tags of one document.
    numbered = tags.filter(~is_key).withColumn("position", F.row_number().over(Window.partitionBy(doc).orderBy("_first")))
    rest = enrich_data_elements(numbered, elements).select(
        doc, "position", F.col("tag").alias("name"), F.lit(False).alias("phi"), "label", "definition"
    )
    return key.unionByName(rest).select(doc, "position", "name", "phi", F.lit("CATEGORY").alias("data_type"), "label", "definition")
