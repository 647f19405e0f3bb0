"""Jobs over stored element metadata, search envelopes and linked notes, against plain Python."""

import json
import os
import tempfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pandas as pd
import pytest

from clinspark.operators import records
from clinspark.plans import cases, chunks, envelopes, registry, roster
from clinspark.sources.bulk import read_bulk


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def stored_metadata(folder):
    found = {}
    for no, cde, xml in pd.read_parquet(f"{folder}/element_docs.parquet")[["entry_no", "cde", "xml"]].itertuples(index=False):
        try:
            fields = minidom.parseString(xml or "").getElementsByTagName("field")
        except ExpatError:
            continue
        last = {f.getAttribute("name"): "".join(t.data for t in f.childNodes) for f in fields}
        if last.get("longName") and last.get("preferredDefinition"):
            found[no] = (cde, last["longName"], last["preferredDefinition"])
    return found


def test_element_metadata(spark, folder):
    want = stored_metadata(folder)
    got = {r.entry_no: (r.cde, r.label, r.definition) for r in cases.extract_element_metadata(spark, folder).collect()}
    assert got == want and want


def test_loader_config(spark, folder):
    latest = {cde: (label, text) for _, (cde, label, text) in sorted(stored_metadata(folder).items())}
    listed = {r.doc_id for r in cases.manifest_load_status(spark, folder).collect()}
    tags = {}
    for r in sorted(cases.flatten_clinical_xml(spark, folder).filter("error IS NULL").collect(), key=lambda r: (r.doc_id, r.pos)):
        if r.doc_id in listed:
            tags.setdefault(r.doc_id, {})[r.tag] = r.cde  # the first appearance sets the place, the last one the id
    want = set()
    for doc, found in tags.items():
        if "bcr_patient_barcode" in found:
            want.add((doc, 0, "ssn", True, "CATEGORY", "Patient ID", " "))
        others = [t for t in found if t != "bcr_patient_barcode"]
        want |= {(doc, i, t, False, "CATEGORY", *latest[found[t]]) for i, t in enumerate(others, 1) if found[t] in latest}
    got = cases.clinical_config_job(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_envelope_index(spark, folder):
    want, broken = {}, 0
    table = pd.read_parquet(f"{folder}/search_envelopes.parquet").sort_values("envelope_no")
    for text in table.envelope:
        try:
            entries = json.loads(text)["ingest_data"]["gmeta"]
        except ValueError:
            broken += 1
            continue
        want |= {e["subject"]: e for e in entries if e.get("subject")}
    got = envelopes.envelope_index_job(spark, folder).collect()
    assert len(got) == len(want) and {r._id: json.loads(r.source) for r in got} == want
    out = os.path.join(tempfile.mkdtemp(prefix="clinspark-bulk-"), "out")
    failed = envelopes.write_envelope_index(spark, folder, out)
    assert failed.filter("entry_no IS NULL").count() == broken
    assert {r._id: json.loads(r.source) for r in read_bulk(spark, out).collect()} == want


def test_notes_of_registry_patients(spark, folder):
    def pad(number):
        return number.rjust(9, "0") if number else None

    patients = roster.master_with_dates(spark, folder).collect()
    reports = chunks.assemble_reports(spark, folder).collect()
    want = sorted(
        (p.study_id, r.file_name, r.run_no, r.medipac_mrn, r.text)
        for r in reports
        for p in patients
        if pad(r.medipac_mrn) and pad(r.medipac_mrn) in (pad(p.mrn_a), pad(p.mrn_b))
    )
    got = roster.registry_notes_job(spark, folder).drop("n_dates").collect()
    assert sorted(map(tuple, got)) == want


def test_merged_file_has_no_width_limit(spark):
    df = spark.range(12_000).selectExpr("id AS ord", "'one' AS who", "concat('v\"', id) AS note")
    widths = {r.column_name: r.width for r in records.repeat_widths(df, "who", "ord", ["note"]).collect()}
    line = records.merged_lines(records.merged_arrays(df, "who", "ord", ["note"]), "who", ["note"], widths).first().value
    assert line == ",".join(['"one"', *(f'"v""{i}"' for i in range(12_000))])
    assert len(records.merged_names("who", ["note"], widths)) == 12_000


def test_merged_records_keep_rows_without_subject(spark, odd_dir):
    got = registry.merged_records_wide(spark, odd_dir)
    assert got.count() == got.select("first_seq").distinct().count()
