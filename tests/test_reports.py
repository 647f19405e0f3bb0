import json
import re

import pandas as pd
import pytest

from clinspark.operators import reports as ops
from clinspark.plans import reports
from tests import framed_plain as ref
from tests.compare import _key, spark_rows, _row


def _files(folder):
    df = pd.read_parquet(f"{folder}/report_files.parquet")
    return list(zip(df.file_id.tolist(), df.raw_text.tolist()))


def _same(df, want):
    got = sorted(spark_rows(df), key=_key)
    want = sorted([_row(r) for r in want], key=_key)
    assert len(got) == len(want), f"{len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n spark {g}\n want  {w}"


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_blocks(spark, folder):
    want = [(fid, k, acc, n) for fid, raw in _files(folder) for k, (_, acc, n) in enumerate(ref.blocks(raw), 1)]
    _same(reports.framed_report_blocks(spark, folder), want)


def test_headers(spark, folder):
    want = [(f, b, n, v) for f, b, h, *_ in ref.report_rows(_files(folder)) for n, v in h.items()]
    _same(reports.parse_report_headers(spark, folder), want)


def test_validation(spark, folder):
    want = [
        (f, b, ref.errors(h, s, e), h.get("subtype", "unk"), h.get("facility", "unk"))
        for f, b, h, s, e, _ in ref.report_rows(_files(folder))
    ]
    _same(reports.validate_reports(spark, folder), want)


def test_documents(spark, folder):
    want = [
        (f, b, h.get("reportid"), h.get("patientid"), h.get("subtype", "unk"), h.get("recordtype"), t, ref.errors(h, s, e))
        for f, b, h, s, e, t in ref.report_rows(_files(folder))
    ]
    _same(reports.report_json_job(spark, folder), want)


def test_datetime(spark, folder):
    want = [(f, b, *ref.datetime_of(h)) for f, b, h, *_ in ref.report_rows(_files(folder))]
    _same(reports.parse_report_datetime(spark, folder), want)


def test_markers(spark, folder):
    want = [m for fid, raw in _files(folder) for m in ref.markers(fid, raw)]
    _same(reports.audit_frame_markers(spark, folder), want)


def test_record_type_and_scrub(spark, folder):
    rows = ref.report_rows(_files(folder))
    want = []
    for f, b, h, *_ in rows:
        if "checksum" in h:
            inf = "".join(ch for ch in h["checksum"].split("-", 1)[0] if ch.isalpha())
            want.append((f, b, h["checksum"], inf, inf == h.get("recordtype")))
    _same(reports.infer_record_type(spark, folder), want)
    want = []
    for f, b, h, *_ in rows:
        if "mainpatientidentifier" in h:
            raw = h["mainpatientidentifier"]
            toks = raw.split()
            want.append((f, b, raw, toks[0] if len(toks) == 3 and not re.fullmatch(r"[0-9]+", toks[0]) else raw))
    _same(reports.scrub_patient_identifier(spark, folder), want)


def test_duplicates_and_batch(spark, folder):
    rows = ref.report_rows(_files(folder))
    counts = {}
    for f, b, h, *_ in rows:
        if "checksum" in h:
            counts[h["checksum"]] = counts.get(h["checksum"], 0) + 1
    want = [(f, b, h["checksum"], counts[h["checksum"]]) for f, b, h, *_ in rows if "checksum" in h and counts[h["checksum"]] > 1]
    _same(reports.duplicate_reports(spark, folder), want)
    with_chk = sum(1 for _, _, h, *_ in rows if "checksum" in h)
    _same(reports.check_batch(spark, folder), [(len(rows), with_chk, len(counts), len(counts) == with_chk, None)])


def test_frame_round_trip(spark, folder):
    framed = reports.frame_reports_tab(spark, folder)
    back = ops.parse_blocks(ops.cut_blocks(framed.withColumnRenamed("framed", "raw_text").withColumnRenamed("block_no", "orig")))
    a = reports._parsed(spark, folder).select("file_id", "block_no", "headers", "rtext")
    joined = framed.select("file_id", "block_no").join(a, ["file_id", "block_no"])
    assert back.count() == framed.count() == joined.count()


def test_hand_worked_block(spark):
    raw = "S_O_H\r\nReport ID\tPatient ID\tChecksum\tPrincipal Date\tRecord Type\r\nr1\tp1\tSP12-77\t20160229 0930\tSP\r\nE_O_H\r\nNo tumour seen.\r\nE_O_R"
    files = spark.createDataFrame([(1, raw)], "file_id long, raw_text string")
    parsed = ops.parse_blocks(ops.cut_blocks(files))
    doc = ops.report_documents(parsed).first()
    assert (doc.report_id, doc.rsub_type, doc.rtext, doc.errors) == ("r1", "unk", "No tumour seen.", [])
    dt = ops.report_datetime(parsed).first()
    assert (str(dt.date), dt.time) == ("2016-02-29", "09:30:00")
    assert ops.infer_record_type(parsed).first().inferred == "SP"


def test_select_and_filter(spark, folder):
    rows = ref.report_rows(_files(folder))
    sp = {h["checksum"] for _, _, h, *_ in rows if h.get("checksum", "").startswith("SP")}
    want = [(f, b, h.get("checksum"), h.get("reportid")) for f, b, h, *_ in rows if h.get("checksum") in sp]
    _same(reports.select_reports(spark, folder), want)
    parsed = ops.parse_blocks(ops.cut_blocks(spark.read.parquet(f"{folder}/report_files.parquet")))
    listed = sorted(sp)[:3] + sorted(sp)[:1] + ["NOT-THERE"]
    want_listed = [(f, b, h.get("checksum"), h.get("reportid")) for f, b, h, *_ in rows if h.get("checksum") in listed]
    _same(ops.select_reports(parsed, listed), want_listed)
    want_sp = [(f, b, h.get("reportid"), h.get("recordtype")) for f, b, h, *_ in rows if h.get("recordtype") == "SP"]
    _same(reports.filter_documents(spark, folder), want_sp)


def test_header_export_cardinality_edits_and_metadata(spark, folder):
    rows = ref.report_rows(_files(folder))
    _same(
        reports.report_headers_export(spark, folder),
        [(f, b, h.get("patientid"), h.get("subtype", "unk"), h.get("recordtype")) for f, b, h, *_ in rows],
    )
    card = reports.attribute_cardinality(spark, folder).collect()
    patients = {h["patientid"] for _, _, h, *_ in rows if h.get("patientid") is not None}
    types = sorted({h["recordtype"] for _, _, h, *_ in rows if h.get("recordtype") is not None})
    assert [tuple(r) for r in card] == [("patientid", len(patients), types)]
    edited = {(r.file_id, r.block_no): r.headers for r in reports.edit_report_headers(spark, folder).collect()}
    want = {(f, b): {**h, "facility": "FAC000", "source": "registry"} for f, b, h, *_ in rows}
    assert edited == want
    attrs = ["patientid", "recordtype", "subtype", "facility", "principaldate"]
    triples = {(h["checksum"], a, h[a]) for _, _, h, *_ in rows if "checksum" in h for a in attrs if a in h}
    _same(reports.new_report_metadata(spark, folder), sorted(triples))


def test_index_feed_documents(spark, folder):
    rows = ref.report_rows(_files(folder))
    got = {r._id: (r._index, r._type, json.loads(r.source)) for r in reports.report_index_feed(spark, folder).collect()}
    want = {}
    for f, b, h, s, e, t in rows:
        doc = {"report_id": h.get("reportid"), "patient_id": h.get("patientid"), "rsub_type": h.get("subtype", "unk"),
               "rtype": h.get("recordtype"), "rtext": t}
        want[f"{f}:{b}"] = ("reports", "report", {k: v for k, v in doc.items() if v is not None})
    assert got == want


def test_quarantined_blocks(spark, folder):
    want = [
        (fid, k, n, "\n".join(ls))
        for fid, raw in _files(folder)
        for k, (ls, acc, n) in enumerate(ref.blocks(raw), 1)
        if not acc
    ]
    assert want
    _same(reports.quarantined_blocks(spark, folder), want)
