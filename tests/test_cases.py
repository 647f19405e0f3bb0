import xml.dom.minidom
from xml.parsers.expat import ExpatError

import pandas as pd
import pytest
import regex

from clinspark.operators import clinical_xml as cx
from clinspark.plans import cases
from tests.compare import _key, _row, assert_same, spark_rows
from tests.conftest import duck_for

WHITE = regex.compile(r"\p{White_Space}+")


def dom_flatten(text, disease):
    """Independent flattening with minidom, which keeps element prefixes."""
    try:
        dom = xml.dom.minidom.parseString(text)
    except ExpatError:
        return [(0, None, None, None, "parse_error")]
    out = []
    skipped = {"admin", "nte", f"{disease}_nte"}

    def walk(node, depth):
        for ch in node.childNodes:
            if ch.nodeType != ch.ELEMENT_NODE:
                continue
            skip = depth == 0 or (depth == 1 and ch.localName == "patient") or ch.prefix in skipped
            own = ""
            for t in ch.childNodes:
                if t.nodeType == t.ELEMENT_NODE:
                    break
                if t.nodeType in (t.TEXT_NODE, t.CDATA_SECTION_NODE):
                    own += t.data
            if not skip and own.strip():
                out.append([None, ch.localName, own.strip(), ch.getAttribute("cde") if ch.hasAttribute("cde") else None, None])
            walk(ch, depth + 1)

    walk(dom, 0)
    for i, r in enumerate(out, start=1):
        r[0] = i
    return [tuple(r) for r in out]


def _table(folder):
    return pd.read_parquet(f"{folder}/case_xml.parquet")


def _same(df, want):
    got = sorted(spark_rows(df), key=_key)
    want = sorted([_row(r) for r in want], key=_key)
    assert len(got) == len(want), f"{len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n spark {g}\n want  {w}"


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def _flat(folder):
    t = _table(folder)
    return [(d, *r) for d, x, dis in zip(t.doc_id, t.xml, t.disease) if x is not None for r in dom_flatten(x, dis)]


def test_flatten(spark, folder):
    _same(cases.flatten_clinical_xml(spark, folder), _flat(folder))


def test_pivot_tag_attach_status(spark, folder):
    flat = _flat(folder)
    piv = {}
    for d, pos, tag, value, cde, err in flat:
        if err is None and (d, tag) not in piv or (err is None and pos > piv[(d, tag)][0]):
            piv[(d, tag)] = (pos, value)
    _same(cases.pivot_fields(spark, folder), [(d, t, v) for (d, t), (_, v) in piv.items()])
    t = _table(folder)
    dis = dict(zip(t.doc_id, t.disease))
    bars = {d: v for (d, tag), (_, v) in piv.items() if tag == "bcr_patient_barcode"}
    _same(cases.tag_cohort(spark, folder), [(d, b, dis[d]) for d, b in bars.items()])
    reports = {}
    for d, name, text in zip(t.doc_id, t.report_name, t.report_text):
        if name is not None and text is not None:
            s = name.split(".", 1)[0]
            if s not in reports or d < reports[s][0]:
                reports[s] = (d, name)
    _same(cases.attach_reports(spark, folder), [(d, b, reports.get(b, (None, None))[1]) for d, b in bars.items()])
    failed = {d for d, *_r, err in flat if err is not None}
    want = [
        (d, m, "missing" if x is None else ("parse_error" if d in failed else "loaded"))
        for d, m, x in zip(t.doc_id, t.manifest_name, t.xml)
        if ".xml" in m
    ]
    _same(cases.manifest_load_status(spark, folder), want)


def test_line_records(spark, folder):
    t = _table(folder)
    want = []
    for name, text in zip(t.report_name, t.report_text):
        if name is None or text is None:
            continue
        for i, line in enumerate(text.split("\n"), start=1):
            n = len([w for w in WHITE.split(line) if w])
            if n:
                want.append((name, i, line, n))
    _same(cases.line_records(spark, folder), want)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("observation_segments", cases.OBSERVATION_SEGMENTS_SQL),
        ("write_report_documents", cases.WRITE_REPORT_DOCUMENTS_SQL),
        ("strip_non_ascii", cases.STRIP_NON_ASCII_SQL),
        ("clean_text_upsert_job", cases.CLEAN_TEXT_UPSERT_JOB_SQL),
    ],
)
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(cases, name)(spark, folder), duck_for(folder), sql)


def test_hand_worked_xml(spark):
    doc = """<ov:tcga_bcr xmlns:ov="urn:x:ov" xmlns:admin="urn:x:admin" xmlns:nte="urn:x:nte"
             xmlns:ov_nte="urn:x:ovnte" xmlns:s="urn:x:shared">
  <admin:admin><admin:batch>1</admin:batch></admin:admin>
  <ov:patient>
    <s:bcr_patient_barcode cde="1">CASE-01</s:bcr_patient_barcode>
    <s:gender cde="2">FEMALE</s:gender>
    <s:race>ASIAN</s:race>
    <s:drug>a</s:drug><s:drug>b</s:drug><s:empty/>
    <nte:event><nte:kind>x</nte:kind><s:days>5</s:days></nte:event>
  </ov:patient>
</ov:tcga_bcr>"""
    rows = cx.flatten_document(doc, "ov")
    assert [(r["tag"], r["value"]) for r in rows] == [
        ("bcr_patient_barcode", "CASE-01"), ("gender", "FEMALE"), ("race", "ASIAN"), ("drug", "a"), ("drug", "b"), ("days", "5"),
    ]
    assert cx.flatten_document("<a><x:b>1</x:b></a>", "ov")[0]["error"] == "parse_error"
    df = spark.createDataFrame([(1, "m/f.xml", "ov", doc, None, None)], "doc_id long, manifest_name string, disease string, xml string, report_name string, report_text string")
    piv = cx.pivot_fields(cx.flatten_clinical_xml(df))
    assert piv.filter("tag = 'drug'").first().value == "b"


def test_hl7_escaping_and_title_case(spark):
    df = spark.createDataFrame([("a|b^c&d~e\\f", "african-american")], "x string, r string")
    row = df.select(cx.hl7_escape("x").alias("e"), cx.title_case(df.r).alias("t")).first()
    assert row.e == "a\\F\\b\\S\\c\\T\\d\\R\\e\\E\\f"
    assert row.t == "African-American"


def test_hl7_messages_segment_by_segment(spark):
    # Made-up patients: the first has two reports, the second none.
    def patient(barcode):
        return f"<a xmlns:s='urn:s'><s:bcr_patient_barcode>{barcode}</s:bcr_patient_barcode><s:gender>FEMALE</s:gender><s:race>ASIAN</s:race></a>"

    rows = [
        (1, "ov", patient("CASE-01"), "CASE-02x.1.txt", "other"),
        (2, "ov", patient("CASE-09"), "CASE-01.b.txt", "lung | left\n\nno tumour"),
        (3, "ov", None, "CASE-01.c.txt", "later report"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, disease string, xml string, report_name string, report_text string")
    found = cx.hl7_messages(cx.pivot_fields(cx.flatten_clinical_xml(df)), df)
    got = {r.doc_id: (r.barcode, r.report_name, r.message.split("\r")) for r in found.collect()}

    def head(doc, barcode):
        return [
            f"MSH|^~\\&|clinspark||TCGA||201801081056||ORU^R01|{doc}|P|2.3",
            f"PID|1||{barcode}||{barcode}^{barcode}||20000101|FEMALE||Asian||||||||||{barcode}",
            f"OBR|||{barcode}^Reports^20180108|DIAGNOSIS:^PATHOLOGY|||201801081056|||||||||||||{barcode}||201801081056|||F",
        ]

    lines = ["OBX|1||DIAGNOSIS:^PATHOLOGY||lung \\F\\ left||||||F|||201801090940", "OBX|2||DIAGNOSIS:^PATHOLOGY||no tumour||||||F|||201801090940"]
    assert got == {1: ("CASE-01", "CASE-01.b.txt", head(1, "CASE-01") + lines), 2: ("CASE-09", None, head(2, "CASE-09"))}


@pytest.mark.parametrize("job", [cases.hl7_messages, cases.clinical_xml_to_csv])
def test_documents_are_parsed_once(spark, odd_dir, job):
    plan = job(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_fields_of_a_batch_are_not_all_python_objects_at_once():
    import tracemalloc

    import pyarrow as pa

    from clinspark.operators import clinical_xml as cx

    xml = "<r>" + "".join(f"<a{k} cde='{k}'>value {k}</a{k}>" for k in range(40)) + "</r>"
    docs, diseases = pa.array([xml] * 3000), pa.array(["brca"] * 3000)
    tracemalloc.start()
    found = cx._flatten_batch(docs, diseases)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3000 and len(found[2999]) == 40 and peak < 10_000_000
