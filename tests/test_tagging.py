"""Vocabulary terms in reports and casefinding, against plain searches."""

import datetime
import json
import os

import pandas as pd
import pytest

from clinspark.plans import casefinding, concepts, registry, reports


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def low(text):
    return [c.lower() for c in text]


def naive(text, terms):
    """At each place the longest term that stands there as a word; ``terms`` by their lower-cased characters."""
    letters, at, found = low(text), 0, []

    def joins(k):
        return 0 <= k < len(text) and (text[k].isalnum() or text[k] == "_")

    by_start = {}
    for term in terms:
        by_start.setdefault(term[0], []).append(term)
    while at < len(text):
        fits = [] if joins(at - 1) else [len(t) for t in by_start.get(letters[at], []) if letters[at : at + len(t)] == list(t) and not joins(at + len(t))]
        if fits:
            found.append((at, text[at : at + max(fits)]))
        at += max(fits, default=1)
    return found


def check_tags(got, texts, hits):
    terms = {tuple(low(t)) for t in hits if t and t.strip()}
    want = {(doc, *match) for doc, text in texts if text is not None for match in naive(text, terms)}
    assert len(got) == len(want) and {(r.doc_id, r.start, r.matchedtext) for r in got} == want


def test_report_tags(spark, folder):
    cases, hits = (pd.read_parquet(f"{folder}/{name}.parquet") for name in ("case_xml", "vocab_hits"))
    got = concepts.report_tagging_job(spark, folder).collect()
    assert got
    check_tags(got, zip(cases.doc_id, cases.report_text), hits.term)
    terms = spark.createDataFrame([(t,) for t in {r.matchedtext for r in got}], "term string")
    labels = {r.term: (r.code, r.name) for r in concepts.terminology.label_terms(terms, spark.read.parquet(f"{folder}/vocab_hits.parquet")).collect()}
    assert all((r.code, r.name) == labels.get(r.matchedtext, (None, None)) for r in got)


def test_tags_in_odd_texts(spark):
    """Made-up reports: overlaps, edges, underscores, capitals whose lower case is longer, characters outside the basic plane."""
    terms = ["lung", "lung cancer", "cancer of", "a.b", "İstanbul", "µm", "ΣΑΣ", " ", "", "éa", "b"]
    texts = ["LUNG cancer of lung_ lung", "İİ a.b-éA İSTANBUL", "😀lung😀 5µM µm", "σας ΣΑΣ", "", None, "lungs alung lung", "b", "a.b.b"]
    cases = spark.createDataFrame([(k, f"n{k}", t) for k, t in enumerate(texts)], "doc_id long, report_name string, report_text string")
    schema = "term string, rank int, label string, cuis array<string>"
    hits = spark.createDataFrame([(t, 1, "x", ["C1"]) for t in terms] * 2, schema)
    check_tags(concepts.tagging.tag_reports(cases, hits).collect(), enumerate(texts), terms)
    assert concepts.tagging.tag_reports(cases, hits.limit(0)).count() == 0


def test_written_mention_lists(spark, odd_dir, tmp_path):
    concepts.write_report_tags(spark, odd_dir, str(tmp_path / "tags"))
    written = {r.name: json.loads(r.text) for r in spark.read.parquet(str(tmp_path / "tags")).collect()}
    names = {r.doc_id: r.report_name for r in spark.read.parquet(f"{odd_dir}/case_xml.parquet").collect()}
    for r in concepts.report_tagging_job(spark, odd_dir).collect():
        if names[r.doc_id]:
            assert {"start": r.start, "matchedtext": r.matchedtext, "code": r.code, "name": r.name} in written[names[r.doc_id]]


def test_casefinding(spark, folder, tmp_path):
    dates = {(r.file_id, r.block_no): r.date for r in reports.parse_report_datetime(spark, folder).collect()}
    found = {}
    for r in reports.report_json_job(spark, folder).select("file_id", "block_no", "patient_id").collect():
        if r.patient_id:
            found.setdefault(r.patient_id, []).append(dates[r.file_id, r.block_no])
    subjects = {r.rec_seq: r.subj_id for r in spark.read.parquet(f"{folder}/abstracts.parquet").select("rec_seq", "subj_id").collect()}
    diagnosed = {}
    for r in registry.audit_registry_dates(spark, folder).filter("column_name = 'dx_date' AND status = 'valid'").collect():
        diagnosed.setdefault(subjects[r.rec_seq], []).append(datetime.datetime.strptime(r.repaired, "%Y%m%d").date())
    known = set(subjects.values())
    want = set()
    for patient, days in found.items():
        real = [d for d in days if d]
        want.add((patient, len(days), min(real, default=None), max(real, default=None), patient in known, min(diagnosed.get(patient, []), default=None)))
    got = casefinding.casefinding_job(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    casefinding.write_missing_patients(spark, folder, os.path.join(tmp_path, "missing"))
    missing = spark.read.csv(os.path.join(tmp_path, "missing"), header=True)
    assert {r.patient_id for r in missing.collect()} == {w[0] for w in want if not w[4]}
