"""Whole jobs that write their outputs: read the files back and compare with the job's DataFrame."""

import glob
import json
import os
import tempfile

import pandas as pd
import pytest

from clinspark.plans import cases, chunks, concepts, registry, reports, roster, warehouse
from clinspark.sources.files import read_delimited


def _out():
    return os.path.join(tempfile.mkdtemp(prefix="clinspark-out-"), "out")


def _parts(folder, pattern="part-*"):
    return sorted(glob.glob(os.path.join(folder, pattern)))


def test_report_json_with_quarantine(spark, odd_dir):
    out = _out()
    counts = {r.output: r.rows for r in reports.write_report_json(spark, odd_dir, out).collect()}
    docs = reports.report_json_job(spark, odd_dir)
    blocks = reports.framed_report_blocks(spark, odd_dir)
    assert counts["documents"] == docs.count()
    assert counts["quarantine"] == blocks.filter("NOT accepted").count() > 0
    back = spark.read.json(f"{out}/documents").select("file_id", "block_no", "report_id")
    assert back.exceptAll(docs.select("file_id", "block_no", "report_id")).count() == 0
    quarantined = spark.read.json(f"{out}/quarantine").select("file_id", "block_no")
    assert quarantined.exceptAll(blocks.filter("NOT accepted").select("file_id", "block_no")).count() == 0


def test_report_json_strict_mode_fails_on_errors(spark, odd_dir):
    assert reports.validate_reports(spark, odd_dir).filter("size(errors) > 0").count() > 0
    with pytest.raises(ValueError):
        reports.write_report_json(spark, odd_dir, _out(), strict=True)


def test_framed_runs_written_per_file_in_order(spark, odd_dir):
    out = _out()
    chunks.write_framed_runs(spark, odd_dir, out)
    framed = chunks.assemble_epic_reports_job(spark, odd_dir).toPandas()
    for name, rows in framed.groupby("file_name"):
        want = "".join(rows.sort_values("run_no").framed)
        got = "".join(open(p, encoding="utf-8").read() for p in _parts(os.path.join(out, f"file_name={name}")))
        assert got == want, name


def test_cohort_files_per_disease(spark, odd_dir):
    out = _out()
    failed = cases.write_cohort_files(spark, odd_dir, out)
    status = cases.manifest_load_status(spark, odd_dir)
    assert sorted(failed.collect()) == sorted(status.filter("status <> 'loaded'").collect())
    long = cases.clinical_xml_to_csv(spark, odd_dir).toPandas()
    for disease, rows in long.groupby("cohort_tag"):
        wide = read_delimited(spark, f"{out}/{disease}", na_values=None, ord=None).toPandas()
        assert wide.columns[0] == "SSN" and wide.columns[-1] == "tag"
        assert set(wide.tag) == {disease}
        cells = wide.drop(columns="tag").melt(id_vars="SSN", var_name="field").dropna()
        got = sorted(map(tuple, cells[["SSN", "field", "value"]].values.tolist()))
        assert got == sorted(map(tuple, rows[["SSN", "field", "value"]].values.tolist())), disease


def test_clinical_config_file(spark, odd_dir):
    out = _out()
    failed = cases.write_clinical_config(spark, odd_dir, out)
    status = cases.manifest_load_status(spark, odd_dir)
    assert sorted(failed.collect()) == sorted(status.filter("status <> 'loaded'").collect()) != []
    config = cases.clinical_config_job(spark, odd_dir)
    back = read_delimited(spark, out, na_values=None, ord=None)
    assert back.columns == config.columns and back.count() == config.count() > 0


def test_merged_file_lines(spark, odd_dir):
    out = _out()
    summary = registry.write_merged_file(spark, odd_dir, out).collect()
    assert summary == registry.duplicate_key_summary(spark, odd_dir).collect()
    back = read_delimited(spark, out, na_values=None, ord=None)
    df = pd.read_parquet(f"{odd_dir}/abstracts.parquet")
    assert back.count() == df.subj_id.nunique() + len(df[df.subj_id.isna()].drop(columns="rec_seq").drop_duplicates())
    widths = {r.column_name: r.width for r in registry.repeat_widths(spark, odd_dir).collect()}
    for c, w in widths.items():
        assert c in back.columns and (w == 1 or f"{c}_{w - 1}" in back.columns) and f"{c}_{w}" not in back.columns, c


def test_roster_outputs(spark, odd_dir):
    out = _out()
    roster.write_roster_outputs(spark, odd_dir, out)
    frames = [pd.read_csv(p, dtype=str, keep_default_na=False) for p in _parts(f"{out}/master_additions", "part-*.csv")]
    ids = [int(x) for f in frames for x in f.study_id]
    want = roster.master_additions(spark, odd_dir).toPandas()
    assert ids == sorted(ids) == sorted(want.study_id.astype(int).tolist())
    returning = read_delimited(spark, f"{out}/returning", na_values=None, ord=None)
    assert returning.count() == roster.match_roster(spark, odd_dir).count()
    assert read_delimited(spark, f"{out}/import", na_values=None, ord=None).count() == roster.enrol_new_patients(spark, odd_dir).count()


@pytest.mark.parametrize(
    "write,job,sep",
    [
        (registry.write_repeats, registry.number_repeats, ","),
        (registry.write_profile, registry.registry_profile_job, ","),
        (roster.write_master_file, roster.master_with_dates, ","),
        (concepts.write_term_labels, concepts.term_labels, ","),
        (warehouse.write_column_mapping, warehouse.column_mapping, "\t"),
    ],
)
def test_delimited_outputs_hold_the_whole_job(spark, odd_dir, write, job, sep):
    out = _out()
    write(spark, odd_dir, out)
    want = job(spark, odd_dir)
    back = read_delimited(spark, out, sep=sep, na_values=None, ord=None)
    assert back.columns == want.columns
    text = [c for c, t in want.dtypes if t == "string"]

    def rows(df):
        # Delimited text has one form for null and empty.
        return sorted(tuple((r[c] or "").strip("\r") for c in text) for r in df.select(text).collect())

    assert rows(back) == rows(want)


def test_json_lines_and_vocabulary_keep_their_order(spark, odd_dir):
    out = _out()
    registry.write_json_lines(spark, odd_dir, f"{out}/rows")
    lines = [line for p in _parts(f"{out}/rows") for line in open(p, encoding="utf-8").read().split("\n") if line]
    assert lines == [r.record for r in registry.csv_to_json_export(spark, odd_dir).orderBy("rec_seq").collect()]
    concepts.write_vocabulary(spark, odd_dir, f"{out}/codes")
    codes = [code for p in _parts(f"{out}/codes") for code in open(p, encoding="utf-8").read().split("\n")[:-1]]
    assert codes == [r.code for r in concepts.concept_vocabulary(spark, odd_dir).orderBy("first_rec_seq", "first_pos").collect()]


def test_patient_documents_and_reports_are_written_whole(spark, odd_dir):
    out = _out()
    roster.write_patient_documents(spark, odd_dir, f"{out}/patients")
    docs = [json.loads(line) for p in _parts(f"{out}/patients") for line in open(p, encoding="utf-8")]
    want = roster.patient_documents(spark, odd_dir).collect()
    assert sorted((d["study_id"], len(d.get("surgeries", []))) for d in docs) == sorted((r.study_id, len(r.surgeries or [])) for r in want)
    cases.write_reports(spark, odd_dir, f"{out}/reports")
    back = spark.read.parquet(f"{out}/reports")
    assert sorted(map(tuple, back.collect())) == sorted((r.name, r.text) for r in cases.write_report_documents(spark, odd_dir).collect())


def test_cleaning_written_texts_again_changes_nothing(spark, odd_dir):
    out = _out()
    assert cases.clean_text_upsert_job(spark, odd_dir).count() > 0
    cases.write_cleaned_texts(spark, odd_dir, f"{out}/case_xml.parquet")
    assert cases.clean_text_upsert_job(spark, out).count() == 0
    assert spark.read.parquet(f"{out}/case_xml.parquet").count() == spark.read.parquet(f"{odd_dir}/case_xml.parquet").count()


def test_an_existing_output_is_left_alone(spark, odd_dir):
    out = _out()
    concepts.write_term_labels(spark, odd_dir, out)
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        concepts.write_term_labels(spark, odd_dir, out)
