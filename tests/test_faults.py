"""Inputs at the edges of the jobs: short blocks, folder tables, final newlines, id gaps."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clinspark.functions.columns import format_icd9
from clinspark.operators import annotate, reports, roster, warehouse
from clinspark.plans import reports as report_jobs
from clinspark.plans import streams


def test_blocks_without_name_or_value_line_give_rows_and_errors(spark):
    # Invented report files.
    texts = ["S_O_H\nE_O_R\n", "S_O_H\nReport ID\tChecksum\nE_O_R\n", "S_O_H\nE_O_H\nbody\nE_O_R\n"]
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, raw_text string")
    parsed = reports.parse_blocks(reports.cut_blocks(files))
    docs = {r.file_id: r for r in reports.report_documents(parsed).collect()}
    headers = {r.file_id: r.headers for r in parsed.collect()}
    assert headers == {0: {}, 1: {"reportid": "", "checksum": ""}, 2: {}}
    assert [docs[i].rtext for i in range(3)] == ["", "", "body"]
    assert all(docs[i].errors for i in range(3))
    for job in (reports.infer_record_type, reports.scrub_patient_identifier, reports.duplicate_reports, reports.check_batch):
        job(parsed).collect()


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_allocated_ids_have_no_gap_and_lose_no_row(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        new = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("last_name"), F.col("id").alias("extra"))
        out = roster.allocate_ids(new, 7, ["last_name"])
        low, high, n, distinct, rows = out.agg(
            F.min("study_id"), F.max("study_id"), F.count("*"), F.count_distinct("study_id"), F.count_distinct("extra")
        ).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (low, high, n, distinct, rows) == (8, 300_007, 300_000, 300_000, 300_000)


def test_stream_reads_a_table_of_part_files(spark, sf_dir, tmp_path):
    table = pd.read_parquet(f"{sf_dir}/report_files.parquet")
    folder = tmp_path / "report_files.parquet"
    os.makedirs(folder)
    for i in range(3):
        table.iloc[i::3].to_parquet(folder / f"part-{i}.parquet")
    got = sorted(tuple(r) for r in streams.report_index_stream(spark, str(tmp_path)).collect())
    want = sorted(tuple(r) for r in report_jobs.report_index_feed(spark, str(tmp_path)).collect())
    assert got == want and got


def test_icd9_with_a_final_line_break_keeps_its_zero(spark):
    df = spark.createDataFrame([("4010\n",), ("25000",)], "c string")
    assert [r[0] for r in df.select(format_icd9("c")).collect()] == ["401.0\n", "250.0"]


def test_annotated_line_count_equals_the_statistics(spark):
    # Invented reports.
    cases = spark.createDataFrame(
        [(1, "a.x.txt", "lung\n"), (2, "b.x.txt", "lung"), (3, "c.x.txt", "lung\nliver\n")], "doc_id long, report_name string, report_text string"
    )
    evidence = "array<struct<conceptinfo: struct<cui string, preferredname string, semantictypes array<string>>>>"
    mentions = spark.createDataFrame(
        [(1, "a", "lung", [{"conceptinfo": {"cui": "C1", "preferredname": "Lung", "semantictypes": ["zz"]}}])],
        f"mention_no long, barcode string, matchedtext string, evlist {evidence}",
    )
    types = spark.createDataFrame([("bp", "Body part", "red")], "code string, name string, color string")
    stats = {r.report_name: r.n_lines for r in annotate.annotation_stats(cases, mentions).collect()}
    pages = {r.report_name: r.html for r in annotate.annotate_reports(cases, mentions, types).collect()}
    assert stats == {"a.x.txt": 1, "b.x.txt": 1, "c.x.txt": 2}
    assert all(f"<p>lines: {n}," in pages[name] for name, n in stats.items())
    assert "unavailable</li>" not in pages["a.x.txt"]


def test_ontology_nodes_that_share_a_path_stop_the_job(spark):
    nodes = spark.createDataFrame([("a\\", "x", None), ("b\\", "y", 1)], "path string, name string, column_number int")
    assert sorted(warehouse.unique_paths(nodes).collect()) == sorted(nodes.collect())
    with pytest.raises(Exception, match="several ontology nodes"):
        warehouse.unique_paths(nodes.union(nodes.limit(1))).collect()
