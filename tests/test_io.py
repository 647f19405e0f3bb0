import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from clinspark.operators import records, reports
from clinspark.plans import reports as report_jobs
from clinspark.sources import bulk, files, jdbc
from clinspark.streaming import index_stream


def _tmp():
    return tempfile.mkdtemp(prefix="clinspark-io-")


def test_delimited_round_trip_keeps_text_and_order(spark):
    rows = [(1, "a,b", 'say "hi"'), (2, "line1\nline2", "café"), (3, None, "NA"), (4, "", " x ")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = os.path.join(_tmp(), "t.csv")
    files.write_delimited(df.coalesce(1), path)
    back = files.read_delimited(spark, path, na_values=None).orderBy("ord").collect()
    assert [r.id for r in back] == ["1", "2", "3", "4"]
    assert back[0].a == "a,b" and back[0].b == 'say "hi"' and back[1].a == "line1\nline2" and back[1].b == "café"
    assert back[2].b == "NA" and back[3].b == " x "
    nulls = files.read_delimited(spark, path).orderBy("ord").collect()
    assert nulls[2].b is None


def test_json_records_and_envelope(spark):
    d = _tmp()
    with open(os.path.join(d, "a.json"), "w") as f:
        json.dump([{"id": 1, "REPORT_YEAR": "2016"}, {"id": 2, "REPORT_YEAR": "2017"}], f)
    with open(os.path.join(d, "skip.txt"), "w") as f:
        f.write("not json")
    assert files.read_json_records(spark, d).count() == 2
    e = _tmp()
    env = {"ingest_data": {"gmeta": [{"subject": "s1", "content": {"x": 1}}, {"subject": "s2", "content": {"x": 2}}]}}
    with open(os.path.join(e, "env.json"), "w") as f:
        json.dump(env, f)
    got = sorted((r.subject, json.loads(r.entry)["content"]["x"]) for r in files.read_json_envelope(spark, e).collect())
    assert got == [("s1", 1), ("s2", 2)]


def test_text_lines(spark):
    d = _tmp()
    with open(os.path.join(d, "r1.txt"), "w") as f:
        f.write("one two\n\nthree")
    rows = files.read_text_lines(spark, d).orderBy("line_no").collect()
    assert [(r.docref, r.line_no, r.text) for r in rows] == [("r1.txt", 1, "one two"), ("r1.txt", 2, ""), ("r1.txt", 3, "three")]


def test_bulk_batches_keep_every_record(spark):
    for n in (2, 3, 4, 7):
        actions = spark.range(n).select(
            F.lit("i").alias("_index"), F.lit("t").alias("_type"), F.col("id").cast("string").alias("_id"),
            F.to_json(F.struct("id")).alias("source"),
        ).coalesce(1)
        path = os.path.join(_tmp(), "bulk")
        bulk.write_bulk(actions, path, batch_size=3)
        lines = [l for p in sorted(os.listdir(path)) if p.startswith("part-") for l in open(os.path.join(path, p)).read().splitlines()]
        assert len(lines) == 2 * n
        parts = [p for p in os.listdir(path) if p.startswith("part-")]
        assert len(parts) == -(-n // 3)


def test_jdbc_round_trip_with_embedded_derby(spark):
    # An in-memory database inside this JVM; no server is started.
    url = "jdbc:derby:memory:clinspark_test;create=true"
    df = spark.createDataFrame([(1, "F", "DEMO:1"), (2, "M", "DEMO:2")], "patient_num int, sex_cd string, sourcesystem_cd string")
    jdbc.load_warehouse(df, url, "PATIENTS", properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    # Spark's writer quotes column names, so they keep their lower case.
    back = jdbc.read_database(spark, url, "PATIENTS", ['"patient_num"', '"sex_cd"'], '"patient_num" < 2',
                              properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}).collect()
    assert [(r.patient_num, r.sex_cd) for r in back] == [(1, "F")]


def test_upsert_by_key_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    updates = spark.createDataFrame([(2, "B", 1), (2, "BB", 2), (3, "c", 1)], "k long, v string, o long")
    once = records.upsert_by_key(target, updates, "k", ord="o")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "BB")]
    twice = records.upsert_by_key(once, updates, "k", ord="o")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
    with_insert = records.upsert_by_key(target, updates, "k", ord="o", insert=True)
    assert sorted(tuple(r) for r in with_insert.collect()) == [(1, "a"), (2, "BB"), (3, "c")]


def test_stream_restart_takes_only_new_files(spark, sf_dir):
    src = pd.read_parquet(f"{sf_dir}/report_files.parquet")
    inbox = _tmp()
    run = _tmp()
    sink, chk = os.path.join(run, "sink"), os.path.join(run, "chk")
    half = len(src) // 2
    src.iloc[:half].to_parquet(os.path.join(inbox, "batch1.parquet"))
    index_stream.run_index_load(spark, inbox, sink, chk, max_files_per_trigger=1)
    first = index_stream.read_index_actions(spark, sink).count()
    src.iloc[half:].to_parquet(os.path.join(inbox, "batch2.parquet"))
    index_stream.run_index_load(spark, inbox, sink, chk, max_files_per_trigger=1)
    index_stream.run_index_load(spark, inbox, sink, chk, max_files_per_trigger=1)
    got = index_stream.read_index_actions(spark, sink)
    want = report_jobs.report_index_feed(spark, sf_dir)
    assert 0 < first < got.count()
    assert got.count() == want.count() == got.select("_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_framed_writer_round_trip(spark, sf_dir):
    parsed = reports.with_validation(report_jobs._parsed(spark, sf_dir)).filter(F.size("errors") == 0)
    path = os.path.join(_tmp(), "framed")
    files.write_framed(parsed, path)
    back = reports.parse_blocks(reports.cut_blocks(files.read_report_files(spark, path)))
    a = parsed.select("headers", "rtext")
    b = back.select("headers", "rtext")
    assert a.count() == b.count()
    assert a.select(F.to_json(F.map_entries(F.map_from_entries(F.array_sort(F.map_entries("headers"))))).alias("h"), "rtext") \
        .exceptAll(b.select(F.to_json(F.map_entries(F.map_from_entries(F.array_sort(F.map_entries("headers"))))).alias("h"), "rtext")).count() == 0


def test_manifest_names_match_files_by_trailing_path(spark):
    d = _tmp()
    os.makedirs(os.path.join(d, "ov", "nationwide"))
    os.makedirs(os.path.join(d, "brca"))
    with open(os.path.join(d, "ov", "nationwide", "p1.xml"), "w") as f:
        f.write("<a>1</a>")
    with open(os.path.join(d, "brca", "p2.xml"), "w") as f:
        f.write("<a>2</a>")
    manifest = os.path.join(_tmp(), "manifest.tsv")
    with open(manifest, "w") as f:
        f.write("id\tfilename\n1\tnationwide/p1.xml\n2\tbrca/p2.xml\n3\tbrca/gone.xml\n4\tbrca/p2.pdf\n5\tp1.xml\n")
    got = {r.name: (r.status, r.xml) for r in files.read_manifest_files(spark, manifest, d).collect()}
    assert got == {
        "nationwide/p1.xml": ("loaded", "<a>1</a>"),
        "brca/p2.xml": ("loaded", "<a>2</a>"),
        "brca/gone.xml": ("missing", None),
        "p1.xml": ("loaded", "<a>1</a>"),
    }


def test_manifest_files_in_other_encodings(spark):
    d = _tmp()
    text = "<a>é</a>"
    for name in ("utf-8", "latin-1", "utf-16"):
        with open(os.path.join(d, f"{name}.xml"), "wb") as f:
            f.write(text.encode(name))
    manifest = os.path.join(_tmp(), "manifest.tsv")
    with open(manifest, "w") as f:
        f.write("id\tfilename\n1\tutf-8.xml\n2\tlatin-1.xml\n3\tutf-16.xml\n")
    assert [(r.status, r.xml) for r in files.read_manifest_files(spark, manifest, d).collect()] == [("loaded", text)] * 3


def test_stream_job_equals_batch_feed(spark, odd_dir):
    from clinspark.plans import streams

    got = sorted(tuple(r) for r in streams.report_index_stream(spark, odd_dir).collect())
    want = sorted(tuple(r) for r in report_jobs.report_index_feed(spark, odd_dir).collect())
    assert got == want
