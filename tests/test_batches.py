"""Repeated, partial and interrupted warehouse loads leave every fact once."""

from collections import defaultdict

import pandas as pd
import pytest

from clinspark.plans import cases, warehouse
from clinspark.sources import batches


def test_batches_are_replaced_whole(spark, tmp_path):
    folder, schema = str(tmp_path / "table"), "batch string, v int"

    def load(*rows, names, stop=False):
        parts = spark.createDataFrame(list(rows), schema), spark.createDataFrame([(n,) for n in names], "batch string")
        batches.stage(*parts, folder) if stop else batches.load_batches(*parts, folder)

    def held():
        return sorted(tuple(r) for r in batches.read_batches(spark, folder, "batch").select("batch", "v").collect())

    load(("a", 1), ("a", 1), ("b", 2), names="abc")
    assert held() == [("a", 1), ("a", 1), ("b", 2)]
    load(("a", 5), ("a", 6), names="a", stop=True)
    assert held() == [("a", 1), ("a", 1), ("b", 2)]
    load(("a", 5), ("c", 7), names="ac")
    assert held() == [("a", 5), ("b", 2), ("c", 7)]
    load(names="c")
    assert held() == [("a", 5), ("b", 2)]
    assert {r.batch for r in batches.latest_loads(spark, folder, "batch").collect()} == {"a", "b", "c"}


@pytest.mark.parametrize("name", ["sf", "odd"])
def test_reload_counts_every_fact_once(spark, sf_dir, odd_dir, tmp_path, name):
    folder, out = (sf_dir if name == "sf" else odd_dir), str(tmp_path / "facts")
    files = dict(pd.read_parquet(f"{folder}/abstracts.parquet")[["rec_seq", "source_file"]].itertuples(index=False))
    found = {file: [0, set()] for file in files.values()}
    for r in warehouse.observation_facts(spark, folder).select("rec_seq", "patient_num").collect():
        found[files[r.rec_seq]][0] += 1
        found[files[r.rec_seq]][1].add(r.patient_num)
    want = {(file, n, len(patients)) for file, (n, patients) in found.items()}
    assert set(map(tuple, warehouse.warehouse_reload_job(spark, folder, out).collect())) == want
    warehouse.load_fact_batches(spark, folder, out, sorted(found)[:1])
    again = warehouse.fact_batches(spark, out).collect()
    assert len(again) == len(want) and set(map(tuple, again)) == want


def test_written_concept_keys(spark, odd_dir, tmp_path):
    warehouse.write_concept_keys(spark, odd_dir, str(tmp_path / "keys"))
    nodes = defaultdict(set)
    for r in spark.read.option("escape", '"').option("multiLine", True).csv(str(tmp_path / "keys"), sep="\t", header=True, ignoreLeadingWhiteSpace=False).collect():
        nodes[int(r.column_number)].add(r.concept_cd)
    want = defaultdict(set)
    for r in warehouse.concept_keys(spark, odd_dir).collect():
        want[r.column_number].add(r.concept_cd)
    assert nodes == want


def test_upsert_writes_only_touched_buckets(spark, tmp_path):
    folder = str(tmp_path / "texts")
    rows = [(k, "plain" if k % 40 else f"t{k}é") for k in range(200)]
    batches.create_keyed_table(spark.createDataFrame(rows, "doc_id long, report_text string"), "doc_id", folder, buckets=32)
    before = {r.bucket: r.load for r in batches.latest_loads(spark, folder, "bucket").collect()}
    cases.clean_stored_texts(spark, folder)
    after = {r.bucket: r.load for r in batches.latest_loads(spark, folder, "bucket").collect()}
    assert len(before) == len(after) == 32 and 0 < sum(before[b] != after[b] for b in before) <= 5
    held = batches.read_keyed_table(spark, folder)
    assert sorted(map(tuple, held.collect())) == [(k, t.replace("é", "")) for k, t in rows]
    more = spark.createDataFrame([(7, "a", 1), (7, "b", 2), (900, "new", 1)], "doc_id long, report_text string, o int")
    batches.upsert_rows(more, "doc_id", folder, ord="o", insert=True)
    assert {(7, "b"), (900, "new")} <= set(map(tuple, batches.read_keyed_table(spark, folder).collect()))
    assert batches.read_keyed_table(spark, folder).count() == 201
