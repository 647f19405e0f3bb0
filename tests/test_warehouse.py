import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clinspark.operators import warehouse as ops
from clinspark.plans import warehouse
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("describe_columns", warehouse.DESCRIBE_COLUMNS_SQL),
    ("column_mapping", warehouse.COLUMN_MAPPING_SQL),
    ("category_folders", warehouse.CATEGORY_FOLDERS_SQL),
    ("patient_dimension", warehouse.PATIENT_DIMENSION_SQL),
    ("resolve_patients", warehouse.RESOLVE_PATIENTS_SQL),
]


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(warehouse, name)(spark, folder), duck_for(folder), sql)


FACTS_SQL = """
WITH p AS (SELECT subj_id, min(rn) AS patient_num FROM (SELECT subj_id, row_number() OVER (ORDER BY rec_seq) AS rn FROM abstracts)
           WHERE subj_id IS NOT NULL GROUP BY 1),
l AS (SELECT * FROM (SELECT rec_seq, subj_id, age AS "AGE", sex AS "SEX", race AS "RACE", primary_site AS "PRIMARY_SITE",
                     site_desc AS "SITE_DESC", histology AS "HISTOLOGY", stage AS "STAGE", grade AS "GRADE",
                     laterality AS "LATERALITY", dx_date AS "DX_DATE", contact_date AS "CONTACT_DATE", dx_code AS "DX_CODE",
                     cui_set AS "CUI_SET", comments AS "COMMENTS", source_file AS "SOURCE_FILE" FROM abstracts)
      UNPIVOT (raw FOR column_name IN ("AGE", "SEX", "RACE", "PRIMARY_SITE", "SITE_DESC", "HISTOLOGY", "STAGE", "GRADE",
               "LATERALITY", "DX_DATE", "CONTACT_DATE", "DX_CODE", "CUI_SET", "COMMENTS", "SOURCE_FILE"))),
t AS (SELECT *, trim(raw, ' ' || chr(9) || chr(13) || chr(10)) AS v FROM l)
SELECT t.rec_seq, column_name, p.patient_num,
       CASE WHEN column_name = 'AGE' THEN 'N' ELSE 'T' END AS valtype_cd,
       CASE WHEN column_name = 'AGE' THEN 'E' ELSE v END AS tval_char,
       CASE WHEN column_name = 'AGE' THEN CAST(v AS DOUBLE) END AS nval_num
FROM t JOIN p USING (subj_id)
WHERE v NOT IN ('', 'NA')
  AND ((column_name = 'AGE' AND regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
       OR (column_name <> 'AGE' AND NOT regexp_full_match(v, '[0-9]+')))
"""


def test_observation_facts(spark, folder):
    facts = warehouse.observation_facts(spark, folder)
    assert_same(facts.select("rec_seq", "column_name", "patient_num", "valtype_cd", "tval_char", "nval_num"), duck_for(folder), FACTS_SQL)
    concepts = warehouse.concept_dimension(spark, folder)
    assert facts.join(concepts, "concept_cd", "left_anti").count() == 0
    assert facts.filter(F.col("encounter_num") != F.col("patient_num")).count() == 0


def test_ontology_is_a_tree(spark, folder):
    onto = warehouse.build_ontology(spark, folder)
    assert len(onto.columns) == 20
    assert onto.groupBy("c_fullname").count().filter("count > 1").count() == 0
    parent = F.regexp_replace("c_fullname", r"[^\\]*\\$", "")
    orphans = onto.filter("c_hlevel > 1").select(parent.alias("p")).join(
        onto.select(F.col("c_fullname").alias("p")), "p", "left_anti"
    )
    assert orphans.count() == 0
    assert onto.filter("c_hlevel = 1").count() == 1


def test_hand_worked_star(spark):
    extract = spark.createDataFrame(
        [(1, "s1", "st", "40", "F", "Asian"), (2, "s2", "st", "0", "M", "99")],
        "rec_seq long, subj_id string, study_id string, age string, sex string, race string",
    )
    cols = ops.study_columns(spark, extract, "subj_id", "race")
    dictionary = spark.createDataFrame(
        [(c, c.title(), "", None, "NUMERIC" if c == "AGE" else "CATEGORY", "", "Demo") for c in ["SUBJ_ID", "STUDY_ID", "AGE", "SEX", "RACE"]],
        "field_name string, label string, phi string, naaccr_code string, data_type string, pk string, ontology_category string",
    )
    described = ops.describe_columns(cols, dictionary)
    registry = spark.createDataFrame([], "item int, name string, description string")
    mapping = ops.column_mapping(described, registry, "x.txt")
    sources = {r.column_name: r.source for r in cols.collect()}
    nodes = ops.ontology_nodes(extract, mapping, sources, ["AGE"], "DEMO", "Breast")
    assert sorted(r.name for r in nodes.collect()) == sorted(["DEMO", "Breast", "Demo", "Age", "Sex", "F", "M", "Race", "Asian"])
    patients = ops.patient_dimension(extract, "DEMO", "2020-01-01 00:00:00")
    rows = extract.join(ops.resolve_patients(extract, patients, "DEMO"), "rec_seq")
    cells = ops.extract_cells(rows, cols, ["AGE"], keep=["patient_num"])
    resolved = ops.resolve_concepts(cells, ops.column_nodes(mapping, ["AGE"], "DEMO", "Breast"), "DEMO")
    facts = ops.observation_facts(resolved, "DEMO")
    assert facts.join(ops.concept_keys(nodes), "concept_cd", "left_anti").count() == 0
    counts = {r.path: (r.level, r.n_patients) for r in ops.patients_per_node(facts, ops.column_nodes(mapping, ["AGE"], "DEMO", "Breast"), "DEMO", "Breast").collect()}
    assert counts["\\Public Studies\\DEMO\\"] == (1, facts.select("patient_num").distinct().count())
    assert set(counts) == {r.path for r in nodes.collect()}
    assert facts.count() == 5
    assert facts.filter("column_name = 'AGE' AND nval_num = 0").count() == 1


def test_load_warehouse_scans_back_what_was_appended(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="clinspark-wh-"), "wh")
    got = warehouse.load_warehouse(spark, odd_dir, out)
    want = warehouse.observation_facts(spark, odd_dir).filter("valtype_cd = 'N'").select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(valtype_cd" in plan and "ReadSchema: struct<rec_seq:bigint,patient_num:bigint,concept_cd:string,nval_num:double>" in plan
    warehouse.load_warehouse(spark, odd_dir, out)
    assert spark.read.parquet(os.path.join(out, "patient_dimension")).count() == 2 * warehouse.patient_dimension(spark, odd_dir).count()


def test_star_schema_load_stores_every_table(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="clinspark-star-"), "star")
    counts = {r.table: r.rows for r in warehouse.star_schema_load(spark, odd_dir, out).collect()}
    assert counts == {
        "ontology": warehouse.build_ontology(spark, odd_dir).count(),
        "concept_dimension": warehouse.concept_dimension(spark, odd_dir).count(),
        "patient_dimension": warehouse.patient_dimension(spark, odd_dir).count(),
        "observation_fact": warehouse.observation_facts(spark, odd_dir).count(),
    }


def test_field_catalog_covers_every_described_column(spark, odd_dir):
    cat = {r.name: r for r in warehouse.field_catalog(spark, odd_dir).collect()}
    described = {r.column_name: r for r in warehouse.describe_columns(spark, odd_dir).collect()}
    mapping = {r.column_number: r for r in warehouse.column_mapping(spark, odd_dir).collect()}
    assert set(cat) == set(described)
    for name, r in cat.items():
        d = described[name]
        assert (r.position, r.type, r.phi) == (d.position, d.data_type, d.phi)
        assert r.namespace == ("key" if d.is_key else "study")
        assert (r.label, r.definition) == (mapping[d.position].label, mapping[d.position].description)


def test_patients_count_once_where_a_value_has_the_path_of_a_column(spark):
    """Column B lies in a folder named like column A, so A's value "b" is B's node."""
    facts = spark.createDataFrame(
        [(1, "A", "T", "b"), (1, "B", "T", "z"), (2, "B", "T", "z"), (3, "A", "T", "c"), (3, "A", "T", "c"), (4, "B", "N", "E")],
        "patient_num long, column_name string, valtype_cd string, tval_char string",
    )
    base = "\\Public Studies\\DEMO\\"
    columns = spark.createDataFrame([("A", "C", f"{base}C\\a\\"), ("B", "C+a", f"{base}C\\a\\b\\")], "column_name string, category string, cpath string")
    counts = ops.patients_per_node(facts, columns, "DEMO", None)
    assert "count(distinct" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {r.path.removeprefix(base): r.n_patients for r in counts.collect()} == {"": 4, "C\\": 4, "C\\a\\": 4, "C\\a\\b\\": 3, "C\\a\\b\\z\\": 2, "C\\a\\c\\": 1}
