"""Warehouse jobs: the ``abstracts`` extract as an i2b2-style star schema.

The extract's columns are its string columns ``subj_id`` .. ``source_file``,
upper-cased and numbered from 1; ``field_dictionary`` describes them and
``registry_items`` names coded columns. Columns the dictionary types as
``NUMERIC`` are numeric, the rest text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators import terminology, warehouse
from clinspark.plans.concepts import DESCRIPTION_MARKER
from clinspark.sources import batches
from clinspark.sources.files import write_delimited
from clinspark.sources.scratch import checkpoint_root, shared_dir
from clinspark.sources.tables import read_table

PROJECT = "DEMO"
DISEASE = "Breast"
LOAD_TS = "2020-01-01 00:00:00"
FILENAME = "abstracts.txt"
FIRST_COLUMN, LAST_COLUMN = "subj_id", "source_file"


class Study:
    """The extract, its described columns and mapping, built once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.extract = read_table(spark, data_dir, "abstracts")
        self.columns = warehouse.study_columns(spark, self.extract, FIRST_COLUMN, LAST_COLUMN)
        self.dictionary = read_table(spark, data_dir, "field_dictionary")
        self.described = warehouse.describe_columns(self.columns, self.dictionary)
        items = read_table(spark, data_dir, "registry_items")
        desc = terminology.extract_descriptions(items, DESCRIPTION_MARKER)
        first = desc.groupBy("item").agg(F.min_by("text", "line_no").alias("description"))
        self.registry = items.select("item", "name").join(first, "item", "left")
        self.mapping = warehouse.column_mapping(self.described, self.registry, FILENAME)
        self.sources = warehouse.study_column_sources(self.extract, FIRST_COLUMN, LAST_COLUMN)

    @cached_property
    def numeric(self) -> list[str]:
        """Names of the numeric columns, read when first needed; one row per extract column at most."""
        return [r[0] for r in self.described.filter(F.col("data_type") == "NUMERIC").select("column_name").collect()]

    def nodes(self) -> DataFrame:
        return warehouse.unique_paths(
            warehouse.ontology_nodes(self.extract, self.mapping, self.sources, self.numeric, PROJECT, DISEASE)
        )

    def patients(self) -> DataFrame:
        return warehouse.patient_dimension(self.extract, PROJECT, LOAD_TS)

    def column_nodes(self) -> DataFrame:
        return warehouse.column_nodes(self.mapping, self.numeric, PROJECT, DISEASE)

    def resolved_cells(self, rows: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
        cells = warehouse.extract_cells(self.extract if rows is None else rows, self.columns, self.numeric, keep=keep)
        return warehouse.resolve_concepts(cells, self.column_nodes(), PROJECT)

    def facts(self, batch: str | None = None, patients: DataFrame | None = None) -> DataFrame:
        """Observation facts; with ``batch``, each carries that column of its extract row as ``batch``.

        ``patients`` are the patient dimension rows where these exist already.
        """
        # Patients join the rows before these are cut into cells.
        resolved = warehouse.resolve_patients(self.extract, self.patients() if patients is None else patients, PROJECT)
        rows, keep = self.extract.join(resolved, "rec_seq"), ["batch"] if batch else []
        if batch:
            rows = rows.withColumn("batch", F.col(batch))
        return warehouse.observation_facts(self.resolved_cells(rows, ["patient_num", *keep]), PROJECT, keep=keep)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary attributes of each extract column."""
    return Study(spark, data_dir).described


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column mapping file rows for the extract."""
    return Study(spark, data_dir).mapping.select("filename", "category", "column_number", "label", "description")


def write_column_mapping(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the column mapping as tab-separated text, by column number."""
    write_delimited(column_mapping(spark, data_dir).orderBy("column_number"), out_dir, sep="\t")


def category_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestor folder paths of the dictionary's ontology categories."""
    d = read_table(spark, data_dir, "field_dictionary")
    return warehouse.category_folders(F.col("ontology_category"), d, PROJECT, DISEASE)


def build_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-column ontology table of the extract."""
    return warehouse.ontology_table(Study(spark, data_dir).nodes(), PROJECT, LOAD_TS)


def concept_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept dimension rows, one per ontology node."""
    return warehouse.concept_dimension(Study(spark, data_dir).nodes(), PROJECT, LOAD_TS)


def concept_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf concepts by column number and node name."""
    return warehouse.concept_keys(Study(spark, data_dir).nodes())


def ontology_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with an observation at or below each ontology node."""
    st = Study(spark, data_dir)
    return warehouse.patients_per_node(st.facts(), st.column_nodes(), PROJECT, DISEASE)


def resolve_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaf concept of every usable extract cell."""
    return Study(spark, data_dir).resolved_cells().select("rec_seq", "column_name", "concept_cd")


def patient_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient dimension rows, one per extract row."""
    return Study(spark, data_dir).patients()


def resolve_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient number of each extract row's subject."""
    st = Study(spark, data_dir)
    return warehouse.resolve_patients(st.extract, st.patients(), PROJECT)


def observation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity-attribute-value facts of the extract."""
    return Study(spark, data_dir).facts()


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loader catalog of the extract's fields."""
    st = Study(spark, data_dir)
    return warehouse.field_catalog(st.described, st.mapping, namespace="study")


def write_concept_keys(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the leaf concept keys as tab-separated text, by column number and node."""
    write_delimited(concept_keys(spark, data_dir).orderBy("column_number", "node"), out_dir, sep="\t")


def warehouse_dir(spark: SparkSession) -> str:
    """A fresh folder under the session's checkpoint directory (shared storage on a cluster)."""
    return shared_dir(spark, f"star-{uuid.uuid4().hex}")


def star_schema_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build ontology, concept, patient and fact tables, append them as Parquet, and report row counts.

    Tables are written under ``out_dir`` (default: a new folder under the
    session's checkpoint directory) and read back, so the returned counts
    are those of the stored tables.
    """
    st = Study(spark, data_dir)
    out_dir = out_dir or warehouse_dir(spark)
    # The nodes feed the ontology and the concept table, the patients their own table and the facts; a reliable
    # checkpoint (in the session's checkpoint directory) computes them once and survives lost executors.
    checkpoint_root(spark)
    nodes, patients = st.nodes().checkpoint(eager=True), st.patients().checkpoint(eager=True)
    tables = {
        "ontology": warehouse.ontology_table(nodes, PROJECT, LOAD_TS),
        "concept_dimension": warehouse.concept_dimension(nodes, PROJECT, LOAD_TS),
        "patient_dimension": patients,
        "observation_fact": st.facts(patients=patients),
    }
    parts = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("append").parquet(path)
        parts.append(spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("table"), F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append patient and fact rows to warehouse tables, then scan the facts back with projection and predicate.

    The tables are Parquet folders under ``out_dir`` (default: a new folder
    under the session's checkpoint folder). Facts are partitioned by value
    type, so the scan's predicate prunes whole folders and its projection
    reads four columns. Returns the numeric facts as stored. For a
    relational database every executor can reach, use
    ``clinspark.sources.jdbc`` with the same tables.
    """
    st = Study(spark, data_dir)
    out_dir = out_dir or warehouse_dir(spark)
    patients_path, facts_path = os.path.join(out_dir, "patient_dimension"), os.path.join(out_dir, "observation_fact")
    checkpoint_root(spark)
    patients = st.patients().checkpoint(eager=True)
    patients.write.mode("append").parquet(patients_path)
    st.facts(patients=patients).write.mode("append").partitionBy("valtype_cd").parquet(facts_path)
    facts = spark.read.parquet(facts_path)
    return facts.filter(F.col("valtype_cd") == "N").select("rec_seq", "patient_num", "concept_cd", "nval_num")


def load_fact_batches(spark: SparkSession, data_dir: str, out_dir: str, files: Sequence[str] | None = None) -> None:
    """Load the facts of each source file of the extract as a batch, of all or of the named ``files``; safe to repeat."""
    st = Study(spark, data_dir)
    facts, names = st.facts("source_file"), st.extract.select(F.col("source_file").alias("batch"))
    if files is not None:
        facts, names = (rows.filter(F.col("batch").isin(list(files))) for rows in (facts, names))
    batches.load_batches(facts, names, out_dir)


def fact_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Facts and patients of every batch that the warehouse holds."""
    facts = batches.read_batches(spark, out_dir, "batch").groupBy("batch")
    counted = facts.agg(F.count(F.lit(1)).alias("n_facts"), F.countDistinct("patient_num").alias("n_patients"))
    known = batches.latest_loads(spark, out_dir, "batch").select("batch")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_facts", "n_patients")]
    return known.join(counted, "batch", "left").select(F.col("batch").alias("source_file"), *counts)


def warehouse_reload_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every batch of facts and load them all again, as a rerun would; count what the warehouse then holds."""
    out_dir = out_dir or warehouse_dir(spark)
    for _ in range(2):
        load_fact_batches(spark, data_dir, out_dir)
    return fact_batches(spark, out_dir)


_COLS = """
  cols AS (SELECT * FROM (VALUES ('SUBJ_ID',1),('STUDY_ID',2),('AGE',3),('SEX',4),('RACE',5),('PRIMARY_SITE',6),
           ('SITE_DESC',7),('HISTOLOGY',8),('STAGE',9),('GRADE',10),('LATERALITY',11),('DX_DATE',12),
           ('CONTACT_DATE',13),('DX_CODE',14),('CUI_SET',15),('COMMENTS',16),('SOURCE_FILE',17)) t(column_name, position)),
  cand AS (SELECT c.column_name, c.position, d.*,
                  row_number() OVER (PARTITION BY c.column_name ORDER BY d.field_name <> c.column_name, d.field_name COLLATE "C") AS k
           FROM cols c LEFT JOIN field_dictionary d ON upper(d.field_name) = c.column_name),
  described AS (
    SELECT column_name, position, label, coalesce(phi <> '', false) AS phi, naaccr_code,
           CASE WHEN coalesce(data_type, '') = '' THEN 'CATEGORY' ELSE data_type END AS data_type,
           coalesce(pk <> '', false) AS is_key, ontology_category AS category
    FROM cand WHERE k = 1)
"""

DESCRIBE_COLUMNS_SQL = f"WITH {_COLS} SELECT * FROM described"

COLUMN_MAPPING_SQL = f"""
WITH {_COLS},
  l AS (SELECT item, unnest(string_split(doc_html, chr(10))) AS line,
               unnest(generate_series(1, len(string_split(doc_html, chr(10))))) AS line_no FROM registry_items),
  d AS (SELECT item, arg_min(regexp_replace(regexp_replace(line, '<[^>]*>', '', 'g'), '&#8217;|&#8220;|&#8221;', '', 'g'), line_no) AS description
        FROM l WHERE contains(line, '<div class=''content chap10-para''>') GROUP BY item),
  r AS (SELECT i.item, i.name, d.description FROM registry_items i LEFT JOIN d USING (item)),
  j AS (SELECT x.*, r.name AS rname, r.description AS rdesc
        FROM described x LEFT JOIN r ON r.item = CASE WHEN regexp_full_match(x.naaccr_code, '[0-9]+') THEN TRY_CAST(x.naaccr_code AS INTEGER) END)
SELECT 'abstracts.txt' AS filename,
       CASE WHEN coalesce(category, '') = '' THEN 'Other' ELSE category END AS category,
       position AS column_number,
       CASE WHEN naaccr_code IS NOT NULL AND rname IS NOT NULL THEN rname
            WHEN naaccr_code IS NOT NULL THEN label
            WHEN coalesce(label, '') <> '' THEN label ELSE column_name END AS label,
       CASE WHEN naaccr_code IS NOT NULL AND rname IS NOT NULL THEN CASE WHEN coalesce(rdesc, '') <> '' THEN rdesc ELSE rname END
            WHEN naaccr_code IS NOT NULL THEN label
            WHEN coalesce(label, '') <> '' THEN label ELSE column_name END AS description
FROM j
"""

CATEGORY_FOLDERS_SQL = """
WITH p AS (SELECT string_split(ontology_category, '+') AS parts FROM field_dictionary
           WHERE ontology_category IS NOT NULL AND ontology_category <> ''),
x AS (SELECT DISTINCT '\\Public Studies\\DEMO\\Breast\\' || array_to_string(parts[1:k], '\\') || '\\' AS path
      FROM p, generate_series(1, len(parts)) g(k))
SELECT path, CAST(len(string_split(path, '\\')) - 3 AS INT) AS level FROM x
"""

_NUM = "CASE WHEN regexp_full_match(trim(age, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(age, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE) END"

PATIENT_DIMENSION_SQL = f"""
SELECT rec_seq, row_number() OVER (ORDER BY rec_seq) AS patient_num, substr(sex, 1, 49) AS sex_cd,
       {_NUM} AS age_in_years_num, race AS race_cd,
       TIMESTAMP '2020-01-01 00:00:00' AS update_date, TIMESTAMP '2020-01-01 00:00:00' AS download_date,
       TIMESTAMP '2020-01-01 00:00:00' AS import_date,
       CASE WHEN subj_id IS NOT NULL THEN 'DEMO:' || subj_id END AS sourcesystem_cd
FROM abstracts
"""

RESOLVE_PATIENTS_SQL = """
WITH p AS (SELECT subj_id, min(rn) AS patient_num FROM (SELECT subj_id, row_number() OVER (ORDER BY rec_seq) AS rn FROM abstracts)
           WHERE subj_id IS NOT NULL GROUP BY 1)
SELECT a.rec_seq, p.patient_num FROM abstracts a JOIN p USING (subj_id)
"""
