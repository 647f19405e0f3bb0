"""Roster jobs over ``roster_rows`` (master and incoming feeds) and ``surgery_dates``.

``row_no`` is the file position. Master rows carry a ``study_id``; incoming
rows do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators import records, roster
from clinspark.plans import chunks
from clinspark.sources.files import write_delimited, write_json_records
from clinspark.sources.tables import read_table

ORD = "row_no"
EXPORT_FIELDS = ["study_id", "last_name", "first_name", "dob", "mrn_a", "mrn_b"]


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = roster.normalize_identity(read_table(spark, data_dir, "roster_rows"))
    return roster.split_roster(rows)


def normalize_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised identity of every roster row that is not blank."""
    rows = roster.normalize_identity(read_table(spark, data_dir, "roster_rows"))
    return rows.select(ORD, *roster.IDENTITY)


def match_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning patients with the master's study id and record numbers."""
    master, incoming = _sides(spark, data_dir)
    return roster.match_roster(master, incoming, ORD)


def new_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming identities missing from the master roster."""
    master, incoming = _sides(spark, data_dir)
    return roster.new_identities(incoming, master)


def shared_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities present in both the incoming feed and the master roster."""
    master, incoming = _sides(spark, data_dir)
    return roster.shared_identities(incoming, master)


def enrol_new_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import rows for new patients with consecutive study ids."""
    master, incoming = _sides(spark, data_dir)
    return roster.enrol_new_patients(master, incoming)


def master_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to append to the master roster, sorted by study id."""
    master, incoming = _sides(spark, data_dir)
    return roster.master_additions(roster.enrol_new_patients(master, incoming), incoming, ORD)


def reconcile_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming identity as returning or new, with its study id and record numbers."""
    master, incoming = _sides(spark, data_dir)
    return roster.reconcile(master, incoming, ORD)


def write_roster_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the returning-patient list, the master additions and the import rows as delimited files.

    Additions are globally sorted by study id (a range-partitioned sort, so
    part files in name order hold ascending ids); each output is a folder of
    part files under ``out_dir``.
    """
    master, incoming = _sides(spark, data_dir)
    enrolled = roster.enrol_new_patients(master, incoming)
    write_delimited(roster.match_roster(master, incoming, ORD), f"{out_dir}/returning")
    write_delimited(roster.master_additions(enrolled, incoming, ORD).orderBy("study_id"), f"{out_dir}/master_additions")
    write_delimited(enrolled, f"{out_dir}/import")


def pad_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master record numbers left-padded with zeros to nine characters."""
    master, _ = roster.split_roster(read_table(spark, data_dir, "roster_rows"))
    return roster.pad_mrns(master).select(ORD, "mrn_a", "mrn_b")


def master_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest master row per patient with padded MRNs and surgery dates in source order."""
    master, _ = roster.split_roster(read_table(spark, data_dir, "roster_rows"))
    events = read_table(spark, data_dir, "surgery_dates")
    return roster.master_with_dates(master, events, ORD)


def write_master_file(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the master file with surgery dates as delimited text, by study id across part files."""
    write_delimited(master_with_dates(spark, data_dir).orderBy("study_id"), out_dir)


def registry_notes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled note reports of registry patients, found by either of the patient's record numbers."""
    return roster.link_reports(chunks.assemble_reports(spark, data_dir), master_with_dates(spark, data_dir))


def patient_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per master patient with its surgery events in order."""
    master, _ = roster.split_roster(read_table(spark, data_dir, "roster_rows"))
    parent = roster.latest_per_key(master, ["study_id"], ORD, ["last_name", "first_name", "dob"])
    events = read_table(spark, data_dir, "surgery_dates").select("study_id", "event_no", "date_of_surgery")
    return records.nest_children(parent, "study_id", {"surgeries": (events, "event_no")})


def write_patient_documents(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write one JSON document per master patient, a line each."""
    write_json_records(patient_documents(spark, data_dir), out_dir)


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen fields of every master roster row (no id filter)."""
    master, _ = roster.split_roster(read_table(spark, data_dir, "roster_rows"))
    return roster.export_records(master, EXPORT_FIELDS, ids=(), ord=ORD)


_NORM = """
  norm AS (
    SELECT row_no, study_id, mrn_a, mrn_b,
           upper(regexp_replace(coalesce(last_name, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS last_name,
           upper(regexp_replace(coalesce(first_name, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) AS first_name,
           regexp_replace(coalesce(dob, ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS dob
    FROM roster_rows),
  ok AS (SELECT * FROM norm WHERE last_name <> '' OR first_name <> '' OR dob <> ''),
  m AS (SELECT * FROM ok WHERE study_id IS NOT NULL),
  i AS (SELECT * FROM ok WHERE study_id IS NULL),
  newids AS (SELECT last_name, first_name, dob FROM i EXCEPT SELECT last_name, first_name, dob FROM m),
  enrolled AS (
    SELECT (SELECT coalesce(max(study_id), 0) FROM m)
             + row_number() OVER (ORDER BY last_name COLLATE "C", first_name COLLATE "C", dob COLLATE "C") AS study_id,
           last_name, first_name, dob
    FROM newids),
  mlast AS (SELECT last_name, first_name, dob, arg_max_null(study_id, row_no) AS study_id,
                   arg_max_null(mrn_a, row_no) AS mrn_a, arg_max_null(mrn_b, row_no) AS mrn_b
            FROM m GROUP BY 1, 2, 3),
  ilast AS (SELECT last_name, first_name, dob, arg_max_null(mrn_a, row_no) AS mrn_a, arg_max_null(mrn_b, row_no) AS mrn_b
            FROM i GROUP BY 1, 2, 3)
"""

NORMALIZE_IDENTITY_SQL = f"WITH {_NORM} SELECT row_no, last_name, first_name, dob FROM ok"

MATCH_ROSTER_SQL = f"""WITH {_NORM}
SELECT last_name, first_name, dob, study_id, mrn_a, mrn_b FROM mlast
WHERE (last_name, first_name, dob) IN (SELECT (last_name, first_name, dob) FROM i)
"""

NEW_IDENTITIES_SQL = f"WITH {_NORM} SELECT * FROM newids"

SHARED_IDENTITIES_SQL = f"""WITH {_NORM}
SELECT last_name, first_name, dob FROM i INTERSECT SELECT last_name, first_name, dob FROM m
"""

ENROL_NEW_PATIENTS_SQL = f"""WITH {_NORM}
SELECT study_id, last_name, first_name, dob, '0' AS registry_complete, 'registry_arm_1' AS redcap_event_name,
       '' AS gender, '' AS race
FROM enrolled
"""

MASTER_ADDITIONS_SQL = f"""WITH {_NORM}
SELECT e.study_id, e.last_name, e.first_name, e.dob, l.mrn_a, l.mrn_b
FROM enrolled e JOIN ilast l USING (last_name, first_name, dob)
"""

RECONCILE_ROSTER_JOB_SQL = f"""WITH {_NORM}
SELECT last_name, first_name, dob, 'returning' AS status, study_id, mrn_a, mrn_b FROM mlast
WHERE (last_name, first_name, dob) IN (SELECT (last_name, first_name, dob) FROM i)
UNION ALL
SELECT e.last_name, e.first_name, e.dob, 'new', e.study_id, l.mrn_a, l.mrn_b
FROM enrolled e JOIN ilast l USING (last_name, first_name, dob)
"""

_PAD = "CASE WHEN {c} IS NULL OR {c} = '' OR length({c}) >= 9 THEN {c} ELSE lpad({c}, 9, '0') END"

PAD_IDENTIFIERS_SQL = f"""
SELECT row_no, {_PAD.format(c='mrn_a')} AS mrn_a, {_PAD.format(c='mrn_b')} AS mrn_b
FROM roster_rows WHERE study_id IS NOT NULL
"""

MASTER_WITH_DATES_SQL = f"""
WITH latest AS (
  SELECT study_id, arg_max_null(mrn_a, row_no) AS mrn_a, arg_max_null(mrn_b, row_no) AS mrn_b
  FROM roster_rows WHERE study_id IS NOT NULL GROUP BY 1),
padded AS (SELECT study_id, {_PAD.format(c='mrn_a')} AS mrn_a, {_PAD.format(c='mrn_b')} AS mrn_b FROM latest),
kept AS (SELECT * FROM padded WHERE coalesce(mrn_a, '') <> '' OR coalesce(mrn_b, '') <> ''),
d AS (SELECT study_id, date_of_surgery,
             row_number() OVER (PARTITION BY study_id ORDER BY event_no) AS k
      FROM surgery_dates WHERE date_of_surgery IS NOT NULL AND date_of_surgery <> ''),
p AS (SELECT study_id,
             max(date_of_surgery) FILTER (WHERE k = 1) AS surg_date_1,
             max(date_of_surgery) FILTER (WHERE k = 2) AS surg_date_2,
             max(date_of_surgery) FILTER (WHERE k = 3) AS surg_date_3,
             max(date_of_surgery) FILTER (WHERE k = 4) AS surg_date_4,
             max(date_of_surgery) FILTER (WHERE k = 5) AS surg_date_5,
             count(*) AS n
      FROM d GROUP BY 1)
SELECT kept.study_id, mrn_a, mrn_b, surg_date_1, surg_date_2, surg_date_3, surg_date_4, surg_date_5,
       CAST(coalesce(n, 0) AS INT) AS n_dates
FROM kept LEFT JOIN p USING (study_id)
"""

PATIENT_DOCUMENTS_SQL = """
WITH latest AS (
  SELECT study_id, arg_max_null(last_name, row_no) AS last_name, arg_max_null(first_name, row_no) AS first_name,
         arg_max_null(dob, row_no) AS dob
  FROM roster_rows WHERE study_id IS NOT NULL GROUP BY 1),
ev AS (SELECT study_id, list({'event_no': event_no, 'date_of_surgery': date_of_surgery} ORDER BY event_no) AS surgeries
       FROM surgery_dates GROUP BY 1)
SELECT latest.study_id, last_name, first_name, dob, surgeries FROM latest LEFT JOIN ev USING (study_id)
"""

EXPORT_RECORDS_SQL = """
SELECT row_no, study_id, last_name, first_name, dob, mrn_a, mrn_b FROM roster_rows WHERE study_id IS NOT NULL
"""
