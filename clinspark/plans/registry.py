"""Registry extract jobs over the ``abstracts`` table.

``rec_seq`` is the file position, ``subj_id`` the patient key. Each job
takes ``(spark, data_dir)`` and returns a DataFrame; the ``*_SQL`` constants
state the same results in SQL over the raw tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.columns import format_icd9 as format_icd9_col
from clinspark.operators import profile, records
from clinspark.sources.files import write_delimited, write_headed_lines
from clinspark.sources.tables import read_table

KEY = "subj_id"
ORD = "rec_seq"
DATE_COLUMNS = ["dx_date", "contact_date"]


def abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abstracts")


def merged_columns(df: DataFrame) -> list[str]:
    """The columns merged per subject: every string column but the key."""
    return [c for c in profile.text_columns(df) if c != KEY]


def dedupe_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstract rows without whole-row repeats, keeping the last copy by position."""
    out = records.dedupe_rows(abstracts(spark, data_dir), ORD, keep="last")
    return out.select(ORD, KEY, "study_id", "received_at")


def duplicate_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated subject keys before and after dropping repeated rows."""
    return records.duplicate_key_summary(abstracts(spark, data_dir), KEY, ORD)


def repeat_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots each merged column needs: the most distinct values one subject holds."""
    df = abstracts(spark, data_dir)
    return records.repeat_widths(df, KEY, ORD, merged_columns(df))


def merge_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of each subject folded into one record, in long (subject, column, slot) form."""
    df = abstracts(spark, data_dir)
    return records.merge_long(df, KEY, ORD, merged_columns(df))


def merged_records_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per subject, every column an array of its distinct values in order; null-key rows unmerged."""
    df = abstracts(spark, data_dir)
    return records.merged_arrays(df, KEY, ORD, merged_columns(df))


def write_merged_file(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the merged extract as delimited text and return the duplicate-key counts.

    One line per subject with columns ``c, c_1, ...`` widened to each
    column's largest slot, however many that are, then the rows with a null
    subject unmerged. Fails when a generated column name already exists.
    """
    df = abstracts(spark, data_dir)
    cols = merged_columns(df)
    widths = {r["column_name"]: r["width"] for r in records.repeat_widths(df, KEY, ORD, cols).collect()}
    header = [KEY, *(name for _, _, name in records.merged_names(KEY, cols, widths, existing=df.columns))]
    write_headed_lines(records.merged_lines(records.merged_arrays(df, KEY, ORD, cols), KEY, cols, widths), ",".join(header), out_dir)
    return records.duplicate_key_summary(df, KEY, ORD)


def number_repeats(spark: SparkSession, data_dir: str, form: str = "abstract") -> DataFrame:
    """Abstract rows as numbered repeat instances of one import form."""
    return records.number_repeats(abstracts(spark, data_dir), KEY, ORD, form=form)


def write_repeats(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the numbered repeat instances as a delimited import file."""
    write_delimited(number_repeats(spark, data_dir), out_dir)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate, distinct count, mode and 75th percentile of every column."""
    return profile.profile_columns(abstracts(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent values of each text column."""
    df = abstracts(spark, data_dir)
    return profile.top_values(df, profile.text_columns(df), k=k)


def audit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date values that fail strict yyyyMMdd, per date column."""
    return profile.audit_dates(abstracts(spark, data_dir), DATE_COLUMNS)


def impute_partial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry dates with unknown month/day codes repaired and sentinels nulled."""
    df = abstracts(spark, data_dir).select(ORD, *DATE_COLUMNS)
    return profile.impute_partial_dates(df, DATE_COLUMNS)


def audit_registry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each non-null registry date after repair."""
    return profile.audit_registry_dates(abstracts(spark, data_dir), DATE_COLUMNS, ORD)


def registry_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per column with top three values and invalid registry dates."""
    return profile.registry_profile(abstracts(spark, data_dir), DATE_COLUMNS, ORD)


def write_profile(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the column profile as delimited text."""
    write_delimited(registry_profile_job(spark, data_dir), out_dir)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts per text column, exact where the count is small."""
    df = abstracts(spark, data_dir)
    return profile.approx_distinct_profile(df, profile.text_columns(df))


def csv_to_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row as a JSON object of string values, nulls as ''."""
    df = abstracts(spark, data_dir)
    return profile.rows_as_json(df, ORD, profile.text_columns(df))


def write_json_lines(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every row as a line of JSON, in file order across part files."""
    csv_to_json_export(spark, data_dir).orderBy(ORD).select("record").write.text(out_dir)


def format_icd9(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ICD-9 codes with the implied decimal point inserted."""
    df = abstracts(spark, data_dir)
    return df.select(ORD, "dx_code", format_icd9_col("dx_code").alias("icd"))


_DEDUPED = """
  SELECT max(rec_seq) AS rec_seq, subj_id, study_id, age, sex, race, primary_site, site_desc,
         histology, stage, grade, laterality, dx_date, contact_date, dx_code, cui_set, comments,
         source_file, received_at
  FROM abstracts
  GROUP BY subj_id, study_id, age, sex, race, primary_site, site_desc, histology, stage, grade,
           laterality, dx_date, contact_date, dx_code, cui_set, comments, source_file, received_at
"""

_MERGED_COLS = (
    "study_id, age, sex, race, primary_site, site_desc, histology, stage, grade, laterality, "
    "dx_date, contact_date, dx_code, cui_set, comments, source_file"
)

DEDUPE_ROWS_SQL = f"SELECT rec_seq, subj_id, study_id, received_at FROM ({_DEDUPED})"

DUPLICATE_KEY_SUMMARY_SQL = f"""
WITH d AS ({_DEDUPED}), k AS (SELECT subj_id, count(*) AS n FROM d WHERE subj_id IS NOT NULL GROUP BY 1)
SELECT (SELECT count(subj_id) FROM abstracts) AS non_null_keys, 19 AS column_count,
       (SELECT sum(n) - count(*) FROM k) AS surplus_rows,
       (SELECT count(*) FILTER (WHERE n >= 2) FROM k) AS repeated_keys
"""

_LONG = f"""
  d AS ({_DEDUPED}),
  l AS (SELECT * FROM (SELECT subj_id, rec_seq, {_MERGED_COLS} FROM d WHERE subj_id IS NOT NULL) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_MERGED_COLS}))),
  f AS (SELECT subj_id, column_name, value, min(rec_seq) AS first_seen FROM l GROUP BY ALL)
"""

MERGE_DUPLICATE_RECORDS_SQL = f"""
WITH {_LONG}
SELECT subj_id, column_name,
       CAST(row_number() OVER (PARTITION BY subj_id, column_name ORDER BY first_seen) - 1 AS INT) AS slot,
       value
FROM f
"""

MERGED_RECORDS_WIDE_SQL = f"""
WITH {_LONG}
SELECT min(first_seen) AS first_seq, subj_id,
       {', '.join(f"list(value ORDER BY first_seen) FILTER (WHERE column_name = '{c}') AS {c}" for c in _MERGED_COLS.split(', '))}
FROM f GROUP BY subj_id
UNION ALL
SELECT rec_seq, subj_id, {', '.join(f'[{c}]' for c in _MERGED_COLS.split(', '))} FROM d WHERE subj_id IS NULL
"""

REPEAT_WIDTHS_SQL = f"""
WITH {_LONG}, w AS (SELECT subj_id, column_name, count(*) AS n FROM f GROUP BY 1, 2)
SELECT column_name, CAST(max(n) AS INT) AS width FROM w GROUP BY 1
"""

NUMBER_REPEATS_SQL = """
WITH d AS (
  SELECT min(rec_seq) AS rec_seq, subj_id, study_id, age, sex, race, primary_site, site_desc, histology, stage,
         grade, laterality, dx_date, contact_date, dx_code, cui_set, comments, source_file, received_at
  FROM abstracts
  GROUP BY subj_id, study_id, age, sex, race, primary_site, site_desc, histology, stage, grade,
           laterality, dx_date, contact_date, dx_code, cui_set, comments, source_file, received_at)
SELECT subj_id AS record_id, 'abstract' AS redcap_repeat_instrument,
       CAST(row_number() OVER (PARTITION BY subj_id ORDER BY rec_seq) AS INT) AS redcap_repeat_instance,
       rec_seq, study_id, age, sex, race, primary_site, site_desc, histology, stage, grade, laterality,
       dx_date, contact_date, dx_code, cui_set, comments, source_file, received_at
FROM d WHERE subj_id IS NOT NULL
"""

_TEXT_COLS = (
    "subj_id, study_id, age, sex, race, primary_site, site_desc, histology, stage, grade, laterality, "
    "dx_date, contact_date, dx_code, cui_set, comments, source_file"
)

TOP_VALUES_SQL = f"""
WITH l AS (SELECT * FROM (SELECT {_TEXT_COLS} FROM abstracts) UNPIVOT (value FOR column_name IN ({_TEXT_COLS}))),
c AS (SELECT column_name, value, count(*) AS freq FROM l GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, value COLLATE "C" ASC) AS rank FROM c)
SELECT column_name, CAST(rank AS INT) AS rank, value, freq FROM r WHERE rank <= 3
"""

AUDIT_DATES_SQL = """
WITH l AS (SELECT * FROM (SELECT dx_date, contact_date FROM abstracts) UNPIVOT (value FOR column_name IN (dx_date, contact_date)))
SELECT column_name, count(*) AS checked,
       count(*) FILTER (WHERE NOT (regexp_full_match(value, '[0-9]{8}')
                                   AND try_strptime(value, '%Y%m%d') IS NOT NULL
                                   AND substr(value, 1, 4) <> '0000')) AS invalid
FROM l GROUP BY 1
"""

_REPAIR = """CASE WHEN {c} IN ('99999999', '0') THEN NULL
     WHEN regexp_full_match({c}, '[0-9]{{8}}') AND suffix({c}, '9999') THEN substr({c}, 1, 4) || '0630'
     WHEN regexp_full_match({c}, '[0-9]{{8}}') AND suffix({c}, '99') THEN substr({c}, 1, 6) || '15'
     ELSE {c} END"""

IMPUTE_PARTIAL_DATES_SQL = f"""
SELECT rec_seq, {_REPAIR.format(c='dx_date')} AS dx_date, {_REPAIR.format(c='contact_date')} AS contact_date
FROM abstracts
"""

AUDIT_REGISTRY_DATES_SQL = f"""
WITH l AS (SELECT * FROM (SELECT rec_seq, dx_date, contact_date FROM abstracts) UNPIVOT (raw FOR column_name IN (dx_date, contact_date))),
r AS (SELECT rec_seq, column_name, raw, {_REPAIR.format(c='raw')} AS repaired FROM l)
SELECT rec_seq, column_name, raw, repaired,
       CASE WHEN raw IN ('99999999', '0') THEN 'excused'
            WHEN regexp_full_match(repaired, '[0-9]{{8}}') AND try_strptime(repaired, '%Y%m%d') IS NOT NULL
                 AND substr(repaired, 1, 4) <> '0000' THEN 'valid'
            ELSE 'invalid' END AS status
FROM r
"""

FORMAT_ICD9_SQL = """
SELECT rec_seq, dx_code,
       CASE WHEN length(dx_code) <= 2 THEN NULL
            ELSE regexp_replace(substr(dx_code, 1, length(dx_code) - 2) || '.' || substr(dx_code, length(dx_code) - 1, 2), '0$', '')
       END AS icd
FROM abstracts
"""

_PROFILE_TEXT = f"""
  l AS (SELECT * FROM (SELECT {_TEXT_COLS} FROM abstracts) UNPIVOT (value FOR column_name IN ({_TEXT_COLS}))),
  c AS (SELECT column_name, value, count(*) AS freq FROM l GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, value COLLATE "C" ASC) AS rank FROM c),
  u AS (SELECT column_name, count(*) AS unique_values FROM c GROUP BY 1),
  n AS (SELECT * FROM (SELECT count(*)::BIGINT AS rows, count(rec_seq)::BIGINT AS rec_seq,
          {', '.join(f'count({c})::BIGINT AS {c}' for c in _TEXT_COLS.split(', '))},
          count(received_at)::BIGINT AS received_at FROM abstracts) UNPIVOT INCLUDE NULLS (count FOR column_name IN (rec_seq, {_TEXT_COLS}, received_at))),
  p AS (SELECT 'rec_seq' AS column_name, quantile_cont(rec_seq, 0.75) AS p75 FROM abstracts)
"""

PROFILE_COLUMNS_SQL = f"""
WITH {_PROFILE_TEXT}
SELECT n.column_name, n.count, 100.0 * n.count / n.rows AS percentage, u.unique_values,
       r1.value AS top_value, r1.freq AS top_freq, p.p75
FROM n
LEFT JOIN u USING (column_name)
LEFT JOIN (SELECT * FROM r WHERE rank = 1) r1 USING (column_name)
LEFT JOIN p USING (column_name)
"""

REGISTRY_PROFILE_JOB_SQL = f"""
WITH {_PROFILE_TEXT},
  a AS ({AUDIT_REGISTRY_DATES_SQL}),
  i AS (SELECT column_name, count(*) FILTER (WHERE status = 'invalid') AS invalid_dates FROM a GROUP BY 1)
SELECT n.column_name, n.count, 100.0 * n.count / n.rows AS percentage, u.unique_values,
       r1.value AS top_value, r1.freq AS top_freq,
       r2.value AS second_top_value, r2.freq AS second_top_value_freq,
       r3.value AS tertiary_top_value, r3.freq AS tertiary_top_value_freq,
       p.p75,
       CASE WHEN n.column_name IN ('dx_date', 'contact_date') THEN coalesce(i.invalid_dates, 0) END AS invalid_dates
FROM n
LEFT JOIN u USING (column_name)
LEFT JOIN (SELECT * FROM r WHERE rank = 1) r1 USING (column_name)
LEFT JOIN (SELECT * FROM r WHERE rank = 2) r2 USING (column_name)
LEFT JOIN (SELECT * FROM r WHERE rank = 3) r3 USING (column_name)
LEFT JOIN p USING (column_name)
LEFT JOIN i USING (column_name)
"""

CSV_TO_JSON_EXPORT_SQL = f"""
SELECT rec_seq, to_json(struct_pack({', '.join(f'{c} := coalesce({c}, \'\')' for c in _TEXT_COLS.split(', '))}))::VARCHAR AS record
FROM abstracts
"""
