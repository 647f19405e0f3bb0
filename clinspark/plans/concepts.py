"""Terminology and concept-mention jobs over ``mentions``, ``vocab_hits``, ``vocab_edges``,
``sem_types``, ``registry_items``, ``field_dictionary``, ``case_xml`` and ``abstracts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinspark.operators import annotate, concept_search as ranked, tagging, terminology
from clinspark.sources.files import write_delimited, write_documents
from clinspark.sources.tables import read_table

ONTOLOGY = "SNOMEDCT"
SEMANTIC_TYPES = ["T047", "T191", "T061"]
# Marker of description lines in the registry item documentation.
DESCRIPTION_MARKER = "<div class='content chap10-para'>"


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def term_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mention term with its best hit's concept id and label."""
    terms = terminology.distinct_terms(_t(spark, data_dir, "mentions"))
    return terminology.label_terms(terms, _t(spark, data_dir, "vocab_hits"))


def write_term_labels(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write term, concept id and name as delimited text."""
    write_delimited(term_labels(spark, data_dir), out_dir)


def term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII synonyms (or labels) of each term's qualifying hits."""
    terms = terminology.distinct_terms(_t(spark, data_dir, "mentions"))
    return terminology.suggest_terms(terms, _t(spark, data_dir, "vocab_hits"), ONTOLOGY, SEMANTIC_TYPES)


def concept_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate concepts per mention term with an exact-name flag."""
    terms = terminology.distinct_terms(_t(spark, data_dir, "mentions"))
    return terminology.search_concepts(terms, _t(spark, data_dir, "vocab_hits"))


def flatten_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept-to-concept edges from stored relation records."""
    return terminology.flatten_relations(_t(spark, data_dir, "vocab_edges"))


def concept_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hop related concepts of every concept the mentions point to."""
    return terminology.concept_relations(_t(spark, data_dir, "mentions"), _t(spark, data_dir, "vocab_edges"))


def ranked_concept_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten concepts whose names fit each mention term best."""
    terms = terminology.distinct_terms(_t(spark, data_dir, "mentions"))
    return ranked.rank_concepts(terms, _t(spark, data_dir, "vocab_hits"))


def reachable_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every concept that relations lead to from a mentioned one, over any number of steps."""
    starts = terminology.mentioned_concepts(_t(spark, data_dir, "mentions"))
    return ranked.reachable_concepts(starts, terminology.flatten_relations(_t(spark, data_dir, "vocab_edges")))


def icd9_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the extract's distinct diagnosis codes."""
    return terminology.label_diagnosis_codes(_t(spark, data_dir, "abstracts"), _t(spark, data_dir, "vocab_hits"))


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text description lines of registry items."""
    return terminology.extract_descriptions(_t(spark, data_dir, "registry_items"), DESCRIPTION_MARKER)


def registry_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry item name and first description for each coded dictionary field."""
    items = _t(spark, data_dir, "registry_items")
    desc = terminology.extract_descriptions(items, DESCRIPTION_MARKER)
    return terminology.enrich_registry_items(_t(spark, data_dir, "field_dictionary"), items, desc)


def first_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First mention per matched text of each report."""
    return annotate.first_mentions(_t(spark, data_dir, "mentions"))


def enrich_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept, name and semantic type of each mention with display name and colour."""
    return annotate.enrich_mentions(_t(spark, data_dir, "mentions"), _t(spark, data_dir, "sem_types"))


def annotation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and distinct matched texts per report."""
    return annotate.annotation_stats(_t(spark, data_dir, "case_xml"), _t(spark, data_dir, "mentions"))


def pair_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report paired with its mentions by file stem."""
    return annotate.pair_sidecars(_t(spark, data_dir, "case_xml"), _t(spark, data_dir, "mentions"))


def annotate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML rendering of each report with its concept mentions highlighted."""
    return annotate.annotate_reports(
        _t(spark, data_dir, "case_xml"), _t(spark, data_dir, "mentions"), _t(spark, data_dir, "sem_types")
    )


def report_tagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vocabulary term in every pathology report, with its concept."""
    return tagging.tag_reports(_t(spark, data_dir, "case_xml"), _t(spark, data_dir, "vocab_hits"))


def write_report_tags(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write each report's matches as a JSON list of mentions under the report's name."""
    write_documents(tagging.mention_lists(report_tagging_job(spark, data_dir), _t(spark, data_dir, "case_xml")), out_dir)


def concept_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct concept codes of the abstracts in first-seen order."""
    return annotate.concept_vocabulary(_t(spark, data_dir, "abstracts"))


def write_vocabulary(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the distinct concept codes, a line each, in first-seen order across part files."""
    concept_vocabulary(spark, data_dir).orderBy("first_rec_seq", "first_pos").select("code").write.text(out_dir)


def count_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept entries per abstract record."""
    return annotate.count_concepts(_t(spark, data_dir, "abstracts"))


_TERMS = "terms AS (SELECT DISTINCT matchedtext AS term FROM mentions WHERE matchedtext IS NOT NULL)"

TERM_LABELS_SQL = f"""
WITH {_TERMS},
m AS (SELECT t.term, h.term AS hterm, h.rank, h.label, h.cuis,
             row_number() OVER (PARTITION BY t.term ORDER BY h.rank, h.term COLLATE "C" NULLS LAST,
                                h.label COLLATE "C" NULLS LAST) AS k
      FROM terms t JOIN vocab_hits h ON lower(h.term) = lower(t.term))
SELECT term, cuis[1] AS code, CASE WHEN coalesce(label, '') = '' THEN '[Unable to determine]' ELSE label END AS name
FROM m WHERE k = 1 AND len(cuis) > 0 AND cuis[1] IS NOT NULL
"""

FLATTEN_RELATIONS_SQL = """
SELECT DISTINCT cui, regexp_extract(related_id, '[^/]*$') AS related_cui, related_name AS name FROM vocab_edges
"""

CONCEPT_RELATIONS_SQL = """
WITH c AS (SELECT DISTINCT evlist[1].conceptinfo.cui AS cui FROM mentions WHERE evlist[1].conceptinfo.cui IS NOT NULL)
SELECT DISTINCT e.cui, regexp_extract(e.related_id, '[^/]*$') AS related_cui, e.related_name AS name
FROM vocab_edges e JOIN c USING (cui)
"""

CONCEPT_SEARCH_SQL = f"""
WITH {_TERMS},
x AS (SELECT t.term, unnest(h.cuis) AS cui, h.rank, h.label
      FROM terms t JOIN vocab_hits h ON lower(h.term) = lower(t.term)),
r AS (SELECT *, row_number() OVER (PARTITION BY term, cui ORDER BY rank, label COLLATE "C" NULLS LAST) AS k FROM x)
SELECT term, cui, max(label) FILTER (WHERE k = 1) AS name,
       coalesce(bool_or(lower(label) = lower(term)), false) AS exact
FROM r GROUP BY term, cui
"""

ICD9_LABELS_SQL = """
WITH f AS (SELECT rec_seq, dx_code,
                  CASE WHEN length(dx_code) <= 2 THEN NULL
                       ELSE regexp_replace(substr(dx_code, 1, length(dx_code) - 2) || '.' || substr(dx_code, length(dx_code) - 1, 2), '0$', '')
                  END AS icd
           FROM abstracts WHERE dx_code IS NOT NULL),
first AS (SELECT icd, arg_min(dx_code, rec_seq) AS code FROM f WHERE icd IS NOT NULL GROUP BY icd),
best AS (SELECT term AS icd, label AS "desc",
                row_number() OVER (PARTITION BY term ORDER BY rank, label COLLATE "C" NULLS LAST) AS k FROM vocab_hits)
SELECT code, "desc", icd FROM first JOIN best USING (icd) WHERE k = 1
"""

EXTRACT_DESCRIPTIONS_SQL = """
WITH l AS (SELECT item, unnest(string_split(doc_html, chr(10))) AS line,
                  unnest(generate_series(1, len(string_split(doc_html, chr(10))))) AS line_no
           FROM registry_items)
SELECT item, CAST(line_no AS INT) AS line_no,
       regexp_replace(regexp_replace(line, '<[^>]*>', '', 'g'), '&#8217;|&#8220;|&#8221;', '', 'g') AS text
FROM l WHERE contains(line, '<div class=''content chap10-para''>')
"""

FIRST_MENTIONS_SQL = """
SELECT barcode, matchedtext, min(mention_no) AS mention_no FROM mentions WHERE matchedtext IS NOT NULL GROUP BY 1, 2
"""

ENRICH_MENTIONS_SQL = """
WITH e AS (SELECT mention_no, evlist[1].conceptinfo.cui AS cui, evlist[1].conceptinfo.preferredname AS preferredname,
                  evlist[1].conceptinfo.semantictypes[1] AS stype FROM mentions)
SELECT mention_no, cui, preferredname, stype, s.name AS type_name,
       CASE WHEN coalesce(s.color, '') = '' THEN 'black' ELSE s.color END AS color, s.code IS NOT NULL AS known
FROM e LEFT JOIN sem_types s ON s.code = e.stype
"""

ANNOTATION_STATS_SQL = """
WITH per AS (SELECT barcode, count(DISTINCT matchedtext) AS n FROM mentions GROUP BY 1)
SELECT report_name,
       CAST(length(report_text) - length(replace(report_text, chr(10), ''))
            + CASE WHEN report_text = '' OR suffix(report_text, chr(10)) THEN 0 ELSE 1 END AS INT) AS n_lines,
       coalesce(per.n, 0) AS n_terms
FROM case_xml LEFT JOIN per ON per.barcode = split_part(report_name, '.', 1)
WHERE report_name IS NOT NULL AND report_text IS NOT NULL
"""

PAIR_SIDECARS_SQL = """
WITH per AS (SELECT barcode, count(*) AS n FROM mentions GROUP BY 1)
SELECT report_name, split_part(report_name, '.', 1) AS stem, report_text IS NOT NULL AS has_text, coalesce(per.n, 0) AS n_mentions
FROM case_xml LEFT JOIN per ON per.barcode = split_part(report_name, '.', 1)
WHERE report_name IS NOT NULL
"""

COUNT_CONCEPTS_SQL = """
SELECT rec_seq, subj_id, CAST(coalesce(len(list_filter(string_split(cui_set, chr(10)), lambda x: x <> '')), 0) AS INT) AS n_concepts
FROM abstracts
"""

CONCEPT_VOCABULARY_SQL = """
WITH e AS (SELECT rec_seq, unnest(list_filter(string_split(cui_set, chr(10)), lambda x: x <> '')) AS entry,
                  unnest(generate_series(1, len(list_filter(string_split(cui_set, chr(10)), lambda x: x <> '')))) AS pos
           FROM abstracts WHERE cui_set IS NOT NULL),
c AS (SELECT substr(entry, 2) AS code, rec_seq, pos FROM e)
SELECT code, arg_min(rec_seq, (rec_seq, pos)) AS first_rec_seq, CAST(arg_min(pos, (rec_seq, pos)) AS INT) AS first_pos
FROM c GROUP BY code
"""
