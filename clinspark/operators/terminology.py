"""Terminology lookups as joins against stored vocabulary tables.

Hits (``term, rank, label, cuis, synonyms, ontology, semantic_types``) are
matched to terms by lower-cased text. Each lookup first reduces the hits to
one row per lower-cased term (or per term and concept), then joins the
distinct terms to that, so a term repeated in millions of mentions is
looked up once and never multiplies the hit table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.functions.columns import format_icd9, is_ascii, last_url_segment

UNKNOWN_LABEL = "[Unable to determine]"


def distinct_terms(mentions: DataFrame, col: str = "matchedtext") -> DataFrame:
    return mentions.select(F.col(col).alias("term")).filter(F.col("term").isNotNull()).distinct()


def _keyed(hits: DataFrame) -> DataFrame:
    return hits.withColumn("_key", F.lower("term"))


def _join_terms(terms: DataFrame, per_key: DataFrame) -> DataFrame:
    return terms.withColumn("_key", F.lower("term")).join(per_key, "_key").drop("_key")


def label_terms(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """Best hit per term (smallest rank, then hit term, then label, nulls last): first concept id and label."""
    order = F.struct(
        "rank", F.col("term").isNull(), "term", F.col("label").isNull(), "label"
    )
    best = _keyed(hits).groupBy("_key").agg(F.min_by(F.struct("cuis", "label"), order).alias("_b"))
    out = _join_terms(terms, best).select(
        "term",
        F.get(F.col("_b.cuis"), 0).alias("code"),
        F.when(F.coalesce(F.col("_b.label"), F.lit("")) == "", F.lit(UNKNOWN_LABEL)).otherwise(F.col("_b.label")).alias("name"),
    )
    return out.filter(F.col("code").isNotNull())


def suggest_terms(terms: DataFrame, hits: DataFrame, ontology: str, types: Sequence[str]) -> DataFrame:
    """Sorted distinct ASCII synonyms of qualifying hits, else their sorted distinct labels."""
    q = _keyed(hits).filter(
        (F.col("ontology") == ontology) & F.arrays_overlap("semantic_types", F.array(*[F.lit(t) for t in types]))
    )
    per_key = q.groupBy("_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.filter("synonyms", lambda s: is_ascii(s)))))).alias("_syn"),
        F.array_sort(F.collect_set("label")).alias("_lab"),
    )
    return _join_terms(terms, per_key).select(
        "term", F.when(F.size("_syn") > 0, F.col("_syn")).otherwise(F.col("_lab")).alias("suggestions")
    )


def search_concepts(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """Candidate concepts per term: name from the best-ranked hit holding the concept, exact-name flag."""
    exploded = _keyed(hits).select("_key", "rank", "label", F.explode("cuis").alias("cui"))
    per = exploded.groupBy("_key", "cui").agg(
        F.min_by("label", F.struct("rank", F.col("label").isNull(), "label")).alias("name"),
        F.bool_or(F.coalesce(F.lower("label") == F.col("_key"), F.lit(False))).alias("exact"),
    )
    return _join_terms(terms, per).select("term", "cui", "name", "exact")


def flatten_relations(edges: DataFrame) -> DataFrame:
    """Distinct (cui, related_cui, name) edges; the related id is its URL's last segment."""
    return edges.select(
        "cui", last_url_segment("related_id").alias("related_cui"), F.col("related_name").alias("name")
    ).distinct()


def first_evidence(mentions: DataFrame) -> DataFrame:
    """First evidence of each mention: cui, preferred name and first semantic type."""
    ev = F.get(F.col("evlist"), 0)["conceptinfo"]
    return mentions.select(
        "*",
        ev["cui"].alias("cui"),
        ev["preferredname"].alias("preferredname"),
        F.get(ev["semantictypes"], 0).alias("stype"),
    )


def mentioned_concepts(mentions: DataFrame) -> DataFrame:
    """Distinct concept ids (``cui``) of the mentions' first evidence."""
    return first_evidence(mentions).select("cui").filter(F.col("cui").isNotNull()).distinct()


def concept_relations(mentions: DataFrame, edges: DataFrame) -> DataFrame:
    """One-hop neighbours of every concept the mentions point to."""
    return flatten_relations(edges).join(mentioned_concepts(mentions), "cui", "left_semi")


def label_diagnosis_codes(cells: DataFrame, hits: DataFrame, code: str = "dx_code", ord: str = "rec_seq") -> DataFrame:
    """Found diagnosis codes: raw code (first by position), terminology label and formatted ICD-9 code."""
    formatted = cells.filter(F.col(code).isNotNull()).select(ord, F.col(code).alias("raw"), format_icd9(code).alias("icd"))
    first = formatted.filter(F.col("icd").isNotNull()).groupBy("icd").agg(F.min_by("raw", ord).alias("code"))
    best = hits.groupBy(F.col("term").alias("icd")).agg(
        F.min_by("label", F.struct("rank", F.col("label").isNull(), "label")).alias("desc")
    )
    return first.join(best, "icd").select("code", "desc", "icd")


def extract_descriptions(items: DataFrame, marker: str, html: str = "doc_html", key: str = "item") -> DataFrame:
    """HTML lines holding the marker, with tags and three typographic entities deleted."""
    lines = items.select(key, F.posexplode(F.split(html, "\n", -1)).alias("_i", "line")).filter(
        F.col("line").contains(marker)
    )
    text = F.regexp_replace(F.regexp_replace("line", "<[^>]*>", ""), "&#8217;|&#8220;|&#8221;", "")
    return lines.select(key, (F.col("_i") + 1).cast("int").alias("line_no"), text.alias("text"))


def enrich_registry_items(fields: DataFrame, items: DataFrame, descriptions: DataFrame, code: str = "naaccr_code") -> DataFrame:
    """Registry item name and first description per coded field; ``found`` flags misses."""
    first = descriptions.groupBy("item").agg(F.min_by("text", "line_no").alias("description"))
    reg = items.select("item", "name").join(first, "item", "left").withColumn("found", F.lit(True))
    coded = fields.filter(F.col(code).isNotNull()).withColumn(
        "_item", F.when(F.col(code).rlike(r"^[0-9]+\z"), F.col(code).try_cast("int"))
    )
    out = coded.join(reg, coded["_item"] == reg["item"], "left")
    return out.select(
        "field_name", code, F.coalesce("found", F.lit(False)).alias("found"), "name", "description"
    )
