"""Concept mentions in pathology reports: pick, enrich, count and render as HTML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.functions.columns import computed_once, html_escape, non_empty_lines, stem
from clinspark.operators.joins import broadcast_if_small
from clinspark.operators.terminology import first_evidence

UNKNOWN_COLOR = "black"


def first_mentions(mentions: DataFrame) -> DataFrame:
    """First mention (smallest mention_no) per (barcode, matched text); an aggregate, not a window."""
    return (
        mentions.filter(F.col("matchedtext").isNotNull())
        .groupBy("barcode", "matchedtext")
        .agg(F.min("mention_no").alias("mention_no"))
    )


def enrich_mentions(mentions: DataFrame, semantic_types: DataFrame) -> DataFrame:
    """First evidence's concept, name and type, with the type's name and colour ('black' when unknown)."""
    ev = first_evidence(mentions)
    # The semantic type vocabulary is a short list; broadcasting it keeps a
    # type shared by many mentions from landing in one shuffle task.
    types = broadcast_if_small(semantic_types.select(F.col("code").alias("stype"), F.col("name").alias("type_name"), "color"))
    out = ev.join(types, "stype", "left")
    return out.select(
        "mention_no",
        "cui",
        "preferredname",
        "stype",
        "type_name",
        F.when(F.coalesce(F.col("color"), F.lit("")) == "", F.lit(UNKNOWN_COLOR)).otherwise(F.col("color")).alias("color"),
        F.col("type_name").isNotNull().alias("known"),
    )


def line_count(text: Column) -> Column:
    """LF count plus one, unless the text is '' or ends with LF."""
    n = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return (n + F.when((text == "") | text.endswith("\n"), 0).otherwise(1)).cast("int")


def annotation_stats(cases: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per report: line count and distinct matched texts of its mentions."""
    per = mentions.groupBy("barcode").agg(F.count_distinct("matchedtext").alias("_n"))
    reps = cases.filter(F.col("report_name").isNotNull() & F.col("report_text").isNotNull())
    out = reps.join(per, stem("report_name") == per["barcode"], "left")
    return out.select("report_name", line_count(F.col("report_text")).alias("n_lines"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_terms"))


def pair_sidecars(cases: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each named report with its text flag and the number of mentions of its stem."""
    per = mentions.groupBy("barcode").agg(F.count(F.lit(1)).alias("_n"))
    reps = cases.filter(F.col("report_name").isNotNull()).select("report_name", "report_text")
    out = reps.join(per, stem("report_name") == per["barcode"], "left")
    return out.select(
        "report_name", stem("report_name").alias("stem"), F.col("report_text").isNotNull().alias("has_text"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_mentions"),
    )


def _quote(term: Column) -> Column:
    """A literal regex for the term (``\\Q...\\E``, with any inner ``\\E`` split)."""
    return F.concat(F.lit("\\Q"), F.replace(term, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def annotate_reports(cases: DataFrame, mentions: DataFrame, semantic_types: DataFrame) -> DataFrame:
    """HTML per report: whole-word, case-sensitive mentions wrapped in coloured tooltips.

    One pass per report with one alternation of literal terms, longest first,
    so the leftmost-longest mention wins and inserted markup is never
    matched again. Text is HTML-escaped and newlines become ``<br>``; the
    report's line and term counts and a legend of its coloured types follow.
    """
    firsts = first_mentions(mentions)
    enriched = enrich_mentions(mentions, semantic_types)
    terms = firsts.join(enriched, "mention_no").select(
        "barcode", "matchedtext", "cui", "preferredname", "type_name", "color", "known"
    )
    tip = F.concat(
        F.lit('<span class="mention" style="color:'), html_escape(F.col("color")), F.lit('" title="'),
        html_escape(F.coalesce(F.col("preferredname"), F.lit(""))), F.lit(" | "),
        html_escape(F.coalesce(F.col("type_name"), F.lit("unavailable"))), F.lit(" | "),
        html_escape(F.coalesce(F.col("cui"), F.lit(""))), F.lit('">'), html_escape(F.col("matchedtext")), F.lit("</span>"),
    )
    per = terms.groupBy("barcode").agg(
        F.array_sort(
            F.collect_list(F.struct((-F.length("matchedtext")).alias("_l"), F.col("matchedtext").alias("t"), tip.alias("html"))),
        ).alias("_terms"),
        F.array_sort(
            F.collect_set(F.when(F.col("type_name").isNotNull() & (F.col("color") != ""), F.struct(F.col("type_name").alias("name"), "color")))
        ).alias("_legend"),
        F.count_distinct("matchedtext").alias("n_terms"),
    )
    reps = cases.filter(F.col("report_name").isNotNull() & F.col("report_text").isNotNull()).select(
        "doc_id", "report_name", "report_text"
    )
    joined = reps.join(per, stem("report_name") == per["barcode"], "left")
    alternation = F.array_join(F.transform("_terms", lambda s: _quote(s["t"])), "|")
    pattern = F.concat(F.lit("(?U)(?<!\\w)(?:"), alternation, F.lit(")(?!\\w)"))
    staged = computed_once(
        joined,
        _pattern=pattern,
        _tips=F.map_from_entries(F.transform("_terms", lambda s: F.struct(s["t"], s["html"]))),
    )
    staged = computed_once(
        staged,
        _pieces=F.split(F.col("report_text"), F.col("_pattern"), -1),
        _found=F.regexp_extract_all(F.col("report_text"), F.col("_pattern"), F.lit(0)),
    )
    body_marked = F.array_join(
        F.transform(
            "_pieces",
            lambda p, i: F.concat(html_escape(p), F.coalesce(F.element_at(F.col("_tips"), F.get(F.col("_found"), i)), F.lit(""))),
        ),
        "",
    )
    body = F.when(F.coalesce(F.size("_terms"), F.lit(0)) > 0, body_marked).otherwise(html_escape(F.col("report_text")))
    legend = F.array_join(
        F.transform(
            F.coalesce("_legend", F.array().cast("array<struct<name:string,color:string>>")),
            lambda s: F.concat(F.lit('<li style="color:'), html_escape(s["color"]), F.lit('">'), html_escape(s["name"]), F.lit("</li>")),
        ),
        "",
    )
    n_lines = F.size(non_empty_lines(F.col("report_text")))
    html = F.concat(
        F.lit("<html><body><div class=\"report\">"),
        F.replace(body, F.lit("\n"), F.lit("<br>")),
        F.lit("</div><p>lines: "), line_count(F.col("report_text")).cast("string"),
        F.lit(", terms: "), F.coalesce("n_terms", F.lit(0)).cast("string"),
        F.lit("</p><ul class=\"legend\">"), legend, F.lit("</ul></body></html>"),
    )
    return staged.select(
        "doc_id", "report_name", F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        n_lines.cast("int").alias("n_text_lines"), html.alias("html"),
    )


def concept_entries(df: DataFrame, col: str = "cui_set") -> Column:
    """Non-empty LF-separated entries of a concept set."""
    return F.filter(F.split(F.col(col), "\n", -1), lambda x: x != "")


def count_concepts(df: DataFrame, key: str = "rec_seq", col: str = "cui_set") -> DataFrame:
    """Number of non-empty entries per record, repeats included; null gives 0."""
    return df.select(key, "subj_id", F.coalesce(F.size(concept_entries(df, col)), F.lit(0)).cast("int").alias("n_concepts"))


def concept_vocabulary(df: DataFrame, ord: str = "rec_seq", col: str = "cui_set") -> DataFrame:
    """Distinct codes (entry minus its first character) with the first (position, entry) they occur at."""
    entries = df.filter(F.col(col).isNotNull()).select(ord, F.posexplode(concept_entries(df, col)).alias("_i", "entry"))
    coded = entries.select(ord, (F.col("_i") + 1).alias("pos"), F.substring("entry", 2, 1 << 30).alias("code"))
    first = coded.groupBy("code").agg(F.min(F.struct(ord, "pos")).alias("_f"))
    return first.select("code", F.col(f"_f.{ord}").alias("first_rec_seq"), F.col("_f.pos").cast("int").alias("first_pos"))
