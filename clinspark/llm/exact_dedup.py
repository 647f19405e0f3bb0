"""Exact duplicates, combined in steps that keep a much-copied text out of any single task.

Copies are first combined within each task, then within salted groups of
their digest, and the salts' winners are combined last. Every step groups by
the full text beside its digest, so that texts are compared, not digests. A
text with many copies arrives at each step as one row per task or salt. The
result goes back to the rows by digest and salt, so that no join brings all
copies of a text together either.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.llm.words import id_and_text, unused_names

SALTS = 32


def folded(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case; null as an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def row_salt(salts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct folded text: ``text_sha256``, ``text_check``, the largest ``keep_id``, ``group_size`` and the ``salts`` of its rows."""
    texts = id_and_text(docs).select("doc_id", folded(F.col("text")).alias("text"))
    salted = texts.select(
        "doc_id", "text", F.sha2("text", 256).alias("text_sha256"), row_salt(salts)
    )
    # Spark combines rows within a task before each of the two exchanges.
    winners = salted.groupBy("text_sha256", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
    groups = winners.groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"), F.collect_list("salt").alias("salts")
    )
    return groups.select("text_sha256", F.xxhash64("text").alias("text_check"), "keep_id", "group_size", "salts")


def mark_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Find the copies of every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Texts are equal when they agree after lower-casing A to Z; null counts
    as empty. Returns one row per input row: ``doc_id``, ``keep_id`` (the
    largest id of the group), ``group_size``, ``kept`` and ``text_sha256``
    of the folded text. Rows that repeat an id count each and share its
    fate; rows without an id are kept only where their whole group has none.
    """
    text = folded(F.col("text"))
    rows = id_and_text(docs).select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("text_check"), row_salt(salts))
    groups = duplicate_groups(docs, salts).withColumn("salt", F.explode("salts"))
    return rows.join(groups, ["text_sha256", "text_check", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that stand for their group of equal texts; a repeated row once."""
    # A null id takes part as the smallest number, so that both sides have plain keys and the rows move once.
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    names = unused_names(docs, 2)
    winners = mark_exact_duplicates(docs, salts).filter("kept").select(key.alias(names[0]), F.col("text_sha256").alias(names[1])).distinct()
    rows = docs.withColumns(dict(zip(names, (key, F.sha2(folded(F.col("text")), 256)), strict=True)))
    return rows.join(winners, names, "left_semi").dropDuplicates(names).select(*docs.columns)
