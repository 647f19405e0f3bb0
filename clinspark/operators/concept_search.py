"""Ranked search for concepts by the words of their names, and walks along their relations."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinspark.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from clinspark.sources.scratch import shared_dir, stored

REACHED = "cui string, reached_cui string, distance int"
WORD = r"[\p{L}\p{Nd}]+"
#: How fast repeats of a word lose weight, and how much long names do.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def concept_names(hits: DataFrame) -> DataFrame:
    """(``cui``, ``name``): the distinct lower-cased labels and synonyms of all hits that hold the concept; a null name if it has none."""
    named = hits.select(F.explode("cuis").alias("cui"), F.concat(F.array("label"), F.coalesce("synonyms", F.array())).alias("names"))
    return named.filter("cui IS NOT NULL").select("cui", F.explode("names").alias("name")).select("cui", F.lower("name").alias("name")).distinct()


def word_weights(hits: DataFrame) -> DataFrame:
    """Inverted index (``word``, ``cui``, ``weight``): what a word of the query adds to the concept's BM25 score."""
    names = concept_names(hits)
    counts = names.select("cui", F.explode(words_of(F.col("name"))).alias("word")).groupBy("cui", "word").agg(F.count("word").alias("times"))
    counts = stored(counts)
    concepts = names.select("cui").distinct().count()
    length = counts.groupBy("cui").agg(F.sum("times").alias("length"))
    mean = (counts.agg(F.sum("times")).first()[0] or 0) / max(concepts, 1)
    spread = counts.groupBy("word").agg(F.count("cui").alias("holders"))
    rarity = F.log(1 + (concepts - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + norm)
    return counts.join(length, "cui").join(spread, "word").select("word", "cui", weight.alias("weight"))


def rank_concepts(terms: DataFrame, hits: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` concepts for each of the distinct terms, by BM25 over their names.

    Terms with the same words are scored once. Scores that agree to six
    decimals rank by concept id. Terms that share no word with any concept
    give no row.
    """
    asked = terms.select("term", F.array_join(F.array_sort(F.array_distinct(words_of(F.col("term")))), " ").alias("words")).filter("words <> ''")
    asked_words = asked.select("words").distinct().select("words", F.explode(F.split("words", " ")).alias("word"))
    index = broadcast_if_small(word_weights(hits))
    scores = asked_words.join(index, "word").groupBy("words", "cui").agg(F.sum("weight").alias("score"))
    order = Window.partitionBy("words").orderBy(F.round("score", 6).desc(), "cui")
    ranked = scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return asked.join(ranked, "words").select("term", "cui", "rank", "score")


def _walk(links: dict[str, list[str]], start: str) -> Iterator[tuple[str, str, int]]:
    """Everything that ``links`` lead to from ``start``, nearest first."""
    seen, edge, distance = {start}, [start], 0
    while edge:
        distance += 1
        edge = list(dict.fromkeys(b for a in edge for b in links.get(a, ()) if b not in seen))
        seen.update(edge)
        yield from ((start, reached, distance) for reached in edge)


def reachable_concepts(starts: DataFrame, edges: DataFrame, shared_edges: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every concept that edges (``cui`` to ``related_cui``) lead to from each of ``starts`` (``cui``), with its smallest distance.

    Up to ``shared_edges`` distinct edges are sent to all tasks, which walk
    them from their own starting concepts. More edges stay distributed
    (``reach_by_joins``).
    """
    starts = starts.select("cui").filter("cui IS NOT NULL").distinct()
    links = stored(edges.filter("cui <> related_cui").select("cui", F.col("related_cui").alias("next")).distinct())
    if links.count() > shared_edges:
        return reach_by_joins(starts, links)
    nexts: dict[str, list[str]] = {}
    for row in links.collect():
        nexts.setdefault(row.cui, []).append(row.next)
    shared = edges.sparkSession.sparkContext.broadcast(nexts)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch.column(0).to_pylist():
                found = list(zip(*_walk(shared.value, start), strict=True))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(found[2], pa.int32())], names=["cui", "reached_cui", "distance"])

    return starts.mapInArrow(walk, REACHED)


def reach_by_joins(starts: DataFrame, links: DataFrame) -> DataFrame:
    """``reachable_concepts`` over any number of ``links`` (``cui``, ``next``).

    Each step joins only the pairs found last with the links and drops what
    was reached before, so circles end and no pair is walked twice. There
    are as many steps as the longest of the shortest chains has links.
    """
    spark = links.sparkSession
    # All steps lie in one folder, so that one scan reads what was reached before.
    folder = shared_dir(spark, f"reached-{uuid.uuid4().hex}")
    step, distance = starts.join(links, "cui").select("cui", F.col("next").alias("reached_cui")), 1
    while True:
        path = os.path.join(folder, f"distance={distance}")
        step.write.parquet(path)
        found = spark.read.schema(REACHED).parquet(folder)
        last = spark.read.schema("cui string, reached_cui string").parquet(path).toDF("start", "cui")
        if last.isEmpty():
            return found
        ahead = last.join(links, "cui").filter("start <> next").select(F.col("start").alias("cui"), F.col("next").alias("reached_cui"))
        step, distance = ahead.distinct().join(found, ["cui", "reached_cui"], "left_anti"), distance + 1
