"""Vocabulary terms in report texts, found with one automaton for all terms.

The automaton reads each text once, whatever the number of terms. It is built
once per Python worker from the distinct terms, which are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.operators.terminology import label_terms

#: Terms that are broadcast; a larger vocabulary is refused, not cut.
MAX_TERMS = 2_000_000
MATCH_SCHEMA = "doc_id long, start int, matchedtext string"

_built: dict[Broadcast, ahocorasick.Automaton] = {}


def folded(text: str) -> str:
    """Every character in lower case, keeping those whose lower case is longer, so that positions stay."""
    low = text.lower()
    return low if len(low) == len(text) and "Σ" not in text else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def automaton(terms: Broadcast) -> ahocorasick.Automaton:
    """The worker's automaton for these terms; one at a time is kept."""
    if terms not in _built:
        _built.clear()
        _built[terms] = build_automaton(terms.value)
    return _built[terms]


def build_automaton(terms: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(folded(term), len(term))
    found.make_automaton()
    return found


def whole_words(text: str, terms: ahocorasick.Automaton) -> Iterator[tuple[int, int]]:
    """Start and end of the terms in ``text`` that no letter, digit or '_' touches.

    The leftmost term counts, of several starting there the longest, and
    then the same in the text after it.
    """

    def joins(at: int) -> bool:
        return 0 <= at < len(text) and (text[at].isalnum() or text[at] == "_")

    if not len(terms):
        return
    spans = ((last + 1 - size, last + 1) for last, size in terms.iter(folded(text)))
    free = 0
    for start, end in sorted((s for s in spans if not joins(s[0] - 1) and not joins(s[1])), key=lambda s: (s[0], -s[1])):
        if start >= free:
            yield start, end
            free = end


def matcher(terms: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, start, text[start:end])
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for start, end in whole_words(text, automaton(terms))
            ]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "matchedtext"])

    return match


def tag_reports(cases: DataFrame, hits: DataFrame) -> DataFrame:
    """Every term of ``hits`` in every text of ``cases`` (``doc_id``, ``report_text``), with its concept.

    Returns ``doc_id``, ``start`` (characters before the match),
    ``matchedtext`` as written, and ``code`` and ``name`` of its best hit,
    null where that holds no concept. Case doesn't matter; white space and
    punctuation do. Null texts and blank terms match nothing.
    """
    terms = hits.select("term").filter(F.col("term").rlike(r"(?U)\S")).distinct()
    known = [row.term for row in terms.limit(MAX_TERMS + 1).toLocalIterator()]
    if len(known) > MAX_TERMS:
        raise ValueError(f"more than {MAX_TERMS} distinct terms")
    shared = cases.sparkSession.sparkContext.broadcast(known)
    matches = cases.select("doc_id", "report_text").filter("report_text IS NOT NULL").mapInArrow(matcher(shared), MATCH_SCHEMA)
    labels = label_terms(matches.select(F.col("matchedtext").alias("term")).distinct(), hits)
    return matches.join(labels.withColumnRenamed("term", "matchedtext"), "matchedtext", "left").select("doc_id", "start", "matchedtext", "code", "name")


def mention_lists(tags: DataFrame, cases: DataFrame) -> DataFrame:
    """One JSON list of mentions for each named report with a text, in text order; an empty list where nothing was found."""
    mention = F.struct("start", "matchedtext", "code", "name")
    lists = tags.groupBy("doc_id").agg(F.to_json(F.array_sort(F.collect_list(mention)), {"ignoreNullFields": "false"}).alias("mentions"))
    reports = cases.filter("report_name IS NOT NULL AND report_text IS NOT NULL").select("doc_id", "report_name")
    return reports.join(lists, "doc_id", "left").select(F.col("report_name").alias("name"), F.coalesce("mentions", F.lit("[]")).alias("text"))
