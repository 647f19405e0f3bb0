"""Ranked concept search, reachable concepts and document fields against plain Python."""

import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from clinspark.operators import envelopes as envelope_operators
from clinspark.plans import concepts, envelopes


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def words(text):
    return regex.findall(r"[\p{L}\p{Nd}]+", text.lower())


def test_ranked_concepts(spark, folder):
    names = defaultdict(set)
    for hit in pd.read_parquet(f"{folder}/vocab_hits.parquet").itertuples():
        for cui in hit.cuis:
            if cui is not None:
                names[cui] |= {name.lower() for name in [hit.label, *hit.synonyms] if name is not None}
    count = {cui: Counter(w for name in found for w in words(name)) for cui, found in names.items()}
    holders = Counter(w for found in count.values() for w in found)
    length = {cui: sum(found.values()) for cui, found in count.items()}
    mean = sum(length.values()) / len(length)
    want = {}
    for term in {t for t in pd.read_parquet(f"{folder}/mentions.parquet").matchedtext if t is not None}:
        scores = defaultdict(float)
        for word in set(words(term)):
            for cui in (c for c in count if count[c][word]):
                f, n = count[cui][word], holders[word]
                rarity = math.log(1 + (len(count) - n + 0.5) / (n + 0.5))
                scores[cui] += rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length[cui] / mean))
        for rank, (score, cui) in enumerate(sorted((-round(s, 6), c) for c, s in scores.items())[:10], 1):
            want[term, cui] = (rank, -score)
    got = {(r.term, r.cui): (r.rank, round(r.score, 6)) for r in concepts.ranked_concept_search(spark, folder).collect()}
    assert want and got == want


def test_reachable_concepts(spark, folder):
    nexts = defaultdict(set)
    for edge in pd.read_parquet(f"{folder}/vocab_edges.parquet").itertuples():
        nexts[edge.cui].add(edge.related_id.rsplit("/", 1)[-1])
    want = set()
    for start in {r.cui for r in concepts.terminology.mentioned_concepts(spark.read.parquet(f"{folder}/mentions.parquet")).collect()}:
        seen, edge, distance = {start}, {start}, 0
        while edge:
            distance += 1
            edge = {b for a in edge for b in nexts.get(a, ())} - seen
            seen |= edge
            want |= {(start, b, distance) for b in edge}
    got = concepts.reachable_concepts(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("shared_edges", [0, 100])
def test_circles_and_loops_end(spark, shared_edges):
    """By joins and by walking shared edges."""
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "c"), ("c", "d"), ("x", "a"), ("d", None)], "cui string, related_cui string")
    starts = spark.createDataFrame([("a",), ("d",), ("a",), ("z",)], "cui string")
    got = concepts.ranked.reachable_concepts(starts, edges, shared_edges).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 1), ("a", "c", 2), ("a", "d", 3)]


def leaves(value, path=""):
    if isinstance(value, (dict, list)):
        for key, member in value.items() if isinstance(value, dict) else enumerate(value):
            yield from leaves(member, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}")
    elif value is None:
        yield path, "null", None, None
    elif isinstance(value, bool):
        yield path, "boolean", str(value).lower(), None
    elif isinstance(value, str):
        yield path, "string", value, None
    else:
        yield path, "number", None, float(value)


def test_document_fields(spark, folder):
    want = {(r._id, *leaf) for r in envelopes.envelope_index_job(spark, folder).collect() for leaf in leaves(json.loads(r.source))}
    got = envelopes.search_document_fields(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_fields_of_odd_documents(spark):
    """Made-up documents: a bare value, deep nesting, keys with slashes, large and small numbers, broken text."""
    texts = ['"a\\u00e9\\n"', '{"a/b": {"~": [[], {}, [1.5e3, -0.25, 12345678901, true]]}, "": null}', "{broken", None, "[]", "7"]
    rows = [(str(k), text) for k, text in enumerate(texts)]
    got = envelope_operators.document_fields(spark.createDataFrame(rows, "_id string, source string")).collect()
    want = {(k, *leaf) for k, text in rows if text and text != "{broken" for leaf in leaves(json.loads(text))}
    assert set(map(tuple, got)) == want


def test_written_fields_name_broken_envelopes(spark, odd_dir, tmp_path):
    broken = envelopes.write_document_fields(spark, odd_dir, str(tmp_path / "fields"))
    assert spark.read.parquet(str(tmp_path / "fields")).count() > 0
    numbers = set()
    for row in pd.read_parquet(f"{odd_dir}/search_envelopes.parquet").itertuples():
        try:
            json.loads(row.envelope)
        except ValueError:
            numbers.add(row.envelope_no)
    assert {r.envelope_no for r in broken.collect()} == numbers
