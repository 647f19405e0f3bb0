import pandas as pd
import pytest

from clinspark.plans import concepts
from tests.compare import _key, _row, assert_same, spark_rows
from tests.conftest import duck_for

CASES = [
    ("term_labels", concepts.TERM_LABELS_SQL),
    ("flatten_relations", concepts.FLATTEN_RELATIONS_SQL),
    ("concept_relations", concepts.CONCEPT_RELATIONS_SQL),
    ("concept_search", concepts.CONCEPT_SEARCH_SQL),
    ("icd9_labels", concepts.ICD9_LABELS_SQL),
    ("extract_descriptions", concepts.EXTRACT_DESCRIPTIONS_SQL),
    ("first_mentions", concepts.FIRST_MENTIONS_SQL),
    ("enrich_mentions", concepts.ENRICH_MENTIONS_SQL),
    ("annotation_stats", concepts.ANNOTATION_STATS_SQL),
    ("pair_sidecars", concepts.PAIR_SIDECARS_SQL),
    ("count_concepts", concepts.COUNT_CONCEPTS_SQL),
    ("concept_vocabulary", concepts.CONCEPT_VOCABULARY_SQL),
]


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(concepts, name)(spark, folder), duck_for(folder), sql)


def test_term_suggestions_brute_force(spark, folder):
    m = pd.read_parquet(f"{folder}/mentions.parquet")
    h = pd.read_parquet(f"{folder}/vocab_hits.parquet")
    want = []
    for term in sorted({t for t in m.matchedtext if t is not None}):
        q = [r for r in h.itertuples() if r.term.lower() == term.lower() and r.ontology == "SNOMEDCT"
             and set(r.semantic_types) & {"T047", "T191", "T061"}]
        if not q:
            continue
        syn = sorted({s for r in q for s in r.synonyms if s is not None and s.isascii()})
        want.append((term, syn if syn else sorted({r.label for r in q if r.label is not None})))
    got = sorted(spark_rows(concepts.term_suggestions(spark, folder)), key=_key)
    assert got == sorted([_row(r) for r in want], key=_key)


def test_registry_item_lookup_brute_force(spark, folder):
    d = pd.read_parquet(f"{folder}/field_dictionary.parquet")
    items = pd.read_parquet(f"{folder}/registry_items.parquet")
    marker = concepts.DESCRIPTION_MARKER
    reg = {}
    import re
    for r in items.itertuples():
        lines = [l for l in r.doc_html.split("\n") if marker in l]
        desc = re.sub("&#8217;|&#8220;|&#8221;", "", re.sub("<[^>]*>", "", lines[0])) if lines else None
        reg[r.item] = (r.name, desc)
    want = []
    for r in d.itertuples():
        if r.naaccr_code is None:
            continue
        item = int(r.naaccr_code) if re.fullmatch("[0-9]+", r.naaccr_code) and int(r.naaccr_code) < 2**31 else None
        hit = reg.get(item)
        want.append((r.field_name, r.naaccr_code, hit is not None, hit[0] if hit else None, hit[1] if hit else None))
    got = sorted(spark_rows(concepts.registry_item_lookup(spark, folder)), key=_key)
    assert got == sorted([_row(r) for r in want], key=_key)


def test_annotation_html(spark):
    # Invented report text and mentions for the test.
    cases = spark.createDataFrame(
        [(1, "B1.x.txt", "lung cancer, lung, lungs <b>a.b</b>")],
        "doc_id long, report_name string, report_text string",
    )
    ev = "array<struct<conceptinfo:struct<cui:string,preferredname:string,semantictypes:array<string>>>>"
    mentions = spark.createDataFrame(
        [(1, "B1", "lung", [{"conceptinfo": {"cui": "C1", "preferredname": "Lung", "semantictypes": ["T1"]}}]),
         (2, "B1", "lung cancer", [{"conceptinfo": {"cui": "C2", "preferredname": "Lung cancer", "semantictypes": ["T9"]}}]),
         (3, "B1", "a.b", [])],
        f"mention_no long, barcode string, matchedtext string, evlist {ev}",
    )
    types = spark.createDataFrame([("T1", "Body part", "")], "code string, name string, color string")
    from clinspark.operators import annotate
    html = annotate.annotate_reports(cases, mentions, types).first().html
    assert html.count('<span class="mention"') == 3
    assert "lungs" in html and "&lt;b&gt;" in html
    assert 'title="Lung cancer | unavailable | C2">lung cancer</span>' in html
