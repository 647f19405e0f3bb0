"""The whole pipeline on a small corpus made up here, whose rows are known to go or to stay."""

import random

import numpy as np
import pytest

import corpus_pipeline
from clinspark.llm import toxicity

QUESTION = "If Anna buys 12 apples for 3 dollars each and gives 5 of them to her brother Tom, how many apples does Anna keep for the cake she bakes?"
SCHEMA = "doc_id long, text string, _id string, _text string, _kept_id string, _key1 string"


def sentence(rng, words, extra=()):
    return " ".join(rng.choice(extra) if extra and k % 5 == 0 else rng.choice(words) for k in range(60))


def corpus(labelled):
    """Clean texts, toxic ones (a made-up insult), copies, a near copy and a quoted benchmark question."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 9))) for _ in range(900)]
    clean = {k: sentence(rng, words) for k in range(200)}
    toxic = {1000 + k: sentence(rng, words, ["zzyxwq", "zzyxwqs", "ZZYXWQ!"]) for k in range(150)}
    copies = {2000: clean[3].upper(), 2001: clean[4]}
    near = {3000: sentence(rng, words) + " " + clean[5] * 20}
    near[3001] = near[3000] + " end"
    leaked = {4000: f"{clean[6]} {QUESTION} {clean[7]}"}
    rows = {**clean, **toxic, **copies, **near, **leaked, 5000: None}
    labels = [(k, 0, int(k in toxic)) for k in [*clean, *toxic]] if labelled else []
    gone = {3, 4, 3001, 4000} | (set(toxic) if labelled else set())
    return rows, labels, gone


@pytest.mark.parametrize("labelled", [True, False])
def test_planted_rows_go_and_others_stay(spark, tmp_path, monkeypatch, labelled):
    rows, labels, gone = corpus(labelled)
    spark.createDataFrame([(k, t, f"a{k}", "b", "c", "d") for k, t in rows.items()], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    last = corpus_pipeline.STAGES[-1]

    def watched(spark, docs, folder):
        kept.extend(docs.collect())
        return last[1](spark, docs, folder)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], (last[0], watched)])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == set(rows) - gone == {r.doc_id for r in pieces}
    assert all(r.text == rows[r.doc_id] and (r._id, r._text, r._kept_id) == (f"a{r.doc_id}", "b", "c") for r in kept)


@pytest.mark.parametrize("texts, toxic", [([], []), (["fine words"], [0]), (["bad words"], [1]), (["fine words", " ", ""], [0, 1, 1])])
def test_nothing_is_toxic_without_examples_of_both_kinds(texts, toxic):
    assert toxicity.train(texts, np.array(toxic, dtype=np.int64)).bias == toxicity.NOTHING_LEARNT
