"""Language model scores against a count-by-count calculation and the model's own probabilities."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinspark.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, word string, row long"


def made_up_texts(count, seed=4):
    """Word pairs that follow each other often, rare words, and odd texts."""
    rng = random.Random(seed)
    nouns = {"red": ["apple", "car"], "blue": ["sky", "sea"], "old": ["house", "man,"]}
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.choice([3, 20, 60])):
            first = rng.choice(list(nouns))
            words += ["The", first, rng.choice(nouns[first])]
        texts.append(" ".join([*words, f"code{rng.randrange(count)}é"]))
    return [*texts, None, "", " \t\n", "THE  the\x1cThe", texts[0], "x" * 70_000, "new " * 500]


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


@pytest.mark.parametrize("frequent", [4, 1 << 17])
def test_scores(spark, monkeypatch, frequent):
    """Few or all words in the frequent list: the join must give the same."""
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    rows = [(i, text, "x", 1) for i, text in enumerate(made_up_texts(300))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    model = lm.fit(docs, lambda doc_id: doc_id % 5 != 1)
    got = {r.doc_id: r for r in lm.score_texts(docs, model).collect()}
    counts = Counter(w for i, text, *_ in rows if i % 5 != 1 for w in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    held_out = [0.0, 0.0]
    for i, text, *_ in rows:
        words, row = tokens(text), got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words), rel_tol=1e-9)
        assert math.isclose(row.score, plain_score(words, model, counts), rel_tol=1e-4)
        if i % 5 == 1 and i < 300:
            held_out[0] += row.base_score
            held_out[1] += row.score
    assert held_out[1] > 0.8 * held_out[0]


def plain_score(words, model, counts):
    """Sum over the tokens of one text, one at a time."""
    vocabulary, total = model.vocabulary, 0.0
    classes = vocabulary.classes(words)
    for at, word in enumerate(words):
        back = [int(classes[at - k]) if at >= k else 0 for k in (1, 2, 3)]
        keys = np.array([[back[0]], [lm.CLASSES + back[1]], [2 * lm.CLASSES + back[2]], [back[0] * lm.CLASSES + back[1]]])
        group, member = divmod(int(classes[at]), lm.WIDTH)
        total += math.log10(lm.softmax(model.weights, lm.table_rows(keys, 0))[0, group])
        total += math.log10(lm.softmax(model.weights, lm.table_rows(keys, group + 1))[0, member])
        total += vocabulary.within(np.array([counts[word]]), classes[at : at + 1])[0]
    return total


def test_probabilities_of_all_words_add_up_to_one_at_most(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(made_up_texts(200))], SCHEMA)
    model = lm.fit(docs)
    counts = {r.word: r.n for r in model.counts.collect()}
    words = list(counts)
    classes = model.vocabulary.classes(words)
    within = 10 ** model.vocabulary.within(np.array([counts[w] for w in words]), classes)
    keys = np.array([[3], [lm.CLASSES + 5], [2 * lm.CLASSES], [3 * lm.CLASSES + 5]])
    group = lm.softmax(model.weights, lm.table_rows(keys, 0))[0]
    member = np.array([lm.softmax(model.weights, lm.table_rows(keys, g + 1))[0] for g in range(lm.WIDTH)])
    assert 0.5 < (group[:, None] * member).ravel()[classes] @ within <= 1 + 1e-5


def test_steps_follow_the_gradient():
    """A step's direction against finite differences of the log loss."""
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(40, lm.WIDTH))
    rows, chosen = rng.integers(0, 40, size=(4, 30)).astype(np.uint16), rng.integers(0, lm.WIDTH, size=30)
    rows += np.arange(0, 40, 10, dtype=np.uint16)[:, None] - rows // 10 * 10

    def loss(table):
        return -np.log(lm.softmax(table, rows)[np.arange(30), chosen]).sum()

    moved = weights.copy()
    lm.learn(moved, np.zeros(40), rows, chosen)
    for row, column in [(0, 0), (13, 4), (25, 15), (39, 7)]:
        nudged = weights.copy()
        nudged[row, column] += 1e-5
        slope = (loss(nudged) - loss(weights)) / 1e-5
        assert np.sign(slope) == np.sign(weights[row, column] - moved[row, column]) or abs(slope) < 1e-4


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert lm.score_texts(empty, lm.fit(empty)).count() == 0
    one = spark.createDataFrame([(1, "some words", "x", 1)], SCHEMA)
    assert lm.score_texts(one, lm.fit(one, lambda doc_id: F.lit(False))).first().base_score == 0
