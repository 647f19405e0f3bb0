"""Hard negatives against scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinspark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def every_pair(rows, is_anchor, positives, negatives):
    usable = {}
    for vec, vector, label, _ in rows:
        if None not in (vec, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])

    def score(a, b):
        return sum(x * y for x, y in zip(usable[a][1], usable[b][1]))

    out = set()
    for anchor in filter(is_anchor, usable):
        ranked = sorted((-score(anchor, other), other) for other in usable if other != anchor)
        for high, positive in [r for r in ranked if usable[r[1]][0] == usable[anchor][0]][:positives]:
            fits = [r for r in ranked if usable[r[1]][0] != usable[anchor][0] and -30 * high <= -100 * r[0] <= -90 * high]
            out |= {(anchor, positive, k + 1, other, -high, -s) for k, (s, other) in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("sample, block", [(8192, 4096), (40, 3)])
def test_windows_hold_what_all_pairs_give(spark, monkeypatch, sample, block):
    """Nulls, infinite and missing components, equal vectors, a frequent label, and thresholds set from few rows."""
    rng, words = np.random.default_rng(3), random.Random(3)
    middles = rng.normal(size=(6, 24)) * np.linspace(2, 0.1, 24)
    rows = []
    for vec in range(700):
        near = words.choice([0, 0, 0, 1, 2, 3, 4, 5])
        vector = (middles[near] * 0.3 + rng.normal(size=24) * 0.2).tolist()
        rows.append((vec, vector, near % 4, "x"))
    rows += [(vec, rows[20][1], 1, "x") for vec in range(700, 760)]
    rows += [(800, None, 1, "x"), (801, [float("nan")] * 24, 1, "x"), (802, [None] * 24, 1, "x"), (803, [1.0, -2.0], 2, "x"), (804, [], 2, "x")]
    rows += [(810, [math.inf] * 24, 1, "x"), (820, rows[3][1], None, "x"), (None, rows[3][1], 1, "x"), rows[5], rows[50]]
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 50 == 0, positives=3, negatives=7).collect()
    want = every_pair(rows, lambda vec: vec % 50 == 0, 3, 7)
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def test_threshold_join_finds_all_pairs_above():
    rng = np.random.default_rng(8)
    for shape in [(300, 5), (300, 40), (1, 1), (0, 4)]:
        rows = np.floor(rng.normal(size=shape) * rng.choice([1, 60, 400], size=(shape[0], 1))).astype(np.int64)
        queries = np.floor(rng.normal(size=(30, shape[1])) * 100).astype(np.int64)
        least = rng.choice([-(2**62), -500, 1, 20_000, 200_000], size=30)
        row, query, score = hard_negatives.join_above(rows, queries, least)
        products = rows @ queries.T
        assert set(zip(row, query, score)) == {(i, q, products[i, q]) for i, q in zip(*np.nonzero(products >= least))}


def test_large_components_stay_exact():
    rows, queries = np.array([[2**30 + 1, 3]]), np.array([[2**30 - 1, 5]])
    assert hard_negatives.join_above(rows, queries, np.array([5]))[2].tolist() == [2**60 + 14]


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
