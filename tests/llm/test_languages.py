"""Language identification: held-out accuracy, gradients against finite differences, coverage of every position."""

from __future__ import annotations

import numpy as np
from clinspark.llm import language_id, queries
from clinspark.sources.tables import read_table


def test_languages_of_held_out_documents(spark, sf_dir):
    langs = {r.doc_id: r.lang for r in read_table(spark, sf_dir, "documents").collect()}
    rows = [r for r in queries.languages(spark, sf_dir).collect() if r.held_out]
    assert len(rows) > 100 and np.mean([langs[r.doc_id] == r.lang_pred for r in rows]) > 0.95


def test_odd_texts(spark):
    network = language_id.train([("ab " * 30, "x"), ("cd " * 30, "y")], steps=30)
    rows = [(1, None, 0), (2, "12 --", 0), (3, "ab" * 5_000, 0), (4, "", 0), (None, "cd cd", 0), (5, "cd", 0), (5, "cd", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred int")
    found = sorted(((r.doc_id or 0, r.lang_pred) for r in language_id.identify_language(docs, network).collect()))
    assert found == [(0, "y"), (1, "und"), (2, "und"), (3, "x"), (4, "und"), (5, "y"), (5, "y")]
    assert language_id.identify_language(docs.limit(0), network).count() == 0


def test_learning_from_few_or_long_documents(spark):
    schema = "doc_id long, text string, lang string"
    rows = [(1, "abab baba " * 3_000, "x"), (2, "cdcd dcdc", "y"), (3, None, "z"), (None, "ef", "z"), (4, "日本語" * 900, "ja")]
    docs = spark.createDataFrame(rows, schema)
    assert language_id.fit(docs).languages == ["ja", "x", "y"]
    assert language_id.fit(docs.filter("lang = 'x'")).languages == ["x"]
    nothing = language_id.fit(docs.limit(0))
    assert nothing.languages == [] and {r.lang_pred for r in language_id.identify_language(docs, nothing).collect()} == {"und"}


def test_sample_takes_so_many_rows_of_every_language(spark):
    rows = [(k, f"text {k}", "x" if k % 10 else "y") for k in range(2_000)] + [(1, "same", "x")] * 500
    sample = language_id.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=50)
    assert [sum(lang == wanted for _, lang in sample) for wanted in "xy"] == [50, 50]


def test_every_position_is_labelled_once():
    sizes = np.array([0, 1, 255, 256, 257, 480, 481, 5_000])
    runs = language_id.byte_runs(sizes)
    seen = np.zeros(sizes.sum(), dtype=int)
    for begin, length, first, last in zip(runs.begin, runs.length, runs.first, runs.last, strict=True):
        assert 0 <= first < last <= length <= language_id.RUN_BYTES
        seen[begin + first : begin + last] += 1
    assert (seen == 1).all()


def test_state_runs_across_words():
    network = language_id.new_network(["x", "y"], np.random.default_rng(1))
    texts = ["ab cd", "zz cd"]
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    labels = language_id.label_positions(network, data, np.array([0, 5]), np.array([5, 5]))
    assert not np.allclose(labels[:, 3:, 0], labels[:, 3:, 1])


def test_passages_are_whole_words():
    data, begin, length = language_id.passages(["ein Wort", "日本語" * 20])
    found = {bytes(data[a : a + n]).decode() for a, n in zip(begin, length, strict=True)}
    assert {"ein", "Wort", "ein Wort"} <= found and all(len(f.encode()) <= language_id.PASSAGE_BYTES for f in found)


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(4)
    network = language_id.new_network(["x", "y", "z"], rng)
    layers = [language_id.Layer(*(w.astype(np.float64) for w in layer)) for layer in network.layers]
    network = language_id.Network(network.languages, layers, network.output.astype(np.float64))
    steps, right = rng.integers(0, 5, (7, 4)), np.array([0, 1, 2, 1])
    _, slopes = language_id.gradients(network, steps, right)
    for weights, slope in zip([*layers[0], *layers[1], network.output], slopes, strict=True):
        for place in np.argsort(-np.abs(slope), axis=None)[:5]:
            at, step, losses = np.unravel_index(place, slope.shape), 1e-6, []
            before = weights[at]
            for moved in (before + step, before - step):
                weights[at] = moved
                losses.append(language_id.gradients(network, steps, right)[0])
            weights[at] = before
            assert np.isclose((losses[0] - losses[1]) / (2 * step), slope[at], rtol=1e-3, atol=1e-8)
