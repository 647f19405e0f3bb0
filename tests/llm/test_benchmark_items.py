"""Short benchmark items, and items with wording in common, against comparing every pair."""

import random

import pytest

from clinspark.llm import decontamination

SHORT = {1: "What is 17 + 25?", 2: "Who wrote Hamlet?", 3: "12 13 14 15 16 17 18 19 20 21 22 23 24 25 26", 4: "Ja nein", 5: None, 6: "", 7: "what IS 17 25"}


def found_pairs(spark, texts, items):
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}


def test_short_items_are_found_word_for_word(spark):
    texts = {
        1: "He asked: what is 17 + 25? Nobody knew.", 2: "Well, WHO wrote Hamlet", 3: "What is 18 + 25?", 4: "who wrote a letter to Hamlet",
        5: f"counted {SHORT[3]} and left", 6: "12 13 14 16 15", 7: "ja nein", 8: "", 9: None, 10: "Who wrote",
    }
    assert found_pairs(spark, texts, SHORT) == {(1, 1), (1, 7), (2, 2), (5, 3)}


@pytest.mark.parametrize("shared", [0, 9, 30])
def test_shared_instruction(spark, shared):
    """Every item begins with the same words. Copies with a few changed words are found as by comparing all pairs."""
    rng = random.Random(shared)
    words = ["".join(rng.choices("abdegiklmnoprstu", k=rng.randint(3, 8))) for _ in range(2000)]
    instruction = " ".join(rng.choices(words, k=shared))
    items = {k: f"{instruction} {' '.join(rng.choices(words, k=30))}" for k in range(120)}
    texts = {}
    for k, item in items.items():
        copy = item.split()
        for at in rng.sample(range(shared, len(copy)), 3):
            copy[at] = rng.choice(words)
        texts[k] = " ".join([*rng.choices(words, k=40), *copy, *rng.choices(words, k=40)])
        texts[1000 + k] = f"{instruction} {' '.join(rng.choices(words, k=60))}"
    read = {k: decontamination.read_item(item.split()) for k, item in items.items()}
    want = {(doc, k) for doc, text in texts.items() for k, item in read.items() if decontamination.compare(item, text.split(), decontamination.COVERAGE)}
    got = found_pairs(spark, texts, items)
    assert got <= want and len(got) >= 0.95 * len(want) and len(want) >= 120


def reworded_items(count=100):
    """Items that begin with the same 30 words, and copies that keep of the other 20 no five in a row; the words are made up."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abdegiklmnoprstu", k=rng.randint(3, 8))) for _ in range(3000)]
    common = rng.choices(words, k=30)
    own = [rng.choices(words, k=20) for _ in range(count)]
    items = {k: " ".join(common + w) for k, w in enumerate(own)}
    copies = {k: " ".join(common + ["other" if at % 5 == 0 else x for at, x in enumerate(w)]) for k, w in enumerate(own)}
    return items, copies, " ".join(common)


def test_copies_that_share_only_common_wording_with_their_item(spark):
    items, copies, common = reworded_items()
    assert found_pairs(spark, copies | {1000: common}, items) == {(k, k) for k in items}


def test_items_of_placeholders_behind_common_wording(spark):
    """Nearly all words of these items may change, so common windows alone lead to them."""
    values = {k: " ".join(f"{k + n} {unit}" for n, unit in enumerate(["kg", "miles"] * 3)) for k in range(8)}
    items = {k: f"{v} take the sum of it {v}" for k, v in values.items()}
    assert found_pairs(spark, {1: items[3]}, items) == {(1, k) for k in items}


def test_documents_with_reworded_items_are_dropped(spark):
    items, copies, common = reworded_items(30)
    docs = spark.createDataFrame([*copies.items(), (1000, common), (1001, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {1000, 1001}
