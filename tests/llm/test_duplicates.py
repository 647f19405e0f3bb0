"""Duplicate operators against plain searches over small corpora built here."""

import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash

from clinspark.llm import exact_dedup, repeats, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, keep_id string, late string, fingerprint string"


def corpus(spark, seed=1):
    """Copies, shared passages, nulls, repeated rows and ids, and columns whose names the operators use inside."""
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gamma", "Delta", "ÉPSILON", "zeta,", "eta.", "θ"]
    passage = " ".join(rng.choices(words, k=30))
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 12, 13, 40, 400]))) for _ in range(60)]
    texts += [t.upper() for t in texts[:10]] + [f"{t}\n{passage}\t{t}" for t in texts[10:25]] + [passage] * 5 + [None, "", " \t", None]
    rows = [(i * 7 % 101, t, "x", "x", "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, passage, "x", "x", "x"), (None, None, "x", "x", "x")]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(spark):
    rows, docs = corpus(spark)
    groups = defaultdict(list)
    for row in rows:
        groups[folded(row[1])].append(row[0])
    got = exact_dedup.mark_exact_duplicates(docs, salts=3).collect()
    want = []
    for row in rows:
        ids = groups[folded(row[1])]
        keep = max((i for i in ids if i is not None), default=None)
        want.append((row[0], keep, len(ids), row[0] == keep))
    order = repr
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got], key=order) == sorted(want, key=order)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(folded(r.text) for r in kept.collect()) == sorted(groups)


@pytest.mark.parametrize("bits", [6, 20])
def test_repeated_windows_are_removed_from_later_documents(spark, bits):
    """Six bits overfill the sketch, which must cost time only."""
    rows, docs = corpus(spark, seed=2)
    first = {}
    split = [(row[0], WORD.findall(row[1] or "")) for row in rows]
    for doc, words in split:
        for k in range(len(words) - 12):
            if doc is not None:
                window = tuple(words[k : k + 13])
                first[window] = min(first.get(window, doc), doc)
    want = []
    for doc, words in split:
        gone = {k + j for k in range(len(words) - 12) if doc is not None and first[tuple(words[k : k + 13])] < doc for j in range(13)}
        want.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [tuple(r) for r in repeats.remove_repeats(docs, sketch_bits=bits).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(w[2] for w in want)


def plain_fingerprint(text):
    words = WORD.findall(folded(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    """Smallest member of each group, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def test_near_duplicate_groups(spark):
    rows, docs = corpus(spark, seed=3)
    marks = [(row[0], plain_fingerprint(row[1])) for row in rows]
    root = components({m for _, m in marks}, 3)
    smallest = {}
    for doc, mark in marks:
        if doc is not None:
            smallest[root[mark]] = min(doc, smallest.get(root[mark], doc))
    want = [(doc, f"{mark:016x}", smallest.get(root[mark])) for doc, mark in marks]
    got = [tuple(r) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_links_connect_chains_of_near_fingerprints(spark, radius):
    """Chains of small changes, in buckets cut into parts, against all pairs."""
    rng = random.Random(radius)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values)[:12]:
        for _ in range(25):
            for bit in rng.sample(range(64), rng.randint(1, radius + 1)):
                value ^= 1 << bit
            values.add(value)
    signed = np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.fingerprint_links(frame, radius, bucket_rows=8)
    roots = {r.b: r.root for r in simhash.connected(links, "root").collect()}
    got, want = defaultdict(set), defaultdict(set)
    for value, low in components(values, radius).items():
        want[low].add(value)
    for value in signed:
        got[roots.get(value, value)].add(value % 2**64)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_exact_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty, sketch_bits=10).count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_windows_take_little_memory():
    """Hashing holds at most 50 bytes a word at once, on slices of a few megabytes."""
    import tracemalloc

    import pyarrow as pa

    from clinspark.llm.words import split_words

    words = split_words(pa.array([" ".join(f"w{(k * k + j) % 5000}" for k in range(5000)) for j in range(60)]))
    tracemalloc.start()
    windows = repeats.hash_windows(words, 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(windows.hash) == 60 * 4988 and peak < 50 * len(words.codes)


def shuffle_files(spark):
    """Size of every shuffle file that the session holds now."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f.name: f.stat().st_size for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_few_bytes_are_shuffled_for_text_without_repeats(spark):
    """The texts themselves move once. Their 300,000 windows, for which this sketch has 65,536 bits, do not."""
    rng = random.Random(4)
    rows = [(k, " ".join(f"w{rng.randrange(3000)}" for _ in range(1000))) for k in range(300)]
    docs, before = spark.createDataFrame(rows, "doc_id long, text string"), shuffle_files(spark)
    assert repeats.remove_repeats(docs, sketch_bits=16).filter("n_removed > 0").count() == 0
    written = sum(size for name, size in shuffle_files(spark).items() if name not in before)
    assert 0 < written < 1.5 * sum(len(text) for _, text in rows)
