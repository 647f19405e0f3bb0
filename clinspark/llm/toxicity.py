"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the bag of its character n-grams with its boundaries, each hashed
to a row of an embedding table. A span of text is the mean of its n-gram
embeddings, classified by a linear softmax; embeddings and classifier are
trained together by gradient descent in numpy. Misspelt and derived forms
share n-grams with the words seen in training. A document scores as its most
toxic span, so a long clean text around an insult does not hide it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.llm.words import WordMemo, Words, id_and_text, kept_by_worker, split_words, text_column, text_slices

BUCKETS = 1 << 17
DIMENSIONS = 4
NGRAM_LENGTHS = (3, 4, 5)
SPAN_WORDS = 30
THRESHOLD = 0.3
#: Squared gradient that every row is taken to have seen: n-grams of a few texts then move little.
SEEN_BEFORE = 1e-9
#: The bias of a model that had no toxic or no clean words to learn from: every score is near zero.
NOTHING_LEARNT = -30.0
#: Training reads at most so many labelled documents of each class, none longer than so many characters.
TRAIN_ROWS_PER_CLASS = 2_000
TRAIN_MAX_CHARS = 20_000


def ngram_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all n-grams of ``words``, and how many each word has (at least one)."""
    marked = [f"<{w}>" for w in words]
    lengths = np.array([len(w) for w in marked], dtype=np.int64)
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(marked)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))  # characters up to the word's end
    rows, owners = [], []
    value = np.zeros(len(points), dtype=np.uint64)
    for n in range(1, max(NGRAM_LENGTHS) + 1):
        value = value[: len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :] + np.uint64(n)
        if n in NGRAM_LENGTHS or n == 2:
            # Marked words of two characters (empty words) have no 3-gram; their whole form stands in.
            whole = (left[: len(value)] >= n) if n > 2 else (lengths[owner[: len(value)]] == 2) & (left[: len(value)] == 2)
            rows.append((value[whole] ^ (value[whole] >> np.uint64(29))) % np.uint64(BUCKETS))
            owners.append(owner[: len(value)][whole])
    rows, owners = np.concatenate(rows).astype(np.int32), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return rows[order], np.bincount(owners, minlength=len(words))


def ngram_rows_in_blocks(words: list[str], block: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """``ngram_rows`` of many words without holding the intermediate arrays of all."""
    parts = [ngram_rows(words[at : at + block]) for at in range(0, max(1, len(words)), block)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


class Model(NamedTuple):
    """``weights[row]`` is an n-gram's embedding times the classifier; a span's logit is their mean plus ``bias``."""

    weights: np.ndarray
    bias: float


def span_starts(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the spans of each text, and the text of each span.

    A text of at least ``SPAN_WORDS`` words is cut into equal spans of that
    length up to twice as much; a shorter one is a single span.
    """
    words = np.diff(starts)
    spans = np.maximum(words // SPAN_WORDS, words > 0)
    text = np.repeat(np.arange(len(spans)), spans)
    place = np.arange(len(text)) - np.repeat(np.cumsum(spans) - spans, spans)
    return starts[text] + place * words[text] // spans[text], text


class Spans(NamedTuple):
    """Distinct words of every span, where each span begins among them, its text, and its words with repeats."""

    members: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    first_word: np.ndarray


def span_words(words: Words) -> Spans:
    """Cut the texts into spans. A repeated word speaks once in its span but lengthens it each time."""
    starts, text = span_starts(words.starts)
    span = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words.codes))))
    width = max(1, len(words.distinct))
    pairs = np.sort(span * width + words.codes)
    pairs = pairs[np.concatenate([[True], np.diff(pairs) > 0])[: len(pairs)]]
    return Spans(pairs % width, np.searchsorted(pairs, np.arange(len(starts)) * width), text, starts)


def train(texts: list[str], toxic: np.ndarray, steps: int = 600, batch: int = 128, seed: int = 7) -> Model:
    """Fit embeddings and softmax on labelled texts.

    After a first pass over all spans, each document teaches by the span
    that the model so far finds most toxic, which is how it will be scored;
    as many random spans of clean documents are added. Toxic spans repeat
    until they are about a third of the lot. Unless there are words of both
    toxic and clean documents, nothing is learnt, and no text counts as toxic.
    """
    rng = np.random.default_rng(seed)
    words = split_words(pc.utf8_lower(pa.array(texts, pa.string())))
    rows, sizes = ngram_rows_in_blocks(words.distinct)
    first = np.cumsum(sizes) - sizes
    members, starts, owner, first_word = spans = span_words(words)
    ends = np.append(starts[1:], len(members))
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    classifier = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    seen = np.full(BUCKETS, SEEN_BEFORE, dtype=np.float32)  # squared gradients, per row (Adagrad)
    label = toxic.astype(np.int64)[owner]
    if len(np.unique(label)) < 2:
        return Model(np.zeros(BUCKETS, dtype=np.float32), NOTHING_LEARNT)
    length = np.add.reduceat(sizes[words.codes], first_word)
    clean = np.flatnonzero(label == 0)
    queue = rng.permutation(len(starts))[: batch * steps // 8]
    for step in range(steps):
        if not len(queue):
            weights = (embedding @ (classifier[:, 1] - classifier[:, 0])).astype(np.float32)
            evidence = np.stack([np.add.reduceat(weights[rows], first), sizes.astype(np.float32)], axis=1)
            logits = span_logits(words, spans, evidence, float(bias[1] - bias[0]))
            order = np.lexsort((-logits, owner))
            top = order[np.concatenate([[True], np.diff(owner[order]) > 0])]
            worst = top[label[top] == 1]
            mild = np.concatenate([top[label[top] == 0], rng.choice(clean, min(len(clean), len(top)), replace=False)])
            queue = rng.permutation(np.concatenate([mild, np.repeat(worst, max(1, len(mild) // (2 * len(worst))))]))
        part, queue = queue[:batch], queue[batch:]
        codes = np.concatenate([members[starts[i] : ends[i]] for i in part])
        count = sizes[codes]
        grams = rows[np.repeat(first[codes] - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        span = np.repeat(np.repeat(np.arange(len(part)), ends[part] - starts[part]), count)
        edges = np.searchsorted(span, np.arange(len(part)))
        mean = np.add.reduceat(embedding[grams], edges, axis=0) / length[part, None]
        logits = mean @ classifier + bias
        probability = np.exp(logits - logits.max(axis=1, keepdims=True))
        probability /= probability.sum(axis=1, keepdims=True)
        probability[np.arange(len(part)), label[part]] -= 1
        error = probability / len(part)
        back = error @ classifier.T / length[part, None]
        gradient = np.stack([np.bincount(grams, back[span, d], BUCKETS) for d in range(DIMENSIONS)], axis=1)
        seen += (gradient**2).mean(axis=1)
        classifier -= 0.5 * mean.T @ error
        bias -= 0.5 * error.sum(axis=0)
        embedding -= 0.3 * gradient / np.sqrt(seen)[:, None]
    return Model(embedding @ (classifier[:, 1] - classifier[:, 0]), float(bias[1] - bias[0]))


def word_evidence(words: list[str], model: Model) -> np.ndarray:
    """Per word the sum of its n-grams' weights and their number."""
    if not words:
        return np.zeros((0, 2))
    rows, sizes = ngram_rows(words)
    return np.stack([np.add.reduceat(model.weights[rows], np.cumsum(sizes) - sizes, dtype=np.float64), sizes], axis=1)


def span_logits(words: Words, spans: Spans, evidence: np.ndarray, bias: float) -> np.ndarray:
    if not len(spans.starts):
        return np.zeros(0)
    weight = np.add.reduceat(evidence[spans.members, 0], spans.starts)
    return weight / np.add.reduceat(evidence[words.codes, 1], spans.first_word) + bias


def training_rows(docs: DataFrame, labels: DataFrame, learnable) -> tuple[list[str], np.ndarray]:
    """A bounded sample of labelled texts of both classes, chosen by a hash of their id."""
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).filter(learnable(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    picked = [
        known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS_PER_CLASS)
        for value in (0, 1)
    ]
    texts = id_and_text(docs).filter(F.length("text") <= TRAIN_MAX_CHARS)
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "toxic", "doc_id")
    # Repeated ids would lift the bound that the sample of labels sets.
    found = sorted(rows.dropDuplicates(["doc_id"]).collect(), key=lambda r: r.doc_id)
    return [r.text for r in found], np.array([r.toxic for r in found], dtype=np.int64)


def fit(docs: DataFrame, labels: DataFrame, learnable=lambda doc_id: F.lit(True)) -> Model:
    """Train on labelled documents (``doc_id``, ``toxic`` 0 or 1) whose id satisfies ``learnable``."""
    return train(*training_rows(docs, labels, learnable))


@kept_by_worker
def known_words(shared: Broadcast) -> WordMemo:
    """The worker's memo of word evidence under one model, kept from task to task."""
    return WordMemo(lambda words: list(word_evidence(words, shared.value).astype(np.float32)))


def batch_scores(batch: pa.RecordBatch, shared: Broadcast) -> np.ndarray:
    """Score of each text of a batch: the highest of its spans, 0 without words."""
    words = split_words(pc.utf8_lower(text_column(batch)))
    spans, score = span_words(words), np.zeros(batch.num_rows)
    if len(spans.text):
        logits = span_logits(words, spans, np.array(known_words(shared)(words.distinct)), shared.value.bias)
        np.maximum.at(score, spans.text, 1 / (1 + np.exp(-np.clip(logits, -500, 500))))
    return score


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1, higher
    for toxic) and ``predicted`` (1 from ``threshold`` on). Null and empty
    texts hold nothing toxic and score 0; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: one weight per bucket

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            score = batch_scores(part, shared)
            predicted = pa.array((score >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score), predicted], ["doc_id", "score", "predicted"])

    return id_and_text(docs).mapInArrow(scan, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose ``text`` scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(batch_scores(part, shared) < threshold))

    return docs.mapInArrow(keep, docs.schema)
