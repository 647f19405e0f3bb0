"""Log-probabilities of texts under a hashed maximum-entropy language model learnt from the corpus.

A word's probability has three factors: its group, given the words before; its
class within the group, given the group and the words before; and the word
within its class, by its count. The most frequent words have classes of their
own, the others share classes by their last letters. The first two factors are
softmax functions over sums of weights, one weight row for each feature of the
context: the classes one, two and three words back (so two of them skip words)
and pairs of these, which are hashed into one table of fixed size.

Weights are learnt in rounds, each from another part of the training texts.
Every task starts from the same weights and returns its changes; Spark adds
them up by table part. Word counts cover all training texts; words outside the
``FREQUENT_WORDS`` most frequent ones are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.llm.words import Words, id_and_text, split_words, text_column, text_slices
from clinspark.sources.scratch import stored

#: Counts and classes treat the end of a text as a word; no word holds a line break.
END = "\n"
WIDTH = 16
CLASSES = WIDTH * WIDTH
SINGLE_WORDS = CLASSES // 2
ENDING = 3
FREQUENT_WORDS = 1 << 17
TABLE_ROWS = 1 << 16
PAIRS_FROM = 3 * CLASSES * (WIDTH + 1)
TABLE_PARTS = 32
ROUNDS = 4
LEARNT_AT_ONCE = 8192
SCORED_AT_ONCE = 16384
RATE = 0.12
LARGEST_SCORE = 40


class Vocabulary(NamedTuple):
    """Counts of the most frequent words, the classes of those that have one to themselves, and totals of all words."""

    counts: dict[str, int]
    own_class: dict[str, int]
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int

    def classes(self, words: list[str]) -> np.ndarray:
        own = self.own_class
        return np.array([own[w] if w in own else SINGLE_WORDS + crc32(w[-ENDING:].encode()) % SINGLE_WORDS for w in words], dtype=np.int32)

    def plain(self, count: np.ndarray) -> np.ndarray:
        """log10 probability of words by their counts alone."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))

    def within(self, count: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 probability of words within their class; a class of one word is certain of it."""
        shared = np.log10((count + 0.5) / (self.class_tokens[classes] + 0.5 * (self.class_words[classes] + 1)))
        return np.where(classes < SINGLE_WORDS, 0.0, shared)


class Model(NamedTuple):
    """``weights`` of the context features, and the counts of all words as a table (``word``, ``n``)."""

    weights: np.ndarray
    vocabulary: Vocabulary
    counts: DataFrame


class Sequence(NamedTuple):
    """Classes of the tokens of several texts, an end after each; ``starts`` has one entry more than there are texts."""

    classes: np.ndarray
    starts: np.ndarray


def with_ends(classes: np.ndarray, starts: np.ndarray) -> Sequence:
    """The classes of the words of several texts with the end's class, 0, after each text."""
    return Sequence(np.insert(classes, starts[1:], 0), starts + np.arange(len(starts)))


def context_keys(tokens: Sequence) -> np.ndarray:
    """Four features of every token's context: the classes one, two and three words back, and the first two together."""
    classes = tokens.classes.astype(np.int32)
    place = np.arange(len(classes), dtype=np.int32) - np.repeat(tokens.starts[:-1], np.diff(tokens.starts)).astype(np.int32)
    back = np.zeros((3, len(classes)), dtype=np.int32)
    for distance, line in enumerate(back, 1):
        line[distance:] = np.where(place[distance:] >= distance, classes[:-distance], 0)
    return np.stack([back[0], CLASSES + back[1], 2 * CLASSES + back[2], back[0] * CLASSES + back[1]])


def table_rows(keys: np.ndarray, group: np.ndarray | int) -> np.ndarray:
    """Rows of the weight table; ``group`` is 0 for the choice of a group, else one more than the group chosen.

    Single classes have rows of their own, pairs share the rest of the table by a hash.
    """
    pair = (keys[3] + group * CLASSES**2).astype(np.uint32) * np.uint32(2654435761)
    hashed = PAIRS_FROM + (pair >> np.uint32(12)) % np.uint32(TABLE_ROWS - PAIRS_FROM)
    return np.vstack([keys[:3] + group * 3 * CLASSES, hashed]).astype(np.uint16)


def softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities of the ``WIDTH`` choices for every token."""
    score = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        score += weights.take(row, axis=0)
    np.exp(np.clip(score, -LARGEST_SCORE, LARGEST_SCORE, out=score), out=score)
    score /= (score @ np.ones(WIDTH, dtype=score.dtype))[:, None]
    return score


def learn(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> None:
    """One step down the gradient of the log loss; rows that moved much before move less."""
    slope = softmax(weights, rows)
    slope[np.arange(len(chosen)), chosen] -= 1
    for row in rows:
        order = np.argsort(row, kind="stable")
        ordered = row.take(order)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        total = np.add.reduceat(slope.take(order, axis=0), first, axis=0)
        touched = ordered.take(first)
        moved = squares.take(touched) + np.einsum("ij,ij->i", total, total) / WIDTH
        squares[touched] = moved
        total *= (RATE / np.sqrt(moved + 1e-6))[:, None]
        weights[touched] -= total


def _folded_words(batch: pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(text_column(batch)))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word stands in ``texts``, and ``END`` once a text: ``word``, ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = _folded_words(batch)
            n = np.append(np.bincount(words.codes, minlength=len(words.distinct)), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array([*words.distinct, END]), pa.array(n.astype(np.int64))], names=["word", "n"])

    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending_class(word: Column) -> Column:
    """The class of a word that shares one, as ``Vocabulary.classes`` gives it."""
    return SINGLE_WORDS + F.crc32(F.right(word, F.lit(ENDING))) % SINGLE_WORDS


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals of ``counts`` and its ``FREQUENT_WORDS`` most frequent words, fewer where the last ones tie."""
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    # Counts by size, in steps of a tenth: a few hundred rows, whatever the vocabulary.
    size = F.floor(F.log("n") * 10)
    sizes = counts.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    enough = sizes["size"][sizes["count"].cumsum() <= FREQUENT_WORDS]
    frequent = counts.filter((size >= int(enough.min()) if len(enough) else F.lit(False)) | (F.col("word") == END)).toArrow().to_pylist()
    known = {row["word"]: row["n"] for row in frequent}
    ranked = sorted(known.keys() - {END}, key=lambda word: (-known[word], word))
    own = {END: 0} | {word: place + 1 for place, word in enumerate(ranked[: SINGLE_WORDS - 1])}
    totals = np.zeros((2, CLASSES))
    for row in counts.filter(~F.col("word").isin(list(own))).groupBy(ending_class(F.col("word")).alias("class")).agg(F.sum("n"), F.count("n")).collect():
        totals[:, row[0]] = row[1:]
    return Vocabulary(known, own, *totals, tokens, words)


def _steps(size: int, at_once: int) -> Iterator[slice]:
    return (slice(at, at + at_once) for at in range(0, size, at_once))


def improve(texts: DataFrame, weights: np.ndarray, words: Vocabulary) -> np.ndarray:
    """``weights`` after every task of ``texts`` has learnt from its rows: each row of the table moves by the mean change of the tasks that met it."""

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares = weights.copy(), np.zeros(TABLE_ROWS, dtype=np.float32)
        for batch in text_slices(batches):
            found = _folded_words(batch)
            classes, starts = tokens = with_ends(words.classes(found.distinct)[found.codes], found.starts)
            keys = context_keys(tokens)
            for part in _steps(len(classes), LEARNT_AT_ONCE):
                group, member = np.divmod(classes[part], WIDTH)
                learn(own, squares, table_rows(keys[:, part], 0), group)
                learn(own, squares, table_rows(keys[:, part], group + 1), member)
        change = (own - weights).astype(np.float16).reshape(TABLE_PARTS, -1)
        met = np.flatnonzero(change.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array([change[k].tobytes() for k in met], pa.binary())], names=["part", "change"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, change in zip(batch["part"].to_pylist(), batch["change"], strict=True):
                rows = np.frombuffer(change.as_buffer(), dtype=np.float16).reshape(-1, WIDTH).astype(np.float32)
                total = sums.setdefault(part, np.zeros((len(rows), WIDTH + 1), dtype=np.float32))
                total += np.column_stack([rows, rows.any(axis=1)])
        changes = [(total[:, :WIDTH] / np.maximum(total[:, WIDTH:], 1)).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(changes, pa.binary())], names=["part", "change"])

    schema, better = "part int, change binary", weights.copy().reshape(TABLE_PARTS, -1)
    for part, change in texts.mapInArrow(learnt, schema).repartition(TABLE_PARTS, "part").mapInArrow(added, schema).collect():
        better[part] += np.frombuffer(change, dtype=np.float32)
    return better.reshape(weights.shape)


def fit(docs: DataFrame, learns_from: Callable[[Column], Column] = lambda doc_id: F.lit(True)) -> Model:
    """Learn from the whole texts of all ``docs`` (``doc_id``, ``text``) that ``learns_from`` accepts by their id.

    Null counts as an empty text. Without any text the model gives every
    context the same probabilities.
    """
    texts = id_and_text(docs).filter(learns_from(F.col("doc_id")))
    counts = stored(count_words(texts))
    words = vocabulary(counts)
    weights = np.zeros((TABLE_ROWS, WIDTH), dtype=np.float32)
    for turn in range(ROUNDS):
        weights = improve(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn), weights, words)
    return Model(weights, words, counts)


SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: string, n: long>>"


def _scored(batch: pa.RecordBatch, weights: np.ndarray, words: Vocabulary) -> pa.RecordBatch:
    """Scores of a batch of texts without their rare words, which are listed with how often they occur."""
    found = _folded_words(batch)
    distinct = [*found.distinct, END]
    count = np.array([words.counts.get(word, -1) for word in distinct])
    of_word = words.classes(distinct)
    codes, starts = np.insert(found.codes, found.starts[1:], len(found.distinct)), found.starts + np.arange(len(found.starts))
    tokens = Sequence(of_word[codes], starts)
    keys, model = context_keys(tokens), np.empty(len(codes))
    for part in _steps(len(codes), SCORED_AT_ONCE):
        group, member = np.divmod(tokens.classes[part], WIDTH)
        each = np.arange(len(group))
        model[part] = softmax(weights, table_rows(keys[:, part], 0))[each, group].astype(np.float64)
        model[part] *= softmax(weights, table_rows(keys[:, part], group + 1))[each, member]
    # An end that was never learnt is no rare word to look up: its count is zero.
    count[-1] = max(count[-1], 0)
    known = np.maximum(count, 0)
    frequent = count >= 0
    plain, within = (np.where(frequent, value, 0.0)[codes] for value in (words.plain(known), words.within(known, of_word)))
    text = np.repeat(np.arange(batch.num_rows), np.diff(starts))
    rare, n = np.unique((text * len(distinct) + codes)[~frequent[codes]], return_counts=True)
    lists = pa.StructArray.from_arrays([pa.array(distinct).take(pa.array(rare % len(distinct))), pa.array(n)], names=["word", "n"])
    offsets = np.searchsorted(rare, np.arange(batch.num_rows + 1) * len(distinct)).astype(np.int32)
    columns = [
        batch.column("doc_id"), np.diff(starts), np.add.reduceat((count > 0)[codes].astype(np.int64), starts[:-1]),
        np.add.reduceat(plain, starts[:-1]), np.add.reduceat(np.log10(model) + within, starts[:-1]), pa.ListArray.from_arrays(pa.array(offsets), lists),
    ]
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"]
    return pa.RecordBatch.from_arrays([column if isinstance(column, pa.Array) else pa.array(column) for column in columns], names=names)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """log10 probability of every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored), one row each.

    Letters A to Z count as lower case. ``n_tokens`` counts the words and one
    end, ``n_known`` those that were learnt. ``base_score`` is the
    probability by word counts alone, ``score`` that of the model. A null
    text is an empty one: it has its end only.
    """
    weights, words, counts = model
    texts = id_and_text(docs).mapInArrow(lambda batches: (_scored(batch, weights, words) for batch in text_slices(batches)), SCORED)
    # Numbers given in the written table are the same however often a task runs.
    scored = stored(texts.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.inline("rare")).withColumnRenamed("n", "times").join(counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    tokens, kinds = (F.element_at(F.array(*map(F.lit, values.tolist())), ending_class(F.col("word")).cast("int") + 1) for values in (words.class_tokens, words.class_words))
    plain = F.log10((n + 0.5) / (words.tokens + 0.5 * (words.words + 1)))
    sums = rare.groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * plain).alias("rare_base"),
        F.sum(F.col("times") * F.log10((n + 0.5) / (tokens + 0.5 * (kinds + 1)))).alias("rare_score"),
    )
    whole = [(F.col(name) + F.coalesce(part, F.lit(0))).alias(name) for name, part in (("n_known", "rare_known"), ("base_score", "rare_base"), ("score", "rare_score"))]
    return scored.join(sums, "row", "left").select("doc_id", "n_tokens", whole[0], F.lit(words.tokens).cast("long").alias("train_tokens"), *whole[1:])
