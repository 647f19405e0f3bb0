"""Words of text batches as integer codes, so that costly work runs once per distinct word.

Arrow splits and encodes the words of a batch in native code. What an
operator derives from a word (token ids, language evidence, a hash) is
computed for words not seen before and remembered for the life of the
Python worker, within a fixed number of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8_000_000
MAX_KNOWN_WORDS = 500_000


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``, as positions in ``distinct``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: list[str]


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read, whatever else ``docs`` carries."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def unused_names(docs: DataFrame, count: int) -> list[str]:
    """``count`` column names that ``docs`` does not hold in any case, for keys that are joined to it."""
    taken, number, names = {name.lower() for name in docs.columns}, 0, []
    while len(names) < count:
        number += 1
        if f"_key{number}" not in taken:
            names.append(f"_key{number}")
    return names


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The text column of a batch, nulls as empty strings."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(name)), "")


def text_slices(batches: Iterable[pa.RecordBatch], name: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that a slice holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(text_column(batch, name)).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end


def split_words(texts: pa.Array) -> Words:
    """Runs of characters other than space and the controls 0x09 to 0x0D, unchanged and in order."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), before[ends], coded.dictionary.to_pylist())


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row per word) over the words of each text; zero for a text without words."""
    total = np.zeros((len(starts) - 1, *values.shape[1:]), dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    filled = np.flatnonzero(starts[1:] > starts[:-1])
    if len(filled):
        total[filled] = np.add.reduceat(values, starts[filled], axis=0, dtype=total.dtype)
    return total


class WordMemo:
    """Results of ``compute`` (a list of words in, as many values out) by word.

    Once ``limit`` words are held, the memo starts afresh, which costs time only.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence[Any]], limit: int = MAX_KNOWN_WORDS):
        self.compute, self.limit, self.known = compute, limit, {}

    def __call__(self, words: list[str]) -> list[Any]:
        new = [w for w in words if w not in self.known]
        if new and len(self.known) + len(new) > self.limit:
            self.known, new = {}, words
        if new:
            self.known.update(zip(new, self.compute(new), strict=True))
        return list(map(self.known.__getitem__, words))


_held: dict[str, Any] = {}


def kept_by_worker(build: Callable[[Any], WordMemo]) -> Callable[[Any], WordMemo]:
    """``build``, its memo kept from task to task.

    A Python worker serves many stages. It holds the memo used last and lets
    go of every other, so that stages do not add up in its memory.
    """

    @wraps(build)
    def memo(source: Any) -> WordMemo:
        if _held.get("key") != (build, source):
            _held.clear()
            _held.update(key=(build, source), memo=build(source))
        return _held["memo"]

    return memo
