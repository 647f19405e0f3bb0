"""Token counts of documents, by merging symbol pairs of many words at once.

A byte-pair tokenizer joins the pair of neighbouring symbols with the lowest
rank until no known pair is left. Here the symbols of a whole block of
pre-tokens lie in one flat array with the start of each pre-token beside it.
One pass finds the lowest-rank pair of every pre-token and merges all of
them together; pre-tokens without a known pair leave the block. What
survives is counted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clinspark.llm.tokenizer import load_tokenizer, tokenizer_json
from clinspark.llm.words import WordMemo, id_and_text, kept_by_worker, per_text, split_words, text_column, text_slices

NO_RANK = np.iinfo(np.int32).max
BLOCK_WORDS = 50_000


class MergeTable:
    """Ranks and results of the symbol pairs of a byte-pair vocabulary."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self.vocab, self.size, self.suffix = vocab, len(vocab) + 1, model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_RANK`` where the vocabulary has none."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def symbols(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Initial symbols of all pre-tokens in one array, and the length of each."""
        lengths = np.array([len(p) for p in pretokens], dtype=np.int64)
        text = "".join(pretokens)
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        distinct, place = np.unique(points, return_inverse=True)
        inner = np.array([self.vocab[chr(c)] for c in distinct], dtype=np.int64)
        last = np.array([self.vocab[chr(c) + self.suffix] for c in distinct], dtype=np.int64)
        symbols = inner[place]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = last[place[ends]]
        return symbols, lengths


def count_symbols(pretokens: list[str], table: MergeTable) -> np.ndarray:
    """Number of tokens of each (non-empty) pre-token after all merges."""
    counts = np.zeros(len(pretokens), dtype=np.int64)
    if not pretokens:
        return counts
    symbols, lengths = table.symbols(pretokens)
    rows = np.arange(len(pretokens))

    def pair_ranks(at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at ``at``; none across pre-tokens or at the end."""
        after = np.minimum(at + 1, len(symbols) - 1)
        inside = (after > at) & (group[after] == group[at])
        return np.where(inside, table.rank(symbols[at], symbols[after]), NO_RANK)

    group = np.repeat(np.arange(len(lengths)), lengths)
    ranks = pair_ranks(np.arange(len(symbols)), group)
    while True:
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        lowest = np.minimum.reduceat(ranks, starts)
        done = lowest == NO_RANK
        counts[rows[done]] = lengths[done]
        if done.all():
            return counts
        if done.any():
            stay = ~done[group]
            symbols, ranks = symbols[stay], ranks[stay]
            rows, lengths, lowest = rows[~done], lengths[~done], lowest[~done]
            group = np.repeat(np.arange(len(lengths)), lengths)
        at = np.flatnonzero(ranks == lowest[group])
        # In a run of equal symbols pairs overlap: every second one merges, from the left.
        run_start = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(group[at]) > 0)])
        place = np.arange(len(at))
        at = at[(place - place[run_start][np.cumsum(run_start) - 1]) % 2 == 0]
        symbols[at] = table.merged[ranks[at]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        lengths = lengths - np.bincount(group[at], minlength=len(lengths))
        moved = at - np.arange(len(at))  # where the merged symbols stand once their right halves are gone
        symbols, ranks, group = symbols[keep], ranks[keep], group[keep]
        changed = np.concatenate([moved, moved[moved > 0] - 1])
        ranks[changed] = pair_ranks(changed, group)


class WordTokenCounter:
    """Token counts of single words, special tokens inside them included."""

    def __init__(self, content: str):
        config = json.loads(content)
        tokenizer = load_tokenizer(content)
        self.table, self.normalizer, self.splitter = MergeTable(config["model"]), tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = re.compile("|".join(re.escape(t["content"]) for t in config["added_tokens"]) or r"(?!)")

    def __call__(self, words: list[str]) -> list[int]:
        counts = np.zeros(len(words), dtype=np.int64)
        for at in range(0, len(words), BLOCK_WORDS):
            self._count_block(words[at : at + BLOCK_WORDS], counts[at : at + BLOCK_WORDS])
        return counts.tolist()

    def _count_block(self, words: list[str], counts: np.ndarray) -> None:
        parts, owners = [], []
        for i, word in enumerate(words):
            pieces = self.special.split(word) if "<" in word else [word]
            counts[i] += len(pieces) - 1
            parts += pieces
            owners += [i] * len(pieces)
        plain = [p.lower() if p.isascii() else self.normalizer.normalize_str(p) for p in parts]
        starts = np.cumsum([0, *(len(p) + 1 for p in plain)])
        split = self.splitter.pre_tokenize_str(" ".join(plain))
        part = np.searchsorted(starts, [span[0] for _, span in split], side="right") - 1
        np.add.at(counts, np.asarray(owners, dtype=np.int64)[part], count_symbols([s for s, _ in split], self.table))


@kept_by_worker
def word_counts(content: str) -> WordMemo:
    """The worker's memo of token counts, kept from task to task."""
    return WordMemo(WordTokenCounter(content))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Tokens of every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Counts equal those of the tokenizers library without added begin or end
    tokens; special tokens written in a text count as one. Returns one row
    per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). Null and empty texts have
    none.
    """
    content = tokenizer_json(tokenizer_path)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = text_column(part)
            words = split_words(texts)
            counts = np.asarray(word_counts(content)(words.distinct), dtype=np.int64)
            tokens = per_text(counts[words.codes], words.starts)
            size = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), size, pa.array(tokens, pa.int64()), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return id_and_text(docs).mapInArrow(scan, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
