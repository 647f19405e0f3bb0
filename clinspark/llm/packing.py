"""Packing documents into training sequences of a fixed number of tokens.

Every document becomes its token ids and one end id. Documents longer than a
sequence give full sequences and a rest. Rests are packed by minimum bin
slack: starting from the longest rest left, a subset-sum over the multiset of
remaining lengths (reachable sums as the bits of an integer) finds the rests
that fill the window closest to its capacity; walking back through the
intermediate bit sets gives how many of each length. A combination is
repeated while its lengths last. Only when no exact fill is left is a rest
cut, and what remains at the very end becomes sequences of a power of two,
which need no padding.

Each partition packs its own documents, so nothing is shuffled; a partition
holds lengths and checksums of at most ``GROUP_PIECES`` rests at a time.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clinspark.llm.tokenizer import load_tokenizer, tokenizer_json
from clinspark.llm.words import WordMemo, id_and_text, kept_by_worker, split_words, text_column, text_slices

GROUP_PIECES = 20_000
GROUP_BYTES = 64_000_000
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is the largest one up to ``capacity``."""
    reach, within, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left:  # bounded counts as powers of two and a rest
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & within
            left, times = left - times, times * 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += times
            total -= length * times
    return dict(taken)


def minimum_slack_bins(lengths: Iterable[int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of ``lengths`` and how many windows each of them fills; every length is used once."""
    counts: dict[int, int] = defaultdict(int)
    for n in lengths:
        counts[n] += 1
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        taken = closest_fill(counts, capacity - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        windows = min(counts[n] // k for n, k in taken.items())
        for n, k in taken.items():
            counts[n] -= k * windows
            if not counts[n]:
                del counts[n]
        yield taken, windows


Piece = tuple[int, int, np.ndarray, int]  # doc_id, start, ids, tokens of the document


def cut(piece: Piece, size: int) -> tuple[Piece, Piece]:
    doc_id, start, ids, total = piece
    return (doc_id, start, ids[:size], total), (doc_id, start + size, ids[size:], total)


def fill_sequences(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """The pieces in sequences of exactly ``capacity`` ids, then at most a few of a power of two."""
    by_length: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        by_length[len(piece[2])].append(piece)
    loose: list[list[Piece]] = []
    for taken, windows in minimum_slack_bins([len(p[2]) for p in pieces], capacity):
        for _ in range(windows):
            sequence = [by_length[n].pop() for n, k in taken.items() for _ in range(k)]
            if sum(len(p[2]) for p in sequence) == capacity:
                yield sequence
            else:
                loose.append(sequence)
    rest, size = [], 0
    waiting = [p for sequence in reversed(loose) for p in reversed(sequence)]
    left = sum(len(p[2]) for p in waiting)
    while waiting:
        goal = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        piece = waiting.pop()
        if size + len(piece[2]) > goal:
            piece, after = cut(piece, goal - size)
            waiting.append(after)
        rest.append(piece)
        size += len(piece[2])
        if size == goal:
            yield rest
            left, rest, size = left - size, [], 0


PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


class WordIds:
    """Token ids of single words as little-endian unsigned 32-bit bytes.

    Normalising and splitting cost more than merging. A word of Latin
    letters with at most one punctuation mark needs neither: its lower-case
    letters and the mark go straight to the library's model, if that gives
    what the whole tokenizer gives for a few samples.
    """

    def __init__(self, content: str):
        self.tokenizer = load_tokenizer(content)
        self.model = self.tokenizer.model
        letters = [chr(c) for c in range(0x21, 0x100) if PLAIN_WORD.match(chr(c)) or chr(c) in ".,;:!?"]
        splitter = self.tokenizer.pre_tokenizer
        self.symbols = {ord(c): splitter.pre_tokenize_str(c)[0][0] for c in letters}
        samples = ["Straße.", "été", "The", "lower,", "ÑANDÚ!"]
        self.direct = all(self.plain(*PLAIN_WORD.fullmatch(w).groups()) == self.whole(w) for w in samples)

    def whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def plain(self, letters: str, mark: str) -> bytes:
        tokens = self.model.tokenize(letters.lower().translate(self.symbols))
        tokens += self.model.tokenize(mark.translate(self.symbols)) if mark else []
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def __call__(self, words: list[str]) -> list[bytes]:
        found = []
        for word in words:
            parts = PLAIN_WORD.fullmatch(word) if self.direct else None
            found.append(self.plain(*parts.groups()) if parts else self.whole(word))
        return found


@kept_by_worker
def word_ids(content: str) -> WordMemo:
    """The worker's memo of token ids, kept from task to task."""
    return WordMemo(WordIds(content))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``; other columns are ignored) into sequences.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of the ids as
    unsigned 32-bit little-endian numbers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence, and ``ids`` if ``with_ids``. Each id is
    in exactly one piece. A null or empty text is its end id alone; repeated
    rows are packed as often as they occur.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    content = tokenizer_json(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, made = TaskContext.get().partitionId() << 36, 0
        rests: list[Piece] = []
        held = 0

        def rows(sequences: Iterable[list[Piece]]) -> pa.RecordBatch:
            nonlocal made
            out, ids = [], []
            for sequence in sequences:
                offset = 0
                for doc_id, start, piece, total in sequence:
                    out.append((doc_id, start, len(piece), zlib.crc32(piece), total, first + made, offset))
                    offset += len(piece)
                    if with_ids:
                        ids.append(piece.astype(np.int64))
                made += 1
            names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
            columns = list(zip(*out, strict=True)) or [[]] * len(names)
            arrays = [pa.array(c, pa.int64()) for c in columns]
            if with_ids:
                arrays, names = [*arrays, pa.array(ids, pa.list_(pa.int64()))], [*names, "ids"]
            return pa.RecordBatch.from_arrays(arrays, names)

        for part in text_slices(batches):
            words = split_words(text_column(part))
            found = word_ids(content)(words.distinct)
            codes, full = words.codes.tolist(), []
            for i, doc_id in enumerate(part.column(0).to_pylist()):
                mine = codes[words.starts[i] : words.starts[i + 1]]
                ids = np.frombuffer(b"".join([found[c] for c in mine]) + end, dtype="<u4")
                whole = len(ids) - len(ids) % capacity
                full += [[(doc_id, at, ids[at : at + capacity], len(ids))] for at in range(0, whole, capacity)]
                if whole < len(ids):
                    rests.append((doc_id, whole, ids[whole:].copy(), len(ids)))
                    held += rests[-1][2].nbytes
            yield rows(full)
            if len(rests) >= GROUP_PIECES or held >= GROUP_BYTES:
                yield rows(fill_sequences(rests, capacity))
                rests, held = [], 0
        yield rows(fill_sequences(rests, capacity))

    return id_and_text(docs).mapInArrow(scan, PIECE_SCHEMA + (", ids array<long>" if with_ids else ""))
