"""Passages that repeat across documents, removed from all but the first document that has them.

A passage is any window of consecutive words. Counting all windows exactly
would send every window of the corpus through a shuffle, though few repeat.
So a first pass builds count-min sketches within tasks and merges them; the
merged sketch may overestimate a count, never underestimate it. A second pass
groups exactly, by 128 bits of hash, only the windows whose estimate is two or
more.

Both passes go by a window's anchor: of the shorter phrases in it, the one
with the smallest hash. Equal windows have equal anchors, so the anchor's count
is an upper bound of the window's. Some neighbouring windows share their
anchor: they are counted once and travel as one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinspark.llm.words import Words, id_and_text, split_words, text_column, text_slices

WINDOW_WORDS = 13
#: Two sketch rows of 2^32 counters; what is shared with all tasks is a bit for every 16 of them, 64 MB.
SKETCH_BITS = 28
FINE_BITS = 4
SEGMENT_BITS = 20
#: Text whose windows a task holds at once; these take many times its bytes.
SLICE_BYTES = 6_000_000


class Windows(NamedTuple):
    """Hashes of all windows of a batch, with each window's text and first word."""

    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray


def hash_phrases(words: Words, size: int, side: int) -> np.ndarray:
    """A hash of ``size`` words from every word on, whatever text they are in; ``side`` 0 and 1 are independent."""
    digests = b"".join([xxhash.xxh3_128_digest(w.encode("utf-8", "surrogatepass")) for w in words.distinct])
    of_word = np.frombuffer(digests, dtype=np.uint64)[side::2][words.codes]
    factors = np.random.default_rng(13 + side).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(max(0, len(of_word) - size + 1), dtype=np.uint64)
    term = np.empty_like(total)
    for k in range(size):
        total += np.multiply(of_word[k : k + len(total)], factors[k], out=term)
    return total


def place_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every window of ``size`` words within a text."""
    counts = np.maximum(np.diff(words.starts) - size + 1, 0)
    text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    first = np.arange(len(text), dtype=np.int32)
    first += np.repeat((words.starts[:-1] - np.cumsum(counts) + counts).astype(np.int32), counts)
    return text, first


def hash_windows(words: Words, size: int) -> Windows:
    """Windows of ``size`` words within each text."""
    text, first = place_windows(words, size)
    return Windows(hash_phrases(words, size, 0)[first], text, first)


def window_anchors(words: Words, size: int, first: np.ndarray) -> np.ndarray:
    """For the windows that begin at the words ``first``, the smallest hash of a phrase of half their length."""
    phrase = (size + 1) // 2
    smallest, held, span = hash_phrases(words, phrase, 1), 1, size - phrase + 1
    while held < span:  # the smallest of `held` neighbours, doubled until it spans the window
        step = min(held, span - held)
        smallest = np.minimum(smallest[: max(0, len(smallest) - step)], smallest[step:])
        held += step
    return smallest[first] * np.uint64(0x9E3779B97F4A7C15)  # smallest values crowd near zero; this spreads them


def sketch_cells(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Each hash's place, of 2^``bits``, in the two sketch rows."""
    return [(hashes >> np.uint64(64 - bits)).astype(np.int64), (hashes & np.uint64((1 << bits) - 1)).astype(np.int64)]


def pack_gaps(places: np.ndarray) -> bytes:
    """Sorted places as their distances, two bytes each; 65535 adds to the next distance."""
    gaps = np.diff(places, prepend=0)
    carry = gaps // 65535
    packed = np.full(len(gaps) + carry.sum(), 65535, dtype=np.uint16)
    packed[np.cumsum(carry + 1) - 1] = gaps % 65535
    return packed.tobytes()


def unpack_gaps(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, dtype=np.uint16)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 65535]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; the first always does."""
    differs = np.ones(len(columns[0]), dtype=bool)
    differs[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(differs)


def repeated_cells(docs: DataFrame, size: int, bits: int) -> list[np.ndarray]:
    """Merged sketch of the corpus' anchors: for both rows, 2^``bits`` bits that tell where a counter reached two.

    A bit stands for several counters, so that it is set by anchors that
    repeat and seldom by different ones that meet by chance.
    """
    segment_bits = min(SEGMENT_BITS, bits)
    width = segment_bits + FINE_BITS

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            words = split_words(text_column(part))
            text, first = place_windows(words, size)
            hashes = window_anchors(words, size, first)
            new = changes(hashes, text)
            hashes, text = hashes[new], text[new]
            order = np.argsort(hashes, kind="stable")
            hashes, text = hashes[order], text[order]
            hashes = hashes[changes(hashes, text)]  # within one document, a repeat counts once
            more = np.zeros(len(hashes), dtype=bool)
            more[2:] = hashes[2:] == hashes[:-2]  # two are enough to tell
            segments, packed = [], []
            for row, cells in enumerate(sketch_cells(hashes[~more], bits + FINE_BITS)):
                cells = np.sort(cells)
                bounds = np.searchsorted(cells, np.arange((1 << (bits - segment_bits)) + 1) << width)
                for segment, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    if b > a:
                        segments.append(row << 32 | segment)
                        packed.append(pack_gaps(cells[a:b] - (segment << width)))
            yield pa.RecordBatch.from_arrays([pa.array(segments, pa.int64()), pa.array(packed, pa.binary())], ["segment", "cells"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the sketches of one segment after the other; only one segment's counters are held."""
        current, counters, repeated = None, np.zeros(1 << width, dtype=np.uint8), np.zeros(1 << segment_bits, dtype=bool)

        def finished() -> pa.RecordBatch:
            bitmap = np.packbits(repeated, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([bitmap], pa.binary())], ["segment", "cells"])

        for batch in batches:
            for segment, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if segment != current:
                    if current is not None:
                        yield finished()
                    current, counters[:], repeated[:] = segment, 0, False
                places = unpack_gaps(packed.as_py())
                twice = places[1:][places[1:] == places[:-1]]
                counters[places] = np.minimum(counters[places] + 1, 2)
                counters[twice] = 2
                repeated[places[counters[places] == 2] >> FINE_BITS] = True
        if current is not None:
            yield finished()

    schema = "segment long, cells binary"
    sketches = docs.mapInArrow(build, schema).repartition("segment").sortWithinPartitions("segment")
    found = [np.zeros(max(1, (1 << bits) // 8), dtype=np.uint8) for _ in range(2)]
    size_of_segment = max(1, (1 << segment_bits) // 8)
    for row in sketches.mapInArrow(merge, schema).toLocalIterator():  # of fixed total size
        at = (row.segment & 0xFFFFFFFF) * size_of_segment
        found[row.segment >> 32][at : at + size_of_segment] = np.frombuffer(row.cells, dtype=np.uint8)
    return found


def estimated_repeated(hashes: np.ndarray, bitmaps: list[np.ndarray], bits: int) -> np.ndarray:
    """Whether each hash's bit is set in both rows."""
    seen = np.ones(len(hashes), dtype=bool)
    for bitmap, cells in zip(bitmaps, sketch_cells(hashes, bits + FINE_BITS), strict=True):
        cells >>= FINE_BITS
        seen &= (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
    return seen


def lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, pa.int64()))


def windows_seen_before(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """Per document the hashes of its windows that also begin in a document with a smaller id.

    Within a slice of a task the smallest document with a window decides for
    the others there, and alone goes on to be compared, so a passage that
    very many documents share arrives as one row per slice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, size, bits))
    schema = "anchor long, doc_id long, hashes array<long>, decided array<long>"

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            ids = part.column(0).to_numpy(zero_copy_only=False)
            words = split_words(text_column(part))
            windows = hash_windows(words, size)
            anchors = window_anchors(words, size, windows.first)
            maybe = np.flatnonzero(estimated_repeated(anchors, shared.value, bits))
            hashes, anchors, text = windows.hash[maybe].view(np.int64), anchors[maybe].view(np.int64), windows.text[maybe]
            owner = ids[text]
            order = np.lexsort((owner, anchors, hashes))
            new = changes(hashes[order], anchors[order])
            smallest = np.repeat(owner[order[new]], np.diff(new, append=len(order)))
            late = order[owner[order] > smallest]
            late = late[np.argsort(owner[late], kind="stable")]
            later, edges = np.unique(owner[late], return_index=True)
            first = np.sort(order[new])  # as in the texts, where windows of one anchor are neighbours
            runs = changes(anchors[first], text[first])
            # What is decided travels under a key of its own, so that it meets no other row.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([anchors[first[runs]], later * 0x9E3779B1]), pa.int64()),
                    pa.array(np.concatenate([owner[first[runs]], later]), pa.int64()),
                    pa.concat_arrays([lists(hashes[first], runs), pa.nulls(len(later), pa.list_(pa.int64()))]),
                    pa.concat_arrays([pa.nulls(len(runs), pa.list_(pa.int64())), lists(hashes[late], edges)]),
                ],
                ["anchor", "doc_id", "hashes", "decided"],
            )

    found = docs.mapInArrow(candidates, schema).repartition("anchor")
    found = found.select("anchor", "doc_id", "decided", F.explode_outer("hashes").alias("hash"))
    found = found.withColumn("smallest", F.min("doc_id").over(Window.partitionBy("anchor", "hash")))
    late = found.filter("decided IS NOT NULL OR doc_id > smallest")
    return late.groupBy("doc_id").agg(F.flatten(F.collect_list(F.coalesce("decided", F.array("hash")))).alias("late"))


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) every word in a window that a smaller id's text also has.

    Words are runs of characters other than space and the controls 0x09 to
    0x0D, unchanged; windows are judged on the whole input. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``,
    the kept words joined by one space. Texts shorter than a window, null
    and empty ones stay as they are. Rows that repeat an id do not remove
    each other's words; rows without an id are kept and remove nothing.
    """
    texts = id_and_text(docs)
    late = windows_seen_before(texts.filter("doc_id IS NOT NULL"), size, sketch_bits)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            words = split_words(text_column(part))
            windows = hash_windows(words, size)
            hashes = windows.hash.view(np.int64)
            edges = np.searchsorted(windows.text, np.arange(part.num_rows + 1, dtype=np.int32))
            covered = np.zeros(len(words.codes) + 1, dtype=np.int64)
            for i, seen in enumerate(part.column(2)):
                if seen.is_valid:
                    mine = slice(edges[i], edges[i + 1])
                    starts = windows.first[mine][np.isin(hashes[mine], seen.values.to_numpy())]
                    covered[starts] += 1
                    covered[starts + size] -= 1
            stays = np.cumsum(covered[:-1]) == 0
            text = [words.distinct[c] for c in words.codes.tolist()]
            starts, kept, removed = words.starts.tolist(), [], []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                flags = stays[a:b]
                removed.append(b - a - int(flags.sum()))
                kept.append(" ".join(text[a:b] if flags.all() else [w for w, k in zip(text[a:b], flags, strict=True) if k]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(words.starts), pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return texts.join(late, "doc_id", "left").select("doc_id", "text", "late").mapInArrow(keep, schema)
