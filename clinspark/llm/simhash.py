"""Near duplicates by SimHash, compared as bit planes.

A fingerprint holds one bit for each of 64 hash bits that most of a text's
shingles set. Texts are linked when few bits of their fingerprints differ.

Candidates come from blocks: with 64 bits in ``radius + 2`` blocks,
fingerprints within the radius agree on at least two blocks, so every pair
of blocks gives a table whose buckets hold all links between them. Within a
bucket the fingerprints are stored bit by bit: one long integer per bit
position, in which every fingerprint has its place. A fingerprint is then
compared with all of them at once: differing planes run through a carry-save
counter that saturates above the radius, and the comparison ends as soon as
every place is beyond it. Buckets give the members of a connected group a
common root, not all their pairs, and the roots are joined across buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.llm.words import id_and_text, text_column, text_slices, unused_names
from clinspark.sources.scratch import stored

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
#: Fingerprints of a bucket compared in one go; larger buckets are cut, and every two parts compared.
BUCKET_ROWS = 16_384


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words of a text, or of all its words if it has fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - size + 1)]
    digest = xxhash.xxh64_intdigest
    spans = zip(first.tolist(), ends[min(size, len(words)) - 1 :].tolist(), strict=True)
    return np.array([digest(joined[a:b], 42) for a, b in spans], dtype=np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The bits that more than half of ``hashes`` set."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit number) of every whole text; zero without words."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = np.array([majority(shingle_hashes(t.as_buffer().to_pybytes(), shingle)) for t in text_column(part)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(scan, "doc_id long, fingerprint long")


def bit_planes(values: np.ndarray) -> list[int]:
    """For each bit position an integer that has that bit of value ``i`` at place ``i``."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits, axis=0, bitorder="little")
    return [int.from_bytes(packed[:, b].tobytes(), "little") for b in range(BITS)]


def within_radius(value: int, planes: list[int], alive: int, everything: int, radius: int) -> int:
    """Places among ``alive`` whose fingerprints differ from ``value`` in at most ``radius`` bits."""
    counter = [0] * radius.bit_length()  # bit slices of the distances
    for b, plane in enumerate(planes):
        carry = (plane ^ everything if value >> b & 1 else plane) & alive
        for k, digit in enumerate(counter):
            if not carry:
                break
            counter[k], carry = digit ^ carry, digit & carry
        alive &= ~carry  # the counter ran over
        if (radius + 1) & radius:  # a radius that is not all ones is passed before the counter runs over
            alive &= ~beyond(counter, radius)
        if not alive:
            return 0
    return alive


def beyond(counter: list[int], radius: int) -> int:
    """Places whose counted distance exceeds ``radius``."""
    more, equal = 0, -1
    for k in range(len(counter) - 1, -1, -1):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            more |= equal & counter[k]
            equal &= ~counter[k]
    return more


def places(mask: int, count: int) -> np.ndarray:
    packed = np.frombuffer(mask.to_bytes(-(-count // 8), "little"), dtype=np.uint8)
    return np.flatnonzero(np.unpackbits(packed, count=count, bitorder="little"))


def bucket_roots(values: np.ndarray, radius: int) -> np.ndarray:
    """For each (distinct, unsigned) fingerprint the place of the first one it is connected to in the bucket.

    Each fingerprint searches those not reached yet, so a dense group is
    exhausted after a few searches.
    """
    roots = np.arange(len(values))
    planes, everything = bit_planes(values), (1 << len(values)) - 1
    numbers, waiting = values.tolist(), everything
    for start in range(len(values)):
        if not waiting >> start & 1:
            continue
        waiting &= ~(1 << start)
        queue = [start]
        while queue and waiting:
            near = within_radius(numbers[queue.pop()], planes, waiting, everything, radius)
            if near:
                found = places(near, len(values))
                roots[found] = start
                queue += found.tolist()
                waiting &= ~near
    return roots


def block_bounds(radius: int) -> list[tuple[int, int]]:
    """The bits of ``radius + 2`` blocks of nearly equal width, as (first, width)."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def fingerprint_links(distinct: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` of each other."""
    value = F.col("fingerprint")

    def block(first: int, width: int) -> Column:
        return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))

    tables = [
        F.struct(F.lit(i).alias("table"), F.xxhash64(F.lit(i), block(*x), block(*y)).alias("key"))
        for i, (x, y) in enumerate(combinations(block_bounds(radius), 2))
    ]
    keyed = distinct.select("fingerprint", F.inline(F.array(*tables)))
    # A bucket beyond the limit is cut by a hash into parts, and each two parts meet once.
    large = keyed.groupBy("key").count().filter(F.col("count") > bucket_rows)
    large = large.select("key", F.ceil(F.col("count") * 2 / bucket_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint", F.lit("part")), F.col("parts")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other),
    )
    cut = keyed.join(large, "key", "left").select(
        "fingerprint", "key", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(meets)).alias("meeting")
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search runs of equal (key, meeting); the last run of a batch goes on in the next."""
        kept = [np.zeros(0, dtype=np.int64)] * 3

        def search(columns: list[np.ndarray]) -> pa.RecordBatch:
            key, meeting, fingerprint = columns
            edges = np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0) | (np.diff(meeting) != 0), [True]]))
            left, right = [], []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if b - a > 1:
                    mine = np.unique(fingerprint[a:b])
                    roots = bucket_roots(mine.view(np.uint64), radius)
                    linked = np.flatnonzero(roots != np.arange(len(mine)))
                    left.append(mine[roots[linked]])
                    right.append(mine[linked])
            ends = [np.concatenate(side) if side else np.zeros(0, dtype=np.int64) for side in (left, right)]
            return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])

        for batch in batches:
            columns = [np.concatenate([k, batch.column(i).to_numpy()]) for i, k in enumerate(kept)]
            last = np.flatnonzero((columns[0] != columns[0][-1:]) | (columns[1] != columns[1][-1:]))
            at = int(last[-1]) + 1 if len(last) else 0
            kept = [c[at:] for c in columns]
            if at:
                yield search([c[:at] for c in columns])
        if len(kept[0]):
            yield search(kept)

    runs = cut.select("key", "meeting", "fingerprint").repartition("key", "meeting").sortWithinPartitions("key", "meeting")
    return runs.mapInArrow(link, "a long, b long").distinct()


def connected(links: DataFrame, low: str = "low") -> DataFrame:
    """The smallest member of each linked value's group: (``b``, ``low``), for values that are not smallest themselves.

    Alternates two steps until nothing changes: every value passes its
    smallest neighbour to its larger ones, then to its smaller ones. Stars
    replace chains, so the number of steps grows with the logarithm of the
    longest chain.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("b", "a"))).first())

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).distinct())
    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        smallest = both.groupBy("b").agg(F.min("a").alias("near")).select("b", F.least("b", "near").alias("least"))
        larger = both.join(smallest, "b").filter("a > b").select(F.col("a").alias("b"), F.col("least").alias("a"))
        larger = larger.filter("a <> b").distinct()
        near = larger.groupBy("b").agg(F.min("a").alias("least"))
        moved = F.when(F.col("a") == F.col("least"), F.col("b")).otherwise(F.col("a"))
        smaller = larger.join(near, "b").select(moved.alias("b"), F.col("least").alias("a"))
        edges = stored(smaller.filter("a <> b").distinct())
        before, last = state(edges), before
        if before == last:
            return edges.select("b", F.col("a").alias(low))


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Group the whole texts of ``docs`` (``doc_id``, ``text``; other columns are ignored) by linked fingerprints.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id that links
    lead to, its own included. Texts without words, null ones too, share
    the fingerprint zero and are linked like any other. A row without an id
    gets its group's smallest id.
    """
    marks = stored(fingerprints(docs, shingle))
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected(fingerprint_links(distinct.select("fingerprint"), radius, bucket_rows), "root")
    groups = distinct.join(roots.withColumnRenamed("b", "fingerprint"), "fingerprint", "left")
    groups = groups.select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    lowest = groups.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = groups.join(lowest, "root").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose id is the smallest of their group."""
    [kept] = unused_names(docs, 1)
    groups = near_duplicates(docs, shingle, radius).filter("doc_id <=> component_id").select(F.col("doc_id").alias(kept))
    return docs.join(groups.distinct(), F.col("doc_id").eqNullSafe(F.col(kept)), "left_semi")
