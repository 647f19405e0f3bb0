"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every search is a *window*: the best rows for one anchor whose score lies in
an interval. Rows stay where they are. Anchors are taken in blocks of bounded
size; each task joins its rows with a block above a score threshold:

- a row is indexed by the leading dimensions only, as far as the norm of the
  rest could still lift a score to the threshold; a row whose whole norm can't
  is left out;
- partial scores grow list by list, and pairs that the remaining norms can't
  lift to the threshold any more are dropped;
- what is left gets its exact score from the dimensions that were not indexed.

Thresholds start where a sample of the rows lets a window fill, so that tasks
return few rows, and fall for the windows that stay short, down to their lower
ends. The sample decides how many passes are made, never what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinspark.sources.scratch import stored

SCALE = 256
ANCHOR_BLOCK = 4096
SAMPLE_ROWS = 8192
LISTS_AT_ONCE = 16
PAIRS_AT_ONCE = 2_000_000
LOWEST, HIGHEST = -(2**62), 2**62
LEVELS = 3
MATCH_SCHEMA = "query int, slot int, vec_id long, score long"
RESULT_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Rows(NamedTuple):
    """Vectors with whole-number components, one row each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Windows(NamedTuple):
    """For every query (row) and slot (column), the scores that are searched; an empty interval asks for nothing."""

    least: np.ndarray
    most: np.ndarray


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (components times ``scale``, rounded down) of the rows that can take part.

    Rows without an id, label or vector, or with a component that is null or
    not finite, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def read_rows(batch: pa.RecordBatch | pa.Table, width: int) -> Rows:
    """The rows of a batch; vectors shorter than ``width`` end in zeros."""
    lists = batch.column("vector")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    vectors = np.zeros((len(sizes), width), dtype=np.int64)
    vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return Rows(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), vectors)


def _rest(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from every dimension on, with one more column of zeros."""
    squares = np.cumsum(np.square(vectors, dtype=np.float64)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))])) * (1 + 1e-9)


def join_above(rows: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (row, query, inner product) with a product of at least ``least[query]``, products exact.

    ``rows`` and ``queries`` hold whole numbers. Floating point is exact up to
    2^53; larger products are taken in 64-bit integers.
    """
    strong = np.argsort(-np.square(rows, dtype=np.float64).sum(axis=0), kind="stable")
    rows, queries = rows[:, strong], queries[:, strong]
    row_rest, query_rest = _rest(rows), _rest(queries)
    if len(rows) and row_rest[:, 0].max() * query_rest[:, 0].max() < 2**53:
        rows, queries = rows.astype(np.float64), queries.astype(np.float64)
    # The leading dimensions of a row that its index entries need: beyond them no query can reach its threshold.
    with np.errstate(divide="ignore", invalid="ignore"):
        limit = np.min(np.where(least[:, None] > 0, least[:, None] / query_rest, -1), axis=0)
    indexed = (row_rest[:, :-1] >= limit[:-1]).sum(axis=1)
    order = np.argsort(-indexed, kind="stable")
    order = order[indexed[order] > 0] if (least > 0).all() else order
    rows, row_rest, indexed = rows[order], row_rest[order], indexed[order]
    lists = np.where(np.arange(rows.shape[1]) < indexed[:, None], rows, 0)
    partial = np.zeros((len(rows), len(queries)), dtype=rows.dtype)
    for first in range(0, rows.shape[1], LISTS_AT_ONCE):
        after = min(first + LISTS_AT_ONCE, rows.shape[1])
        reached = int(np.searchsorted(-indexed, -first, side="left"))
        partial[:reached] += lists[:reached, first:after] @ queries[:, first:after].T
        done = np.minimum(indexed, after)
        alive = (partial + row_rest[np.arange(len(rows)), done, None] * query_rest.T[done] >= least).any(axis=1)
        if not alive.all():
            order, rows, row_rest, indexed, lists, partial = (part[alive] for part in (order, rows, row_rest, indexed, lists, partial))
    row, query = np.nonzero(partial + row_rest[np.arange(len(rows)), indexed, None] * query_rest.T[indexed] >= least)
    score = partial[row, query] + np.einsum("ij,ij->i", (rows - lists)[row], queries[query])
    enough = score >= least[query]
    return order[row[enough]], query[enough], score[enough].astype(np.int64)


def _best(found: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` best columns of each (query, slot): highest scores, ties by smaller id, repeats once. Lines: query, slot, id, score."""
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    found = found[:, np.append(True, (np.diff(found) != 0).any(axis=0))[: found.shape[1]]]
    first = np.concatenate([[True], (np.diff(found[0]) != 0) | (np.diff(found[1]) != 0)])[: found.shape[1]]
    starts = np.flatnonzero(first)
    place = np.arange(found.shape[1]) - np.repeat(starts, np.diff(np.append(starts, found.shape[1])))
    return found[:, place < size]


def window_matches(anchors: Rows, windows: Windows, same_label: bool, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's best ``size`` rows for every window of a block of anchors."""
    asked = np.flatnonzero((windows.least <= windows.most).any(axis=1))
    least, most = windows.least[asked], windows.most[asked]
    queries, floor = anchors.vectors[asked], np.where(least <= most, least, HIGHEST).min(axis=1)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((4, 0), dtype=np.int64)
        step = max(1, PAIRS_AT_ONCE // max(1, len(asked)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = read_rows(batch.slice(at, step), queries.shape[1])
                row, query, score = join_above(rows.vectors, queries, floor)
                fits = (rows.labels[row] == anchors.labels[asked][query]) == same_label
                fits &= rows.ids[row] != anchors.ids[asked][query]
                row, query, score = row[fits], query[fits], score[fits]
                found = [best]
                for slot in range(least.shape[1]):
                    inside = (score >= least[query, slot]) & (score <= most[query, slot])
                    found.append(np.stack([asked[query[inside]], np.full(inside.sum(), slot), rows.ids[row[inside]], score[inside]]))
                best = _best(np.hstack(found), size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[0], pa.int32()), pa.array(best[1], pa.int32()), pa.array(best[2]), pa.array(best[3])], names=["query", "slot", "vec_id", "score"]
        )

    return matches


def _thresholds(anchors: Rows, sample: Rows, windows: Windows, same_label: bool, wanted: float) -> list[np.ndarray]:
    """Falling thresholds for each window, by which about 1, 8 and 64 times ``wanted`` sampled rows are found; the last are its lower ends."""
    levels = [windows.least.copy() for _ in range(LEVELS + 1)]
    for at in range(0, len(anchors.ids), 256):
        block = slice(at, at + 256)
        scores = anchors.vectors[block].astype(np.float64) @ sample.vectors.astype(np.float64).T
        scores[(anchors.labels[block, None] == sample.labels) != same_label] = -np.inf
        scores[anchors.ids[block, None] == sample.ids] = -np.inf
        scores = -np.sort(-scores, axis=1)
        for slot in range(windows.least.shape[1]):
            above = (scores > windows.most[block, slot, None]).sum(axis=1)
            for level in range(LEVELS):
                place = above + int(np.ceil(wanted * 8**level)) - 1
                reached = scores[np.arange(len(scores)), np.minimum(place, scores.shape[1] - 1)] if scores.shape[1] else np.full(len(scores), -np.inf)
                reached = np.where(place < scores.shape[1], reached, -np.inf)
                levels[level][block, slot] = np.maximum(windows.least[block, slot], np.maximum(reached, LOWEST).astype(np.int64))
    return levels


def fill_windows(rows: DataFrame, count: int, sample: Rows, anchors: Rows, windows: Windows, same_label: bool, size: int) -> DataFrame:
    """The best ``size`` rows of every window, or all where it holds fewer (``MATCH_SCHEMA`` and ``rank``)."""
    spark = rows.sparkSession
    wanted = 3 * size * len(sample.ids) / max(count, 1)
    found, most = [], windows.most.copy()
    for least in _thresholds(anchors, sample, windows, same_label, wanted):
        if not (least <= most).any():
            break
        matches = stored(rows.mapInArrow(window_matches(anchors, Windows(least, most), same_label, size), MATCH_SCHEMA))
        found.append(matches)
        # Counts of one block of anchors: as many rows as it has windows.
        filled = matches.groupBy("query", "slot").agg(F.countDistinct("vec_id").alias("n")).filter(F.col("n") >= size).toArrow()
        most[filled["query"].to_numpy(), filled["slot"].to_numpy()] = LOWEST - 1
        most[least == windows.least] = LOWEST - 1
    matches = spark.createDataFrame([], MATCH_SCHEMA)
    for part in found:
        matches = matches.unionByName(part)
    order = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "vec_id")
    return matches.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """For every anchor and positive, the best rows of other labels that score between two shares of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``;
    other columns are ignored, and rows that ``whole_vectors`` leaves out
    take no part. ``is_anchor`` tells anchors by ``vec_id`` and ``label``.
    Scores are inner products; ties go to the smaller id. An anchor's
    positives are its best rows of the same label, itself left out. Vectors
    shorter than others count as ending in zeros; repeated rows count once.
    An empty table gives no rows.

    Each pass reads all vectors once for ``ANCHOR_BLOCK`` anchors, so work
    grows with rows times anchors while the driver holds one block.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors))
    count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    # A share of all rows by a hash of the id; the table never comes to the driver as a whole.
    sampled = rows.filter(F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE_ROWS / max(count, 1))))
    sample = read_rows(sampled.toArrow(), width)
    anchors = rows.filter(is_anchor)
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    result = spark.createDataFrame([], RESULT_SCHEMA)
    for block in range(blocks):
        queries = read_rows(anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).distinct().toArrow(), width)
        everything = Windows(np.full((len(queries.ids), 1), LOWEST), np.full((len(queries.ids), 1), HIGHEST))
        best = fill_windows(rows, count, sample, queries, everything, True, positives).toArrow()
        query, slot, score = best["query"].to_numpy(), best["rank"].to_numpy() - 1, best["score"].to_numpy()
        least, most = np.ones((len(queries.ids), positives), dtype=np.int64), np.zeros((len(queries.ids), positives), dtype=np.int64)
        least[query, slot], most[query, slot] = -(-low_percent * score // 100), high_percent * score // 100
        found = fill_windows(rows, count, sample, queries, Windows(least, most), False, negatives)
        known = pa.table({
            "query": best["query"], "slot": pa.array(slot, pa.int32()), "anchor_id": queries.ids[query], "positive_id": best["vec_id"], "positive_score": best["score"],
        })
        named = found.join(F.broadcast(spark.createDataFrame(known)), ["query", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        result = result.unionByName(named)
    return result
