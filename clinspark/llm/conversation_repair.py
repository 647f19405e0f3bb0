"""Repair of the role order of conversations with the fewest costs, and an audit of every edit.

The turns of a conversation are kept (K), given another role (R), deleted (D),
or preceded by an inserted empty turn (I) until their roles follow a grammar.
Which edits are cheapest is decided in three steps over a graph whose nodes are
(turns read, grammar state):

1. a cost table from the last turn to the first;
2. of the arcs that the cheapest repairs use, the nodes are ranked by the least
   audit string that starts there, for lengths 1, 2, 4, 8 and so on, each
   length from the ranks of the one before;
3. every node follows its arc with the least letter and rank, and doubled
   pointers lay the whole path out in as many steps as its length has bits.

Only a few numbers for each turn take part in this; texts stay where they are
and move once, when the repaired turns are written. Memory in a task grows with
the longest conversation, by about a kilobyte a turn, and not with its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.sources.scratch import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYSTEM, USER, ASSISTANT, OTHER = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1
LETTERS = b"\0DIKR"
END, DELETE, INSERT, KEEP, REROLE = range(5)
NEVER = 1 << 30
CHUNK_TURNS = 50_000
TIE_CHARACTERS = 32

AUDIT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"
TURN_SCHEMA = "conv_id long, position long, role string, text string"


class Grammar(NamedTuple):
    """``after[state][role]`` is the next state, or -1 where the role may not come; state 0 starts."""

    after: tuple[tuple[int, int, int], ...]
    accepts: tuple[bool, ...]


#: Nothing, or pairs of user and assistant with at most one system turn before them.
ALTERNATING = Grammar(after=((1, 2, -1), (-1, 2, -1), (-1, -1, 3), (-1, 2, -1)), accepts=(True, False, False, True))


class Plan(NamedTuple):
    """For each conversation its least cost, the letters of its edits, and the role initial that each edit gives ('-': none)."""

    cost: np.ndarray
    audit: list[str]
    roles: list[str]


def _costs(role: np.ndarray, gone: np.ndarray, cut: np.ndarray, last: np.ndarray, turns: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Cost from every (row, state) to the end. ``last`` are the rows after each conversation's final turn."""
    after, states = np.array(grammar.after), len(grammar.after)
    cost = np.full((len(role), states), NEVER, dtype=np.int64)
    order = np.argsort(-turns, kind="stable")
    rows, longest = last[order], turns[order]
    for back in range(int(turns.max()) + 1):
        at = rows[: np.searchsorted(-longest, -back, side="right")] - back
        if back == 0:
            cost[at] = np.where(grammar.accepts, 0, NEVER)
        else:
            following = cost[at + 1]
            cost[at] = following + DELETE_COST
            stays = ~gone[at]
            for state in range(states):
                for new in (SYSTEM, USER, ASSISTANT):
                    to = after[state, new]
                    if to >= 0:
                        price = np.where(role[at] == new, KEEP_COST, REROLE_COST if new in ROLES else NEVER) + cut[at] * TRUNCATED_COST
                        cost[at, state] = np.minimum(cost[at, state], np.where(stays, following[:, to] + price, NEVER))
        for _ in range(states):
            for state in range(states):
                for new in ROLES:
                    if after[state, new] >= 0:
                        cost[at, state] = np.minimum(cost[at, state], cost[at, after[state, new]] + INSERT_COST)
    return cost


def _arcs(cost: np.ndarray, role: np.ndarray, gone: np.ndarray, cut: np.ndarray, final: np.ndarray, grammar: Grammar) -> list[tuple]:
    """Arcs that cheapest repairs use: letter, role given, target state by state, and whether each node has the arc."""
    after, found = np.array(grammar.after), []
    following = np.vstack([cost[1:], np.full((1, cost.shape[1]), NEVER)])
    inside = ~final[:, None]
    states = np.broadcast_to(np.arange(cost.shape[1]), cost.shape)
    found.append((DELETE, OTHER, states, inside & (following + DELETE_COST == cost)))
    for new in (SYSTEM, USER, ASSISTANT):
        to = np.broadcast_to(after[:, new], cost.shape)
        reached = np.where(to >= 0, np.take_along_axis(following, np.maximum(to, 0), 1), NEVER)
        own = (role == new)[:, None]
        fits = inside & ~gone[:, None] & (to >= 0)
        found.append((KEEP, new, to, fits & own & (reached + KEEP_COST + cut[:, None] * TRUNCATED_COST == cost)))
        if new in ROLES:
            found.append((REROLE, new, to, fits & ~own & (reached + REROLE_COST + cut[:, None] * TRUNCATED_COST == cost)))
            here = np.where(to >= 0, np.take_along_axis(cost, np.maximum(to, 0), 1), NEVER)
            found.append((INSERT, new, to, (to >= 0) & (here + INSERT_COST == cost)))
    return [(letter, new, to, has & (cost < NEVER)) for letter, new, to, has in found]


def _ranks(arcs: list[tuple], shape: tuple[int, int]) -> np.ndarray:
    """Rank of every node by the least audit that starts there.

    A node's least audit of some length may end in several states, but all in
    the same row: its letters say how many turns were read. So a node keeps
    the row it reaches and a set of states as bits.
    """
    rows, states = shape
    rank = np.full(shape, END, dtype=np.int64)
    for letter, _, _, has in arcs:
        rank = np.where(has & ((rank == END) | (letter < rank)), letter, rank)
    row = np.arange(rows)[:, None] + ((rank != END) & (rank != INSERT))
    ends = np.where(rank == END, 1 << np.arange(states), 0)
    for letter, _, to, has in arcs:
        ends |= np.where(has & (rank == letter), 1 << np.maximum(to, 0), 0)
    while True:
        best = np.full(shape, np.iinfo(np.int64).max)
        for state in range(states):
            best = np.where(ends >> state & 1, np.minimum(best, rank[row, state]), best)
        new_row, new_ends = row.copy(), np.zeros_like(ends)
        for state in range(states):
            least = (ends >> state & 1).astype(bool) & (rank[row, state] == best)
            new_ends |= np.where(least, ends[row, state], 0)
            new_row = np.where(least, row[row, state], new_row)
        _, doubled = np.unique(rank * (rank.max() + 1) + best, return_inverse=True)
        doubled = doubled.reshape(shape)
        if (new_row == row).all() and (new_ends == ends).all():
            return doubled
        rank, row, ends = doubled, new_row, new_ends


def plan_repairs(role: np.ndarray, gone: np.ndarray, cut: np.ndarray, starts: np.ndarray, grammar: Grammar = ALTERNATING) -> Plan:
    """Cheapest repairs of many conversations, of equal ones the ASCII-least audit.

    ``role`` holds the role of every turn (``SYSTEM`` to ``OTHER``), ``gone``
    whether it must be deleted and ``cut`` whether its text is truncated;
    the turns of conversation ``i`` are ``starts[i]`` to ``starts[i + 1]``.
    """
    turns, states = np.diff(starts), len(grammar.after)
    # Every conversation gets one row more than it has turns: the place after the last.
    last = starts[1:] + np.arange(len(turns))
    final = np.zeros(len(role) + len(turns), dtype=bool)
    final[last] = True
    spread = [np.zeros(len(final), dtype=part.dtype) for part in (role, gone, cut)]
    for wide, part in zip(spread, (role, gone, cut), strict=True):
        wide[~final] = part
    cost = _costs(*spread, last, turns, grammar)
    arcs = _arcs(cost, *spread, final, grammar)
    rank = _ranks(arcs, cost.shape)

    nodes = np.arange(cost.size).reshape(cost.shape)
    step, letter, given = nodes.copy(), np.zeros(cost.shape, dtype=np.int64), np.full(cost.shape, OTHER)
    least = np.full(cost.shape, np.iinfo(np.int64).max)
    for name, new, to, has in arcs:
        target = np.where(has, nodes[:, :1] + (0 if name == INSERT else states) + to, nodes)
        value = name * cost.size + rank.ravel()[target]
        better = has & (value < least)
        least, step = np.where(better, value, least), np.where(better, target, step)
        letter, given = np.where(better, name, letter), np.where(better, new, given)
    return Plan(cost[last - turns, 0], *_paths(step.ravel(), letter.ravel(), given.ravel(), (last - turns) * states))


def _paths(step: np.ndarray, letter: np.ndarray, given: np.ndarray, first: np.ndarray) -> tuple[list[str], list[str]]:
    """Letters and role initials along the path from each of ``first``, by pointers over 1, 2, 4, ... steps."""
    length, jump = (letter != END).astype(np.int64), step
    while (jump != jump[jump]).any():
        length, jump = length + length[jump], jump[jump]
    sizes = length[first]
    ends = np.cumsum(sizes)
    place = np.arange(int(sizes.sum())) - np.repeat(ends - sizes, sizes)
    node, jump, bit = np.repeat(first, sizes), step, 0
    while len(place) and int(place.max()) >> bit:
        node = np.where(place >> bit & 1, jump[node], node)
        jump, bit = jump[jump], bit + 1
    edits = np.frombuffer(LETTERS, dtype=np.uint8)[letter[node]].tobytes().decode()
    roles = np.frombuffer(b"sua-", dtype=np.uint8)[given[node]].tobytes().decode()
    spans = list(zip((ends - sizes).tolist(), ends.tolist(), strict=True))
    return [edits[a:b] for a, b in spans], [roles[a:b] for a, b in spans]


def _keys(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and null marks of a nullable long column."""
    return pc.fill_null(column, 0).to_numpy().astype(np.int64), pc.is_null(column).to_numpy(zero_copy_only=False)


def _changes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Whether each value differs from the one before; true for the first."""
    values, nulls = (np.asarray(part) for part in _keys(column))
    return np.concatenate([[True], (values[1:] != values[:-1]) | (nulls[1:] != nulls[:-1])])[: len(values)]


def whole_conversations(batches: Iterable[pa.RecordBatch], rows: int = CHUNK_TURNS) -> Iterator[pa.Table]:
    """Sorted batches joined and cut so that no conversation is divided; at least ``rows`` rows each, but for the last."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held)
            cut = int(np.flatnonzero(_changes(table["conv_id"].combine_chunks()))[-1])
            if cut:
                yield table.slice(0, cut)
                held, count = table.slice(cut).to_batches(), count - cut
            else:
                # One long conversation: wait for as many rows again before looking once more.
                rows = 2 * count
    if held:
        yield pa.Table.from_batches(held)


def _audited(table: pa.Table, grammar: Grammar) -> pa.RecordBatch:
    ids, turn = table["conv_id"].combine_chunks(), table["turn"].combine_chunks()
    opens = _changes(ids)
    starts = np.append(np.flatnonzero(opens), len(opens))
    role, blank, cut = (table[name].to_numpy() for name in ("initial", "blank", "truncated"))
    number = np.cumsum(opens) - 1
    first, second = (table[name].to_numpy() for name in ("hash_a", "hash_b"))
    order = np.lexsort((second, first, number))
    repeats = np.zeros(len(role), dtype=bool)
    repeats[order[1:]] = (np.diff(number[order]) == 0) & (np.diff(first[order]) == 0) & (np.diff(second[order]) == 0)
    repeats &= ~blank
    cut = cut & ~blank & ~repeats

    def total(marks: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marks.astype(np.int64), starts[:-1])

    pair = np.concatenate([[0], role[:-1] * 4 + role[1:]])[: len(role)]
    illegal = ~opens & ~np.isin(pair, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    values, missing = _keys(turn)
    low, high = np.minimum.reduceat(np.where(missing, 2**62, values), starts[:-1]), np.maximum.reduceat(np.where(missing, -(2**62), values), starts[:-1])
    distinct = total((opens | _changes(turn)) & ~missing)
    plan = plan_repairs(role, blank | repeats, cut, starts, grammar)
    columns = [
        ids.take(pa.array(starts[:-1])), np.where(distinct > 0, high - low + 1 - distinct, 0),
        total(blank), total(repeats), total(cut), total(illegal), plan.cost, plan.audit, plan.roles,
    ]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=[part.split()[0] for part in AUDIT_SCHEMA.split(", ")])


def _turns(turns: DataFrame) -> DataFrame:
    """The columns read, nulls of role and text as one space, with keys that put the turns in order."""
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("text", "role"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumns({
        "opening": F.substring("text", 1, TIE_CHARACTERS),
        "hash_a": F.xxhash64("role", "text"), "hash_b": F.xxhash64(F.lit(1), "text", "role"),
    })


ORDER = ("turn", "role", "opening", "hash_a", "hash_b")


def _in_order(rows: DataFrame, *before: Column) -> DataFrame:
    """Each conversation in one task and in order; rows arrive sorted, so a task reads them as a stream."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *before, *[F.col(name).asc_nulls_first() for name in ORDER])


def audit_conversations(turns: DataFrame, grammar: Grammar = ALTERNATING) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are read by number, null numbers first, ties by role and text
    (its first characters, then a hash). A null role or text counts as one
    space; turns without a conversation id form one conversation of their
    own; other columns are ignored. A turn's first fault counts: ``blank``
    (white space only), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (no final ``.``, ``!`` or ``?``).
    ``gaps`` are numbers missing between the first and last turn,
    ``illegal`` the neighbours that may not follow each other. ``audit``
    holds one letter an edit and ``roles`` the role each edit gives. An
    empty table gives no rows.
    """
    core = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    code = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    light = _turns(turns).select(
        "conv_id", *ORDER, code.cast("long").alias("initial"), (core == "").alias("blank"), (~F.right(core, F.lit(1)).isin(".", "!", "?")).alias("truncated")
    )

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_conversations(batches):
            yield _audited(table, grammar)

    return _in_order(light).mapInArrow(audited, AUDIT_SCHEMA)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns, by ``audit_conversations`` of the same ``turns``: ``conv_id``, ``position`` from 0, ``role``, ``text``.

    Kept turns are unchanged, inserted ones have an empty text. Each
    conversation lies in one partition, in order. Texts are shuffled once,
    and a task holds one batch of them at a time.
    """
    plans = audits.select("conv_id", F.col("roles"), F.col("audit"))
    rows = plans.unionByName(_turns(turns), allowMissingColumns=True)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, roles, at, position, conversation = "", "", 0, 0, None
        for batch in batches:
            out = []

            def insert() -> None:
                nonlocal at, position
                while at < len(audit) and audit[at] == "I":
                    out.append((conversation, position, "user" if roles[at] == "u" else "assistant", ""))
                    at, position = at + 1, position + 1

            ids, plan, given, role, text = (batch.column(name).to_pylist() for name in ("conv_id", "audit", "roles", "role", "text"))
            for row, edits in enumerate(plan):
                if edits is not None:
                    audit, roles, at, position, conversation = edits, given[row], 0, 0, ids[row]
                else:
                    if audit[at] != "D":
                        out.append((conversation, position, role[row] if audit[at] == "K" else "user" if roles[at] == "u" else "assistant", text[row]))
                        position += 1
                    at += 1
                # Turns are inserted as soon as the audit says so: before the next turn, or after the last.
                insert()
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "position", "role", "text"), row, strict=True)) for row in out], schema=TURNS)

    return _in_order(rows, F.col("audit").isNull()).mapInArrow(repaired, TURN_SCHEMA)


TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the rows as ``repair_conversations`` returns them."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            done = []
            for key, position, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if position == 0:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = key, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield _digest_batch(done)
        if digest:
            yield _digest_batch([(conversation, digest.hexdigest())])

    return repaired.mapInArrow(digested, "conv_id long, repaired_sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.string())], names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``: its audit and the digest of its repaired turns.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    audits = stored(audit_conversations(turns))
    digests = conversation_digests(repair_conversations(turns, audits)).withColumnRenamed("conv_id", "digest_id")
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    found = ids.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("id").eqNullSafe(F.col("digest_id")), "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = F.sha2(F.lit(""), 256)
    return found.select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256")
    )
