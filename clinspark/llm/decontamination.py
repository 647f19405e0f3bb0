"""Benchmark questions in training documents, also with other numbers, names or units.

Texts are brought to a template: numbers, names (capitalised words) and units
become typed placeholders, neighbouring placeholders of a kind become one,
and everything else is lower-cased. Windows of template words of benchmark
and documents are joined on their hash, and with them windows that spell the
names out, for copies in other capitals. Windows only say where an item may
stand. There the item is aligned with the document's words, so that words
may be changed, inserted or left out. It counts as found when most of its own
words align, or most of its template does and its names are filled
consistently, as in a re-parameterised copy. Equal numbers of an item may
become different ones.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinspark.llm.words import Words, id_and_text, split_words, text_column, text_slices
from clinspark.sources.scratch import stored

WINDOW_WORDS = 5
#: Words of a window that must be more than a placeholder.
LITERAL_WORDS = 2
COVERAGE = 0.8
#: Fewest and most words by which an item without template windows is found, word for word.
SHORTEST_RUN, LONGEST_RUN = 3, 12
#: A window that at most so many items share pairs documents with each of them; behind a more common one, words decide.
RARE_ITEMS = 4
#: So many more words than an item may lack are looked up, so that a pair needs more than one of them.
MORE_WORDS = 2
#: Words on each side of a window that are compared with the item.
CONTEXT = 15
#: Bits of the filter that spares documents' other windows the join; its size does not depend on the benchmark.
FILTER_BITS = 22

NUMBER_WORDS = "zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million"
UNITS = (
    "mm cm m km in ft inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers mg g kg lb oz gram "
    "grams kilogram kilograms pound pounds ounce ounces ml l liter liters litre litres s sec second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars cent cents euro euros percent degree degrees mph kph"
)
#: Words that begin sentences with a capital and are not names.
SENTENCE_WORDS = (
    "a an the if in on at of for to from by with and or but as it is are was were he she they we you i his her their this that these "
    "those there then when where what which who whose how why each every some all after before during while find given let suppose "
    "calculate compute determine not no one"
)
WORDS = {"number": frozenset(NUMBER_WORDS.split()), "unit": frozenset(UNITS.split()), "plain": frozenset(SENTENCE_WORDS.split())}
NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*(?:st|nd|rd|th|%)?")
EDGES = re.compile(r"^[^\w$€£+-]+|[^\w%]+$")
SPACE = re.compile(r"[\x20\t-\r]+")
PLACEHOLDERS = ("number", "unit", "name")


def template_word(word: str) -> str:
    """The word's placeholder (``<number>``, ``<unit>``, ``<name>``), or the word in lower case without outer punctuation."""
    bare = EDGES.sub("", word)
    low = bare.lower()
    if NUMBER.fullmatch(bare) or low in WORDS["number"]:
        return "<number>"
    if low in WORDS["unit"]:
        return "<unit>"
    if bare[:1].isupper() and low not in WORDS["plain"]:
        return "<name>"
    return low


class Windows(NamedTuple):
    """Windows of template words: their text, the first word and the word after the last, and their hash."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def hashed(forms: Iterable[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(f.encode("utf-8", "surrogatepass")) for f in forms] or [0], dtype=np.uint64)


def template_windows(words: Words, size: int, wanted: np.ndarray | None = None) -> Windows:
    """Windows of every text's template, and those with names where the names are spelt out in lower case.

    ``begin`` and ``end`` are positions in ``words.codes``. With ``wanted``, a
    bit per hash value, windows outside it are left out.
    """
    forms = [template_word(w) for w in words.distinct]
    kinds = np.array([PLACEHOLDERS.index(f[1:-1]) + 1 if f[:1] == "<" and f[1:-1] in PLACEHOLDERS else 0 for f in forms] or [0])
    is_name = kinds == PLACEHOLDERS.index("name") + 1
    filled = np.array([bool(f) for f in forms] or [False])
    at = np.flatnonzero(filled[words.codes]) if len(words.codes) else np.zeros(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))[at]
    spelt = hashed(bare_word(w) if name else f for w, f, name in zip(words.distinct, forms, is_name, strict=False))
    factors = np.random.default_rng(5).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    found = []
    for values, kind_of in ((hashed(forms), kinds), (spelt, np.where(is_name, 0, kinds))):
        kind = kind_of[words.codes[at]]
        new = np.concatenate([[True], (kind[1:] == 0) | (np.diff(kind) != 0) | (np.diff(owner) != 0)])[: len(at)]
        begin = np.flatnonzero(new)  # runs of one kind of placeholder are one template word
        count = len(begin) - size + 1
        if count < 1:
            continue
        code, text, end = words.codes[at[begin]], owner[begin], at[np.append(begin[1:], len(at)) - 1] + 1
        value, literal = values[code], kind[begin] == 0
        total, literals = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=np.int8)
        for k in range(size):
            total += value[k : k + count] * factors[k]
            literals += literal[k : k + count]
        keep = (text[:count] == text[size - 1 :]) & (literals >= min(LITERAL_WORDS, size))
        if wanted is not None:
            keep &= wanted_cells(total, wanted)
        kept = np.flatnonzero(keep)
        if kind_of is not kinds:  # without a name, the window is among the first ones
            kept = kept[is_name[code[kept[:, None] + np.arange(size)]].any(axis=1)]
        found.append(Windows(text[kept], at[begin[kept]], end[kept + size - 1], total[kept].view(np.int64)))
    none = np.zeros(0, dtype=np.int64)
    return Windows(*map(np.concatenate, zip(*found, strict=True))) if found else Windows(none, none, none, none)


def wanted_cells(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each hash falls into a cell that ``wanted``, a bit per cell, holds."""
    cell = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (wanted[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)


def exact_runs(words: Words, sizes: Iterable[int], wanted: np.ndarray | None = None, leading: bool = False) -> Windows:
    """Runs of whole words in lower case, without outer punctuation, of each of ``sizes``; with ``leading``, those that begin a text only."""
    bare = [bare_word(w) for w in words.distinct]
    values, filled = hashed(bare), np.array([bool(w) for w in bare] or [False])
    at = np.flatnonzero(filled[words.codes]) if len(words.codes) else np.zeros(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))[at]
    value, first = values[words.codes[at]], np.append(True, np.diff(owner) != 0)[: len(at)]
    none = np.zeros(0, dtype=np.int64)
    found = [Windows(none, none, none, none)]
    for size in sizes:
        count = len(at) - size + 1
        if count < 1:
            continue
        total = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + value[k : k + count]
        total ^= total >> np.uint64(29)
        total *= np.uint64(0xBF58476D1CE4E5B9)
        keep = owner[:count] == owner[size - 1 :]
        if leading:
            keep &= first[:count]
        if wanted is not None:
            keep &= wanted_cells(total, wanted)
        kept = np.flatnonzero(keep)
        found.append(Windows(owner[kept], at[kept], at[kept + size - 1] + 1, total[kept].view(np.int64)))
    return Windows(*map(np.concatenate, zip(*found, strict=True)))


def short_items(items: DataFrame) -> DataFrame:
    """Runs by which items (``id``, ``text``) are found word for word: their first ``LONGEST_RUN`` words, or all if fewer."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(text_column(part))
            runs = exact_runs(words, range(SHORTEST_RUN, LONGEST_RUN + 1), leading=True)
            longest = np.full(part.num_rows, -1)
            longest[runs.text] = np.arange(len(runs.text))  # longer runs come later
            best = longest[longest >= 0]
            bare = np.array([len([w for w in SPACE.split(t) if bare_word(w)]) for t in text_column(part).to_pylist()])
            columns = [part.column(0).take(pa.array(runs.text[best])), runs.hash[best], runs.begin[best] - words.starts[runs.text[best]], np.diff(words.starts)[runs.text[best]], np.minimum(bare, LONGEST_RUN)[runs.text[best]]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) if isinstance(c, np.ndarray) else c for c in columns], ["id", "hash", "place", "words", "size"])

    return items.mapInArrow(scan, "id long, hash long, place long, words long, size long")


def windows_frame(texts: DataFrame, size: int, wanted: np.ndarray | None = None, runs: Sequence[int] = ()) -> DataFrame:
    """Template windows of (``id``, ``text``) rows, and exact runs of the lengths ``runs``.

    ``place`` is the window's first word in its text of ``words`` words.
    ``around`` holds the words from ``first`` on, up to ``CONTEXT`` on each side of the window.
    """
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(text_column(part))
            found = template_windows(words, size, shared and shared.value)
            if runs:
                found = Windows(*map(np.concatenate, zip(found, exact_runs(words, runs, shared and shared.value), strict=True)))
            start, stop = words.starts[found.text], words.starts[found.text + 1]
            first, last = np.maximum(found.begin - CONTEXT, start), np.minimum(found.end + CONTEXT, stop)
            around = [" ".join([words.distinct[c] for c in words.codes[a:b]]) for a, b in zip(first, last, strict=True)]
            numbers = [pa.array(n, pa.int64()) for n in (found.hash, found.begin - start, stop - start, first - start)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(found.text, pa.int64())), *numbers, pa.array(around, pa.string())],
                ["id", "hash", "place", "words", "first", "around"],
            )

    return texts.mapInArrow(scan, "id long, hash long, place long, words long, first long, around string")


class Item(NamedTuple):
    """A benchmark item's words in lower case, their template forms, and the template with its slots' values."""

    words: list[str]
    forms: list[str]
    template: list[str]
    values: list[str]


def bare_word(word: str) -> str:
    return EDGES.sub("", word).lower()


def read_item(text: list[str], like: Item | None = None) -> Item:
    """Words and template of a text; with ``like``, words of that item are placeholders only where they are in it."""
    pairs = [(bare_word(w), template_word(w)) for w in text]
    pairs = [(w, f) for w, f in pairs if f]
    if like:
        exact, other = set(zip(like.words, like.forms, strict=True)), dict(zip(like.words, like.forms, strict=True))
        pairs = [(w, f if (w, f) in exact else other.get(w, f)) for w, f in pairs]
    template, values = [], []
    for word, form in pairs:
        if template and form == template[-1] and form[1:-1] in PLACEHOLDERS:
            values[-1] += " " + word
        else:
            template.append(form)
            values.append(word)
    return Item([w for w, _ in pairs], [f for _, f in pairs], template, values)


def aligned(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    blocks = SequenceMatcher(None, right, left, autojunk=False).get_matching_blocks()
    return [(b.b + k, b.a + k) for b in blocks for k in range(b.size)]


def consistent_names(item: Item, doc: Item, pairs: list[tuple[int, int]]) -> float:
    """Share of the recurring names' places where the name has its usual counterpart; 1 if none recurs.

    At the item's ends, names of the text around it may have joined the counterpart.
    """
    filled = defaultdict(list)
    for i, j in pairs:
        if item.template[i] == "<name>":
            filled[item.values[i]].append((i, doc.values[j]))
    usual = total = 0
    for places in filled.values():
        if len(places) > 1:
            total += len(places)
            usual += max(
                sum(
                    value == name or (i == 0 and value.endswith(" " + name)) or (i == len(item.template) - 1 and value.startswith(name + " "))
                    for i, value in places
                )
                for name in {value for _, value in places}
            )
    return usual / total if total else 1.0


def compare(item: Item, text: list[str], coverage: float) -> tuple[float, bool] | None:
    """Share of ``item`` found in ``text`` and whether its numbers, names and units are there too; None below ``coverage``."""
    doc = read_item(text, item)
    counts = Counter(doc.template)
    if sum((Counter(item.template) & counts).values()) < coverage * len(item.template) and (
        sum((Counter(item.words) & Counter(doc.words)).values()) < coverage * len(item.words)
    ):
        return None
    own = {i for i, _ in aligned(item.words, doc.words)}
    if len(own) >= coverage * len(item.words):
        return len(own) / len(item.words), all(i in own for i, f in enumerate(item.forms) if f[1:-1] in PLACEHOLDERS)
    pairs = aligned(item.template, doc.template)
    if len(pairs) >= coverage * len(item.template) and consistent_names(item, doc, pairs) >= coverage:
        return len(pairs) / len(item.template), False
    return None


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit per cell that the column ``hash`` falls into, for :func:`wanted_cells`."""
    cells = hashes.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).cast("int").alias("cell")).distinct()
    wanted = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for row in cells.toLocalIterator():  # at most one row per cell of the fixed-size filter
        wanted[row.cell >> 3] |= 1 << (row.cell & 7)
    return wanted


def item_words(items: DataFrame, coverage: float) -> DataFrame:
    """Plain words of items (``item_id``, ``text``): ``hash``, how many ``times`` each stands there, and how many may be missing.

    A text matches an item only if it lacks at most ``spare`` of these words,
    however it matches (see :func:`compare`): a placeholder takes other values
    but a plain word only itself. An item with no more plain words than that
    has one row, without a hash. ``text`` tells texts of one id apart.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for item_id, text in zip(part.column(0).to_pylist(), text_column(part).to_pylist(), strict=True):
                item = read_item(SPACE.split(text))
                spare = int((1 - coverage) * len(item.words) + 1e-6)
                plain = Counter(w for w, f in zip(item.words, item.forms, strict=True) if f[1:-1] not in PLACEHOLDERS)
                enough = plain.total() > spare
                hashes = hashed(plain).view(np.int64).tolist() if enough else [None]
                rows += [(item_id, h, n, spare, int(hashed([text]).view(np.int64)[0])) for h, n in zip(hashes, plain.values() if enough else [0], strict=True)]
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "hash", "times", "spare", "text"])

    return items.select("item_id", "text").mapInArrow(scan, "item_id long, hash long, times long, spare long, text long")


def words_around(found: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Hashes of the words around each document's windows (``doc_id``, ``around``) that fall into ``wanted``, once a document."""
    shared = found.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "around"):
            words = split_words(text_column(part, "around"))
            hashes = hashed(bare_word(w) for w in words.distinct)
            kept = np.flatnonzero(wanted_cells(hashes, shared.value)[words.codes])
            ids = np.repeat(part.column(0).to_numpy(zero_copy_only=False), np.diff(words.starts))[kept]
            pairs = np.unique(np.stack([ids, hashes.view(np.int64)[words.codes[kept]]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(p, pa.int64()) for p in pairs], ["doc_id", "hash"])

    return found.select("doc_id", "around").mapInArrow(scan, "doc_id long, hash long").distinct()


def candidate_pairs(found: DataFrame, windows: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    """Documents and items (``doc_id``, ``item_id``) to compare: all that share a window and may match.

    ``found`` are the documents' windows, ``windows`` those of ``items``. A
    window that few items share pairs them at once. Wording that hundreds of
    items have in common, such as an instruction in front of each question,
    would pair every such document with every item. Behind such windows a
    document must also have enough of the item's rarest words. Whoever lacks
    them cannot reach ``coverage``, so no match is lost.
    """
    each = windows.select("item_id", "hash").distinct()
    shared = each.groupBy("hash").agg(F.count(F.lit(1)).alias("items"))
    rare, common = (shared.filter(c).select("hash") for c in (F.col("items") <= RARE_ITEMS, F.col("items") > RARE_ITEMS))
    pairs = found.select("doc_id", "hash").join(each.join(rare, "hash"), "hash").select("doc_id", "item_id")
    if common.isEmpty():
        return pairs.distinct()
    words = stored(item_words(items.join(each.join(common, "hash").select("item_id").distinct(), "item_id"), coverage))
    rarity = words.filter("hash IS NOT NULL").groupBy("hash").agg(F.count(F.lit(1)).alias("items"))
    item = Window.partitionBy("item_id", "text")  # one item's words
    before = F.sum("times").over(item.orderBy("items", "hash").rowsBetween(Window.unboundedPreceding, -1))
    asked = words.join(rarity, "hash").withColumn("before", F.coalesce(before, F.lit(0))).filter(F.col("before") <= F.col("spare") + MORE_WORDS)
    asked = stored(asked.select("item_id", "text", "hash", "times", (F.sum("times").over(item) - F.col("spare")).alias("least")))
    near = words_around(found.join(common, "hash", "left_semi"), hash_filter(asked))
    by_words = near.join(asked, "hash").groupBy("doc_id", "item_id", "text").agg(F.sum("times").alias("has"), F.max("least").alias("least")).filter("has >= least")
    wordless = each.join(words.filter("hash IS NULL").select("item_id"), "item_id")
    by_windows = found.select("doc_id", "hash").join(wordless, "hash")
    return pairs.unionByName(by_words.select("doc_id", "item_id")).unionByName(by_windows.select("doc_id", "item_id")).distinct()


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, coverage: float = COVERAGE
) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that stand in ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``coverage`` (share of the item's words, or of its template's if those
    are too few, that align with the document; at least ``coverage``) and
    ``same_slots``, whether numbers, names and units are those of the item
    too. Items without a window of ``size`` template words are found word for
    word, if they have at least ``SHORTEST_RUN`` words. Null and empty texts
    match nothing; rows that repeat an id or an item count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).distinct()
    items = items.filter("id IS NOT NULL")
    asked = stored(windows_frame(items, size).select("id", "hash", "place", "words"))
    short = stored(short_items(items.join(asked.select("id").distinct(), "id", "left_anti")))
    lengths = [row.size for row in short.select("size").distinct().collect()]  # at most LONGEST_RUN rows
    asked = asked.unionByName(short.drop("size"))
    texts = id_and_text(docs).select(F.col("doc_id").alias("id"), "text").filter("id IS NOT NULL")
    found = stored(windows_frame(texts, size, hash_filter(asked), lengths)).drop("words").withColumnRenamed("id", "doc_id")
    theirs = asked.select(F.col("id").alias("item_id"), "hash", F.col("place").alias("item_place"), F.col("words").alias("item_words"))
    texts = items.filter("text IS NOT NULL").withColumnRenamed("id", "item_id")
    pairs = candidate_pairs(found, theirs, texts, coverage)
    # Insertions and omissions move a copy's windows apart: those within a step of each other share one of two bands.
    step = F.col("item_words") / 4 + size
    band = F.floor((F.col("place") - F.col("item_place")) / step)
    places = (
        pairs.join(theirs, "item_id").join(found, ["doc_id", "hash"])
        .select("doc_id", "item_id", "item_words", F.explode(F.array(band, band - 1)).alias("band"), "first", "around")
        .groupBy("doc_id", "item_id", "item_words", "band").agg(F.collect_set(F.struct("first", "around")).alias("parts"))
    )

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, read = [], {}
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                item = read.get(row["text"]) or read.setdefault(row["text"], read_item(SPACE.split(row["text"])))
                words = {p["first"] + k: w for p in row["parts"] for k, w in enumerate(p["around"].split(" "))}
                match = compare(item, [words[k] for k in sorted(words)], coverage)
                if match:
                    rows.append((row["doc_id"], row["item_id"], *match))
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "same_slots"])

    best = places.join(texts, "item_id").select("doc_id", "item_id", "text", "parts").mapInArrow(
        check, "doc_id long, item_id long, coverage double, same_slots boolean"
    )
    return best.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("same_slots").alias("same_slots"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no benchmark item."""
    found = find_benchmark_items(docs, benchmark, size, coverage)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
