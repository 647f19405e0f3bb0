"""Language identification with a bidirectional gated recurrent network over bytes.

One gated recurrent layer reads the UTF-8 bytes of a text forwards, another
backwards, and a softmax over both states labels every byte position; a
document's probabilities are the mean over all of its positions. Both states
run across words. Long texts are read in overlapping runs, where the overlap
leads the state in and is labelled by the neighbouring run, so that memory
does not grow with a text. The network is trained in numpy by backpropagation
through time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinspark.llm.words import id_and_text, text_column, text_slices

HIDDEN = 8
#: Bytes of one run, and how many of them at each cut only lead the state in.
RUN_BYTES = 256
LEAD_BYTES = 16
UNDETERMINED = "und"
#: Training reads at most so many documents of each language, and of each so many characters.
TRAIN_ROWS_PER_LANGUAGE = 400
TRAIN_MAX_CHARS = 4_000
#: Passages to learn from: so many words, and at most so many bytes.
PASSAGE_WORDS = (1, 2, 3, 5)
PASSAGE_BYTES = 64


class Layer(NamedTuple):
    """Input rows per byte (``update | reset | candidate``) and the recurrent weights of both parts."""

    input: np.ndarray  # (256, 3 * HIDDEN)
    gates: np.ndarray  # (HIDDEN, 2 * HIDDEN)
    candidate: np.ndarray  # (HIDDEN, HIDDEN)


class Network(NamedTuple):
    languages: list[str]
    layers: list[Layer]  # forwards, backwards
    output: np.ndarray  # (2 * HIDDEN + 1, languages), the last row is the bias


class Runs(NamedTuple):
    """Runs of bytes that cover some texts; each labels its positions from ``first`` up to ``last``."""

    text: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    first: np.ndarray
    last: np.ndarray


def byte_runs(sizes: np.ndarray) -> Runs:
    """Runs over texts of ``sizes`` bytes that lie one after the other; every position is labelled once."""
    step = RUN_BYTES - 2 * LEAD_BYTES
    count = np.where(sizes > 0, 1 + np.maximum(0, -((RUN_BYTES - sizes) // step)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    k, size = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count), sizes[text]
    at = np.minimum(k * step, np.maximum(size - RUN_BYTES, 0))
    first = np.where(k > 0, k * step + LEAD_BYTES, 0)
    last = np.where(k == count[text] - 1, size, (k + 1) * step + LEAD_BYTES)
    return Runs(text, (np.cumsum(sizes) - sizes)[text] + at, np.minimum(size, RUN_BYTES), first - at, last - at)


def run_layer(layer: Layer, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step; ``steps`` is (time, runs) of bytes. ``keep`` receives what training needs.

    Gates are linear between 0 and 1, the candidate is ``x / (1 + |x|)``: both cost a fraction of an exponential.
    """
    state = np.zeros((steps.shape[1], HIDDEN), dtype=layer.input.dtype)
    states = np.empty((*steps.shape, HIDDEN), dtype=layer.input.dtype)
    for t, byte in enumerate(steps):
        x = layer.input.take(byte, axis=0)
        gates = state @ layer.gates
        gates += x[:, : 2 * HIDDEN]
        np.clip(gates, 0, 1, out=gates)
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        candidate = (reset * state) @ layer.candidate
        candidate += x[:, 2 * HIDDEN :]
        candidate /= 1 + np.abs(candidate)
        if keep is not None:
            keep.append((state, update, reset, candidate))
        state = np.add(state, update * (candidate - state), out=states[t])
    return states


def label_positions(network: Network, data: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Language probabilities (languages, time, runs) of runs in ``data``; past a run's end they mean nothing."""
    time = np.arange(length.max())[:, None]
    ahead, back = np.minimum(time, length - 1), np.maximum(length - 1 - time, 0)
    forward, backward = (
        (weights.T @ run_layer(layer, data[begin + places]).reshape(-1, HIDDEN).T).reshape(-1, *places.shape)
        for layer, places, weights in zip(
            network.layers, (ahead, back), (network.output[:HIDDEN], network.output[HIDDEN:-1]), strict=True
        )
    )
    odds = forward + np.take_along_axis(backward, back[None], axis=1) + network.output[-1][:, None, None]
    odds = np.exp(odds - odds.max(axis=0))
    return odds / odds.sum(axis=0)


def pooled_labels(texts: list[str], network: Network, block: int = 2_000) -> np.ndarray:
    """Per text the mean of its positions' language probabilities; zeros for an empty text."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(e) for e in encoded], dtype=np.int64)
    data, runs = np.frombuffer(b"".join(encoded), dtype=np.uint8), byte_runs(sizes)
    total = np.zeros((len(texts), len(network.languages)))
    if not network.languages:
        return total
    order = np.argsort(-runs.length, kind="stable")  # runs of like length together: little is padded
    for at in range(0, len(order), block):
        part = order[at : at + block]
        chances = label_positions(network, data, runs.begin[part], runs.length[part])
        time = np.arange(chances.shape[1])[:, None]
        chances *= (time >= runs.first[part]) & (time < runs.last[part])
        np.add.at(total, runs.text[part], chances.sum(axis=1).T)
    return total / np.maximum(sizes, 1)[:, None]


def passages(texts: list[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, and begin and length of passages of one to a few words in them.

    Words of more than half a passage are cut between characters. Passages
    begin at a word as often as the root of its count: frequent words carry
    much of a text, but teach little anew.
    """
    joined = "\n".join(texts).encode("utf-8", "replace") + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    characters = np.flatnonzero(~blank & (data & 0xC0 != 0x80))
    word = np.searchsorted(starts, characters, side="right") - 1
    piece = (characters - starts[word]) // (PASSAGE_BYTES // 2)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(word) != 0) | (np.diff(piece) != 0)])[: len(word)])
    begin = characters[new]
    end = np.minimum(np.append(begin[1:], len(data)), ends[word[new]])
    forms = [joined[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
    counts = Counter(forms)
    chosen = np.flatnonzero(np.random.default_rng(seed).random(len(forms)) < np.array([counts[f] ** -0.5 for f in forms]))
    found = []
    for words in PASSAGE_WORDS:
        first = chosen[chosen + words <= len(begin)]
        found.append(np.column_stack([begin[first], end[first + words - 1] - begin[first]]))
    both = np.concatenate(found)
    both = both[both[:, 1] <= PASSAGE_BYTES]
    return data, both[:, 0], both[:, 1]


def gradients(network: Network, steps: np.ndarray, right: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross entropy over all positions of runs (time, runs) of languages ``right``, and each weight's gradient."""
    inputs, kept = [steps, steps[::-1]], ([], [])
    forward, backward = (run_layer(network.layers[k], inputs[k], kept[k]) for k in range(2))
    both = np.concatenate([forward, backward[::-1]], axis=2)
    logits = both @ network.output[:-1] + network.output[-1]
    error = np.exp(logits - logits.max(axis=2, keepdims=True))
    error /= error.sum(axis=2, keepdims=True)
    runs = np.arange(len(right))
    loss = -np.log(error[:, runs, right] + 1e-30).mean()
    error[:, runs, right] -= 1
    error /= steps.size
    to_states = error @ network.output[:-1].T
    to_states = [to_states[..., :HIDDEN], to_states[::-1, :, HIDDEN:]]
    found = [g for k in range(2) for g in back_through_time(network.layers[k], inputs[k], kept[k], to_states[k])]
    return float(loss), [*found, np.vstack([np.einsum("tbh,tbl->hl", both, error), error.sum(axis=(0, 1))])]


def back_through_time(layer: Layer, steps: np.ndarray, kept: list, to_states: np.ndarray) -> list[np.ndarray]:
    """Gradients of a layer's weights, given those of its states from the output."""
    d_input, d_gates, d_candidate = (np.zeros_like(w) for w in layer)
    carried = np.zeros_like(to_states[0])
    into = np.empty((*steps.shape, 3 * HIDDEN), dtype=layer.input.dtype)
    for t in range(len(steps) - 1, -1, -1):
        state, update, reset, candidate = kept[t]
        error = carried + to_states[t]
        at_candidate = error * update * (1 - np.abs(candidate)) ** 2
        through_reset = at_candidate @ layer.candidate.T
        at_gates = np.concatenate(
            [error * (candidate - state) * ((update > 0) & (update < 1)), through_reset * state * ((reset > 0) & (reset < 1))], axis=1
        )
        d_candidate += (reset * state).T @ at_candidate
        d_gates += state.T @ at_gates
        carried = error * (1 - update) + through_reset * reset + at_gates @ layer.gates.T
        into[t] = np.concatenate([at_gates, at_candidate], axis=1)
    order = np.argsort(steps, axis=None, kind="stable")
    seen, edges = np.unique(steps.ravel()[order], return_index=True)
    d_input[seen] = np.add.reduceat(into.reshape(-1, 3 * HIDDEN)[order], edges, axis=0)
    return [d_input, d_gates, d_candidate]


def new_network(languages: list[str], rng: np.random.Generator) -> Network:
    """Random weights; gates start half open."""

    def normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    half = np.repeat(np.array([0.5, 0], dtype=np.float32), [2 * HIDDEN, HIDDEN])
    scale = np.repeat(np.array([0.1, 0.5], dtype=np.float32), [2 * HIDDEN, HIDDEN])
    layers = [Layer(normal(1, 256, 3 * HIDDEN) * scale + half, normal(0.1, HIDDEN, 2 * HIDDEN), normal(0.3, HIDDEN, HIDDEN)) for _ in range(2)]
    return Network(languages, layers, normal(0.3, 2 * HIDDEN + 1, len(languages)))


def train(samples: list[tuple[str, str]], steps: int = 600, batch: int = 256, seed: int = 3) -> Network:
    """Fit the network on passages of (text, language) pairs by backpropagation through time with Adam."""
    languages = sorted({language for _, language in samples})
    rng = np.random.default_rng(seed)
    network = new_network(languages, rng)
    if len(languages) < 2:
        return network
    weights = [*network.layers[0], *network.layers[1], network.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    parts = [passages([text for text, of in samples if of == language]) for language in languages]
    shift = np.cumsum([0] + [len(data) for data, _, _ in parts])
    data = np.concatenate([data for data, _, _ in parts])
    begin = np.concatenate([at + s for (_, at, _), s in zip(parts, shift[:-1], strict=True)])
    length = np.concatenate([size for _, _, size in parts])
    label = np.repeat(np.arange(len(languages)), [len(at) for _, at, _ in parts])
    if not len(length):
        return network
    pools = {}
    for size in np.unique(length):
        by_language = [np.flatnonzero((length == size) & (label == k)) for k in range(len(languages))]
        pools[size] = [mine for mine in by_language if len(mine)]
    for step in range(1, steps + 1):
        # One length a step, drawn as often as passages have it: nothing is padded.
        size = length[rng.integers(len(length))]
        part = np.concatenate([rng.choice(mine, batch // len(pools[size]) + 1) for mine in pools[size]])
        _, slopes = gradients(network, data[begin[part] + np.arange(size)[:, None]], label[part])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, (mean, square) in zip(weights, slopes, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def training_sample(docs: DataFrame, rows: int = TRAIN_ROWS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """At most ``rows`` texts of each ``lang``, in part if long, chosen by a hash of id and text.

    One pass counts the languages, one takes the sample of all of them: a
    threshold on the hash leaves little more than ``rows`` texts of each to be ranked.
    """
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}  # one row a language
    if not counts:
        return []
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, 2 * rows / n))])[F.col("lang")]
    order = F.xxhash64("doc_id", "text")
    near = docs.withColumn("order", order).filter(F.pmod("order", F.lit(1_000_003)) < share * 1_000_003)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    picked = near.select("lang", "order", F.substring("text", 1, TRAIN_MAX_CHARS).alias("text")).withColumn("rank", rank)
    return sorted((r.text, r.lang) for r in picked.filter(F.col("rank") <= rows).select("text", "lang").collect())


def fit(docs: DataFrame, learnable=lambda doc_id: F.lit(True)) -> Network:
    """Train on a bounded sample of documents (``text``, ``lang``) with a known language whose id satisfies ``learnable``."""
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").dropna()
    return train(training_sample(known.filter(learnable(F.col("doc_id")))))


def identify_language(docs: DataFrame, network: Network) -> DataFrame:
    """Predict the language of every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``lang_pred`` and its pooled
    probability ``score``. A null text or one without a letter is ``und``
    with score 0; repeated rows are predicted alike. Of very long texts every
    position is read, in runs of fixed size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)  # fixed size
    names = np.array([*network.languages, UNDETERMINED], dtype=object)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = text_column(part)
            chance = pooled_labels(texts.to_pylist(), shared.value)
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & (len(names) > 1)
            best = np.where(lettered, chance.argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
            score = np.where(lettered, chance.max(axis=1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))], ["doc_id", "lang_pred", "score"]
            )

    return id_and_text(docs).mapInArrow(scan, "doc_id long, lang_pred string, score double")
