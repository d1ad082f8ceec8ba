"""Toxicity of whole texts by a bidirectional gated recurrent network over overlapping windows of words.

A word enters as the sum of two learned vectors' worth of evidence: one for the whole word and one for its character
n-grams, both found by hashing. Two gated recurrent layers read the window forwards and backwards, attention pools their
states, and a logistic output scores the window. A document's score is a logistic function of the mean and the highest
window output, fitted on labelled documents that the network didn't see. Everything is plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shingles import mix, text_bytes, word_hashes
from .staging import returning_memory, staged

WINDOW, STRIDE = 64, 48
WORD_ROWS, GRAM_ROWS, WIDTH, HIDDEN = 1 << 14, 1 << 15, 8, 8
GRAMS = (4, 7)  # bytes
BYTES_AT_ONCE = 600_000
SAMPLE_DOCS = 3_000  # labelled documents learned from, of each label
EDGES = ".,;:!?\"'()[]{}<>*_-"


def _gram_sums(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size the rows of all n-grams, and where each word's begin."""
    out, values = [], data.astype(np.uint64) + np.uint64(1)
    for size in GRAMS:
        n = len(data) - size + 1
        rolled = np.zeros(max(n, 0), np.uint64)
        for k in range(size):
            rolled = rolled * np.uint64(0x100000001B3) + values[k:k + n]
        counts = np.diff(bounds) - size + 1
        starts = np.cumsum(counts) - counts
        at = np.repeat(bounds[:-1] - starts, counts) + np.arange(counts.sum())
        out.append(((mix(rolled[at] + np.uint64(size)) % np.uint64(GRAM_ROWS)).astype(np.int32), starts))
    return out


class Words:
    """What the network knows of different words: the row of each word, and the rows of its n-grams."""

    def __init__(self, words: pa.Array):
        plain = pc.utf8_lower(pc.utf8_trim(words.cast(pa.string()), characters=EDGES))
        plain = pc.if_else(pc.equal(plain, ""), "-", plain)
        hashes, bounds = word_hashes(*text_bytes(plain))
        self.rows = (hashes[bounds[:-1]] % np.uint64(WORD_ROWS)).astype(np.int32) if len(plain) else np.zeros(0, np.int32)
        self.grams = _gram_sums(*text_bytes(pc.binary_join_element_wise("^", plain, "$" * (max(GRAMS) - 1), ""))) if len(plain) else []

    def only(self, some: np.ndarray) -> Words:
        out = object.__new__(Words)
        out.rows, out.grams = self.rows[some], []
        for rows, starts in self.grams:
            counts = np.diff(np.append(starts, len(rows)))[some]
            fresh = np.cumsum(counts) - counts
            out.grams.append((rows[np.repeat(starts[some] - fresh, counts) + np.arange(counts.sum())], fresh))
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_network(seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    return {"word": normal(0.1, WORD_ROWS, WIDTH), "gram": normal(0.1, GRAM_ROWS, WIDTH), "into": normal(0.3, 2 * WIDTH, 6 * HIDDEN), "bias": np.zeros(6 * HIDDEN, np.float32),
            "ahead": normal(0.3, HIDDEN, 3 * HIDDEN), "back": normal(0.3, HIDDEN, 3 * HIDDEN), "look": normal(0.3, 2 * HIDDEN), "out": normal(0.3, 2 * HIDDEN), "base": np.zeros(1, np.float32)}


def _inputs(net: dict[str, np.ndarray], words: Words) -> np.ndarray:
    x = np.empty((len(words.rows), 2 * WIDTH), np.float32)
    x[:, :WIDTH] = net["word"][words.rows]
    x[:, WIDTH:] = sum(np.add.reduceat(net["gram"][rows], starts) / np.diff(np.append(starts, len(rows)))[:, None] for rows, starts in words.grams) if len(x) else 0
    return x


def _gates(net: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Gate inputs of every word, and last those of padding, which leaves the state as it is."""
    pad = np.zeros((1, 6 * HIDDEN), np.float32)
    pad[0, :HIDDEN] = pad[0, 3 * HIDDEN:4 * HIDDEN] = 30
    return np.concatenate([x @ net["into"] + net["bias"], pad])


def _run(gates: np.ndarray, codes: np.ndarray, inner: np.ndarray, steps: range, kept: list | None = None) -> np.ndarray:
    """States after each step of one direction; ``kept`` collects what the backward pass needs."""
    state = np.zeros((len(codes), HIDDEN), np.float32)
    states = np.empty((codes.shape[1], len(codes), HIDDEN), np.float32)
    for t in steps:
        a, u = gates[codes[:, t]], state @ inner
        zr = _sigmoid(a[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        z, r, u = zr[:, :HIDDEN], zr[:, HIDDEN:], u[:, 2 * HIDDEN:]
        c = 2 * _sigmoid(2 * (a[:, 2 * HIDDEN:] + r * u)) - 1
        if kept is not None:
            kept.append((t, state, z, r, u, c))
        state = c + z * (state - c)
        states[t] = state
    return states


def _pool(net: dict[str, np.ndarray], states: np.ndarray, pad: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = states @ net["look"] - 1e9 * pad.T
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weights, states)
    return pooled @ net["out"] + net["base"], weights, pooled


def _spread(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` by their row in a table of ``n`` rows."""
    return np.stack([np.bincount(rows, v, n) for v in values.T], axis=1).astype(values.dtype)


def window_outputs(net: dict[str, np.ndarray], words: Words, codes: np.ndarray) -> np.ndarray:
    """The output (log-odds) of every window; ``codes`` has a row of word numbers for each, ``len(words.rows)`` is padding."""
    gates, out = _gates(net, _inputs(net, words)), np.empty(len(codes), np.float32)
    ahead, back = np.ascontiguousarray(gates[:, :3 * HIDDEN]), np.ascontiguousarray(gates[:, 3 * HIDDEN:])
    for at in range(0, len(codes), 2048):
        some = codes[at:at + 2048]
        states = np.concatenate([_run(ahead, some, net["ahead"], range(WINDOW)), _run(back, some, net["back"], range(WINDOW - 1, -1, -1))], axis=2)
        out[at:at + 2048] = _pool(net, states, some == len(words.rows))[0]
    return out


def gradients(net: dict[str, np.ndarray], words: Words, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """The weighted mean cross-entropy of windows and its gradient for every part of the network."""
    x = _inputs(net, words)
    gates, pad, kept = _gates(net, x), codes == len(words.rows), ([], [])
    halves = (gates[:, :3 * HIDDEN], gates[:, 3 * HIDDEN:])
    orders = (range(codes.shape[1]), range(codes.shape[1] - 1, -1, -1))
    states = np.concatenate([_run(halves[d], codes, net[n], orders[d], kept[d]) for d, n in enumerate(("ahead", "back"))], axis=2)
    logits, attention, pooled = _pool(net, states, pad)
    share = weights / weights.sum()
    loss = float((share * (np.logaddexp(0, logits) - labels * logits)).sum())
    d_logit = (share * (_sigmoid(logits) - labels)).astype(np.float32)
    g = {"out": pooled.T @ d_logit, "base": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * net["out"]
    d_attention = np.einsum("tbh,bh->tb", states, d_pooled)
    d_score = attention * (d_attention - (attention * d_attention).sum(axis=0))
    g["look"] = np.einsum("tb,tbh->h", d_score, states)
    d_states = attention[:, :, None] * d_pooled + d_score[:, :, None] * net["look"]
    d_gates = np.zeros_like(gates)
    for d, name in enumerate(("ahead", "back")):
        inner, d_inner, d_state = net[name], np.zeros_like(net[name]), np.zeros((len(codes), HIDDEN), np.float32)
        d_in = np.empty((codes.shape[1], len(codes), 3 * HIDDEN), np.float32)
        for t, before, z, r, u, c in reversed(kept[d]):
            d_state = d_state + d_states[t][:, d * HIDDEN:(d + 1) * HIDDEN]
            d_c = d_state * (1 - z) * (1 - c * c)
            d_z, d_r = d_state * (before - c) * z * (1 - z), d_c * u * r * (1 - r)
            d_in[t] = np.concatenate([d_z, d_r, d_c], axis=1)
            through = np.concatenate([d_z, d_r, d_c * r], axis=1)
            d_inner += before.T @ through
            d_state = d_state * z + through @ inner.T
        g[name] = d_inner
        flat, by_code = codes.T.ravel(), d_in.reshape(-1, 3 * HIDDEN)
        order = np.argsort(flat, kind="stable")
        firsts = np.flatnonzero(np.append(True, np.diff(flat[order]) > 0))
        d_gates[flat[order][firsts], 3 * HIDDEN * d:3 * HIDDEN * (d + 1)] = np.add.reduceat(by_code[order], firsts)
    d_gates = d_gates[:-1]
    g["into"], g["bias"], d_x = x.T @ d_gates, d_gates.sum(axis=0), d_gates @ net["into"].T
    g["word"], g["gram"] = _spread(words.rows, d_x[:, :WIDTH], WORD_ROWS), np.zeros_like(net["gram"])
    for rows, starts in words.grams:
        counts = np.diff(np.append(starts, len(rows)))
        g["gram"] += _spread(rows, np.repeat(d_x[:, WIDTH:] / counts[:, None], counts, axis=0), GRAM_ROWS)
    return loss, g


def train(windows: np.ndarray, words: Words, labels: np.ndarray, weights: np.ndarray, steps: int = 240, batch: int = 256, rate: float = 0.02, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit a new network with Adam; the rate falls to zero over the steps.

    Windows come in shuffled rounds, and there are at least as many steps as one round of all windows takes.
    """
    net, rng = new_network(seed), np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    steps = max(steps, -(-len(windows) // batch)) if len(windows) else 0
    order = np.concatenate([np.zeros(0, int), *(rng.permutation(len(windows)) for _ in range(-(-steps * batch // max(1, len(windows)))))])
    for step in range(steps):
        some = order[step * batch:(step + 1) * batch]
        known, codes = np.unique(windows[some], return_inverse=True)
        codes = codes.reshape(batch, -1)
        if known[-1] != len(words.rows):  # padding must be the last code
            known = np.append(known, len(words.rows))
        _, g = gradients(net, words.only(known[:-1]), codes, labels[some], weights[some])
        for k, v in net.items():
            first[k] += 0.1 * (g[k] - first[k])
            second[k] += 0.01 * (g[k] * g[k] - second[k])
            fair = np.sqrt(second[k] / (1 - 0.99 ** (step + 1))) + 1e-8
            v -= rate * (1 - step / steps) * (first[k] / (1 - 0.9 ** (step + 1))) / fair
    return net


def windows_of(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The different words of texts, all overlapping windows as word numbers, and the number of windows of each text.

    Every text has a window at least; the last one ends with the text.
    """
    split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    coded = pc.filter(split.flatten(), pc.not_equal(split.flatten(), "")).dictionary_encode()
    filled = pc.list_value_length(split).to_numpy().astype(np.int64)
    blank = np.add.reduceat(np.append(pc.equal(split.flatten(), "").to_numpy(zero_copy_only=False), False).astype(np.int64), np.minimum(np.cumsum(filled) - filled, filled.sum())) if len(filled) else filled
    lengths = filled - np.where(filled > 0, blank, 0)
    counts = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    n = np.repeat(lengths, counts)
    starts = np.minimum(nth * STRIDE, np.maximum(0, n - WINDOW))
    place = starts[:, None] + np.arange(WINDOW)
    words = Words(coded.dictionary)
    numbers = np.append(coded.indices.to_numpy(), len(words.rows)).astype(np.int32)
    firsts = np.repeat(np.cumsum(lengths) - lengths, counts)
    return words, numbers[np.where(place < n[:, None], firsts[:, None] + place, len(numbers) - 1)], counts


def text_features(net: dict[str, np.ndarray], texts: pa.Array) -> np.ndarray:
    """Mean and highest window output of every text; memory holds the windows of ``BYTES_AT_ONCE`` of text, or of one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    found, at = [np.zeros((0, 2))], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BYTES_AT_ONCE, side="right")))
        words, codes, counts = windows_of(texts.slice(at, to - at))
        outputs, starts = window_outputs(net, words, codes), np.cumsum(counts) - counts
        found.append(np.stack([np.add.reduceat(outputs, starts) / counts, np.maximum.reduceat(outputs, starts)], axis=1))
        at = to
    return np.concatenate(found)


def fit_logistic(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights and, last, the constant of a lightly regularised logistic regression (Newton's method)."""
    x, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = _sigmoid(np.clip(x @ beta, -30, 30))
        pull = np.append(np.full(x.shape[1] - 1, 0.5), 0.01)
        beta -= np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (weights * (p - labels)) + pull * beta)
    return beta


def learn(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """A network and its document-level function from documents (id, text) and labels (id, toxic).

    Learns from ``SAMPLE_DOCS`` documents of each label at most, chosen by a hash of the id and weighted back to their real
    shares. Every fourth one is kept for the document-level function. All windows of these documents count, as in
    :func:`scored`. Without both labels every score is the base rate.
    """
    known = labels.where("id IS NOT NULL AND toxic IN (0, 1)")
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    some = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCS).select("id", F.lit(y).alias("toxic")) for y in (0, 1)]
    turn = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id"))
    sample = some[0].union(some[1]).withColumn("held", turn % 4 == 0)  # at most two samples of labels
    picked = staged(docs.select("id", "text").join(F.broadcast(sample), "id").select("text", "toxic", "held"))
    learned = picked.where("NOT held").select("text", "toxic").toArrow()
    labels = learned["toxic"].to_numpy().astype(np.float32)
    if len(set(labels)) < 2:
        rate = (sizes.get(1, 0) + 0.1) / (sum(sizes.values()) + 1)
        return new_network(), np.array([0.0, 0.0, np.log(rate / (1 - rate))])
    words, windows, parts = windows_of(pa.concat_arrays(learned["text"].chunks))
    even = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    net = train(windows, words, np.repeat(labels, parts), np.repeat(even / parts, parts))
    del learned, words, windows
    pa.default_memory_pool().release_unused()  # the calling process lives on, and its later steps need the memory

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Two numbers for each text, so a very long one is no burden outside its task."""
        for b in batches:
            mean, highest = text_features(net, b.column(0)).T
            yield pa.RecordBatch.from_arrays([pa.array(mean.astype(float)), pa.array(highest.astype(float)), b.column(1)], names=["mean", "highest", "toxic"])

    held = np.array(picked.where("held").select("text", "toxic").mapInArrow(features, "mean double, highest double, toxic int").collect(), dtype=float).reshape(-1, 3)
    real = np.array([sizes[int(y)] / (held[:, 2] == y).sum() for y in held[:, 2]])
    return net, fit_logistic(held[:, :2], held[:, 2], real / real.mean() if len(real) else real)


def scored(docs: DataFrame, model: tuple[dict[str, np.ndarray], np.ndarray], text_col: str = "text") -> DataFrame:
    """``row`` (all input columns) and ``score`` (0 to 1, higher is likelier toxic) for every row of ``docs``.

    All overlapping windows of the whole text count. NULL, empty and blank texts are scored as one empty window.
    Repeated rows score alike; an empty table gives an empty result.
    """
    net, beta = model
    place = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in returning_memory(batches):
            for at in range(0, b.num_rows, 2000):
                rows = b.column(0).slice(at, 2000)
                x = text_features(net, rows.field(place))
                yield pa.RecordBatch.from_arrays([rows, pa.array(_sigmoid(x @ beta[:-1] + beta[-1]).astype(float))], names=["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType())]))
