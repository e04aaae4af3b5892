"""Score texts for toxicity with a small recurrent network.

Every word enters with what its own hash and its four-letter parts say about
toxic texts. A gated recurrent network reads windows of words in both
directions, attention weighs the words, and the most toxic of all overlapping
windows gives a text's score. The network is trained here, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.llm.words import LOWER, find_words, mix, slices, text_bytes

WINDOW, STRIDE = 64, 32
INPUTS, HIDDEN = 4, 8
TABLE_BITS = 18
# Labelled texts of each class to learn from, chosen by a hash of their id.
SAMPLE = 2500
# Bytes of text whose hashes are in memory at once.
SLICE = 1 << 20
# Labelled texts that must hold a word or part before it counts.
LEAST_TEXTS = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Inputs:
    """Log-odds of words and of their parts between toxic and other texts, in hashed tables."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        # Texts with each word (0) and part (1) by class, counted slice by slice, so memory does not follow the texts.
        counts = np.zeros((2, 2, 1 << TABLE_BITS), np.int64)
        for batch in slices(pa.RecordBatch.from_arrays([texts, pa.array(toxic)], ["text", "toxic"]), "text", SLICE):
            data, bounds = text_bytes(batch.column("text"))
            words, label = find_words(data, bounds, lower=True), batch.column("toxic").to_numpy(zero_copy_only=False).astype(int)
            parts, inside = self._parts(data, words)
            for kind, keys, numbers in (
                    (0, words.hashes >> np.uint64(64 - TABLE_BITS), np.repeat(np.arange(len(batch)), np.diff(words.first))),
                    (1, parts[inside], np.searchsorted(bounds, inside, side="right") - 1)):
                once = np.unique(keys.astype(np.int64) << 32 | numbers)
                np.add.at(counts[kind], (label[once & 0xFFFFFFFF], once >> 32), 1)
        sizes = np.array([max(1, (~toxic).sum()), max(1, toxic.sum())])
        rates = (counts + 1) / (sizes[:, None] + 2)
        found = np.where(counts.sum(axis=1) >= LEAST_TEXTS, np.log(rates[:, 1] / rates[:, 0]), 0)
        self.words, self.parts = np.clip(found, -4, 4).astype(np.float32)

    @staticmethod
    def _parts(data: np.ndarray, words) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the four bytes from each place on, and the places where they lie within a word."""
        codes = np.r_[LOWER[data], np.zeros(3, np.uint8)].astype(np.uint64)
        four = codes[:-3] | codes[1:-2] << np.uint64(8) | codes[2:-1] << np.uint64(16) | codes[3:] << np.uint64(24)
        change = np.zeros(len(data) + 1, np.int64)
        long = words.ends - words.starts >= 4
        np.add.at(change, words.starts[long], 1)
        np.add.at(change, words.ends[long] - 3, -1)
        return mix(four) >> np.uint64(64 - TABLE_BITS), np.flatnonzero(np.cumsum(change)[:-1])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """One row of inputs for each word, and the first word of each text."""
        data, bounds = text_bytes(texts)
        words = find_words(data, bounds, lower=True)
        found = np.ones((len(words.hashes), INPUTS), np.float32)
        if len(found):
            parts, inside = self._parts(data, words)
            values = np.zeros(len(data), np.float32)
            values[inside] = self.parts[parts[inside]]
            found[:, 0] = self.words[words.hashes >> np.uint64(64 - TABLE_BITS)]
            found[:, 1] = np.maximum.reduceat(values, words.starts)
            found[:, 2] = np.add.reduceat(values, words.starts) / (words.ends - words.starts)
        return found, words.first


def cut_windows(inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows as (word, window, input), which of their words exist, and the text of each window."""
    sizes = np.diff(first)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    texts = np.repeat(np.arange(len(sizes)), counts)
    starts = first[:-1][texts] + STRIDE * (np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts))
    places = starts + np.arange(WINDOW)[:, None]
    exists = places < first[1:][texts]
    return inputs[np.minimum(places, max(0, len(inputs) - 1))] * exists[:, :, None], exists.astype(np.float32), texts


class Network:
    """Two gated recurrent layers, one in each direction, attention over their states, and a logistic output."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        make = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"attend": make(2 * HIDDEN, HIDDEN), "query": make(HIDDEN), "out": make(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in ("right", "left"):
            self.weights |= {f"{way}_in": make(INPUTS, 3 * HIDDEN), f"{way}_gates": make(HIDDEN, 2 * HIDDEN), f"{way}_new": make(HIDDEN, HIDDEN)}

    def _read(self, way: str, x: np.ndarray, exists: np.ndarray, steps: list | None) -> np.ndarray:
        w_in, w_gates, w_new = (self.weights[f"{way}_{name}"] for name in ("in", "gates", "new"))
        states, h = np.zeros((*x.shape[:2], HIDDEN), np.float32), np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)) if way == "right" else range(len(x) - 1, -1, -1):
            a = x[t] @ w_in
            gates = _sigmoid(a[:, :2 * HIDDEN] + h @ w_gates)
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(a[:, 2 * HIDDEN:] + (reset * h) @ w_new)
            if steps is not None:
                steps.append((t, h, keep, reset, new))
            h = states[t] = (keep * h + (1 - keep) * new) * exists[t][:, None]
        return states

    def forward(self, x: np.ndarray, exists: np.ndarray, steps: dict | None = None) -> np.ndarray:
        """Log-odds of each window; ``steps`` is filled with what the gradient needs."""
        record = {way: [] if steps is not None else None for way in ("right", "left")}
        states = np.concatenate([self._read(way, x, exists, record[way]) for way in ("right", "left")], axis=2)
        looks = np.tanh(states @ self.weights["attend"])
        scores = np.where(exists > 0, looks @ self.weights["query"], -1e9)
        shares = np.exp(scores - scores.max(axis=0))
        shares /= shares.sum(axis=0)
        pooled = (shares[:, :, None] * states).sum(axis=0)
        if steps is not None:
            steps.update(record, states=states, looks=looks, shares=shares, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradient(self, x: np.ndarray, exists: np.ndarray, error: np.ndarray, steps: dict) -> dict[str, np.ndarray]:
        """Of the summed loss by each weight; ``error`` is its derivative by the windows' log-odds."""
        w, states, looks, shares = self.weights, steps["states"], steps["looks"], steps["shares"]
        found = {"out": steps["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_shares = (d_pooled * states).sum(axis=2)
        d_scores = shares * (d_shares - (shares * d_shares).sum(axis=0))
        found["query"] = np.einsum("tb,tbk->k", d_scores, looks)
        d_looks = d_scores[:, :, None] * w["query"] * (1 - looks ** 2)
        found["attend"] = np.einsum("tbh,tbk->hk", states, d_looks)
        d_states = shares[:, :, None] * d_pooled + d_looks @ w["attend"].T
        for side, way in enumerate(("right", "left")):
            w_gates, w_new = w[f"{way}_gates"], w[f"{way}_new"]
            g_in, g_gates, g_new = (np.zeros_like(w[f"{way}_{name}"]) for name in ("in", "gates", "new"))
            d_h = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, keep, reset, new in reversed(steps[way]):
                d_h = (d_h + d_states[t][:, side * HIDDEN:(side + 1) * HIDDEN]) * exists[t][:, None]
                d_new = d_h * (1 - keep) * (1 - new ** 2)
                d_reset_h = d_new @ w_new.T
                d_gates = np.concatenate([d_h * (h - new) * keep * (1 - keep), d_reset_h * h * reset * (1 - reset)], axis=1)
                g_in += x[t].T @ np.concatenate([d_gates, d_new], axis=1)
                g_gates += h.T @ d_gates
                g_new += (reset * h).T @ d_new
                d_h = d_h * keep + d_reset_h * reset + d_gates @ w_gates.T
            found |= {f"{way}_in": g_in, f"{way}_gates": g_gates, f"{way}_new": g_new}
        return found


def highest(values: np.ndarray, texts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the windows of each text the highest value, and its place; texts without one get -inf and -1."""
    best, place = np.full(count, -np.inf), np.full(count, -1)
    order = np.lexsort((values, texts))
    last = np.flatnonzero(np.r_[texts[order][1:] != texts[order][:-1], True]) if len(order) else order
    best[texts[order[last]]], place[texts[order[last]]] = values[order[last]], order[last]
    return best, place


class Classifier:
    """Learns from texts and their labels; afterwards gives each text a probability."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, share: float, rounds: int = 12, batch: int = 128):
        self.inputs, self.network, self.share = Inputs(texts, toxic), Network(), share
        windows, first = [], 0
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE):
            x, exists, owner = cut_windows(*self.inputs(part.column("text")))
            windows.append((x, exists, owner + first))
            first += len(part)
        x, exists, owner = (np.concatenate(arrays, axis=axis) for arrays, axis in zip(zip(*windows), (1, 1, 0)))
        del windows
        moments, step, random = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.network.weights.items()}, 0, np.random.default_rng(11)
        values = x[:, :, :2].sum(axis=2).max(axis=0)
        for _ in range(rounds):
            # A toxic text has a toxic window somewhere, so its most suspicious one is learnt from; of others that one must be clean, too.
            chosen = highest(values, owner, len(texts))[1]
            chosen = random.permutation(np.r_[chosen[chosen >= 0], random.integers(0, len(owner), len(texts) // 2)])
            chosen = chosen[~toxic[owner[chosen]] | np.isin(chosen, highest(values, owner, len(texts))[1])]
            for at in range(0, len(chosen), batch):
                own = chosen[at:at + batch]
                steps: dict = {}
                logits = self.network.forward(x[:, own], exists[:, own], steps)
                error = ((_sigmoid(logits) - toxic[owner[own]]) / len(own)).astype(np.float32)
                step += 1
                for name, slope in self.network.gradient(x[:, own], exists[:, own], error, steps).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope ** 2 - square)
                    self.network.weights[name] -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            values = self._windows(x, exists)
        best = highest(values, owner, len(texts))[0]
        self.slope, self.offset = self._calibrate(best[best > -np.inf], toxic[best > -np.inf])

    def _windows(self, x: np.ndarray, exists: np.ndarray) -> np.ndarray:
        return np.concatenate([self.network.forward(x[:, i:i + 4096], exists[:, i:i + 4096]) for i in range(0, x.shape[1], 4096)] or [np.empty(0)])

    def _calibrate(self, values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
        """Logistic fit of a text's highest log-odds, with classes weighted as they occur among all labels."""
        weight = np.where(toxic, self.share / max(toxic.mean(), 1e-9), (1 - self.share) / max(1 - toxic.mean(), 1e-9))
        theta, x = np.array([1.0, 0.0]), np.c_[values, np.ones(len(values))]
        for _ in range(30):
            p = _sigmoid(x @ theta)
            slope = x.T @ (weight * (p - toxic)) + 1e-2 * (theta - [1, 0])
            theta -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
        return float(theta[0]), float(theta[1])

    def __call__(self, texts: pa.Array) -> np.ndarray:
        x, exists, owner = cut_windows(*self.inputs(texts))
        best = highest(self._windows(x, exists), owner, len(texts))[0]
        scores = np.full(len(texts), self.share)
        scores[best > -np.inf] = _sigmoid(self.slope * best[best > -np.inf] + self.offset)
        return scores


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def learn(documents: DataFrame, labels: DataFrame, held_out: int = 2, folds: int = 4, sample: int = SAMPLE) -> Classifier | None:
    """A classifier from up to ``sample`` labelled texts of each class outside the held-out fold; None without both classes."""
    known = (labels.where(F.col("toxic").isin(0, 1) & (_fold(folds) != held_out)).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .where("text is not null").orderBy("doc_id", "text").limit(2 * sample).select("text", "toxic").toArrow())
    toxic = rows.column("toxic").to_numpy() == 1
    return Classifier(rows.column("text").combine_chunks(), toxic, sizes[1] / sum(sizes.values())) if 0 < toxic.sum() < len(toxic) else None


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: int = 2, folds: int = 4, threshold: float = 0.3) -> DataFrame:
    """Per document row: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    A null text or one without words gets the share of toxic labels as its score; if the labels lack a class,
    every score is 0. Repeated rows score alike; a row without a doc_id is not held out. Only texts enter a score.
    """
    model = documents.sparkSession.sparkContext.broadcast(learn(documents, labels, held_out, folds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                scores = model.value(part.column("text")) if model.value else np.zeros(len(part))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return (documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
            .select("doc_id", F.coalesce(_fold(folds) == held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
