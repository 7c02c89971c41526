"""Toxicity of whole texts: a bidirectional gated recurrent network over overlapping windows of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.rows import labelled_sample, result_schema
from tidings.llm.words import BLOCK, Words, distinct, parts, slices, split_words, word_features

#: Words of a window, and how far the next one begins after it.
WINDOW, STEP = 32, 24
#: Labelled documents that the model is fitted on at most, and features that it keeps.
SAMPLE, FEATURES = 8000, 1 << 16
#: Lengths of character runs, in bytes; hidden units of a direction; inputs of a word.
RUNS, HIDDEN, INPUTS = (4, 5), 8, 3
#: Documents of doubt that a feature's counts are mixed with.
DOUBT = 4.0


@dataclass
class Evidence:
    """In how many toxic and clean sample documents each word or character run occurs."""

    key: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    rate: float

    def inputs(self, words: Words, index: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
        """A word's own log-odds, and the greatest and mean of its character runs'.

        ``label`` gives the labels of the sample documents that the words come from; their own
        share in the counts is then left out.
        """
        labels = [None] * len(parts(index)) if label is None else parts(label)
        return np.concatenate([self._inputs(words, *part) for part in zip(parts(index), labels)])

    def _inputs(self, words: Words, index: np.ndarray, label: np.ndarray | None) -> np.ndarray:
        feature, first = word_features(words, index, RUNS)
        found = np.zeros(len(feature), np.float32)
        if len(self.key):
            at = np.minimum(np.searchsorted(self.key, feature), len(self.key) - 1)
            hit = np.flatnonzero(self.key[at] == feature)
            toxic, clean = self.toxic[at[hit]].astype(np.float32), self.clean[at[hit]].astype(np.float32)
            if label is not None:
                own = np.repeat(label, np.diff(first))[hit]
                toxic, clean = toxic - (own == 1), clean - (own == 0)
            odds = (toxic + DOUBT * self.rate) / (clean + DOUBT * (1 - self.rate)) * (1 - self.rate) / self.rate
            found[hit] = np.maximum(np.log(odds), 0)
        out = np.zeros((len(index), INPUTS), np.float32)
        if len(index):
            runs = found.copy()
            runs[first[:-1]] = 0
            out[:, 0] = found[first[:-1]]
            out[:, 1] = np.maximum.reduceat(runs, first[:-1])
            out[:, 2] = np.add.reduceat(runs, first[:-1]) / np.maximum(np.diff(first) - 1, 1)
        return out


@dataclass
class Windows:
    """Inputs of many windows, of which most are 0: window i has ``value[first[i]:first[i + 1]]`` at ``cell``."""

    first: np.ndarray
    cell: np.ndarray
    value: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Windows:
        cells, inputs = table["cells"], table["inputs"]
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(cells).to_numpy())])
        return cls(first, pc.list_flatten(cells).to_numpy(), pc.list_flatten(inputs).to_numpy(), table["length"].to_numpy())

    def pick(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All inputs (step, window, input) of some windows, and which steps are words."""
        size = self.first[window + 1] - self.first[window]
        at = np.repeat(self.first[window] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        x = np.zeros((len(window), WINDOW * INPUTS), np.float32)
        x[np.repeat(np.arange(len(window)), size), self.cell[at]] = self.value[at]
        return x.reshape(-1, WINDOW, INPUTS).transpose(1, 0, 2), np.arange(WINDOW)[:, None] < self.length[window]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one in each direction, pooled by attention."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.weights = {f"{side}{name}": draw(0, 0.3, shape).astype(np.float32) for side in "fb" for name, shape in (
            ("x", (INPUTS, 3 * HIDDEN)), ("h", (HIDDEN, 3 * HIDDEN)), ("c", (3 * HIDDEN,)))}
        self.weights |= {"attend": draw(0, 0.3, 2 * HIDDEN).astype(np.float32),
                         "out": draw(0, 0.3, 2 * HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def project(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """What each word feeds into the gates, once a word however often it occurs."""
        return {side: inputs @ self.weights[side + "x"] + self.weights[side + "c"] for side in "fb"}

    def run(self, gates: dict[str, np.ndarray], word: np.ndarray, real: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Logits of windows; ``word`` (step, window) picks rows of ``gates``, ``real`` marks words."""
        steps, n, h3 = len(word), word.shape[1], HIDDEN
        states = np.zeros((steps, n, 2 * HIDDEN), np.float32)
        for k, side in enumerate("fb"):
            h, U = np.zeros((n, HIDDEN), np.float32), self.weights[side + "h"]
            for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
                x, u = gates[side][word[t]], h @ U
                zr = _sigmoid(x[:, :2 * h3] + u[:, :2 * h3])
                z, r = zr[:, :h3], zr[:, h3:]
                new = np.tanh(x[:, 2 * h3:] + r * u[:, 2 * h3:])
                after = np.where(real[t][:, None], h + z * (new - h), h)
                if tape is not None:
                    tape.append((side, t, h, z, r, new, u[:, 2 * h3:]))
                h = states[t, :, k * HIDDEN:(k + 1) * HIDDEN] = after
        score = np.where(real, states @ self.weights["attend"], -30)
        weight = np.exp(score - score.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        if tape is not None:
            tape.append((states, weight, pooled))
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, real: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy of windows ``x`` (step, window, input)."""
        steps, n, _ = x.shape
        w, tape = self.weights, []
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        word = np.arange(steps * n).reshape(steps, n)
        logit = self.run(self.project(x.reshape(steps * n, -1)), word, real, tape)
        states, weight, pooled = tape.pop()
        d = ((_sigmoid(logit) - label) / n).astype(np.float32)
        grad["out"], grad["bias"] = d @ pooled, d.sum(keepdims=True)
        d_pooled = d[:, None] * w["out"]
        d_weight = (states * d_pooled).sum(2)
        d_score = weight * (d_weight - (weight * d_weight).sum(0)) * real
        grad["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
        carry = {side: np.zeros((n, HIDDEN), np.float32) for side in "fb"}
        for side, t, h, z, r, new, u in reversed(tape):
            k = "fb".index(side) * HIDDEN
            d_after = carry[side] + d_states[t, :, k:k + HIDDEN]
            live = d_after * real[t][:, None]
            d_new = live * z * (1 - new**2)
            d_gates = np.concatenate([live * (new - h) * z * (1 - z), d_new * u * r * (1 - r), d_new], 1)
            d_hidden = np.concatenate([d_gates[:, :2 * HIDDEN], d_new * r], 1)
            grad[side + "x"] += x[t].T @ d_gates
            grad[side + "c"] += d_gates.sum(0)
            grad[side + "h"] += h.T @ d_hidden
            carry[side] = d_after - live * z + d_hidden @ w[side + "h"].T
        return grad

    def fit(self, windows: Windows, label: np.ndarray, steps: int = 1500, rate: float = 0.01) -> None:
        """Adam over shuffled batches of windows, each seen once at least."""
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second, step, rng = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0, np.random.default_rng(1)
        epochs = min(max(-(-steps * 128 // max(len(label), 1)), 1), 200)  # small samples need as many steps
        for _ in range(epochs):
            order = rng.permutation(len(label))
            for at in range(0, len(order), 128):
                pick, step = order[at:at + 128], step + 1
                for k, g in self.gradients(*windows.pick(pick), label[pick]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document and first word of each window; every word is in one at least, an empty text in an empty one."""
    counts = words.counts()
    number = np.maximum(-(-(counts - (WINDOW - STEP)) // STEP), 1)
    doc = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
    return doc, words.first[doc] + nth * STEP


def _layout(words: Words, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = start + np.arange(WINDOW)[:, None]
    real = at < words.first[doc + 1]
    return np.where(real, at, 0), real


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=BLOCK // 2):  # the features take some 50 times a text's bytes
        words = split_words(batch.column("text"))
        index, inverse = distinct(words)
        pair = np.unique(words.documents() * len(index) + inverse)  # a word counts once a document
        doc, word = pair // max(len(index), 1), pair % max(len(index), 1)
        feature, first = word_features(words, index, RUNS)
        known, feature = np.unique(feature, return_inverse=True)
        width = np.diff(first)[word]
        each = np.repeat(first[word] - (np.cumsum(width) - width), width) + np.arange(width.sum())
        seen = np.unique(np.repeat(doc, width) * len(known) + feature[each])
        toxic = batch.column("toxic").to_numpy()[seen // max(len(known), 1)]
        feature = seen % max(len(known), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(known.view(np.int64)), pa.array(np.bincount(feature[toxic == 1], minlength=len(known))),
             pa.array(np.bincount(feature[toxic == 0], minlength=len(known)))], ["feature", "toxic", "clean"])


def _training_windows(evidence: Evidence):
    """All windows of clean sample documents, and of each toxic one that with the strongest evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, toxic = split_words(batch.column("text")), batch.column("toxic").to_numpy()
            inputs = evidence.inputs(words, np.arange(len(words.key)), toxic[words.documents()])
            doc, start = _windows(words)
            at, real = _layout(words, doc, start)
            x = inputs[at] * real[:, :, None] if len(inputs) else np.zeros((*at.shape, INPUTS), np.float32)
            strength = x.sum((0, 2))
            best = np.lexsort((-strength, doc))[np.searchsorted(doc, np.arange(len(toxic)))]
            pick = np.concatenate([best[toxic == 1], np.flatnonzero(toxic[doc] == 0)])
            flat = x[:, pick].transpose(1, 0, 2).reshape(len(pick), WINDOW * INPUTS)
            window, cell = np.nonzero(flat)
            begin = np.searchsorted(window, np.arange(len(pick) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(begin, cell.astype(np.int16)), pa.ListArray.from_arrays(begin, flat[window, cell]),
                 pa.array(real[:, pick].sum(0).astype(np.int32)), pa.array(toxic[doc[pick]].astype(np.int32))],
                ["cells", "inputs", "length", "toxic"])

    return run


def train(docs: DataFrame, labels: DataFrame) -> tuple[Evidence, Network]:
    """Fit on at most ``SAMPLE`` of the ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    Spark counts the features and cuts the windows; only the strongest features and the windows'
    few inputs other than 0 reach the driver, where the small network is trained.
    """
    sample = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int")), SAMPLE).withColumnRenamed("label", "toxic")
    totals = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    rate = (totals["toxic"] or 0) / max(totals["n"], 1)
    rate = min(max(rate, 1e-3), 1 - 1e-3)
    counts = sample.mapInArrow(_feature_counts, "feature long, toxic long, clean long").groupBy("feature") \
                   .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = (F.col("toxic") + DOUBT * rate) / (F.col("clean") + DOUBT * (1 - rate)) * ((1 - rate) / rate)
    kept = counts.where((F.col("toxic") > 1) & (odds > 1.5)).orderBy((F.col("toxic") * F.log(odds)).desc(), "feature") \
                 .limit(FEATURES).toPandas()
    key = kept["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(key)
    evidence = Evidence(key[order], kept["toxic"].to_numpy(np.int64)[order], kept["clean"].to_numpy(np.int64)[order], rate)
    windows = sample.mapInArrow(_training_windows(evidence),
                                "cells array<short>, inputs array<float>, length int, toxic int").toArrow()
    network = Network()
    if len(windows):
        network.fit(Windows.of(windows), windows["toxic"].to_numpy().astype(np.float32))
    return evidence, network


def score_toxicity(docs: DataFrame, model: tuple[Evidence, Network]) -> DataFrame:
    """Score each whole text: the greatest toxicity of all its overlapping windows, 0 to 1.

    Only the text is looked at.  A null text and one without words are scored as an empty
    window.  Repeated rows are scored each; an empty table gives no rows.
    Returns doc_id (of any type, even a struct of the whole row), score, predicted (1 if the score
    is a half or more).
    """
    evidence, network = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            index, inverse = distinct(words)
            gates = network.project(np.concatenate([evidence.inputs(words, index), np.zeros((1, INPUTS), np.float32)]))
            doc, start = _windows(words)
            inverse = np.append(inverse, len(index))
            logits = []
            for k in range(0, len(doc), 4096):
                at, real = _layout(words, doc[k:k + 4096], start[k:k + 4096])
                logits.append(network.run(gates, inverse[at], real))
            best = np.maximum.reduceat(np.concatenate(logits), np.searchsorted(doc, np.arange(batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_sigmoid(best.astype(np.float64)))],
                                             ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, result_schema(rows, "doc_id", "score double")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
