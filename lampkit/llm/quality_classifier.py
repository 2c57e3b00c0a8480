"""Text quality from a byte-level convolutional network in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Filters over four bytes
slide over each chunk, and the strongest answer of each filter in a chunk counts. The mean and the
maximum of these answers over the chunks are combined into one probability, so a long text may have
any number of chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampkit.llm.words import text_column

WIDTH = 4
FILTERS = 16
CHUNK = 512
STEP = 448
#: Documents of each label that the network learns from; bounds what the driver gathers and computes.
SAMPLE = 800
EPOCHS = 8
BATCH = 32
RATE = 0.01


@dataclass
class Network:
    """Filters (position, byte, filter), their thresholds, and the weights of means, maxima and a constant."""

    filters: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, chunks: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        first = (self.filters[0][:, None] + self.filters[1][None]).reshape(-1, FILTERS)
        second = (self.filters[2][:, None] + self.filters[3][None]).reshape(-1, FILTERS)
        pairs = chunks[:, :-1].astype(np.int32) * 256 + chunks[:, 1:]
        answers = np.empty((len(chunks), FILTERS), np.float32)
        for i in range(0, len(chunks), 32):  # small blocks stay in the processor's cache
            p = pairs[i:i + 32]
            answers[i:i + 32] = (first.take(p[:, :-2], 0) + second.take(p[:, 2:], 0)).max(1)
        return _sigmoid(_features(np.maximum(answers + self.thresholds, 0), firsts) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(answers: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    counts = np.diff(np.append(firsts, len(answers)))[:, None]
    means = np.add.reduceat(answers, firsts) / counts
    return np.hstack([means, np.maximum.reduceat(answers, firsts), np.ones((len(firsts), 1), np.float32)])


def cut_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts, padded with zeros, and the first chunk of each; an empty text has one."""
    counts = np.array([max(1, -(-(len(t) - CHUNK + STEP) // STEP)) for t in texts])
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    chunks = np.zeros((counts.sum(), CHUNK), np.uint8)
    for text, first, n in zip(texts, firsts, counts, strict=True):
        padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
        padded[:len(text)] = np.frombuffer(text, np.uint8)
        chunks[first:first + n] = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]
    return chunks, firsts


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> Network:
    """Learn a network by gradient steps on the log loss (Adam); both labels weigh the same."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.1, 2 * FILTERS + 1).astype(np.float32))
    share = labels.mean() if len(labels) else 0.5
    if not len(labels) or not 0 < share < 1:  # nothing to tell apart
        net.weights[:] = 0
        net.weights[-1] = 4 * share - 2
        return net
    parts = [net.filters, net.thresholds, net.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            chunks, firsts = cut_chunks([texts[i] for i in batch])
            best = np.empty((len(chunks), FILTERS), np.int64)
            answers = np.empty((len(chunks), FILTERS), np.float32)
            for i in range(0, len(chunks), 32):
                part = chunks[i:i + 32]
                found = sum(net.filters[k].take(part[:, k:CHUNK - WIDTH + 1 + k], 0) for k in range(WIDTH))
                best[i:i + 32] = found.argmax(1)
                answers[i:i + 32] = np.take_along_axis(found, best[i:i + 32, None], 1)[:, 0]
            answers = np.maximum(answers + net.thresholds, 0)
            features = _features(answers, firsts)
            y = labels[batch]
            error = (_sigmoid(features @ net.weights) - y) * np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(batch)
            text_of = np.repeat(np.arange(len(batch)), np.diff(np.append(firsts, len(chunks))))
            counts = np.bincount(text_of)[text_of][:, None]
            is_top = answers == features[text_of, FILTERS:2 * FILTERS]
            back = error[text_of][:, None] * (net.weights[:FILTERS] / counts + net.weights[FILTERS:-1] * is_top) * (answers > 0)
            slopes = [np.zeros_like(net.filters), back.sum(0), error @ features]
            rows, filters = np.arange(len(chunks))[:, None], np.arange(FILTERS)[None]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (chunks[rows, best + k], filters), back)
            step += 1
            for p, (m, v), g in zip(parts, moments, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> Network:
    """Fit a network to at most ``SAMPLE`` labelled documents of each label, drawn by a hash of the id.

    Rows without id, text or label are left out; repeated ids count once. Without any labelled document all
    texts score 0.5.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["id"])
    chosen = [known.filter(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for y in (0, 1)]
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna()
            .join(F.broadcast(chosen[0].union(chosen[1])), "id").select("id", "label", "text").collect())
    first = {r.id: r for r in sorted(rows, key=lambda r: (r.id, r.text), reverse=True)}
    rows = [first[i] for i in sorted(first)]
    return fit([r.text.encode() for r in rows], np.array([r.label for r in rows], np.float32))


def quality(text: Column, network: Network) -> Column:
    """Probability of label 1 for each text; a null text is scored as an empty one."""
    def score(texts: pa.Array) -> pa.Array:
        found = network.probabilities(*cut_chunks([t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts])) if len(texts) else []
        return pa.array(np.asarray(found, np.float64))

    return text_column(score, "double")(text)
