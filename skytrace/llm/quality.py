"""Quality classifier: a convolutional network over the bytes of whole texts.

A first layer slides learned filters over every byte of a text. Their responses are
averaged over chunks of 256 bytes that overlap by half and cover the whole text. A
second layer scores each chunk, and the largest score of each unit over all chunks
feeds one logistic output, so a bad passage shows wherever it stands. The network
is plain numpy, is fitted on the driver on a bounded sample of labelled texts, and
scores texts inside the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 4  # bytes that a filter sees
BLOCK = 128  # a chunk is two neighbouring blocks
SLICE = 512 * BLOCK  # bytes convolved at a time; bounds memory only


@dataclass
class ByteNetwork:
    """Weights; ``filters`` holds each filter's weight for each byte value at each place."""

    filters: np.ndarray  # WIDTH x 256 x filters
    filter_bias: np.ndarray
    chunk: np.ndarray  # filters x units
    chunk_bias: np.ndarray
    out: np.ndarray  # units
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, filters: int = 16, units: int = 16, seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        sizes = ((WIDTH, 256, filters), (filters,), (filters, units), (units,), (units,), (1,))
        scale = (0.3, 0, 1.0, 0, 0.3, 0)
        return cls(*((rng.standard_normal(n) * s).astype(np.float32) for n, s in zip(sizes, scale)))

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.chunk, self.chunk_bias, self.out, self.out_bias]

    def respond(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at each byte; ``data`` has WIDTH - 1 more bytes at its end."""
        n = len(data) - WIDTH + 1
        r = self.filters[0][data[:n]]
        for k in range(1, WIDTH):
            r += self.filters[k][data[k : k + n]]
        r += self.filter_bias
        return np.maximum(r, 0, out=r)

    def chunks(self, text: bytes) -> np.ndarray:
        """Mean filter responses of each chunk of a text (one row of zeros if it's empty)."""
        if not text:
            return np.zeros((1, len(self.filter_bias)), np.float32)
        data = np.frombuffer(text + bytes(WIDTH - 1), np.uint8)
        sums = np.concatenate([
            np.add.reduceat(r, np.arange(0, len(r), BLOCK), axis=0)
            for a in range(0, len(text), SLICE) for r in [self.respond(data[a : min(a + SLICE, len(text)) + WIDTH - 1])]
        ])
        size = np.full((len(sums), 1), BLOCK, np.float32)
        size[-1] = len(text) - BLOCK * (len(sums) - 1)
        if len(sums) > 1:
            sums, size = sums[1:] + sums[:-1], size[1:] + size[:-1]
        return sums / size

    def score(self, text: bytes | None) -> float:
        """Probability that a text is good; null counts as empty."""
        hidden = np.maximum(self.chunks(text or b"") @ self.chunk + self.chunk_bias, 0).max(axis=0)
        return float(1 / (1 + np.exp(-float(hidden @ self.out + self.out_bias[0]))))

    def gradients(self, text: bytes, label: int) -> tuple[float, list[np.ndarray]]:
        """Loss of one text and its gradient for each weight. Only chunks that win a unit's maximum carry any."""
        means = self.chunks(text)
        hidden = np.maximum(means @ self.chunk + self.chunk_bias, 0)
        win = hidden.argmax(axis=0)
        top = hidden[win, np.arange(len(win))]
        p = 1 / (1 + np.exp(-float(top @ self.out + self.out_bias[0])))
        error = np.float32(p - label)
        back = error * self.out * (top > 0)
        grad = [np.zeros_like(w) for w in self.weights()]
        grad[2] += means[win].T * back
        grad[3] += back
        grad[4] += error * top
        grad[5] += error
        data = np.frombuffer(text + bytes(WIDTH - 1), np.uint8)
        count, each = len(self.filter_bias), np.arange(len(self.filter_bias))
        for w in np.unique(win[back != 0]) if text else []:
            a, b = w * BLOCK, min((w + 2) * BLOCK, len(text))
            r = self.respond(data[a : b + WIDTH - 1])
            d = (r > 0) * (self.chunk @ (back * (win == w)) / (b - a))
            grad[1] += d.sum(axis=0)
            for k in range(WIDTH):
                cell = data[a + k : b + k, None] * np.int64(count) + each
                grad[0][k] += np.bincount(cell.ravel(), d.ravel(), 256 * count).reshape(256, count)
        return -float(np.log(max(p if label else 1 - p, 1e-12))), grad


def fit_network(texts: list[bytes], labels: list[int], epochs: int = 8, batch: int = 16, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit a network to labelled texts with Adam; the same input gives the same weights."""
    net = ByteNetwork.fresh(seed=seed)
    rng = np.random.default_rng(seed)
    mean, var = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            total = [np.zeros_like(w) for w in net.weights()]
            for k in some:
                for t, g in zip(total, net.gradients(texts[k], labels[k])[1]):
                    t += g / len(some)
            step += 1
            now = rate * (1 - step / (steps + 1))
            for w, g, m, v in zip(net.weights(), total, mean, var):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality", key_col: str = "doc_id", per_class: int = 1500) -> ByteNetwork:
    """A network fitted on at most ``per_class`` documents of each label, picked by a hash of their key.

    ``labels`` has the key and 1 for good documents or 0 for bad ones; rows with another or
    no label are ignored. The picks are made among the labels, so no other text is moved.
    Without any labelled document the network gives all texts about one half.
    """
    rows = labels.select(F.col(f"`{key_col}`").alias("key"), F.col(f"`{label_col}`").alias("label")).where("key IS NOT NULL")
    each = [rows.where(F.col("label") == k).orderBy(F.xxhash64("key"), "key").limit(per_class) for k in (0, 1)]
    texts = docs.select(F.col(f"`{key_col}`").alias("key"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    found = texts.join(F.broadcast(each[0].union(each[1])), "key").dropDuplicates(["key"]).collect()
    found.sort(key=lambda r: r.key)
    return fit_network([bytes(r.text or b"") for r in found], [r.label for r in found])


def quality_score(spark: SparkSession, net: ByteNetwork, text: Column) -> Column:
    """Probability (double) that each whole text is good, by a fitted network."""
    sent = spark.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t) for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return score(text)
