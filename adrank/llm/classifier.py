"""A quality classifier for texts: a convolutional network over bytes, in numpy.

Filters of a few bytes slide over overlapping chunks that cover the whole text. Each chunk keeps
its strongest response to each filter; the strongest and the mean of these over all chunks are
combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, FILTERS, CHUNK = 5, 16, 256
#: Chunks whose responses are held at once.
HELD = 64


def chunks(text: str | None) -> np.ndarray:
    """Rows of CHUNK bytes; each starts with the last WIDTH - 1 bytes of the one before."""
    data, step = (text or "").encode(), CHUNK - WIDTH + 1
    rows = max(1, -(-(len(data) - WIDTH + 1) // step))
    padded = np.zeros(rows * step + WIDTH - 1, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class Network:
    filters: np.ndarray  # WIDTH x 256 x FILTERS
    weights: np.ndarray  # the strongest responses', then the means'
    bias: float

    def strongest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's strongest response to each filter, and where it is."""
        step = CHUNK - WIDTH + 1
        out = self.filters[0][rows[:, :step]]
        for k in range(1, WIDTH):
            out += self.filters[k][rows[:, k : k + step]]
        at = out.argmax(axis=1)
        return np.take_along_axis(out, at[:, None], axis=1)[:, 0], at

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``strongest`` of all chunks, squashed, with HELD of them at work at once."""
        found, at = zip(*(self.strongest(rows[k : k + HELD]) for k in range(0, len(rows), HELD)))
        return np.tanh(np.concatenate(found)), np.concatenate(at)

    def score(self, text: str | None) -> float:
        found, _ = self.responses(chunks(text))
        features = np.concatenate([found.max(axis=0), found.mean(axis=0)])
        return float(1 / (1 + np.exp(-(features @ self.weights + self.bias))))


def fit(texts: list[str | None], labels: list[int], steps: int = 1000, batch: int = 16, rate: float = 0.01, seed: int = 42) -> Network:
    """Adam on the log loss of ``steps`` batches. Without two different labels the scores are all the same."""
    draw = np.random.default_rng(seed)
    net = Network(
        draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), draw.normal(0, 0.1, 2 * FILTERS), 0.0
    )
    if len(set(labels)) < 2:
        return Network(net.filters, np.zeros(2 * FILTERS), 4.0 * (2 * labels[0] - 1) if labels else 0.0)
    size = [net.filters.size, net.weights.size, 1]
    first, second = np.zeros(sum(size)), np.zeros(sum(size))
    for step in range(1, steps + 1):
        change = np.zeros_like(net.filters)
        change_weights, change_bias = np.zeros(2 * FILTERS), 0.0
        for i in draw.integers(len(texts), size=batch):
            rows = chunks(texts[i])
            found, at = net.responses(rows)
            top = found.argmax(axis=0)
            features = np.concatenate([found.max(axis=0), found.mean(axis=0)])
            off = (1 / (1 + np.exp(-(features @ net.weights + net.bias))) - labels[i]) / batch
            change_weights += off * features
            change_bias += off
            back = np.repeat(net.weights[None, FILTERS:] / len(rows), len(rows), axis=0)
            back[top, np.arange(FILTERS)] += net.weights[:FILTERS]
            back *= off * (1 - found**2)
            for k in range(WIDTH):
                np.add.at(change[k], (np.take_along_axis(rows, at + k, axis=1), np.arange(FILTERS)[None]), back)
        slope = np.concatenate([change.ravel(), change_weights, [change_bias]])
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        net.filters -= move[: size[0]].reshape(net.filters.shape).astype(np.float32)
        net.weights -= move[size[0] : -1]
        net.bias -= move[-1]
    return net


def quality(text: Column, net: Network) -> Column:
    """The network's probability for a text column; null and empty texts have a score too."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([net.score(t.as_py()) for t in texts], pa.float64())

    return scored(text)


def fitted(docs: DataFrame, labels: DataFrame, most: int = 4000, most_bytes: int = 1 << 28) -> Network:
    """A network fitted to ``docs (doc_id, text)`` with ``labels (doc_id, label)``.

    It learns from whole texts: those of ``most`` labelled documents, whose ids have the smallest
    hashes. They come to the driver in that order, and a text that would bring them over
    ``most_bytes`` is passed over.
    """
    draw = F.xxhash64("doc_id")
    some = labels.dropna().orderBy(draw, "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").orderBy(draw, "doc_id", "text")
    held, learned = 0, []
    for row in rows.toLocalIterator():
        size = len((row.text or "").encode())
        if held + size <= most_bytes:
            held += size
            learned.append((row.doc_id, row.text or "", int(row.label)))
    learned.sort()
    return fit([text for _, text, _ in learned], [label for *_, label in learned])
