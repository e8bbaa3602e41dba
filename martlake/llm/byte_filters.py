"""Text quality from a small convolutional network over bytes, trained and applied in numpy.

A text is cut into chunks that overlap by one filter width less a step, so
every window of the whole text lies in a chunk.  Each filter keeps its
strongest response in a chunk; the mean and the maximum over the chunks are
combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.text_bytes import labelled_sample, utf8_bytes

WIDTH, STEP, SIZE, FILTERS = 12, 3, 6, 32
CHUNK = 480  # bytes; a multiple of STEP
AT_ONCE = 256  # chunks computed together, which bounds a task's memory
PARTS = ("embedding", "filters", "bias", "mean", "peak", "offset")


def chunk_starts(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and owning text of every chunk; an empty text has one chunk."""
    advance = CHUNK - WIDTH + STEP
    sizes = np.diff(starts)
    n = np.maximum(1, -(-(sizes - WIDTH + STEP) // advance))
    owner = np.repeat(np.arange(len(sizes)), n)
    return starts[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * advance, owner


def chunk_bytes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The chunks as rows; zero after a text's end."""
    at = begin[:, None] + np.arange(CHUNK)
    return np.where(at < end[:, None], data[np.minimum(at, len(data) - 1)] if len(data) else 0, 0).astype(np.uint8)


@dataclass
class ByteFilters:
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    mean: np.ndarray
    peak: np.ndarray
    offset: np.ndarray

    @staticmethod
    def start(rng: np.random.Generator) -> ByteFilters:
        def drawn(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)
        return ByteFilters(drawn(256, SIZE, scale=0.5), drawn(WIDTH * SIZE, FILTERS, scale=(WIDTH * SIZE) ** -0.5),
                           np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32),
                           np.ones(1, np.float32))

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        held = self.embedding[chunks].reshape(len(chunks), CHUNK * SIZE)
        return np.lib.stride_tricks.sliding_window_view(held, WIDTH * SIZE, axis=1)[:, :: STEP * SIZE]

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        return (self.windows(chunks) @ self.filters).max(axis=1)

    def probability(self, texts: pa.Array) -> np.ndarray:
        data, starts = utf8_bytes(texts)
        begin, owner = chunk_starts(starts)
        held = np.concatenate([self.pooled(chunk_bytes(data, begin[i: i + AT_ONCE], starts[1:][owner[i: i + AT_ONCE]]))
                               for i in range(0, len(begin), AT_ONCE)] or [np.zeros((0, FILTERS), np.float32)])
        return _sigmoid(self._combined(np.maximum(held + self.bias, 0), owner)[0])

    def _combined(self, h: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        if not len(owner):
            return np.zeros(0), h, h, owner
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        n = np.diff(np.append(first, len(owner)))
        mean, peak = np.add.reduceat(h, first) / n[:, None], np.maximum.reduceat(h, first)
        return mean @ self.mean + peak @ self.peak + self.offset[0], mean, peak, n

    def slopes(self, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss over the texts that the chunks belong to."""
        windows = self.windows(chunks)
        response = windows @ self.filters
        best = response.argmax(axis=1)
        h = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0] + self.bias, 0)
        z, mean, peak, n = self._combined(h, owner)
        d = ((_sigmoid(z) - labels) / len(labels)).astype(np.float32)
        at_peak = (h == peak[owner]) & (h > 0)
        dh = (d / n)[owner][:, None] * self.mean + d[owner][:, None] * self.peak * at_peak
        dh = (dh * (h > 0)).astype(np.float32)
        rows = np.arange(len(chunks))[:, None]
        chosen = windows[rows, best]  # chunk, filter, window
        d_window = dh[:, :, None] * self.filters.T[None]
        at = best[:, :, None] * STEP + np.arange(WIDTH)
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(d_embedding, chunks[rows[:, :, None], at], d_window.reshape(*d_window.shape[:2], WIDTH, SIZE))
        return {"embedding": d_embedding, "filters": np.einsum("cf,cfw->wf", dh, chosen, optimize=True),
                "bias": dh.sum(0), "mean": d @ mean, "peak": d @ peak, "offset": d.sum(keepdims=True)}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def train(texts: pa.Array, labels: np.ndarray, steps: int = 1500, texts_a_step: int = 24, rate: float = 0.004,
          seed: int = 7) -> ByteFilters:
    """Adam over random batches of whole texts; the last quarter of the steps is averaged."""
    rng = np.random.default_rng(seed)
    net = ByteFilters.start(rng)
    if not len(labels):
        return net
    data, starts = utf8_bytes(texts)
    begin, owner = chunk_starts(starts)
    first = np.searchsorted(owner, np.arange(len(labels) + 1))
    drift = {k: np.zeros_like(getattr(net, k)) for k in PARTS}
    swing = {k: np.zeros_like(getattr(net, k)) for k in PARTS}
    kept = {k: np.zeros_like(getattr(net, k), dtype=float) for k in PARTS}
    last = steps // 4
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(labels), texts_a_step)
        at = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
        place = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
        slopes = net.slopes(chunk_bytes(data, begin[at], starts[1:][owner[at]]), place, labels[chosen])
        for k in PARTS:
            g = slopes[k] + 1e-5 * getattr(net, k)
            drift[k] += 0.1 * (g - drift[k])
            swing[k] += 0.01 * (g * g - swing[k])
            move = drift[k] / (1 - 0.9**step) / (np.sqrt(swing[k] / (1 - 0.99**step)) + 1e-7)
            setattr(net, k, (getattr(net, k) - rate * (1 - 0.9 * step / steps) * move).astype(np.float32))
            if step > steps - last:
                kept[k] += getattr(net, k) / last
    return ByteFilters(**{k: kept[k].astype(np.float32) for k in PARTS})


def fit(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, max_rows: int = 5_000,
        max_chars: int = 20_000) -> ByteFilters:
    """The network for ``quality``, from at most ``max_rows`` labelled training texts of up to ``max_chars``.

    The sample is at most ``max_rows * max_chars`` characters, which the driver
    holds while it trains.  Longer texts are scored like all others.
    """
    rows = labelled_sample(docs, labels, F.col("quality"), folds, held_out, max_rows, max_chars)
    sample = rows.orderBy(F.xxhash64("text"), "label").select("text", "label").toArrow()
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score(net: ByteFilters, text: Column) -> Column:
    """The probability that a text is of good quality; null reads as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(net.probability(texts).astype(float))

    return scored(text)
