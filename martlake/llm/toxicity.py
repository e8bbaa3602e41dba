"""Toxicity from two Kneser-Ney models over bytes: one of toxic texts, one of ordinary texts.

A text's evidence is the difference of its log-likelihoods under both models,
divided by its length.  The toxic model adds its own n-gram counts to the
counts both classes share, so an expression that toxic texts hold too rarely
to judge is about as likely under either model, while one that ordinary texts
lack stands out.  Byte n-grams also catch inflected forms of a word.  Spark
counts the n-grams and works out all probabilities; what reaches the tasks is
one number for each n-gram and context of the sample.
A logistic curve, fitted to texts the models had not seen, turns the evidence
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.text_bytes import labelled_sample, lower_ascii, utf8_bytes
from martlake.session import materialize

ORDER = 6
DISCOUNT = 0.75
SLICE = 1 << 17  # positions scored at once: what a task holds beside its texts and the models
SPREAD = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 21


def ngrams(data: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram that starts at each byte, packed into one number."""
    keys = np.zeros(max(0, len(data) - order + 1), np.uint64)
    for k in range(order):
        keys = (keys << np.uint64(8)) | data[k: len(keys) + k]
    return keys


def low_bytes(keys: np.ndarray, n: int) -> np.ndarray:
    return keys & np.uint64((1 << (8 * n)) - 1)


@dataclass
class Level:
    """One order of both models: log ratio of each n-gram, and of the backoff weight of each context."""

    ngrams: np.ndarray
    ratio: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class ClassModels:
    """The log ratio of both models for every n-gram, resolved by backing off where it is unseen."""

    def __init__(self, weights: pa.Table, column: str):
        known = weights.filter(pc.is_valid(weights[column]))
        order, is_context = known["order"].to_numpy(), known["is_context"].to_numpy()
        keys, values = known["key"].to_numpy().astype(np.uint64), known[column].to_numpy()

        def sorted_part(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.flatnonzero(chosen)
            at = at[np.argsort(keys[at])]
            return keys[at], values[at]

        self.levels = [
            Level(*sorted_part((order == n) & ~is_context), *sorted_part((order == n) & is_context)) for n in range(1, ORDER + 1)]
        self.slots: np.ndarray | None = None

    def __getstate__(self) -> list[Level]:
        return self.levels  # only tasks need the index; they build it themselves

    def __setstate__(self, levels: list[Level]) -> None:
        self.levels, self.slots = levels, None

    def _index(self) -> None:
        """Most n-grams of a text are found here in one step; the rest are searched for."""
        top = self.levels[-1]
        self.slots = np.full(1 << TABLE_BITS, np.uint64(2**64 - 1))
        self.values = np.zeros(1 << TABLE_BITS, np.float32)
        at = self._slot(top.ngrams)
        self.slots[at] = top.ngrams
        self.values[at] = top.ratio
        taken = self.slots[at] == top.ngrams
        self.values[at[taken]] = top.ratio[taken]

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * SPREAD) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def ratios(self, keys: np.ndarray) -> np.ndarray:
        if self.slots is None:
            self._index()
        slot = self._slot(keys)
        found = self.slots[slot] == keys
        out = np.where(found, self.values[slot], np.float32(0))
        open_ = np.flatnonzero(~found)
        rest = keys[open_]
        for n in range(ORDER, 0, -1):
            level = self.levels[n - 1]
            grams = low_bytes(rest, n)
            at = np.minimum(np.searchsorted(level.ngrams, grams), len(level.ngrams) - 1)
            hit = level.ngrams[at] == grams
            out[open_[hit]] += level.ratio[at[hit]]
            open_, rest, grams = open_[~hit], rest[~hit], grams[~hit]
            context = grams >> np.uint64(8)
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            out[open_] += np.where(level.contexts[at] == context, level.backoff[at], 0)
        return out

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The mean log ratio of each text's n-grams; 0 for texts shorter than one."""
        data, starts = utf8_bytes(texts)
        sums = np.zeros(len(texts))
        ends = np.maximum(starts[1:] - (ORDER - 1), starts[:-1])  # no n-gram reaches into the next text
        for a in range(0, len(data) - ORDER + 1, SLICE):
            part = np.concatenate([[0.0], np.cumsum(self.ratios(ngrams(lower_ascii(data[a: a + SLICE + ORDER - 1]))), dtype=float)])
            first, last = np.searchsorted(ends, a, "right"), np.searchsorted(starts[:-1], a + len(part) - 1, "left")
            inside = slice(first, last)
            sums[inside] += part[np.clip(ends[inside] - a, 0, len(part) - 1)] - part[np.clip(starts[:-1][inside] - a, 0, len(part) - 1)]
        return sums / np.maximum(ends - starts[:-1], 1)


def count_ngrams(sample: DataFrame) -> DataFrame:
    """Occurrences of every n-gram in toxic and in ordinary texts, per half of the sample."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, half = batch.column("label").to_numpy(), batch.column("half").to_numpy()
            for group in {*zip(label.tolist(), half.tolist())}:
                rows = batch.column("text").filter(pa.array((label == group[0]) & (half == group[1])))
                found = []
                for at in range(0, len(rows), 256):
                    data, starts = utf8_bytes(rows.slice(at, 256))
                    keys = ngrams(lower_ascii(data))
                    inside = np.ones(len(keys), bool)
                    for k in range(1, ORDER):
                        inside[np.clip(starts[1:-1] - k, 0, max(0, len(keys) - 1))[starts[1:-1] - k < len(keys)]] = False
                    found.append(np.unique(keys[inside], return_counts=True))
                keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in found]), len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.astype(np.int64)), pa.array(n * group[0]), pa.array(n * (1 - group[0])),
                     pa.array(np.full(len(keys), group[1], np.int32))], ["ngram", "toxic", "ordinary", "half"])

    counts = sample.mapInArrow(counted, "ngram bigint, toxic bigint, ordinary bigint, half int")
    halves = [F.sum(F.when(F.col("half") == h, F.col(c)).otherwise(0)).alias(f"{c}_{h}") for h in (0, 1) for c in ("toxic", "ordinary")]
    return materialize(counts.groupBy("ngram").agg(*halves), "ngrams")


# Which halves of the sample a model learns from: the texts of each half are judged by the other, new texts by both.
LEARNT = {"half_0": (1,), "half_1": (0,), "both": (0, 1)}
MODELS = ("toxic", "ordinary")


def model_weights(counts: DataFrame) -> DataFrame:
    """The log ratio of the toxic to the ordinary model for each n-gram of every order, and of their backoff weights for each context.

    Below the highest order an n-gram counts by the number of different bytes
    seen before it.  Every order is discounted and filled up from the one
    below, the lowest from equal chances.  Columns are ``order``, ``is_context``,
    ``key`` and one for each entry of ``LEARNT``, null where it lacks the n-gram.
    """
    names = [f"{model}_{learnt}" for learnt in LEARNT for model in MODELS]

    def seen(learnt: str, model: str) -> Column:
        shared = [F.col(f"ordinary_{h}") for h in LEARNT[learnt]]
        own = [F.col(f"toxic_{h}") for h in LEARNT[learnt]] if model == "toxic" else []
        return sum(own, sum(shared, F.lit(0)))

    grams = {ORDER: counts.select(F.col("ngram").alias("key"), *[
        seen(learnt, model).alias(f"{model}_{learnt}") for learnt in LEARNT for model in MODELS])}
    for n in range(ORDER - 1, 0, -1):
        low = F.col("key").bitwiseAND(F.lit((1 << 8 * n) - 1)).alias("key")
        grams[n] = materialize(grams[n + 1].groupBy(low).agg(*[F.count_if(F.col(c) > 0).alias(c) for c in names]), "ngrams")

    context = F.shiftright("key", 8)
    same_context = Window.partitionBy(context)  # at most 256 n-grams
    below, found = None, []
    for n in range(1, ORDER + 1):
        level = grams[n].withColumns(
            {f"total_{c}": F.sum(c).over(same_context) for c in names}
            | {f"kinds_{c}": F.count_if(F.col(c) > 0).over(same_context) for c in names})
        if below is not None:
            suffix = F.col("key").bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1))
            level = level.join(below, suffix == F.col("below"))
        weight = {c: F.when(F.col(f"total_{c}") > 0, DISCOUNT * F.col(f"kinds_{c}") / F.col(f"total_{c}")).otherwise(1.0) for c in names}
        level = level.withColumns({f"w_{c}": w for c, w in weight.items()}).withColumns({
            f"p_{c}": F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(f"total_{c}", F.lit(1))
            + F.col(f"w_{c}") * (F.lit(1 / 256) if below is None else F.col(f"below_{c}")) for c in names})
        level = materialize(level.select("key", *names, *[f"{x}_{c}" for x in "pw" for c in names]), "ngram-level")
        below = level.select(F.col("key").alias("below"), *[F.col(f"p_{c}").alias(f"below_{c}") for c in names])

        def ratio(part: str, learnt: str) -> Column:
            return F.log(F.col(f"{part}_toxic_{learnt}") / F.col(f"{part}_ordinary_{learnt}")).cast("float").alias(learnt)

        found.append(level.select(F.lit(n).alias("order"), F.lit(False).alias("is_context"), "key", *[
            F.when(F.col(f"toxic_{learnt}") > 0, ratio("p", learnt)).alias(learnt) for learnt in LEARNT]))
        found.append(level.select(F.lit(n).alias("order"), F.lit(True).alias("is_context"), context.alias("key"), *[
            ratio("w", learnt) for learnt in LEARNT]).distinct())
    return reduce(DataFrame.unionByName, found)


def fit_curve(evidence: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton steps, both classes weighing the same."""
    if len(set(labels.tolist())) < 2:
        return 0.0, -2.0 if not labels.any() else 2.0
    scale = evidence.std() or 1.0
    x = np.stack([evidence / scale, np.ones(len(evidence))], 1)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    w = np.zeros(2)
    ridge = np.diag([1e-3 * len(labels), 1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (labels - p)) - ridge @ w
        w += np.linalg.solve((x.T * (weight * np.maximum(p * (1 - p), 1e-6))) @ x + ridge, slope)
        w = np.clip(w, -60, 60)
    return float(w[0] / scale), float(w[1])


@dataclass
class ToxicityModel:
    models: ClassModels | None
    slope: float
    offset: float

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic; null reads as empty."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            z = self.models.evidence(texts) if self.models else np.zeros(len(texts))
            return pa.array(1 / (1 + np.exp(-np.clip(self.slope * z + self.offset, -500, 500))))

        return scored(text)


def fit(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, max_rows: int = 20_000) -> ToxicityModel:
    """Both models from at most ``max_rows`` labelled rows (``doc_id``, ``toxic``) of the training folds.

    The curve is fitted to each half of the sample as models of the other half
    see it.  Rows without an id or a label are not learnt from, missing texts
    read as empty, and a document labelled twice is toxic if any label says
    so.  Without labelled texts of both classes every text scores the same.
    """
    sample = labelled_sample(docs, labels, F.col("toxic"), folds, held_out, max_rows)
    counts = count_ngrams(sample)
    toxic, ordinary = (F.sum(F.col(f"{c}_0") + F.col(f"{c}_1")) for c in ("toxic", "ordinary"))
    if not all(counts.agg(toxic, ordinary).first()):
        return ToxicityModel(None, 0.0, -2.0)
    # As many rows as the sample has n-grams, so max_rows bounds them.
    weights = model_weights(counts).toArrow()
    by_half = [ClassModels(weights, "half_0"), ClassModels(weights, "half_1")]

    @F.arrow_udf("double")
    def unseen(texts: pa.Array, half: pa.Array) -> pa.Array:
        half, out = half.to_numpy(), np.zeros(len(texts))
        for h, models in enumerate(by_half):
            if len(models.levels[-1].ngrams):
                out[half == h] = models.evidence(texts.filter(pa.array(half == h)))
        return pa.array(out)

    # At most max_rows pairs of numbers.
    judged = sample.select(unseen("text", "half").alias("z"), "label").toArrow()
    slope, offset = fit_curve(judged["z"].to_numpy(), judged["label"].to_numpy())
    return ToxicityModel(ClassModels(weights, "both"), slope, offset)
