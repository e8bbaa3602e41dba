"""Token log-probabilities from a log-bilinear model trained with noise-contrastive estimation.

The model predicts one of ``OUTPUTS`` outcomes from the three tokens before:
the most frequent words, or the ending a rarer word has.  Within an ending, a
word has the share its count in the training corpus gives it, so every word
of any text has a probability.

Counting, training and scoring each read the corpus once.  Tasks train their
part from a common start and Spark averages the parameters, weighted by
tokens.  Words beyond the most frequent ``LISTED`` are looked up with a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.rows import ROW_KEYS, training_row, with_row_keys
from martlake.llm.text_bytes import utf8_bytes
from martlake.session import materialize

END = "\n"  # stands for the end of a text; no word holds white space
ENDINGS, OUTPUTS, SIZE, CONTEXT = 32, 256, 16, 3
LISTED = 1 << 18
HELD = 1 << 19  # words a task counts before it passes them on
SLICE = 1 << 23  # bytes of text read at once, or one longer text
BLOCK = 1024  # tokens whose outcomes are all scored at once; they fit a processor's cache
SLOPE = 0.01  # slopes well below this one make small steps from the start
SHAPES = {"context": (OUTPUTS, SIZE), "gate": (CONTEXT, SIZE), "target": (OUTPUTS, SIZE), "bias": (OUTPUTS,)}


def slices(part: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of bounded text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(part.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < part.num_rows:
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + SLICE, "right")))
        yield part.slice(a, b - a)
        a = b


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space in a row, A-Z in lower case, and how many each text has.  Null is empty."""
    # Cast last: Arrow lowers a cast slice wrongly.
    held = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))).cast(pa.string())
    lists = pc.ascii_split_whitespace(held)
    words, empty = lists.flatten(), pc.equal(held, "").to_numpy(zero_copy_only=False)
    if empty.any():  # split into one word without characters
        words = words.filter(pc.not_equal(words, ""))
    return words, pc.list_value_length(lists).to_numpy().astype(np.int64) - empty


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def endings(words: pa.Array) -> np.ndarray:
    """:func:`ending` of every word."""
    data, starts = utf8_bytes(words)
    last = data[starts[1:] - 1].astype(np.int64)
    pairs = np.where(np.diff(starts) > 1, (data[np.maximum(starts[1:] - 2, 0)].astype(np.int64) + 1) << 8, 0) + last
    kinds, at = np.unique(pairs, return_inverse=True)
    return np.array([ending(bytes([k & 255]) if k < 256 else bytes([(k >> 8) - 1, k & 255])) for k in kinds.tolist()], np.uint8)[at]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts."""

    def merged(words: list[pa.Array], n: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
        coded = pa.concat_arrays(words).dictionary_encode()
        return coded.dictionary, np.bincount(coded.indices.to_numpy(), np.concatenate(n), len(coded.dictionary)).astype(np.int64)

    def rows(words: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([words.cast(pa.binary()), pa.array(n)], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_seen, words, n = 0, [], []
        for batch in batches:
            for part in slices(batch, 0):
                said, sizes = split_words(part.column(0))
                found = pc.value_counts(said)
                texts_seen += len(sizes)
                words.append(found.field("values"))
                n.append(found.field("counts").to_numpy())
                if sum(map(len, n)) > 2 * HELD:
                    one = merged(words, n)
                    if len(one[1]) > HELD:
                        yield rows(*one)
                        words, n = [], []
                    else:
                        words, n = [one[0]], [one[1]]
        if words:
            yield rows(*merged(words, n))
        if texts_seen:
            yield rows(pa.array([END]), np.array([texts_seen]))

    return texts.mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Net:
    """scores = (sum of gated context vectors) . target vectors + bias."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.squares = {k: np.full(v.shape, SLOPE**2, np.float32) for k, v in parts.items()}  # of each parameter's slopes

    @staticmethod
    def start(share: np.ndarray) -> Net:
        rng = np.random.default_rng(11)
        parts = {k: (rng.standard_normal(s) * 0.1).astype(np.float32) for k, s in SHAPES.items()}
        parts["gate"] += 1
        parts["bias"] = np.log(share).astype(np.float32)
        return Net(parts)

    @staticmethod
    def unpack(values: np.ndarray) -> Net:
        parts, at = {}, 0
        for k, shape in SHAPES.items():
            n = int(np.prod(shape))
            parts[k], at = values[at: at + n].reshape(shape).astype(np.float32), at + n
        return Net(parts)

    def pack(self) -> np.ndarray:
        return np.concatenate([self.parts[k].ravel() for k in SHAPES])

    def summary(self, before: np.ndarray) -> np.ndarray:
        p = self.parts
        return sum(p["context"][before[:, j]] * p["gate"][j] for j in range(CONTEXT))

    def log10(self, before: np.ndarray, now: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each outcome, in blocks of bounded size."""
        out = np.zeros(len(now))
        for a in range(0, len(now), BLOCK):
            s = self.summary(before[a: a + BLOCK]) @ self.parts["target"].T + self.parts["bias"]
            top = s.max(axis=1)
            chosen = s[np.arange(len(s)), now[a: a + BLOCK]]
            s -= top[:, None]
            out[a: a + BLOCK] = chosen - top - np.log(np.exp(s, out=s).sum(axis=1))
        return out / np.log(10)

    def learn(self, before: np.ndarray, now: np.ndarray, noise: np.ndarray, log_noise: np.ndarray, rate: float) -> None:
        """One step: tell each true outcome from noise outcomes drawn for the whole batch.

        Each parameter's step is divided by the size of its slopes so far, so no
        step is longer than ``rate`` however often an outcome occurs.
        """
        p = self.parts
        q = self.summary(before)
        expected = log_noise + np.float32(np.log(len(noise)))
        true = np.einsum("nd,nd->n", q, p["target"][now]) + (p["bias"] - expected)[now]
        false = q @ p["target"][noise].T + (p["bias"] - expected)[noise]
        d_true = 1 / (1 + np.exp(np.clip(true, -30, 30)))
        d_false = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        dq = d_true[:, None] * p["target"][now] + d_false @ p["target"][noise]
        slopes = {"target": row_sums(now, d_true[:, None] * q), "bias": np.bincount(now, d_true, OUTPUTS).astype(np.float32),
                  "context": np.zeros_like(p["context"]), "gate": np.zeros_like(p["gate"])}
        np.add.at(slopes["target"], noise, d_false.T @ q)
        np.add.at(slopes["bias"], noise, d_false.sum(axis=0))
        for j in range(CONTEXT):
            sums = row_sums(before[:, j], dq)
            slopes["gate"][j] = (sums * p["context"]).sum(axis=0)
            slopes["context"] += sums * p["gate"][j]
        for k, slope in slopes.items():
            slope /= len(now)
            self.squares[k] += slope * slope
            p[k] += rate * slope / np.sqrt(self.squares[k])


def row_sums(outcome: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rows added up by outcome."""
    order = np.argsort(outcome, kind="stable")
    held = outcome[order]
    first = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]]))
    out = np.zeros((OUTPUTS, rows.shape[1]), np.float32)
    out[held[first]] = np.add.reduceat(rows[order], first)
    return out


@dataclass
class Tokens:
    """The tokens of some texts in a row: the words of each text, then its end."""

    sizes: np.ndarray  # tokens of each text
    places: np.ndarray  # of each token among the listed words, or -1
    unlisted: pa.Array  # the words without a place, in order
    now: np.ndarray  # the outcome of each token
    before: np.ndarray  # the outcomes before it, nearest first; before a text stands an end


@dataclass
class Words:
    """The listed words with their counts, and what the outcomes need."""

    listed: pa.Array
    counts: np.ndarray  # of the listed words, then 0
    outcome: np.ndarray
    share: np.ndarray  # of each outcome among all tokens
    ending_log10: np.ndarray  # log10 of the tokens and kinds of words with each ending
    total: int
    kinds: int

    def read(self, texts: pa.Array) -> Tokens:
        words, sizes = split_words(texts)
        sizes = sizes + 1
        ends = np.cumsum(sizes) - 1
        is_word = np.ones(int(sizes.sum()), bool)
        is_word[ends] = False
        end = pc.index_in(pa.scalar(END), value_set=self.listed).as_py()
        end_outcome = ending(END.encode()) if end is None else self.outcome[end]
        found = pc.fill_null(pc.index_in(words, value_set=self.listed), -1).to_numpy()
        unlisted = words.filter(pa.array(found < 0))
        outcomes = self.outcome[found]
        outcomes[found < 0] = endings(unlisted)
        places, now = np.full(len(is_word), -1 if end is None else end, np.int32), np.full(len(is_word), end_outcome, np.uint8)
        places[is_word], now[is_word] = found, outcomes
        at = np.arange(len(now)) - np.repeat(ends + 1 - sizes, sizes)
        before = np.full((len(now), CONTEXT), end_outcome, np.uint8)
        for j in range(CONTEXT):
            before[j + 1:, j] = np.where(at[j + 1:] > j, now[: -j - 1], end_outcome)
        return Tokens(sizes, places, unlisted, now, before)


def list_words(counts: DataFrame) -> Words:
    """At most ``LISTED`` words and ``ENDINGS`` sums come to the driver."""
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    listed = counts.orderBy(F.desc("n"), "word").limit(LISTED).toArrow()
    words, n = [bytes(w) for w in listed["word"].to_pylist()], listed["n"].to_pylist()
    direct = min(len(words), OUTPUTS - ENDINGS)  # words with an outcome of their own
    outcome = np.array([*range(ENDINGS, ENDINGS + direct), *(ending(w) for w in words[direct:]), 0], np.uint8)
    tail = F.expr("crc32(CASE WHEN octet_length(word) > 2 THEN substring(word, -2, 2) ELSE word END)") % ENDINGS
    mass = np.zeros((2, ENDINGS))
    for row in counts.groupBy(tail.cast("int").alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect():
        mass[:, row.ending] = row.n, row.kinds
    for w, c in zip(words[:direct], n):
        mass[:, ending(w)] -= c, 1
    share = np.full(OUTPUTS, 1.0)
    share[:ENDINGS] += mass[0]
    share[ENDINGS: ENDINGS + direct] += n[:direct]
    return Words(listed["word"].combine_chunks().cast(pa.string()), np.array([*n, 0], float), outcome, share / share.sum(), np.log10(mass.sum(axis=0) + 1), int(total), int(kinds))


def train(texts: DataFrame, words: Words, noise_size: int = 64, batch: int = 2048, rate: float = 0.1) -> Net:
    """One pass over all texts; tasks start alike and their parameters are averaged by tokens."""
    start = Net.start(words.share)

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, rng, log_noise = Net.unpack(start.pack()), np.random.default_rng(5), np.log(words.share).astype(np.float32)
        seen = 0
        for part in batches:
            for piece in slices(part, 0):
                said = words.read(piece.column(0))
                seen += len(said.now)
                mixed = rng.permutation(len(said.now))
                for a in range(0, len(mixed), batch):
                    at = mixed[a: a + batch]
                    net.learn(said.before[at], said.now[at], rng.choice(OUTPUTS, noise_size, p=words.share), log_noise, rate)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([net.pack().astype(float)]), pa.array([seen], pa.int64())], ["part", "n"])

    parts = texts.mapInArrow(learnt, "part array<double>, n bigint").select(F.posexplode("part").alias("at", "v"), "n")
    mean = parts.groupBy("at").agg((F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("v")).orderBy("at").toArrow()
    return Net.unpack(mean["v"].to_numpy()) if mean.num_rows else start


def score(docs: DataFrame, counts: DataFrame, words: Words, net: Net, text_column: str = "text") -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to every row.

    ``base_score`` is the log10 probability under add-one word counts,
    ``score`` under the model.  A null text is empty: one end.
    """
    keyed = with_row_keys(docs, text_column=text_column)
    schema = "__row_id bigint, __row_hash bigint, word binary, times bigint, n_tokens bigint, known bigint, logs double, model double"
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    names = [x.split()[0] for x in schema.split(", ")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row with its sums, and a row for each of its words that is not listed."""
        logs = np.log10(words.counts + 1)  # the last entry, for words that are not listed, is 0
        within = np.where(words.outcome < ENDINGS, logs, 0)
        all_endings = np.concatenate([words.ending_log10, np.zeros(OUTPUTS - ENDINGS)])
        for part in batches:
            for piece in slices(part, 2):
                said = words.read(piece.column(2))
                starts = np.cumsum(said.sizes) - said.sizes
                each = net.log10(said.before, said.now) + within[said.places] - all_endings[said.now]
                sums = [np.add.reduceat(x, starts) for x in ((said.places >= 0).astype(np.int64), logs[said.places], each)]
                n = len(starts)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    [piece.column(0), piece.column(1), pa.nulls(n, pa.binary()), np.zeros(n, np.int64), said.sizes, *sums], kinds)], names)
                ends = starts + said.sizes - 1
                missing = said.places < 0
                missing[ends] = False
                coded = said.unlisted.dictionary_encode()
                rare, times = np.unique(
                    np.repeat(np.arange(n), said.sizes)[missing] * max(1, len(coded.dictionary)) + coded.indices.to_numpy(), return_counts=True)
                if len(rare):
                    text, word = np.divmod(rare, len(coded.dictionary))
                    none = np.zeros(len(rare))
                    yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(
                        [piece.column(0).take(pa.array(text)), piece.column(1).take(pa.array(text)), coded.dictionary.take(pa.array(word)), times,
                         none, none, none, none], kinds)], names)

    rows = materialize(keyed.select(*ROW_KEYS, text_column).mapInArrow(scored, schema), "token-scores")
    rare = rows.where("word IS NOT NULL").join(counts, "word").select(
        *ROW_KEYS, F.lit(0).cast("bigint").alias("n_tokens"), F.col("times").alias("known"),
        (F.col("times") * F.log10(F.col("n") + 1)).alias("logs"), (F.col("times") * F.log10(F.col("n") + 1)).alias("model"))
    # Rows that share id and text were scored once each; their sums are those of one.
    sums = rows.where("word IS NULL").select(*rare.columns).unionByName(rare).groupBy(*ROW_KEYS).agg(
        *[F.sum(c).alias(f"__{c}") for c in ("n_tokens", "known", "logs", "model")])
    copies = rows.where("word IS NULL").groupBy(*ROW_KEYS).agg(F.count(F.lit(1)).alias("__copies"))
    per = {c: F.col(f"__{c}") / F.col("__copies") for c in ("n_tokens", "known", "logs", "model")}
    below = float(np.log10(words.total + words.kinds + 1))
    return (
        keyed.drop("n_tokens", "n_known", "base_score", "score").join(sums.join(copies, ROW_KEYS), ROW_KEYS)
        .withColumns({"n_tokens": per["n_tokens"].cast("bigint"), "n_known": per["known"].cast("bigint"),
                      "base_score": per["logs"] - per["n_tokens"] * below, "score": per["model"]})
        .drop(*ROW_KEYS, *[f"__{c}" for c in ("n_tokens", "known", "logs", "model", "copies")])
    )


def score_corpus(docs: DataFrame, folds: int = 7, held_out: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learns from the training folds and scores all rows; adds ``train_tokens`` too."""
    texts = docs.where(training_row(id_column, folds, held_out)).select(text_column)
    counts = materialize(word_counts(texts), "word-counts")
    words = list_words(counts)
    net = train(texts, words)
    return score(docs, counts, words, net, text_column).withColumn("train_tokens", F.lit(words.total).cast("bigint"))
