"""Benchmark passages in a corpus, also paraphrased, by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with document frequencies from the
whole corpus.  A randomised singular value decomposition, whose products with
the matrix Spark computes by rows, gives a latent space that holds them.
Windows of every document are projected into it and compared with all
passages, in blocks.  A window is close to a passage if it holds much of the
passage's weight, whatever else it says, or has a similar direction.  A
candidate counts as a leak if the longest common subsequence covers nearly the
whole passage, or a good part of it including its answer, the words it ends
with.  Items of a few words are leaks where they stand word for word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words: each character counts as one.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
STEP = 32  # words from one window to the next; a window has two steps
MIN_TERMS = 3  # windows with fewer of the passages' words are close to none
MIN_IDF = 0.1  # words that every document holds still count


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return WORD.findall(text if text.isascii() else UNSPACED.sub(r" \g<0> ", text))


def parts_of(words: list[str]) -> list[list[str]]:
    """The words in equal parts that are no longer than a window."""
    n = -(-len(words) // (2 * STEP))
    return [words[len(words) * k // n: len(words) * (k + 1) // n] for k in range(n)]


def common_length(a: list[str], b: list[str]) -> int:
    """The length of the longest common subsequence, one bit per word of ``a``."""
    where: dict[str, int] = {}
    for i, w in enumerate(a):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & where.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def document_counts(texts: DataFrame, vocabulary: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many texts each word of the vocabulary occurs, and the number of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(vocabulary) + 1, np.int64), 0
        known = vocabulary.keys()
        for batch in batches:
            for text in batch.column(0):
                seen[[vocabulary[w] for w in known & set(words_of(text.as_py()))]] += 1
                rows += 1
        seen[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["word", "n"])

    table = texts.mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).orderBy("word").toArrow()
    n = table["n"].to_numpy() if table.num_rows else np.zeros(len(vocabulary) + 1, np.int64)
    return n[:-1], int(n[-1])


def latent_basis(passages: DataFrame, vocabulary: dict[str, int], idf: np.ndarray, rank: int, min_words: int, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF matrix of the passages' parts (words x rank).

    Tasks multiply their rows with the current vectors and back; only sums of
    words x rank numbers leave them.
    """

    def product(vectors: np.ndarray) -> np.ndarray:
        def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(vectors)
            for batch in batches:
                for text in batch.column(0):
                    words = words_of(text.as_py())
                    for part in parts_of(words) if len(words) >= min_words else []:
                        terms, weights = vector(part, vocabulary, idf)
                        weights = weights / np.linalg.norm(weights)
                        out[terms] += weights[:, None] * (weights @ vectors[terms])
            at = np.flatnonzero(out.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(out[at]), pa.list_(pa.float64()))], ["word", "row"])

        cells = passages.mapInArrow(multiplied, "word bigint, row array<double>").select("word", F.posexplode("row").alias("k", "v"))
        sums = cells.groupBy("word", "k").agg(F.sum("v").alias("v")).toArrow()
        out = np.zeros_like(vectors)
        out[sums["word"].to_numpy(), sums["k"].to_numpy()] = sums["v"].to_numpy()
        return out

    vectors = np.random.default_rng(3).standard_normal((len(vocabulary), min(rank, len(vocabulary))))
    for _ in range(rounds):
        vectors = np.linalg.qr(product(vectors))[0]
    # The matrix restricted to this space, turned onto its singular directions.
    turn = np.linalg.eigh(vectors.T @ product(vectors))[1][:, ::-1]
    return vectors @ turn


def vector(words: list[str], vocabulary: dict[str, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a passage and their weights."""
    counts = Counter(vocabulary[w] for w in words)
    terms = np.fromiter(counts, np.int64, len(counts))
    return terms, np.fromiter(counts.values(), float, len(counts)) * idf[terms]


class Phrases:
    """Items of a few words, found where they stand word for word."""

    def __init__(self, items: list[tuple[int, list[str]]], vocabulary: dict[str, int], seen: np.ndarray):
        self.by_word: dict[int, list[tuple[int, int, list[int]]]] = {}
        for item, words in items:
            ids = [vocabulary[w] for w in words]
            rarest = min(range(len(ids)), key=lambda k: seen[ids[k]])
            self.by_word.setdefault(ids[rarest], []).append((item, rarest, ids))
        self.looked_up = np.zeros(len(vocabulary) + 1, bool)  # the last entry is for all other words
        self.looked_up[list(self.by_word)] = True

    def held(self, ids: np.ndarray) -> list[int]:
        """The items in a text, given the number of each of its words."""
        out = []
        at = np.flatnonzero(self.looked_up[ids])
        for word in np.unique(ids[at]).tolist():
            places = at[ids[at] == word]
            for item, rarest, phrase in self.by_word[word]:
                first = places - rarest
                first = first[(first >= 0) & (first + len(phrase) <= len(ids))]
                for k, w in enumerate(phrase):
                    first = first[ids[first + k] == w]
                if len(first):
                    out.append(item)
        return out


@dataclass
class Passages:
    """One block of benchmark passages in the latent space."""

    ids: list[int]
    words: list[list[str]]
    phrases: Phrases
    vocabulary: dict[str, int]
    basis: np.ndarray  # words x rank, each word's row times its idf
    latent: np.ndarray  # parts x rank, of length one each
    weight: np.ndarray  # the length each part had
    passage: np.ndarray  # the passage each part belongs to
    min_cosine: float
    min_covered: float
    min_paraphrased: float
    answer_words: int

    def candidates(self, ids: np.ndarray) -> dict[int, set[int]]:
        """Passage -> first words of the windows that are close to it."""
        known = np.flatnonzero(ids >= 0)
        step = known // STEP + 1  # the first window starts a step before the text, so all words are covered alike
        held = np.bincount(step, minlength=len(ids) // STEP + 3)
        live = np.flatnonzero(held[:-1] + held[1:] >= MIN_TERMS)
        if not len(live):
            return {}
        first = np.flatnonzero(np.diff(step, prepend=-1))
        sums = np.concatenate([np.zeros((1, self.basis.shape[1]), np.float32), np.add.reduceat(self.basis[ids[known]], first)])
        row = np.zeros(len(held), np.int64)
        row[step[first]] = np.arange(1, len(first) + 1)
        found: dict[int, set[int]] = {}
        for a in range(0, len(live), 4096):
            at = live[a: a + 4096]
            windows = sums[row[at]] + sums[row[at + 1]]
            size = np.sqrt(np.einsum("wr,wr->w", windows, windows))
            least = self.min_cosine * np.maximum(np.minimum(size[:, None], self.weight), 1e-6)
            for w, p in zip(*np.nonzero(windows @ self.latent.T >= least)):
                found.setdefault(int(self.passage[p]), set()).add((int(at[w]) - 1) * STEP)
        return found

    def leaks(self, text: str | None) -> list[dict]:
        said = words_of(text)
        get = self.vocabulary.get
        ids = np.array([get(w, -1) for w in said], np.int64)
        out = [{"item_id": i, "covered": 1.0, "answered": True} for i in self.phrases.held(ids)]
        for p, starts in (self.candidates(ids) if self.ids else {}).items():
            passage = self.words[p]
            answer = passage[-self.answer_words:]
            best, answered = 0.0, False
            for start in starts:
                near = said[max(0, start - len(passage)): start + 2 * STEP + len(passage)]
                covered = common_length(passage, near) / len(passage)
                if covered > best:
                    best, answered = covered, common_length(answer, near) == len(answer)
            if best >= self.min_covered or (best >= self.min_paraphrased and answered):
                out.append({"item_id": self.ids[p], "covered": best, "answered": answered})
        return out


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    rank: int = 256,
    block: int = 2000,
    block_chars: int = 1_000_000,
    min_cosine: float = 0.5,
    min_covered: float = 0.75,
    min_paraphrased: float = 0.6,
    answer_words: int = 4,
    min_words: int = 8,
) -> Column:
    """The leaks in a text: array of item_id, covered (share of the item's words in order) and answered.

    ``benchmark`` has item_id and text.  It is searched for in blocks of about
    ``block`` items and ``block_chars`` characters at most, so that long items do
    not fill memory; each block is compared with all of ``docs``.  Words
    that many documents hold weigh less in the search, but are never left out:
    a passage may itself be in most documents.  Items of fewer than
    ``min_words`` words must stand in the text word for word, as chance would
    match them otherwise.  Items without words or without an id are left out.
    Null and empty texts have no leaks.
    """
    texts = docs.select(text_column)
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    count, chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()
    blocks = max(-(-count // block), -(-chars // block_chars))
    found = []
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
        rows = [(r.item_id, words_of(r.text)) for r in part.orderBy("item_id", "text").toLocalIterator()]
        vocabulary = {w: n for n, w in enumerate(sorted({x for _, w in rows for x in w}))}
        if not vocabulary:
            continue
        seen, total = document_counts(texts, vocabulary)
        idf = np.maximum(np.log((total + 2) / (seen + 1)), MIN_IDF)
        phrases = Phrases([(i, w) for i, w in rows if 0 < len(w) < min_words], vocabulary, seen)
        rows = [(i, w) for i, w in rows if len(w) >= max(min_words, 1)]
        basis = latent_basis(part.select("text"), vocabulary, idf, rank, max(min_words, 1)) if rows else np.zeros((len(vocabulary), 1))
        parts = [(n, *vector(p, vocabulary, idf)) for n, (_, w) in enumerate(rows) for p in parts_of(w)]
        latent = np.array([weights @ basis[terms] for _, terms, weights in parts]).reshape(-1, basis.shape[1])
        weight = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
        passages = Passages([i for i, _ in rows], [w for _, w in rows], phrases, vocabulary, (basis * idf[:, None]).astype(np.float32),
                            (latent / weight[:, None]).astype(np.float32), weight.astype(np.float32), np.array([n for n, _, _ in parts], np.int64),
                            min_cosine, min_covered, min_paraphrased, answer_words)
        found.append(_search(passages)(F.col(text_column)))
    kind = "array<struct<item_id:bigint,covered:double,answered:boolean>>"
    return F.flatten(F.array(*found)) if found else F.array().cast(kind)


def _search(passages: Passages):
    @F.arrow_udf("array<struct<item_id:bigint,covered:double,answered:boolean>>")
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("covered", pa.float64()), ("answered", pa.bool_())]))
        return pa.array([passages.leaks(t.as_py()) for t in texts], kind)

    return search
