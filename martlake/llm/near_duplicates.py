"""Near duplicates by consistent weighted sampling of TF-IDF shingles, verified by weighted Jaccard similarity.

A shingle is five consecutive words (A-Z in lower case).  It weighs its number
of occurrences times the mean inverse document frequency of its words, so a
stretch of everyday words counts less than one of rare words.  Document
frequencies cover the whole corpus, in a table of fixed size.

Consistent weighted sampling picks the same shingle from two texts with the
probability of their weighted Jaccard similarity.  Texts that agree in all
samples of a band meet in its bucket.  In a bucket every text is compared with
one other, the hub, not with all: the text that shares most buckets, as the
original of many copies does.

Where a bucket's texts are not all in one class afterwards, most are variants
less alike than the limit.  Those texts are searched exactly: sorted from the
rarest shingle to the most common, two alike texts have their first common
shingle early, as all weight before it is weight they differ in.  So each text
enters the buckets of its rarest shingles only, and two texts are compared only
if the weight that both have left from there on can make them alike.  Variants
with changes of their own have too little left, and are never compared.
Equal texts are one text from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.text_bytes import lower_ascii, utf8_bytes
from martlake.session import materialize

SHINGLE = 5
BANDS, ROWS = 12, 3
WORD_BITS = 16  # size of the table of document frequencies
SPREAD = np.uint64(0x9E3779B97F4A7C15)
ODD = np.uint64(0x100000001B3)
ODD_INVERSE = np.uint64(pow(0x100000001B3, -1, 2**64))
POOL = 4096
RARITY_BITS = 20  # size of the table of shingle counts
LINKS_A_TASK = 250_000
BROADCAST_ROWS = 500_000  # ids of at most this many texts (16 bytes each) are broadcast


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(0, n - 1), base)]), dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and where each text's words start (one more entry: the end)."""
    data, starts = utf8_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    data = lower_ascii(data)
    solid = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True  # a word ends where its text ends
    begin = solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]]))
    last = solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))
    a, b = np.flatnonzero(begin), np.flatnonzero(last) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(ODD, len(data)), dtype=np.uint64)])
    return mix((sums[b] - sums[a]) * _powers(ODD_INVERSE, len(data))[a] + SPREAD * (b - a).astype(np.uint64)), np.searchsorted(a, starts)


def pieces(texts: pa.Array, most_bytes: int = 1 << 21) -> Iterator[pa.Array]:
    """The column in slices of about ``most_bytes``, at least one text each."""
    _, starts = utf8_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + most_bytes, "right")) - 1)
        yield texts.slice(at, end - at)
        at = end


def word_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by word hash, from all texts; words that share a table entry share it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(1 << WORD_BITS, np.int64), 0
        for batch in batches:
            for piece in pieces(batch.column(0)):
                words, starts = word_hashes(piece)
                place = np.repeat(np.arange(len(piece), dtype=np.int64), np.diff(starts))
                held = np.unique((place << WORD_BITS) | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64))
                seen += np.bincount(held & ((1 << WORD_BITS) - 1), minlength=1 << WORD_BITS)
                rows += len(piece)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(seen[at], rows))], ["word", "n"])

    table = texts.mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    word, n = table["word"].to_numpy(), table["n"].to_numpy()
    out = np.zeros(1 << WORD_BITS)
    out[word[word >= 0]] = n[word >= 0]
    return np.log((n[word < 0].sum() + 2) / (out + 1)).astype(np.float32)


def profile(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of one text, sorted, and their weights; a text of fewer words is one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    each = idf[(words >> np.uint64(64 - WORD_BITS)).astype(np.int64)]
    key, weight = np.zeros(n, np.uint64), np.zeros(n, np.float32)
    for k in range(width):
        key = key * SPREAD + words[k: k + n]
        weight += each[k: k + n]
    key, first, times = np.unique(mix(key), return_index=True, return_counts=True)
    return key, (weight[first] * times / width).astype(np.float32)


class Sampler:
    """Consistent samples of weighted sets; its random numbers come from fixed pools."""

    def __init__(self):
        rng = np.random.default_rng(23)
        self.r = rng.gamma(2, 1, POOL).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, POOL)).astype(np.float32)
        self.b = rng.random(POOL).astype(np.float32)
        self.seeds = rng.integers(1, 2**63, (BANDS * ROWS, 1)).astype(np.uint64)

    def bands(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One number per band."""
        picked = np.zeros(BANDS * ROWS, np.uint64)
        best = np.full(BANDS * ROWS, np.inf, np.float32)
        for a in range(0, len(keys), 4096):
            h = (keys[None, a: a + 4096] ^ self.seeds) * SPREAD
            r, log_c, b = (pool[((h >> np.uint64(s)) & np.uint64(POOL - 1)).astype(np.int32)]
                           for pool, s in ((self.r, 52), (self.log_c, 40), (self.b, 28)))
            t = np.floor(np.log(weights[None, a: a + 4096]) / r + b)
            rank = log_c - r * (t - b + 1)
            at = rank.argmin(axis=1)
            row = np.arange(len(at))
            better = rank[row, at] < best
            sample = mix(keys[a + at] + t[row, at].astype(np.int64).astype(np.uint64) * SPREAD)
            picked, best = np.where(better, sample, picked), np.where(better, rank[row, at], best)
        out = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            out = mix(out * SPREAD + picked[k::ROWS])
        return out.view(np.int64)


def band_keys(idf: np.ndarray, text: Column) -> Column:
    """The buckets of each text; none for a text without words."""

    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        sampler, out = Sampler(), []
        for piece in pieces(texts):
            words, starts = word_hashes(piece)
            out += [sampler.bands(*profile(words[a:b], idf)) if b > a else [] for a, b in zip(starts, starts[1:])]
        return pa.array(out, pa.list_(pa.int64()))

    return keys(text)


def profiles(idf: np.ndarray, text: Column) -> Column:
    """Shingles (8 bytes each) followed by their weights (4 bytes each)."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        out = []
        for piece in pieces(texts):
            words, starts = word_hashes(piece)
            out += [b"".join(x.tobytes() for x in profile(words[a:b], idf)) for a, b in zip(starts, starts[1:])]
        return pa.array(out, pa.binary())

    return packed(text)


def shingle_counts(profiles: DataFrame) -> np.ndarray:
    """How many texts hold each shingle, by its hash; shingles that share a table entry add up."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                np.add.at(seen, (unpack(packed.as_py())[0] >> np.uint64(64 - RARITY_BITS)).astype(np.int64), 1)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["entry", "n"])

    table = profiles.select("profile").mapInArrow(counted, "entry bigint, n bigint").groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << RARITY_BITS, np.int32)
    out[table["entry"].to_numpy()] = table["n"].to_numpy()
    return out


def rare_prefix(packed: bytes, counts: np.ndarray, min_similarity: float) -> tuple[np.ndarray, np.ndarray, float]:
    """The shingles of ``rarest_shingles``, the text's weight from each of them on, and the weight of the whole text."""
    keys, weights = unpack(packed)
    n = counts[(keys >> np.uint64(64 - RARITY_BITS)).astype(np.int64)]
    order = np.lexsort((keys, n))
    before = np.cumsum(weights[order], dtype=float) - weights[order]
    total = float(weights.sum(dtype=float))
    kept = (before <= (1 - min_similarity + 1e-5) * total) & (n[order] > 1)
    return keys[order[kept]], total - before[kept], total


def rarest_shingles(packed: bytes, counts: np.ndarray, min_similarity: float) -> np.ndarray:
    """Of the rarest shingles that exceed the share two alike texts may differ in, those that other texts can hold.

    The order, by count and then by hash, is the same for all texts.  If two alike texts had
    none of them in common, they would differ in more than that share.
    """
    return rare_prefix(packed, counts, min_similarity)[0]


def rare_buckets(counts: np.ndarray, profile: Column, min_similarity: float) -> Column:
    """The buckets of each text: ``left`` is its weight from the bucket's shingle on, ``share`` its part in what alike texts have in common.

    Texts of the weights x and y are alike if they have at least s / (1 + s) * (x + y) in common.
    """
    share = min_similarity / (1 + min_similarity) - 1e-5

    @F.arrow_udf("array<struct<bucket: bigint, left: double, share: double>>")
    def found(packed: pa.Array) -> pa.Array:
        parts = [rare_prefix(p.as_py(), counts, min_similarity) for p in packed]
        ends = np.cumsum([0] + [len(keys) for keys, _, _ in parts]).astype(np.int32)
        keys = np.concatenate([np.zeros(0, np.uint64)] + [keys for keys, _, _ in parts]).view(np.int64)
        left = np.concatenate([np.zeros(0)] + [left for _, left, _ in parts])
        shares = np.repeat([share * total for _, _, total in parts], np.diff(ends))
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(keys), pa.array(left), pa.array(shares, pa.float64())], ["bucket", "left", "share"]))

    return found(profile)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(packed) // 12
    return np.frombuffer(packed, np.uint64, n), np.frombuffer(packed, np.float32, n, 8 * n)


def similarity(left: bytes, right: bytes) -> float:
    """Weighted Jaccard similarity: shared weight by total weight."""
    (a, x), (b, y) = unpack(left), unpack(right)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = float(np.minimum(x[i], y[j]).sum(dtype=float))
    return shared / max(float(x.sum(dtype=float) + y.sum(dtype=float)) - shared, 1e-30)


def similarities(left: Column, right: Column) -> Column:
    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similarity(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())

    return compared(left, right)


def connect(links: DataFrame, tasks: int) -> DataFrame:
    """(node, class) for every node of ``links`` (a, b); the class is the smallest node it is connected with.

    Each round merges every node into its smallest neighbour and keeps only the
    links between merged nodes, so a chain halves and a star is gone after one
    round.  The tables are written by ``tasks``.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = materialize(both.distinct().coalesce(tasks), "links")
    classes = None
    while True:
        lowest = materialize(left.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low")).coalesce(tasks), "lowest")
        if classes is None:
            classes = lowest.select(F.col("a").alias("node"), F.col("low").alias("class"))
        else:
            classes = materialize(classes.join(lowest, classes["class"] == lowest.a, "left").select(
                "node", F.coalesce("low", "class").alias("class")).coalesce(tasks), "classes")
        of_b = lowest.select(F.col("a").alias("b"), F.col("low").alias("low_b"))
        left = materialize(left.join(lowest, "a").join(of_b, "b").where("low <> low_b").select(
            F.col("low").alias("a"), F.col("low_b").alias("b")).distinct().coalesce(tasks), "links")
        if left.isEmpty():
            return classes


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, class) after joining those that ``links`` (a, b) connect."""
    n = links.count()
    if not n:
        return classes
    merged = connect(links, 1 + n // LINKS_A_TASK).select(F.col("node").alias("class"), F.col("class").alias("joined"))
    return materialize(classes.join(merged, "class", "left").select("node", F.coalesce("joined", "class").alias("class")), "classes")


def alike(pairs: DataFrame, held: DataFrame, min_similarity: float) -> DataFrame:
    """Those ``pairs`` (a, b) of texts that are at least ``min_similarity`` alike."""
    judged = pairs.join(held.select(F.col("node").alias("a"), F.col("profile").alias("x")), "a").join(
        held.select(F.col("node").alias("b"), F.col("profile").alias("y")), "b")
    return judged.where(similarities(F.col("x"), F.col("y")) >= min_similarity).drop("x", "y")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The (node, bucket) rows of buckets with several texts; ``central`` tells how much company a text has in all.

    The text most others derive from has the most, so it makes the best hub.
    """
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = buckets.join(shared, "bucket")
    return materialize(met.join(met.groupBy("node").agg(F.sum("n").alias("central")), "node").drop("n"), "buckets")


def pairs_with_hub(member: DataFrame) -> DataFrame:
    """Every text of a bucket with the bucket's hub."""
    hubs = member.groupBy("bucket").agg(F.min(F.struct(-F.col("central"), "node")).alias("best")).select("bucket", F.col("best.node").alias("hub"))
    return member.join(hubs, "bucket").where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def pairs_across_classes(member: DataFrame) -> DataFrame:
    """The pairs of texts of different classes that can be alike, by the buckets of ``rare_buckets``.

    A bucket's largest class is not paired with itself, so many copies beside a few other texts are few pairs.
    """
    sizes = member.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    one = member.join(mixed, "bucket").where("class <> largest").alias("one")
    found = one.join(member.alias("other"), (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.class") != F.col("other.class"))
                     & (F.least("one.left", "other.left") >= F.col("one.share") + F.col("other.share")))
    sides = [F.struct(f"{side}.node", f"{side}.class") for side in ("one", "other")]
    return found.select(F.least(*sides).alias("a"), F.greatest(*sides).alias("b")).distinct().select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.class").alias("class_a"), F.col("b.class").alias("class_b"))


def near_duplicate_classes(docs: DataFrame, min_similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``class_id`` (the smallest id in its class) and ``class_size``.

    Texts of a class are connected by links of at least ``min_similarity``.
    Null and empty texts are equal to each other; texts without words match
    only equal texts.  A class without any id has a null ``class_id``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("node"))
    idf = word_weights(rows.select("text"))
    # The first row of each text stands for all; a text with very many copies is one partial row per task.
    buckets = materialize(rows.select("node", band_keys(idf, F.col("text")).alias("keys")).dropDuplicates(["node"])
                          .select("node", F.explode("keys").alias("bucket")), "buckets")
    open_ = shared_buckets(buckets)
    classes = materialize(open_.select("node", F.col("node").alias("class")).distinct(), "classes")
    needed = classes.select("node")
    if needed.count() <= BROADCAST_ROWS:
        needed = F.broadcast(needed)
    held = materialize(
        rows.join(needed, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
        .select("node", profiles(idf, F.col("text")).alias("profile")), "profiles")
    classes = merge_classes(classes, materialize(alike(pairs_with_hub(open_), held, min_similarity), "links"))
    # Where all texts of a bucket are in one class, there is no more to tell.
    member = open_.join(classes, "node")
    mixed = member.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("n")).where("low <> high AND n > 2")
    rest = materialize(held.join(member.join(mixed, "bucket", "left_semi").select("node", "class").distinct(), "node"), "profiles")
    rare = rare_buckets(shingle_counts(rest), F.col("profile"), min_similarity)
    member = materialize(rest.select("node", "class", F.inline(rare)), "buckets")
    found = alike(pairs_across_classes(member), rest, min_similarity).select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()
    classes = merge_classes(classes, materialize(found, "links"))
    member = rows.select("id", "node").join(classes, "node", "left").select("id", F.coalesce("class", "node").alias("class"))
    named = member.groupBy("class").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return member.join(named, "class").select(F.col("id").alias(id_column), "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, min_similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows with the smallest id of each class; rows without an id stay only where their class has none."""
    classes = near_duplicate_classes(docs, min_similarity, id_column, text_column)
    first = classes.where(F.col(id_column).eqNullSafe(F.col("class_id"))).select(F.col(id_column).alias("__first")).distinct()
    return docs.join(first, F.col(id_column).eqNullSafe(F.col("__first")), "left_semi")
