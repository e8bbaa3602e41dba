"""Near-duplicate classes against comparing all pairs, on a large group of variants made up for the test."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martlake.llm import near_duplicates as N
from martlake.session import materialize


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    original = rng.choices(words, k=120)
    texts = [" ".join(original)] * 3
    for _ in range(150):  # variants with up to a few changed words, many of them less alike than the limit
        text = list(original)
        for _ in range(rng.randrange(8)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text))
    for i in range(0, 150, 10):  # a variant of a variant
        texts.append(texts[3 + i] + " and more")
    texts += [" ".join(rng.choices(words, k=60)) for _ in range(60)] + ["", None, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in N.near_duplicate_classes(docs).collect()}

    idf = N.word_weights(docs.select("text"))
    hashes, starts = N.word_hashes(pa.array(texts))
    packed = [b"".join(x.tobytes() for x in N.profile(hashes[a:b], idf)) for a, b in zip(starts, starts[1:])]
    root = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if (packed[i] and packed[j] and N.similarity(packed[i], packed[j]) >= 0.8) or (texts[i] or "") == (texts[j] or ""):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert got == dict(enumerate(root))


def test_variants_below_the_limit_are_compared_a_few_times_each(spark, monkeypatch):
    rng = random.Random(12)
    original = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(300):  # made-up variants of one text, three words of each changed, none as alike as the limit
        text = list(original)
        for k in rng.sample(range(5, 115, 5), 3):
            text[k] = f"new{i}x{k}"
        texts.append(" ".join(text))
    texts += [f"other{i}" for i in range(3000)]  # so that the words of the variants are not everyday words
    compared = spark.sparkContext.accumulator(0)

    def counting(left, right):
        @F.arrow_udf("double")
        def counted(a: pa.Array, b: pa.Array) -> pa.Array:
            compared.add(len(a))
            return pa.array([N.similarity(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())

        return counted(left, right)

    tables = []
    monkeypatch.setattr(N, "similarities", counting)
    monkeypatch.setattr(N, "materialize", lambda df, name: tables.append(name) or materialize(df, name))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in N.near_duplicate_classes(docs).collect()} == {i: i for i in range(3300)}
    assert 0 < compared.value < 12 * 300
    assert len(tables) < 12  # every table is a query that Spark's driver keeps the plan of


def test_alike_texts_share_a_rare_shingle():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 9, 1 << N.RARITY_BITS).astype(np.int32) + 2
    pool = rng.integers(1, 2**63, 60).astype(np.uint64)
    met = 0
    for _ in range(3000):
        keys = np.sort(rng.choice(pool, 40, replace=False))
        weights = rng.random(40).astype(np.float32) + np.float32(0.01)
        held = rng.random(40) > 0.1
        packed = [k.tobytes() + w.tobytes() for k, w in ((keys, weights), (keys[held], weights[held]))]
        if N.similarity(*packed) >= 0.8:
            met += 1
            assert np.intersect1d(*[N.rarest_shingles(p, counts, 0.8) for p in packed]).size
    assert met > 1000
