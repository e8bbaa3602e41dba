"""The class models against plain Python, on short texts made up for the test."""

import math
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martlake.llm import toxicity

ORDINARY = ["the cat sat on the mat", "a cat and a dog", "THE dog sat", "", "short", "ünï the mat", "on the mat the cat sat"]
TOXIC = ["the vile cat", "vile vile dog", "a vile mat"]


def plain_model(texts):
    """The probability of a byte after up to five others, by the textbook recursion over dictionaries."""
    order, d = toxicity.ORDER, toxicity.DISCOUNT
    seen = {order: Counter()}
    for text in texts:
        data = text.encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
        seen[order].update(data[i: i + order] for i in range(len(data) - order + 1))
    for n in range(order - 1, 0, -1):
        seen[n] = Counter(gram[1:] for gram in seen[n + 1])
    after = defaultdict(Counter)
    for grams in seen.values():
        for gram, count in grams.items():
            after[gram[:-1]][gram[-1]] += count

    def p(gram):
        if not gram:
            return 1 / 256
        counts = {byte: count for byte, count in after[gram[:-1]].items()}
        total = sum(counts.values())
        if not total:
            return p(gram[1:])
        return max(counts.get(gram[-1], 0) - d, 0) / total + d * len(counts) / total * p(gram[1:])

    return p


def test_evidence_equals_the_textbook_recursion(spark):
    rows = [(t, label, i % 2) for label, texts in ((0, ORDINARY), (1, TOXIC)) for i, t in enumerate(texts)]
    sample = spark.createDataFrame(rows, "text string, label int, half int")
    weights = toxicity.model_weights(toxicity.count_ngrams(sample)).toArrow()
    texts = [*ORDINARY, *TOXIC, "a vile new phrase", "zzzzzzzz", "mat"]
    for learnt, halves in toxicity.LEARNT.items():
        known = [(t, label) for t, label, half in rows if half in halves]
        all_texts, ordinary = plain_model([t for t, _ in known]), plain_model([t for t, label in known if not label])
        want = []
        for text in texts:
            data = text.lower().encode()
            grams = [data[i: i + toxicity.ORDER] for i in range(len(data) - toxicity.ORDER + 1)]
            want.append(sum(math.log(all_texts(g) / ordinary(g)) for g in grams) / max(1, len(grams)))
        got = toxicity.ClassModels(weights, learnt).evidence(pa.array(texts))
        assert got.tolist() == pytest.approx(want, abs=1e-5)


def test_scoring_holds_little_beside_the_texts(spark):
    rows = [(t, label, i % 2) for label, texts in ((0, ORDINARY), (1, TOXIC)) for i, t in enumerate(texts)]
    weights = toxicity.model_weights(toxicity.count_ngrams(spark.createDataFrame(rows, "text string, label int, half int"))).toArrow()
    models = toxicity.ClassModels(weights, "both")
    texts = pa.array(["a vile cat sat " * 1000] * 1000)  # 15 MB
    one = models.evidence(texts.slice(0, 1)).tolist()
    tracemalloc.start()
    found = models.evidence(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < texts.nbytes
    assert found.tolist() == pytest.approx(one * 1000)


def test_clashing_columns_missing_values_and_one_class(spark):
    docs = spark.createDataFrame([(i, t, 9, 9) for i, t in enumerate([*ORDINARY, *TOXIC, None])] + [(None, "x", 9, 9)],
                                 "doc_id bigint, text string, label int, half int")
    labels = docs.select("doc_id", F.col("text").contains("vile").cast("int").alias("toxic"), "label")
    for given in (labels, labels.where("toxic = 0"), labels.limit(0)):
        scores = docs.select(toxicity.fit(docs, given).score(F.col("text")).alias("s")).collect()
        assert all(0 <= r.s <= 1 for r in scores) and len(scores) == docs.count()
    assert docs.limit(0).select(toxicity.fit(docs.limit(0), labels).score(F.col("text"))).count() == 0
