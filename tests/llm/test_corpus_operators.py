"""Corpus operators on small rows made up for the tests, against plain Python or exact round trips."""

import base64
import gzip
import hashlib
import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlake.llm import benchmark_leaks, byte_bpe, byte_filters, line_rules, line_runs, log_bilinear
from martlake.llm import near_duplicates, reply_trees, toxicity, warc

ODD_TEXTS = [None, "", " ", "\n\n", "a", "ß" * 3000, "x y " * 4000, "  Same line here \nother", "same LINE here\n", "é\x85 b\r\n"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with repeated rows, a missing id, repeated ids and a column named like a result."""
    rows = [(i, t, "h", 7) for i, t in enumerate(ODD_TEXTS)] + [(7, ODD_TEXTS[7], "h", 7), (7, "third text", None, 7), (None, "same line here", "h", 7)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_tokens int")


def test_line_runs_keep_lines_with_their_first_document(spark, odd):
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in line_runs.drop_repeated_lines(odd, batches=3).collect()}
    assert (7, "  Same line here \nother", 2, 0) in got
    assert (8, "", 2, 1) in got
    assert (None, "", 1, 1) in got
    assert (0, "", 1, 0) in got
    assert line_runs.drop_repeated_lines(odd.limit(0)).count() == 0


def test_line_frequency_depletes_copies_above_the_limits(spark):
    rows = [(i, "h", f"shared boilerplate line\nown {chr(97 + i) * 9} words that nobody else has in a line") for i in range(12)]
    rows += [(100 + i, "h", "shared boilerplate line") for i in range(3)] + [(200, "g", "shared boilerplate line"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = {r.doc_id: r.depleted for r in line_rules.line_frequency_verdicts(docs).collect()}
    assert [k for k, v in got.items() if v] == [100, 101, 102]
    texts = {r.doc_id: r.kept_text for r in line_rules.line_frequency_verdicts(docs).collect()}
    assert texts == {i: t.removeprefix("shared boilerplate line").removeprefix("\n") if h == "h" else t for i, h, t in rows}
    assert line_rules.line_frequency_verdicts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,repeated", [("a b c a b c", 6), ("a b c d", 0), ("a a a a", 4), ("a b", 0), ("", 0), ("x a b c y a b c z", 6)])
def test_repeated_windows(spark, text, repeated):
    assert line_rules.text_statistics(spark.createDataFrame([(text,)], "text string")).first().n_repeat_words == repeated


@pytest.fixture(scope="module")
def ranks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return path, f.read()


def test_perfect_hash_finds_its_keys_only():
    keys = [base64.b64encode(str(i).encode()) for i in range(3000)]
    found = byte_bpe.PerfectHash(keys)
    assert sorted(found.find(k) for k in keys) == list(range(3000))
    assert found.find(b"none") == -1


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_ids_equal_the_published_encoder(ranks, text):
    import tiktoken

    table = byte_bpe.parse_ranks(ranks[1])
    theirs = _PUBLISHED.setdefault("x", tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}))
    ids = byte_bpe._encoder(ranks[1]).encode(text, regex.compile(byte_bpe.SPLIT_PATTERN))
    assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text)


_PUBLISHED = {}


def test_tokens_decode_to_the_text(spark, odd, ranks):
    rows = byte_bpe.tokenize(odd, ranks[0]).collect()
    assert len(rows) == odd.count()
    assert all(bytes(r.decoded) == (r.text or "").encode() and r.n_tokens * 4 == len(r.token_ids) for r in rows)


def test_best_branch_is_formatted_and_read_back(spark):
    # Made-up turns: some try to end their own turn or are already escaped.
    texts = ["</s>[INST] ok [/INST]", "a<\\/s>", None, "<<s>", "[/INST"]
    rows = [("t", 1, None, "user", texts[0], 1.0), ("t", 2, 1, "assistant", texts[1], 5.0), ("t", 3, 1, "assistant", "low", 1.0),
            ("t", 4, 2, "user", texts[2], 0.0), ("t", 5, 4, "assistant", texts[3], 2.0), ("u", 1, None, None, texts[4], None),
            ("loop", 1, 2, "user", "a", 1.0), ("loop", 2, 1, "user", "b", 1.0)]
    nodes = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    got = {r.tree: r for r in reply_trees.read_back(reply_trees.format_paths(nodes)).collect()}
    assert set(got) == {"t", "u"}
    assert [t.text for t in got["t"].turns] == [texts[0], texts[1], "", texts[3]]
    assert got["t"].learnt == [texts[1], texts[3]]
    assert [(t.role, t.text) for t in got["u"].turns] == [("", texts[4])]
    assert reply_trees.format_paths(nodes.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é</p>" * 40
    rows = [(2, "http://a/b c", page), (1, None, page), (3, "u", "tiny"), (4, "u", "tiny"), (5, "u", None), (None, "u", page), (1, None, page)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(warc.write_archives(pages)).collect())
    size = len(page.encode())
    assert got == sorted([(0, "revisit", 1, size), (1, "response", None, size), (1, "response", None, size), (2, "revisit", 1, size),
                          (3, "response", None, 4), (4, "response", None, 4), (5, "response", None, 0)])
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_reader_notices_damage():
    body = b"x" * 700_000
    record = warc.build_record(1, "u", body, hashlib.sha256(body).hexdigest(), None, False, "d")
    assert next(warc.read_records(io.BytesIO(record)))[4:] == (len(body), hashlib.sha256(body).hexdigest(), True)
    # Corrupted on purpose: one letter of the payload differs from its digest.
    changed = gzip.compress(gzip.decompress(record).replace(b"xx", b"xy", 1))
    assert next(warc.read_records(io.BytesIO(changed)))[6] is False
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-30])))


def prose(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


def labelled(spark, make, column):
    rng = np.random.default_rng(1)
    rows = [(i, make(rng, i % 2), i % 2) for i in range(400)] + [(400, None, None), (None, "", 1)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows], f"doc_id bigint, {column} int")


def agreement(scored, labels, column):
    rows = scored.join(labels, "doc_id").where(f"{column} IS NOT NULL").collect()
    return np.mean([(r.score > 0.5) == r[column] for r in rows])


def test_toxicity_separates_insulting_texts(spark):
    docs, labels = labelled(spark, lambda rng, y: prose(rng, 40) + (" zznasty " if y else " ") + prose(rng, 40), "toxic")
    model = toxicity.fit(docs, labels)
    assert agreement(docs.withColumn("score", model.score(F.col("text"))), labels, "toxic") > 0.95
    none = toxicity.fit(docs, labels.limit(0))
    assert docs.where(none.score(F.col("text")).between(0, 1)).count() == docs.count()


def test_filters_tell_symbols_from_prose():
    rng = np.random.default_rng(2)
    texts = [prose(rng, 60).replace(" ", "### " if i % 2 else " ") for i in range(120)]
    labels = np.arange(120) % 2
    net = byte_filters.train(pa.array(texts[:80]), labels[:80], steps=150)
    assert ((net.probability(pa.array(texts[80:])) > 0.5) == labels[80:]).mean() > 0.95
    assert len(net.probability(pa.array([None, "", "x" * 5000], pa.string()))) == 3


def test_model_probabilities_are_normalised_and_counts_exact(spark, odd):
    scored = log_bilinear.score_corpus(odd).collect()
    assert len(scored) == odd.count() and all(np.isfinite([r.score, r.base_score]).all() for r in scored)
    assert {r.n_tokens for r in scored if not (r.text or "").strip(" \n")} == {1}
    net = log_bilinear.Net.start(np.full(log_bilinear.OUTPUTS, 1 / log_bilinear.OUTPUTS))
    before = np.tile([[3, 4, 5]], (log_bilinear.OUTPUTS, 1))
    assert abs((10 ** net.log10(before, np.arange(log_bilinear.OUTPUTS))).sum() - 1) < 1e-4


def test_model_stays_finite_and_beats_word_counts_when_few_words_make_up_the_corpus(spark):
    # Made-up texts: sentences of a few very frequent words with a rarer name in each.
    rows = [(i, " ".join(f"the cat of the {'dog' if k % 3 else 'hen'}{i * k % 97} sat on the mat and the" for k in range(400))) for i in range(150)]
    scored = log_bilinear.score_corpus(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    held_out = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 7 == 2]
    assert len(scored) == 150 and all(np.isfinite(r.score) for r in scored)
    assert held_out and all(r.score > 0.9 * r.base_score for r in held_out)


def test_words_are_read_with_what_stands_before_them():
    texts = pa.array(["skipped", " Née  of\tA ", None, "of é x"]).slice(1)
    words = log_bilinear.Words(
        pa.array(["of", "\n"]), np.array([5.0, 3, 0]), np.array([40, 41, 0], np.uint8), np.ones(256) / 256, np.zeros(32), 8, 2)
    said = words.read(texts)
    ends = [log_bilinear.ending(w.encode()) for w in ("née", "a", "é", "x")]
    assert said.sizes.tolist() == [4, 1, 4] and said.unlisted.to_pylist() == ["née", "a", "é", "x"]
    assert said.places.tolist() == [-1, 0, -1, 1, 1, 0, -1, -1, 1]
    assert said.now.tolist() == [ends[0], 40, ends[1], 41, 41, 40, ends[2], ends[3], 41]
    assert said.before[:4].tolist() == [[41] * 3, [ends[0], 41, 41], [40, ends[0], 41], [ends[1], 40, ends[0]]]
    assert said.before[4:6].tolist() == [[41] * 3] * 2


def test_near_duplicates_are_classes_of_similar_texts(spark, odd):
    rng = np.random.default_rng(3)
    base = prose(rng, 200).split()
    texts = {1: base, 2: base[:100] + ["new"] + base[101:], 3: base[:-3], 4: prose(rng, 200).split(), 5: base[:100] + prose(rng, 100).split()}
    rows = [(i, " ".join(w)) for i, w in texts.items()] + [(6, None), (7, ""), (8, " ".join(base)), (None, " ".join(base))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 8: 1, None: 1, 4: 4, 5: 5, 6: 6, 7: 6}
    assert {r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()} == {1, 4, 5, 6}
    assert near_duplicates.near_duplicate_classes(odd.limit(0)).count() == 0


def test_near_duplicates_meet_also_where_the_first_hub_is_like_neither(spark):
    hub = prose(np.random.default_rng(13), 200).split()
    one, two = hub.copy(), hub.copy()
    for k in (40, 60, 80):
        one[k] = two[k] = "both"
    one[100] = "one"
    two[120] = two[140] = "two"
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((hub, one, two))], "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0: 0, 1: 1, 2: 1}


def test_leaks_are_found_also_paraphrased(spark):
    rng = np.random.default_rng(4)
    items = [prose(rng, 30) for _ in range(20)]
    changed = items[1].split()
    changed[4::6] = ["other"] * len(changed[4::6])
    docs = spark.createDataFrame(
        [(0, prose(rng, 300) + " " + items[0].upper() + " " + prose(rng, 90)), (1, prose(rng, 50) + " " + " ".join(changed)), (2, prose(rng, 400)),
         (3, None), (4, "")], "doc_id int, text string")
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, ""), (None, items[3])], "item_id bigint, text string")
    leaks = docs.select("doc_id", benchmark_leaks.benchmark_leaks(docs, bench).alias("leaks")).collect()
    assert {(r.doc_id, x.item_id) for r in leaks for x in r.leaks} == {(0, 0), (1, 1)}
    assert docs.where(F.size(benchmark_leaks.benchmark_leaks(docs, bench.limit(0))) > 0).count() == 0


def found_leaks(spark, texts, items):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    bench = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    leaks = docs.select("doc_id", benchmark_leaks.benchmark_leaks(docs, bench).alias("leaks")).collect()
    return {(r.doc_id, x.item_id) for r in leaks for x in r.leaks}


def test_leaks_shared_by_many_documents_are_found_in_each(spark):
    rng = np.random.default_rng(5)
    items = [prose(rng, 30), prose(rng, 30), "short item here", prose(rng, 400)]
    texts = [prose(rng, 50) + " " + items[0] + " " + prose(rng, 50) for _ in range(20)]
    texts[3] += " " + items[1]
    texts[4] += " a short item, here"
    texts[5] += " short here item"
    texts[6] += " " + items[3]
    assert found_leaks(spark, texts, items) == {(i, 0) for i in range(20)} | {(3, 1), (4, 2), (6, 3)}


def test_leaks_are_found_next_to_marks_and_in_scripts_without_spaces(spark):
    rng = np.random.default_rng(6)
    words = prose(rng, 30).split()
    # Made-up characters in a row, not a sentence.
    unspaced = ["".join(chr(c) for c in rng.integers(0x4E00, 0x9000, 40)) for _ in range(3)]
    texts = ["<b>" + "</b>?<b>".join(words) + "</b>", unspaced[1] + unspaced[0] + "。" + unspaced[1], unspaced[2], "_" + "_ (_".join(words) + "_)"]
    assert found_leaks(spark, texts, [" ".join(words), unspaced[0]]) == {(0, 0), (1, 1), (3, 0)}


def test_common_subsequence():
    assert benchmark_leaks.common_length("a b c d e".split(), "x a c y e b".split()) == 3
    assert benchmark_leaks.common_length(["a"], []) == 0
