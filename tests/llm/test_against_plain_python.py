"""Corpus jobs over whole tables against plain Python that works row by row."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from martlake.llm import benchmark_leaks, line_rules, queries

SPACE = " \t\n\x0b\x0c\r"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def table(folder, name, *columns):
    return pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def repeat_words(words):
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    return len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)})


def text_counts(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeat_words(words))


@pytest.mark.parametrize("which", ["small", "dirty"])
def test_word_line_and_repetition_counts(request, spark, which):
    folder = request.getfixturevalue(which)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter(tuple(r) for r in queries.line_frequency(spark, folder).select("doc_id", *names, "base_failed").collect())
    want = Counter()
    for r in table(folder, "documents", "doc_id", "text"):
        n = text_counts(r["text"])
        want[r["doc_id"], *n, n[0] < 50 or 100 * n[4] > 50 * n[0]] += 1
    assert got == want


def test_windows_of_a_long_text_are_told_apart_by_their_words(spark, monkeypatch):
    words = [str(i) for i in range(3000)] + ["a", "b", "c", "a", "b", "c"]
    docs = spark.createDataFrame([(" ".join(words),)], "text string")
    hashed = line_rules.F.xxhash64
    # All windows get one of 4096 hashes, as if hardly any bits were left for them.
    monkeypatch.setattr(line_rules.F, "xxhash64", lambda *c: line_rules.F.shiftleft(line_rules.F.pmod(hashed(*c), line_rules.F.lit(4096)), 41))
    assert line_rules.text_statistics(docs).first().n_repeat_words == repeat_words(words) == 6


def test_lines_stay_with_their_first_document(spark, dirty):
    docs = [(r["doc_id"], r["text"] or "") for r in table(dirty, "documents", "doc_id", "text")]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def key(line):
        return line.strip(SPACE).translate(lower)

    owner = {}
    for doc, text in docs:
        for line in text.split("\n"):
            owner[key(line)] = min(doc, owner.get(key(line), doc))
    want = Counter()
    for doc, text in docs:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == doc]
        want[doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))] += 1
    assert Counter(map(tuple, queries.repeated_lines(spark, dirty).collect())) == want


def test_conversations_keep_their_turns_and_trained_text(spark, dirty):
    conversations = {}
    for r in table(dirty, "conversations", "conv_id", "turn", "role", "text"):
        if r["turn"] is not None and r["role"] is not None:
            conversations.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"] or ""))
    # Conversations with repeated turns have no single order to compare with.
    plain = {c: sorted(t) for c, t in conversations.items() if len({x[0] for x in t}) == len(t)}
    given = spark.read.parquet(f"{dirty}/conversations.parquet").where("turn IS NOT NULL AND role IS NOT NULL")
    got = {r.conv_id: r for r in queries.format_conversations(given).collect()}
    assert set(got) == set(conversations) and plain
    for conv, turns in plain.items():
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))


def test_archives_hold_every_page_once(spark, dirty):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in table(dirty, "pages", "page_id", "html")]
    first = {}
    for page, body in pages:
        first[body] = min(page, first.get(body, page))
    want = Counter()
    for page, body in pages:
        revisits = len(body) >= 100 and first[body] != page
        want[page, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisits else "response", first[body] if revisits else None] += 1
    got = queries.archived_pages(spark, dirty).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert Counter(map(tuple, got.collect())) == want


def test_base_scores_are_add_one_word_counts(spark, small):
    def tokens(text):
        return [*(text or "").encode().lower().split(), b"\n"]

    docs = table(small, "documents", "doc_id", "text")
    held = {r["doc_id"]: zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2 for r in docs}
    counts = Counter(w for r in docs if not held[r["doc_id"]] for w in tokens(r["text"]))
    total = sum(counts.values())
    got = {r.doc_id: r for r in queries.language_model_scores(spark, small).collect()}
    assert len(got) == len(docs)
    for r in docs:
        said, row = tokens(r["text"]), got[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in said)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[r["doc_id"]], len(said), sum(w in counts for w in said), total)
        assert row.base_score == pytest.approx(base, rel=1e-9)


def test_leaks_do_not_depend_on_the_blocks(spark):
    items = [(i, " ".join(f"{'abcdefghij'[i]}{k * 7 % 31}" for k in range(40))) for i in range(10)]  # made up
    docs = spark.createDataFrame([(i, f"before it {text} and after it") for i, text in items] + [(99, "nothing of the kind"), (100, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for chars in (1_000_000, 300):
        leaks = benchmark_leaks.benchmark_leaks(docs, benchmark, block_chars=chars)
        found = {(r.doc_id, x.item_id) for r in docs.select("doc_id", leaks.alias("leaks")).collect() for x in r.leaks}
        assert found == {(i, i) for i in range(10)}
