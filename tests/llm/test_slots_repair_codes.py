"""Sharding, conversation repair and vector codes against plain Python, on small rows made up for the tests."""

import functools
import hashlib
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlake.llm import queries, turn_repair, vector_codes, virtual_slots
from martlake.session import fresh_dir

# -- sharding --------------------------------------------------------------------------


def sizes(spark, n=3000):
    rng = random.Random(1)
    rows = [(i, int(100 * rng.random() ** -0.6), "x") for i in range(n)] + [(None, 5, "a"), (None, 5, "b"), (7, 9, "x"), (7, 9, "x"), (8, None, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, size bigint, slot string").drop("slot")


def test_shards_hold_equal_bytes_and_places_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(virtual_slots, "ROWS_PER_CELL", 2)  # so that slots are split
    rows = sizes(spark)
    placed = virtual_slots.place_rows(rows, F.coalesce("size", F.lit(0)), 8, fresh_dir(spark, "maps"), slots=1000).collect()
    assert len(placed) == rows.count()
    loads = [sum(r.bytes for r in placed if r.shard == s) for s in range(8)]
    assert max(loads) - min(loads) <= 0.01 * max(loads)
    for s in range(8):
        places = sorted(r.place for r in placed if r.shard == s)
        assert places == list(range(len(places)))


def test_a_new_shard_only_takes_slots_and_old_maps_stay(spark):
    rows, maps = sizes(spark), fresh_dir(spark, "maps")
    size = F.coalesce("size", F.lit(0))
    before = {(r.doc_id, r.size): r.shard for r in virtual_slots.place_rows(rows, size, 4, maps, slots=500).collect()}
    after = {(r.doc_id, r.size): r.shard for r in virtual_slots.place_rows(rows, size, 5, maps, slots=500).collect()}
    moved = {k for k in before if before[k] != after[k]}
    assert set(after.values()) == set(range(5))
    assert len(moved) < len(before) / 2
    again = virtual_slots.read_map(spark, maps, 1)  # 0 is the even map
    assert {r.shard for r in again.collect()} == set(range(4))
    fewer = virtual_slots.place_rows(rows, size, 3, maps, slots=500)
    assert {r.shard for r in fewer.select("shard").distinct().collect()} == {0, 1, 2}


def test_no_rows_give_no_shards(spark):
    assert virtual_slots.place_rows(sizes(spark).limit(0), F.col("size"), 8, fresh_dir(spark, "maps")).count() == 0


# -- conversation repair ------------------------------------------------------------------


def plain_repair(turns):
    """The least (cost, edits) over every way to edit the turns, by plain recursion."""

    @functools.cache
    def best(i, state, inserted=0):
        found = [(0, "")] if i == len(turns) and state in turn_repair.ENDS else []

        def add(edit, cost, *after):
            rest, edits = best(*after)
            found.append((cost + rest, edit + edits))

        if inserted < 3:  # more in a row would only repeat themselves
            add("I", 5, i, turn_repair.WANTED[state], inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            add("D", 2, i + 1, state)
            if fault < turn_repair.DUPLICATE:
                extra = 5 * (fault == turn_repair.TRUNCATED)
                add("R", 1 + extra, i + 1, turn_repair.WANTED[state])
                if (state, initial) in turn_repair.FOLLOWS:
                    add("K", extra, i + 1, turn_repair.FOLLOWS[state, initial])
        return min(found, default=(10**9, ""))

    for i in range(len(turns), 0, -1):  # from the end, so that no call goes deep
        for state in turn_repair.STATES:
            best(i, state)
    return best(0, turn_repair.NONE)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from([0, 0, 0, 1, 2, 3])), max_size=14))
def test_both_searches_find_the_first_of_the_cheapest_edits(turns):
    got = turn_repair.cheapest_edits(turns, turn_repair.NONE, turn_repair.ENDS)
    assert got == plain_repair(tuple(turns))


ROLE = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def conversation_rows():
    """Made-up chat turns with every fault, in conversations of 0 to 400 turns."""
    rng = random.Random(5)
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 9) if conv else 400):
            text = rng.choice(["Yes.", "No!", "half a sent", " ", "", None, f"Turn {turn}.", f"Word {turn}? \n", "Ünï."])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(["system", "user", "assistant", "user", "assistant", None, ""]), text))
    return rows + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (99, None, None, None)]


def expected(rows):
    found = {}
    for conv in {r[0] for r in rows}:
        turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conv),
                       key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        seen, faults = set(), []
        for _, role, text in turns:
            said = re.sub(r"[\x20\x09-\x0D]+$", "", text)
            faults.append(turn_repair.BLANK if not said.strip("\t\n\x0b\x0c\r ") else turn_repair.DUPLICATE if (role, text) in seen
                          else turn_repair.TRUNCATED if said[-1] not in ".!?" else turn_repair.SOUND)
            seen.add((role, text))
        cost, audit = plain_repair(tuple((t[1][:1], f) for t, f in zip(turns, faults)))
        left, said = iter(turns), []
        for edit in audit:
            turn = next(left) if edit != "I" else (None, None, "")
            if edit != "D":
                said.append([turn[1], turn[2]])
        first = len(said) % 2
        for i, s in enumerate(said[first:]):
            s[0] = ("user", "assistant")[i % 2]
        numbers = [t[0] for t in turns if t[0] is not None]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        found[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[faults.count(f) for f in (turn_repair.BLANK, turn_repair.DUPLICATE, turn_repair.TRUNCATED)],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest())
    return found


@pytest.mark.parametrize("block_turns", [1024, 7])
def test_repaired_conversations(spark, monkeypatch, block_turns):
    monkeypatch.setattr(turn_repair.repair, "__defaults__", (block_turns,))
    rows = conversation_rows()
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("edits", F.lit(1))
    ids = turns.select("conv_id").unionByName(spark.createDataFrame([(1000,)], "conv_id bigint"))
    got = {r[0]: tuple(r[1:]) for r in queries.repair_conversations(turns, ids).collect()}
    want = expected(rows) | {1000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert got == want
    assert turn_repair.repair(turns.limit(0)).count() == 0


# -- vector codes ------------------------------------------------------------------------------


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(groups[j]) for c in zip(*groups[j])) if j in groups else e for j, e in enumerate(book)]
    coded = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ([j for _, j in c], sum(d for d, _ in c)) for i, c in coded.items()}


@pytest.mark.parametrize("spread", [0.3, 9.0])
def test_codes_equal_plain_python(spark, spread):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1, 1]) * spread * rng.random() ** 3 for _ in range(8)]) for i in range(400)]
    rows += [(500 + i, rows[i][1]) for i in range(20)]
    rows += [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("inf")] + [0.0] * 7), (-5, [])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, v array<double>, error int").drop("error")
    scaled = vector_codes.scaled_vectors(vectors, "v", parts=2).repartition(5)
    books = vector_codes.fit_codebooks(scaled, parts=2, entries=6, rounds=3)
    want_books, want = plain_codes(rows, 2, 6, 3)
    assert [[tuple(e) for e in book] for book in books.tolist()] == want_books
    assert {r.vec_id: (r.codes, r.error) for r in vector_codes.encode(scaled, books).collect()} == want


def test_few_or_no_vectors(spark):
    schema = "vec_id bigint, v array<float>"
    none = vector_codes.scaled_vectors(spark.createDataFrame([], schema), "v")
    assert vector_codes.encode(none, vector_codes.fit_codebooks(none)).count() == 0
    short = vector_codes.scaled_vectors(spark.createDataFrame([(1, [0.5, 0.25, 1.0]), (None, [1.0, 1.0, 1.0]), (3, [1.0])], schema), "v")
    coded = {r.vec_id: (r.codes, r.error) for r in vector_codes.encode(short, vector_codes.fit_codebooks(short)).collect()}
    assert coded == {1: ([0] * 8, 0), None: ([1, 1, 0, 0, 0, 0, 0, 0], 0)}
