"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns may be kept, given another role or
deleted, and empty ones inserted.  The cheapest edits are a shortest path
through the lattice of (turns used, role reached), found from both ends.

A conversation is worked on in blocks of turns.  For each role a block may
start and end with, its cheapest edits are found on their own, and a
conversation then picks the cheapest chain of them, so a very long
conversation spreads over many tasks.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm.rows import SPACE_CLASS
from martlake.session import materialize

BLOCK_TURNS = 1024
NO_TURN = -(1 << 62)

# What the last turn was: none yet, system, user, assistant.  A conversation may end after none or an assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
STATES = (NONE, SYSTEM, USER, ASSISTANT)
ENDS = (NONE, ASSISTANT)
FOLLOWS = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn that may be made up next
ROLES = {USER: "user", ASSISTANT: "assistant"}

REROLE, DELETE, INSERT, TRUNCATED_COST = 1, 2, 5, 5

# Faults in the order in which equal turns sort: of two copies the first is not the duplicate.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

Label = tuple[int, str]  # cost and edits
Node = tuple[int, int]  # turns used and state


def _uses(turn: tuple[str, int], state: int) -> list[tuple[int, str, int]]:
    """How a turn can be used after ``state``: the new state, the edit and its cost."""
    initial, fault = turn
    found = [(state, "D", DELETE)]
    if fault < DUPLICATE:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (state, initial) in FOLLOWS:
            found.append((FOLLOWS[state, initial], "K", extra))
        found.append((WANTED[state], "R", REROLE + extra))
    return found


def cheapest_edits(turns: list[tuple[str, int]], start: int, ends: tuple[int, ...]) -> Label | None:
    """Cost and edits (D, I, K, R in order) of the cheapest way from ``start`` to one of ``ends``; None if there is none.

    ``turns`` are role initials with their faults.  Of equally cheap ways the
    edits that sort first win.  Both searches go on until no further way can
    cost as little as the best one, so all its equals are compared.
    """
    n = len(turns)
    ahead: dict[Node, Label] = {(0, start): (0, "")}
    behind: dict[Node, Label] = {(n, end): (0, "") for end in ends}
    # Equally cheap nodes settle in the direction of the search, as keeping a turn is free.
    forward = [(0, 0, "", start)]
    reverse = [(0, 0, "", end) for end in ends]
    heapq.heapify(reverse)
    best = min((0 for node in ahead if node in behind), default=None)
    while forward and reverse and (best is None or forward[0][0] + reverse[0][0] <= best):
        onward = forward[0][0] <= reverse[0][0]
        heap, known, other = (forward, ahead, behind) if onward else (reverse, behind, ahead)
        cost, depth, edits, state = heapq.heappop(heap)
        at = depth if onward else n - depth
        if known[at, state] != (cost, edits):
            continue
        if onward:
            reached = [(at, WANTED[state], "I", INSERT)]
            if at < n:
                reached += [(at + 1, to, edit, extra) for to, edit, extra in _uses(turns[at], state)]
        else:
            reached = [(at, source, "I", INSERT) for source in STATES if WANTED[source] == state]
            if at:
                reached += [(at - 1, source, edit, extra) for source in STATES
                            for to, edit, extra in _uses(turns[at - 1], source) if to == state]
        for row, to, edit, extra in reached:
            label = (cost + extra, edits + edit if onward else edit + edits)
            if (row, to) not in known or label < known[row, to]:
                known[row, to] = label
                heapq.heappush(heap, (label[0], row if onward else n - row, label[1], to))
                if (row, to) in other:
                    total = label[0] + other[row, to][0]
                    best = total if best is None else min(best, total)
    meets = [(ahead[node][0] + behind[node][0], ahead[node][1] + behind[node][1]) for node in ahead.keys() & behind.keys()]
    return min(meets, default=None)


def apply_edits(turns: list[dict], start: int, edits: str) -> list[dict]:
    """The repaired turns, given what came before them."""
    state, left, out = start, iter(turns), []
    for edit in edits:
        turn = None if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K":
            state = FOLLOWS[state, turn["role"][:1]]
            out.append({"role": turn["role"], "text": turn["text"]})
        else:
            state = WANTED[state]
            out.append({"role": ROLES[state], "text": turn["text"] if turn else ""})
    return out


WAYS = "array<struct<start:int,end:int,cost:bigint,edits:string>>"
CHAIN = "array<struct<block:bigint,start:int,cost:bigint,edits:string>>"
REPAIRED = "array<struct<role:string,text:string>>"


def _ways(initials: pa.Array, faults: pa.Array, opens: pa.Array, closes: pa.Array) -> pa.Array:
    """The cheapest edits of each block for every state it may start and end with."""
    out = []
    for i, f, first, last in zip(initials.to_pylist(), faults.to_pylist(), opens.to_pylist(), closes.to_pylist()):
        turns = list(zip(i, f))
        found = []
        for start in (NONE,) if first else STATES:
            for ends in (ENDS,) if last else [(end,) for end in STATES]:
                way = cheapest_edits(turns, start, ends)
                if way:
                    found.append({"start": start, "end": ends[-1], "cost": way[0], "edits": way[1]})
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))


def _chain(blocks: pa.Array) -> pa.Array:
    """The cheapest chain of block edits of each conversation."""
    out = []
    for conversation in blocks.to_pylist():
        # By state: total cost, the edits of every block so far, and where each block started.
        reached = {NONE: (0, [], [])}
        for block in conversation:
            step: dict[int, tuple] = {}
            for way in block["ways"]:
                if way["start"] in reached:
                    cost, edits, path = reached[way["start"]]
                    label = (cost + way["cost"], edits + [way["edits"]],
                             path + [{"block": block["block"], "start": way["start"], "cost": way["cost"], "edits": way["edits"]}])
                    known = step.get(way["end"])
                    if known is None or (label[0], "".join(label[1])) < (known[0], "".join(known[1])):
                        step[way["end"]] = label
            reached = step
        out.append(min(reached.values(), key=lambda r: (r[0], "".join(r[1])))[2])
    return pa.array(out, pa.list_(pa.struct([("block", pa.int64()), ("start", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))


def _repaired(turns: pa.Array, start: pa.Array, edits: pa.Array) -> pa.Array:
    out = [apply_edits(*row) for row in zip(turns.to_pylist(), start.to_pylist(), edits.to_pylist())]
    return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


def turn_blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The turns of each conversation in blocks, in order, each turn with its first fault.

    Turns without a number come first; equal numbers sort by role and text.  A
    missing role or text reads as one space.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE_CLASS}]"), BLANK)
        .when(copy, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{SPACE_CLASS}]*+\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    block = F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(NO_TURN)).alias("block")
    return rows.select("*", fault.alias("fault"), block).groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "fault"))).alias("turns"))


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each block of a conversation: ``turns`` before, ``repaired`` turns, ``edits`` and their ``cost``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Turns without a ``conv_id`` form one conversation.  No turns give no rows.
    """
    blocks = materialize(turn_blocks(turns, block_turns), "turn-blocks")
    same = F.col("conv_id").eqNullSafe(F.col("__conv"))
    bounds = blocks.groupBy(F.col("conv_id").alias("__conv")).agg(F.min("block").alias("__first"), F.max("block").alias("__last"))
    initials = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    ways = blocks.join(bounds, same).select(
        "conv_id", "block", F.arrow_udf(_ways, WAYS)(
            initials, F.transform("turns", lambda t: t["fault"]), F.col("block") == F.col("__first"),
            F.col("block") == F.col("__last")).alias("ways"))
    chosen = (
        ways.groupBy(F.col("conv_id").alias("__conv")).agg(F.sort_array(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
        .select("__conv", F.inline(F.arrow_udf(_chain, CHAIN)("blocks"))).withColumnRenamed("block", "__block")
    )
    return blocks.join(chosen, same & (F.col("block") == F.col("__block"))).select(
        "conv_id", "block", "turns", F.arrow_udf(_repaired, REPAIRED)("turns", "start", "edits").alias("repaired"), "edits", "cost")
