"""Chat formatting of reply trees: rank the branches, format each chosen path as one conversation.

Root-to-leaf paths come from iterative self-joins that double the distance
they cover: after k joins every message knows its ancestor 2^k replies up and
the score in between, so a tree of depth d takes log2(d) joins.  All joins are
on (tree, message), which is unique, so a busy tree is spread over many tasks.

The template is ``<s>[INST]role[/INST]text</s>`` for each turn.  A template
string inside a role or text gets one backslash after its first character, and
one more for each it already has there, which reading back takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import materialize

_INSIDE = r"(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _INSIDE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _INSIDE, r"$1$2$3")


def best_paths(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each tree: tree, leaf, node, depth.

    ``nodes`` has tree, node, parent (null at a root) and score.  A path's
    score is the sum over its messages; ties go to the smaller leaf.  A message
    whose parent is missing starts a tree of its own path; messages in a circle
    of replies are on no path.
    """
    edges = nodes.select("tree", "node", "parent", F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    edges = edges.dropDuplicates(["tree", "node"])
    known = edges.select("tree", F.col("node").alias("parent"), F.col("node").alias("above"))
    jump = materialize(
        edges.join(known, ["tree", "parent"], "left").select("tree", "node", "above", "score", F.lit(1).alias("steps")),
        "reply-jumps",
    )
    deepest = jump.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    leaves = jump.join(jump.select("tree", F.col("above").alias("node")), ["tree", "node"], "left_anti").select("tree", "node")
    jumps = [jump]
    for _ in range((deepest - 1).bit_length() if deepest else 0):
        low, high = jumps[-1], jumps[-1]
        high = high.select("tree", F.col("node").alias("above"), F.col("above").alias("next"),
                           F.col("score").alias("more"), F.col("steps").alias("further"))
        jumps.append(materialize(
            low.join(high, ["tree", "above"], "left").select(
                "tree", "node", F.col("next").alias("above"),
                (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
                (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps"),
            ), "reply-jumps"))
    ranked = Window.partitionBy("tree").orderBy(F.desc("score"), "node")
    path = (
        jumps[-1].where("above IS NULL").join(leaves, ["tree", "node"], "left_semi")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= branches)
        .select("tree", F.col("node").alias("leaf"), "node", F.col("steps").alias("depth"))
    )
    path = materialize(path, "reply-paths")
    for k, up in enumerate(jumps[:-1]):
        higher = path.join(up.where("above IS NOT NULL"), ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("depth") - 2**k).alias("depth"))
        path = materialize(path.unionByName(higher), "reply-paths")
    return path


def format_paths(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: tree, leaf, formatted, loss_spans.

    ``nodes`` has tree, node, parent, score, role and text; a null role or text
    is empty.  ``loss_spans`` names the code points to train on: for each
    assistant turn its number, the start within the turn and the length.
    """
    said = nodes.dropDuplicates(["tree", "node"]).select(
        "tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = best_paths(nodes, branches).join(said, ["tree", "node"]).groupBy("tree", "leaf").agg(
        F.sort_array(F.collect_list(F.struct(
            "depth", F.concat(F.lit("<s>[INST]"), escape(F.col("role")), F.lit("[/INST]")).alias("head"),
            escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("learnt")))).alias("turns"))
    spans = F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), F.char_length(t["head"]).alias("start"), F.char_length(t["body"]).alias("length"),
        t["learnt"].alias("learnt")))
    return turns.select(
        "tree", "leaf",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</s>"))), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learnt"]),
                    lambda s: F.struct(s["turn"], s["start"], s["length"])).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds ``turns`` (role and text of each turn) and ``learnt`` (the unescaped texts under the loss spans)."""
    parts = F.filter(F.split("formatted", "</s>"), lambda x: x != "")
    return formatted.withColumn("__parts", parts).withColumns({
        "turns": F.transform("__parts", lambda x: F.struct(
            unescape(F.regexp_extract(x, r"(?s)^<s>\[INST\](.*?)\[/INST\]", 1)).alias("role"),
            unescape(F.regexp_extract(x, r"(?s)^<s>\[INST\].*?\[/INST\](.*)$", 1)).alias("text"))),
        "learnt": F.transform("loss_spans", lambda s: unescape(
            F.substring(F.get(F.col("__parts"), s["turn"]), s["start"] + 1, s["length"]))),
    }).drop("__parts")


def chain_turns(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Flat conversations as reply trees of one branch: each turn answers the one before it.

    Equal turn numbers follow role and text; a null turn comes first.  Rows
    without a conversation id form one conversation, whose tree is null.
    """
    order = Window.partitionBy(id_column).orderBy(turn_column, role_column, text_column)
    return conversations.select(
        F.struct(F.col(id_column).alias("id"), F.col(id_column).isNull().alias("missing")).alias("tree"),
        F.row_number().over(order).alias("node"), F.col(role_column).alias("role"), F.col(text_column).alias("text"),
    ).withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})
