"""Groups of linked items: the connected parts of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import materialize


def _to_least(links: DataFrame) -> DataFrame:
    """Tie every node's greater neighbours to the least node beside it."""
    both = links.union(links.select("other", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.where(F.col("other") > F.col("node")).join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _to_parent(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of them."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(least, "node").where(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least)


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group_id) for every node that has a link to another: ``group_id`` is the least node of its group.

    ``links`` has the columns ``node`` and ``other``; direction, repeated links
    and links of a node to itself play no part.  Each pass ties nodes to ever
    smaller ones until every group is a star around its least node, which takes
    a number of passes that grows with the logarithm of the longest chain.  A pass
    never makes more links than it was given, is written to the shared folder,
    and uses only partial minima and joins, which split a node with very many links.
    """
    links = links.where(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    links = materialize(links, "links")
    while True:
        after = materialize(_to_parent(_to_least(links).distinct()).distinct(), "links")
        if after.count() == links.count() and after.join(links, ["node", "other"], "left_anti").isEmpty():
            return after.withColumnRenamed("other", "group_id").union(
                after.select("other", "other").distinct())
        links = after
