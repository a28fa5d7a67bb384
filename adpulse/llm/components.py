"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stored


def _linked_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them.

    With ``both_ways`` the greater neighbours move, else the lesser ones and
    the node itself.
    """
    if both_ways:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(stored(least, "least-neighbours"), "a")
    if both_ways:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(moved.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node hangs on a root that hangs on no other node."""
    ends = links.selectExpr("stack(2, a, 1, b, 0) AS (node, hangs)")
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.count(F.lit(1)).alias("links"))
    return not nodes.filter("hangs > 0 AND links > 1").count()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, as ``node, root``.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Rounds of
    star contraction alternate between greater and lesser neighbours until
    every node hangs on its root; the number of rounds grows with the
    logarithm of the longest path, and no node's neighbours are gathered.
    """
    current = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _settled(current):
        current = stored(_linked_to_least(_linked_to_least(current, True), False), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
