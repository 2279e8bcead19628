"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import checkpointed


def _to_least(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(a, low): the least node around each node, itself included; and the links with it."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return least, links.join(least, "a")


def component_roots(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that has a link; the root is its component's least node.

    Each round first hangs the greater neighbours of every node below the least node around
    it, then does the same for the smaller ones. Both keep components as they are, and the
    rounds end, after about the logarithm of the longest chain, when all nodes hang directly
    below their root. A node's neighbours are only ever aggregated, never collected.
    """
    pairs = checkpointed(links.select(F.greatest(left, right).alias("a"),
                                      F.least(left, right).alias("b"))
                         .where("a <> b").distinct())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _, near = _to_least(both)
        hung = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.unionByName(
            near.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        least, below = _to_least(hung)
        pairs = checkpointed(
            below.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(least.select("a", F.col("low").alias("b"))).distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                          ).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
