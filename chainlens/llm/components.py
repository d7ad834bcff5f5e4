"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every larger neighbour of a node to the smallest of its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Ties every smaller neighbour of a node, and the node, to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``links`` (a, b), component the smallest node.

    Alternates large and small stars until the links no longer change; every link then joins
    a node to its component. The number of passes grows with the logarithm of the longest
    chain. Each pass is checkpointed, so a lost executor costs one pass. Links of a node with
    itself are ignored.
    """
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    seen = None
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    tops = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
