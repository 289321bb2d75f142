"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    """Count, sum and exclusive or of the links' hashes: equal only for equal tables."""
    link = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(link.cast("decimal(38,0)")), F.bit_xor(link)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (long columns ``a`` and ``b``); the root is
    the component's smallest node.

    Every round first ties each node's larger neighbours to its smallest neighbour, then
    does the same for the smaller ones. The number of rounds grows with the logarithm of
    the longest chain. Minimums are taken before the join, so a node's links are never held at
    once, but the links of one node are read by one task unless adaptive execution splits them.
    """
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = cut_lineage(links)
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where(F.col("b") != F.col("m"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = cut_lineage(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
