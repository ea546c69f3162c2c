"""Connected components of a graph given as links, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): each ``node`` that is not the smallest of its ``component``, and that smallest.

    Alternates two steps until nothing changes: every neighbour above a node
    moves to the node's smallest neighbour, then every node keeps only its
    smallest neighbour and passes the others on to it.  The number of rounds
    grows with the logarithm of the longest chain.  Each round is checkpointed.
    """
    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
             .where("node > near").distinct().checkpoint())
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("low"))
        edges = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("node"), F.least("node", "low").alias("near")).distinct())
        least = edges.groupBy("node").agg(F.min("near").alias("low"))
        passed = edges.join(least, "node").where("near > low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = passed.union(least.select("node", "low")).distinct().checkpoint()
    return edges.select("node", F.col("near").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, near))")).first())
