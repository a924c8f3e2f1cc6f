"""Connected components of a graph too large for any single machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The component of every node of an undirected graph, as `node` and `component`.

    `edges` has columns `a` and `b` of hashed ids.  In each round every node takes the
    name of its least neighbour, and the edges between new names make a smaller graph;
    as ids are hashes, the number of nodes falls by a constant factor.  `save` writes
    a table to shared storage and reads it again, which keeps every round's work if
    executors are lost.
    """
    left = save(edges.where("a <> b").select("a", "b").distinct())
    names = None
    while names is None or not left.isEmpty():
        ways = left.select(F.col("a").alias("node"), F.col("b").alias("next"))
        ways = ways.union(left.select(F.col("b"), F.col("a")))
        parents = save(ways.groupBy("node").agg(F.min("next").alias("next")).select("node", F.least("node", "next").alias("parent")))
        if names is None:
            names = parents
        else:
            later = parents.select(F.col("node").alias("parent"), F.col("parent").alias("later"))
            names = names.join(later, "parent", "left").select("node", F.coalesce("later", "parent").alias("parent"))
        renamed = lambda side: parents.select(F.col("node").alias(side), F.col("parent").alias(f"new_{side}"))
        left = left.join(renamed("a"), "a").join(renamed("b"), "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        left = save(left.where("a <> b").distinct())
    return names.select("node", F.col("parent").alias("component"))
