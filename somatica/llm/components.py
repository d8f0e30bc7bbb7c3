"""Connected components of a graph held in Spark tables.

Every round gives each node the smallest of its neighbours and itself in a
new random order, and merges nodes with the same choice.  The expected number
of nodes falls by a constant factor each round, whatever the graph looks
like, so long chains need no more than a logarithmic number of rounds.  No
step gathers the neighbours of a node: minima are combined before they are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somatica.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node with an edge.

    ``edges`` has long columns ``a`` and ``b`` without nulls; direction,
    repeats and loops do not matter.  A component is named by one of its
    nodes.
    """
    links = cut_lineage(edges.select("a", "b").filter("a != b").distinct())
    rounds = []
    while links.head(1):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.xxhash64("b", F.lit(len(rounds)))
        own = F.xxhash64("a", F.lit(len(rounds)))
        best = both.groupBy("a").agg(F.min(F.struct(order.alias("o"), F.col("b"))).alias("best"))
        choice = F.when(F.struct(own, F.col("a")) < F.col("best"), F.col("a")).otherwise(F.col("best.b"))
        chosen = cut_lineage(best.select(F.col("a").alias("node"), choice.alias("component")))
        rounds.append(chosen)
        merged = links
        for end in ("a", "b"):
            other = "b" if end == "a" else "a"
            merged = merged.join(chosen, F.col(end) == F.col("node")).select(F.col("component").alias(end), other)
        links = cut_lineage(merged.select("a", "b").filter("a != b").distinct())
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = rounds.pop()
    for earlier in reversed(rounds):
        later = result.select(F.col("node").alias("component"), F.col("component").alias("final"))
        result = earlier.join(later, "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    return result
