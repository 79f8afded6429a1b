"""Connected parts of a large graph, whatever the direction of its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Returns ``node, component`` for
    every node with an edge to another one, except the smallest of each
    component.  Alternating star contractions rewire every node towards the
    smallest neighbour until only stars are left, in a number of rounds that
    grows with the logarithm of the graph's size.
    """
    edges = reliable_checkpoint(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        # large star: larger neighbours move to the smallest neighbour
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # small star: smaller neighbours and the node itself move to the smallest
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = reliable_checkpoint(moved.union(smallest.select("a", "m")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
