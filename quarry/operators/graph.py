"""Directed graphs from adjacency text: edges, nodes, PageRank and personalized PageRank.

The rank loop keeps the edge table (repeated edges merged into weights)
hash-partitioned on its source and cached, so no round shuffles the edges:
a round moves only the rank vector (one row per node, broadcast when small)
and the per-target partial sums.  The ranks are checkpointed each round in the
shared checkpoint folder, so the plan does not grow with the number of rounds
and a lost executor costs at most one round.  The dangling mass of a round is
a scalar subquery over the previous ranks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import fields
from quarry.operators.components import connected_components
from quarry.session import reliable_checkpoint

# Edges that a partition of the cached edge table holds.
PARTITION_EDGES = 200_000


def adjacency_edges(lines: DataFrame, col: str = "line", key: str = "line_id") -> DataFrame:
    """``(line_id, pos, src, dst)``: one row per target occurrence of ``u v1 v2 ...`` lines.

    Blank lines and lines with only a source give no rows; repeated targets and
    self-loops are kept.
    """
    parsed = lines.select(key, fields(col).alias("f")).where(F.size("f") >= 2)
    return parsed.select(
        key,
        F.col("f")[0].alias("src"),
        F.posexplode(F.slice("f", 2, F.size("f") - 1)).alias("pos", "dst"),
    ).select(key, (F.col("pos") + 1).cast("int").alias("pos"), "src", "dst")


def graph_nodes(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(node_id, out_degree, dangling)`` for every id that starts a line or is a target."""
    # the first id of a line starts as many edges as ids follow it
    ids = lines.select(fields(col).alias("f")).select(F.size("f").alias("n"), F.posexplode("f").alias("pos", "node_id"))
    return (
        ids.groupBy("node_id")
        .agg(F.sum(F.when(F.col("pos") == 0, F.col("n") - 1).otherwise(0)).cast("long").alias("out_degree"))
        .select("node_id", "out_degree", (F.col("out_degree") == 0).alias("dangling"))
    )


def _edge_weights(edges: DataFrame, nodes: DataFrame, partitions: int) -> DataFrame:
    """``(src, dst, w)`` with ``w = multiplicity / out_degree``, partitioned on ``src``."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("mult"))
        .join(nodes.select(F.col("node_id").alias("src"), "out_degree"), "src")
        .select("src", "dst", (F.col("mult").cast("double") / F.col("out_degree").cast("double")).alias("w"))
        .repartition(partitions, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _iterate(edges: DataFrame, nodes: DataFrame, start: DataFrame, alpha: float, iterations: int, jump,
             trace: list | None = None) -> DataFrame:
    """Run the power iteration; ``jump(mass)`` gives each node's teleport share.

    With ``trace``, one ``(round, l1_change, dangling_mass, rank_sum)`` tuple
    per round is appended, from a join of the old and new rank vectors.
    """
    weights = _edge_weights(edges, nodes, max(nodes.sparkSession.sparkContext.defaultParallelism, edges.count() // PARTITION_EDGES))
    ranks = reliable_checkpoint(start)
    for _ in range(iterations):
        dangling_mass = ranks.where(F.col("dangling")).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (
            weights.join(ranks.select(F.col("node_id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node_id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        nxt = ranks.join(contrib, "node_id", "left").select(
            "node_id",
            "dangling",
            "teleport",
            (F.lit(alpha) * F.coalesce(F.col("inflow"), F.lit(0.0)) + jump(dangling_mass)).alias("rank"),
        )
        nxt = reliable_checkpoint(nxt)
        if trace is not None:
            stats = nxt.alias("n").join(ranks.alias("o"), "node_id").agg(
                F.sum(F.abs(F.col("n.rank") - F.col("o.rank"))).alias("l1"),
                F.sum(F.when(F.col("o.dangling"), F.col("o.rank")).otherwise(0.0)).alias("mass"),
                F.sum("n.rank").alias("total"),
            ).collect()[0]
            trace.append((len(trace) + 1, float(stats.l1), float(stats.mass), float(stats.total)))
        ranks = nxt
    weights.unpersist()
    return ranks.select("node_id", "rank")


def pagerank(edges: DataFrame, nodes: DataFrame, alpha: float = 0.85, iterations: int = 10) -> DataFrame:
    """``(node_id, rank)`` after ``iterations`` rounds of PageRank.

    ``r'(v) = alpha * sum(r(u) * mult(u, v) / out_degree(u)) + (1 - alpha + alpha * D) / N``
    where ``D`` is the rank held by dangling nodes, so ranks keep summing to 1.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node_id", F.lit(0.0).alias("rank")).limit(0)
    start = nodes.select("node_id", "dangling", F.lit(1.0).alias("teleport"), F.lit(1.0 / n).alias("rank"))
    return _iterate(
        edges, nodes, start, alpha, iterations,
        lambda mass: (F.lit(1.0 - alpha) + F.lit(alpha) * mass) / F.lit(float(n)),
    )


def personalized_pagerank(
    edges: DataFrame, nodes: DataFrame, sources: Iterable[str], alpha: float = 0.85, iterations: int = 10
) -> DataFrame:
    """``(node_id, rank)`` of PageRank whose jumps and dangling mass return to ``sources``.

    Sources start at ``1/k`` and every other node at 0; each round every source
    also receives ``(1 - alpha + alpha * D) / k``.  An empty source set, or a
    source that is not a node, raises ``ValueError``.
    """
    chosen = sorted(set(sources))
    if not chosen:
        raise ValueError("personalized PageRank needs at least one source")
    found = {r.node_id for r in nodes.where(F.col("node_id").isin(chosen)).select("node_id").collect()}
    missing = [s for s in chosen if s not in found]
    if missing:
        raise ValueError(f"sources are not graph nodes: {missing}")
    k = float(len(chosen))
    is_source = F.col("node_id").isin(chosen)
    start = nodes.select(
        "node_id",
        "dangling",
        F.when(is_source, 1.0).otherwise(0.0).alias("teleport"),
        F.when(is_source, 1.0 / k).otherwise(0.0).alias("rank"),
    )
    return _iterate(
        edges, nodes, start, alpha, iterations,
        lambda mass: F.col("teleport") * (F.lit(1.0 - alpha) + F.lit(alpha) * mass) / F.lit(k),
    )


def pagerank_convergence(edges: DataFrame, nodes: DataFrame, alpha: float = 0.85, iterations: int = 10) -> DataFrame:
    """Per PageRank round: ``(round, l1_change, dangling_mass, rank_sum)``.

    ``l1_change`` is the summed absolute change of all ranks in that round and
    shows whether the fixed number of rounds has settled; ``dangling_mass`` is
    the rank the dangling nodes held going into the round and ``rank_sum``
    stays 1.
    """
    n = nodes.count()
    spark = nodes.sparkSession
    schema = "round int, l1_change double, dangling_mass double, rank_sum double"
    if n == 0:
        return spark.createDataFrame([], schema)
    start = nodes.select("node_id", "dangling", F.lit(1.0).alias("teleport"), F.lit(1.0 / n).alias("rank"))
    trace: list = []
    _iterate(
        edges, nodes, start, alpha, iterations,
        lambda mass: (F.lit(1.0 - alpha) + F.lit(alpha) * mass) / F.lit(float(n)),
        trace,
    )
    return spark.createDataFrame(trace, schema)


def hop_distances(edges: DataFrame, nodes: DataFrame, sources: Iterable[str]) -> DataFrame:
    """``(node_id, hops)``: the fewest edges from any source to each node, null when none leads there.

    Breadth-first: every round joins the edges with the nodes found in the round
    before, so the number of rounds is the greatest distance.  A source that is
    not a node is an error.
    """
    sources = sorted(set(sources))
    spark = nodes.sparkSession
    known = {r.node_id for r in nodes.where(F.col("node_id").isin(sources)).select("node_id").distinct().collect()}
    if missing := [s for s in sources if s not in known]:
        raise ValueError(f"sources that are not nodes: {missing}")
    edges = edges.where("src != dst").select("src", "dst").distinct()
    # like the rank loop, no round shuffles the edges
    partitions = max(spark.sparkContext.defaultParallelism, edges.count() // PARTITION_EDGES)
    edges = edges.repartition(partitions, "src").persist(StorageLevel.MEMORY_AND_DISK)
    reached = spark.createDataFrame([(s, 0) for s in sources], "node_id string, hops int")
    hops = 0
    while True:
        last = reached.where(F.col("hops") == hops).select(F.col("node_id").alias("src"))
        found = edges.join(last, "src").select(F.col("dst").alias("node_id")).distinct()
        hops += 1
        fresh = found.join(reached, "node_id", "left_anti").select("node_id", F.lit(hops).alias("hops"))
        # a union has the partitions of both sides, so their number would grow with every round
        reached = reliable_checkpoint(reached.union(fresh).coalesce(partitions))
        if reached.where(F.col("hops") == hops).isEmpty():
            edges.unpersist()
            return nodes.select("node_id").join(reached, "node_id", "left")


def parts_without(edges: DataFrame, nodes: DataFrame, failed: Iterable[str]) -> DataFrame:
    """``(node_id, part, part_size)``: the separate parts that remain when the ``failed`` nodes are gone.

    Edges join their ends in both directions.  A part is named by its least node; a
    node without remaining edges is a part of its own.  Ids in ``failed`` that are no
    nodes change nothing.
    """
    failed = sorted(set(failed))
    ends = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    found = connected_components(ends.where(~F.col("a").isin(failed) & ~F.col("b").isin(failed)))
    remaining = nodes.where(~F.col("node_id").isin(failed)).select("node_id")
    placed = reliable_checkpoint(
        remaining.join(found, remaining.node_id == found.node, "left").select("node_id", F.coalesce("component", "node_id").alias("part"))
    )
    sizes = reliable_checkpoint(placed.groupBy("part").agg(F.count(F.lit(1)).alias("part_size")))
    # one part may hold nearly all nodes: those with a thousandth of them are a thousand at most, so they are broadcast
    large = F.col("part_size") * 1000 >= placed.count()
    in_large = placed.join(F.broadcast(sizes.where(large)), "part")
    in_small = placed.join(F.broadcast(sizes.where(large)), "part", "left_anti").join(sizes.where(~large), "part")
    return in_large.union(in_small).select("node_id", "part", "part_size")
