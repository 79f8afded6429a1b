"""Graph jobs over the ``peer_adjacency`` table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, ordering
from quarry.session import run_dir
from quarry.sources.tables import export_csv, load_table, small_result

# The five hub nodes whose neighbourhood the personalized ranking describes.
DEFAULT_SOURCES = ("3", "17", "42", "256", "1024")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "peer_adjacency")


def adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per target occurrence of every adjacency line."""
    return graph.adjacency_edges(_lines(spark, tables_dir))


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node with its out-degree and dangling flag."""
    return graph.graph_nodes(_lines(spark, tables_dir))


def pagerank(spark: SparkSession, tables_dir: str, alpha: float = 0.85, iterations: int = 10) -> DataFrame:
    """PageRank of every node."""
    lines = _lines(spark, tables_dir)
    return graph.pagerank(graph.adjacency_edges(lines), graph.graph_nodes(lines), alpha, iterations)


def pagerank_convergence(spark: SparkSession, tables_dir: str, alpha: float = 0.85, iterations: int = 10) -> DataFrame:
    """How much PageRank still changes in each of its rounds."""
    lines = _lines(spark, tables_dir)
    return graph.pagerank_convergence(graph.adjacency_edges(lines), graph.graph_nodes(lines), alpha, iterations)


def personalized_pagerank(
    spark: SparkSession, tables_dir: str, sources=DEFAULT_SOURCES, alpha: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Personalized PageRank of every node from ``sources``."""
    lines = _lines(spark, tables_dir)
    return graph.personalized_pagerank(graph.adjacency_edges(lines), graph.graph_nodes(lines), sources, alpha, iterations)


def _top(ranks: DataFrame, k: int) -> DataFrame:
    top = ordering.top_k(ranks, [F.col("rank").desc(), F.col("node_id")], k, rank_col="position")
    return small_result(top.select("position", "node_id", "rank"))


def pagerank_top20_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """The ``k`` highest-ranked nodes; written as CSV."""
    top = _top(pagerank(spark, tables_dir), k)
    out_dir = out_dir or run_dir(spark, "pagerank_top")
    export_csv(top, f"{out_dir}/pagerank_top", single_file=True)
    return top


def personalized_pagerank_top20_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 20, sources=DEFAULT_SOURCES
) -> DataFrame:
    """The ``k`` nodes most related to ``sources``; written as CSV."""
    top = _top(personalized_pagerank(spark, tables_dir, sources), k)
    out_dir = out_dir or run_dir(spark, "personalized_pagerank_top")
    export_csv(top, f"{out_dir}/personalized_pagerank_top", single_file=True)
    return top


def peer_hop_distance_job(spark: SparkSession, tables_dir: str, sources=DEFAULT_SOURCES) -> DataFrame:
    """How many hops a message from ``sources`` needs to reach every node."""
    lines = _lines(spark, tables_dir)
    return graph.hop_distances(graph.adjacency_edges(lines), graph.graph_nodes(lines), sources)


def peer_outage_job(spark: SparkSession, tables_dir: str, failed=DEFAULT_SOURCES) -> DataFrame:
    """Into which separate parts the network falls when the ``failed`` peers are gone."""
    lines = _lines(spark, tables_dir)
    return graph.parts_without(graph.adjacency_edges(lines), graph.graph_nodes(lines), failed)
