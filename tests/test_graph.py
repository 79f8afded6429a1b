"""Graph parsing and ranking: worked examples, invariants and reference SQL."""

from __future__ import annotations

import pytest

from quarry.operators import graph
from quarry.plans import graph_jobs


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_id long, line string")


def ranks(df):
    return {r.node_id: r.rank for r in df.collect()}


def run(spark, lines, fn, *args, **kw):
    df = lines_df(spark, lines)
    return ranks(fn(graph.adjacency_edges(df), graph.graph_nodes(df), *args, **kw))


def test_pagerank_example(spark):
    want = {"a": 0.144444, "b": 0.286111, "c": 0.569444}
    assert run(spark, ["a b c", "b c"], graph.pagerank, iterations=1) == pytest.approx(want, abs=1e-6)
    assert run(spark, ["a b c", "b c", "c"], graph.pagerank, iterations=1) == pytest.approx(want, abs=1e-6)


@pytest.fixture
def default_shuffles(spark):
    """A session that leaves the number of shuffle partitions at Spark's default."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", setting)


def test_pagerank_with_default_shuffles(spark, default_shuffles):
    want = {"a": 0.144444, "b": 0.286111, "c": 0.569444}
    assert run(spark, ["a b c", "b c"], graph.pagerank, iterations=1) == pytest.approx(want, abs=1e-6)


def test_convergence_with_default_shuffles(spark, default_shuffles):
    df = lines_df(spark, ["a b c", "b c"])
    (row,) = graph.pagerank_convergence(graph.adjacency_edges(df), graph.graph_nodes(df), iterations=1).collect()
    assert (row["round"], row.rank_sum) == (1, pytest.approx(1.0))


def test_top_nodes_with_default_shuffles(spark, default_shuffles, tmp_path, monkeypatch):
    monkeypatch.setattr(graph_jobs.pagerank, "__defaults__", (0.85, 1))
    lines_df(spark, ["a b c", "b c"]).write.parquet(str(tmp_path / "peer_adjacency.parquet"))
    top = graph_jobs.pagerank_top20_job(spark, str(tmp_path), str(tmp_path / "out"), k=2)
    assert [(r.position, r.node_id) for r in top.collect()] == [(1, "c"), (2, "b")]


def test_personalized_with_default_shuffles(spark, default_shuffles):
    want = {"a": 0.51125, "b": 0.06375, "c": 0.425}
    assert run(spark, ["a b c", "b c"], graph.personalized_pagerank, ["a"], iterations=2) == pytest.approx(want, abs=1e-9)


def test_related_nodes_with_default_shuffles(spark, default_shuffles, tmp_path, monkeypatch):
    monkeypatch.setattr(graph_jobs.personalized_pagerank, "__defaults__", (("a",), 0.85, 2))
    lines_df(spark, ["a b c", "b c"]).write.parquet(str(tmp_path / "peer_adjacency.parquet"))
    top = graph_jobs.personalized_pagerank_top20_job(spark, str(tmp_path), str(tmp_path / "out"), k=2, sources=("a",))
    assert [(r.position, r.node_id) for r in top.collect()] == [(1, "a"), (2, "c")]


def test_personalized_example(spark):
    want = {"a": 0.51125, "b": 0.06375, "c": 0.425}
    assert run(spark, ["a b c", "b c"], graph.personalized_pagerank, ["a"], iterations=2) == pytest.approx(want, abs=1e-9)


def test_sources_checked(spark):
    with pytest.raises(ValueError):
        run(spark, ["a b"], graph.personalized_pagerank, [])
    with pytest.raises(ValueError):
        run(spark, ["a b"], graph.personalized_pagerank, ["zz"])


def test_mass_and_all_sources_equal_pagerank(spark):
    # blank line, tabs, a node on two lines, self-loop, repeated target, isolated start
    lines = ["1 2 3", "  ", "2\t3 3", "3 1", "1 4", "5", "6 6 1"]
    pr = run(spark, lines, graph.pagerank)
    assert sum(pr.values()) == pytest.approx(1.0)
    everyone = sorted(pr)
    ppr = run(spark, lines, graph.personalized_pagerank, everyone)
    assert ppr == pytest.approx(pr, abs=1e-12)


def test_convergence_trace(spark):
    lines = ["a b c", "b c", "c a", "d a"]
    df = lines_df(spark, lines)
    trace = graph.pagerank_convergence(graph.adjacency_edges(df), graph.graph_nodes(df), iterations=6).orderBy("round").collect()
    assert [r["round"] for r in trace] == list(range(1, 7))
    assert all(abs(r.rank_sum - 1.0) < 1e-12 for r in trace)
    # brute force: the same rounds in plain Python
    nodes = sorted({t for l in lines for t in l.split()})
    out = {u: l.split()[1:] for l in lines for u in [l.split()[0]]}
    r = {v: 1 / len(nodes) for v in nodes}
    for row in trace:
        mass = sum(r[v] for v in nodes if not out.get(v))
        new = {v: (0.15 + 0.85 * mass) / len(nodes) for v in nodes}
        for u, ts in out.items():
            for t in ts:
                new[t] += 0.85 * r[u] / len(ts)
        assert row.dangling_mass == pytest.approx(mass, abs=1e-12)
        assert row.l1_change == pytest.approx(sum(abs(new[v] - r[v]) for v in nodes), abs=1e-12)
        r = new


def test_edges_and_nodes(spark):
    df = lines_df(spark, ["  1 2\t2 1  ", "", "3"])
    edges = [(r.line_id, r.pos, r.src, r.dst) for r in graph.adjacency_edges(df).orderBy("pos").collect()]
    assert edges == [(1, 1, "1", "2"), (1, 2, "1", "2"), (1, 3, "1", "1")]
    nodes = {r.node_id: (r.out_degree, r.dangling) for r in graph.graph_nodes(df).collect()}
    assert nodes == {"1": (3, False), "2": (0, True), "3": (0, True)}


ORACLES = [
    (graph_jobs.adjacency_edges, "adjacency_edges"),
    (graph_jobs.graph_nodes, "graph_nodes"),
    (graph_jobs.pagerank, "pagerank"),
    (graph_jobs.personalized_pagerank, "personalized_pagerank"),
    (graph_jobs.pagerank_top20_job, "pagerank_top20"),
    (graph_jobs.personalized_pagerank_top20_job, "personalized_pagerank_top20"),
]


def test_outage_example(spark):
    df = lines_df(spark, ["a b", "c b", "x a d", "d"])
    got = graph.parts_without(graph.adjacency_edges(df), graph.graph_nodes(df), ["x", "not a node"])
    assert {tuple(r) for r in got.collect()} == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)}
    assert graph.parts_without(graph.adjacency_edges(df), graph.graph_nodes(df), ["a", "b", "c", "d", "x"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outage_against_a_search(spark, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    neighbours = {}
    for r in spark.read.parquet(f"{tables_dir}/peer_adjacency.parquet").collect():
        ids = r.line.split()
        for v in ids:
            neighbours.setdefault(v, set()).add(ids[0])
            neighbours.setdefault(ids[0], set()).add(v)
    failed = set(graph_jobs.DEFAULT_SOURCES)
    want, seen = set(), set(failed)
    for start in sorted(neighbours):
        if start in seen:
            continue
        part, front = {start}, [start]
        while front:
            fresh = neighbours[front.pop()] - part - failed
            part |= fresh
            front.extend(fresh)
        seen |= part
        want |= {(v, start, len(part)) for v in part}
    assert {tuple(r) for r in graph_jobs.peer_outage_job(spark, tables_dir).collect()} == want


def test_hops_keep_their_number_of_partitions(spark, monkeypatch):
    sizes, keep = [], graph.reliable_checkpoint

    def checkpoint(df):
        kept = keep(df)
        sizes.append(kept.rdd.getNumPartitions())
        return kept

    monkeypatch.setattr(graph, "reliable_checkpoint", checkpoint)
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(5)], "src string, dst string")
    nodes = spark.createDataFrame([(str(i),) for i in range(6)], "node_id string")
    assert dict(graph.hop_distances(edges, nodes, ["0"]).collect()) == {str(i): i for i in range(6)}
    assert max(sizes) <= spark.sparkContext.defaultParallelism
