"""The Merkle manifest against a plain recursive tree; all rows are made up for the test."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quarry.llm.merkle_manifest import build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, at int, node string"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node what stands left and right of it on the way up."""
    ways, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(owner):
            run = at // 16 * 16
            ways[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        owner = [at // 16 for at in owner]
    return nodes[0], ways


def plain_manifest(rows: list[tuple]) -> dict:
    """By row: leaf, subroot, root, digest of the proof, folded root of the upper-cased text."""
    key = lambda r: (r[1] is not None, (r[1] or "").encode())
    trees = [sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for _, g in groupby(sorted(rows, key=key), key)]
    subroots = [climb([leaf(r) for r in tree]) for tree in trees]
    root, above = climb([s for s, _ in subroots])
    found = {}
    for tree, (subroot, ways), top in zip(trees, subroots, above):
        for row, way in zip(tree, ways):
            claimed = leaf((*row[:4], row[4] and row[4].upper()))
            for left, right in way + top:
                claimed = h(left, claimed, right)
            found[row] = (leaf(row), subroot, root, h(*(s for pair in way + top for s in pair)), claimed, claimed == root)
    return found


@pytest.mark.parametrize("sources", [1, 40])
def test_every_proof_equals_the_plain_tree(spark, sources):
    names = [None, "", "é", "Z", "a"] + [f"web{i}" for i in range(sources)]
    rows = [(i, "big", "en", i, f"text {i}") for i in range(300)]
    rows += [(1000 + i, names[i % len(names)], None, None, None if i % 3 else f"NO LOWER {i}") for i in range(3 * len(names))]
    rows += [(None, "big", "de", 1, "no id"), (7, "big", "en", 7, "id twice"), (8, "big", "en", 8, "long " * 100_000)]
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)
    got = build_manifest(docs.repartition(5), F.upper("text"), levels=1).collect()
    assert sorted(r[1:] for r in got) == sorted(plain_manifest(rows).values())
    leaves = {leaf(r): r[0] for r in rows}
    assert all(leaves[r.leaf] == r.doc_id for r in got)


def test_repeated_rows_and_production_width(spark):
    rows = [(1, "a", "en", 1, "same")] * 3 + [(2, "a", "en", 1, "other")]
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)
    got = build_manifest(docs).collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert build_manifest(docs.limit(1)).first()[1:4] == (leaf(rows[0]),) * 3


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
