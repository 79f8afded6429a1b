"""Hard negatives against a search of all pairs; all vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives
from quarry.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, leaf int, rank int, score int"


def plain(rows: list[tuple], step: int) -> list[tuple]:
    valid = sorted({(i, l, tuple(v)) for i, v, l in rows if l is not None and v and all(x is not None and math.isfinite(x) for x in v)})
    ids, labels = np.array([r[0] for r in valid]), np.array([r[1] for r in valid])
    vectors = np.array([[math.floor(256 * x) for x in r[2]] for r in valid], dtype=np.int64)
    out = []
    for a in np.flatnonzero(ids % step == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            low, high = 80 * scores[p], 100 * scores[p]
            hard = [i for i in order if labels[i] != labels[a] and low <= 100 * scores[i] <= high][:5]
            out += [(ids[a], ids[p], r + 1, ids[n], scores[p], scores[n]) for r, n in enumerate(hard)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)  # several levels and blocks
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 6))
    data = centers[rng.integers(0, 12, 600)] + spread * rng.normal(size=(600, 6))
    data[100:250] = data[100]  # one very common vector
    rows = [(i, v.tolist(), int(l)) for i, (v, l) in enumerate(zip(data / 3, rng.integers(0, 3, 600)))]
    rows += rows[:40]
    rows += [(1000, None, 1), (1020, [0.1] * 6, None), (1040, [None] * 6, 1), (1060, [float("nan")] * 6, 1), (1080, [float("inf")] * 6, 2), (1100, [0.0] * 6, 0)]
    got = mine_hard_negatives(spark.createDataFrame([(*r, 1, 1, 1) for r in rows], SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 20)


def test_distant_subtrees_are_left_out():
    rng = np.random.default_rng(5)
    data = np.repeat(rng.normal(size=(8, 5)) * 100, 50, axis=0) + rng.normal(size=(400, 5))
    tree = hard_negatives.SplitTree(data, 2, float((data**2).sum(axis=1).max()))
    leaf, seen = tree.place(data)
    for n in np.unique(leaf):
        tree.learn_ranges(int(n), seen[leaf == n].min(axis=0).ravel(), seen[leaf == n].max(axis=0).ravel())
    anchor = data[:1]
    scores = data @ anchor[0]
    low = np.sort(scores)[-20]
    reached = {leaf for leaf, _ in tree.reach(anchor, np.array([low]), np.array([np.inf]))}
    assert set(leaf[scores >= low]) <= reached and len(reached) < len(np.unique(leaf)) / 2


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
