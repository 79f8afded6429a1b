"""Exact copies against a plain grouping; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.exact_copies import mark_copies

SCHEMA = "doc_id long, text string, hash string, kept boolean, times int"
TEXTS = [None, "", " ", "\t\n", "a b", "a  b", "a\r\nb", "A b", " a b", "a b", "é\x0b\x0cx", "é x", "long  " * 50_000, "long " * 50_000]


def plain(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, ids[0], len(ids), at == 0, digest) for at, i in enumerate(ids)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("weak", [False, True])
def test_equals_a_plain_grouping(spark, weak):
    rows = [(i * 7 % 50, TEXTS[i % len(TEXTS)]) for i in range(50)]
    rows += [(3, "twice"), (3, "twice"), (None, "twice"), (None, "unnamed"), (None, "unnamed")]
    docs = spark.createDataFrame([(*r, "x", True, 1) for r in rows], SCHEMA).repartition(4)
    # with the weak hash all texts meet in one group and only their bytes tell them apart
    got = mark_copies(docs, lambda text: F.lit("same")) if weak else mark_copies(docs)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows)


def test_runs_without_python_and_on_an_empty_table(spark):
    got = mark_copies(spark.createDataFrame([], SCHEMA))
    assert got.collect() == []
    assert "Python" not in got._jdf.queryExecution().toString()
