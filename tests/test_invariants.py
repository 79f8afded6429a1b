"""Invariants: tokenization against plain Python, partitioning independence, JVM-only plans."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import text

ALPHABET = st.sampled_from(list("abcXYZ  \t\r'-.,09éßİœK"))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=60), min_size=1, max_size=200))
def test_tokens_match_python_lowercase_and_regex(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: r.tokens for r in text.tokenize(df).collect()}
    assert got == {i: re.findall("[a-z]+", s.lower()) for i, s in enumerate(lines)}


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
