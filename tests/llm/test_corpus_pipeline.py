"""The corpus pipeline on a small table that is made up for the test."""

from __future__ import annotations

import collections
import random

import corpus_pipeline


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(90 + seed)) + "."


def test_missing_and_repeated_ids(spark, tmp_path):
    texts = [prose(i) for i in range(6)]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip([7, 7, 7, None, None, 8], texts)] + [(8, texts[5], "en", "web", 1)] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    copies = collections.Counter((r.doc_id, tuple(r.tokens)) for r in result.collect())
    assert collections.Counter(doc_id for doc_id, _ in copies) == {7: 3, None: 2, 8: 1}
    assert set(copies.values()) <= {1, 2} and corpus_pipeline.ROW not in result.columns


def test_other_columns_pass_through(spark):
    names = ["words", "lines", "row_id", "copies", "copy", "kept", "all_lines", "good_lines", "all_chars", "times", "component_id", "size", "a.b"]
    rows = [(i, t, None, None, None, *(f"{n}{i}" for n in names)) for i, t in enumerate([prose(1), prose(2), None, "", " ".join(map(prose, range(3, 300)))])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), stage(spark, docs, "").schema)
        assert docs.columns[: len(columns)] == columns, name
    found = docs.collect()
    assert {r.doc_id for r in found} == {0, 1, 4}
    assert all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
