"""Corpus statistics: worked examples, invariants and reference SQL."""

from __future__ import annotations

import math

import pytest

from quarry.operators import text
from quarry.plans import text_jobs

from result_rows import normalized_rows

EXAMPLE = ["A perfect day, a perfect day.", "", "Perfect night", "day"]


@pytest.fixture()
def example(spark):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(EXAMPLE)], "line_id long, line string")


def as_dict(df, key_cols, val):
    return {tuple(r[c] for c in key_cols): r[val] for r in df.collect()}


def test_tokens_edge_cases(spark):
    rows = [
        (1, "pleas'd kelnèr"),
        (2, None),
        (3, "   \t "),
        (4, "İSTRA 1066. Go-go\r"),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r.line_id: r.tokens for r in text.tokenize(df).collect()}
    assert got == {1: ["pleas", "d", "keln", "r"], 2: [], 3: [], 4: ["i", "stra", "go", "go"]}


def test_word_count_example(example):
    assert as_dict(text.word_count(example), ["token"], "count") == {
        ("day",): 3, ("perfect",): 3, ("a",): 2, ("night",): 1}


def test_followers_example(example):
    assert as_dict(text.followers(example, "perfect", 2), ["follower"], "count") == {("day",): 2}


def test_bigram_frequency_example(example):
    got = as_dict(text.bigram_frequency(text.bigram_counts(example)), ["w1", "w2"], "rel_freq")
    assert got == pytest.approx({("a", "perfect"): 1.0, ("day", "a"): 1.0,
                                 ("perfect", "day"): 2 / 3, ("perfect", "night"): 1 / 3})


def test_stripes_flatten_to_pairs(example, spark):
    counts = text.bigram_counts(example)
    a = normalized_rows(text.bigram_frequency(counts).collect())
    b = normalized_rows(text.stripes_to_frequency(text.bigram_stripes(counts)).collect())
    assert a == b


def test_same_line_pmi_example(example):
    got = as_dict(text.pmi_pairs(example, 40, 1), ["x", "y"], "pmi")
    assert got == pytest.approx({("a", "day"): math.log10(2), ("a", "perfect"): 0.0,
                                 ("day", "perfect"): 0.0, ("night", "perfect"): 0.0}, abs=1e-12)


def test_pmi_truncation_before_dedupe(spark):
    # 40 distinct words then a repeat and a new word at position 42
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    line = " ".join(["zz"] + words[:39] + ["zz", "newword"])
    df = spark.createDataFrame([(1, line)], "line_id long, line string")
    toks = text.limit_line_tokens(df).collect()[0].tokens
    assert len(toks) == 40 and "newword" not in toks and toks[0] == "zz"


def test_pmi_stripes_mirror(example):
    pairs = text.pmi_pairs(example, 40, 1)
    stripes = text.pmi_stripes(pairs)
    assert stripes.count() == 2 * pairs.count()
    s = as_dict(stripes, ["x", "y"], "pmi")
    assert all(s[(y, x)] == v for (x, y), v in s.items())


def test_bigram_pmi_example(example):
    got = as_dict(text.bigram_pmi(example, 40, 1), ["w1", "w2"], "pmi")
    assert got == pytest.approx({("day", "a"): math.log10(6), ("a", "perfect"): math.log10(3),
                                 ("perfect", "day"): math.log10(2), ("perfect", "night"): math.log10(2)})


def test_empty_corpus(spark):
    df = spark.createDataFrame([], "line_id long, line string")
    assert text.word_count(df).count() == 0
    assert text.pmi_pairs(df).count() == 0
    assert text.bigram_pmi(df).count() == 0


def test_heavy_hitters_and_distinct(spark, sf001):
    lines = text_jobs.corpus(spark, sf001)
    counts = {r.token: r["count"] for r in text.word_count(lines).collect()}
    total = sum(counts.values())
    hh = {r.token: r.est_count for r in text.heavy_hitter_words(lines).collect()}
    assert {t for t, c in counts.items() if c >= 0.001 * total} <= set(hh)
    assert all(counts[t] >= 0.0009 * total and abs(c - counts[t]) <= 0.0001 * total for t, c in hh.items())
    est = text.approx_distinct_tokens(lines).collect()[0]
    assert est.total_tokens == total
    assert abs(est.distinct_tokens - len(counts)) <= 0.02 * len(counts)


ORACLES = [
    (text_jobs.tokenize_lines, "tokenize_lines"),
    (text_jobs.word_count, "word_count"),
    (text_jobs.word_count_top10_job, "word_count_top10"),
    (text_jobs.followers_report_job, "followers_of_perfect"),
    (text_jobs.limit_tokens, "limit_tokens_40_distinct"),
    (text_jobs.same_line_pmi_report_job, "same_line_pmi"),
    (text_jobs.pmi_stripes, "same_line_pmi_stripes"),
    (text_jobs.bigram_counts, "bigram_counts"),
    (text_jobs.bigram_frequency, "bigram_frequency"),
    (text_jobs.bigram_frequency_top50_job, "bigram_frequency_top50"),
    (text_jobs.bigram_stripes, "bigram_stripes"),
    (text_jobs.bigram_pmi, "bigram_pmi"),
    (text_jobs.bigram_pmi_top100_job, "bigram_pmi_top100"),
    (text_jobs.file_keywords_job, "file_keywords"),
    (text_jobs.phrase_search_job, "phrase_search"),
]


def test_keywords_of_files(spark, tmp_path):
    rows = [("one", "a b b"), ("two", "a c"), ("two", None)]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    got = {(r.file_name, r.rank, r.token, r["count"], r.files, r.weight) for r in text.file_keywords(lines).collect()}
    assert got == {("one", 1, "b", 2, 1, 0.602059991), ("two", 1, "c", 1, 1, 0.301029996)}
    assert text.file_keywords(lines.limit(0)).count() == 0


def test_phrases_overlap_but_stay_inside_a_line(spark):
    rows = [("b", 0, 1, "day day day"), ("a", 5, 2, "Perfect"), ("a", 6, 3, "day"), ("a", 7, 4, "A day; day!"), ("a", 8, 5, None)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line_id long, line string")
    asked = [(1, "day day"), (2, "DAY  day"), (3, "perfect day"), (4, " ?"), (5, "day"), (6, "a day day day")]
    queries = spark.createDataFrame(asked, "query_id long, query string")
    got = {r.query_id: tuple(r)[1:] for r in text.phrase_matches(lines, queries).collect()}
    assert got == {
        1: ("day day", 3, 2, 2, 4),
        2: ("day day", 3, 2, 2, 4),
        3: ("perfect day", 0, 0, 0, None),
        4: ("", 0, 0, 0, None),
        5: ("day", 6, 3, 2, 3),
        6: ("a day day day", 0, 0, 0, None),
    }
    assert {r.occurrences for r in text.phrase_matches(lines, queries.where("query_id = 4")).collect()} == {0}
    assert text.phrase_matches(lines.limit(0), queries).agg({"occurrences": "sum"}).first()[0] == 0


def test_phrase_search_shuffles_no_lines(spark):
    lines = spark.createDataFrame([(1, "f", 0, "day by day")], "line_id long, file_name string, line_no long, line string")
    found = text.phrase_matches(lines, spark.createDataFrame([(1, "day")], "query_id long, query string"))
    assert [tuple(r) for r in found.collect()] == [(1, "day", 2, 1, 1, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in plan.splitlines() if "hashpartitioning" in step and "line_id" in step.split("hashpartitioning")[1]]
