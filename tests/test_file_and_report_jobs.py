"""Jobs over text and CSV files, hourly candles, hop distances and search precision."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, timeseries
from quarry.plans import graph_jobs, price_jobs, spam_jobs, text_jobs
from quarry.sources.tables import read_prices
from quarry.sources.textfiles import read_predictions

from result_rows import normalized_rows


def test_words_of_split_files_count_one_file(spark, tmp_path):
    for part, content in {"a/1": "Day one\nday", "a/2": "day\r\n", "b/1": "one"}.items():
        name, number = part.split("/")
        folder = tmp_path / f"file_name={name}"
        folder.mkdir(exist_ok=True)
        (folder / f"part-{number}.txt").write_text(content, newline="")
    rows = text_jobs.count_words_of_files(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in rows} == {("day", 3, 1), ("one", 2, 2)}


def test_candle_csv_without_optional_columns(spark, tmp_path):
    (tmp_path / "c.csv").write_text("Timestamp,Open,High,Low,Close,Volume,Weighted_Price\n60.0,1.5,NaN,1,2,,0.1\n")
    row = read_prices(spark, str(tmp_path), "x").first()
    assert normalized_rows([row]) == [("x", 60.0, 1.5, "NaN", 1.0, 2.0, None, None, 0.1)]


def test_hourly_candles_skip_unusable_and_repeated_minutes(spark):
    nan = float("nan")
    rows = [
        ("x", 3660.0, 5.0, 6.0, 4.0, 5.5, 1.0),
        ("x", 3600.0, nan, nan, nan, nan, nan),
        ("x", 7140.0, 7.0, 9.0, 7.0, 8.0, 2.0),
        ("x", 3660.0, 5.0, 6.0, 4.0, 5.5, 1.0),
        ("x", 7200.0, 1.0, 1.0, 1.0, None, 1.0),
    ]
    candles = spark.createDataFrame(
        rows, "exchange string, timestamp double, open double, high double, low double, close double, volume double"
    )
    hours = timeseries.hourly_candles(candles).withColumn("hour_start", F.unix_timestamp("hour_start")).collect()
    assert [tuple(h) for h in hours] == [("x", 3600, 5.0, 9.0, 4.0, 8.0, 3.0, 2)]


def test_hop_distances(spark):
    lines = spark.createDataFrame([(1, "a b c"), (2, "c d d c"), (3, "e a")], "line_id long, line string")
    edges, nodes = graph.adjacency_edges(lines), graph.graph_nodes(lines)
    assert dict(graph.hop_distances(edges, nodes, ["a"]).collect()) == {"a": 0, "b": 1, "c": 1, "d": 2, "e": None}
    with pytest.raises(ValueError):
        graph.hop_distances(edges, nodes, ["z"])


def test_trained_models_rank_spam(spark, sf001, tmp_path):
    report = spam_jobs.spam_train_evaluate_job(spark, sf001, str(tmp_path)).collect()
    assert len(report) == 8
    labels = {r.doc_id: [] for r in spam_jobs.qrels(spark, sf001).collect()}
    for r in spam_jobs.qrels(spark, sf001).collect():
        labels[r.doc_id].append(r.label)
    stored = read_predictions(spark, f"{tmp_path}/predictions", ("evaluation", "tested_on"))
    for row in (r for r in report if r.tested_on == "test"):
        own = stored.where(f"evaluation = '{row.evaluation}' and tested_on = 'test'").collect()
        pairs = [(p.score, label) for p in own for label in labels.get(p.doc_id, [])]
        spam, ham = ([s for s, label in pairs if (label == 1.0) == side] for side in (True, False))
        wins = sum((s > h) + 0.5 * (s == h) for s in spam for h in ham)
        assert (row.examples, row.positives) == (len(pairs), len(spam))
        assert row.auc == (pytest.approx(wins / (len(spam) * len(ham))) if spam and ham else None)


def test_reports_replace_earlier_ones(spark, sf0001, tmp_path):
    jobs = [
        text_jobs.word_count_top10_job, text_jobs.followers_report_job, text_jobs.same_line_pmi_report_job,
        text_jobs.bigram_frequency_top50_job, text_jobs.bigram_pmi_top100_job, graph_jobs.pagerank_top20_job,
        spam_jobs.spam_train_job, spam_jobs.spam_apply_job, spam_jobs.ensemble_vote, spam_jobs.spam_auc_report_job,
        spam_jobs.predictions_file_roundtrip, price_jobs.train_direction_gbt, price_jobs.unique_blocks_job,
    ]
    for job in jobs:
        out = str(tmp_path / job.__name__)
        first = normalized_rows(job(spark, sf0001, out_dir=out).collect())
        assert normalized_rows(job(spark, sf0001, out_dir=out).collect()) == first, job.__name__


def test_features_without_candles(spark, sf0001, tmp_path):
    blocks = spark.read.parquet(f"{sf0001}/block_files.parquet")
    assert price_jobs.candle_csv_features(blocks, {}, str(tmp_path)).collect() == []
