"""Using the direction model: forecasts of new candles, tests on later time, and the logged quality."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import direction_model, timeseries
from quarry.plans import price_jobs

SMALL = {"max_iter": 2, "max_depth": 2}


def rank_quality(rows) -> float:
    """Share of (up, not up) pairs that the score puts in the right order."""
    up, down = [[s for s, label in rows if label == want] for want in (1, 0)]
    return sum((u > d) + (u == d) / 2 for u in up for d in down) / (len(up) * len(down))


def test_logged_auc_follows_from_the_predictions(spark, sf001, tmp_path):
    metrics = price_jobs.direction_model_job(spark, sf001, str(tmp_path)).collect()
    scored = price_jobs.direction_predictions(spark, sf001).collect()
    logged = {r.metric: r.value for r in metrics}
    assert logged["test_set_size"] == len(scored)
    assert logged["auc"] == pytest.approx(rank_quality([(r.probability, r.label) for r in scored]), abs=1e-9)


def test_forecast_reads_the_stored_model(spark, sf001, tmp_path):
    importances = price_jobs.train_direction_gbt(spark, sf001, str(tmp_path)).collect()
    assert [r.feature for r in importances] == list(timeseries.MODEL_FEATURES)
    assert sum(r.importance for r in importances) == pytest.approx(1)
    path = importances[0].model_path
    first = price_jobs.direction_forecast_job(spark, sf001, path).collect()
    again = price_jobs.direction_forecast_job(spark, sf001, path).collect()
    assert sorted(first) == sorted(again)

    series = {}
    for r in price_jobs.minute_features_job(spark, sf001).collect():
        if r.price_close is not None and not math.isnan(r.price_close):
            series.setdefault(r.exchange, {})[r.unix_timestamp] = r
    want = {}
    for exchange, candles in series.items():
        ordered = [candles[t] for t in sorted(candles)]
        for at in range(max(0, len(ordered) - 10), len(ordered)):
            frame = ordered[max(0, at - 60) : at + 1]
            mean = sum(c.price_close for c in frame) / len(frame)
            want[exchange, ordered[at].unix_timestamp] = (ordered[at].price_close / mean, max(c.tx_count for c in frame))
    got = {(r.exchange, r.unix_timestamp): r for r in first}
    assert got.keys() == want.keys()
    for key, r in got.items():
        assert (r.price_momentum, r.tx_count_1h_max) == pytest.approx(want[key])
        assert 0 <= r.probability <= 1 and r.prediction == float(r.probability > 0.5)


def test_candle_without_momentum_has_no_forecast(spark, sf001, tmp_path):
    path = price_jobs.train_direction_gbt(spark, sf001, str(tmp_path)).first().model_path
    rows = [("still", float(60 * i), 0.0, 1, 0.5) for i in range(3)]  # made up: the price is always 0
    features = spark.createDataFrame(rows, "exchange string, unix_timestamp double, price_close double, tx_count long, tx_volume_btc double")
    got = price_jobs.forecast(timeseries.with_timestamp(features, "unix_timestamp"), path).collect()
    assert [(r.price_momentum, r.probability, r.prediction) for r in got] == [(None, None, None)] * 3


def labelled(spark, rows):
    frame = spark.createDataFrame(rows, "exchange string, t long, label int, price_close double")
    extra = {c: F.lit(1.0) for c in timeseries.MODEL_FEATURES if c != "price_close"}
    return frame.withColumns({"timestamp_utc": F.timestamp_seconds("t"), **extra}).drop("t")


def test_backtest_trains_on_the_past_only(spark):
    # invented series: two exchanges, the second starts late and has repeated rows
    rows = [("a", t, t % 2, float(t % 2)) for t in range(101)] + [("b", t // 2 * 2, 1 - t % 4 // 2, 0.5) for t in range(50, 101)]
    got = price_jobs.backtest(labelled(spark, rows), **SMALL).orderBy("fold").collect()
    span = lambda t: min(t * 5 // 100, 4) + 1
    for fold in range(1, 5):
        past = {e: sum(1 for r in rows if r[0] == e and span(r[1]) <= fold) for e in "ab"}
        tested = sum(1 for r in rows if span(r[1]) == fold + 1)
        assert tuple(got[fold - 1])[:3] == (fold, sum(max(0, n - 10) for n in past.values()), tested)
    assert got[0].auc == 1.0  # only "a" has rows there, and its price tells the label


def test_training_passes_have_few_tasks(spark, monkeypatch):
    rows = labelled(spark, [("a", t, t % 2, 1.0) for t in range(100)]).repartition(40)
    assert {p.train.rdd.getNumPartitions() for p in price_jobs.time_folds(rows)} == {1}
    monkeypatch.setattr(direction_model, "TASK_ROWS", 30)
    dealt = direction_model.in_large_tasks(rows)
    assert dealt.rdd.getNumPartitions() == 4 and dealt.count() == 100


def test_backtest_on_odd_input(spark):
    one_time = [("a", 5, i % 2, 1.0) for i in range(30)]
    got = price_jobs.backtest(labelled(spark, one_time), **SMALL).orderBy("fold").collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, None), (2, 0, 0, None), (3, 0, 0, None), (4, 0, 30, None)]
    assert price_jobs.backtest(labelled(spark, []), **SMALL).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_choice(spark, folder, sf001, tmp_path):
    tables_dir = sf001.replace("sf0.01", folder)
    rows = price_jobs.rolling_hour_features(spark, tables_dir)
    cfg = price_jobs.DirectionConfig(block_files="", candles="", work_dir=str(tmp_path), gbt=SMALL)
    got = {r.candidate: r for r in price_jobs.choose_direction_model(rows, cfg).collect()}
    assert list(got) == ["gbt", "logistic", "momentum"]

    tests = [p.test.collect() for p in price_jobs.time_folds(rows) if p.train_rows]
    counted = [t for t in tests if len({r.label for r in t}) == 2]
    assert {r.folds for r in got.values()} == {len(counted)}
    if not counted:
        assert not any(r.chosen for r in got.values())
        return
    by_hand = [rank_quality([(r.price_momentum, r.label) for r in t]) for t in counted]
    assert got["momentum"].mean_auc == pytest.approx(sum(by_hand) / len(by_hand), abs=1e-9)
    best = max(r.mean_auc for r in got.values())
    assert [r.candidate for r in got.values() if r.chosen] == [next(n for n, r in got.items() if r.mean_auc == best)]
    features = price_jobs.minute_features_job(spark, tables_dir)
    forecast = price_jobs.forecast(features, cfg.model_path).where("price_momentum is not null").collect()
    assert forecast and all(0 <= r.probability <= 1 for r in forecast)


def test_untrained_model_can_be_stored(spark, tmp_path):
    rows = spark.createDataFrame([(0.9,), (1.0,), (1.2,)], "price_momentum double")
    direction_model.momentum_model(rows).write().overwrite().save(str(tmp_path / "model"))
    scored = direction_model.predict_gbt(direction_model.load_gbt(str(tmp_path / "model")), rows)
    assert scored.columns == ["price_momentum", "probability", "prediction"]
    low, even, high = [r.probability for r in scored.orderBy("price_momentum").collect()]
    assert low < even == 0.5 < high


def test_no_candles_no_choice(spark, sf0001, tmp_path):
    rows = price_jobs.rolling_hour_features(spark, sf0001).limit(0)
    cfg = price_jobs.DirectionConfig(block_files="", candles="", work_dir=str(tmp_path), gbt=SMALL)
    got = price_jobs.choose_direction_model(rows, cfg).collect()
    assert [(r.folds, r.mean_auc, r.chosen) for r in got] == [(0, None, False)] * 3
