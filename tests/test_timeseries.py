"""Candles, features, labels, rolling windows and splits."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import timeseries
from quarry.plans import price_jobs
from quarry.plans.sql import load_sql

from result_rows import duck_rows, normalized_rows


def features_from_closes(spark, closes, exchange="x.btcusd", start=1477785600, step=60):
    rows = [(exchange, pd.Timestamp(start + i * step, unit="s").to_pydatetime(), float(c), 0, 0.0)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "exchange string, timestamp_utc timestamp, price_close double, tx_count long, tx_volume_btc double")


def test_worked_example(spark):
    feats = features_from_closes(spark, range(1, 76))
    labelled = timeseries.direction_labels(feats)
    rolled = timeseries.rolling_features(labelled).orderBy("timestamp_utc").collect()
    assert len(rolled) == 65 and all(r.label == 1 for r in rolled)
    assert [rolled[i].price_1h_avg for i in (0, 60, 61)] == [1.0, 31.0, 32.0]


def test_nan_and_zero_mean(spark):
    closes = [1.0] * 5 + [float("nan")] + [1.0] * 20 + [0.0] * 70
    rolled = timeseries.rolling_features(timeseries.direction_labels(features_from_closes(spark, closes)))
    for r in rolled.collect():
        assert r.price_momentum is not None and not math.isnan(r.price_momentum)
        assert not math.isnan(r.price_1h_avg) and r.price_1h_avg != 0


def test_fewer_rows_than_horizon(spark):
    assert timeseries.direction_labels(features_from_closes(spark, range(5))).count() == 0


def frame_mean(values: pd.Series, is_null: pd.Series, rows: int) -> np.ndarray:
    """SQL mean over each row and the ``rows`` before it: nulls skipped, any NaN gives NaN."""
    v = values.to_numpy(dtype=float)
    null = is_null.to_numpy(dtype=bool)
    out = np.empty(len(v))
    for i in range(len(v)):
        lo = max(0, i - rows)
        keep = v[lo : i + 1][~null[lo : i + 1]]
        out[i] = np.nan if keep.size == 0 else (np.nan if np.isnan(keep).any() else keep.mean())
    return out


def brute_force(pdf: pd.DataFrame, horizon=10, rows=60):
    out = []
    for ex, g in pdf.sort_values(["exchange", "timestamp_utc"], kind="stable").groupby("exchange"):
        g = g.reset_index(drop=True)
        g["future_price"] = g["price_close"].shift(-horizon)
        g = g[g["future_price"].notna() & ~np.isnan(g["future_price"])].reset_index(drop=True)
        g["label"] = (g["future_price"] > g["price_close"] * 1.001).astype(int)
        g["price_1h_avg"] = frame_mean(g["price_close"], g["close_null"], rows)
        g["tx_volume_btc_1h_avg"] = frame_mean(g["tx_volume_btc"], g["tx_volume_btc"].isna() & False, rows)
        g["tx_count_1h_max"] = g["tx_count"].rolling(rows + 1, min_periods=1).max()
        g["price_momentum"] = np.where(g["price_1h_avg"] == 0, np.nan, g["price_close"] / g["price_1h_avg"])
        g = g[~np.isnan(g["price_momentum"]) & ~np.isnan(g["tx_volume_btc_1h_avg"])]
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labels_and_rolling_against_brute_force(spark, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    feats = price_jobs._features(spark, tables_dir)
    want = brute_force(feats.select("exchange", "timestamp_utc", "price_close", F.col("price_close").isNull().alias("close_null"),
                                    "tx_count", "tx_volume_btc").toPandas())
    got = price_jobs.rolling_hour_features(spark, tables_dir).toPandas()
    assert len(got) == len(want)
    key = ["exchange", "timestamp_utc", "price_close", "future_price"]
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    for c in ["label", "tx_count_1h_max"]:
        assert (g[c].astype(int).to_numpy() == w[c].astype(int).to_numpy()).all()
    for c in ["price_1h_avg", "price_momentum", "tx_volume_btc_1h_avg"]:
        assert np.allclose(g[c].to_numpy(), w[c].to_numpy(), rtol=1e-12, atol=1e-9)


def test_features_keep_candle_count_and_balance(spark, sf001):
    candles = price_jobs.normalize_candles(spark, sf001).count()
    assert price_jobs._features(spark, sf001).count() == candles
    labels = price_jobs.direction_labels(spark, sf001)
    per_ex = {r.exchange: r["count"] for r in labels.groupBy("exchange").count().collect()}
    bal = price_jobs.direction_label_balance(spark, sf001).groupBy("exchange").agg(F.sum("n").alias("n")).collect()
    assert {r.exchange: r.n for r in bal} == per_ex


def test_keyed_split_is_stable(spark, sf001):
    rows = price_jobs.rolling_hour_features(spark, sf001)
    a = {(r.exchange, r.timestamp_utc): r.split for r in timeseries.keyed_split(rows).collect()}
    b = {(r.exchange, r.timestamp_utc): r.split for r in timeseries.keyed_split(rows.repartition(7)).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.2) <= 0.01 + 2 / math.sqrt(n)


def test_time_slice_edges(spark):
    feats = features_from_closes(spark, range(200), start=1477785600 - 3600)
    got = timeseries.time_slice(feats, "2016-10-30 01:00:00", "2016-10-30 02:00:00").count()
    assert got == 61


ORACLES = [
    (price_jobs.normalize_candles, "normalize_candles"),
    (price_jobs.candle_time_slice, "candle_time_slice"),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[s for _, s in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, job, sql, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    got = job(spark, tables_dir)
    cols, expected = duck_rows(load_sql(sql), tables_dir, ["price_candles"])
    assert got.columns == cols
    assert normalized_rows(got.collect()) == normalized_rows(expected)


def test_small_chunks_match_whole_series(spark, sf001):
    feats = price_jobs._features(spark, sf001)
    whole = timeseries.rolling_features(timeseries.direction_labels(feats))
    small = timeseries.rolling_features(timeseries.direction_labels(feats, chunk_rows=64), chunk_rows=61)
    assert normalized_rows(small.collect()) == normalized_rows(whole.collect())


def test_neighbours_need_long_enough_chunks(spark):
    with pytest.raises(ValueError):
        timeseries.rolling_features(features_from_closes(spark, range(80)), rows=60, chunk_rows=30)


def test_pipeline_reruns_only_missing_stages(spark, sf0001, tmp_path, monkeypatch):
    cfg = price_jobs.DirectionConfig(
        block_files=f"{sf0001}/block_files.parquet",
        candles=f"{sf0001}/price_candles.parquet",
        work_dir=str(tmp_path / "work"),
    )
    first = price_jobs.run_pipeline(spark, cfg).collect()
    assert sorted(r.metric for r in first) == ["auc", "test_set_size", "training_set_size"]

    def no_ingest(*args, **kwargs):
        raise AssertionError("transactions table exists; ingest must be skipped")

    monkeypatch.setattr(price_jobs, "ingest_transactions", no_ingest)
    second = price_jobs.run_pipeline(spark, cfg).collect()
    assert [r.value for r in sorted(second, key=lambda r: r.metric)][1:] == [r.value for r in sorted(first, key=lambda r: r.metric)][1:]
    from quarry.sources.textfiles import read_metrics

    log = read_metrics(spark, cfg.metrics_path).collect()
    assert len(log) == 6


def test_config_from_one_mapping():
    cfg = price_jobs.DirectionConfig.from_mapping(
        {"paths": {"block_files": "b", "candles": "c", "work_dir": "w"}, "params": {"horizon": 5, "seed": 7}}
    )
    assert (cfg.block_files, cfg.candles, cfg.work_dir, cfg.horizon, cfg.seed, cfg.rolling_rows) == ("b", "c", "w", 5, 7, 60)
    assert cfg.metrics_path == "w/metrics_log"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_minute_features_brute_force(spark, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    tx = price_jobs._transactions(spark, tables_dir).toPandas()
    tx["minute"] = tx["block_timestamp"] - tx["block_timestamp"] % 60
    act = tx.groupby("minute").agg(tx_count=("n_inputs", "size"), tx_volume_btc=("total_amount_btc", "sum"),
                                   avg_inputs=("n_inputs", "mean"), avg_outputs=("n_outputs", "mean"))
    candles = spark.read.parquet(f"{tables_dir}/price_candles.parquet").toPandas()
    candles["minute"] = candles["timestamp"].astype("int64")
    want = candles.merge(act, left_on="minute", right_index=True, how="left").fillna(
        {"tx_count": 0, "tx_volume_btc": 0.0, "avg_inputs": 0.0, "avg_outputs": 0.0})
    got = price_jobs._features(spark, tables_dir).toPandas()
    assert len(got) == len(want)
    key = ["exchange", "unix_timestamp"]
    g = got.sort_values(key, kind="stable").reset_index(drop=True)
    w = want.rename(columns={"timestamp": "unix_timestamp"}).sort_values(key, kind="stable").reset_index(drop=True)
    assert (g["tx_count"].to_numpy() == w["tx_count"].astype("int64").to_numpy()).all()
    for c in ["tx_volume_btc", "avg_inputs", "avg_outputs"]:
        assert np.allclose(g[c].to_numpy(), w[c].to_numpy(), rtol=1e-12, atol=1e-9)


def test_model_split_sizes_and_predictions(spark, sf001):
    cfg = price_jobs._config(spark, sf001, None, "direction_check")
    _, rows = price_jobs.fit_direction_model(price_jobs.label_features(price_jobs._features(spark, sf001), cfg), cfg)
    n = rows.count()
    n_test = rows.where("split = 'test'").count()
    preds = price_jobs.direction_predictions(spark, sf001).collect()
    assert len(preds) == n_test and abs(n_test / n - 0.2) <= 0.01 + 2 / math.sqrt(n)
    assert all(0.0 <= p.probability <= 1.0 and p.prediction == (1.0 if p.probability > 0.5 else 0.0) for p in preds)


def test_pipeline_inputs_from_raw_files(spark, sf0001, tmp_path):
    blocks = spark.read.parquet(f"{sf0001}/block_files.parquet").collect()
    folder = tmp_path / "blocks"
    folder.mkdir()
    for i, r in enumerate(blocks):
        (folder / f"blk{i:05d}.dat").write_bytes(bytes(r.content))
    candles = spark.read.parquet(f"{sf0001}/price_candles.parquet").toPandas()
    candles.rename(columns={"timestamp": "Timestamp", "open": "Open", "high": "High", "low": "Low", "close": "Close",
                            "volume": "Volume", "volume_currency": "Volume_(Currency)", "weighted_price": "Weighted_Price"}
                   ).drop(columns=["exchange"]).to_csv(tmp_path / "candles.csv", index=False)
    files = price_jobs.DirectionConfig(
        str(folder / "*.dat"), str(tmp_path / "candles.csv"), "", block_format="binaryFile", candle_format="csv", exchange="one"
    )
    raw = price_jobs.read_block_input(spark, files)
    stored = price_jobs.read_block_input(spark, price_jobs.DirectionConfig(f"{sf0001}/block_files.parquet", "", ""))
    n_raw = price_jobs.ledger.decode_transactions(raw).count()
    n_stored = price_jobs.ledger.decode_transactions(stored).count()
    assert n_raw == n_stored > 0
    csv = price_jobs.read_candle_input(spark, files)
    assert csv.count() == len(candles) and "close" in csv.columns
    features = price_jobs.build_features(csv, price_jobs.ledger.decode_transactions(raw))
    assert features.where("exchange = 'one' and tx_count > 0").count() > 0
