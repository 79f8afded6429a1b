"""Value of chain transactions and the lag between activity and price moves, against plain Python."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pytest

from quarry.operators import valuation
from quarry.plans import price_jobs

TX = "block_timestamp long, total_amount_btc double"
CANDLES = "exchange string, timestamp double, close double"


def usable(value) -> bool:
    return value is not None and not math.isnan(value)


def value_by_hand(tx, candles):
    closes = defaultdict(dict)
    for exchange, at, close in candles:
        if usable(close):
            closes[exchange][at + 60] = close
    out = {}
    for exchange, known in closes.items():
        times = sorted(known)
        for at, btc in tx:
            row = out.setdefault((exchange, at // 3600 * 3600), [0, 0, None])
            row[0] += 1
            if i := bisect_right(times, at):
                row[1] += 1
                row[2] = (row[2] or 0.0) + btc * known[times[i - 1]]
    return out


def as_dict(df):
    return {(r.exchange, int(r.hour_start.timestamp())): [r.tx_count, r.priced, r.value] for r in df.collect()}


def assert_same_values(got, want):
    assert got.keys() == want.keys()
    for key, (count, priced, value) in want.items():
        assert got[key][:2] == [count, priced]
        assert got[key][2] == (None if value is None else pytest.approx(value, rel=1e-12))


def test_price_known_at_the_time(spark):
    day = 86_400
    candles = [
        ("x", 0.0, 10.0), ("x", 60.0, 20.0), ("x", 60.0, 20.0), ("x", 120.0, None), ("x", 180.0, float("nan")),
        ("x", 3.0 * day, 30.0), ("y", 5.0 * day, 7.0), ("z", 0.0, None),
    ]
    # before any price, on the second a close becomes known, after unusable minutes, days later
    tx = [(59, 1.0), (60, 1.0), (119, 2.0), (120, 1.0), (300, 1.0), (2 * day, 1.5), (3 * day + 59, 1.0), (3 * day + 60, 1.0)]
    got = as_dict(valuation.hourly_value(spark.createDataFrame(tx, TX), spark.createDataFrame(candles, CANDLES)))
    assert_same_values(got, value_by_hand(tx, candles))
    assert got["x", 0] == [5, 4, 10.0 + 20.0 + 20.0 + 20.0]
    assert got["y", 0] == [5, 0, None]


def test_empty_inputs_have_no_value(spark):
    tx, candles = spark.createDataFrame([(5, 1.0)], TX), spark.createDataFrame([("x", 0.0, 1.0)], CANDLES)
    assert valuation.hourly_value(tx.limit(0), candles).count() == 0
    assert valuation.hourly_value(tx, candles.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chain_value_of_the_tables(spark, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    tx = [(r.block_timestamp, r.total_amount_btc) for r in price_jobs.blocks_to_transactions_job(spark, tables_dir).collect()]
    candles = spark.read.parquet(f"{tables_dir}/price_candles.parquet").select("exchange", "timestamp", "close").collect()
    assert_same_values(as_dict(price_jobs.chain_value_job(spark, tables_dir)), value_by_hand(tx, candles))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_correlations(spark, folder, sf001):
    tables_dir = sf001.replace("sf0.01", folder)
    series = defaultdict(dict)
    for r in price_jobs.minute_features_job(spark, tables_dir).collect():
        series[r.exchange][r.unix_timestamp] = r
    got = {(r.exchange, r.lag_minutes): r for r in price_jobs.activity_price_lag_job(spark, tables_dir).collect()}
    assert len(got) == 121 * len(series)
    for exchange, rows in series.items():
        change = {
            t: r.price_close / rows[t - 60].price_close - 1
            for t, r in rows.items()
            if t - 60 in rows and usable(r.price_close) and usable(rows[t - 60].price_close) and rows[t - 60].price_close != 0
        }
        for lag in range(-60, 61):
            pairs = [(c, rows[t - 60 * lag]) for t, c in change.items() if t - 60 * lag in rows]
            row = got[exchange, lag]
            assert row.pairs == len(pairs)
            for name, found in (("tx_count", row.count_correlation), ("tx_volume_btc", row.volume_correlation)):
                x, y = [c for c, _ in pairs], [float(r[name]) for _, r in pairs]
                if len(set(x)) < 2 or len(set(y)) < 2:
                    assert found is None
                else:
                    assert found == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-8)


def test_sides_that_never_vary_have_no_correlation(spark):
    # invented minutes: "still" keeps its price, "one" has a single change, "gap" none, and a zero close gives no change
    rows = [("still", 60.0 * i, 5.0, i, 0.5 * i) for i in range(4)]
    rows += [("one", 0.0, 1.0, 1, 1.0), ("one", 60.0, 2.0, 2, 2.0), ("gap", 0.0, 1.0, 1, 1.0), ("gap", 120.0, 2.0, 2, 2.0)]
    rows += [("zero", 0.0, 0.0, 1, 1.0), ("zero", 60.0, 2.0, 2, 2.0), ("zero", 60.0, 2.0, 2, 2.0)]
    features = spark.createDataFrame(rows, "exchange string, unix_timestamp double, price_close double, tx_count long, tx_volume_btc double")
    got = valuation.activity_price_lag(features, reach=1).collect()
    assert {(r.exchange, r.lag_minutes): r.pairs for r in got} == {
        ("still", -1): 2, ("still", 0): 3, ("still", 1): 3, ("one", -1): 0, ("one", 0): 1, ("one", 1): 1,
        **{(e, lag): 0 for e in ("gap", "zero") for lag in (-1, 0, 1)},
    }
    assert {(r.count_correlation, r.volume_correlation) for r in got} == {(None, None)}
