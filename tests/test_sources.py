"""Sources and sinks: text lines, binary files, candle CSV, tables and the metrics log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import ordering, timeseries
from result_rows import normalized_rows
from quarry.sources import tables, textfiles


def test_read_lines_numbers_every_file_from_zero(spark, tmp_path):
    want = {}
    for f in range(3):
        path = tmp_path / f"part{f}.txt"
        lines = [f"file {f} line {i}" if i % 7 else "" for i in range(500 + 37 * f)]
        path.write_text("\n".join(lines) + "\n")
        want[f"file:{path}"] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = tables.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    assert set(by_file) == set(want)
    for name, lines in want.items():
        assert [by_file[name][i] for i in range(len(lines))] == lines


def test_binary_listing_and_contents(spark, tmp_path):
    (tmp_path / "a.dat").write_bytes(b"\xf9\xbe\xb4\xd9" + bytes(10))
    (tmp_path / "b.dat").write_bytes(b"")
    files = tables.scan_binary_files(spark, str(tmp_path / "*.dat"))
    listing = {os.path.basename(r.path): r.length for r in files.select("path", "length").collect()}
    # zero-length files produce no rows in Spark's file scan
    assert listing == {"a.dat": 14}
    content = files.where(F.col("path").endswith("a.dat")).select("content").collect()[0].content
    assert bytes(content[:4]) == b"\xf9\xbe\xb4\xd9"


def test_candle_files_with_different_headers(spark, tmp_path):
    # made up: the second file lacks a column and has the others in another order
    (tmp_path / "a.csv").write_text("Timestamp,Open,High,Low,Close,Volume,Volume_(Currency),Weighted_Price\n60,1,2,0.5,1.5,3,4.5,1.2\n")
    (tmp_path / "b c.csv").write_text("Close,Timestamp,Open,High,Low,Weighted_Price,Volume\r\n2,120,1.5,NaN,1,1.7,\r\n")
    df = tables.read_prices(spark, str(tmp_path), "x")
    assert normalized_rows(df.collect()) == normalized_rows([
        ("x", 60.0, 1.0, 2.0, 0.5, 1.5, 3.0, 4.5, 1.2), ("x", 120.0, 1.5, float("nan"), 1.0, 2.0, None, None, 1.7)])
    assert timeseries.normalize_prices(df).count() == 2


def test_candle_files_without_rows(spark, tmp_path):
    (tmp_path / "only_header.csv").write_text("Timestamp,Open,High,Low,Close,Volume\n")
    (tmp_path / "empty.csv").write_text("")
    df = tables.read_prices(spark, str(tmp_path), "x")
    assert df.collect() == [] and df.schema == tables.no_candles(spark).schema


def test_count_by_and_split(spark):
    df = spark.range(1000).withColumn("exchange", F.lit("x")).withColumn(
        "timestamp_utc", F.timestamp_seconds(F.col("id") * 60))
    assert ordering.count_by(df, F.col("id") % 2).count() == 2
    assert ordering.count_by(df).collect()[0]["count"] == 1000
    train, test = timeseries.split_train_test(df, key=["exchange", "timestamp_utc"])
    assert train.count() + test.count() == 1000
    train, test = timeseries.split_train_test(df)
    assert train.count() + test.count() == 1000


def test_metrics_log_header_once(spark, tmp_path):
    path = str(tmp_path / "log")
    row = spark.createDataFrame([("r", "s", "m", 1.0)], "run_id string, stage string, metric string, value double")
    for _ in range(2):
        textfiles.log_metrics(row.withColumn("timestamp", F.current_timestamp()), path)
    back = textfiles.read_metrics(spark, path).collect()
    assert len(back) == 2 and all(r.run_id == "r" and r.value == 1.0 for r in back)
    headers = 0
    for name in os.listdir(path):
        if name.endswith(".csv"):
            headers += open(os.path.join(path, name)).read().count("run_id,stage")
    assert headers == 1


def test_table_round_trip_nested(spark, tmp_path):
    df = spark.createDataFrame([("t", 2, [(1, 3), (4, 1)])], "term string, df long, postings array<struct<doc_id:long,tf:long>>")
    path = str(tmp_path / "t")
    tables.write_table(df, path)
    assert tables.read_table(spark, path).collect() == df.collect()
    with pytest.raises(Exception):
        tables.write_table(df, path)
