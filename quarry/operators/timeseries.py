"""Minute price candles joined with chain activity: labels, rolling features and splits.

Candles are one series per exchange.  Horizons and frames count rows, not
minutes, so a gap in the series is skipped over.  A window partitioned by
exchange alone would put a whole series into one task, so the row windows run
on chunks: rows are numbered per series in parallel (per day, plus day
offsets), the series is cut into chunks of ``CHUNK_ROWS`` rows, and each
chunk also receives copies of the few neighbouring rows its frames reach
(the ten rows after it for the horizon, the sixty before it for the rolling
hour).  Windows then run per chunk and only each chunk's own rows are kept,
which gives exactly the per-series result however long a series is.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import number_rows

# Rows per chunk of a series; neighbouring copies are at most 60 rows per chunk.
CHUNK_ROWS = 20_000
SECONDS_PER_DAY = 86_400

# Candle columns and the feature names they take.
CANDLE_RENAMES = {
    "timestamp": "unix_timestamp",
    "open": "price_open",
    "high": "price_high",
    "low": "price_low",
    "close": "price_close",
    "volume": "volume_btc",
    "volume_currency": "volume_currency",
    "weighted_price": "weighted_price",
}
ACTIVITY_COLS = ("tx_count", "tx_volume_btc", "avg_inputs", "avg_outputs")
# Inputs of the price-direction model.
MODEL_FEATURES = ("price_close", "tx_count", "tx_volume_btc", "price_momentum", "tx_volume_btc_1h_avg", "tx_count_1h_max")


def with_timestamp(df: DataFrame, epoch_col: str, out_col: str = "timestamp_utc") -> DataFrame:
    """Add the UTC instant of epoch seconds, fractions dropped; no local clock takes part."""
    return df.withColumn(out_col, F.timestamp_seconds(F.col(epoch_col).cast("long")))


def normalize_prices(candles: DataFrame, keep: Sequence[str] = ("exchange",)) -> DataFrame:
    """Rename candle columns to feature names and add ``timestamp_utc``.

    The optional ``volume_currency`` and ``weighted_price`` columns are kept
    when present.  Values are copied unchanged, NaN and null included.
    """
    present = [c for c in CANDLE_RENAMES if c in candles.columns]
    out = candles.select(*keep, *[F.col(c).alias(CANDLE_RENAMES[c]) for c in present])
    return with_timestamp(out, "unix_timestamp")


def utc_instant(value: str | datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session time zone."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def time_slice(df: DataFrame, start, end, col: str = "timestamp_utc", epoch_col: str | None = None) -> DataFrame:
    """Rows with ``start <= col <= end``; both ends are UTC times and both are included.

    When ``col`` was derived from epoch seconds in ``epoch_col``, a looser
    range on ``epoch_col`` is added as well: it keeps every matching row and
    can be pushed into the Parquet scan to skip row groups.
    """
    out = df.where(F.col(col).between(utc_instant(start), utc_instant(end)))
    if epoch_col is not None:
        lo = _epoch(start) - 1
        hi = _epoch(end) + 1
        out = out.where((F.col(epoch_col) > F.lit(float(lo))) & (F.col(epoch_col) < F.lit(float(hi))))
    return out


def _epoch(value: str | datetime) -> int:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp())


def join_activity(prices: DataFrame, activity: DataFrame) -> DataFrame:
    """Attach each candle's minute activity; candles without activity get zeros.

    The activity table has one row per minute, so the left join keeps the
    candle row count; minutes without a candle drop out.
    """
    act = activity.withColumnRenamed("window_start", "timestamp_utc")
    joined = prices.join(act, "timestamp_utc", "left")
    return joined.fillna(0, subset=["tx_count"]).fillna(0.0, subset=["tx_volume_btc", "avg_inputs", "avg_outputs"])


def fill_missing(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replace null and NaN in ``cols`` with ``value``."""
    return df.fillna(value, subset=list(cols))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def series_positions(df: DataFrame, partition_by: Sequence[str] = ("exchange",), order_col: str = "timestamp_utc",
                     out_col: str = "_pos") -> DataFrame:
    """0-based row positions per series in time order, numbered per UTC day in parallel.

    Rows equal in the ordering are copies of each other, so their mutual
    order does not change any result.
    """
    day = F.floor(F.unix_seconds(F.col(order_col)) / F.lit(SECONDS_PER_DAY))
    return number_rows(
        df,
        order_cols=[order_col],
        bucket_cols=[*[F.col(c) for c in partition_by], day],
        partition_col=list(partition_by),
        out_col=out_col,
    )


def with_neighbours(df: DataFrame, pos_col: str = "_pos", behind: int = 0, ahead: int = 0,
                    chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` positions, with neighbour copies.

    Adds ``_chunk`` and ``_own``: every row appears once in its own chunk
    (``_own`` true), once more in the previous chunk when it is among the
    first ``ahead`` rows of its chunk, and once more in the next chunk when it
    is among the last ``behind`` rows.
    """
    if behind > chunk_rows or ahead > chunk_rows:
        raise ValueError("chunks must be at least as long as the frame")
    pos = F.col(pos_col)
    chunk = F.floor(pos / F.lit(chunk_rows))
    offset = pos - chunk * F.lit(chunk_rows)
    target = lambda c, own: F.array(F.struct(c.alias("_chunk"), F.lit(own).alias("_own")))
    none = F.array().cast("array<struct<_chunk:bigint,_own:boolean>>")
    targets = F.concat(
        target(chunk, True),
        F.when((offset < ahead) & (chunk > 0), target(chunk - 1, False)).otherwise(none),
        F.when(offset >= chunk_rows - behind, target(chunk + 1, False)).otherwise(none),
    )
    return df.select("*", F.inline(targets))


def _chunk_window(partition_by: Sequence[str], pos_col: str = "_pos") -> Window:
    return Window.partitionBy(*partition_by, "_chunk").orderBy(pos_col)


def future_value(df: DataFrame, col: str = "price_close", horizon: int = 10, partition_by: Sequence[str] = ("exchange",),
                 order_col: str = "timestamp_utc", out_col: str = "future_price", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The value of ``col`` ``horizon`` rows later in each series (null near the end)."""
    numbered = series_positions(df, partition_by, order_col)
    chunked = with_neighbours(numbered, ahead=horizon, chunk_rows=chunk_rows)
    ahead = chunked.withColumn(out_col, F.lead(col, horizon).over(_chunk_window(partition_by)))
    return ahead.where(F.col("_own")).drop("_pos", "_chunk", "_own")


def label_direction(df: DataFrame, threshold: float = 0.001) -> DataFrame:
    """``label`` 1 when ``future_price > price_close * (1 + threshold)``, else 0."""
    up = F.col("future_price") > F.col("price_close") * F.lit(1.0 + threshold)
    return df.withColumn("label", F.when(up, 1).otherwise(0).cast("int"))


def direction_labels(features: DataFrame, horizon: int = 10, threshold: float = 0.001,
                     partition_by: Sequence[str] = ("exchange",), chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Labelled candles; rows without a future close (null or NaN) are dropped."""
    ahead = future_value(features, "price_close", horizon, partition_by, chunk_rows=chunk_rows)
    kept = drop_incomplete(ahead, ["future_price"])
    return label_direction(kept, threshold).select(
        *partition_by, "timestamp_utc", "price_close", "future_price", "label", "tx_count", "tx_volume_btc"
    )


def rolling_features(labelled: DataFrame, rows: int = 60, partition_by: Sequence[str] = ("exchange",),
                     chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One-hour rolling features over each row and the ``rows`` rows before it.

    ``price_1h_avg`` and ``tx_volume_btc_1h_avg`` are frame means (NaN when the
    frame holds a NaN), ``tx_count_1h_max`` the frame maximum and
    ``price_momentum = price_close / price_1h_avg``, null for a zero mean.
    Rows whose momentum or volume mean is null or NaN, or whose maximum is
    null, are dropped.  Positions are taken afresh on the labelled rows, so
    the frame counts rows that survived labelling.
    """
    numbered = series_positions(labelled, partition_by)
    chunked = with_neighbours(numbered, behind=rows, chunk_rows=chunk_rows)
    frame = _chunk_window(partition_by).rowsBetween(-rows, 0)
    out = chunked.withColumns(
        {
            "price_1h_avg": F.avg("price_close").over(frame),
            "tx_volume_btc_1h_avg": F.avg("tx_volume_btc").over(frame),
            "tx_count_1h_max": F.max("tx_count").over(frame),
        }
    ).where(F.col("_own")).withColumn("price_momentum", F.try_divide(F.col("price_close"), F.col("price_1h_avg")))
    out = drop_incomplete(out, ["price_momentum", "tx_volume_btc_1h_avg"]).where(F.col("tx_count_1h_max").isNotNull())
    return out.select(
        *partition_by, "timestamp_utc", "price_close", "future_price", "label", "tx_count", "tx_volume_btc",
        "price_1h_avg", "price_momentum", "tx_volume_btc_1h_avg", "tx_count_1h_max",
    )


def keyed_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                key: Sequence[str] = ("exchange", "timestamp_utc")) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash of the key columns.

    The assignment depends only on the key and the seed, so it is the same on
    every rerun, row order and partitioning, and equal keys share a split.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(1_000_000)).cast("double") / 1_000_000.0
    return df.withColumn("split", F.when(bucket < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def split_train_test(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     key: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: a keyed hash split when ``key`` is given, else ``randomSplit``.

    ``randomSplit`` depends on how the rows are partitioned; the keyed split
    does not, and rows equal in the key always land together.
    """
    if key is None:
        train, test = df.randomSplit([1.0 - test_size, test_size], seed=seed)
        return train, test
    marked = keyed_split(df, test_size, seed, key)
    return (
        marked.where(F.col("split") == "train").drop("split"),
        marked.where(F.col("split") == "test").drop("split"),
    )


def time_spans(df: DataFrame, spans: int, partition_by: Sequence[str] = ("exchange",), out_col: str = "span") -> DataFrame:
    """Cut the time of all rows into ``spans`` equally long parts, numbered from 1 in ``out_col``.

    A row on a cut belongs to the later part, the last row to the last part.  Also adds
    ``rows_after``: an array with, for each part, how many rows of the same series follow
    inside that part and those before it (negative for rows of later parts).
    """
    seconds = F.unix_micros("timestamp_utc")
    first, last = df.agg(F.min(seconds), F.max(seconds)).first()
    length = (last or 0) - (first or 0)
    part = F.least(F.floor((seconds - first) * spans / length) + 1, F.lit(spans)) if length else F.lit(spans)
    cut = df.withColumn(out_col, part.cast("int"))
    numbered = series_positions(cut, partition_by)
    until = [F.count_if(F.col(out_col) <= n) for n in range(1, spans + 1)]
    sizes = cut.groupBy(*partition_by).agg(F.array(*until).alias("_until"))
    after = F.transform("_until", lambda n: n - F.col("_pos") - 1)
    return numbered.join(sizes, list(partition_by)).withColumn("rows_after", after).drop("_pos", "_until")


def newest_rows(features: DataFrame, horizon: int = 10, rows: int = 60) -> DataFrame:
    """The last ``horizon`` usable candles of each exchange with their rolling features.

    Their outcome is not known yet.  A candle without a close is not usable and a
    repeated one counts once.  The frame of a candle is itself and the ``rows`` before it.
    ``price_momentum`` is null if the frame's mean price is 0.  Only the rows that the frames reach
    are kept of each exchange, in every task.
    """
    usable = drop_incomplete(features, ["price_close"]).dropDuplicates(["exchange", "unix_timestamp"])
    series = Window.partitionBy("exchange").orderBy(F.col("unix_timestamp").desc())
    latest = usable.withColumn("_age", F.row_number().over(series)).where(F.col("_age") <= horizon + rows)
    frame = series.rowsBetween(0, rows)
    return (
        latest.withColumns(
            {
                "price_momentum": F.try_divide(F.col("price_close"), F.avg("price_close").over(frame)),
                "tx_volume_btc_1h_avg": F.avg("tx_volume_btc").over(frame),
                "tx_count_1h_max": F.max("tx_count").over(frame),
            }
        )
        .where(F.col("_age") <= horizon)
        .select("exchange", "unix_timestamp", "timestamp_utc", *MODEL_FEATURES)
    )


def label_balance(labelled: DataFrame, by: Sequence[str] = ("exchange",)) -> DataFrame:
    """Rows per group and label value."""
    return labelled.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n"))


def hourly_candles(candles: DataFrame) -> DataFrame:
    """One candle per exchange and UTC hour from the usable one-minute candles.

    A minute with a null or NaN price or volume is not usable, and a repeated
    minute counts once.  Open and close come from the hour's first and last
    usable minute, in whatever order the rows are stored.
    """
    measures = ["open", "high", "low", "close", "volume"]
    usable = candles.dropDuplicates(["exchange", "timestamp"]).dropna(subset=measures)
    hour = F.timestamp_seconds(F.floor(F.col("timestamp") / 3600) * 3600)
    return usable.groupBy("exchange", hour.alias("hour_start")).agg(
        F.min_by("open", "timestamp").alias("price_open"),
        F.max("high").alias("price_high"),
        F.min("low").alias("price_low"),
        F.max_by("close", "timestamp").alias("price_close"),
        F.sum("volume").alias("volume_btc"),
        F.count(F.lit(1)).alias("candles"),
    )
