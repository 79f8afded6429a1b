"""Keyed candle tables and the continuously maintained minute feature table.

Candle batches are merged by ``(exchange, timestamp)``: every batch is stored
under its batch id and the table resolves to the newest row per key, so a
re-sent row replaces the earlier one and a replayed batch changes nothing.
Chain activity per minute is a streaming aggregate over decoded
transactions with no watermark, so a late file still updates its minutes; the
changed minutes are written per batch.  The feature table joins the current
candles with the current activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import timeseries
from quarry.streaming.batches import latest_by_key, write_batch
from quarry.streaming.block_ingest import new_transactions

CANDLE_KEY = ["exchange", "timestamp"]
CANDLE_SCHEMA = (
    "exchange string, timestamp double, open double, high double, low double, close double, "
    "volume double, volume_currency double, weighted_price double"
)
ACTIVITY_SCHEMA = "window_start timestamp, tx_count bigint, tx_volume_btc double, inputs bigint, outputs bigint"


def upsert_candles(batch: DataFrame, table_dir: str, batch_id: int) -> bool:
    """Merge one candle batch into the keyed table; rerunning a batch id is harmless."""
    return write_batch(batch.dropDuplicates(CANDLE_KEY), table_dir, batch_id, CANDLE_KEY)


def read_candles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed candle table: one row per exchange and minute."""
    return latest_by_key(spark, table_dir, CANDLE_KEY, CANDLE_SCHEMA)


def start_candle_merge(candles: DataFrame, table_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Merge every arriving candle batch into the keyed table."""
    writer = (
        candles.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: upsert_candles(batch, table_dir, batch_id))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def minute_activity_updates(files: DataFrame) -> DataFrame:
    """Streaming per-minute sums over the transactions of newly seen block files."""
    tx = new_transactions(files)
    return (
        tx.groupBy(F.window("timestamp_utc", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("total_amount_btc").alias("tx_volume_btc"),
            F.sum("n_inputs").cast("long").alias("inputs"),
            F.sum("n_outputs").cast("long").alias("outputs"),
        )
        .select(F.col("w.start").alias("window_start"), "tx_count", "tx_volume_btc", "inputs", "outputs")
    )


def start_activity(files: DataFrame, activity_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Keep per-minute activity current as block files arrive, late ones included."""
    writer = (
        minute_activity_updates(files)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, activity_dir, batch_id, ["window_start"]))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_activity(spark: SparkSession, activity_dir: str) -> DataFrame:
    """Latest per-minute activity with averages of inputs and outputs."""
    act = latest_by_key(spark, activity_dir, ["window_start"], ACTIVITY_SCHEMA)
    return act.select(
        "window_start",
        "tx_count",
        "tx_volume_btc",
        (F.col("inputs") / F.col("tx_count")).alias("avg_inputs"),
        (F.col("outputs") / F.col("tx_count")).alias("avg_outputs"),
    )


FEATURE_COLUMNS = [
    "exchange", "timestamp_utc", "price_open", "price_high", "price_low", "price_close", "volume_btc",
    "tx_count", "tx_volume_btc", "avg_inputs", "avg_outputs",
]


def current_features(spark: SparkSession, candle_dir: str, activity_dir: str) -> DataFrame:
    """The minute feature table as of the batches committed so far."""
    candles = timeseries.normalize_prices(read_candles(spark, candle_dir))
    joined = timeseries.join_activity(candles, current_activity(spark, activity_dir))
    return joined.select(*FEATURE_COLUMNS)
