"""Streaming ingest of arriving block files into an append-only transactions table.

Blocks are deduplicated by path and position in the state store, so a file listed again
under the same path is not ingested twice, while a copy under another path
is.  The file sink's metadata log makes every micro-batch land exactly once,
also when a batch is replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import ledger

COLUMNS = [
    "path", "block_index", "tx_index", "block_timestamp", "n_inputs", "n_outputs",
    "total_amount_satoshi", "total_amount_btc", "timestamp_utc",
]


def new_transactions(files: DataFrame) -> DataFrame:
    """Streaming transactions of newly seen files, keyed by path, block and position.

    Files are decoded where they are read.  Repeats are dropped by path and block
    after that, so raw file contents are never shuffled.
    """
    blocks = ledger.name_blocks(files).dropDuplicates(["path", "block_index"])
    tx = blocks.select("path", "block_index", F.posexplode("transactions").alias("tx_index", "tx")).select("path", "block_index", "tx_index", "tx.*")
    return tx.withColumn("timestamp_utc", F.timestamp_seconds("block_timestamp")).select(*COLUMNS)


def start_block_ingest(files: DataFrame, table_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Append the transactions of arriving files to the Parquet table at ``table_dir``."""
    writer = (
        new_transactions(files)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The transactions committed so far (the sink's log hides unfinished files)."""
    return spark.read.parquet(table_dir)
