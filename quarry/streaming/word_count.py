"""Running word counts over a stream of text lines, exact across restarts.

The counts live in Spark's state store under the query's checkpoint; each
micro-batch emits the tokens whose counts changed (update mode), written by
batch id so a replayed batch is not written twice.  The current counts are
the latest value per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import tokens
from quarry.streaming.batches import latest_by_key, write_batch

COUNTS_SCHEMA = "token string, count bigint"


def running_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """Streaming ``(token, count)`` aggregate of a stream of lines."""
    return lines.select(F.explode(tokens(col)).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def start_word_count(lines: DataFrame, counts_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Start the counting query; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
    writer = (
        running_counts(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, counts_dir, batch_id, ["token"]))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The latest count of every token emitted so far."""
    return latest_by_key(spark, counts_dir, ["token"], COUNTS_SCHEMA)
