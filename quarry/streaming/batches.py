"""Keyed tables that grow by micro-batches, for ``foreachBatch`` sinks.

Each micro-batch lands in its own folder ``<table>/batch=<id>``.  A batch that
Spark replays after a restart finds its folder already committed and is
skipped, so no row is written twice and nothing is ever deleted.  From time to time
the newest row of every key is written to ``<table>.merged/upto=<id>``; readers start there
and look only at the few batches since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.paths import committed, numbered_folders

MERGE_EVERY = 16


def write_batch(df: DataFrame, table_dir: str, batch_id: int, keys: Sequence[str], merge_every: int = MERGE_EVERY) -> bool:
    """Write one micro-batch to its own folder unless it is already committed; tells whether it did.

    Every ``merge_every``-th batch also merges the table by ``keys``.  A stop between both is
    made up for when the batch is replayed, or by the next merge.
    """
    spark, table_dir = df.sparkSession, table_dir.rstrip("/")
    fresh = not committed(spark, f"{table_dir}/batch={batch_id}")
    if fresh:
        df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
    merged = f"{table_dir}.merged/upto={batch_id}"
    if (batch_id + 1) % merge_every == 0 and not committed(spark, merged):
        latest_by_key(spark, table_dir, keys).write.mode("overwrite").parquet(merged)
    return fresh


def latest_by_key(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """One row per key: the values written by the highest batch id.

    ``max_by`` is a map-side-combined aggregate, so resolving does not sort
    the table.
    """
    table_dir = table_dir.rstrip("/")
    merged = numbered_folders(spark, f"{table_dir}.merged", "upto")
    done = merged[-1] if merged else -1
    recent = [f"{table_dir}/batch={n}" for n in numbered_folders(spark, table_dir, "batch") if n > done]
    if not merged and not recent:
        if schema is None:
            raise FileNotFoundError(table_dir)
        return spark.createDataFrame([], schema)
    older = spark.read.parquet(f"{table_dir}.merged/upto={done}") if merged else None
    if not recent:
        return older
    rows = spark.read.option("basePath", table_dir).parquet(*recent)
    if merged:
        rows = rows.unionByName(older.withColumn("batch", F.lit(done)))
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
