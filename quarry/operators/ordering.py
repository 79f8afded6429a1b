"""Ordering operators: top-k reports and consecutive row numbers at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Rows per value of ``keys`` (columns or expressions); with no key, one row with the total."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` numbered 1..k in ``rank_col``.

    ``orderBy`` followed by ``limit`` plans as a distributed top-k (each task
    keeps its best ``k`` rows), so only ``k`` rows per task are shuffled.  The
    numbering then runs over at most ``k`` rows.  With ``k=None`` the whole
    input is ranked; use that only on aggregated results of bounded size.
    """
    ordered = df.orderBy(*order)
    if k is not None:
        ordered = ordered.limit(k)
    w = Window.orderBy(*order)
    return ordered.withColumn(rank_col, F.row_number().over(w).cast("int"))


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    bucket_cols: Sequence[Column | str] | None = None,
    partition_col: str | Sequence[str] | None = None,
    out_col: str = "pos",
) -> DataFrame:
    """Add 0-based consecutive positions in the order of ``order_cols``.

    Positions restart for each value of ``partition_col`` (one column or
    several) when given.
    A single global window would run in one task, so the order is cut into
    buckets: ``bucket_cols`` (defaulting to the ``order_cols`` apart from the
    last) must be non-decreasing along the order.  Rows are numbered inside each
    bucket, in parallel, and each bucket's offset is a running sum over the
    small table of bucket sizes.  Ties in ``order_cols`` are broken arbitrarily,
    so the order should be unique.
    """
    order_cols = list(order_cols)
    if partition_col is None:
        parts = []
    elif isinstance(partition_col, str):
        parts = [partition_col]
    else:
        parts = list(partition_col)
    if bucket_cols is None:
        bucket_cols = [F.col(c) for c in order_cols[:-1]]
    bucket_names = [f"_bucket{i}" for i in range(len(bucket_cols))]
    keyed = df.withColumns(
        {name: (F.col(b) if isinstance(b, str) else b) for name, b in zip(bucket_names, bucket_cols)}
    )
    keys = parts + bucket_names

    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    spec = Window.partitionBy(*parts).orderBy(*bucket_names) if parts else Window.orderBy(*bucket_names)
    before = spec.rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    inside = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = keyed.withColumn("_within", F.row_number().over(inside) - 1)
    return (
        numbered.join(offsets, on=keys, how="inner")
        .withColumn(out_col, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop(*bucket_names, "_offset", "_within")
    )
