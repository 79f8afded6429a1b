"""Readers and writers for Parquet tables, text lines and CSV reports."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of input tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``.

    Columns ``file_name``, ``line_no`` (0-based position in its file) and
    ``line``.  The position comes from the file's byte offsets, which are
    consecutive per file because text files are read in order within a split
    and splits are numbered by their start.
    """
    raw = (
        spark.read.option("wholetext", "false")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("seq"),
        )
    )
    from quarry.operators.ordering import number_rows

    numbered = number_rows(raw, partition_col="file_name", order_cols=["block_start", "seq"], out_col="line_no")
    return numbered.select("file_name", "line_no", "line")


def scan_binary_files(spark: SparkSession, path: str, name: str = "*") -> DataFrame:
    """Whole files as rows ``(path, modification_time, length, content)``.

    Reads every file under ``path``, at any depth, whose own name matches the glob ``name``.
    Selecting only ``path`` and ``length`` lists the files without reading
    their contents, because the binary-file source prunes the content column.
    Spark's file scan leaves out zero-length files; they hold no blocks, so
    ingest results are the same.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name)
    return reader.load(path).withColumnRenamed("modificationTime", "modification_time")


#: the columns of candle files, in the order of the table columns after ``exchange``
CANDLE_CSV_COLUMNS = ["Timestamp", "Open", "High", "Low", "Close", "Volume", "Volume_(Currency)", "Weighted_Price"]
CANDLE_COLUMNS = ["timestamp", "open", "high", "low", "close", "volume", "volume_currency", "weighted_price"]


def read_prices(spark: SparkSession, path: str, exchange: str | None = None) -> DataFrame:
    """One-minute candles from CSV files with a header, as the table columns of the price jobs.

    Files may differ in their columns and in the order of these: each is read by its own header, and
    columns that it lacks are null.  ``exchange`` names the exchange of files that don't.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    # a Spark reader takes one header for all its files
    kinds = lines.where(F.col("value").rlike('(^|,)"?Timestamp"?(,|\\s*$)')).groupBy("value").agg(F.collect_set("file").alias("files"))
    tables = [no_candles(spark)]
    for kind in kinds.collect():
        raw = spark.read.option("header", "true").csv([unquote(f) for f in kind.files])
        named = F.col("exchange") if "exchange" in raw.columns else F.lit(exchange)
        measures = [
            (F.col(f"`{c}`") if c in raw.columns else F.lit(None)).cast("double").alias(name)
            for c, name in zip(CANDLE_CSV_COLUMNS, CANDLE_COLUMNS)
        ]
        tables.append(raw.select(named.cast("string").alias("exchange"), *measures))
    return reduce(DataFrame.unionByName, tables)


def no_candles(spark: SparkSession) -> DataFrame:
    """A candle table without rows."""
    return spark.createDataFrame([], "exchange string, " + ", ".join(f"{c} double" for c in CANDLE_COLUMNS))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; ``mode="overwrite"`` replaces earlier output at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Reload a Parquet table written by :func:`write_table`."""
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False, header: bool = True, mode: str = "overwrite") -> None:
    """Write a result as CSV with a header, in place of earlier output at ``path``.

    ``single_file`` gathers the rows into one part file; use it only for small,
    bounded reports such as a top-k list.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", str(header).lower()).csv(path)


def small_result(df: DataFrame) -> DataFrame:
    """Compute a bounded result (such as a top-k report) once and keep its rows.

    The rows are gathered on the driver and turned back into a DataFrame, so
    writing the report and returning it do not run the query twice.  Use only
    for results whose size is fixed by a parameter.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def stored_result(df: DataFrame, path: str) -> DataFrame:
    """Write a result of any size as Parquet at ``path``, in place of an earlier one, and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
