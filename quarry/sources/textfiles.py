"""Text formats of the classification jobs and the metrics log.

* models: one folder per model, lines ``feature<TAB>weight`` in feature order;
* predictions: lines ``docid,score,label`` with five-decimal scores;
* metrics log: CSV ``run_id, stage, metric, value, timestamp``, appended per run.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import fields
from quarry.session import reliable_checkpoint, ship_package


@F.pandas_udf(T.StringType())
def fixed5(score: pd.Series) -> pd.Series:
    """Scores as text with exactly five decimals.

    The exact binary value is rounded to the nearest five-decimal number and a
    true half goes to the even digit (0.015625 gives 0.01562), which Java's
    formatter, rounding half up, would not do.
    """
    return score.map(lambda x: None if x is None or pd.isna(x) else f"{x:.5f}")


def write_model(weights: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store ``(model, feature, weight)`` as ``path/model=<name>/`` text in feature order."""
    # a global sort reads its input twice, first to sample it
    lines = reliable_checkpoint(weights).orderBy("model", "feature").select(
        "model", F.concat_ws("\t", F.col("feature").cast("string"), F.col("weight").cast("string")).alias("value")
    )
    lines.write.mode(mode).partitionBy("model").text(path)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """Reload every model stored by :func:`write_model` as ``(model, feature, weight)``."""
    raw = spark.read.text(path)
    f = raw.select("model", fields("value").alias("_f")).where(F.size("_f") >= 2)
    return f.select(
        F.col("model").cast("string").alias("model"),
        F.col("_f")[0].cast("long").alias("feature"),
        F.col("_f")[1].cast("double").alias("weight"),
    )


def write_predictions(predictions: DataFrame, path: str, mode: str = "errorifexists", by: tuple[str, ...] = ()) -> None:
    """Store ``(doc_id, score, prediction)`` as ``docid,score,label`` lines without header.

    Rows with different values in the columns ``by`` go to folders of their own.
    """
    ship_package(predictions.sparkSession)
    lines = predictions.select(*by, F.concat_ws(",", "doc_id", fixed5("score"), "prediction").alias("value"))
    lines.write.mode(mode).partitionBy(*by).text(path)


def read_predictions(spark: SparkSession, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Reload stored predictions as ``(*by, doc_id, score, prediction)``; short lines are skipped."""
    f = spark.read.text(path).select(*by, F.split("value", ",").alias("_f")).where(F.size("_f") >= 2)
    return f.select(
        *by,
        F.col("_f")[0].alias("doc_id"),
        F.col("_f")[1].cast("double").alias("score"),
        F.get(F.col("_f"), 2).alias("prediction"),
    )


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except AnalysisException:
        return False


def log_metrics(metrics: DataFrame, path: str) -> None:
    """Append metric rows to the CSV log at ``path``; the header is written only when the log is new."""
    new = not _exists(metrics.sparkSession, path)
    rows = metrics.select(*[F.col(f.name).cast(f.dataType) for f in METRICS_SCHEMA.fields]).coalesce(1)
    rows.write.mode("append").option("header", str(new).lower()).csv(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the metrics log, without its header line."""
    raw = spark.read.schema(METRICS_SCHEMA).option("header", "false").option("mode", "PERMISSIVE").csv(path)
    return raw.where(~((F.col("run_id") == "run_id") & F.col("value").isNull()))
