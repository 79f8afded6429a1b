"""Models of ten-minute price direction (MLlib): gradient-boosted trees and two simpler ones to compare with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.timeseries import MODEL_FEATURES

# Rows that a task reads in one pass; training makes hundreds of passes, each with a task per partition.
TASK_ROWS = 50_000


def in_large_tasks(rows: DataFrame) -> DataFrame:
    """The same rows in no more partitions than their number needs."""
    return rows.coalesce(rows.count() // TASK_ROWS + 1)


def train_gbt(train: DataFrame, cols: Sequence[str] = MODEL_FEATURES, seed: int = 42, max_iter: int = 20,
              max_depth: int = 5, step_size: float = 0.1, max_bins: int = 32) -> PipelineModel:
    """Fit assembler and boosted trees on ``label``; the defaults are MLlib's."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features")
    gbt = GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
        maxBins=max_bins, seed=seed,
    )
    return Pipeline(stages=[assembler, gbt]).fit(in_large_tasks(train).withColumn("label", F.col("label").cast("double")))


def train_logistic(train: DataFrame, cols: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    """Fit a logistic regression of ``label`` on standardised inputs."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features")
    return Pipeline(stages=[assembler, model]).fit(in_large_tasks(train).withColumn("label", F.col("label").cast("double")))


def momentum_model(rows: DataFrame) -> PipelineModel:
    """A model without training: the further a price is above its one-hour mean, the likelier it rises.

    ``rows`` only serve to build the pipeline.
    """
    chance = SQLTransformer(statement="SELECT *, 1 / (1 + exp(price_momentum - 1)) AS _down, 1 / (1 + exp(1 - price_momentum)) AS _up FROM __THIS__")
    both = VectorAssembler(inputCols=["_down", "_up"], outputCol="probability")
    tidy = SQLTransformer(statement="SELECT * EXCEPT (_down, _up) FROM __THIS__")
    return Pipeline(stages=[chance, both, tidy]).fit(rows)


def load_gbt(path: str) -> PipelineModel:
    """Reload a stored model."""
    return PipelineModel.load(path)


def predict_gbt(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` of label 1 and ``prediction`` (1.0 when above one half)."""
    scored = model.transform(rows)
    p1 = vector_to_array("probability")[1]
    return scored.withColumn("probability", p1).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)
    ).drop("features", "rawPrediction")
