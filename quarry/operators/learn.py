"""Sparse linear spam classification: parsing, scoring, ensembles, AUC and SGD training.

Scoring is a join of exploded feature ids against a weight table, so models
never pass through the driver and a common feature is just a skewed join key.
AUC is computed exactly from per-score class counts with a bucketed running
sum, so no single task sorts all scores of a model.  The exact sequential SGD
update runs in one task per model; :mod:`quarry.operators.gradient` trains on
datasets of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import fields
from quarry.session import ship_package

# ---------------------------------------------------------------- parsing


def parse_instances(lines: DataFrame, positive: str = "spam", col: str = "line") -> DataFrame:
    """``(line_id, dataset, doc_id, label, features)`` from ``docid label f1 f2 ...`` lines.

    Lines with fewer than two fields are skipped; ``label`` is 1.0 exactly when
    the second field equals ``positive``; features keep order and repeats.
    """
    f = lines.select("*", fields(col).alias("_f")).where(F.size("_f") >= 2)
    keep = [c for c in ("line_id", "dataset") if c in lines.columns]
    return f.select(
        *keep,
        F.col("_f")[0].alias("doc_id"),
        F.when(F.col("_f")[1] == F.lit(positive), 1.0).otherwise(0.0).alias("label"),
        F.transform(F.slice("_f", 3, F.size("_f") - 2), lambda x: x.cast("long")).alias("features"),
    )


def parse_labels(lines: DataFrame, positives: Sequence[str] = ("spam", "1"), col: str = "line") -> DataFrame:
    """``(line_id, doc_id, label)`` from ``docid label`` lines; listed labels are positive."""
    f = lines.select("line_id", fields(col).alias("_f")).where(F.size("_f") >= 2)
    return f.select(
        "line_id",
        F.col("_f")[0].alias("doc_id"),
        F.when(F.col("_f")[1].isin(list(positives)), 1.0).otherwise(0.0).alias("label"),
    )


def parse_model_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(model, feature, weight)`` from ``feature<TAB>weight`` lines of each model."""
    f = lines.select("model", fields(col).alias("_f")).where(F.size("_f") >= 2)
    return f.select("model", F.col("_f")[0].cast("long").alias("feature"), F.col("_f")[1].cast("double").alias("weight"))


def shared_features(weights: DataFrame, models: Sequence[str]) -> DataFrame:
    """``(feature, <one weight column per model>)`` for features every listed model weighs.

    A model's column holds its total weight for the feature: the sum when a
    model lists a feature twice, which is how scoring counts it.  The pivot
    values are given, so Spark needs no extra pass to find them, and the
    per-feature grouping is map-side combined.
    """
    models = list(models)
    wide = (
        weights.where(F.col("model").isin(models))
        .groupBy("feature")
        .pivot("model", models)
        .agg(F.sum("weight"))
    )
    present = F.lit(True)
    for m in models:
        present = present & F.col(m).isNotNull()
    return wide.where(present).select("feature", *[F.col(m).alias(f"weight_{m}") for m in models])


def label_balance(instances: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Instances per group and label."""
    return instances.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- scoring


def _prediction(score: Column) -> Column:
    return F.when(score > 0, F.lit("spam")).otherwise(F.lit("ham"))


def model_names(weights: DataFrame) -> list[str]:
    """The distinct model names of a weight table (one small row per model)."""
    return sorted(r.model for r in weights.select("model").distinct().collect())


def sum_weights(instances: DataFrame, weights: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """``(*keys, scores)``: for each instance, the sums of its features' weights under ``size`` models.

    ``weights`` has one row per feature with the array ``weights``.  Repeated
    features count each time, unknown ones weigh zero.
    """
    sums = F.array(*[F.coalesce(F.sum(F.get("weights", F.lit(i))), F.lit(0.0)) for i in range(size)])
    listed = instances.select(*keys, F.explode_outer("features").alias("feature"))
    return listed.join(weights, "feature", "left").groupBy(*keys).agg(sums.alias("scores"))


def score_linear(instances: DataFrame, weights: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """``(line_id, model, doc_id, score, prediction)`` for every instance row and model.

    ``score`` sums the model's weight over the listed features, repeats
    counted and unknown features weighing zero; an instance without matching
    features scores 0, which is ``ham``.  The weights of all models are put side
    by side, so the instances are read once however many models there are.
    """
    models = list(models) if models is not None else model_names(weights)
    if not models:
        return instances.select("line_id", F.lit("").alias("model"), "doc_id", F.lit(0.0).alias("score"), F.lit("").alias("prediction")).limit(0)
    of = [F.coalesce(F.sum(F.when(F.col("model") == m, F.col("weight"))), F.lit(0.0)) for m in models]
    wide = weights.where(F.col("model").isin(models)).groupBy("feature").agg(F.array(*of).alias("weights"))
    scores = sum_weights(instances, wide, ("line_id", "doc_id"), len(models))
    named = F.arrays_zip(F.array(*map(F.lit, models)).alias("model"), F.col("scores").alias("score"))
    return scores.select("line_id", "doc_id", F.inline(named).alias("model", "score")).select(
        "line_id", "model", "doc_id", "score", _prediction(F.col("score")).alias("prediction")
    )


def ensemble(scores: DataFrame, method: str = "average") -> DataFrame:
    """Combine per-model scores into ``(line_id, doc_id, score, prediction)``.

    ``average`` takes the mean score; ``vote`` sums +1 for a positive model
    score and -1 otherwise, so a tie is ``ham``.
    """
    if method == "average":
        combined = F.avg("score")
    elif method == "vote":
        combined = F.sum(F.when(F.col("score") > 0, 1.0).otherwise(-1.0))
    else:
        raise ValueError(f"unknown ensemble method {method!r}; use 'average' or 'vote'")
    out = scores.groupBy("line_id", "doc_id").agg(combined.alias("score"))
    return out.select("line_id", "doc_id", "score", _prediction(F.col("score")).alias("prediction"))


# ---------------------------------------------------------------- evaluation


def _keyed(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def roc_auc(examples: DataFrame, by: Sequence[str] = ("model",), buckets: int = 1024) -> DataFrame:
    """Exact area under the ROC curve per group of ``(score, label)`` examples.

    ``auc`` is the share of positive-negative pairs where the positive scores
    higher, ties counting one half; null when a class is missing.  Examples are
    first counted per distinct score; the scores of a group are then cut into
    about ``buckets`` ranges by approximate quantiles, the negatives below each
    score are a running sum inside its range plus the range's offset, and only
    the small table of range totals is ordered as a whole.
    """
    ex, keys = _keyed(examples, by)
    per_score = ex.groupBy(*keys, "score").agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col("label") == 1.0, 0).otherwise(1)).cast("long").alias("neg"),
    )
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = per_score.groupBy(*keys).agg(F.percentile_approx("score", fractions, 10 * buckets).alias("_cuts"))
    bucketed = per_score.join(cuts, keys).withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col("score")))
    ).drop("_cuts")
    range_neg = bucketed.groupBy(*keys, "_bucket").agg(F.sum("neg").alias("_range_neg"))
    offsets = range_neg.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_range_neg").over(
                Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = bucketed.withColumn("_below", F.coalesce(F.sum("neg").over(inside), F.lit(0))).join(offsets, [*keys, "_bucket"])
    area = below.groupBy(*keys).agg(
        F.sum(F.col("pos").cast("double") * (F.col("_offset") + F.col("_below") + F.col("neg") * 0.5)).alias("_area"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    )
    return _finish(area, keys, by)


def binned_roc_auc(examples: DataFrame, by: Sequence[str] = ("model",), bins: int = 1000) -> DataFrame:
    """Approximate AUC from score bins, without counting per distinct score.

    Bin edges are approximate quantiles of the negatives' scores, so each bin
    between two edges holds about ``1 / bins`` of the negatives.  Pairs in different bins are
    ordered exactly and pairs inside a bin count one half, so the error is at
    most ``sum_b pos_b * neg_b / (2 * P * N)``, about ``0.5 / bins`` when no
    single score holds many negatives.
    """
    ex, keys = _keyed(examples, by)
    fractions = [i / bins for i in range(1, bins)]
    cuts = (
        ex.where(F.col("label") != 1.0)
        .groupBy(*keys)
        .agg(F.percentile_approx("score", fractions, 10 * bins).alias("_cuts"))
    )
    # A score equal to an edge gets a bin of its own, between the bins of the
    # scores just below and just above it, so ties with an edge stay exact.
    below = F.size(F.filter("_cuts", lambda c: c < F.col("score")))
    at_or_below = F.size(F.filter("_cuts", lambda c: c <= F.col("score")))
    binned = ex.join(cuts, keys, "left").withColumn("_bucket", F.coalesce(below + at_or_below, F.lit(0)))
    per_bin = binned.groupBy(*keys, "_bucket").agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col("label") == 1.0, 0).otherwise(1)).cast("long").alias("neg"),
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    area = (
        per_bin.withColumn("_offset", F.coalesce(F.sum("neg").over(before), F.lit(0)))
        .groupBy(*keys)
        .agg(
            F.sum(F.col("pos").cast("double") * (F.col("_offset") + F.col("neg") * 0.5)).alias("_area"),
            F.sum("pos").cast("long").alias("positives"),
            F.sum("neg").cast("long").alias("negatives"),
        )
    )
    return _finish(area, keys, by)


def _finish(area: DataFrame, keys: list[str], by: Sequence[str]) -> DataFrame:
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(both, F.col("_area") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    out = area.select(*keys, auc.alias("auc"), "positives", "negatives")
    return out if by else out.drop("_all")


def auc_per_model(scores: DataFrame, labels: DataFrame, models: Sequence[str], exact: bool = True) -> DataFrame:
    """``(model, auc, positives, negatives)`` of scored rows joined to labels on ``doc_id``.

    Repeated doc ids on either side multiply; every listed model gets a row.
    """
    examples = scores.select("model", "doc_id", "score").join(labels.select("doc_id", "label"), "doc_id")
    got = roc_auc(examples) if exact else binned_roc_auc(examples)
    every = scores.sparkSession.createDataFrame([(m,) for m in models], "model string")
    return every.join(got, "model", "left").select(
        "model",
        "auc",
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
    )


def safe_cuts(examples: DataFrame, most_blocked: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """``(model, cut)``: the least score above which at most a share of ``most_blocked`` of the ham lies.

    ``examples`` has ``model, score, label``.  Approximate quantiles name a narrow range of
    scores around the cut; only the scores inside it are counted in order, so no task sorts all of a model.
    A model without ham has no cut.
    """
    ham = examples.where("label = 0.0")
    near = [1 - most_blocked - 2 / accuracy, 1 - most_blocked + 2 / accuracy]
    ranges = ham.groupBy("model").agg(F.count("*").alias("ham"), F.percentile_approx("score", near, accuracy).alias("range"))
    counts = ham.groupBy("model", "score").agg(F.count("*").alias("n")).join(ranges, "model")
    above = counts.groupBy("model").agg(F.sum(F.when(F.col("score") > F.col("range")[1], F.col("n")).otherwise(0)).alias("above"))
    inside = counts.where(F.col("score").between(F.col("range")[0], F.col("range")[1])).join(above, "model")
    higher = Window.partitionBy("model").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocked = F.col("above") + F.coalesce(F.sum("n").over(higher), F.lit(0))
    allowed = F.floor(F.col("ham") * most_blocked + 1e-9)
    return inside.withColumn("blocked", blocked).where(F.col("blocked") <= allowed).groupBy("model").agg(F.min("score").alias("cut"))


# ---------------------------------------------------------------- training

MODEL_ARROW_SCHEMA = pa.schema([("model", pa.string()), ("feature", pa.int64()), ("weight", pa.float64())])
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("feature", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


def _sgd_epoch(feats: list[np.ndarray], labels: np.ndarray, w: np.ndarray, rate: float, order: np.ndarray) -> None:
    """One pass of the logistic update in ``order``; ``w`` is changed in place."""
    for i in order:
        idx = feats[i]
        s = float(w[idx].sum()) if idx.size else 0.0
        if s > 20.0:
            p = 1.0
        elif s < -20.0:
            p = 0.0
        else:
            p = 1.0 / (1.0 + math.exp(-s))
        if idx.size:
            np.add.at(w, idx, (labels[i] - p) * rate)


def _order(n: int, shuffle: bool, seed: int, key: str, epoch: int) -> np.ndarray:
    if not shuffle:
        return np.arange(n)
    salt = int.from_bytes(key.encode("utf-8")[:8].ljust(8, b"\0"), "little")
    rng = np.random.default_rng([seed, salt, len(key), epoch])
    return rng.permutation(n)


def _train_whole(rate: float, epochs: int, shuffle: bool, seed: int, out_rows: int = 1 << 20):
    """Grouped-map function: every epoch of one model in one ordered pass per epoch.

    The group arrives as Arrow batches and is kept as compact arrays (line ids,
    labels, feature offsets and int32 feature indices into the model's own
    vocabulary), not as Python objects, so a large dataset costs a few bytes
    per feature occurrence.
    """

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = str(key[0].as_py())
        ids, labels, lengths, flat = [], [], [], []
        for batch in batches:
            feats = batch.column("features")
            ids.append(batch.column("line_id").to_numpy(zero_copy_only=False))
            labels.append(batch.column("label").to_numpy(zero_copy_only=False))
            lengths.append(pc.list_value_length(feats).fill_null(0).to_numpy(zero_copy_only=False))
            flat.append(pc.list_flatten(feats).to_numpy(zero_copy_only=False))
        if not ids:
            return
        line_ids = np.concatenate(ids)
        y = np.concatenate(labels).astype(np.float64)
        lens = np.concatenate(lengths).astype(np.int64)
        values = np.concatenate(flat).astype(np.int64) if flat else np.zeros(0, dtype=np.int64)
        vocab, inverse = np.unique(values, return_inverse=True)
        inverse = inverse.astype(np.int32)
        starts = np.concatenate([[0], np.cumsum(lens)])
        by_line = np.argsort(line_ids, kind="stable")
        feats = [inverse[starts[i] : starts[i + 1]] for i in by_line]
        ordered_labels = y[by_line]
        w = np.zeros(len(vocab))
        for epoch in range(epochs):
            _sgd_epoch(feats, ordered_labels, w, rate, _order(len(feats), shuffle, seed, model, epoch))
        for lo in range(0, len(vocab), out_rows):
            hi = lo + out_rows
            yield pa.RecordBatch.from_pydict(
                {"model": [model] * len(vocab[lo:hi]), "feature": vocab[lo:hi], "weight": w[lo:hi]},
                schema=MODEL_ARROW_SCHEMA,
            )

    return run


def train_sgd(
    instances: DataFrame, learning_rate: float = 0.002, epochs: int = 10, shuffle: bool = False, seed: int = 42, by: str = "dataset"
) -> DataFrame:
    """Logistic SGD on sparse features: ``(model, feature, weight)`` per value of ``by``.

    Weights start at zero, with no intercept or regularisation.  Per instance,
    ``s`` is the sum of its feature weights, ``p`` is 1 above 20, 0 below -20
    and the sigmoid otherwise, and every listed feature gains
    ``(label - p) * learning_rate`` (a repeated feature counts each time).
    Instances are visited in ``line_id`` order, or in a fresh seeded order per
    epoch when ``shuffle`` is set.

    Each step needs the one before it, so a model is trained in one task that
    holds its whole dataset.  Use :func:`quarry.operators.gradient.train_by_gradient`
    for datasets beyond that.
    """
    ship_package(instances.sparkSession)
    inst = instances.select(F.col(by).cast("string").alias("model"), "line_id", "label", "features")
    return inst.groupBy("model").applyInArrow(_train_whole(learning_rate, epochs, shuffle, seed), MODEL_SCHEMA)
