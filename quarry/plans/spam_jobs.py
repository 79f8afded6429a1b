"""Spam classification jobs over ``spam_instances``, ``spam_qrels`` and ``spam_models``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import gradient, learn
from quarry.session import reliable_checkpoint, run_dir
from quarry.sources.tables import load_table, read_table, write_table
from quarry.sources.textfiles import read_model, read_predictions, write_model, write_predictions

# The three stored models, named after the dataset each was trained on.
TRAINING_SETS = ("group_x", "group_y", "wide_crawl")
TEST_SET = "test"


def instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.parse_instances(load_table(spark, tables_dir, "spam_instances"))


def qrels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.parse_labels(load_table(spark, tables_dir, "spam_qrels"))


def models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.parse_model_lines(load_table(spark, tables_dir, "spam_models"))


def parse_spam_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled sparse instances of every dataset."""
    return instances(spark, tables_dir)


def parse_qrels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference labels of the test documents."""
    return qrels(spark, tables_dir)


def read_spam_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the stored linear models."""
    return models(spark, tables_dir)


def spam_model_feature_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features weighed by all three stored models, with the three weights side by side."""
    return learn.shared_features(models(spark, tables_dir), TRAINING_SETS)


def instance_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spam and ham instances per dataset."""
    return learn.label_balance(instances(spark, tables_dir))


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instances(spark, tables_dir).where(F.col("dataset").isin(list(TRAINING_SETS)))


def spam_train_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, learning_rate: float = 0.002, epochs: int = 10
) -> DataFrame:
    """One model per training dataset by sequential SGD in ``line_id`` order; models stored as text.

    The exact sequential update is one ordered pass per dataset; see
    :func:`train_sgd_sharded` for the version that spreads a dataset over
    many tasks.
    """
    weights = learn.train_sgd(_training_rows(spark, tables_dir), learning_rate, epochs)
    out_dir = out_dir or run_dir(spark, "spam_train")
    write_model(weights, f"{out_dir}/models", mode="overwrite")
    return read_model(spark, f"{out_dir}/models")


def train_sgd_sharded(spark: SparkSession, tables_dir: str, learning_rate: float = 0.002, epochs: int = 10) -> DataFrame:
    """Per-dataset models whose every step is summed up over all partitions."""
    models = gradient.train_by_gradient(_training_rows(spark, tables_dir), learning_rate, epochs)
    return models.select(F.col("dataset").alias("model"), "feature", F.col("weights")[0].alias("weight"))


def score_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every instance under every stored model."""
    weights = models(spark, tables_dir)
    return learn.score_linear(instances(spark, tables_dir), weights)


def _test_scores(spark: SparkSession, tables_dir: str, model_list) -> DataFrame:
    test = instances(spark, tables_dir).where(F.col("dataset") == TEST_SET)
    return learn.score_linear(test, models(spark, tables_dir), list(model_list))


def _apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _test_scores(spark, tables_dir, ["group_x"]).select("line_id", "doc_id", "score", "prediction")


def spam_apply_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The group_x model applied to the test instances; predictions stored as text."""
    preds = _apply(spark, tables_dir)
    out_dir = out_dir or run_dir(spark, "spam_apply")
    write_predictions(preds, f"{out_dir}/predictions", mode="overwrite")
    return preds


def _ensemble_job(spark, tables_dir, method, out_dir, name) -> DataFrame:
    preds = learn.ensemble(_test_scores(spark, tables_dir, TRAINING_SETS), method)
    out_dir = out_dir or run_dir(spark, name)
    write_predictions(preds, f"{out_dir}/predictions", mode="overwrite")
    return preds


def ensemble_average(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test instances classified by the mean score of the three models; stored as text."""
    return _ensemble_job(spark, tables_dir, "average", out_dir, "ensemble_average")


def ensemble_vote(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test instances classified by majority vote of the three models; stored as text."""
    return _ensemble_job(spark, tables_dir, "vote", out_dir, "ensemble_vote")


def roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each stored model on the test instances against the reference labels."""
    names = learn.model_names(models(spark, tables_dir))
    return learn.auc_per_model(_test_scores(spark, tables_dir, names), qrels(spark, tables_dir), names)


def binned_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned approximation of :func:`roc_auc_by_model`."""
    names = learn.model_names(models(spark, tables_dir))
    return learn.auc_per_model(_test_scores(spark, tables_dir, names), qrels(spark, tables_dir), names, exact=False)


def spam_cut_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A cut for each stored model that blocks at most one in a hundred honest documents, and what it catches.

    The cut is set on the training datasets that the model wasn't trained on, and judged
    on the test documents beside the fixed cut at 0.
    """
    names = learn.model_names(models(spark, tables_dir))
    rows = instances(spark, tables_dir)
    scores = learn.score_linear(rows, models(spark, tables_dir), names).withColumn("score", F.round("score", 9))
    scores = reliable_checkpoint(scores.select("line_id", "model", "doc_id", "score").join(rows.select("line_id", "dataset", "label"), "line_id"))
    cuts = learn.safe_cuts(scores.where(F.col("dataset").isin(list(TRAINING_SETS)) & (F.col("dataset") != F.col("model"))))
    tested = scores.where(F.col("dataset") == TEST_SET).select("model", "doc_id", "score")
    examples = tested.join(qrels(spark, tables_dir).select("doc_id", "label"), "doc_id").join(cuts, "model", "left")

    def share(label: float, cut: Column) -> Column:
        return F.avg(F.when(F.col("label") == label, (F.col("score") > cut).cast("double")))

    judged = examples.groupBy("model").agg(
        share(1.0, F.col("cut")).alias("spam_caught"),
        share(0.0, F.col("cut")).alias("ham_blocked"),
        share(1.0, F.lit(0.0)).alias("spam_caught_at_0"),
        share(0.0, F.lit(0.0)).alias("ham_blocked_at_0"),
    )
    every = spark.createDataFrame([(n,) for n in names], "model string")
    return every.join(cuts, "model", "left").join(judged, "model", "left")


def predictions_file_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group_x test predictions written as text and read back."""
    out_dir = out_dir or run_dir(spark, "predictions_roundtrip")
    write_predictions(_apply(spark, tables_dir), f"{out_dir}/predictions", mode="overwrite")
    return read_predictions(spark, f"{out_dir}/predictions")


def spam_auc_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """AUC of stored predictions (group_x, wide_crawl, and the group_x/group_y vote) against reference labels."""
    out_dir = out_dir or run_dir(spark, "spam_auc_report")
    stored = {
        "group_x": _test_scores(spark, tables_dir, ["group_x"]),
        "wide_crawl": _test_scores(spark, tables_dir, ["wide_crawl"]),
        "vote_group_x_group_y": learn.ensemble(_test_scores(spark, tables_dir, ["group_x", "group_y"]), "vote"),
    }
    for name, preds in stored.items():
        write_predictions(preds, f"{out_dir}/predictions/{name}", mode="overwrite")
    labels = qrels(spark, tables_dir).select("doc_id", "label")
    parts = [
        read_predictions(spark, f"{out_dir}/predictions/{name}").withColumn("model", F.lit(name))
        for name in stored
    ]
    examples = parts[0].unionByName(parts[1]).unionByName(parts[2]).join(labels, "doc_id")
    aucs = learn.roc_auc(examples)
    counts = examples.groupBy("model").agg(F.count(F.lit(1)).alias("examples"))
    every = spark.createDataFrame([(n,) for n in stored], "model string")
    report = (
        every.join(aucs, "model", "left")
        .join(counts, "model", "left")
        .select(
            F.col("model").alias("evaluation"),
            "auc",
            F.coalesce("examples", F.lit(0)).cast("long").alias("examples"),
        )
    )
    write_table(report, f"{out_dir}/report", mode="overwrite")
    return read_table(spark, f"{out_dir}/report")


def shuffle_stability_study_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, trials: int = 10, epochs: int = 5, seed: int = 42
) -> DataFrame:
    """AUC spread of shuffled trainings on group_y; the report is stored as Parquet.

    All trials train at once, each on its own random order of the rows.
    """
    rows = instances(spark, tables_dir).where(F.col("dataset") == "group_y")
    report = gradient.stability_study(rows, trials=trials, epochs=epochs, seed=seed)
    out_dir = out_dir or run_dir(spark, "stability_study")
    write_table(report, f"{out_dir}/report", mode="overwrite")
    return read_table(spark, f"{out_dir}/report")


def spam_train_evaluate_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, learning_rate: float = 0.002, epochs: int = 10
) -> DataFrame:
    """Train and store the spam models, apply the stored ones, and report how well they rank spam.

    Each model, and the vote of the group_x and group_y models, is tested on the
    test documents and on the group_x training documents.  Models, predictions
    and the report stay under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "spam_train_evaluate")
    write_model(train_sgd_sharded(spark, tables_dir, learning_rate, epochs), f"{out_dir}/models", mode="overwrite")
    weights = read_model(spark, f"{out_dir}/models")

    tested = (TEST_SET, "group_x")
    rows = instances(spark, tables_dir).where(F.col("dataset").isin(list(tested)))
    names = rows.select("line_id", F.col("dataset").alias("tested_on"))
    scores = reliable_checkpoint(learn.score_linear(rows, weights, TRAINING_SETS))
    vote = learn.ensemble(scores.where(F.col("model").isin("group_x", "group_y")), "vote")
    scores = scores.withColumnRenamed("model", "evaluation").unionByName(
        vote.withColumn("evaluation", F.lit("vote_group_x_group_y"))
    )
    by = ("evaluation", "tested_on")
    write_predictions(scores.join(names, "line_id"), f"{out_dir}/predictions", mode="overwrite", by=by)

    labels = qrels(spark, tables_dir).select(F.lit(TEST_SET).alias("tested_on"), "doc_id", "label").unionByName(
        learn.parse_labels(load_table(spark, tables_dir, "spam_instances").where("dataset = 'group_x'")).select(
            F.lit("group_x").alias("tested_on"), "doc_id", "label"
        )
    )
    examples = read_predictions(spark, f"{out_dir}/predictions", by).join(labels, ["tested_on", "doc_id"])
    evaluations = [*TRAINING_SETS, "vote_group_x_group_y"]
    every = spark.createDataFrame([(e, t) for e in evaluations for t in tested], "evaluation string, tested_on string")
    positives = F.coalesce("positives", F.lit(0)).cast("long")
    report = every.join(learn.roc_auc(examples, by), list(by), "left").select(
        *by,
        (positives + F.coalesce("negatives", F.lit(0))).cast("long").alias("examples"),
        positives.alias("positives"),
        "auc",
    )
    write_table(report, f"{out_dir}/report", mode="overwrite")
    return read_table(spark, f"{out_dir}/report")
