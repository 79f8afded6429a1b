"""Spam classification: parsing, scoring, AUC and training."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from quarry.operators import learn
from quarry.plans import spam_jobs
from quarry.sources.textfiles import read_model, read_predictions, write_model, write_predictions

from result_rows import normalized_rows


def inst(spark, lines, dataset="group_x"):
    raw = spark.createDataFrame([(i, dataset, s) for i, s in enumerate(lines, start=1)], "line_id long, dataset string, line string")
    return learn.parse_instances(raw)


def test_parse_odd_lines(spark):
    rows = inst(spark, ["d1 spam 1 2 2", "d2\tham\r", "lonely", "", "d3 SPAM 7"]).orderBy("line_id").collect()
    assert [(r.doc_id, r.label, r.features) for r in rows] == [("d1", 1.0, [1, 2, 2]), ("d2", 0.0, []), ("d3", 0.0, [7])]


def test_sgd_worked_example(spark):
    w = learn.train_sgd(inst(spark, ["d1 spam 1 2", "d2 ham 2 3"]), epochs=1)
    got = {r.feature: r.weight for r in w.collect()}
    assert got == pytest.approx({1: 0.001, 2: -0.0000005, 3: -0.0010005}, abs=5e-8)


def plain_gradient(rows, epochs, rate, step_rows):
    """Weights of one dataset, each epoch one average change."""
    weights = {f: 0.0 for _, features in rows for f in features}
    for _ in range(epochs):
        change = dict.fromkeys(weights, 0.0)
        for label, features in rows:
            s = sum(weights[f] for f in features)
            p = 1.0 if s > 20 else 0.0 if s < -20 else 1 / (1 + math.exp(-s))
            for f in features:
                change[f] += label - p
        weights = {f: w + rate * step_rows * change[f] / len(rows) for f, w in weights.items()}
    return weights


def test_auc_worked_example_and_binned(spark):
    ex = spark.createDataFrame([("m", 0.9, 1.0), ("m", 0.5, 1.0), ("m", 0.5, 0.0), ("m", 0.1, 0.0), ("one", 0.3, 1.0)],
                               "model string, score double, label double")
    exact = {r.model: r.auc for r in learn.roc_auc(ex).collect()}
    assert exact == {"m": 0.875, "one": None}
    binned = {r.model: r.auc for r in learn.binned_roc_auc(ex).collect()}
    assert binned["m"] == pytest.approx(0.875, abs=0.002) and binned["one"] is None


def test_exact_auc_matches_pairs(spark):
    import random

    rnd = random.Random(7)
    rows = [("m", float(rnd.randint(0, 30)), float(rnd.random() < 0.4)) for _ in range(400)]
    ex = spark.createDataFrame(rows, "model string, score double, label double")
    got = learn.roc_auc(ex, buckets=8).collect()[0].auc
    pos = [s for _, s, l in rows if l == 1.0]
    neg = [s for _, s, l in rows if l == 0.0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert got == pytest.approx(want, abs=1e-12)
    assert learn.binned_roc_auc(ex).collect()[0].auc == pytest.approx(want, abs=0.002)


def test_binned_close_to_exact_on_tables(spark, sf001):
    exact = {r.model: r.auc for r in spam_jobs.roc_auc_by_model(spark, sf001).collect()}
    binned = {r.model: r.auc for r in spam_jobs.binned_roc_auc(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for m in exact:
        assert (exact[m] is None) == (binned[m] is None)
        if exact[m] is not None:
            assert abs(exact[m] - binned[m]) <= 0.002


def test_ensemble_rejects_unknown_method(spark):
    with pytest.raises(ValueError):
        learn.ensemble(spark.createDataFrame([(1, "d", 0.1)], "line_id long, doc_id string, score double"), "median")


def test_prediction_file_rounds_half_to_even(spark, tmp_path):
    df = spark.createDataFrame([("a", 0.015625, "spam"), ("b", -2.0, "ham"), ("c", 0.123454999, "spam")],
                               "doc_id string, score double, prediction string")
    path = str(tmp_path / "p")
    write_predictions(df, path)
    back = {r.doc_id: (r.score, r.prediction) for r in read_predictions(spark, path).collect()}
    assert back == {"a": (0.01562, "spam"), "b": (-2.0, "ham"), "c": (0.12345, "spam")}


def test_model_round_trip(spark, tmp_path):
    w = spark.createDataFrame([("m1", 3, 1e-7), ("m1", 1, -0.5), ("m2", 2, 2.0)], "model string, feature long, weight double")
    path = str(tmp_path / "models")
    write_model(w, path)
    assert normalized_rows(read_model(spark, path).collect()) == normalized_rows(w.collect())


def test_sharded_training_quality(spark, sf001):
    weights = spam_jobs.train_sgd_sharded(spark, sf001)
    names = ["group_y"]
    scores = spam_jobs._test_scores(spark, sf001, names)
    scores = learn.score_linear(
        spam_jobs.instances(spark, sf001).where("dataset = 'test'"), weights, names)
    auc = learn.auc_per_model(scores, spam_jobs.qrels(spark, sf001), names).collect()[0]
    assert auc.positives * auc.negatives >= 40 and auc.auc >= 0.8


def test_stability_is_reproducible(spark, sf001):
    a = spam_jobs.shuffle_stability_study_job(spark, sf001, trials=3, epochs=2).orderBy("trial").collect()
    b = spam_jobs.shuffle_stability_study_job(spark, sf001, trials=3, epochs=2).orderBy("trial").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert len(a) == 3 and all(0 <= r.auc <= 1 for r in a)


ORACLES = [
    (spam_jobs.parse_spam_instances, "parse_spam_instances"),
    (spam_jobs.parse_qrels, "parse_qrels"),
    (spam_jobs.read_spam_models, "read_spam_models"),
    (spam_jobs.instance_label_balance, "instance_label_balance"),
    (spam_jobs.spam_model_feature_overlap, "spam_model_feature_overlap"),
    (spam_jobs.score_linear, "score_linear"),
    (spam_jobs.spam_apply_job, "spam_apply_group_x"),
    (spam_jobs.ensemble_average, "ensemble_average"),
    (spam_jobs.ensemble_vote, "ensemble_vote"),
    (spam_jobs.roc_auc_by_model, "roc_auc_by_model"),
    (spam_jobs.predictions_file_roundtrip, "predictions_roundtrip"),
    (spam_jobs.spam_auc_report_job, "spam_auc_report"),
]


def test_sequential_training_brute_force(spark, sf001):
    import math as _m

    rows = spam_jobs._training_rows(spark, sf001).where("dataset = 'group_y'")
    got = {r.feature: r.weight for r in learn.train_sgd(rows, epochs=2).collect()}
    data = sorted((r.line_id, r.label, list(r.features)) for r in rows.collect())
    w = {}
    for _ in range(2):
        for _, y, feats in data:
            s = sum(w.get(f, 0.0) for f in feats)
            p = 1.0 if s > 20 else 0.0 if s < -20 else 1 / (1 + _m.exp(-s))
            for f in feats:
                w[f] = w.get(f, 0.0) + (y - p) * 0.002
    assert set(got) == set(w)
    assert all(abs(got[f] - w[f]) <= 1e-12 + 1e-9 * abs(w[f]) for f in w)


def test_votes_ties_and_models_without_matches(spark):
    rows = inst(spark, ["d1 spam 1", "d2 ham 2", "d3 ham"], dataset="test")
    weights = spark.createDataFrame(
        [("m1", 1, 0.5), ("m2", 1, -0.5), ("m1", 2, 0.0), ("m3", 9, 1.0)],
        "model string, feature long, weight double")
    scores = learn.score_linear(rows, weights, ["m1", "m2"])
    s = {(r.doc_id, r.model): (r.score, r.prediction) for r in scores.collect()}
    assert s[("d2", "m1")] == (0.0, "ham") and s[("d3", "m2")] == (0.0, "ham")
    vote = {r.doc_id: (r.score, r.prediction) for r in learn.ensemble(scores, "vote").collect()}
    assert vote["d1"] == (0.0, "ham")  # one +1 and one -1: a tie is ham
    three = learn.score_linear(rows, weights, ["m1", "m2", "m3"])
    avg = {r.doc_id: r.score for r in learn.ensemble(three, "average").collect()}
    assert avg["d1"] == pytest.approx(0.0) and avg["d3"] == 0.0
    votes3 = {r.doc_id: r.score for r in learn.ensemble(three, "vote").collect()}
    assert votes3 == {"d1": -1.0, "d2": -3.0, "d3": -3.0}


@pytest.mark.parametrize("n", [1, 99, 100, 250, 5000])
def test_safe_cut_equals_trying_every_score(spark, n):
    rnd = random.Random(n)
    rows = [("m", float(rnd.randint(0, n // 2) if i % 3 else 7), float(rnd.random() < 0.3)) for i in range(n)] + [("spam only", 1.0, 1.0), ("m", 3.0, 0.0)]
    got = {r.model: r.cut for r in learn.safe_cuts(spark.createDataFrame(rows, "model string, score double, label double")).collect()}
    ham = [s for m, s, l in rows if m == "m" and l == 0.0]
    scores = sorted({s for m, s, _ in rows if m == "m"})
    assert got == {"m": next(c for c in scores if 100 * sum(s > c for s in ham) <= len(ham))}


def test_cuts_are_judged_on_the_test_documents(spark, sf001):
    got = {r.model: r for r in spam_jobs.spam_cut_job(spark, sf001).collect()}
    scores = spam_jobs.score_linear(spark, sf001).collect()
    rows = {r.line_id: r for r in spam_jobs.instances(spark, sf001).collect()}
    labels = [(r.doc_id, r.label) for r in spam_jobs.qrels(spark, sf001).collect()]
    assert set(got) == {r.model for r in scores}
    for model, r in got.items():
        own = [(round(s.score, 9), rows[s.line_id]) for s in scores if s.model == model]
        ham = [s for s, row in own if row.dataset not in ("test", model) and row.label == 0.0]
        assert 100 * sum(s > r.cut for s in ham) <= len(ham)
        examples = [(s, label) for s, row in own if row.dataset == "test" for doc, label in labels if doc == row.doc_id]
        spam = [s for s, label in examples if label == 1.0]
        assert r.spam_caught == pytest.approx(sum(s > r.cut for s in spam) / len(spam))
        assert r.spam_caught_at_0 == pytest.approx(sum(s > 0 for s in spam) / len(spam))
