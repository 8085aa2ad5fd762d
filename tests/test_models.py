"""Estimators: closed forms, optimality conditions and round trips."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from tablelearn.operators.clustering import assign, centres_of, cost, fit_kmeans
from tablelearn.operators.logistic import fit_logistic, score_logistic, with_threshold
from tablelearn.operators.metrics import binary_accuracy, multiclass_accuracy, threshold_table
from tablelearn.operators.regression import fit_linear, predict_linear
from tablelearn.operators.trees import fit_tree, node_table, predict_classes


def test_linear_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([1.5, -2.0, 0.3]) + 4.0 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    model = fit_linear(df, fit_intercept=True)
    design = np.hstack([np.ones((200, 1)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose([model.intercept, *model.coefficients.toArray()], coef, atol=1e-8)
    origin = fit_linear(df, fit_intercept=False)
    assert np.allclose(origin.coefficients.toArray(), np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-8)
    pred = predict_linear(model, df).select((F.col("prediction") - F.col("label")).alias("e")).collect()
    assert abs(sum(r["e"] for r in pred)) < 1e-6


def _logistic_data(spark, n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        a, b = rng.gauss(0, 1), rng.gauss(0, 2)
        p = 1 / (1 + math.exp(-(0.5 + 1.2 * a - 0.7 * b)))
        rows.append(([a, b], 1.0 if rng.random() < p else 0.0))
    return spark.createDataFrame(rows, "features array<double>, label double")


def test_logistic_optimum_and_thresholds(spark):
    df = _logistic_data(spark)
    model = fit_logistic(df)
    scored = score_logistic(model, df)
    mean_p, share = scored.agg(F.avg("probability"), F.avg("label")).first()
    assert abs(mean_p - share) < 1e-6
    # Probabilities equal the sigmoid of the margin; class 1 strictly above 0.5.
    for r in scored.limit(20).collect():
        assert math.isclose(r["probability"], 1 / (1 + math.exp(-r["margin"])), rel_tol=1e-9)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
    table = {r["threshold"]: r for r in threshold_table(scored, [0.3, 0.5, 0.7]).collect()}
    assert table[0.3]["recall"] >= table[0.5]["recall"] >= table[0.7]["recall"]
    copy = with_threshold(model, 0.3)
    assert model.getThreshold() == 0.5 and copy.getThreshold() == 0.3
    acc_sql = binary_accuracy(scored).first()["accuracy"]
    assert math.isclose(acc_sql, multiclass_accuracy(scored).first()["accuracy"])


def test_l1_zeroes_weights(spark):
    df = _logistic_data(spark)
    plain = fit_logistic(df).coefficients.toArray()
    strong = fit_logistic(df, reg_param=0.5, elastic_net=1.0).coefficients.toArray()
    assert np.count_nonzero(np.abs(strong) > 1e-9) < np.count_nonzero(np.abs(plain) > 1e-9)


def test_logistic_save_load_scores_identically(spark, scratch):
    df = _logistic_data(spark, 100)
    model = fit_logistic(df)
    model.write().save(f"{scratch}/m")
    again = LogisticRegressionModel.load(f"{scratch}/m")
    a = [r["probability"] for r in score_logistic(model, df).collect()]
    b = [r["probability"] for r in score_logistic(again, df).collect()]
    assert a == b


def test_tree_nodes_reproduce_predictions(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(300):
        f = [float(rng.randint(1, 4)) for _ in range(3)]
        label = float((f[0] > 2) + (f[2] > 3) * 2)
        rows.append((f, label))
    df = spark.createDataFrame(rows, "features array<double>, label double")
    model = fit_tree(df, max_depth=3, max_bins=6, seed=1)
    nodes = {r["node_id"]: r for r in node_table(model).collect()}

    def walk(f):
        node = nodes[0]
        while node["feature_index"] is not None:
            node = nodes[node["left_id"] if f[node["feature_index"]] <= node["threshold"] else node["right_id"]]
        return node["prediction"]

    for r in predict_classes(model, df).collect():
        assert r["prediction"] == walk(r["features"])
        assert math.isclose(sum(r["probability"]), 1.0)
    assert sorted(nodes) == list(range(len(nodes)))


def test_kmeans_assignment_and_round_trip(spark, scratch):
    rng = random.Random(2)
    pts = [[rng.gauss(cx, 0.3) for _ in range(3)] for cx in (0, 10, 20) for _ in range(50)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "id long, features array<double>")
    model = fit_kmeans(df, 3, seed=1)
    centres = centres_of(model)
    for r in assign(df, centres).collect():
        d = [sum((a - b) ** 2 for a, b in zip(pts[r["id"]], c)) for c in centres]
        assert r["cluster"] == d.index(min(d))
        assert math.isclose(r["distance"], math.sqrt(min(d)))
    assert math.isclose(cost(df, centres), model.summary.trainingCost, rel_tol=1e-9)
    model.write().save(f"{scratch}/km")
    assert centres_of(KMeansModel.load(f"{scratch}/km")) == centres


def test_binary_accuracy_rejects_other_labels(spark):
    import pytest

    ok = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "label double, prediction double")
    assert binary_accuracy(ok).first()["accuracy"] == 0.5
    bad = spark.createDataFrame([(2.0, 1.0)], "label double, prediction double")
    with pytest.raises(Exception, match="labels 0 and 1"):
        binary_accuracy(bad).collect()


def test_large_models_use_the_array_path(spark, monkeypatch):
    import tablelearn.operators.clustering as clustering

    rng = random.Random(9)
    centres = [[rng.uniform(-5, 5) for _ in range(4)] for _ in range(6)]
    pts = spark.createDataFrame([(i, [rng.uniform(-5, 5) for _ in range(4)]) for i in range(200)], "id long, features array<double>")
    unrolled = {r["id"]: (r["cluster"], r["distance"]) for r in assign(pts, centres).collect()}
    monkeypatch.setattr(clustering, "UNROLL_COORDINATES", 0)
    arrays = {r["id"]: (r["cluster"], r["distance"]) for r in clustering.assign(pts, centres).collect()}
    assert unrolled.keys() == arrays.keys()
    for k in unrolled:
        assert unrolled[k][0] == arrays[k][0] and math.isclose(unrolled[k][1], arrays[k][1], rel_tol=1e-12)


def test_wide_linear_models_score_by_transform(spark, monkeypatch):
    import tablelearn.operators.regression as regression

    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 3))
    df = spark.createDataFrame([(list(map(float, a)), float(a.sum())) for a in x], "features array<double>, label double")
    model = fit_linear(df)
    narrow = [r["prediction"] for r in regression.predict_linear(model, df).collect()]
    monkeypatch.setattr(regression, "UNROLL_WEIGHTS", 0)
    wide = [r["prediction"] for r in regression.predict_linear(model, df).collect()]
    assert np.allclose(narrow, wide, rtol=1e-12)
