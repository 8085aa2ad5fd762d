"""Penalised and through-origin fits sit at the minimum of what they minimise."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.operators.metrics import binary_accuracy
from tablelearn.plans import health, plane


def arrays(rows):
    found = rows.select("features", "label").collect()
    return np.array([r.features for r in found]), np.array([r.label for r in found])


def slopes(x, y, weights, intercept):
    """How fast the mean log-loss rises with each weight, on scaled features."""
    p = 1 / (1 + np.exp(-(intercept + x @ weights)))
    assert intercept == 0 or abs((p - y).mean()) < 1e-6
    return x.T @ (p - y) / len(y) / x.std(0, ddof=1)


def test_elastic_net_is_at_its_minimum(spark, tables):
    x, y = arrays(health.train_test(spark, tables)[0])
    found = {r.term: r.weight for r in health.elastic_net_coefficients(spark, tables, 0.1, 0.5).collect()}
    weights = np.array([found[f"f{j}"] for j in range(6)])
    slope, scaled = slopes(x, y, weights, found["intercept"]), weights * x.std(0, ddof=1)
    penalty, mix = 0.1, 0.5
    assert weights.any()
    for s, w in zip(slope, scaled):
        if w:
            assert s + penalty * ((1 - mix) * w + mix * np.sign(w)) == pytest.approx(0, abs=1e-5)
        else:
            assert abs(s) <= penalty * mix + 1e-6


def test_fit_through_the_origin_is_at_its_minimum(spark, tables):
    x, y = arrays(plane.train_test(spark, tables, "offset")[0])
    found = {r.term: r.weight for r in plane.origin_coefficients(spark, tables).collect()}
    assert set(found) == {"f0", "f1"}
    assert slopes(x, y, np.array([found["f0"], found["f1"]]), 0) == pytest.approx([0, 0], abs=1e-5)


def test_comparison_of_penalties(spark, tables):
    found = {(r.reg_param, r.elastic_net): r for r in health.regularization_comparison(spark, tables).collect()}
    x, y = arrays(health.train_test(spark, tables)[1])
    for reg_param in (0.1, 0.4):
        rows = health.l2_coefficients(spark, tables).filter(F.col("reg_param") == reg_param).collect()
        w = {r.term: r.weight for r in rows}
        weights = np.array([w[f"f{j}"] for j in range(6)])
        right = ((w["intercept"] + x @ weights > 0) == y).mean()
        r = found[reg_param, 0.0]
        assert r.accuracy == pytest.approx(right) and r.nonzero_weights == 6 and r.weight_norm == pytest.approx(np.linalg.norm(weights), rel=1e-6)
    lasso = {r.term: r.weight for r in health.l1_coefficients(spark, tables).collect()}
    assert found[0.1, 1.0].nonzero_weights == sum(lasso[f"f{j}"] != 0 for j in range(6)) < 6


def test_accuracy_needs_two_labels(spark):
    with pytest.raises(Exception, match="needs labels 0 and 1"):
        binary_accuracy(spark.createDataFrame([(2.0, 1.0)], "label double, prediction double")).collect()
