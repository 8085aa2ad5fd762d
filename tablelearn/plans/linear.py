"""Shared least-squares job steps: fit, coefficient table, held-out scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelearn.operators.metrics import regression_metrics
from tablelearn.operators.regression import coefficient_table, fit_linear, predict_linear


def fit(train: DataFrame, fit_intercept: bool, tol: float, max_iter: int):
    return fit_linear(train, fit_intercept=fit_intercept, tol=tol, max_iter=max_iter)


def coefficients(model, width: int, fit_intercept: bool) -> DataFrame:
    return coefficient_table(model, [f"f{j}" for j in range(width)], with_intercept=fit_intercept)


def test_predictions(model, test: DataFrame, key: str) -> DataFrame:
    scored = predict_linear(model, test)
    return scored.select(key, "label", "prediction", (scored["prediction"] - scored["label"]).alias("error"))


def held_out_metrics(model, test: DataFrame) -> DataFrame:
    return regression_metrics(predict_linear(model, test))
