"""Binary logistic regression.

The fit is Spark ML's: L-BFGS, or OWL-QN when an L1 term is present, each
iteration one distributed pass that sums gradients with partial
aggregation.  The objective is mean log-loss plus
``reg * (alpha * ||s w||_1 + (1 - alpha) / 2 * ||s w||_2^2)``, with ``s``
the training sample standard deviations and the intercept unpenalised.

A cut-off belongs to scoring, not to the fitted model: predictions at any
threshold come from the probability column, and :func:`with_threshold`
returns a copy so the fitted model keeps its own.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.vectors import to_vector, vector_values

# Convergence tolerance: tight, so results sit at the optimum well within
# the iteration cap on narrow, well-conditioned problems.
DEFAULT_TOL = 1e-10


def fit_logistic(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    fit_intercept: bool = True,
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    max_iter: int = 100,
    tol: float = DEFAULT_TOL,
    threshold: float = 0.5,
) -> LogisticRegressionModel:
    """Fit on rows with a 0/1 label and an ``array<double>`` or vector."""
    dtype = train.schema[features_col].dataType.simpleString()
    feats = to_vector(F.col(features_col)) if dtype.startswith("array") else F.col(features_col)
    # Each iteration is a distributed pass whose cost grows with the task
    # count: rebalance the rows into size-based partitions (adaptive
    # execution's advisory size), few for small inputs, many for large.
    data = train.select(feats.alias("features"), F.col(label_col).cast("double").alias("label")).hint("rebalance")
    est = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="binomial",
        fitIntercept=fit_intercept,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        threshold=threshold,
        standardization=True,
    )
    return est.fit(data)


def with_threshold(model: LogisticRegressionModel, threshold: float) -> LogisticRegressionModel:
    """A copy of ``model`` that predicts 1 above ``threshold``."""
    return model.copy({model.threshold: threshold})


def score_logistic(model: LogisticRegressionModel, df: DataFrame, features_col: str = "features", threshold: float | None = None) -> DataFrame:
    """Append ``margin``, ``probability`` (of class 1) and ``prediction``.

    Scoring runs the fitted model's own transform; the prediction is 1.0
    when the probability is strictly above the threshold (the model's own
    unless given).
    """
    dtype = df.schema[features_col].dataType.simpleString()
    vec_col = "_vec"
    data = df.withColumn(vec_col, to_vector(F.col(features_col)) if dtype.startswith("array") else F.col(features_col))
    scorer = model.copy()
    scorer.setFeaturesCol(vec_col).setPredictionCol("_pred").setRawPredictionCol("_raw").setProbabilityCol("_prob")
    out = scorer.transform(data)
    t = model.getThreshold() if threshold is None else threshold
    prob = vector_values(F.col("_prob")).getItem(1)
    return (
        out.withColumn("margin", vector_values(F.col("_raw")).getItem(1))
        .withColumn("probability", prob)
        .withColumn("prediction", F.when(prob > F.lit(t), 1.0).otherwise(0.0))
        .drop(vec_col, "_pred", "_raw", "_prob")
    )


def coefficient_rows(model: LogisticRegressionModel, names: list[str], with_intercept: bool = True) -> list[tuple[str, float]]:
    weights = list(model.coefficients.toArray())
    rows = [("intercept", float(model.intercept))] if with_intercept else []
    return rows + [(n, float(w)) for n, w in zip(names, weights)]
