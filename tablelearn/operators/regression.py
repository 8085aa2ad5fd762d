"""Least-squares linear regression.

The fit is Spark ML's normal-equation solver: one pass accumulates the
Gram matrix ``X'X`` and ``X'y`` with partial aggregation per task, and the
driver solves a system the size of the feature count.  With no penalty the
tolerance and iteration cap of an iterative solver do not change the
minimum, so they are accepted and passed through only for that solver.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import to_vector, vector_values


def fit_linear(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    fit_intercept: bool = True,
    solver: str = "normal",
    tol: float = 1e-6,
    max_iter: int = 100,
    reg_param: float = 0.0,
) -> LinearRegressionModel:
    """Fit ``label ~ b + w.x`` (or ``w.x`` without intercept).

    ``features_col`` may hold ``array<double>`` or an ML vector.
    """
    data = train.select(_vector(train, features_col).alias("features"), F.col(label_col).cast("double").alias("label"))
    est = LinearRegression(
        featuresCol="features",
        labelCol="label",
        fitIntercept=fit_intercept,
        solver=solver,
        tol=tol,
        maxIter=max_iter,
        regParam=reg_param,
        standardization=True,
    )
    return est.fit(data)


def _vector(df: DataFrame, col: str):
    dtype = df.schema[col].dataType.simpleString()
    return to_vector(F.col(col)) if dtype.startswith("array") else F.col(col)


def coefficient_table(model, names: list[str], with_intercept: bool = True) -> DataFrame:
    """``(term, weight)`` with an ``intercept`` row first when asked.

    The weights are model-sized: one number per feature.
    """
    weights = list(model.coefficients.toArray())
    if len(names) != len(weights):
        raise ValueError("one name per coefficient is needed")
    rows = [("intercept", float(model.intercept))] if with_intercept else []
    rows += [(name, float(w)) for name, w in zip(names, weights)]
    session = SparkSession.getActiveSession()
    return session.createDataFrame(rows, "term string, weight double")


# Models with up to this many weights are scored by an unrolled
# expression; wider ones by the fitted model's own transform.
UNROLL_WEIGHTS = 256


def predict_linear(model, df: DataFrame, features_col: str = "features") -> DataFrame:
    """Append ``prediction`` = ``b + w.x``.

    Narrow models become one generated arithmetic expression; wide ones
    (sparse text vectors, say) use the model's transform, so the
    expression size never grows with the feature count.
    """
    weights = [float(w) for w in model.coefficients.toArray()]
    is_array = df.schema[features_col].dataType.simpleString().startswith("array")
    if len(weights) > UNROLL_WEIGHTS:
        data = df.withColumn("_vec", to_vector(F.col(features_col)) if is_array else F.col(features_col))
        scorer = model.copy()
        scorer.setFeaturesCol("_vec").setPredictionCol("prediction")
        return scorer.transform(data.drop("prediction") if "prediction" in data.columns else data).drop("_vec")
    feats = F.col(features_col) if is_array else vector_values(F.col(features_col))
    total = F.lit(float(model.intercept))
    for j, w in enumerate(weights):
        total = total + feats.getItem(j) * F.lit(w)
    return df.withColumn("prediction", total)
