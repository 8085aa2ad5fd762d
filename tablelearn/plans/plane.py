"""Plane samples: two features x, y with a 0/1 label, in two sets.

In ``offset`` the classes split along a line away from the origin; in
``xor`` they are not linearly separable, and only a derived product term
lets a linear model separate them.  Splits hash ``sample_id`` with seed 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import derived_difference, derived_products
from tablelearn.operators.logistic import coefficient_rows, fit_logistic, score_logistic
from tablelearn.operators.metrics import binary_accuracy
from tablelearn.plans import labelled, sql_parts

TABLE = "plane_samples"
WIDTH = 2
SEED = 1


def points(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return labelled.points(spark, tables_dir, TABLE, WIDTH, ["sample_id", "set_name"], where)


def train_test(spark: SparkSession, tables_dir: str, set_name: str, features: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Training and test samples of one set, with ``features`` if given."""

    def read(part: Column) -> DataFrame:
        found = points(spark, tables_dir, (F.col("set_name") == set_name) & part)
        return found if features is None else found.withColumn("features", features)

    return labelled.train_and_test("sample_id", SEED, read)


def difference_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(x0, x1, x0 - x1)`` for every valid sample of both sets."""
    df = points(spark, tables_dir)
    return df.select("sample_id", "set_name", "label", derived_difference(F.col("features")).alias("features"))


def product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(x0, x1, x0 * x1)`` for every valid sample of both sets."""
    df = points(spark, tables_dir)
    return df.select("sample_id", "set_name", "label", derived_products(F.col("features")).alias("features"))


def _accuracy(parts: tuple[DataFrame, DataFrame], fit_intercept: bool) -> DataFrame:
    train, test = parts
    model = fit_logistic(train, fit_intercept=fit_intercept, max_iter=100)
    return binary_accuracy(score_logistic(model, test))


def origin_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset set, no intercept: the boundary passes through the origin."""
    return _accuracy(train_test(spark, tables_dir, "offset"), fit_intercept=False)


def origin_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = train_test(spark, tables_dir, "offset")
    model = fit_logistic(train, fit_intercept=False, max_iter=100)
    return labelled.coefficients_df(spark, coefficient_rows(model, labelled.feature_names(WIDTH), with_intercept=False))


def difference_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XOR set with features (x0, x1, x0 - x1): still linear, so no better."""
    return _accuracy(train_test(spark, tables_dir, "xor", derived_difference("features")), fit_intercept=True)


def product_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """XOR set with features (x0, x1, x0 * x1): the product separates it."""
    return _accuracy(train_test(spark, tables_dir, "xor", derived_products("features")), fit_intercept=True)


# Reference SQL (DuckDB) for the derived-feature queries.
_POINTS = sql_parts.libsvm_points(TABLE, "sample_id, set_name", WIDTH)

DIFFERENCE_FEATURES_SQL = f"""WITH {_POINTS}
SELECT sample_id, set_name, label, [dense[1], dense[2], dense[1] - dense[2]] AS features FROM points"""

PRODUCT_FEATURES_SQL = f"""WITH {_POINTS}
SELECT sample_id, set_name, label, [dense[1], dense[2], dense[1] * dense[2]] AS features FROM points"""
