"""Health checks: LIBSVM records with 6 features and a 0/1 at-risk label.

Features in order: age, sex, systolic pressure, cholesterol, smoker,
body-mass index.  Records are split 80/20 by a hash of ``record_id`` with
seed 1, and logistic models are fitted on the training part.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.split import split_name
from tablelearn.functions.vectors import derived_products
from tablelearn.operators.logistic import coefficient_rows, fit_logistic, score_logistic, with_threshold
from tablelearn.operators.metrics import binary_accuracy, threshold_table
from tablelearn.plans import labelled
from tablelearn.plans import sql_parts
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.libsvm import labelled_points
from tablelearn.sources.tables import read_table

TABLE = "health_checks"
WIDTH = 6
SEED = 1
KEEP = ["record_id", "clinic_code"]
NAMES = labelled.feature_names(WIDTH)
# Penalty settings compared for the health model: (lambda, elastic-net mix).
PENALTIES = [(0.1, 0.0), (0.4, 0.0), (0.1, 1.0)]


def points(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return labelled.points(spark, tables_dir, TABLE, WIDTH, KEEP, where)


def train_test(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return labelled.train_and_test("record_id", SEED, lambda part: points(spark, tables_dir, part))


def dense_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse records expanded to 6-wide dense arrays, absent values 0."""
    return points(spark, tables_dir).select("record_id", "label", "features")


def libsvm_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records as sparse labelled points of width 6; unparseable lines are
    written to a quarantine table with their ``record_id`` and line, and
    the row schema is written beside it."""
    out = JobOutputs(spark, "health-libsvm-load")
    valid, rejected, _ = labelled_points(read_table(spark, tables_dir, TABLE), width=WIDTH, keep=["record_id"])
    out.write(rejected.select("record_id", "reason", "line"), "quarantine")
    table = valid.select("record_id", "label", F.col("size").cast("int"), "indices", "values")
    spark.createDataFrame([(table.schema.json(),)], "row_schema string").write.json(out.path("schema"))
    return table


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``train`` or ``test`` for every valid record, by hash of its id."""
    return points(spark, tables_dir).select("record_id", split_name(F.col("record_id"), SEED).alias("split"))


def _plain_model(train: DataFrame) -> LogisticRegressionModel:
    return fit_logistic(train, fit_intercept=True, max_iter=100)


def logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised logistic regression; held-out ``(accuracy, n)``."""
    out = JobOutputs(spark, "health-logistic")
    train, test = train_test(spark, tables_dir)
    model = _plain_model(train)
    out.write(labelled.coefficients_df(spark, coefficient_rows(model, NAMES)), "coefficients")
    return binary_accuracy(score_logistic(model, test))


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = train_test(spark, tables_dir)
    return labelled.coefficients_df(spark, coefficient_rows(_plain_model(train), NAMES))


def _penalised(train: DataFrame, reg: float, mix: float) -> LogisticRegressionModel:
    return fit_logistic(train, fit_intercept=True, reg_param=reg, elastic_net=mix, max_iter=100)


def _zeroed_rows(model, tolerance: float = 1e-6) -> list[tuple[str, float]]:
    rows = coefficient_rows(model, NAMES)
    return [(t, 0.0 if t != "intercept" and abs(w) <= tolerance else w) for t, w in rows]


def l1_coefficients(spark: SparkSession, tables_dir: str, reg: float = 0.1) -> DataFrame:
    train, _ = train_test(spark, tables_dir)
    return labelled.coefficients_df(spark, _zeroed_rows(_penalised(train, reg, 1.0)))


def l2_coefficients(spark: SparkSession, tables_dir: str, regs: tuple[float, ...] = (0.1, 0.4)) -> DataFrame:
    train, _ = train_test(spark, tables_dir)
    train = train.cache()
    rows = []
    for reg in regs:
        rows += [(reg, t, w) for t, w in coefficient_rows(_penalised(train, reg, 0.0), NAMES)]
    train.unpersist()
    return spark.createDataFrame(rows, "reg_param double, term string, weight double")


def elastic_net_coefficients(spark: SparkSession, tables_dir: str, reg: float = 0.1, mix: float = 0.5) -> DataFrame:
    train, _ = train_test(spark, tables_dir)
    return labelled.coefficients_df(spark, coefficient_rows(_penalised(train, reg, mix), NAMES))


def l1_logistic_job(spark: SparkSession, tables_dir: str, reg: float = 0.1) -> DataFrame:
    """L1 at lambda 0.1: held-out accuracy and the count of non-zero weights."""
    out = JobOutputs(spark, "health-l1-logistic")
    train, test = train_test(spark, tables_dir)
    model = _penalised(train, reg, 1.0)
    out.write(labelled.coefficients_df(spark, coefficient_rows(model, NAMES)), "coefficients")
    kept = labelled.nonzero(model.coefficients.toArray(), 1e-9)
    acc = binary_accuracy(score_logistic(model, test))
    return acc.select("accuracy", F.lit(kept).cast("int").alias("nonzero_weights"), "n")


def threshold_logistic_job(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Cut-off moved to 0.3 on a copy of the model: accuracy and recall."""
    train, test = train_test(spark, tables_dir)
    model = _plain_model(train)
    cautious = with_threshold(model, threshold)
    scored = score_logistic(cautious, test)
    return scored.agg(
        (F.lit(1.0) - F.sum(F.abs(F.col("label") - F.col("prediction"))) / F.count("*")).alias("accuracy"),
        F.when(
            F.sum((F.col("label") == 1.0).cast("double")) > 0,
            F.sum(((F.col("label") == 1.0) & (F.col("prediction") == 1.0)).cast("double"))
            / F.sum((F.col("label") == 1.0).cast("double")),
        ).alias("recall"),
        F.count("*").alias("n"),
    )


def test_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out records with margin, probability and class at 0.5."""
    train, test = train_test(spark, tables_dir)
    scored = score_logistic(_plain_model(train), test, threshold=0.5)
    return scored.select("record_id", "label", "margin", "probability", "prediction")


def threshold_recall(spark: SparkSession, tables_dir: str, thresholds: tuple[float, ...] = (0.5, 0.3)) -> DataFrame:
    train, test = train_test(spark, tables_dir)
    scored = score_logistic(_plain_model(train), test)
    table = threshold_table(scored, list(thresholds))
    return table.select("threshold", "recall", "accuracy", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"))


def threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and accuracy at cut-offs 0.1 to 0.9."""
    train, test = train_test(spark, tables_dir)
    scored = score_logistic(_plain_model(train), test)
    return threshold_table(scored, [round(0.1 * i, 1) for i in range(1, 10)])


def regularization_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, non-zero weights and weight norm per penalty setting."""
    train, test = train_test(spark, tables_dir)
    train, test = train.cache(), test.cache()
    rows = []
    for reg, mix in PENALTIES:
        model = _penalised(train, reg, mix)
        acc = binary_accuracy(score_logistic(model, test)).first()["accuracy"]
        w = model.coefficients.toArray()
        rows.append((reg, mix, float(acc), labelled.nonzero(w, 1e-6), math.sqrt(float(sum(x * x for x in w)))))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        rows, "reg_param double, elastic_net double, accuracy double, nonzero_weights int, weight_norm double"
    )


def clinic_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the plain model per clinic."""
    train, test = train_test(spark, tables_dir)
    scored = score_logistic(_plain_model(train), test)
    return (
        scored.groupBy("clinic_code")
        .agg(F.count("*").alias("n"), F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("n"))
    )


def pair_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the model gain from products of its features?  Mean log-loss and
    held-out accuracy with the plain features, and with the product of every
    two different ones added; both coefficient tables are written."""
    out = JobOutputs(spark, "health-pair-products")
    pairs = list(combinations(range(WIDTH), 2))
    results = None
    for name, own in (("plain", []), ("products", pairs)):
        features = derived_products("features", own) if own else F.col("features")
        train, test = (part.withColumn("features", features) for part in train_test(spark, tables_dir))
        model = _plain_model(train)
        names = NAMES + [f"{NAMES[i]}*{NAMES[j]}" for i, j in own]
        out.write(labelled.coefficients_df(spark, coefficient_rows(model, names)), f"coefficients-{name}")
        parts = train.withColumn("tests", F.lit(False)).union(test.withColumn("tests", F.lit(True)))
        scored = score_logistic(model, parts)
        # -ln of the probability given to the row's own label
        loss = F.log1p(F.exp(F.when(F.col("label") == 1, -F.col("margin")).otherwise(F.col("margin"))))
        right = (F.col("label") == F.col("prediction")).cast("double")
        result = scored.agg(
            F.lit(name).alias("feature_set"),
            F.lit(WIDTH + len(own)).alias("width"),
            F.avg(F.when(~F.col("tests"), loss)).alias("train_log_loss"),
            F.avg(F.when(F.col("tests"), loss)).alias("test_log_loss"),
            F.avg(F.when(F.col("tests"), right)).alias("accuracy"),
            F.count_if("tests").alias("n"),
        )
        results = result if results is None else results.union(result)
    return results


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted model to a new folder, reload it in a new session,
    and score held-out records with the reloaded model."""
    out = JobOutputs(spark, "health-model")
    train, test = train_test(spark, tables_dir)
    model = _plain_model(train)
    path = out.path("model")
    model.write().save(path)
    fresh = spark.newSession()
    reloaded = LogisticRegressionModel.read().session(fresh).load(path)
    _, fresh_test = train_test(fresh, tables_dir)
    scored = score_logistic(reloaded, fresh_test)
    return scored.select("record_id", "probability", "prediction")


# Reference SQL (DuckDB) for the queries above whose result is fixed.
_POINTS = sql_parts.libsvm_points(TABLE, "record_id, clinic_code", WIDTH)
_IS_TRAIN = f"{sql_parts.split_hash('record_id', SEED)} < {sql_parts.TRAIN_CUT}"

DENSE_FEATURES_SQL = f"""WITH {_POINTS}
SELECT record_id, label, dense AS features FROM points"""

KEYED_SPLIT_SQL = f"""WITH {_POINTS}
SELECT record_id, CASE WHEN {_IS_TRAIN} THEN 'train' ELSE 'test' END AS split FROM points"""

LIBSVM_LOAD_SQL = f"""WITH {_POINTS}
SELECT record_id, label, {WIDTH}::INTEGER AS size, indices, vals AS "values" FROM points"""
