"""Evaluation of scored tables; every metric is one aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Held-out accuracy of 0/1 predictions, as the total absolute label error
# over the row count.  Only meaningful for labels 0 and 1, so any other
# label fails the query within the same aggregate.
BINARY_ACCURACY_SQL = (
    "SELECT IF(max(label NOT IN (0.0, 1.0)), raise_error('binary accuracy needs labels 0 and 1'), "
    "1 - sum(abs(label - prediction)) / count(*)) AS accuracy, count(*) AS n FROM {scored}"
)


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``mae``, ``mse`` and ``n`` over the scored rows."""
    err = F.col(prediction) - F.col(label)
    return scored.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.count("*").alias("n"),
    )


def binary_accuracy(scored: DataFrame) -> DataFrame:
    """One row ``(accuracy, n)`` by the SQL formula over ``label`` and
    ``prediction``.  Fails on labels other than 0 and 1; null on no rows."""
    result = scored.sparkSession.sql(BINARY_ACCURACY_SQL, scored=scored.select("label", "prediction"))
    return result.select(result["accuracy"].cast("double").alias("accuracy"), "n")


def multiclass_accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``(accuracy, n)``: the share of rows predicted right."""
    return scored.agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
        F.count("*").alias("n"),
    )


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for each pair that occurs."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count("*").alias("n")
    )


def threshold_table(scored: DataFrame, thresholds: list[float], probability: str = "probability", label: str = "label") -> DataFrame:
    """Per threshold: ``tp, fp, fn, tn, precision, recall, accuracy``.

    All thresholds are counted in one pass: each count is a conditional
    sum, so the scored rows are scanned once.
    """
    p, y = F.col(probability), F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        pos = p > F.lit(t)
        aggs += [
            F.sum((pos & (y == 1.0)).cast("long")).alias(f"tp{i}"),
            F.sum((pos & (y != 1.0)).cast("long")).alias(f"fp{i}"),
            F.sum((~pos & (y == 1.0)).cast("long")).alias(f"fn{i}"),
            F.sum((~pos & (y != 1.0)).cast("long")).alias(f"tn{i}"),
        ]
    wide = scored.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.coalesce(F.col(f"tp{i}"), F.lit(0)).alias("tp"),
            F.coalesce(F.col(f"fp{i}"), F.lit(0)).alias("fp"),
            F.coalesce(F.col(f"fn{i}"), F.lit(0)).alias("fn"),
            F.coalesce(F.col(f"tn{i}"), F.lit(0)).alias("tn"),
        )
        for i, t in enumerate(thresholds)
    ]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    return long.select(
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(tp + fp + fn + tn > 0, (tp + tn) / (tp + fp + fn + tn)).alias("accuracy"),
    )
