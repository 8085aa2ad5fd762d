"""K-means models saved as a centre table.

One row per (model, cluster, coordinate): ``model_id``, ``cluster``,
``feature_index``, ``value``, ``saved_at``.  A model is complete when its
clusters are exactly 0..k-1, its coordinates exactly 0..dims-1 and every
pair occurs once; only complete models may score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def describe_models(centres: DataFrame) -> DataFrame:
    """``(model_id, k, dims, saved_at, centres, complete)`` per model.

    Grouping is by model and cluster, so a task holds at most one model's
    coordinates: a model-sized group, never a data-sized one.
    """
    copies = centres.dropDuplicates(["model_id", "cluster", "feature_index"])
    per_cluster = copies.groupBy("model_id", "cluster").agg(
        F.sort_array(F.collect_list(F.struct("feature_index", "value"))).alias("coords"),
    )
    stats = centres.groupBy("model_id").agg(
        F.countDistinct("cluster").alias("k"),
        F.countDistinct("feature_index").alias("dims"),
        F.min("cluster").alias("_c0"),
        F.max("cluster").alias("_c1"),
        F.min("feature_index").alias("_f0"),
        F.max("feature_index").alias("_f1"),
        F.count("*").alias("_rows"),
        F.max("saved_at").alias("saved_at"),
        F.countDistinct("cluster", "feature_index").alias("_pairs"),
    )
    nested = per_cluster.groupBy("model_id").agg(
        F.sort_array(F.collect_list(F.struct("cluster", F.transform("coords", lambda c: c["value"]).alias("v")))).alias("_cs")
    )
    complete = (
        (F.col("_c0") == 0)
        & (F.col("_c1") == F.col("k") - 1)
        & (F.col("_f0") == 0)
        & (F.col("_f1") == F.col("dims") - 1)
        & (F.col("_pairs") == F.col("k") * F.col("dims"))
        & (F.col("_rows") == F.col("_pairs"))
    )
    return stats.join(nested, "model_id").select(
        "model_id",
        F.col("k").cast("int"),
        F.col("dims").cast("int"),
        "saved_at",
        F.transform("_cs", lambda c: c["v"]).alias("centres"),
        complete.alias("complete"),
    )


def load_centres(centres: DataFrame, model_id: str) -> list[list[float]]:
    """Centres of one complete model, cluster by cluster (model-sized)."""
    row = describe_models(centres.filter(F.col("model_id") == model_id)).first()
    if row is None:
        raise KeyError(f"no saved model {model_id!r}")
    if not row["complete"]:
        raise ValueError(f"saved model {model_id!r} is incomplete and cannot score")
    return [list(map(float, c)) for c in row["centres"]]


def load_all(centres: DataFrame) -> dict[str, list[list[float]]]:
    """Every complete model's centres, keyed by model id."""
    rows = describe_models(centres).filter("complete").collect()
    return {r["model_id"]: [list(map(float, c)) for c in r["centres"]] for r in rows}


def centre_rows(spark: SparkSession, model_id: str, centres: list[list[float]]) -> DataFrame:
    """Centres as rows of a centre table, saved now."""
    cells = [(model_id, k, d, float(v)) for k, centre in enumerate(centres) for d, v in enumerate(centre)]
    table = spark.createDataFrame(cells, "model_id string, cluster int, feature_index int, value double")
    return table.withColumn("saved_at", F.current_timestamp())
