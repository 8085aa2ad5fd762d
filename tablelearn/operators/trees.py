"""Classification trees and random forests, with trees as tables.

Fits are Spark ML's.  Every feature is treated as continuous; candidate
thresholds are midpoints between adjacent distinct values when a feature
has no more distinct values than bins.  A row goes left when its value is
at most the threshold.  Splits need a positive gain, and sibling leaves
that predict the same class are merged.

Fitted trees come back as a node table, read from the model's saved
Parquet data: ``(tree_id, node_id, feature_index, threshold, left_id,
right_id, prediction, impurity, gain, count)`` with node ids in preorder.
Split fields and gain are null on leaves.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import to_vector, vector_values
from tablelearn.workspace import new_folder


def _training_frame(train: DataFrame, features_col: str, label_col: str, *more: str) -> DataFrame:
    dtype = train.schema[features_col].dataType.simpleString()
    feats = to_vector(F.col(features_col)) if dtype.startswith("array") else F.col(features_col)
    return train.select(feats.alias("features"), F.col(label_col).cast("double").alias("label"), *more)


def fit_tree(
    train: DataFrame,
    max_depth: int,
    max_bins: int,
    impurity: str = "entropy",
    seed: int = 1,
    features_col: str = "features",
    label_col: str = "label",
    weight_col: str | None = None,
) -> DecisionTreeClassificationModel:
    """``weight_col`` says how many equal rows a row stands for."""
    est = DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity=impurity, seed=seed)
    if weight_col:
        est = est.setWeightCol(weight_col)
    return est.fit(_training_frame(train, features_col, label_col, *([weight_col] if weight_col else [])))


def fit_forest(
    train: DataFrame,
    num_trees: int,
    max_depth: int,
    max_bins: int,
    impurity: str = "entropy",
    seed: int = 1,
    features_col: str = "features",
    label_col: str = "label",
) -> RandomForestClassificationModel:
    """Bootstrap samples and a random feature subset per split, seeded."""
    est = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity=impurity, seed=seed
    )
    return est.fit(_training_frame(train, features_col, label_col))


def _node_columns(node) -> list:
    is_leaf = node["leftChild"] < 0

    def leaf_null(c):
        return F.when(~is_leaf, c)

    return [
        node["id"].alias("node_id"),
        leaf_null(node["split"]["featureIndex"]).alias("feature_index"),
        leaf_null(node["split"]["leftCategoriesOrThreshold"].getItem(0)).alias("threshold"),
        leaf_null(node["leftChild"]).alias("left_id"),
        leaf_null(node["rightChild"]).alias("right_id"),
        node["prediction"].alias("prediction"),
        node["impurity"].alias("impurity"),
        leaf_null(node["gain"]).alias("gain"),
        node["rawCount"].alias("count"),
    ]


def node_table(model, folder: str | None = None) -> DataFrame:
    """All nodes of a fitted tree or forest as rows.

    The model is saved to a new folder under the workspace (or ``folder``)
    and its node data is read back, so no tree passes through Python.
    """
    spark = SparkSession.getActiveSession()
    path = folder or new_folder(spark, "tree-model")
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        node = F.col("nodeData")
        return data.select(F.col("treeID").alias("tree_id"), *_node_columns(node))
    node = F.struct(*[F.col(c) for c in data.columns])
    return data.select(F.lit(0).alias("tree_id"), *_node_columns(node))


def predict_classes(model, df: DataFrame, features_col: str = "features") -> DataFrame:
    """Append ``probability`` (array of class shares) and ``prediction``."""
    dtype = df.schema[features_col].dataType.simpleString()
    data = df.withColumn("_vec", to_vector(F.col(features_col)) if dtype.startswith("array") else F.col(features_col))
    scorer = model.copy()
    scorer.setFeaturesCol("_vec").setPredictionCol("_pred").setProbabilityCol("_prob").setRawPredictionCol("_raw")
    out = scorer.transform(data)
    return (
        out.withColumn("probability", vector_values(F.col("_prob")))
        .withColumn("prediction", F.col("_pred"))
        .drop("_vec", "_pred", "_prob", "_raw")
    )


def class_at_depth(nodes: dict[int, Row], features: Column, depth: int, node_id: int = 0) -> Column:
    """The class that a tree predicts when cut off at ``depth``.

    A tree grown level by level has the same upper levels whatever its depth, so
    one deep tree serves for all smaller depths.  ``nodes`` are the rows of its
    node table by id.
    """
    node = nodes[node_id]
    if depth == 0 or node["feature_index"] is None:
        return F.lit(node["prediction"])
    left = F.get(features, F.lit(node["feature_index"])) <= F.lit(node["threshold"])
    below = [class_at_depth(nodes, features, depth - 1, node[side]) for side in ("left_id", "right_id")]
    return F.when(left, below[0]).otherwise(below[1])


def cross_validated_hits(
    rows: DataFrame, folds: int, depths: list[int], impurities: list[str], max_bins: int, seed: int = 1
) -> dict[tuple[int, str], tuple[int, int]]:
    """``{(depth, impurity): (rows predicted right, rows)}``, each row predicted
    by a tree grown on the other folds.

    ``rows`` has ``fold``, ``label``, ``features`` and how many equal rows each
    stands for, ``n``.
    """
    hits = []
    for impurity in impurities:
        trees = []
        for fold in range(folds):
            model = fit_tree(rows.filter(F.col("fold") != fold), max(depths), max_bins, impurity, seed, weight_col="n")
            trees.append({node["node_id"]: node for node in node_table(model).collect()})
        for depth in depths:
            guess = F.lit(None).cast("double")
            for fold, nodes in enumerate(trees):
                guess = F.when(F.col("fold") == fold, class_at_depth(nodes, F.col("features"), depth)).otherwise(guess)
            right = F.sum(F.when(guess == F.col("label"), F.col("n")).otherwise(0))
            hits.append(((depth, impurity), right))
    found = rows.agg(F.sum("n"), *(right for _, right in hits)).first()
    return {setting: (int(right or 0), int(found[0] or 0)) for (setting, _), right in zip(hits, found[1:])}
