"""Car ratings: 6 small integer codes (price, upkeep, doors, seats, boot,
safety) and an acceptability class 0-3.

A single entropy tree (depth 3, 6 bins) is split with seed 33 on
``rating_id``; the 3-tree forest (depth 3, 16 bins) with seed 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.split import fold_number, is_train
from tablelearn.functions.vectors import dense_from_sparse
from tablelearn.operators.metrics import multiclass_accuracy
from tablelearn.operators.trees import cross_validated_hits, fit_forest, fit_tree, node_table, predict_classes
from tablelearn.plans import labelled
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.files import read_libsvm_folder, write_libsvm_folder
from tablelearn.workspace import materialize

TABLE = "car_ratings"
WIDTH = 6
TREE_SEED = 33
FOREST_SEED = 1
TREE = {"max_depth": 3, "max_bins": 6, "impurity": "entropy"}
FOREST = {"num_trees": 3, "max_depth": 3, "max_bins": 16, "impurity": "entropy"}
NODE_COLUMNS = ["node_id", "feature_index", "threshold", "left_id", "right_id", "prediction", "impurity", "gain", "count"]


def points(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return labelled.points(spark, tables_dir, TABLE, WIDTH, ["rating_id", "dealer_code"], where)


def train_test(spark: SparkSession, tables_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    return labelled.train_and_test("rating_id", seed, lambda part: points(spark, tables_dir, part))


def _tree(spark, tables_dir, impurity="entropy"):
    train, test = train_test(spark, tables_dir, TREE_SEED)
    return fit_tree(train, seed=TREE_SEED, **TREE | {"impurity": impurity}), test


def _forest(spark, tables_dir, seed=FOREST_SEED):
    train, test = train_test(spark, tables_dir, FOREST_SEED)
    return fit_forest(train, seed=seed, **FOREST), test


def decision_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the tree; the tree is written as a node table."""
    out = JobOutputs(spark, "car-tree")
    model, test = _tree(spark, tables_dir)
    out.write(node_table(model, out.path("model")), "nodes")
    return multiclass_accuracy(predict_classes(model, test))


def tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _tree(spark, tables_dir)
    return node_table(model).select(*NODE_COLUMNS)


def gini_tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same tree grown with Gini impurity, to compare the two criteria."""
    model, _ = _tree(spark, tables_dir, "gini")
    return node_table(model).select(*NODE_COLUMNS)


def tree_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, test = _tree(spark, tables_dir)
    return predict_classes(model, test).select("rating_id", "label", "prediction", "probability")


TUNING = {"depths": [1, 2, 3, 4, 5], "impurities": ["entropy", "gini"], "folds": 5}
# More bins than a code has values, so that every midpoint is tried.
TUNING_BINS = 256


def tree_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose depth and impurity by cross-validation on training rows:
    ``(max_depth, impurity, cv_accuracy, chosen, test_accuracy)``.

    The best share of right predictions wins, ties going to the smaller depth and
    then to entropy.  That tree is grown again on all training rows, saved, and
    tested on the others.  Ratings are few codes, so equal rows are counted
    first, and every fit works on the counts.
    """
    out = JobOutputs(spark, "car-tuning")
    rated = points(spark, tables_dir).select("rating_id", "label", "features")
    part = F.when(is_train(F.col("rating_id"), TREE_SEED), fold_number("rating_id", TREE_SEED, TUNING["folds"]))
    counted = materialize(rated.groupBy(part.alias("fold"), "label", "features").agg(F.count("*").alias("n")))
    train, test = counted.filter("fold is not null"), counted.filter("fold is null")
    hits = cross_validated_hits(train, max_bins=TUNING_BINS, seed=TREE_SEED, **TUNING)
    best = max(hits, key=lambda s: (hits[s][0], -s[0], s[1] == "entropy"))
    model = fit_tree(train, best[0], TUNING_BINS, best[1], TREE_SEED, weight_col="n")
    model.write().save(out.path("model"))
    right = F.sum(F.when(F.col("prediction") == F.col("label"), F.col("n")).otherwise(0))
    tested = predict_classes(model, test).agg((right / F.sum("n")).alias("accuracy")).first()["accuracy"]
    rows = [(d, i, h / n, (d, i) == best, tested if (d, i) == best else None) for (d, i), (h, n) in hits.items()]
    return spark.createDataFrame(rows, "max_depth int, impurity string, cv_accuracy double, chosen boolean, test_accuracy double")


def random_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the forest; all trees are written as nodes."""
    out = JobOutputs(spark, "car-forest")
    model, test = _forest(spark, tables_dir)
    out.write(node_table(model, out.path("model")), "nodes")
    return multiclass_accuracy(predict_classes(model, test))


def forest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _forest(spark, tables_dir)
    return node_table(model).select("tree_id", *NODE_COLUMNS)


def forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, test = _forest(spark, tables_dir)
    return predict_classes(model, test).select("rating_id", "label", "probability", "prediction")


def libsvm_export(spark: SparkSession, tables_dir: str, folder: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write valid ratings as LIBSVM part files, read them back with width 6."""
    out = JobOutputs(spark, "car-libsvm")
    path = folder or out.path("libsvm")
    write_libsvm_folder(points(spark, tables_dir), path, overwrite=overwrite)
    back = read_libsvm_folder(spark, path, WIDTH)
    return back.select("label", dense_from_sparse(WIDTH, "indices", "values").alias("features"))
