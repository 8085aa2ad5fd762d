"""Sensor readings: 3-D points in a few dense groups, with rare outliers.

A reading is valid when its line is exactly three finite numbers; re-sent
rows are identical copies and count once.  K-means uses these
settings: Euclidean distance, at most 20 iterations, seed 1, tolerance
1e-4, and parallel initialisation in 2 steps.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.clustering import (
    assign,
    centres_of,
    cluster_summary,
    fit_kmeans,
    refine_centres,
    silhouettes,
    squared_distances,
)
from tablelearn.plans import sql_parts
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.centres import centre_rows, describe_models, load_all, load_centres
from tablelearn.sources.delimited import with_dense
from tablelearn.sources.tables import read_table, rejected_rows, valid_rows
from tablelearn.workspace import materialize, reused

TABLE = "sensor_points"
CENTRES = "saved_centres"
DIMS = 3
K, MAX_ITER, SEED = 3, 20, 1
SCORING_MODEL = "km-b"
SWEEP = range(2, 7)


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, TABLE, spread_narrow=False).dropDuplicates(["point_id"])
    return with_dense(raw, DIMS)


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct readings: ``point_id, device_code, read_at, features``."""
    return valid_rows(parsed(spark, tables_dir)).select("point_id", "device_code", "read_at", "features")


def point_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = JobOutputs(spark, "sensor-parse")
    p = parsed(spark, tables_dir)
    out.write(rejected_rows(p).filter(~F.col("reason").isin("null", "empty")).select("point_id", "reason", "line"), "quarantine")
    return valid_rows(p).select("point_id", "device_code", "read_at", "features")


def _fit(df: DataFrame, k: int = K) -> KMeansModel:
    return fit_kmeans(df, k, max_iter=MAX_ITER, seed=SEED)


def _centre_rows(spark, centres, summary: DataFrame, total_cost: float) -> DataFrame:
    rows = [(i, *map(float, c)) for i, c in enumerate(centres)]
    table = spark.createDataFrame(rows, "cluster int, x double, y double, z double")
    return table.join(summary.select("cluster", "size"), "cluster", "left").select(
        "cluster", "x", "y", "z", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"), F.lit(total_cost).alias("cost")
    )


def kmeans_train_save(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Fit k = 3, save the model to a new folder (refusing an existing one),
    and return each centre with its size and the total cost."""
    out = JobOutputs(spark, "sensor-kmeans")
    pts = materialize(points(spark, tables_dir).select("features"))
    model = _fit(pts)
    model.write().save(folder or out.path("model"))
    centres = centres_of(model)
    summary = cluster_summary(pts, centres).cache()
    total = float(summary.agg(F.sum("cost")).first()[0] or 0.0)
    return _centre_rows(spark, centres, summary, total)


def assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit k = 3 and give each valid reading its nearest centre."""
    pts = materialize(points(spark, tables_dir).select("point_id", "features"))
    centres = centres_of(_fit(pts))
    return assign(pts, centres).select("point_id", "cluster", "distance")


def saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_models(read_table(spark, tables_dir, CENTRES))


def score_saved(spark: SparkSession, tables_dir: str, model_id: str = SCORING_MODEL) -> DataFrame:
    """Nearest centre of the saved model for every valid reading."""
    centres = load_centres(read_table(spark, tables_dir, CENTRES), model_id)
    return assign(points(spark, tables_dir), centres).select("point_id", "cluster", "distance")


# A reading is an outlier beyond this multiple of its cluster's mean distance.
OUTLIER_FACTOR = 3.0


def device_outliers(spark: SparkSession, tables_dir: str, model_id: str = SCORING_MODEL) -> DataFrame:
    """Per device: valid readings, and how many lie farther from their
    nearest saved centre than ``OUTLIER_FACTOR`` times that cluster's mean
    distance.  Cluster means come from one small aggregate (one row per
    cluster) joined back; devices are counted with partial aggregation."""
    centres = load_centres(read_table(spark, tables_dir, CENTRES), model_id)
    scored = assign(points(spark, tables_dir), centres)
    means = scored.groupBy("cluster").agg(F.avg("distance").alias("_mean"))
    flagged = scored.join(means, "cluster").withColumn(
        "_out", (F.col("distance") > F.lit(OUTLIER_FACTOR) * F.col("_mean")).cast("long")
    )
    return flagged.groupBy("device_code").agg(
        F.count("*").alias("readings"),
        F.sum("_out").alias("outliers"),
        (F.sum("_out") / F.count("*")).alias("outlier_share"),
    )


def saved_model_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete saved model: k, readings and the k-means cost.

    All models are scored in one pass: each reading's nearest squared
    distance under every model is a column, summed in one aggregate.
    """
    models = load_all(read_table(spark, tables_dir, CENTRES))
    names = sorted(models)
    pts = points(spark, tables_dir)
    aggs = [F.count("*").alias("n_points")]
    for i, name in enumerate(names):
        aggs.append(F.sum(F.array_min(squared_distances(F.col("features"), models[name]))).alias(f"c{i}"))
    wide = pts.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("model_id"), F.lit(len(models[name])).alias("k"), F.col("n_points"), F.coalesce(F.col(f"c{i}"), F.lit(0.0)).alias("cost"))
        for i, name in enumerate(names)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def model_silhouettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each saved model separates the readings: ``(model_id, k,
    n_points, silhouette)``.  Unlike the cost, it can be compared between models
    with different numbers of clusters."""
    models = load_all(read_table(spark, tables_dir, CENTRES))
    pts = materialize(points(spark, tables_dir).select("features"))
    return silhouettes(pts, models).withColumnRenamed("model", "model_id")


def refreshed_model(spark: SparkSession, tables_dir: str, model_id: str = SCORING_MODEL, new_id: str | None = None) -> DataFrame:
    """Bring a saved model up to date with all readings: ``(cluster, x, y, z,
    size, shift)``, where ``shift`` is how far the centre moved.

    Cluster numbers keep their meaning, as the fit starts from the saved centres.
    The new centres are saved under a new name in a new table; the old model stays
    as it is.
    """
    out = JobOutputs(spark, "sensor-refresh")
    before = load_centres(read_table(spark, tables_dir, CENTRES), model_id)
    with reused(points(spark, tables_dir).select("features")) as pts:
        after = refine_centres(pts, before, MAX_ITER)
        sizes = {r["cluster"]: r["size"] for r in cluster_summary(pts, after).collect()}
    out.write(centre_rows(spark, new_id or f"{model_id}-refreshed", after), "centres")
    rows = [(k, *new, sizes.get(k, 0), math.dist(old, new)) for k, (old, new) in enumerate(zip(before, after))]
    return spark.createDataFrame(rows, "cluster int, x double, y double, z double, size bigint, shift double")


def k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and smallest cluster for k = 2..6, to choose k."""
    pts = materialize(points(spark, tables_dir).select("features"))
    n = pts.count()
    rows = []
    for k in SWEEP:
        centres = centres_of(_fit(pts, k))
        summary = cluster_summary(pts, centres).collect()
        cost = float(sum(r["cost"] for r in summary))
        sizes = [r["size"] for r in summary] + [0] * (k - len(summary))
        rows.append((k, n, cost, int(min(sizes))))
    return spark.createDataFrame(rows, "k int, n_points bigint, cost double, smallest_cluster bigint")


# Reference SQL (DuckDB).
_POINTS = f"""pts AS (
    SELECT point_id, device_code, read_at, list_transform(x, lambda v: CAST(v AS DOUBLE)) AS features
    FROM (SELECT DISTINCT point_id, device_code, read_at, string_split_regex(trim(line), ' +') AS x
          FROM {TABLE} WHERE line IS NOT NULL)
    WHERE len(x) = {DIMS} AND len(list_filter(x, lambda v: NOT {sql_parts.is_number('v')})) = 0
)"""
_MODELS = f"""cells AS (SELECT DISTINCT model_id, cluster, feature_index, value, saved_at FROM {CENTRES}),
per_cluster AS (
    SELECT model_id, cluster, list(value ORDER BY feature_index) AS coords FROM cells GROUP BY model_id, cluster
),
models AS (
    SELECT m.model_id, m.k, m.dims, m.saved_at, c.centres,
           (m.c0 = 0 AND m.c1 = m.k - 1 AND m.f0 = 0 AND m.f1 = m.dims - 1
            AND m.pairs = m.k * m.dims AND m.n = m.pairs) AS complete
    FROM (SELECT model_id, count(DISTINCT cluster)::INTEGER AS k, count(DISTINCT feature_index)::INTEGER AS dims,
                 max(saved_at) AS saved_at, min(cluster) AS c0, max(cluster) AS c1,
                 min(feature_index) AS f0, max(feature_index) AS f1,
                 count(DISTINCT (cluster, feature_index)) AS pairs, count(*) AS n
          FROM {CENTRES} GROUP BY model_id) m
    JOIN (SELECT model_id, list(coords ORDER BY cluster) AS centres FROM per_cluster GROUP BY model_id) c USING (model_id)
)"""
_DIST = "(SELECT sum((a - b) * (a - b)) FROM (SELECT unnest(p.features) AS a, unnest(c.coords) AS b))"

POINT_PARSE_SQL = f"""WITH {_POINTS}
SELECT point_id, device_code, read_at, features FROM pts"""

SAVED_MODELS_SQL = f"""WITH {_MODELS}
SELECT model_id, k, dims, saved_at, centres, complete FROM models"""

SAVED_MODEL_COSTS_SQL = f"""WITH {_POINTS}, {_MODELS},
per_point AS (
    SELECT c.model_id, p.point_id, min({_DIST}) AS d
    FROM pts p, per_cluster c JOIN models m ON m.model_id = c.model_id AND m.complete
    GROUP BY c.model_id, p.point_id
)
SELECT model_id, m.k, count(*) AS n_points, sum(d) AS cost FROM per_point JOIN models m USING (model_id)
GROUP BY model_id, m.k"""

SCORE_SAVED_SQL = f"""WITH {_POINTS}, {_MODELS},
d AS (
    SELECT p.point_id, c.cluster, {_DIST} AS sq
    FROM pts p, per_cluster c WHERE c.model_id = '{SCORING_MODEL}'
)
SELECT point_id, cluster::INTEGER AS cluster, sqrt(sq) AS distance FROM d
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY sq, cluster) = 1"""
