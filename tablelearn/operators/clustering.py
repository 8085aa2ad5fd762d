"""K-means clustering and nearest-centre assignment.

Fitting is Spark ML's k-means (Euclidean, parallel initialisation, each
iteration one distributed pass that sums points per centre).  Centres are
model-sized (k times the dimension) and are placed into expressions as
literals, so assignment and cost are plain projections and one aggregate;
no join between points and centres is needed.  Ties go to the lower
cluster number.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.vectors import to_vector


def fit_kmeans(
    points: DataFrame,
    k: int,
    max_iter: int = 20,
    seed: int = 1,
    tol: float = 1e-4,
    init_steps: int = 2,
    features_col: str = "features",
) -> KMeansModel:
    dtype = points.schema[features_col].dataType.simpleString()
    feats = to_vector(F.col(features_col)) if dtype.startswith("array") else F.col(features_col)
    est = KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, initSteps=init_steps, distanceMeasure="euclidean")
    return est.fit(points.select(feats.alias("features")))


def centres_of(model: KMeansModel) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


# Models up to this many coordinates (k times dimension) are unrolled into
# generated code; larger ones use one array literal and lambda functions,
# so the expression size does not grow with the model.
UNROLL_COORDINATES = 256


def squared_distances(features, centres: list[list[float]]) -> Column:
    """``array<double>``: squared distance from the point to each centre."""
    features = F.col(features) if isinstance(features, str) else features
    if sum(len(c) for c in centres) > UNROLL_COORDINATES:
        table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
        return F.transform(
            table,
            lambda c: F.aggregate(
                F.zip_with(features, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
            ),
        )
    parts = []
    for centre in centres:
        total = None
        for d, c in enumerate(centre):
            diff = features.getItem(d) - F.lit(float(c))
            term = diff * diff
            total = term if total is None else total + term
        parts.append(total)
    return F.array(*parts)


def nearest(features, centres: list[list[float]]) -> dict[str, Column]:
    """``cluster`` (lowest index among the nearest) and ``sq_distance``."""
    if not centres:
        raise ValueError("no centres")
    sq = squared_distances(features, centres)
    best = F.array_min(sq)
    return {"cluster": (F.array_position(sq, best) - 1).cast("int"), "sq_distance": best}


def assign(points: DataFrame, centres: list[list[float]], features_col: str = "features") -> DataFrame:
    """Append ``cluster`` and Euclidean ``distance`` to the nearest centre."""
    near = nearest(F.col(features_col), centres)
    return points.withColumn("cluster", near["cluster"]).withColumn("distance", F.sqrt(near["sq_distance"]))


def cost(points: DataFrame, centres: list[list[float]], features_col: str = "features") -> float:
    """Sum over points of the squared distance to the nearest centre."""
    near = nearest(F.col(features_col), centres)
    return float(points.agg(F.sum(near["sq_distance"]).alias("c")).first()["c"] or 0.0)


def cluster_summary(points: DataFrame, centres: list[list[float]], features_col: str = "features") -> DataFrame:
    """Per cluster: size and the sum of squared distances of its points."""
    near = nearest(F.col(features_col), centres)
    return (
        points.select(near["cluster"].alias("cluster"), near["sq_distance"].alias("sq"))
        .groupBy("cluster")
        .agg(F.count("*").alias("size"), F.sum("sq").alias("cost"))
    )


def refine_centres(
    points: DataFrame, centres: list[list[float]], max_iter: int = 20, tol: float = 1e-4, features_col: str = "features"
) -> list[list[float]]:
    """K-means continued from given centres, which keep their numbers.

    Each round is one aggregate: every point goes to its nearest centre, and each
    centre moves to the mean of its points, or stays if it has none.  The last
    round is the first in which no centre moves more than ``tol``.
    """
    centres = [list(map(float, c)) for c in centres]
    axes = range(len(centres[0]))
    for _ in range(max_iter):
        near = points.select(nearest(F.col(features_col), centres)["cluster"].alias("cluster"), F.col(features_col).alias("x"))
        means = near.groupBy("cluster").agg(*(F.avg(F.get("x", F.lit(d))).alias(f"m{d}") for d in axes)).collect()
        moved = [*centres]
        for row in means:
            moved[row["cluster"]] = [row[f"m{d}"] for d in axes]
        farthest = max(math.dist(a, b) for a, b in zip(centres, moved))
        centres = moved
        if farthest <= tol:
            break
    return centres


def silhouettes(points: DataFrame, models: dict[str, list[list[float]]], features_col: str = "features") -> DataFrame:
    """``(model, k, n_points, silhouette)``: the mean silhouette of all points
    under each model, with squared Euclidean distances.

    The mean squared distance from a point to the members of a cluster is its
    squared distance to their mean plus their own variance.  So two passes over
    the points serve all models, and no two points are ever compared.  A point
    alone in its cluster counts 0; the silhouette is null when all points share a
    cluster, or there are none.
    """
    x, names = F.col(features_col), sorted(models)
    axes = range(len(models[names[0]][0])) if names else range(0)
    owners = F.array(*(F.struct(F.lit(i).alias("model"), nearest(x, models[name])["cluster"].alias("cluster")) for i, name in enumerate(names)))
    spread = sum((F.var_pop(F.get("x", F.lit(d))) for d in axes), F.lit(0.0))
    means = F.array(*(F.avg(F.get("x", F.lit(d))) for d in axes))
    members = points.select(x.alias("x"), F.explode(owners).alias("own")).groupBy("own.model", "own.cluster")
    found = members.agg(F.count("*").alias("n"), means.alias("mean"), spread.alias("spread")).collect()

    def to_clusters(i: int, name: str) -> list[Column]:
        """The place of the point's own cluster among those with members, and its
        mean squared distance to the members of each."""
        clusters = {r["cluster"]: r for r in found if r["model"] == i}
        if len(clusters) < 2:
            return [F.lit(None).cast("int").alias(f"own{i}"), F.lit(None).cast("array<double>").alias(f"apart{i}")]
        place = F.array(*(F.lit(list(clusters).index(k) if k in clusters else None) for k in range(len(models[name]))))
        apart = F.zip_with(
            squared_distances(x, [r["mean"] for r in clusters.values()]),
            F.array(*(F.lit(r["spread"]) for r in clusters.values())),
            lambda a, b: a + b,
        )
        return [F.get(place, nearest(x, models[name])["cluster"]).alias(f"own{i}"), apart.alias(f"apart{i}")]

    def mean_silhouette(i: int) -> Column:
        own, apart = F.col(f"own{i}"), F.col(f"apart{i}")
        # The point itself is one of the n members, at distance 0.
        share = F.array(*(F.lit(r["n"] / max(r["n"] - 1, 1)) for r in found if r["model"] == i), F.lit(None).cast("double"))
        alone = F.array(*(F.lit(r["n"] == 1) for r in found if r["model"] == i), F.lit(False))
        a = F.get(apart, own) * F.get(share, own)
        b = F.array_min(F.transform(apart, lambda d, k: F.when(k != own, d)))
        value = F.when(F.get(alone, own) | (F.greatest(a, b) == 0), 0.0).otherwise((b - a) / F.greatest(a, b))
        return F.avg(F.when(own.isNotNull(), value))

    scored = points.select(*(c for i, name in enumerate(names) for c in to_clusters(i, name)))
    scores = scored.agg(F.count("*").alias("n_points"), *(mean_silhouette(i).alias(f"s{i}") for i in range(len(names))))
    rows = [
        F.struct(F.lit(name).alias("model"), F.lit(len(models[name])).alias("k"), F.col("n_points"), F.col(f"s{i}").alias("silhouette"))
        for i, name in enumerate(names)
    ]
    return scores.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
