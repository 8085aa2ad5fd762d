"""Three well-separated groups built from embedding prefixes.

Each point is the first three embedding values, each shifted by
``10 * (label mod 3)``; the groups lie far apart, so k-means with k = 3
should find exactly the groups and put each centre at its group's mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.clustering import assign, centres_of, fit_kmeans
from tablelearn.sources.tables import read_table
from tablelearn.workspace import materialize

SHIFT = 10.0
K, MAX_ITER, SEED = 3, 20, 1


def shifted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"])
    first3 = F.slice("embedding", 1, 3)
    usable = (
        F.col("label").isNotNull()
        & (F.size(F.filter(first3, lambda x: x.isNotNull())) == 3)
    )
    group = F.pmod(F.col("label"), F.lit(3)).cast("int")
    return emb.filter(usable).select(
        "vec_id",
        group.alias("group"),
        F.array(*[(F.col("embedding").getItem(i).cast("double") + group * SHIFT) for i in range(3)]).alias("features"),
    )


def group_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fitted cluster: its members' group, the centre and the size."""
    pts = materialize(shifted_points(spark, tables_dir))
    centres = centres_of(fit_kmeans(pts, K, max_iter=MAX_ITER, seed=SEED))
    assigned = assign(pts, centres)
    per_cluster = assigned.groupBy("cluster").agg(
        F.min("group").alias("group"),
        F.count("*").alias("size"),
    )
    rows = [(i, *map(float, c)) for i, c in enumerate(centres)]
    table = spark.createDataFrame(rows, "cluster int, x double, y double, z double")
    return table.join(per_cluster, "cluster").select(F.col("group").cast("int"), "x", "y", "z", "size")
