"""Keyed split invariants, vectors and scaling."""

from __future__ import annotations

import hashlib
import math
import statistics

from pyspark.sql import functions as F

from tablelearn.functions.split import keyed_split, split_hash, train_cut
from tablelearn.functions.vectors import dense_from_sparse, dense_to_sparse_vector, sparse_from_dense, vector_values
from tablelearn.operators.features import scaler_stats, standardize


def test_split_hash_matches_md5(spark):
    keys = [0, 1, 14000000002909, -5]
    got = {r["k"]: r["h"] for r in spark.createDataFrame([(k,) for k in keys], "k long").select("k", split_hash(F.col("k"), 1).alias("h")).collect()}
    for k in keys:
        assert got[k] == int(hashlib.md5(f"1:{k}".encode()).hexdigest()[:8], 16)
    assert train_cut(0.8) == 3435973837


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "key")
    train, test = keyed_split(df, "key", 7)
    a, b = {r["key"] for r in train.collect()}, {r["key"] for r in test.collect()}
    assert not a & b and len(a | b) == 3000
    assert 0.75 < len(a) / 3000 < 0.85
    train2, _ = keyed_split(df.repartition(11).union(spark.range(5000, 5100).withColumnRenamed("id", "key")), "key", 7)
    assert {r["key"] for r in train2.collect() if r["key"] < 3000} == a


def test_dense_sparse_round_trip(spark):
    rows = [([0.0, 1.5, 0.0, -0.0, 2.0],), ([0.0, 0.0],), ([3.0],)]
    df = spark.createDataFrame(rows, "d array<double>")
    parts = sparse_from_dense(F.col("d"))
    out = df.select("d", parts["size"].alias("s"), parts["indices"].alias("i"), parts["values"].alias("v"))
    back = out.select("d", dense_from_sparse(F.col("s"), "i", "v").alias("b"), "i", "v").collect()
    assert [r["i"] for r in back] == [[1, 4], [], [0]]
    for r in back:
        assert r["b"] == [x + 0.0 for x in r["d"]]
    vec = df.select(vector_values(dense_to_sparse_vector(F.col("d"))).alias("x")).collect()
    assert [r["x"] for r in vec] == [[0.0, 1.5, 0.0, 0.0, 2.0], [0.0, 0.0], [3.0]]


def test_scaler_stats_and_standardize(spark):
    rows = [([1.0, 5.0, 2.0],), ([3.0, 5.0, 4.0],), ([8.0, 5.0, 9.0],)]
    df = spark.createDataFrame(rows, "features array<double>")
    stats = scaler_stats(df, 3)
    cols = list(zip(*[r[0] for r in rows]))
    for j, c in enumerate(cols):
        assert math.isclose(stats.mean[j], statistics.mean(c))
        assert math.isclose(stats.std[j], statistics.stdev(c), abs_tol=1e-12)
    scaled = [r["s"] for r in df.select(standardize(F.col("features"), stats).alias("s")).collect()]
    for j in range(3):
        col = [s[j] for s in scaled]
        if stats.std[j] == 0:
            assert col == [0.0, 0.0, 0.0]
        else:
            assert abs(statistics.mean(col)) < 1e-12 and math.isclose(statistics.stdev(col), 1.0)
    single = scaler_stats(spark.createDataFrame([([2.0],)], "features array<double>"), 1)
    assert single.std == [0.0]
