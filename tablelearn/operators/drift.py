"""How far the values of features have moved from those of a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.workspace import materialize

# Ranges that each feature's values are cut into, to be added up separately.
RANGES = 64


def feature_drift(rows: DataFrame, period: str, width: int, features_col: str = "features") -> DataFrame:
    """``(feature_index, period, n, distance)`` per feature and period: the
    greatest difference, over all numbers x, between the shares of values up to x
    in the period and in the baseline, whose rows have a null ``period``.  It is
    null without a baseline.

    Equal values are counted first.  The counts up to each value are then added
    up within ranges of values, of which each holds few, and over the ranges; so
    no task sorts a whole feature.
    """
    values = rows.select(F.col(period).alias("period"), F.posexplode(F.slice(features_col, 1, width)).alias("feature", "x"))
    periods = sorted(r["period"] for r in rows.select(F.col(period).alias("period")).distinct().collect() if r["period"] is not None)
    names = ["c_base", *(f"c{i}" for i in range(len(periods)))]
    is_in = [F.col("period").isNull(), *(F.col("period") == F.lit(p) for p in periods)]
    counts = materialize(values.groupBy("feature", "x").agg(*(F.count_if(c).alias(name) for name, c in zip(names, is_in))))

    shares = [k / RANGES for k in range(1, RANGES)]
    bounds = {r["feature"]: r["q"] for r in counts.groupBy("feature").agg(F.percentile_approx("x", shares, 1000).alias("q")).collect()}
    table = F.array(*(F.array(*map(F.lit, sorted(set(bounds.get(j, [0.0]))))) for j in range(width)))
    place = F.size(F.filter(F.get(table, F.col("feature")), lambda b: b < F.col("x")))
    counts = counts.withColumn("range", place)
    sums = counts.groupBy("feature", "range").agg(*(F.sum(c).alias(c) for c in names))
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("feature", "range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in names))
    totals = sums.groupBy("feature").agg(*(F.sum(c).alias(f"{c}_all") for c in names))

    # One row for each feature and range: at most width * RANGES.
    found = counts.join(F.broadcast(before.join(totals, "feature")), ["feature", "range"])
    upto = Window.partitionBy("feature", "range").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: (F.sum(c).over(upto) + F.col(f"{c}_before")) / F.nullif(F.col(f"{c}_all"), F.lit(0)) for c in names}
    apart = found.select("feature", *(F.abs(share[c] - share["c_base"]).alias(c) for c in names[1:]), *(f"{c}_all" for c in names[1:]))
    widest = apart.groupBy("feature").agg(*(F.max(c).alias(c) for c in names[1:]), *(F.first(f"{c}_all").alias(f"{c}_all") for c in names[1:]))
    cells = [
        F.struct(F.lit(p).alias("period"), F.col(f"{c}_all").alias("n"), F.col(c).alias("distance")) for p, c in zip(periods, names[1:])
    ]
    if not cells:
        cells = [F.struct(F.lit(None).cast(rows.schema[period].dataType).alias("period"), F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("distance"))]
    long = widest.select(F.col("feature").alias("feature_index"), F.explode(F.array(*cells)).alias("cell"))
    return long.select("feature_index", "cell.*").filter("n > 0")
