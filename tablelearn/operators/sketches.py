"""One-pass estimates with bounded error, for very large inputs.

All of them are Spark aggregates that merge per-task sketches: a
HyperLogLog++ register array for distinct counts and a Greenwald-Khanna
summary for quantiles.  Their memory does not grow with the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile summary: 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 100_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def feature_quantiles(df: DataFrame, width: int, probabilities: list[float], features_col: str = "features") -> DataFrame:
    """``(feature_index, p, value)``: each value is a data value whose rank
    lies within ``n / QUANTILE_ACCURACY`` of ``p * n``."""
    feats = F.col(features_col)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(feats.getItem(j), probs, QUANTILE_ACCURACY).alias(f"q{j}") for j in range(width)]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(j).alias("feature_index"), F.lit(float(p)).alias("p"), F.col(f"q{j}").getItem(i).alias("value"))
        for j in range(width)
        for i, p in enumerate(probabilities)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_distinct(col: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)
