"""Feature preparation: labels, derived terms and standard scaling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def binary_label(col, positive: str) -> Column:
    """1.0 when ``col`` equals ``positive`` exactly, else 0.0 (null too).

    Case and spaces matter: with ``positive='ham'``, ``'Ham'`` and
    ``'ham '`` are 0.0.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == F.lit(positive), 1.0).otherwise(0.0)


def replace_features(df: DataFrame, old: str, new: str) -> DataFrame:
    """Drop the raw column ``old`` and give its name to ``new``."""
    return df.drop(old).withColumnRenamed(new, old)


@dataclass(frozen=True)
class ScalerStats:
    """Per-feature mean and sample standard deviation (divisor n - 1)."""

    mean: list[float]
    std: list[float]
    n: int

    def table(self, spark) -> DataFrame:
        rows = [(j, float(m), float(s)) for j, (m, s) in enumerate(zip(self.mean, self.std))]
        return spark.createDataFrame(rows, "feature_index int, mean double, std double")


def scaler_stats(df: DataFrame, width: int, features_col: str = "features") -> ScalerStats:
    """Mean and sample deviation of each of ``width`` features in one pass.

    The aggregate is partial per task and merged once, so it costs one
    scan and a tiny shuffle whatever the row count.  The deviation of a
    single row is 0.
    """
    feats = F.col(features_col)
    aggs = [F.count("*").alias("n")]
    for j in range(width):
        aggs.append(F.avg(feats.getItem(j)).alias(f"m{j}"))
        aggs.append(F.stddev_samp(feats.getItem(j)).alias(f"s{j}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    mean = [float(row[f"m{j}"]) if row[f"m{j}"] is not None else 0.0 for j in range(width)]
    std = []
    for j in range(width):
        s = row[f"s{j}"]
        std.append(0.0 if n <= 1 or s is None or s != s else float(s))
    return ScalerStats(mean, std, n)


def standardize(
    features,
    stats: ScalerStats,
    with_mean: bool = True,
    with_std: bool = True,
) -> Column:
    """``(x - mean) / std`` per feature; 0 where the deviation is 0.

    Centring and scaling switch separately.  Centring makes sparse input
    dense, so it is meant for narrow feature vectors.
    """
    features = F.col(features) if isinstance(features, str) else features
    parts = []
    for j, (m, s) in enumerate(zip(stats.mean, stats.std)):
        x = features.getItem(j)
        if with_mean:
            x = x - F.lit(m)
        if with_std:
            x = x * F.lit(1.0 / s) if s != 0.0 else F.lit(0.0)
        parts.append(x.cast("double"))
    return F.array(*parts)
