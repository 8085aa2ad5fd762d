"""Shared steps for the LIBSVM landing tables: parse, split, fit, score."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tablelearn.functions.split import is_train
from tablelearn.sources.libsvm import labelled_points
from tablelearn.sources.tables import read_table


def points(
    spark: SparkSession, tables_dir: str, table: str, width: int, keep: list[str], where: Column | None = None
) -> DataFrame:
    """Valid rows of a LIBSVM landing table with a dense ``features``; only rows
    that meet ``where`` are parsed."""
    valid, _, _ = labelled_points(read_table(spark, tables_dir, table, where=where), width=width, keep=keep)
    return valid


def train_and_test(key: str, seed: int, read: Callable[[Column], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The 80/20 split by hash of ``key``, made before anything is parsed:
    ``read`` gives the rows that meet a condition."""
    train = is_train(key, seed)
    return read(train), read(~train)


def feature_names(width: int) -> list[str]:
    return [f"f{j}" for j in range(width)]


def nonzero(weights, tolerance: float) -> int:
    return int(sum(1 for w in weights if abs(w) > tolerance))


def coefficients_df(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(rows, "term string, weight double")
