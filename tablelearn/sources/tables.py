"""Reading landing tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a narrow input at least one partition per core.

    A file stored as one large row group is scanned by one task, so text
    parsing after the scan would run on one core.  When the scan yields
    fewer partitions than the cluster's default parallelism the rows are
    dealt round-robin to that many partitions; wide inputs are left as
    they are, so large tables pay nothing.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: list[str] | None = None,
    spread_narrow: bool = True,
    where: Column | None = None,
) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame, its rows limited to ``where``.

    Filters on a parsed frame stay above the parse, so rows that a job does not
    need, such as those of the other part of a split, are best left out here.

    ``spread_narrow`` deals a narrow scan over all cores before per-row
    parsing; jobs that aggregate first should pass False, since a partial
    aggregate on the scan task is cheaper than an extra shuffle.
    """
    df = spark.read.parquet(table_path(folder, name))
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    return spread(df) if spread_narrow else df


def parse_once(parsed: DataFrame) -> DataFrame:
    """Mark a parsed frame so filters on its results stay above the parse.

    Spark pushes a filter on a computed column below the projection that
    computes it, inlining the expression into the filter, where repeated
    sub-expressions are not shared; a parse with many intermediate arrays
    would then run several times per line.  A partition-id column is not
    deterministic, so the optimizer keeps filters that read it above the
    projection, and each line is parsed exactly once.  The filters test
    ``_part >= 0``: the optimizer cannot fold that to true, so the marker
    column is neither simplified away nor pruned.
    """
    return parsed.withColumn("_part", F.spark_partition_id())


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Rows of a :func:`parse_once` frame whose ``reason`` is null."""
    return parsed.filter(F.col("reason").isNull() & (F.col("_part") >= 0)).drop("_part")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows of a :func:`parse_once` frame with a ``reason``."""
    return parsed.filter(F.col("reason").isNotNull() & (F.col("_part") >= 0)).drop("_part")
