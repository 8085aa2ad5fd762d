"""Text and LIBSVM folders: staging lines as files and reading them back.

Writers refuse an existing folder unless asked to overwrite, and they
write whatever partitioning the data has: one part file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.vectors import sparse_vector, vector_values


def write_text_folder(lines: DataFrame, path: str, column: str = "value", overwrite: bool = False) -> None:
    """One line per row, UTF-8, newline-terminated; nulls are not written."""
    mode = "overwrite" if overwrite else "errorifexists"
    rows = lines.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    rows.write.mode(mode).option("lineSep", "\n").text(path)


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """``(value)``: one row per line of every file in the folder.  Only
    ``\n`` ends a line, so a carriage return inside a value survives."""
    return spark.read.option("lineSep", "\n").text(path)


def write_libsvm_folder(points: DataFrame, path: str, overwrite: bool = False) -> None:
    """Labelled points with ``label``, ``size``, ``indices``, ``values``
    written with Spark's LIBSVM writer (one-based ascending indices)."""
    mode = "overwrite" if overwrite else "errorifexists"
    vec = sparse_vector(F.col("size"), F.col("indices"), F.col("values"))
    points.select(F.col("label").cast("double"), vec.alias("features")).write.mode(mode).format("libsvm").save(path)


def read_libsvm_folder(spark: SparkSession, path: str, width: int) -> DataFrame:
    """``(label, size, indices, values)`` from a LIBSVM folder of the given
    width.  Explicit zeros and absent indices read back alike."""
    df = spark.read.format("libsvm").option("numFeatures", width).load(path)
    dense = vector_values(F.col("features"))
    return df.select(
        "label",
        F.lit(width).alias("size"),
        F.filter(F.transform(dense, lambda x, i: F.when(x != 0.0, i)), lambda i: i.isNotNull()).alias("indices"),
        F.filter(dense, lambda x: x != 0.0).alias("values"),
    )
