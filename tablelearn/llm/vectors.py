"""Embeddings in fixed point: whole numbers, so that sums and products over any
number of vectors are exact and do not depend on the order of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def usable_vectors(table: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is neither null nor holds null or non-finite entries."""
    return table.filter(F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))


def widest(table: DataFrame, column: str) -> int:
    return table.agg(F.max(F.size(column))).first()[0] or 0


def fixed_point(column: str, width: int):
    """``floor(SCALE * c)`` of each entry; a shorter vector ends in zeros, and a
    longer one is cut."""
    numbers = F.transform(F.slice(column, 1, max(width, 1)), lambda c: F.floor(c.cast("double") * SCALE))
    missing = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(column))
    return F.when(F.size(column) < width, F.concat(numbers, missing)).otherwise(numbers)
