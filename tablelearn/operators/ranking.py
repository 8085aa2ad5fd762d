"""Global ranks over a distributed sort.

``orderBy(...).limit(k)`` merges up to k rows from every task in one task,
which does not hold when k is large and the input has many partitions.
Here the rows are range-partitioned and sorted by Spark, each partition's
row count is taken, and a row's rank is the number of rows in earlier
partitions plus its position in its own.  The per-partition table has one
row per partition, so it is small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.workspace import materialize


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank", limit: int | None = None) -> DataFrame:
    """Add a 0-based dense position ``rank_col`` in the total ``order``.

    ``order`` must be a total order (break ties with a unique column) so
    ranks are repeatable.  With ``limit`` only ranks below it are kept.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # Partition ids and row ids belong to this physical layout; pin it.
    tagged = materialize(tagged)
    per_part = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("int")
    )
    if limit is not None:
        ranked = ranked.filter(F.col(rank_col) < limit)
    return ranked.drop("_part", "_row", "_offset", "_first")
