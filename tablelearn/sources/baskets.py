"""Checkout carts: latest versions and baskets of distinct items.

A cart can land several times: exact re-sends, and later corrections with
a later ``loaded_at``.  Rows equal in ``cart_id`` and ``loaded_at`` are
copies, so the latest version of a cart is well defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.functions.text import distinct_items

CART_SCHEMA = "cart_id bigint, store_code string, customer_id bigint, checkout_ts timestamp, loaded_at timestamp, line string"
CART_COLUMNS = ["cart_id", "store_code", "customer_id", "checkout_ts", "loaded_at", "line"]


def landed_baskets(carts: DataFrame, line_col: str = "line") -> DataFrame:
    """Every landed row with a non-null line, as ``items`` (no dedupe of rows).

    Items are the comma-separated pieces, empty pieces dropped, later
    repeats removed, first-appearance order kept, text exact.
    """
    return carts.filter(F.col(line_col).isNotNull()).select(
        "cart_id", "store_code", "loaded_at", distinct_items(F.col(line_col)).alias("items")
    )


def latest_versions(carts: DataFrame, key: str = "cart_id", version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    A ``row_number() = 1`` filter over a window partitioned by ``key``:
    Spark plans a group limit on each map task before the single shuffle
    by ``key``, so at most one row per key and task crosses the network,
    and no group is ever collected into one task.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        carts.withColumn("_rank", F.row_number().over(newest_first))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def baskets(carts: DataFrame, line_col: str = "line") -> DataFrame:
    """Latest version of each cart as a basket: ``cart_id``, ``store_code``,
    ``checkout_ts``, ``items``.  Carts whose line is null or holds no item
    are not baskets."""
    latest = latest_versions(carts)
    return (
        latest.select(
            "cart_id",
            "store_code",
            "customer_id",
            "checkout_ts",
            distinct_items(F.col(line_col)).alias("items"),
        )
        .filter(F.size("items") > 0)
    )
