"""Cart lines as a stream: latest-version table, daily item counts and
frequent item sets kept current.

Every micro-batch is an upsert of :class:`~tablelearn.sources.versions.VersionedTable`,
numbered like the batch, so one that is replayed after a failure counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.text import distinct_items
from tablelearn.functions.time import utc_date
from tablelearn.operators.patterns import frequent_itemsets
from tablelearn.sources.baskets import CART_SCHEMA
from tablelearn.sources.versions import VersionedTable
from tablelearn.streaming.landing import StreamState, landing_stream, read_batches, run_until_caught_up, write_batch

COUNT_SCHEMA = "day date, item string, delta bigint"
ITEMSET_SCHEMA = "items array<string>, freq bigint"


def _source(spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None) -> DataFrame:
    schema = spark.createDataFrame([], CART_SCHEMA).schema
    return landing_stream(spark, folder, pattern, schema, files_per_batch)


def cart_table(state: StreamState) -> VersionedTable:
    """The stream's table of latest cart versions."""
    return VersionedTable(state.output("carts"), CART_SCHEMA, "cart_id", "loaded_at")


def ingest(
    spark: SparkSession,
    source_folder: str,
    state_folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert every micro-batch by ``cart_id``; return the cart table."""
    state = StreamState(state_folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cart_table(state).upsert(batch, batch_id)

    run_until_caught_up(_source(spark, source_folder, pattern, files_per_batch), state, handle)
    return cart_table(state).rows(spark)


def _day_items(carts: DataFrame) -> DataFrame:
    """(day, item) once per basket: the UTC checkout day and each distinct item."""
    return carts.filter(F.col("line").isNotNull() & F.col("checkout_ts").isNotNull()).select(
        utc_date(F.col("checkout_ts")).alias("day"), F.explode(distinct_items(F.col("line"))).alias("item")
    )


def daily_item_counts(
    spark: SparkSession,
    source_folder: str,
    state_folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Baskets per (checkout day, item) over the latest cart versions.

    Each micro-batch writes count changes: +1 for every (day, item) of a
    touched cart's new latest version and -1 for its previous latest
    version, which retracts corrected carts.  Late carts simply add to
    their own day.  The counts are the sum of all changes.
    """
    state = StreamState(state_folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        carts = cart_table(state)
        carts.upsert(batch, batch_id)
        touched = batch.select("cart_id").distinct()
        before = carts.rows(spark, before=batch_id, only=touched)
        after = carts.rows(spark, before=batch_id + 1, only=touched)
        changes = (
            _day_items(after).withColumn("delta", F.lit(1))
            .unionByName(_day_items(before).withColumn("delta", F.lit(-1)))
            .groupBy("day", "item")
            .agg(F.sum("delta").cast("bigint").alias("delta"))
            .filter(F.col("delta") != 0)
        )
        write_batch(changes, state, "count_changes", batch_id)

    run_until_caught_up(_source(spark, source_folder, pattern, files_per_batch), state, handle)
    return counts_so_far(spark, state)


def counts_so_far(spark: SparkSession, state: StreamState) -> DataFrame:
    changes = read_batches(spark, state, "count_changes", COUNT_SCHEMA)
    return (
        changes.groupBy("day", "item")
        .agg(F.sum("delta").cast("bigint").alias("baskets"))
        .filter(F.col("baskets") > 0)
    )


def itemsets_refresh(
    spark: SparkSession,
    source_folder: str,
    state_folder: str,
    min_support: float = 0.3,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """After every micro-batch, mine the frequent item sets of all baskets
    so far and publish them as that batch's result; return the latest."""
    state = StreamState(state_folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cart_table(state).upsert(batch, batch_id)
        carts = cart_table(state).rows(spark, before=batch_id + 1)
        baskets = carts.select(distinct_items(F.col("line")).alias("items")).filter(F.size("items") > 0)
        write_batch(frequent_itemsets(baskets, min_support), state, "itemsets", batch_id)

    run_until_caught_up(_source(spark, source_folder, pattern, files_per_batch), state, handle)
    return latest_itemsets(spark, state)


def latest_itemsets(spark: SparkSession, state: StreamState) -> DataFrame:
    sets = read_batches(spark, state, "itemsets", ITEMSET_SCHEMA)
    last = sets.agg(F.max("batch").alias("batch"))
    return sets.join(last, "batch").select("items", "freq")
