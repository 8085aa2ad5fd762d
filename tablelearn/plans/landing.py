"""A profile of every landing table, to check inputs before training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.sources.tables import read_table

# Landing tables with their id column and first event-time column.
LANDING = [
    ("cart_lines", "cart_id", "checkout_ts"),
    ("sms_inbox", "msg_id", "sent_at"),
    ("health_checks", "record_id", "measured_at"),
    ("plane_samples", "sample_id", "created_at"),
    ("air_samples", "sample_id", "sampled_at"),
    ("car_ratings", "rating_id", "rated_at"),
    ("house_rows", "row_id", "listed_at"),
    ("biopsy_lines", "sample_id", "collected_at"),
    ("sensor_points", "point_id", "read_at"),
]


def _profile(df: DataFrame, table: str, id_col: str, time_col: str) -> DataFrame:
    """Group identical whole rows, then aggregate the groups once.

    Every figure follows from the distinct rows and their multiplicities:
    row counts are sums of multiplicities, repeated rows are the rows
    beyond one per group, and ids and event times are unchanged by
    removing copies.  The grouping aggregates partially in each task.
    """
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    line, copies = F.col("line"), F.col("_copies")
    return groups.agg(
        F.sum(copies).alias("rows"),
        F.sum(F.when(line.isNull(), copies).otherwise(0)).alias("null_lines"),
        F.sum(F.when(F.trim(line) == "", copies).otherwise(0)).alias("empty_lines"),
        F.countDistinct(id_col).alias("distinct_ids"),
        F.sum(copies - 1).alias("repeated_rows"),
        F.min(time_col).alias("first_event"),
        F.max(time_col).alias("last_event"),
    ).select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("null_lines"), F.lit(0)).cast("bigint").alias("null_lines"),
        F.coalesce(F.col("empty_lines"), F.lit(0)).cast("bigint").alias("empty_lines"),
        F.col("distinct_ids").cast("bigint"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        "first_event",
        "last_event",
    )


def landing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [_profile(read_table(spark, tables_dir, t, spread_narrow=False), t, i, ts) for t, i, ts in LANDING]
    return reduce(DataFrame.unionByName, parts)


def _profile_sql(table: str, id_col: str, time_col: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE trim(line) = '') AS empty_lines,
       count(DISTINCT {id_col}) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       min({time_col}) AS first_event, max({time_col}) AS last_event
FROM {table}"""


# Reference SQL (DuckDB).
PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, i, ts) for t, i, ts in LANDING)
