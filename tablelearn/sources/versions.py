"""A table that holds the latest version of every key, kept by upserts.

Each upsert writes the newest version of the keys it touches to its own folder,
in buckets by a hash of the key, and now and then the whole table is written anew
as a base.  A reader merges the last base with the upserts since, and one that
asks for few keys reads only their buckets.  Nothing written is changed or
deleted, so a failed upsert can simply be repeated, and applying rows again, in
any order or split, changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.sources.baskets import latest_versions

BUCKETS = 64
#: Upserts after which the table is written as a new base.
UPSERTS_PER_BASE = 16


def read_or_empty(spark: SparkSession, path: str, schema: str, partitions: str) -> DataFrame:
    """The Parquet rows in ``path``, which is cut into folders by ``partitions``;
    none if it does not exist yet."""
    wanted = _schema(spark, f"{schema}, {partitions}")
    try:
        return spark.read.schema(wanted).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], wanted)


def _schema(spark: SparkSession, text: str) -> T.StructType:
    return spark.createDataFrame([], text).schema


@dataclass(frozen=True)
class VersionedTable:
    """The table in ``folder`` with the given ``schema``; of rows with the same
    ``key``, that with the greatest ``version`` counts."""

    folder: str
    schema: str
    key: str
    version: str

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int")

    def _write(self, rows: DataFrame, path: str) -> None:
        # One task per bucket, so that each folder gets one file.
        rows = rows.withColumn("bucket", self._bucket()).repartition(BUCKETS, "bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/{path}")

    def upsert(self, rows: DataFrame, number: int) -> None:
        """Merge ``rows`` as the upsert with this number, counted from 0; an
        earlier attempt with the same number is replaced."""
        columns = _schema(rows.sparkSession, self.schema).names
        self._write(latest_versions(rows.select(columns), self.key, self.version), f"upserts/batch={number}")
        if (number + 1) % UPSERTS_PER_BASE == 0:
            since_last = self._merged(rows.sparkSession, number - UPSERTS_PER_BASE, number + 1, None)
            self._write(since_last, f"bases/through={number}")

    def rows(self, spark: SparkSession, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The table, or as it was ``before`` an upsert; with ``only``, a table of
        keys, just their rows."""
        if before is None:
            before = (self._upserts(spark).agg(F.max("batch")).first()[0] or 0) + 1
        return self._merged(spark, before // UPSERTS_PER_BASE * UPSERTS_PER_BASE - 1, before, only)

    def _upserts(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, f"{self.folder}/upserts", self.schema, "batch int, bucket int")

    def _merged(self, spark: SparkSession, through: int, before: int, only: DataFrame | None) -> DataFrame:
        """The base ``through`` an upsert, if any, with the upserts after it."""
        upserts = self._upserts(spark)
        parts = [upserts.filter((F.col("batch") > through) & (F.col("batch") < before)).drop("batch")]
        if through >= 0:
            bases = read_or_empty(spark, f"{self.folder}/bases", self.schema, "through int, bucket int")
            parts.append(bases.filter(F.col("through") == through).drop("through"))
        if only is not None:
            touched = [r["bucket"] for r in only.select(self._bucket().alias("bucket")).distinct().collect()]  # at most BUCKETS
            parts = [part.filter(F.col("bucket").isin(touched)).join(only, self.key, "left_semi") for part in parts]
        found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_versions(found.drop("bucket"), self.key, self.version)
