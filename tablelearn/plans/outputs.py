"""Writing a job's side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.workspace import new_folder


class JobOutputs:
    """A new folder for one run of a job; tables are written as Parquet."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` (failing if it exists) and return it read back."""
        df.write.mode("errorifexists").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))
