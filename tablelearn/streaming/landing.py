"""Reading a landing folder as a stream, and per-batch output folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelearn.sources.versions import read_or_empty


@dataclass(frozen=True)
class StreamState:
    """Folders of one streaming job: progress and per-batch outputs."""

    folder: str

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def batch_output(self, name: str, batch_id: int) -> str:
        return f"{self.folder}/{name}/batch={batch_id}"


def landing_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files in ``folder`` whose names match ``pattern``, read as a
    stream in arrival order, ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, state: StreamState, handle_batch) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress is kept in the checkpoint folder; a later call with the same
    state resumes after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, state: StreamState, name: str, batch_id: int) -> None:
    """Write one batch's output, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(state.batch_output(name, batch_id))


def read_batches(spark: SparkSession, state: StreamState, name: str, schema: str) -> DataFrame:
    """All batch outputs written so far, with their ``batch`` number."""
    return read_or_empty(spark, state.output(name), schema, "batch bigint")
