"""Scoring arriving rows with models fitted beforehand.

Models are loaded once, before the stream starts: a naive Bayes parameter
table (joined by broadcast, its size bounded by the vocabulary cap) or a
set of k-means centres (literals in the scoring expression).  Nothing is
refitted per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.text import word_tokens
from tablelearn.operators.bayes import NaiveBayesModel, score_naive_bayes
from tablelearn.operators.clustering import assign
from tablelearn.sources.delimited import with_category_text, with_dense
from tablelearn.sources.tables import valid_rows
from tablelearn.streaming.landing import StreamState, landing_stream, read_batches, run_until_caught_up, write_batch

SMS_SCHEMA = "msg_id bigint, sender string, sent_at timestamp, received_at timestamp, line string"
SMS_SCORES = "msg_id bigint, received_at timestamp, probability double, prediction double"
SENSOR_SCHEMA = "point_id bigint, device_code string, read_at timestamp, received_at timestamp, line string"
SENSOR_SCORES = "point_id bigint, device_code string, read_at timestamp, cluster int, distance double"


def score_messages(
    spark: SparkSession,
    model: NaiveBayesModel,
    source_folder: str,
    state_folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each arriving message with ``model``; return all scores so far.

    Lines without a comma are not scored.  ``probability`` is that of
    class 1.0 and ``prediction`` 1.0 when its score is higher.
    """
    state = StreamState(state_folder)
    schema = spark.createDataFrame([], SMS_SCHEMA).schema
    stream = landing_stream(spark, source_folder, pattern, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = valid_rows(with_category_text(batch)).select(
            "msg_id", "received_at", word_tokens(F.col("message")).alias("tokens")
        )
        scored = score_naive_bayes(msgs, model, "msg_id", keep=["received_at"])
        write_batch(scored.select("msg_id", "received_at", "probability", "prediction"), state, "scores", batch_id)

    run_until_caught_up(stream, state, handle)
    return read_batches(spark, state, "scores", SMS_SCORES).drop("batch")


def assign_readings(
    spark: SparkSession,
    centres: list[list[float]],
    source_folder: str,
    state_folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Nearest centre for each arriving valid reading; re-sends once.

    A reading can land, or be sent again, any time later.  So every batch is
    scored without looking back, and copies, which are identical, are dropped
    by ``point_id`` when the results are read.
    """
    state = StreamState(state_folder)
    schema = spark.createDataFrame([], SENSOR_SCHEMA).schema
    stream = landing_stream(spark, source_folder, pattern, schema, files_per_batch)
    width = len(centres[0])

    def handle(batch: DataFrame, batch_id: int) -> None:
        points = valid_rows(with_dense(batch, width))
        scored = assign(points, centres).select("point_id", "device_code", "read_at", "cluster", "distance")
        write_batch(scored, state, "assignments", batch_id)

    run_until_caught_up(stream, state, handle)
    return read_batches(spark, state, "assignments", SENSOR_SCORES).drop("batch").dropDuplicates(["point_id"])
