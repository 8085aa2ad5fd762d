"""Stream jobs over a folder of landing tables.

Each job streams one landing table's files from the folder into a new
state folder under the workspace and runs until it has caught up, then
returns its final table.  Rerunning with the same state folder resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelearn.operators.bayes import PARAMETER_SCHEMA, NaiveBayesModel
from tablelearn.plans import sms
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.centres import load_centres
from tablelearn.sources.tables import read_table, table_path
from tablelearn.sources.versions import read_or_empty
from tablelearn.streaming import carts, scoring


FILES_PER_BATCH = 1000


def _source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str]:
    """The folder to stream a table from, and which of its files: the table's
    own folder of part files, or the one file among those of other tables."""
    path = table_path(tables_dir, table)
    files = spark.read.parquet(path).inputFiles()
    if any(not file.endswith(f"/{table}.parquet") for file in files):
        return path, "*.parquet"
    return tables_dir, f"{table}.parquet"


def cart_ingest(spark: SparkSession, tables_dir: str, state_folder: str | None = None) -> DataFrame:
    state = state_folder or JobOutputs(spark, "cart-stream").folder
    folder, files = _source(spark, tables_dir, "cart_lines")
    return carts.ingest(spark, folder, state, files, files_per_batch=FILES_PER_BATCH)


def cart_daily_item_counts(spark: SparkSession, tables_dir: str, state_folder: str | None = None) -> DataFrame:
    state = state_folder or JobOutputs(spark, "cart-day-items").folder
    folder, files = _source(spark, tables_dir, "cart_lines")
    return carts.daily_item_counts(spark, folder, state, files, files_per_batch=FILES_PER_BATCH)


def cart_itemsets_refresh(spark: SparkSession, tables_dir: str, state_folder: str | None = None) -> DataFrame:
    state = state_folder or JobOutputs(spark, "cart-itemsets").folder
    folder, files = _source(spark, tables_dir, "cart_lines")
    return carts.itemsets_refresh(spark, folder, state, pattern=files, files_per_batch=FILES_PER_BATCH)


def sms_scoring(spark: SparkSession, tables_dir: str, state_folder: str | None = None) -> DataFrame:
    """Score the stream with a model fitted in batch beforehand.  It is kept with
    the stream's state, so a resumed stream goes on with the same model."""
    state = state_folder or JobOutputs(spark, "sms-stream").folder
    path = f"{state}/model"
    if read_or_empty(spark, path, PARAMETER_SCHEMA, "part int").isEmpty():
        model, _, _ = sms.fitted_model(spark, tables_dir)
        model.params.write.mode("overwrite").parquet(f"{path}/part=0")
    params = read_or_empty(spark, path, PARAMETER_SCHEMA, "part int").drop("part")
    model = NaiveBayesModel(params, params.select("term_index").distinct().count())
    folder, files = _source(spark, tables_dir, "sms_inbox")
    return scoring.score_messages(spark, model, folder, state, files, files_per_batch=FILES_PER_BATCH)


def sensor_assign(spark: SparkSession, tables_dir: str, model_id: str = "km-b", state_folder: str | None = None) -> DataFrame:
    centres = load_centres(read_table(spark, tables_dir, "saved_centres"), model_id)
    state = state_folder or JobOutputs(spark, "sensor-stream").folder
    folder, files = _source(spark, tables_dir, "sensor_points")
    return scoring.assign_readings(spark, centres, folder, state, files, files_per_batch=FILES_PER_BATCH)
