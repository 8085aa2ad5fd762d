"""From raw documents to sharded training text, in five stages.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from
the folder.  Every stage is written as Parquet to a new folder under
``spark.checkpoint.dir`` before the next one reads it, so a lost executor costs
at most one stage's tasks.  Every stage gives an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import curve_sharding, decontamination, near_duplicates, source_mixing, toxicity
from tablelearn.sources.tables import table_path
from tablelearn.workspace import new_folder

SHARDS = 24
SHARD_COLUMNS = ["source", "lang", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are probably toxic.  Null and empty texts stay."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of nearly equal documents, keep the one with the smallest id.  Null and
    empty texts are like no other and stay."""
    groups = near_duplicates.group_near_duplicates(docs)
    return docs.join(groups.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark item; null items are in none."""
    found = decontamination.contaminated_ids(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their weights.  A null
    source is one too; documents without words are taken like others."""
    return source_mixing.mixed_documents(docs)


def lay_out_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each row's shard and its place there, and store shards together.
    Columns with these names are replaced.  Nulls count as lowest metadata."""
    docs = docs.drop("shard", "slot")
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    placed = curve_sharding.shard_documents(docs, SHARD_COLUMNS, size, SHARDS)
    return placed.select("row.*", "shard", "slot").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", lay_out_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents after all stages, with ``shard`` and ``slot``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
