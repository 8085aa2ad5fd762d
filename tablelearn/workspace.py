"""Where jobs put the folders they create.

Models, staged text, quarantine tables and streaming checkpoints go under
the session's ``spark.checkpoint.dir``, which on a cluster names shared
storage that every executor and a restarted driver can reach.  Each call
takes a new, uniquely named folder, so reruns never collide with or delete
earlier output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or the context's checkpoint folder when
    that was set with ``SparkContext.setCheckpointDir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the workspace; nothing is created yet."""
    return f"{workspace_root(spark)}/tablelearn/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint into ``spark.checkpoint.dir``.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike an in-memory cache.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(workspace_root(spark) + "/rdd")
    return df.checkpoint(eager=True)


@contextmanager
def reused(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` for several passes within one job, then release it.

    Memory first, spilling to local disk; a lost executor's blocks are
    recomputed from the (short) lineage.  Results that outlive the block
    must be written out before it ends.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
