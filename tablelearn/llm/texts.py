"""Applying a plain Python function to every text of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def map_texts(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    result: T.StructField,
    function: Callable[[str], object],
) -> DataFrame:
    """``(id, result)`` for every row of ``docs``: ``function`` of its whole
    text, a null text counting as empty.

    Only the two named columns are read, so further columns of ``docs`` can
    have any name.  Rows stay where they are: there is no shuffle, and a lost
    task is simply run again.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = to_arrow_type(result.dataType)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [function(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, type=kind)], names=[id_column, result.name]
            )

    schema = T.StructType([T.StructField(id_column, rows.schema["id"].dataType), result])
    return rows.mapInArrow(apply, schema)
