"""Mix sources to target weights.

Every source has a weight and should supply that share of all words, but no
document may be repeated more than ``MAX_EPOCHS`` times, so the target of a
source stops at that many times its size and the excess goes to the others by
weight (water-filling).  The level at which this settles follows from sorting
the sources by limit / weight, without a loop.

A source then gives every document as many whole times as fit, and once more
those that come first in a seeded random order, until its target is met.  Only
the place where that order is cut is searched for, in two steps: sums over
ranges of the random numbers, then over the documents of one range.  No source
is ever gathered in one task, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.workspace import materialize

WEIGHTS = (5, 2, 1)  # by source name in code-point order, repeating; null comes last
MAX_EPOCHS = 3
SEED = 17
BROADCAST_SOURCES = 100_000
_RANGES = 4096
_DRAW_BITS = 62


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key), 64 - _DRAW_BITS)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` for rows of ``(source, size)``."""
    first = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.get(weights, (F.row_number().over(first) - 1) % len(WEIGHTS)))
    # From here on one row a source; the windows see no documents.
    limit = MAX_EPOCHS * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    level = rest / F.sum("weight").over(onwards)
    levels = sources.withColumn("level", level).withColumn("clamped", F.col("level") * F.col("weight") >= limit)
    # The first source that stays below its limit has the level that holds for all such.
    common = F.max(F.when(~F.col("clamped"), F.struct(-limit / F.col("weight"), F.col("level")))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.when(F.col("clamped"), limit).otherwise(common["level"] * F.col("weight")).cast("double").alias("target"),
    )


def _plan(sizes: DataFrame) -> DataFrame:
    """Per source ``(source, source_size, target, whole, cut)``: documents are
    taken ``whole`` times, and once more where their draw is at most ``cut``."""
    targets = materialize(source_targets(sizes))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    part = F.shiftright("draw", _DRAW_BITS - (_RANGES - 1).bit_length())
    rest = targets.filter("rest > 0").select(F.col("source").alias("of"), "rest")

    parts = sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size"))
    through = F.sum("size").over(Window.partitionBy("source").orderBy("part"))
    parts = parts.select("source", "part", "size", (through - F.col("size")).alias("before"))
    held = F.col("source").eqNullSafe(F.col("of"))
    last = parts.join(rest, held).filter("before <= rest").groupBy("source").agg(
        F.max("part").alias("last"), F.max_by("before", "part").alias("before"), F.first("rest").alias("rest")
    )
    near = sizes.select(F.col("source").alias("of"), part.alias("part"), "draw", "size")
    near = near.join(last, held & (F.col("part") == F.col("last"))).groupBy("source", "before", "rest", "draw")
    near = near.agg(F.sum("size").alias("size"))
    through = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    near = near.select("source", "draw", "rest", (through - F.col("size") / 2).alias("middle"))
    floor_of_part = F.shiftleft("last", _DRAW_BITS - (_RANGES - 1).bit_length()) - 1
    cuts = near.filter("middle <= rest").groupBy("source").agg(F.max("draw").alias("exact"))
    cuts = last.select(F.col("source").alias("of"), floor_of_part.alias("floor")).join(
        cuts, F.col("of").eqNullSafe(F.col("source")), "left"
    )
    cuts = cuts.select("of", F.coalesce("exact", "floor").alias("cut"))
    plan = targets.join(cuts, held, "left").select("source", "source_size", "target", "whole", "cut")
    return materialize(plan.withColumn("cut", F.coalesce("cut", F.lit(-1))))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``(row, size, source_size, target, copies)`` for every row of ``docs``:
    the row itself as a struct, its words, those of its source, the words its
    source should supply and how often the mix takes the document.

    A null text has no words; a null source is a source of its own; rows with
    the same id are taken equally often; an empty table gives an empty result.
    The choice depends on ids and sizes only, so reruns agree.
    """
    sizes = materialize(
        docs.select(
            F.col(source_column).alias("source"), _draw(F.col(id_column)).alias("draw"), word_count(F.col(text_column)).alias("size")
        )
    )
    plan = _plan(sizes).withColumnRenamed("source", "of")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_column).alias("source"),
        _draw(F.col(id_column)).alias("draw"),
        word_count(F.col(text_column)).alias("size"),
    )
    copies = F.col("whole") + (F.col("draw") <= F.col("cut")).cast("int")
    if plan.count() <= BROADCAST_SOURCES:  # then the rows stay where they are
        plan = F.broadcast(plan)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    taken = mix_sources(docs, **columns).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return taken.select("row.*")
