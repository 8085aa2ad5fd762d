"""Lay documents out along a Hilbert curve and cut it into shards.

Several metadata columns are quantised to a small grid of equally filled
steps, and every grid cell has a place on a Hilbert curve, which passes from
neighbour to neighbour.  Cutting the curve into runs of equal bytes therefore
gives shards that are narrow in all the columns at once, so a reader that
filters on any of them can skip most files by their minimum and maximum.

Rows of one cell are ordered by a hash of their id.  Running totals are taken
over small pieces of a cell and then over the pieces, so that a cell holding a
third of all rows is never sorted in one task.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRID_BITS = 12  # of all columns together
ROWS_PER_PIECE = 500
TEXT_RANGES = 64


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """The place of a grid cell on the curve through ``2**bits`` steps a side.

    Works on the coordinates' bits from the highest down: reflect and swap
    axes as the curve turns, then read the bits off in Gray code.
    """
    at = list(cell)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for k in range(len(at)):
            if at[k] >> bit & 1:
                at[0] ^= lower
            else:
                changed = (at[0] ^ at[k]) & lower
                at[0] ^= changed
                at[k] ^= changed
    for k in range(1, len(at)):
        at[k] ^= at[k - 1]
    turned = 0
    for bit in range(bits - 1, 0, -1):
        if at[-1] >> bit & 1:
            turned ^= (1 << bit) - 1
    index = 0
    for bit in range(bits - 1, -1, -1):
        for value in at:
            index = index << 1 | (value ^ turned) >> bit & 1
    return index


def _text_bounds(df: DataFrame, name: str, steps: int) -> list[str]:
    """Values of a text column that cut its rows into about equal steps.

    Distinct values are sorted into ``TEXT_RANGES`` ranges, of which only the last
    value and the number of rows come to the driver.
    """
    counts = df.select(F.col(name).cast("string").alias("value")).dropna().groupBy("value").count()
    ranges = counts.repartitionByRange(TEXT_RANGES, "value").groupBy(F.spark_partition_id()).agg(F.max("value").alias("last"), F.sum("count").alias("n"))
    ranges = sorted(ranges.select("last", "n").collect())
    total, through, bounds = sum(r.n for r in ranges), 0, []
    for r in ranges[:-1]:
        through += r.n
        if through * steps >= (len(bounds) + 1) * total and len(bounds) < steps - 1:
            bounds.append(r.last)
    return bounds


def _literal(values: list) -> Column:
    return F.expr(f"array({','.join(map(str, values))})")


def curve_position(df: DataFrame, columns: list[str]) -> Column:
    """Each row's place on the curve; the grid follows the columns' quantiles,
    of which there are fewer than ``2**GRID_BITS``."""
    bits = GRID_BITS // len(columns)
    steps = 1 << bits
    shares = [k / steps for k in range(1, steps)]
    numbers = [name for name in columns if isinstance(df.schema[name].dataType, T.NumericType)]
    quantiles = [F.percentile_approx(F.col(name).cast("double"), shares, 1000) for name in numbers]
    found = dict(zip(numbers, df.agg(F.lit(0), *quantiles).first()[1:], strict=True))
    cell = F.lit(0)
    for name in columns:
        x = F.col(name).cast("double" if name in found else "string")
        bounds = found[name] or () if name in found else _text_bounds(df, name, steps)
        step = sum(((x > F.lit(bound)).cast("int") for bound in sorted({*bounds})), F.lit(0))
        cell = cell * steps + F.coalesce(step, F.lit(0))
    order = [hilbert_index(c, bits) for c in product(range(steps), repeat=len(columns))]
    return F.get(_literal(order), cell)


def shard_documents(docs: DataFrame, columns: list[str], size: Column, shards: int, id_column: str = "doc_id") -> DataFrame:
    """``(row, size, shard, slot)`` for every row of ``docs``: the row itself
    as a struct, its ``size``, its shard from 0 to ``shards`` - 1, and its
    place in it, from 0 without gaps.

    Shards hold nearly equal sizes: each ends with the row that reaches its
    share.  A null in a metadata column counts as the lowest value; repeated
    rows each have a slot; an empty table gives an empty result.
    """
    position = curve_position(docs, columns)
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_column)), 33)
    rows = docs.select(
        F.struct("*").alias("row"), size.cast("long").alias("size"), position.alias("curve"), draw.alias("draw")
    )
    cells = rows.groupBy("curve").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    pieces, n_before, size_before, n, total = [1] * (1 << GRID_BITS), [0] * (1 << GRID_BITS), [0] * (1 << GRID_BITS), 0, 0
    for cell in sorted(cells, key=lambda c: c.curve):  # at most 2**GRID_BITS
        pieces[cell.curve] = cell.n // ROWS_PER_PIECE + 1
        n_before[cell.curve], size_before[cell.curve] = n, total
        n, total = n + cell.n, total + cell["size"]

    def of_cell(values: list[int]) -> Column:
        return F.get(_literal([f"{v}L" for v in values]), F.col("curve"))

    rows = rows.withColumn("piece", F.shiftright(F.col("draw") * of_cell(pieces), 31))
    sums = rows.groupBy("curve", "piece").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    earlier = Window.partitionBy("curve").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "curve",
        "piece",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + of_cell(n_before)).alias("n_before"),
        (F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) + of_cell(size_before)).alias("bytes_before"),
    )
    within = Window.partitionBy("curve", "piece").orderBy("draw", "size")
    through = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumns({"nth": F.row_number().over(within), "through": through}).join(sums, ["curve", "piece"])
    middle = F.col("bytes_before") + F.col("through") - F.col("size") / 2
    placed = placed.select(
        "row",
        "size",
        F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("n_before") + F.col("nth") - 1).alias("rank"),
    )
    firsts = placed.groupBy("shard").agg(F.min("rank").alias("first"))  # one row a shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "row", "size", "shard", (F.col("rank") - F.col("first")).alias("slot")
    )
