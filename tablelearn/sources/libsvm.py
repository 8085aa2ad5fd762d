"""LIBSVM lines (``label index:value ...``) as labelled points.

A line is valid when, after trimming spaces, its first token is a finite
number and every further token is ``integer:finite-number`` with
one-based indices inside ``1..width``, strictly ascending.  Tokens may be
separated by runs of spaces.  Indices that are absent, and values written
as zero, are both zero: the sparse form keeps only non-zero values, so the
two spellings give the same row.

Rejected lines get the first reason that applies: ``null``, ``empty``,
``comment`` (starts with ``#``), ``bad_label``, ``bad_token``,
``index_range`` (also for indices past 2**31 - 1, which a vector cannot have),
``not_ascending``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.numbers import NUMBER_PATTERN, is_finite, is_number
from tablelearn.functions.vectors import UNROLL_WIDTH
from tablelearn.sources.tables import parse_once, rejected_rows, valid_rows

LARGEST_INDEX = 2**31 - 1
_BODY = NUMBER_PATTERN.lstrip("^").rstrip("$")
TOKEN_PATTERN = rf"^[+-]?[0-9]+:{_BODY}$"


# Possessive, so that a line of any length needs no stack for going back.
# Indices of more than 18 digits may not fit 64 bits.
_LINE_PATTERN = rf"^{_BODY}(?: +[+-]?0*[0-9]{{1,18}}:{_BODY})*+$"


def _entries(pairs: Column) -> Column:
    return F.transform(
        pairs,
        lambda p: F.struct(
            F.substring_index(p, ":", 1).try_cast("bigint").alias("i"),
            F.substring_index(p, ":", -1).try_cast("double").alias("v"),
        ),
    )


def _slow_reason(trimmed: Column, width: int | None) -> Column:
    """Classify a line that failed the fast check (rare, so it may be slow)."""
    tokens = F.split(trimmed, " +")
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    entries = _entries(pairs)
    good_tokens = F.forall(
        entries, lambda e: e["i"].isNotNull() & e["v"].isNotNull() & is_finite(e["v"])
    ) & F.forall(pairs, lambda p: p.rlike(TOKEN_PATTERN))
    return (
        F.when(trimmed == "", "empty")
        .when(trimmed.startswith("#"), "comment")
        .when(~is_number(tokens.getItem(0)), "bad_label")
        .when(~good_tokens, "bad_token")
        .otherwise("index_range")
    )


def with_libsvm(df: DataFrame, line_col: str = "line", width: int | None = None) -> DataFrame:
    """Add ``reason``, ``label``, ``indices``, ``values``, ``max_index``.

    ``reason`` is null on valid lines.  ``indices`` are zero-based and hold
    only non-zero values.  With ``width=None`` a width can be inferred
    afterwards.  A width of up to :data:`UNROLL_WIDTH` also gives the dense
    ``features``; wider points stay sparse, so neither the plan nor the rows grow
    with the width.

    Valid lines take a fast path: one regular expression checks the shape,
    and indices and values are extracted and cast as whole arrays, all in
    generated code.  Only failing lines are split token by token to name
    the reason.
    """
    line = F.col(line_col)
    stage = df.withColumn("_t", F.trim(line))
    t = F.col("_t")
    shaped = t.rlike(_LINE_PATTERN)
    stage = stage.withColumn("_shaped", F.coalesce(shaped, F.lit(False))).withColumn(
        "_idx", F.when(F.col("_shaped"), F.regexp_extract_all(t, F.lit(r"([+-]?[0-9]+):"), 1).try_cast("array<bigint>"))
    ).withColumn(
        "_val", F.when(F.col("_shaped"), F.regexp_extract_all(t, F.lit(r":([^ ]+)"), 1).try_cast("array<double>"))
    ).withColumn(
        "_label", F.when(F.col("_shaped"), F.substring_index(t, " ", 1).try_cast("double"))
    )
    idx, val, label = F.col("_idx"), F.col("_val"), F.col("_label")
    n = F.size(idx)
    finite_values = (n == 0) | ((F.array_max(val) < F.lit(float("inf"))) & (F.array_min(val) > F.lit(float("-inf"))))
    finite_label = F.abs(label) < F.lit(float("inf"))
    low_ok = (n == 0) | (F.array_min(idx) >= 1)
    high_ok = (n == 0) | (F.array_max(idx) <= F.lit(LARGEST_INDEX if width is None else min(width, LARGEST_INDEX)))
    ascending = (F.sort_array(idx) == idx) & (F.size(F.array_distinct(idx)) == n)
    reason = (
        F.when(line.isNull(), "null")
        .when(~F.col("_shaped"), _slow_reason(t, width))
        .when(~finite_label, "bad_label")
        .when(idx.isNull() | val.isNull() | ~finite_values, "bad_token")
        .when(~(low_ok & high_ok), "index_range")
        .when(~ascending, "not_ascending")
    )
    stage = stage.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    kept = F.map_filter(F.map_from_arrays(idx, val), lambda k, v: v != 0.0)
    stage = stage.withColumn("_kept", F.when(ok, kept))
    m = F.col("_kept")
    dense = []
    if width is not None and width <= UNROLL_WIDTH:
        # One lookup per position: the map is built once per row.
        dense = [
            F.when(ok, F.array(*[F.coalesce(F.try_element_at(m, F.lit(i + 1).cast("bigint")), F.lit(0.0)) for i in range(width)])).alias("features")
        ]
    return parse_once(stage.select(
        *df.columns,
        "reason",
        F.when(ok, label).alias("label"),
        F.transform(F.map_keys(m), lambda k: (k - 1).cast("int")).alias("indices"),
        F.map_values(m).alias("values"),
        F.when(ok, F.array_max(idx)).cast("int").alias("max_index"),
        *dense,
    ))


def valid_points(df: DataFrame, width: int, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Valid rows as ``keep`` columns + ``label``, ``size``, ``indices``,
    ``values`` and, up to :data:`UNROLL_WIDTH`, the dense ``features``."""
    parsed = valid_rows(with_libsvm(df, line_col, width))
    keep = keep if keep is not None else [c for c in df.columns if c != line_col]
    dense = ["features"] if width <= UNROLL_WIDTH else []
    return parsed.select(*keep, "label", F.lit(width).alias("size"), "indices", "values", *dense)


def rejected_lines(df: DataFrame, width: int | None, id_col: str, line_col: str = "line") -> DataFrame:
    """``(row_id, reason, line)`` for every line that does not parse."""
    parsed = rejected_rows(with_libsvm(df, line_col, width))
    return parsed.select(F.col(id_col).alias("row_id"), "reason", F.col(line_col).alias("line"))


def infer_width(parsed: DataFrame) -> int:
    """Largest one-based index over valid lines (one aggregate, one number)."""
    row = valid_rows(parsed).agg(F.max("max_index").alias("w")).first()
    return int(row["w"] or 0)


def labelled_points(
    df: DataFrame,
    width: int | None = None,
    line_col: str = "line",
    keep: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Parse LIBSVM lines into ``(valid, rejected, width)``.

    With ``width=None`` the width is the largest index seen on a valid
    line; null, empty and comment lines are skipped, not rejected.
    """
    if width is None:
        width = infer_width(with_libsvm(df, line_col, None))
    valid = valid_points(df, width, line_col, keep)
    checked = with_libsvm(df, line_col, width)
    rejected = rejected_rows(checked).filter(~F.col("reason").isin("null", "empty", "comment"))
    return valid, rejected.drop("label", "indices", "values", "max_index", "features"), width
