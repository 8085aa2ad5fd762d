"""Delimited landing lines: positional CSV, labelled dense rows, bare
space-separated vectors and ``category,message`` text.

Each reader adds a ``reason`` column that is null on valid lines and
otherwise names the first failed rule: ``null``, ``empty`` (nothing after
trimming), ``field_count`` (wrong number of fields, or no comma) or
``bad_number``.  Numbers must be finite decimal text.  Results are
marked with :func:`~tablelearn.sources.tables.parse_once`; select rows with
:func:`~tablelearn.sources.tables.valid_rows` and
:func:`~tablelearn.sources.tables.rejected_rows`.  Widths are fixed,
so each field is checked by its own expression and the whole parse stays
in generated code.  Fields are read with ``get``, which is null past the
end of an array: Spark may evaluate shared sub-expressions before the
checks that would have skipped them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.numbers import is_number
from tablelearn.functions.text import after_first, before_first, trim_control
from tablelearn.sources.tables import parse_once


def _reason(line: Column, empty: Column, count_ok: Column, numbers_ok: Column) -> Column:
    return (
        F.when(line.isNull(), "null")
        .when(empty, "empty")
        .when(~count_ok, "field_count")
        .when(~numbers_ok, "bad_number")
    )


def _all(checks: list[Column]) -> Column:
    out = F.lit(True)
    for c in checks:
        out = out & c
    return out


def with_positional_csv(
    df: DataFrame,
    feature_positions: list[int],
    label_position: int,
    line_col: str = "line",
) -> DataFrame:
    """Headerless CSV read by position; fields beyond those used are ignored.

    Adds ``reason``, ``label`` and ``features`` (``array<double>``).
    Every used field must be a finite number after trimming white space.
    """
    line = F.col(line_col)
    stage = df.withColumn("_f", F.split(line, ","))
    fields = F.col("_f")
    used = sorted(set(feature_positions) | {label_position})
    needed = max(used) + 1

    def field(p):
        return trim_control(F.get(fields, p))

    count_ok = F.size(fields) >= needed
    numbers_ok = _all([is_number(field(p)) for p in used])
    stage = stage.withColumn("reason", _reason(line, trim_control(line) == "", count_ok, numbers_ok))
    ok = F.col("reason").isNull()
    return parse_once(stage.select(
        *df.columns,
        "reason",
        F.when(ok, field(label_position).try_cast("double")).alias("label"),
        F.when(ok, F.array(*[field(p).try_cast("double") for p in feature_positions])).alias("features"),
    ))


def with_labelled_dense(
    df: DataFrame, width: int, line_col: str = "line", sep: str = ",", need_label: bool = True
) -> DataFrame:
    """``label<sep>x1 x2 ...``: exactly one separator, then ``width``
    numbers split on runs of spaces.  Adds ``reason``, ``label``,
    ``features``.  Unless ``need_label``, a label that is no finite number is
    null and does not reject the line, and only the last separator counts."""
    line = F.col(line_col)
    stage = df.withColumn("_t", F.trim(line))
    trimmed = F.col("_t")
    stage = stage.withColumn("_p", F.split(trimmed, sep))
    parts = F.col("_p")
    after = F.get(parts, 1) if need_label else F.get(parts, F.size(parts) - 1)
    stage = stage.withColumn("_v", F.split(F.trim(after), " +"))
    values = F.col("_v")
    label_text = F.trim(F.get(parts, 0))
    count_ok = ((F.size(parts) == 2) if need_label else (F.size(parts) >= 2)) & (F.size(values) == width)
    has_label = is_number(label_text)
    numbers_ok = (has_label if need_label else F.lit(True)) & _all([is_number(F.get(values, i)) for i in range(width)])
    stage = stage.withColumn("reason", _reason(line, trimmed == "", count_ok, numbers_ok))
    ok = F.col("reason").isNull()
    return parse_once(stage.select(
        *df.columns,
        "reason",
        F.when(ok & has_label, label_text.try_cast("double")).alias("label"),
        F.when(ok, F.array(*[F.get(values, i).try_cast("double") for i in range(width)])).alias("features"),
    ))


def with_dense(df: DataFrame, width: int, line_col: str = "line") -> DataFrame:
    """Unlabelled rows of ``width`` numbers split on runs of spaces.
    Adds ``reason`` and ``features``."""
    line = F.col(line_col)
    stage = df.withColumn("_t", F.trim(line))
    trimmed = F.col("_t")
    stage = stage.withColumn("_v", F.split(trimmed, " +"))
    values = F.col("_v")
    count_ok = F.size(values) == width
    numbers_ok = _all([is_number(F.get(values, i)) for i in range(width)])
    stage = stage.withColumn("reason", _reason(line, trimmed == "", count_ok, numbers_ok))
    ok = F.col("reason").isNull()
    return parse_once(stage.select(
        *df.columns,
        "reason",
        F.when(ok, F.array(*[F.get(values, i).try_cast("double") for i in range(width)])).alias("features"),
    ))


def with_category_text(df: DataFrame, line_col: str = "line", sep: str = ",", truncate: bool = False) -> DataFrame:
    """``category<sep>message``: split at the first separator only.

    Adds ``reason``, ``category`` (text before the separator, unchanged)
    and ``message`` (everything after it, unchanged, later separators
    included).  With ``truncate`` the message stops at the next
    separator instead, as a plain split into fields would read it.
    """
    line = F.col(line_col)
    has_sep = F.instr(line, sep) > 0
    reason = _reason(line, trim_control(line) == "", has_sep, F.lit(True))
    stage = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return parse_once(stage.select(
        *df.columns,
        "reason",
        F.when(ok, before_first(line, sep)).alias("category"),
        F.when(ok, F.substring_index(after_first(line, sep), sep, 1) if truncate else after_first(line, sep)).alias("message"),
    ))
