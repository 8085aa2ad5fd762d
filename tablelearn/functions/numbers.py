"""Strict decimal-number parsing as Spark column expressions.

Landing lines carry numbers as text.  A field is a number when it is plain
decimal text with an optional sign and exponent (``-1.5``, ``.5``, ``2e-3``)
and its value is finite.  ``nan``, ``inf``, hexadecimal and Java suffixes
such as ``1d`` are not numbers, and neither is text that overflows to
infinity (``1e400``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole numbers with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x) -> Column:
    """True when a double column is neither NaN nor infinite."""
    x = _as_col(x)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_number(text) -> Column:
    """True when ``text`` is decimal number text with a finite value."""
    text = _as_col(text)
    value = text.try_cast("double")
    return F.coalesce(text.rlike(NUMBER_PATTERN) & is_finite(value), F.lit(False))


def to_number(text) -> Column:
    """The double value of ``text``, or null when it is not a finite number."""
    text = _as_col(text)
    return F.when(is_number(text), text.try_cast("double"))


def all_numbers(arr) -> Column:
    """True when every element of a string array is a finite number."""
    return F.forall(_as_col(arr), lambda t: is_number(t))


def numbers(arr) -> Column:
    """Parse every element of a string array into doubles."""
    return F.transform(_as_col(arr), lambda t: t.try_cast("double"))
