"""Text expressions: edge trimming, message splitting and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a last line break.
# Control characters and the space, U+0000 to U+0020: what a JVM string
# trim removes from both ends of a token.
_EDGE = r"[\x00-\x20]"
_EDGES = rf"^{_EDGE}+|{_EDGE}+\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(text) -> Column:
    """Strip every character up to U+0020 from both ends of ``text``."""
    return F.regexp_replace(_as_col(text), _EDGES, "")


def before_first(text, sep: str = ",") -> Column:
    """Text before the first ``sep``; null when ``sep`` does not occur."""
    text = _as_col(text)
    pos = F.instr(text, sep)
    return F.when(pos > 0, F.substring(text, F.lit(1), pos - 1))


def after_first(text, sep: str = ",") -> Column:
    """Everything after the first ``sep``, kept whole; null without ``sep``."""
    text = _as_col(text)
    pos = F.instr(text, sep)
    return F.when(pos > 0, text.substr(pos + len(sep), F.length(text)))


# Control characters (below the space) that touch a space or an end of the
# text: exactly what trimming every space-separated piece removes, since
# pieces hold no spaces.
_EDGE_CONTROLS = r"(?<=^| )[\x00-\x1f]+|[\x00-\x1f]+(?=\z| )"


def _strip_piece_edges(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_CONTROLS, "")


def word_tokens(text) -> Column:
    """Split on single spaces, trim each piece, drop trailing empty pieces.

    Case, punctuation and Unicode are kept; interior empty tokens remain
    (two spaces in a row give one).  A tab inside a token stays, a tab at
    its edge is trimmed.  A text of only spaces gives an empty array, and
    null text gives null.

    Computed as one regular-expression pass over the text and one split,
    without a per-token function: trailing empty pieces are exactly the
    trailing spaces once edge control characters are gone.
    """
    cleaned = F.rtrim(_strip_piece_edges(_as_col(text)))
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def non_empty_tokens(text) -> Column:
    """Word tokens with every empty token removed."""
    return F.array_remove(F.split(_strip_piece_edges(_as_col(text)), " "), "")


def distinct_items(text, sep: str = ",") -> Column:
    """Split on ``sep``, drop empty pieces, keep first occurrences in order.

    Item text is exact: case and edge spaces are significant.
    """
    pieces = F.array_remove(F.split(_as_col(text), sep), "")
    return F.array_distinct(pieces)
