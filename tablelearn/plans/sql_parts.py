"""Fragments for the DuckDB reference SQL kept beside each query.

The reference SQL states what a query returns in plain SQL over the same
tables, independently of the Spark code; tests compare the two.  These
helpers build the common table expressions the statements share.
"""

from __future__ import annotations

from tablelearn.functions.numbers import NUMBER_PATTERN

# Decimal number text, without anchors.
NUM = NUMBER_PATTERN.lstrip("^").rstrip("$")
# A whole LIBSVM line after trimming: label, then index:value tokens.
LIBSVM_LINE = rf"{NUM}( +[+-]?[0-9]+:{NUM})*"
# Characters up to U+0020 at either end of a piece.
EDGE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def libsvm_points(table: str, id_cols: str, width: int | None, name: str = "points") -> str:
    """CTE ``name``: valid LIBSVM rows with ``label``, ``idx`` (one-based),
    ``val``, ``dense`` (when ``width`` is given) and ``indices`` /
    ``vals`` (zero-based, non-zero only)."""
    upper = f"OR i > {width}" if width is not None else ""
    dense = (
        f", list_transform(range(1, {width + 1}), lambda i: coalesce(val[list_position(idx, i)], 0.0::DOUBLE)) AS dense"
        if width is not None
        else ""
    )
    return f"""{name}_raw AS (
    SELECT {id_cols}, t,
           TRY_CAST(split_part(t, ' ', 1) AS DOUBLE) AS label,
           TRY_CAST(regexp_extract_all(t, '([+-]?[0-9]+):', 1) AS BIGINT[]) AS idx,
           TRY_CAST(regexp_extract_all(t, ':([^ ]+)', 1) AS DOUBLE[]) AS val
    FROM (SELECT *, trim(line) AS t FROM {table} WHERE line IS NOT NULL)
    WHERE regexp_full_match(t, '{LIBSVM_LINE}')
),
{name} AS (
    SELECT *{dense},
           list_transform(list_filter(range(1, len(idx) + 1), lambda k: val[k] <> 0), lambda k: (idx[k] - 1)::INTEGER) AS indices,
           list_transform(list_filter(range(1, len(idx) + 1), lambda k: val[k] <> 0), lambda k: val[k]) AS vals
    FROM {name}_raw
    WHERE isfinite(label)
      AND len(list_filter(idx, lambda i: i IS NULL OR i < 1 {upper})) = 0
      AND len(list_filter(val, lambda v: v IS NULL OR NOT isfinite(v))) = 0
      AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)
)"""


def split_hash(key: str, seed: int) -> str:
    """The keyed split hash of ``key`` as a DuckDB expression."""
    return f"('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"


TRAIN_CUT = 3435973837


def is_number(expr: str) -> str:
    return f"(coalesce(regexp_full_match({expr}, '{NUM}'), false) AND coalesce(isfinite(TRY_CAST({expr} AS DOUBLE)), false))"


def trimmed_piece(expr: str) -> str:
    return f"regexp_replace({expr}, '{EDGE}', '', 'g')"


def word_tokens(expr: str) -> str:
    """Pieces between single spaces, each trimmed, trailing empties dropped."""
    pieces = f"list_transform(string_split({expr}, ' '), lambda p: {trimmed_piece('p')})"
    return (
        f"(SELECT CASE WHEN coalesce(last, 0) = 0 THEN []::VARCHAR[] ELSE ps[1:last] END FROM "
        f"(SELECT ps, list_max(list_transform(range(1, len(ps) + 1), lambda i: CASE WHEN ps[i] <> '' THEN i ELSE 0 END)) AS last "
        f"FROM (SELECT {pieces} AS ps)))"
    )


def messages(name: str = "msgs") -> str:
    """CTE: sms lines with a comma as msg_id, category, message, label, tokens."""
    return f"""{name} AS (
    SELECT msg_id, received_at, category, message,
           CASE WHEN category = 'ham' THEN 1.0 ELSE 0.0 END AS label,
           {word_tokens('message')} AS tokens
    FROM (SELECT msg_id, received_at,
                 substr(line, 1, strpos(line, ',') - 1) AS category,
                 substr(line, strpos(line, ',') + 1) AS message
          FROM sms_inbox WHERE line IS NOT NULL AND strpos(line, ',') > 0)
)"""


def cart_baskets(name: str = "baskets") -> str:
    """CTE: latest version per cart, items in first-appearance order."""
    return f"""{name}_latest AS (
    SELECT * FROM cart_lines QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY loaded_at DESC) = 1
),
{name} AS (
    SELECT cart_id, store_code, checkout_ts,
           list_transform(list_filter(range(1, len(p) + 1), lambda i: p[i] <> '' AND list_position(p, p[i]) = i), lambda i: p[i]) AS items
    FROM (SELECT *, string_split(line, ',') AS p FROM {name}_latest WHERE line IS NOT NULL)
    WHERE len(list_filter(p, lambda x: x <> '')) > 0
)"""
