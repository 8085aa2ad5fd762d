"""Find credentials that were left in texts.

An Aho-Corasick automaton looks for all keywords in one pass over a text.
Only where a keyword begins does a regular expression run, anchored at that
place, and token formats that carry a checksum are reported only when it is
right.

A run of hexadecimal digits has no keyword of its own, so the automaton reads
a copy of the text in which every such digit is written ``0``: twenty-four
zeros then are the keyword of long digit runs.  The other keywords are folded
the same way; a place that only looks alike is turned down by the expression.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablelearn.llm.texts import map_texts

ASSIGNED, ACCESS_KEY, HEX_RUN, GITHUB_TOKEN, NPM_TOKEN = KINDS = ("assign", "access", "hex", "github", "npm")
MIN_ASSIGNED, MIN_ACCESS_KEY, MIN_HEX = 6, 20, 24

_KEYWORDS = {
    ASSIGNED: ("password", "passwd", "secret", "token", "apikey", "api_key"),
    ACCESS_KEY: ("akia",),
    HEX_RUN: ("0" * MIN_HEX,),
    GITHUB_TOKEN: ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    NPM_TOKEN: ("npm_",),
}
# ASCII: without it, ignoring case would also let in the long s and the Kelvin sign.
_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{%d,}" % MIN_HEX)
_ZEROS = re.compile("0+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_FOLD = str.maketrans(
    {c: "0" for c in string.hexdigits} | {c: c.lower() for c in string.ascii_uppercase if c not in "ABCDEF"}
)

FINDINGS = T.StructField(
    "findings",
    T.ArrayType(
        T.StructType(
            [
                T.StructField("kind", T.StringType()),
                T.StructField("start", T.IntegerType()),
                T.StructField("end", T.IntegerType()),
                T.StructField("value", T.StringType()),
            ]
        )
    ),
)


@cache
def _automaton() -> ahocorasick.Automaton:
    """One per Python worker."""
    automaton = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            automaton.add_word(word.translate(_FOLD), (kind, len(word)))
    automaton.make_automaton()
    return automaton


def base62_checksum(body: str) -> str:
    """The CRC-32 of ``body`` as six base-62 digits, as issuers append it."""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _BASE62[digit] + digits
    return digits


def scan(text: str) -> list[dict]:
    """All findings of a text by start, then by the order of ``KINDS``.
    Positions count code points; ``end`` is exclusive.  Findings of one kind
    never overlap."""
    folded = text.translate(_FOLD)
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may begin
    found = []
    hits = ((end + 1 - length, kind) for end, (kind, length) in _automaton().iter(folded))
    for start, kind in hits:
        if start < free[kind]:
            continue
        if kind == HEX_RUN:
            free[kind] = _ZEROS.match(folded, start).end()
            found += [(m.start(), kind, m.end()) for m in _HEX.finditer(text, start, free[kind])]
        elif kind == ASSIGNED:
            if m := _ASSIGNMENT.match(text, start):
                free[kind] = m.end()
                if len(m[1]) >= MIN_ASSIGNED:
                    found.append((start, kind, m.end()))
        elif kind == ACCESS_KEY:
            if m := _ACCESS.match(text, start):
                free[kind] = m.end()
                if m.end() - start >= MIN_ACCESS_KEY:
                    found.append((start, kind, m.end()))
        elif (m := _CHECKED.match(text, start)) and base62_checksum(m[1]) == m[2]:
            free[kind] = m.end()
            found.append((start, kind, m.end()))
    found.sort(key=lambda x: (x[0], KINDS.index(x[1])))
    return [{"kind": kind, "start": start, "end": end, "value": text[start:end]} for start, kind, end in found]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, findings)`` for every row of ``docs``, in whole texts.

    A text that is null or empty has an empty list; repeated rows each have
    their own; a null id stays null; an empty table gives an empty result.
    """
    return map_texts(docs, id_column, text_column, FINDINGS, scan)
