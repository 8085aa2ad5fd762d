"""Word tokens equal the piece-by-piece definition on arbitrary text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelearn.functions.text import non_empty_tokens, word_tokens

ALPHABET = st.sampled_from(["a", "B", " ", " ", "\t", "\n", "\x01", "\x1f", "é", ",", " ", "\x7f", "語"])


def piecewise_tokens(text):
    pieces = [p.strip("".join(chr(c) for c in range(0x21))) for p in text.split(" ")]
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=200, max_size=200))
def test_tokens_match_definition(spark, texts):
    texts = texts + ["", "   ", " \t", "\t\ta b\t", "a \t b", "x\ty", "  lead", "trail  "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    rows = df.select("i", word_tokens(F.col("t")).alias("w"), non_empty_tokens(F.col("t")).alias("n")).collect()
    for r in rows:
        want = piecewise_tokens(texts[r["i"]])
        assert r["w"] == want, repr(texts[r["i"]])
        assert r["n"] == [t for t in want if t != ""], repr(texts[r["i"]])
