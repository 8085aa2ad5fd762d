"""Vocabulary ranking, count vectors and naive Bayes against direct counts."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tablelearn.operators import vocabulary as vocabulary_module
from tablelearn.operators.bayes import fit_naive_bayes, score_naive_bayes
from tablelearn.operators.ranking import rank_rows
from tablelearn.operators.vocabulary import count_vectors, telling_terms, vocabulary

# Short documents made up for the test; "b" and "B" are different terms.
DOCS = [
    (1, 1.0, ["a", "b", "a", "", "c"]),
    (2, 0.0, ["b", "B", "d"]),
    (3, 1.0, ["c", "a"]),
    (4, 0.0, ["d", "d", "e"]),
    (5, 1.0, []),
    (6, 0.0, ["zz", "a"]),
]


def frame(spark):
    return spark.createDataFrame(DOCS, "id long, label double, tokens array<string>")


def test_vocabulary_ties_by_code_point(spark):
    counts = Counter(t for _, _, ts in DOCS for t in ts if t != "")
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:4]
    got = vocabulary(frame(spark), 4).orderBy("term_index").collect()
    assert [(r["term"], r["term_count"]) for r in got] == expected
    assert [r["term_index"] for r in got] == [0, 1, 2, 3]


def test_rank_rows_over_many_partitions(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 97).alias("k")).repartition(13)
    ranked = rank_rows(df, [F.col("k").desc(), F.col("id").asc()], limit=1000).collect()
    want = sorted(range(5000), key=lambda i: (-(i % 97), i))[:1000]
    assert [r["id"] for r in sorted(ranked, key=lambda r: r["rank"])] == want


def test_count_vectors_sum_to_term_counts(spark):
    df = frame(spark)
    vocab = vocabulary(df, 3)
    vectors = count_vectors(df, vocab, "id")
    per_term = {r["term_index"]: r["s"] for r in vectors.groupBy("term_index").agg(F.sum("count").alias("s")).collect()}
    assert per_term == {r["term_index"]: r["term_count"] for r in vocab.collect()}


def test_naive_bayes_matches_formulas(spark):
    df = frame(spark)
    vocab = vocabulary(df, 100, drop_empty=False)
    terms = [r["term"] for r in vocab.orderBy("term_index").collect()]
    V = len(terms)
    model = fit_naive_bayes(df, vocab)
    n = len(DOCS)
    params = {(r["label"], r["term"]): (r["log_prior"], r["log_likelihood"]) for r in model.params.collect()}
    for c in (0.0, 1.0):
        n_c = sum(1 for _, lab, _ in DOCS if lab == c)
        counts = Counter(t for _, lab, ts in DOCS if lab == c for t in ts)
        total = sum(counts.values())
        for t in terms:
            prior, ll = params[(c, t)]
            assert math.isclose(prior, math.log((n_c + 1) / (n + 2)), rel_tol=1e-12)
            assert math.isclose(ll, math.log((counts[t] + 1) / (total + V)), rel_tol=1e-12)
        assert math.isclose(sum(math.exp(params[(c, t)][1]) for t in terms), 1.0, rel_tol=1e-9)
    # Scoring: brute force sum over tokens, unknown tokens ignored.
    test = spark.createDataFrame([(10, ["a", "a", "unknown"]), (11, [])], "id long, tokens array<string>")
    scored = {r["id"]: r for r in score_naive_bayes(test, model, "id").collect()}
    for doc_id, toks in [(10, ["a", "a", "unknown"]), (11, [])]:
        s = {c: params[(c, terms[0])][0] + sum(params[(c, t)][1] for t in toks if (c, t) in params) for c in (0.0, 1.0)}
        assert math.isclose(scored[doc_id]["score_0"], s[0.0], rel_tol=1e-12)
        assert math.isclose(scored[doc_id]["score_1"], s[1.0], rel_tol=1e-12)
        assert scored[doc_id]["prediction"] == (1.0 if s[1.0] > s[0.0] else 0.0)


def test_telling_terms_join_only_terms_that_can_win(spark, monkeypatch):
    joined = []

    def record(df, original=vocabulary_module.materialize):
        kept = original(df)
        if "k" in kept.columns:
            joined.append(kept.count())
        return kept

    monkeypatch.setattr(vocabulary_module, "materialize", record)
    monkeypatch.setattr(vocabulary_module, "COMMON_TERMS", 9)
    rng = random.Random(5)
    rows = []
    for k in range(40):
        own = [f"own-{k}-{j}" for j in range(20)]
        rows.append((k, ["a"] * 30 + ["b"] * (k % 3) + own + own[:3] * 4 + [f"mid-{k // 4}"] + rng.choices("cdefgh", k=12)))
    rows += [(7, ["h", "later"] * 9), (40, ["a"]), (41, []), (42, None), (None, ["b", "b"])]
    df = spark.createDataFrame(rows, "doc_id bigint, tokens array<string>")
    counts = {}
    for k, words in rows:
        counts.setdefault(k, Counter()).update(words or [])
    spread = Counter(t for own in counts.values() for t in own)
    want = []
    for k, own in counts.items():
        scores = sorted((-c * math.log((len(rows) + 1) / (spread[t] + 1)), t) for t, c in own.items())
        want += [(k, rank, t, round(-s, 9)) for rank, (s, t) in enumerate(scores[:3], 1)]
    got = [(r.doc_id, r["rank"], r.term, round(r.score, 9)) for r in telling_terms(df, "doc_id", 3).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    # Most documents have 20 terms of their own, 3 of them repeated: only these can be among the best.
    assert sum(joined) < sum(map(len, counts.values())) / 2
