"""Multinomial naive Bayes for two classes, as aggregates and joins.

Fitting is counting: documents per class, and occurrences of each
vocabulary term per class.  With smoothing ``a`` and vocabulary size
``V``::

    log_prior(c)         = ln((n_c + a) / (n + 2a))
    log_likelihood(c, t) = ln((count(c, t) + a) / (total(c) + V a))

where ``total(c)`` is the number of vocabulary-term occurrences in class
``c``.  Scoring sums ``x_t * log_likelihood`` over a document's tokens by
joining them to the parameter table, which has two rows per vocabulary
term and therefore a size bound.  Parameters stay a table throughout; no
class-by-term matrix is gathered on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.vocabulary import BROADCAST_TERMS
from tablelearn.workspace import materialize

CLASSES = (0.0, 1.0)
PARAMETER_SCHEMA = "label double, term_index int, term string, log_prior double, log_likelihood double"


@dataclass
class NaiveBayesModel:
    """Fitted parameters: one row per (label, term) and the class priors."""

    params: DataFrame  # label, term_index, term, log_prior, log_likelihood
    vocab_size: int

    def wide(self) -> DataFrame:
        """``(term, ll_0, ll_1)``: one row per term for scoring joins."""
        p = self.params
        return (
            p.groupBy("term")
            .agg(
                F.max(F.when(F.col("label") == 0.0, F.col("log_likelihood"))).alias("ll_0"),
                F.max(F.when(F.col("label") == 1.0, F.col("log_likelihood"))).alias("ll_1"),
            )
        )

    def priors(self) -> tuple[float, float]:
        rows = self.params.filter(F.col("term_index") == 0).select("label", "log_prior").collect()
        by_label = {r["label"]: r["log_prior"] for r in rows}
        return by_label[0.0], by_label[1.0]


def fit_naive_bayes(
    train: DataFrame,
    vocab: DataFrame,
    label_col: str = "label",
    tokens_col: str = "tokens",
    smoothing: float = 1.0,
) -> NaiveBayesModel:
    """Fit on rows with a 0.0/1.0 label and a token array.

    Raises when a label is not 0.0 or 1.0.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    vocab_size = vocab.count()
    if vocab_size == 0:
        raise ValueError("empty vocabulary")
    side = F.broadcast(vocab.select("term", "term_index")) if vocab_size <= BROADCAST_TERMS else vocab.select("term", "term_index")
    labelled = train.select(F.col(label_col).cast("double").alias("label"), tokens_col)
    # One pass: every token row, plus one row per document with a null
    # term that counts the document itself.
    rows = labelled.select("label", F.explode(F.concat(F.col(tokens_col), F.array(F.lit(None).cast("string")))).alias("term"))
    joined = rows.join(side, "term", "left").filter(F.col("term_index").isNotNull() | F.col("term").isNull())
    both = materialize(
        joined.groupBy("label", "term_index").agg(F.count("*").alias("count_ct"))
    )
    counts = both.filter(F.col("term_index").isNotNull())
    per_class = both.groupBy("label").agg(
        F.sum(F.when(F.col("term_index").isNull(), F.col("count_ct"))).alias("n_c"),
        F.sum(F.when(F.col("term_index").isNotNull(), F.col("count_ct"))).alias("total_c"),
    )
    stats = {r["label"]: r for r in per_class.collect()}
    bad = set(stats) - set(CLASSES)
    if bad:
        raise ValueError(f"labels must be 0.0 or 1.0, found {sorted(bad)}")
    n = sum(int(r["n_c"]) for r in stats.values())
    class_rows = []
    for c in CLASSES:
        n_c = int(stats[c]["n_c"]) if c in stats else 0
        total_c = int(stats[c]["total_c"] or 0) if c in stats else 0
        class_rows.append((c, n_c, total_c))
    spark = train.sparkSession
    classes = spark.createDataFrame(class_rows, "label double, n_c bigint, total_c bigint")
    a = float(smoothing)
    grid = vocab.select("term_index", "term", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("label"))
    params = (
        grid.join(counts, ["label", "term_index"], "left")
        .join(F.broadcast(classes), "label")
        .select(
            "label",
            "term_index",
            "term",
            F.log((F.col("n_c") + a) / F.lit(n + len(CLASSES) * a)).alias("log_prior"),
            F.log(
                (F.coalesce(F.col("count_ct"), F.lit(0)) + a) / (F.col("total_c") + F.lit(vocab_size * a))
            ).alias("log_likelihood"),
        )
    )
    return NaiveBayesModel(params, vocab_size)


def score_naive_bayes(
    docs: DataFrame,
    model: NaiveBayesModel,
    id_col: str,
    tokens_col: str = "tokens",
    keep: list[str] | None = None,
) -> DataFrame:
    """Per document: ``score_0``, ``score_1``, ``probability`` (of class
    1.0), ``prediction`` (1.0 when ``score_1 > score_0``; ties 0.0).

    Tokens outside the vocabulary add nothing; a document without any
    vocabulary token scores its priors.  Tokens of one document sit in
    one task, so the partial aggregate emits one row per document and
    task before the shuffle by id.
    """
    keep = keep or []
    prior_0, prior_1 = model.priors()
    wide = model.wide()
    side = F.broadcast(wide) if model.vocab_size <= BROADCAST_TERMS else wide
    exploded = docs.select(id_col, *keep, F.explode_outer(tokens_col).alias("term"))
    sums = (
        exploded.join(side, "term", "left")
        .groupBy(id_col, *keep)
        .agg(
            F.sum(F.coalesce(F.col("ll_0"), F.lit(0.0))).alias("_s0"),
            F.sum(F.coalesce(F.col("ll_1"), F.lit(0.0))).alias("_s1"),
        )
    )
    s0 = F.col("_s0") + F.lit(prior_0)
    s1 = F.col("_s1") + F.lit(prior_1)
    return sums.select(
        id_col,
        *keep,
        s0.alias("score_0"),
        s1.alias("score_1"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(s0 - s1))).alias("probability"),
        F.when(s1 > s0, 1.0).otherwise(0.0).alias("prediction"),
    )


def out_of_fold_scores(docs: DataFrame, id_col: str, fold_col: str, folds: int, keep: list[str], smoothing: float = 1.0) -> DataFrame:
    """Score every document with a model fitted on all folds but its own:
    ``(id, *keep, score_0, score_1)``.

    ``docs`` has a 0.0/1.0 ``label``, ``tokens`` and a fold number.  Each term is
    counted once per fold and class, and a model's counts are the totals minus
    those of one fold; so all models together cost one pass and one shuffle.  The
    vocabulary is every token of all documents.
    """
    cells = [(fold, c) for fold in range(folds) for c in CLASSES]
    # A null term for each document counts the documents themselves.
    rows = docs.select(fold_col, "label", F.explode(F.concat("tokens", F.array(F.lit(None).cast("string")))).alias("term"))
    here = [F.count_if((F.col(fold_col) == fold) & (F.col("label") == c)) for fold, c in cells]
    counts = materialize(rows.groupBy("term").agg(F.array(*here).alias("counts")))
    sums = [F.sum(F.get("counts", F.lit(k))) for k in range(len(cells))]
    by_kind = {r["is_doc"]: r for r in counts.groupBy(F.col("term").isNull().alias("is_doc")).agg(F.count("*").alias("terms"), F.array(*sums).alias("n")).collect()}
    size = by_kind[False]["terms"] if False in by_kind else 0

    def others(kind: bool, fold: int, c: float) -> int:
        """Documents (or tokens) of class ``c`` outside ``fold``."""
        found = by_kind[kind]["n"] if kind in by_kind else [0] * len(cells)
        return sum(n for (f, of), n in zip(cells, found) if of == c and f != fold)

    def log_likelihood(fold: int, c: float):
        outside = sum((F.get("counts", F.lit(k)) for k, (f, of) in enumerate(cells) if of == c and f != fold), F.lit(0))
        return F.log((outside + smoothing) / F.lit(max(others(False, fold, c) + size * smoothing, smoothing)))

    likely = F.array(*(F.array(*(log_likelihood(fold, c) for c in CLASSES)) for fold in range(folds)))
    terms = counts.filter("term is not null").select("term", likely.alias("likely"))
    terms = F.broadcast(terms) if size * folds <= BROADCAST_TERMS else terms
    tokens = docs.select(id_col, *keep, fold_col, F.explode_outer("tokens").alias("term")).join(terms, "term", "left")
    own = F.get("likely", F.col(fold_col))
    sums = tokens.groupBy(id_col, *keep, fold_col).agg(
        *(F.sum(F.coalesce(F.get(own, F.lit(k)), F.lit(0.0))).alias(f"score_{k}") for k in range(len(CLASSES)))
    )

    def prior(fold: int, c: float) -> float:
        n = sum(others(True, fold, of) for of in CLASSES)
        return math.log((others(True, fold, c) + smoothing) / (n + len(CLASSES) * smoothing))

    priors = F.array(*(F.array(*(F.lit(prior(fold, c)) for c in CLASSES)) for fold in range(folds)))
    prior_of = F.get(priors, F.col(fold_col))
    return sums.select(id_col, *keep, *((F.col(f"score_{k}") + F.get(prior_of, F.lit(k))).alias(f"score_{k}") for k in range(len(CLASSES))))
