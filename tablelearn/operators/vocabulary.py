"""Vocabularies and per-document term counts.

A vocabulary ranks terms by total count over the corpus, highest first,
ties by term in code-point order, and keeps the first ``size``.  Term
counts per document are then found with an equi-join against it.  The
vocabulary holds at most ``size`` rows, so joining it by broadcast has a
known bound; above :data:`BROADCAST_TERMS` the join shuffles instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.ranking import rank_rows
from tablelearn.workspace import materialize, reused

# Largest vocabulary joined by broadcast (a term row is tens of bytes).
BROADCAST_TERMS = 1 << 20
# Candidate terms ranked by a single ordered window; more use a
# distributed sort.
LOCAL_RANK_ROWS = 1 << 20
# Most widespread terms that every task knows when it picks telling terms.
COMMON_TERMS = 100_000
_DOCUMENTS_AT_ONCE = 1000


def term_counts(
    docs: DataFrame, tokens_col: str = "tokens", id_col: str | None = None, drop_empty: bool = True
) -> DataFrame:
    """``(term, term_count[, doc_count])`` over all documents.  Empty
    tokens are not terms unless ``drop_empty`` is off.  Partial
    aggregation combines hot terms in each task before the shuffle."""
    ids = [id_col] if id_col else []
    terms = docs.select(*ids, F.explode(tokens_col).alias("term"))
    if drop_empty:
        terms = terms.filter(F.col("term") != "")
    if id_col is None:
        return terms.groupBy("term").agg(F.count("*").alias("term_count"))
    per_doc = terms.groupBy(id_col, "term").agg(F.count("*").alias("_c"))
    return per_doc.groupBy("term").agg(F.sum("_c").alias("term_count"), F.count("*").alias("doc_count"))


def vocabulary(
    docs: DataFrame,
    size: int,
    tokens_col: str = "tokens",
    min_df: int = 1,
    id_col: str | None = None,
    drop_empty: bool = True,
) -> DataFrame:
    """``(term_index, term, term_count)`` for the ``size`` most frequent
    terms, ties by code point.  ``min_df`` above 1 needs ``id_col``."""
    if size < 1:
        raise ValueError("size must be at least 1")
    if min_df > 1:
        if id_col is None:
            raise ValueError("min_df above 1 needs the document id column")
        counts = term_counts(docs, tokens_col, id_col, drop_empty).filter(F.col("doc_count") >= min_df)
    else:
        counts = term_counts(docs, tokens_col, drop_empty=drop_empty)
    order = [F.col("term_count").desc(), F.col("term").asc()]
    with reused(counts.select("term", "term_count")) as kept:
        cut, n_candidates = count_cutoff(kept, size)
        candidates = kept.filter(F.col("term_count") >= F.lit(cut))
        if n_candidates <= LOCAL_RANK_ROWS:
            # A known, bounded number of rows: one ordered window suffices.
            ranked = candidates.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
            ranked = materialize(ranked.filter(F.col("term_index") < size))
        else:
            ranked = rank_rows(candidates, order, rank_col="term_index", limit=size)
        return ranked.select("term_index", "term", F.col("term_count").cast("bigint"))


def count_cutoff(counts: DataFrame, size: int) -> tuple[int, int]:
    """The count of the ``size``-th most frequent term (1 if fewer terms),
    and how many terms have at least that count.

    Found from the histogram of count values, which has one row per
    distinct count: far fewer rows than terms.  Every term ranked within
    the first ``size`` has at least this count, so ranking only those
    terms gives the same vocabulary.
    """
    hist = counts.groupBy("term_count").agg(F.count("*").alias("_terms"))
    higher_first = Window.orderBy(F.col("term_count").desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = hist.withColumn("_covered", F.sum("_terms").over(higher_first))
    row = running.agg(
        F.max(F.when(F.col("_covered") >= size, F.col("term_count"))).alias("cut"),
        F.min_by("_covered", F.when(F.col("_covered") >= size, F.col("_covered"))).alias("n_at_cut"),
        F.max("_covered").alias("all_terms"),
    ).first()
    if row["cut"] is None:
        return 1, int(row["all_terms"] or 0)
    return int(row["cut"]), int(row["n_at_cut"])


def telling_terms(docs: DataFrame, id_col: str, most: int = 5, tokens_col: str = "tokens") -> DataFrame:
    """``(id, rank, term, score)``: each document's ``most`` terms of highest score,
    how often it has a term times ``ln((n + 1) / (d + 1))``, where ``d`` of all
    ``n`` documents have it.  Equal scores rank by code point.

    Every term counts, so the table of terms has no bound.  Tasks get only the
    :data:`COMMON_TERMS` most widespread; these tell how high any other term can
    score at most and at least, and so which terms of a document can be among its
    best.  Only those are joined with their ``d``.
    """
    n = docs.count()
    docs = docs.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    if not docs.groupBy("id").count().filter("count > 1").isEmpty():
        docs = docs.groupBy("id").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))
    terms = docs.select(F.explode(F.array_distinct("tokens")).alias("term"))
    spread = materialize(terms.groupBy("term").agg(F.count("*").alias("d")))
    rare, _ = count_cutoff(spread.select(F.col("d").alias("term_count")), COMMON_TERMS)
    common = {row["term"]: row["d"] for row in spread.filter(F.col("d") > rare).collect()}  # fewer than COMMON_TERMS
    schema = f"id {docs.schema['id'].dataType.simpleString()}, term string, k bigint, d bigint"
    found = materialize(docs.mapInArrow(_promising_terms(docs.sparkSession.sparkContext.broadcast(common), n, rare, most), schema))
    known = found.filter("d is not null").unionByName(found.filter("d is null").drop("d").join(spread, "term"))
    scored = known.select(F.col("id").alias(id_col), "term", (F.col("k") * F.log(F.lit(n + 1) / (F.col("d") + 1))).alias("score"))
    best = Window.partitionBy(id_col).orderBy(F.desc("score"), "term")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select(id_col, "rank", "term", "score")


def _promising_terms(common: Broadcast, n: int, rare: int, most: int):
    """Each document's terms that can be among its ``most`` best: ``(id, term, k, d)``.
    ``d`` is null for terms that are not ``common``; they are in 1 to ``rare`` documents."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = common.value
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCUMENTS_AT_ONCE):
                part = batch.slice(at, _DOCUMENTS_AT_ONCE)
                lists = part.column(1)
                words = lists.flatten().dictionary_encode()
                if not len(words):
                    continue
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
                pairs, k = np.unique(owner * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
                doc, term = np.divmod(pairs, len(words.dictionary))
                d = np.array([spread.get(word, 0) for word in words.dictionary.to_pylist()])[term]
                least = k * np.log((n + 1) / (np.where(d, d, rare) + 1))
                greatest = k * np.log((n + 1) / (np.where(d, d, 1) + 1))
                # What the last of a document's best terms scores at least.
                starts = np.searchsorted(doc, np.arange(len(lists) + 1))
                last = starts[:-1] + most - 1
                full = last < starts[1:]
                bar = np.full(len(lists), -np.inf)
                bar[full] = least[np.lexsort((-least, doc))][last[full]]
                kept = np.flatnonzero(greatest >= bar[doc] - 1e-9 * np.abs(bar[doc]))
                columns = [
                    part.column(0).take(pa.array(doc[kept])),
                    words.dictionary.take(pa.array(term[kept])),
                    pa.array(k[kept], pa.int64()),
                    pa.array(d[kept], pa.int64(), mask=d[kept] == 0),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "term", "k", "d"])

    return apply


def join_vocabulary(tokens: DataFrame, vocab: DataFrame, size_bound: int) -> DataFrame:
    """Inner join of exploded ``term`` rows with the vocabulary."""
    side = F.broadcast(vocab) if size_bound <= BROADCAST_TERMS else vocab
    return tokens.join(side, "term")


def count_vectors(
    docs: DataFrame,
    vocab: DataFrame,
    id_col: str,
    tokens_col: str = "tokens",
    size_bound: int = BROADCAST_TERMS,
) -> DataFrame:
    """``(id, term_index, count)`` for each vocabulary term in each
    document; other and empty tokens add nothing.  This is the sparse
    count vector in long form."""
    tokens = docs.select(id_col, F.explode(tokens_col).alias("term"))
    joined = join_vocabulary(tokens, vocab.select("term", "term_index"), size_bound)
    return joined.groupBy(id_col, "term_index").agg(F.count("*").alias("count"))
