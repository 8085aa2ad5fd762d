"""Score texts for toxicity by weak supervision.

Terms that occur almost only in texts marked toxic are mined from labelled
rows: whole words and word beginnings, which catch inflected forms.  They are
dealt out to many small lexicons, each a voter, beside voters for patterns
(several different terms, many terms for the length) and the recorded label,
which may be wrong too.  A generative model estimates how often each voter
fires on toxic and on clean texts, and how strongly voters repeat each other,
and gives every labelled row a probability.  A logistic classifier over the
terms is trained on those probabilities and scores all texts.

Fitting uses at most ``LABELLED_ROWS`` labelled rows, chosen by a hash of
their id.  Scoring reads every whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.llm.texts import map_texts
from tablelearn.workspace import materialize

LABELLED_ROWS = 20_000
MAX_TERMS = 400
REJECT_FROM = 0.7
_LEXICONS = 24
_STEMS = (4, 5, 6, 7)  # lengths of word beginnings
_OFTEN = 400  # words a text may have for each use of a frequent beginning
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> tuple[Counter, int]:
    words = _WORD.findall(text.lower())
    return Counter(words), len(words)


def _terms(words: Counter, n_words: int, known: Container[str] | None = None) -> list[str]:
    """The terms of a text, or those that are ``known``: ``word``; ``stem*``
    when a word begins so; ``stem**`` when several do, often for the length."""
    stems: Counter = Counter()
    for word, count in words.items():
        for n in _STEMS:
            if len(word) >= n:
                stems[word[:n]] += count
    terms = [*words, *(stem + "*" for stem in stems)]
    terms += [stem + "**" for stem, count in stems.items() if count >= 2 and _OFTEN * count >= n_words]
    return terms if known is None else sorted(term for term in terms if term in known)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms and of the two patterns; see ``score``."""

    weights: dict[str, float]
    patterns: tuple[float, float]
    bias: float

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        words, n = _words(text)
        found = _terms(words, n, self.weights)
        several, dense = _patterns(len(found), n)
        x = self.bias + sum(self.weights[term] for term in found) + self.patterns[0] * several + self.patterns[1] * dense
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _patterns(found: int, n_words: int) -> tuple[float, float]:
    return float(found >= 2), float(found > 0 and 150 * found >= n_words)


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int, distinct: int) -> list[str]:
    """Terms whose occurrences in toxic texts can't be chance, the most
    frequent first.  ``counts``: term, toxic and clean texts that have it."""
    rate = (toxic + 1) / (toxic + clean + 2)
    chosen, stems = [], set()
    # A beginning stands for all words that have it: the shortest that tells comes first.
    for term, bad, good in sorted(counts, key=lambda c: (-c[1] + 20 * c[2], len(c[0]), c[0])):
        surprise = bad * math.log(1 / rate) - 6 * good
        if surprise > math.log(distinct + 1) + 2 and bad >= 10 * good and not any(term[:n] + "*" in stems for n in _STEMS):
            chosen.append(term)
            if term.endswith("*"):
                stems.add(term.rstrip("*") + "*")
    return chosen[:MAX_TERMS]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 15) -> np.ndarray:
    """The probability that each row is toxic, given what voters say (rows x
    voters, 0 or 1) and first guesses.

    Each round estimates every voter's rates on toxic and clean rows, then how
    voters go together within a class; a voter that repeats others counts for
    as much less.
    """
    toxic = start.astype(float)
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
        fires = [(w @ votes + 0.5 * k) / (w.sum() + 1) for k, w in ((0.02, 1 - toxic), (1, toxic))]
        fires = [np.clip(p, 1e-4, 1 - 1e-4) for p in fires]
        rest = votes - np.outer(toxic, fires[1]) - np.outer(1 - toxic, fires[0])
        deviation = np.sqrt((rest**2).mean(0)) + 1e-9
        together = np.clip((rest.T @ rest) / len(votes) / np.outer(deviation, deviation), 0, 1)
        np.fill_diagonal(together, 1)
        part = 1 / together.sum(0)
        yes, no = np.log(fires[1] / fires[0]), np.log((1 - fires[1]) / (1 - fires[0]))
        x = math.log(share / (1 - share)) + votes @ (yes * part) + (1 - votes) @ (no * part)
        toxic = 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    return toxic


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Logistic weights for soft labels, the bias last, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
    return w


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from the rows of ``labels`` (id, 0 or 1) that are ``usable``.

    Null ids and labels are left out.  Equal texts count once, and they are
    toxic if any label of them says so, as is an id that is repeated.  Without
    both kinds of label nothing can be learned, and no text is toxic.
    """
    known = labels.filter(usable) if usable is not None else labels
    known = known.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # LABELLED_ROWS pairs of numbers: small enough to send everywhere.
    rows = texts.join(F.broadcast(known), "id").select("label", "text")
    rows = materialize(rows.groupBy("text").agg(F.max("label").alias("label")).select("label", "text"))

    sizes = {row.label: row.n for row in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, (0.0, 0.0), -3.0)
    counts = rows.mapInArrow(_count_terms, "term string, bad bigint, good bigint").groupBy("term")
    counts = materialize(counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    distinct = counts.count()
    telling = counts.filter("bad >= 3 and bad >= 10 * good").orderBy(F.desc("bad"), "term").limit(20 * MAX_TERMS)
    terms = sorted(choose_terms([tuple(row) for row in telling.collect()], toxic, clean, distinct))

    places = dict(zip(terms, range(len(terms)), strict=True))
    found = T.StructField("found", T.ArrayType(T.IntegerType()))

    def places_and_length(text: str) -> list[int]:
        words, n = _words(text)
        return [n, *(places[term] for term in _terms(words, n, places))]

    rows = map_texts(rows, "label", "text", found, places_and_length).collect()
    x, y = np.zeros((len(rows), len(terms) + 2)), np.array([row.label for row in rows], float)
    for k, row in enumerate(rows):
        n, *own = row.found
        x[k, own] = 1
        x[k, -2:] = _patterns(len(own), n)
    lexicons = [x[:, k : len(terms) : _LEXICONS].any(1) for k in range(min(_LEXICONS, len(terms)))]
    votes = np.column_stack([*lexicons, x[:, -2:], y]).astype(float)
    weights = fit_linear(x, label_model(votes, y)).tolist()
    return ToxicityModel(dict(zip(terms, weights, strict=False)), (weights[-3], weights[-2]), weights[-1])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for label, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for term in _terms(*_words(text)):
                counts.setdefault(term, [0, 0])[1 - label] += 1
        bad, good = zip(*counts.values(), strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array([*counts], pa.string()), pa.array(bad, pa.int64()), pa.array(good, pa.int64())], names=["term", "bad", "good"]
        )


def score_texts(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``; null and empty texts have the
    score of a text without any term."""
    return map_texts(docs, id_column, text_column, T.StructField("score", T.DoubleType()), model.score)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score under ``REJECT_FROM``, unchanged."""
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [model.score(text.as_py() or "") < REJECT_FROM for text in batch.column(place)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
