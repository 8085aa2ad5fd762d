"""Learn a language model from documents and score whole documents with it.

The probability of a word is that of its class after everything read so far,
given by a gated recurrent network, times its share of the class by corpus
counts (a class-factored softmax).  The ``FREQUENT`` most common words have
classes by the words they follow; every other word's class is its last byte,
so that no class depends on having seen the word.  Each class keeps one
count's worth of room for unseen words.

Counts and classes cover all training documents.  Training starts on a small
sample of different texts in the driver; then every task goes on from there with its own documents, all of
them, and the weights are averaged by the words that each task read.

Frequent words are counted and scored from a small table that every task has.
Only the others are joined with their counts; each of those makes up a tiny
share of the corpus, so that no key is hot.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm import gated_network as network
from tablelearn.operators.vocabulary import count_cutoff
from tablelearn.workspace import materialize

FREQUENT = 16_000
WORD_CLASSES, ENDING_CLASSES = 48, 16
CLASSES = WORD_CLASSES + ENDING_CLASSES
SAMPLE_DOCUMENTS = 600  # for the first weights
END = b""  # closes every document; no word is empty
_WORDS_AT_ONCE = 1_000_000
_CONTEXTS = 96
_BLOCK = 4096  # weights in a row while they are averaged


def _tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _ending_class(word: bytes) -> int:
    return WORD_CLASSES + word[-1] % ENDING_CLASSES


@dataclass
class Vocabulary:
    """Frequent words by number, with their counts and classes; other words
    are numbered by their class.  The end of a document is word 0."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Word numbers of all texts, their lengths, and the words that are
        not frequent, in order."""
        tokens = [_tokens(text) for text in texts]
        lengths = np.array([len(own) for own in tokens])
        flat = [*chain.from_iterable(tokens)]
        numbers = np.fromiter(map(self.numbers.get, flat, repeat(-1)), np.int64, len(flat))
        rare = [flat[k] for k in np.flatnonzero(numbers < 0).tolist()]
        numbers[numbers < 0] = [len(self.numbers) + _ending_class(word) - WORD_CLASSES for word in rare]
        return numbers, lengths, rare

    @property
    def class_of(self) -> np.ndarray:
        return np.concatenate([self.classes, np.arange(WORD_CLASSES, CLASSES)])


def _number_words(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All texts as word numbers of two bytes each, written once for the
    passes to come; a row holds a run of whole documents."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def number(batches) -> Iterator[tuple]:
        for (column,) in batches:
            for _, part in _portions(column):
                yield ([shared.value.read(part)[0].astype("<u2").tobytes()],)

    return materialize(_map(texts, number, "numbers binary"))


def _runs(batches) -> Iterator[np.ndarray]:
    for (column,) in batches:
        for run in column:
            yield np.frombuffer(run.as_buffer(), "<u2").astype(np.int64)


def _count_contexts(numbered: DataFrame, frequent: int) -> np.ndarray:
    """How often each frequent word stands after and before each of the most
    common ones, in all texts: a table of fixed size."""

    def count(batches) -> Iterator[tuple]:
        cells = np.zeros(frequent * 2 * _CONTEXTS, np.int64)
        for numbers in _runs(batches):
            common = np.minimum(numbers, _CONTEXTS - 1)
            known = numbers < frequent
            row = numbers[known] * 2 * _CONTEXTS
            np.add.at(cells, row + np.concatenate([[0], common[:-1]])[known], 1)
            np.add.at(cells, row + _CONTEXTS + np.concatenate([common[1:], [0]])[known], 1)
        used = np.flatnonzero(cells)
        yield used, cells[used]

    found = _map(numbered, count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    table = np.zeros(frequent * 2 * _CONTEXTS, np.float32)
    table[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(frequent, 2 * _CONTEXTS)


def _group_words(table: np.ndarray) -> np.ndarray:
    """Classes of frequent words by which common words they follow and precede
    (k-means on the square roots of shares); the end has a class of its own."""
    if len(table) == 1:
        return np.zeros(1, int)
    table = np.sqrt(table / np.maximum(table.sum(1, keepdims=True), 1))
    centres = table[1:WORD_CLASSES].copy()  # the most frequent words
    for _ in range(12):
        found = np.argmax(table @ centres.T - (centres**2).sum(1) / 2, axis=1)
        for k in range(len(centres)):
            if (own := found == k).any():
                centres[k] = table[own].mean(0)
    classes = found + 1
    classes[0] = 0
    return classes


def _sample(texts: DataFrame) -> list[str | None]:
    """Different texts, by the order of their hashes."""
    hashed = texts.select(F.xxhash64("text").alias("hash"), "text")
    least = [row.hash for row in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCUMENTS).collect()]
    if not least:
        return [None]
    own = hashed.filter(F.col("hash") <= least[-1]).groupBy("hash").agg(F.min("text").alias("text"))
    return [row.text for row in own.orderBy("hash").collect()]


def _map(rows: DataFrame, function, schema: str) -> DataFrame:
    """``function`` of the columns of every batch, as rows of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch.columns for batch in batches):
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return rows.mapInArrow(apply, schema)


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of bounded length together, and where each begins."""
    at, part, size = 0, [], 0
    for k, text in enumerate(texts):
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size > 6 * _WORDS_AT_ONCE or k + 1 == len(texts):
            yield at, part
            at, part, size = k + 1, [], 0


def _count_words(batches) -> Iterator[tuple]:
    for (texts,) in batches:
        counts: Counter = Counter()
        for text in texts:
            counts.update(_tokens(text.as_py()))
        yield [*counts], [*counts.values()]


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    weights: dict[str, np.ndarray]
    counts: DataFrame  # (word, count) of all training words
    class_totals: dict[int, tuple[int, int]]  # class -> its words and distinct words
    n_words: int
    n_distinct: int


def fit(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Learn from every row of ``docs``; a null text counts as empty."""
    texts = docs.select(F.col(text_column).alias("text"))
    counts = _map(texts, _count_words, "word binary, count bigint").groupBy("word").agg(F.sum("count").alias("count"))
    counts = materialize(counts)
    words = counts.filter(F.length("word") > 0)
    # Only words that can be among them are sorted: else every task would send as many to the driver.
    least, _ = count_cutoff(words.select(F.col("count").alias("term_count")), FREQUENT - 1)
    common = words.filter(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(FREQUENT - 1).collect()
    ends = docs.count()
    words = [END, *(bytes(row.word) for row in common)]
    found = np.array([ends, *(row["count"] for row in common)], float)
    vocabulary = Vocabulary(dict(zip(words, range(len(words)), strict=True)), found, np.zeros(len(words), int))

    numbered = _number_words(texts, vocabulary)
    vocabulary.classes = _group_words(_count_contexts(numbered, len(words)))
    numbers, _, _ = vocabulary.read(_sample(texts))
    trainer = network.Trainer(network.new_weights(len(words) + ENDING_CLASSES, CLASSES))
    trainer.read(numbers, vocabulary.class_of[numbers], 0)
    weights = _train_everywhere(numbered, vocabulary.class_of, trainer.w)

    totals = {k: (int(found[vocabulary.classes == k].sum()), int((vocabulary.classes == k).sum())) for k in range(WORD_CLASSES)}
    last = F.conv(F.hex(F.substring(F.col("word"), -1, 1)), 16, 10).cast("int") % ENDING_CLASSES
    rare = counts.filter(F.length("word") > 0).groupBy(last.alias("ending")).agg(F.sum("count").alias("n"), F.count("*").alias("distinct"))
    for row in rare.collect():
        own = [k for word, k in vocabulary.numbers.items() if word and word[-1] % ENDING_CLASSES == row.ending]
        totals[WORD_CLASSES + row.ending] = (row.n - int(found[own].sum()), row.distinct - len(own))
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    return LanguageModel(vocabulary, weights, counts, totals, n_words, n_distinct)


def _train_everywhere(numbered: DataFrame, class_of: np.ndarray, start: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    shared = numbered.sparkSession.sparkContext.broadcast((class_of, start))  # of fixed size

    def train(batches) -> Iterator[tuple]:
        classes, start = shared.value
        trainer, n = network.Trainer(start), 0
        for numbers in _runs(batches):
            trainer.read(numbers, classes[numbers], 0)
            n += len(numbers)
        if n:
            flat = np.concatenate([trainer.w[name].ravel() for name in sorted(start)])
            blocks = [flat[at : at + _BLOCK] * np.float32(n) for at in range(0, len(flat), _BLOCK)]
            yield range(len(blocks)), [n] * len(blocks), blocks

    def add(groups: pa.Table) -> pa.Table:
        total = np.sum([row.values.to_numpy() for row in groups.column("part").combine_chunks()], axis=0, dtype=np.float64)
        n = sum(groups.column("n").to_pylist())
        return pa.table({"block": groups.column("block")[:1], "n": pa.array([n], pa.int64()), "part": pa.array([total.astype(np.float32)], pa.list_(pa.float32()))})

    schema = "block int, n bigint, part array<float>"
    parts = _map(numbered, train, schema).withColumn("lot", F.spark_partition_id() % 64)
    # Sums of sums: no task adds up what all others made.
    parts = parts.groupBy("block", "lot").applyInArrow(add, schema).groupBy("block").applyInArrow(add, schema)
    rows = sorted(parts.collect())
    if not rows:
        return start
    flat = np.concatenate([np.array(row.part) / row.n for row in rows]).astype(np.float32)
    found, at = {}, 0
    for name in sorted(start):
        found[name] = flat[at : at + start[name].size].reshape(start[name].shape)
        at += start[name].size
    return found


def score_documents(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` per id:
    log10 probabilities of the whole text by word counts alone and by the
    model.  Null and empty texts have only their end.  Ids must be unique."""
    vocabulary, n_words = model.vocabulary, model.n_words
    room = n_words + model.n_distinct + 1
    share = np.array([model.class_totals.get(k, (0, 0)) for k in range(CLASSES)]).sum(1) + 1.0
    frequent_share = np.log10((vocabulary.counts + 1) / share[vocabulary.classes])
    frequent_base = np.log10((vocabulary.counts + 1) / room)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model.weights, frequent_share, frequent_base, np.log10(share)))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def read(batches) -> Iterator[tuple]:
        vocabulary, weights, frequent_share, frequent_base, log_share = shared.value
        classes, n_frequent = vocabulary.class_of, len(vocabulary.numbers)
        for ids, texts in batches:
            for at, part in _portions(texts):
                numbers, lengths, rare = vocabulary.read(part)
                score = network.score(weights, numbers, classes[numbers], lengths, 0) / math.log(10)
                owner = np.repeat(np.arange(len(part)), lengths)
                known = numbers < n_frequent
                score += np.bincount(owner[known], frequent_share[numbers[known]], len(part))
                score -= np.bincount(owner[~known], log_share[classes[numbers[~known]]], len(part))
                base = np.bincount(owner[known], frequent_base[numbers[known]], len(part))
                base -= np.bincount(owner[~known], minlength=len(part)) * math.log10(room)
                own = ids[at : at + len(part)]
                n_known = np.bincount(owner[known & (np.append(vocabulary.counts, np.zeros(ENDING_CLASSES))[numbers] > 0)], minlength=len(part))
                none = [None] * len(part)
                yield own, none, lengths, n_known, base, score
                zero = np.zeros(len(rare), np.int64)
                yield own.take(pa.array(owner[~known])), rare, zero, zero, zero.astype(float), zero.astype(float)

    parts = _map(rows, read, f"id {kind}, word binary, n_tokens bigint, n_known bigint, base double, score double")
    parts = parts.withColumn("word", F.xxhash64(F.coalesce("word", F.col("id").cast("string").cast("binary")), F.col("word").isNull()))
    counts = model.counts.select(F.xxhash64("word", F.lit(False)).alias("word"), "count")
    # What a rare word adds beyond the room that every word has.
    more = F.coalesce(F.log10(F.col("count") + 1), F.lit(0.0))
    seen = F.col("count").isNotNull().cast("long")
    return parts.join(counts, "word", "left").groupBy(F.col("id").alias(id_column)).agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + seen).alias("n_known"),
        F.lit(n_words).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + more).alias("base_score"),
        F.sum(F.col("score") + more).alias("score"),
    )
