"""Which documents are English?  Naive Bayes over their words.

Label 1.0 when ``lang`` is exactly ``en``.  Tokens are the text split on
single spaces, trimmed, empty tokens dropped.  Documents are split by a
hash of ``doc_id`` with seed 1234; the vocabulary is the 2,000 most
frequent training terms, so no test text shapes the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.split import keyed_split
from tablelearn.functions.text import non_empty_tokens
from tablelearn.operators.bayes import NaiveBayesModel, fit_naive_bayes, score_naive_bayes
from tablelearn.operators.features import binary_label
from tablelearn.operators.metrics import confusion_counts
from tablelearn.operators.vocabulary import telling_terms, vocabulary
from tablelearn.sources.tables import read_table
from tablelearn.plans import sms, sql_parts
from tablelearn.plans.outputs import JobOutputs
from tablelearn.workspace import materialize, reused

TABLE = "documents"
SEED = 1234
VOCABULARY = 2000


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, TABLE, ["doc_id", "lang", "text"])
    return docs.select(
        "doc_id",
        binary_label(F.col("lang"), "en").alias("label"),
        F.coalesce(non_empty_tokens(F.col("text")), F.array().cast("array<string>")).alias("tokens"),
    )


def _scores(docs: DataFrame) -> DataFrame:
    train, test = keyed_split(docs, "doc_id", SEED)
    vocab = materialize(vocabulary(train, VOCABULARY))
    model = fit_naive_bayes(train, vocab)
    model = NaiveBayesModel(materialize(model.params), model.vocab_size)
    return score_naive_bayes(test, model, "doc_id", keep=["label"])


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per held-out document: label, both class scores, probability of
    English and the prediction, for inspection; written and read back."""
    out = JobOutputs(spark, "document-bayes")
    with reused(labelled_documents(spark, tables_dir)) as docs:
        return out.write(_scores(docs), "scores")


def language_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(label, prediction, n)`` over held-out documents."""
    out = JobOutputs(spark, "document-bayes")
    with reused(labelled_documents(spark, tables_dir)) as docs:
        return out.write(confusion_counts(_scores(docs)), "confusion")


KEYWORDS = 5


def keywords_job(spark: SparkSession, tables_dir: str, most: int = KEYWORDS) -> DataFrame:
    """The terms that set each document apart from all others: ``(doc_id, rank,
    term, score)``.  Terms are as written, with case and punctuation; documents
    without words have no row."""
    return telling_terms(labelled_documents(spark, tables_dir), "doc_id", most)


# Reference SQL (DuckDB).
_TOKENS = f"list_filter(list_transform(string_split(coalesce(text, ''), ' '), lambda p: {sql_parts.trimmed_piece('p')}), lambda t: t <> '')"
_DOCS = f"""docs AS (
    SELECT doc_id, CASE WHEN lang = 'en' THEN 1.0 ELSE 0.0 END AS label, {_TOKENS} AS tokens,
           {sql_parts.split_hash('doc_id', SEED)} < {sql_parts.TRAIN_CUT} AS train
    FROM {TABLE}
)"""

LANGUAGE_BAYES_SQL = f"""WITH {sms.bayes_sql(_DOCS, "doc_id", "docs.train", VOCABULARY)}
SELECT label, prediction, count(*) AS n FROM predictions GROUP BY label, prediction"""

KEYWORDS_SQL = f"""WITH {_DOCS},
own AS (SELECT doc_id, t AS term, count(*) AS k FROM docs, unnest(tokens) u(t) GROUP BY doc_id, t),
spread AS (SELECT term, count(*) AS d FROM own GROUP BY term),
scored AS (
    SELECT doc_id, term, k * ln(((SELECT count(*) FROM docs) + 1) / (d + 1)) AS score FROM own JOIN spread USING (term)
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, term)::INTEGER AS rank, term, score FROM scored
QUALIFY rank <= {KEYWORDS}"""
