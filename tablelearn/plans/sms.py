"""Short messages labelled ``category,message``; ``ham`` is the positive
class (1.0) and everything else, spam and stray spellings included, 0.0.

Messages are cut only at the first comma, so later commas stay in the
text.  Tokens are the message split on single spaces, each trimmed of
control characters and spaces, trailing empty tokens dropped.  Naive
Bayes is split by a hash of ``msg_id`` with seed 1234.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.split import fold_number
from tablelearn.functions.text import non_empty_tokens, word_tokens
from tablelearn.operators.bayes import NaiveBayesModel, fit_naive_bayes, out_of_fold_scores, score_naive_bayes
from tablelearn.operators.features import binary_label
from tablelearn.operators.metrics import confusion_counts, multiclass_accuracy
from tablelearn.operators.ranking import rank_rows
from tablelearn.operators.sketches import approx_distinct
from tablelearn.operators.vocabulary import count_vectors, term_counts, vocabulary
from tablelearn.plans import labelled, sql_parts
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.delimited import with_category_text
from tablelearn.sources.tables import read_table, rejected_rows, valid_rows
from tablelearn.workspace import materialize

TABLE = "sms_inbox"
POSITIVE = "ham"
SEED = 1234
# Vocabulary of the count-vector report, and the cap of the Bayes model
# vocabulary (2**18 terms).
REPORT_VOCABULARY = 2000
MODEL_VOCABULARY = 1 << 18


def messages(spark: SparkSession, tables_dir: str, positive: str = POSITIVE, where: Column | None = None) -> DataFrame:
    """``msg_id, sender, sent_at, received_at, category, message, label,
    tokens`` for every line with a comma."""
    parsed = with_category_text(read_table(spark, tables_dir, TABLE, where=where))
    return valid_rows(parsed).select(
        "msg_id",
        "sender",
        "sent_at",
        "received_at",
        "category",
        "message",
        binary_label(F.col("category"), positive).alias("label"),
        word_tokens(F.col("message")).alias("tokens"),
    )


def line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(msg_id, category, message)``; lines without a comma, empty and
    null lines are quarantined."""
    out = JobOutputs(spark, "sms-parse")
    parsed = with_category_text(read_table(spark, tables_dir, TABLE))
    out.write(rejected_rows(parsed).select("msg_id", "reason", "line"), "quarantine")
    return valid_rows(parsed).select("msg_id", "category", "message")


def labels(spark: SparkSession, tables_dir: str, positive: str = POSITIVE) -> DataFrame:
    return messages(spark, tables_dir, positive).select("msg_id", "category", "label")


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages(spark, tables_dir).select("msg_id", "tokens")


def report_vocabulary(spark: SparkSession, tables_dir: str, size: int = REPORT_VOCABULARY) -> DataFrame:
    """The ``size`` most frequent non-empty terms, ties by code point."""
    return vocabulary(messages(spark, tables_dir), size)


def common_vocabulary(spark: SparkSession, tables_dir: str, min_df: int = 5) -> DataFrame:
    """Every term in at least ``min_df`` messages, most frequent first:
    ``(term_index, term, term_count, message_count)``."""
    counts = term_counts(messages(spark, tables_dir), "tokens", "msg_id").filter(F.col("doc_count") >= min_df)
    ranked = rank_rows(counts, [F.col("term_count").desc(), F.col("term").asc()], rank_col="term_index")
    return ranked.select(
        "term_index", "term", F.col("term_count").cast("bigint"), F.col("doc_count").cast("bigint").alias("message_count")
    )


def term_count_vectors(spark: SparkSession, tables_dir: str, size: int = REPORT_VOCABULARY) -> DataFrame:
    """``(msg_id, term_index, count)`` against the report vocabulary."""
    msgs = messages(spark, tables_dir)
    vocab = materialize(vocabulary(msgs, size))
    return count_vectors(msgs, vocab, "msg_id", size_bound=size)


def fitted_model(spark: SparkSession, tables_dir: str, out: JobOutputs | None = None):
    """Vocabulary of all valid messages (empty tokens included, as a count
    vectorizer over the raw tokens has them), then naive Bayes on the
    training part.  Returns the model, the messages and the test part."""
    msgs = messages(spark, tables_dir)
    vocab = vocabulary(msgs, MODEL_VOCABULARY, drop_empty=False)
    vocab = out.write(vocab, "vocabulary") if out else materialize(vocab)
    train, test = labelled.train_and_test("msg_id", SEED, lambda part: messages(spark, tables_dir, where=part))
    model = fit_naive_bayes(train, vocab)
    params = out.write(model.params, "parameters") if out else materialize(model.params)
    return NaiveBayesModel(params, model.vocab_size), msgs, test


def naive_bayes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ``(accuracy, n)``; vocabulary and parameters are written."""
    out = JobOutputs(spark, "sms-bayes")
    model, _, test = fitted_model(spark, tables_dir, out)
    scored = score_naive_bayes(test, model, "msg_id", keep=["label"])
    return multiclass_accuracy(scored)


def bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = fitted_model(spark, tables_dir)
    return model.params


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, test = fitted_model(spark, tables_dir)
    scored = score_naive_bayes(test, model, "msg_id", keep=["label"])
    return scored.select("msg_id", "label", "probability", "prediction")


def confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, test = fitted_model(spark, tables_dir)
    return confusion_counts(score_naive_bayes(test, model, "msg_id", keep=["label"]))


AUDIT_FOLDS = 5


def label_audit_job(spark: SparkSession, tables_dir: str, folds: int = AUDIT_FOLDS) -> DataFrame:
    """Messages whose label is probably wrong: ``(msg_id, category, label,
    margin)`` where a model that never saw the message disagrees with it.
    The further the margin from zero, the surer the model."""
    msgs = messages(spark, tables_dir).select("msg_id", "category", "label", "tokens", fold_number("msg_id", SEED, folds).alias("fold"))
    scored = out_of_fold_scores(msgs, "msg_id", "fold", folds, keep=["category", "label"])
    margin = F.col("score_1") - F.col("score_0")
    prediction = F.when(margin > 0, 1.0).otherwise(0.0)
    return scored.filter(prediction != F.col("label")).select("msg_id", "category", "label", margin.alias("margin"))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-empty tokens, and the exact message count."""
    msgs = messages(spark, tables_dir).select(non_empty_tokens(F.col("message")).alias("t"))
    # One row per token, or one null row for a message without tokens;
    # position 0 or null marks each message exactly once.
    per_token = msgs.select(F.posexplode_outer("t").alias("pos", "term"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return per_token.agg(
        approx_distinct(F.col("term")).cast("bigint").alias("distinct_terms"),
        F.sum(first.cast("long")).alias("messages"),
    )


# Reference SQL (DuckDB).
_MSGS = sql_parts.messages()
_TRAIN = f"{sql_parts.split_hash('msg_id', SEED)} < {sql_parts.TRAIN_CUT}"

LINE_PARSE_SQL = f"""WITH {_MSGS}
SELECT msg_id, category, message FROM msgs"""

LABELS_SQL = f"""WITH {_MSGS}
SELECT msg_id, category, label FROM msgs"""

TOKENS_SQL = f"""WITH {_MSGS}
SELECT msg_id, tokens FROM msgs"""

_REPORT_VOCAB = f"""report_vocab AS (
    SELECT (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_index, term, term_count
    FROM (SELECT t AS term, count(*) AS term_count FROM msgs, unnest(tokens) u(t) WHERE t <> '' GROUP BY t)
    QUALIFY term_index < {REPORT_VOCABULARY}
)"""

VOCABULARY_SQL = f"""WITH {_MSGS}, {_REPORT_VOCAB}
SELECT term_index, term, term_count FROM report_vocab"""

COUNT_VECTORS_SQL = f"""WITH {_MSGS}, {_REPORT_VOCAB}
SELECT msg_id, term_index, count(*) AS count
FROM msgs, unnest(tokens) u(t) JOIN report_vocab v ON v.term = u.t
GROUP BY msg_id, term_index"""


def bayes_sql(docs_cte: str, doc_id: str, vocab_rows: str, vocab_size: int) -> str:
    """Naive Bayes parameters and held-out scores in SQL.

    ``docs_cte`` defines ``docs(id, label, tokens, train)``; ``vocab_rows``
    picks which rows' tokens form the vocabulary.
    """
    return f"""{docs_cte},
vocab AS (
    SELECT (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_index, term
    FROM (SELECT t AS term, count(*) AS term_count FROM docs, unnest(tokens) u(t) WHERE {vocab_rows} GROUP BY t)
    QUALIFY term_index < {vocab_size}
),
v AS (SELECT count(*)::DOUBLE AS size FROM vocab),
classes AS (SELECT * FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) c(label)),
n_c AS (SELECT c.label, count(d.{doc_id})::DOUBLE AS n_c FROM classes c LEFT JOIN docs d ON d.label = c.label AND d.train GROUP BY c.label),
n AS (SELECT sum(n_c) AS n FROM n_c),
counts AS (
    SELECT d.label, v.term_index, count(*)::DOUBLE AS c
    FROM docs d, unnest(d.tokens) u(t) JOIN vocab v ON v.term = u.t WHERE d.train GROUP BY d.label, v.term_index
),
totals AS (SELECT c.label, coalesce(sum(k.c), 0) AS total FROM classes c LEFT JOIN counts k USING (label) GROUP BY c.label),
params AS (
    SELECT c.label, vo.term_index, vo.term,
           ln((nc.n_c + 1) / (n.n + 2)) AS log_prior,
           ln((coalesce(k.c, 0) + 1) / (t.total + v.size)) AS log_likelihood
    FROM vocab vo CROSS JOIN classes c
    JOIN n_c nc ON nc.label = c.label JOIN totals t ON t.label = c.label CROSS JOIN n CROSS JOIN v
    LEFT JOIN counts k ON k.label = c.label AND k.term_index = vo.term_index
),
priors AS (SELECT DISTINCT label, log_prior FROM params),
sums AS (
    SELECT d.{doc_id} AS id, p.label, sum(p.log_likelihood) AS s
    FROM docs d, unnest(d.tokens) u(t) JOIN params p ON p.term = u.t WHERE NOT d.train GROUP BY d.{doc_id}, p.label
),
scores AS (
    SELECT d.{doc_id} AS id, d.label,
           (SELECT log_prior FROM priors WHERE label = 0.0) + coalesce((SELECT s FROM sums WHERE sums.id = d.{doc_id} AND sums.label = 0.0), 0) AS s0,
           (SELECT log_prior FROM priors WHERE label = 1.0) + coalesce((SELECT s FROM sums WHERE sums.id = d.{doc_id} AND sums.label = 1.0), 0) AS s1
    FROM docs d WHERE NOT d.train
),
predictions AS (
    SELECT id, label, 1 / (1 + exp(s0 - s1)) AS probability, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction FROM scores
)"""


_SMS_DOCS = f"""{_MSGS},
docs AS (SELECT msg_id, label, tokens, {_TRAIN} AS train FROM msgs)"""
_SMS_BAYES = bayes_sql(_SMS_DOCS, "msg_id", "true", MODEL_VOCABULARY)

BAYES_PARAMETERS_SQL = f"""WITH {_SMS_BAYES}
SELECT label, term_index, term, log_prior, log_likelihood FROM params"""

TEST_PREDICTIONS_SQL = f"""WITH {_SMS_BAYES}
SELECT id AS msg_id, label, probability, prediction FROM predictions"""

CONFUSION_SQL = f"""WITH {_SMS_BAYES}
SELECT label, prediction, count(*) AS n FROM predictions GROUP BY label, prediction"""

NAIVE_BAYES_JOB_SQL = f"""WITH {_SMS_BAYES}
SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS n FROM predictions"""
