"""Biopsy lines: ``label,x1 ... x8``, a centred log marker value and 8
standardised measurements.  Least squares through the origin, split by a
hash of ``sample_id`` with seed 1."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.split import keyed_split
from tablelearn.operators.regression import predict_linear
from tablelearn.plans import labelled, linear
from tablelearn.plans import sql_parts
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.delimited import with_labelled_dense
from tablelearn.sources.tables import read_table, rejected_rows, valid_rows

TABLE = "biopsy_lines"
WIDTH = 8
SEED = 1
# Iterative-solver settings; with no penalty they do not move the optimum.
TOL, MAX_ITER = 0.1, 100


def parsed(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return with_labelled_dense(read_table(spark, tables_dir, TABLE, where=where), WIDTH)


def rows(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return valid_rows(parsed(spark, tables_dir, where)).select("sample_id", "lab_code", "label", "features")


def line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows ``(sample_id, label, features)``; bad non-empty lines
    are quarantined with their line."""
    out = JobOutputs(spark, "biopsy-parse")
    p = parsed(spark, tables_dir)
    out.write(rejected_rows(p).filter(~F.col("reason").isin("null", "empty")).select("sample_id", "reason", "line"), "quarantine")
    return valid_rows(p).select("sample_id", "label", "features")


def _model(spark, tables_dir):
    train, test = labelled.train_and_test("sample_id", SEED, lambda part: rows(spark, tables_dir, part))
    return linear.fit(train, False, TOL, MAX_ITER), test


def linear_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = JobOutputs(spark, "biopsy-linear")
    model, test = _model(spark, tables_dir)
    out.write(linear.coefficients(model, WIDTH, False), "coefficients")
    return linear.held_out_metrics(model, test)


def origin_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _model(spark, tables_dir)
    return linear.coefficients(model, WIDTH, False)


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, test = _model(spark, tables_dir)
    return linear.test_predictions(model, test, "sample_id")


def saved_linear_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Estimate the marker of every readable sample, labelled or not, with a
    saved model: ``(sample_id, label, prediction)``.

    The model is fitted on labelled training rows, saved to a new folder (an
    existing one is refused), loaded in a fresh session and applied as it is.
    Lines that cannot be read are quarantined.
    """
    out = JobOutputs(spark, "biopsy-saved")
    path = folder or out.path("model")
    samples = with_labelled_dense(read_table(spark, tables_dir, TABLE), WIDTH, need_label=False)
    out.write(rejected_rows(samples).select("sample_id", "reason", "line"), "quarantine")
    readable = valid_rows(samples).select("sample_id", "label", "features")
    train, _ = keyed_split(readable.filter("label is not null"), "sample_id", SEED)
    linear.fit(train, False, TOL, MAX_ITER).write().save(path)
    model = LinearRegressionModel.read().session(spark.newSession()).load(path)
    return predict_linear(model, readable).select("sample_id", "label", "prediction")


# Reference SQL (DuckDB).
LINE_PARSE_SQL = f"""WITH parts AS (
    SELECT sample_id, string_split(trim(line), ',') AS p FROM {TABLE} WHERE line IS NOT NULL
), fields AS (
    SELECT sample_id, trim(p[1]) AS l, string_split_regex(trim(p[2]), ' +') AS x FROM parts WHERE len(p) = 2
)
SELECT sample_id, CAST(l AS DOUBLE) AS label, list_transform(x, lambda v: CAST(v AS DOUBLE)) AS features
FROM fields
WHERE len(x) = {WIDTH} AND {sql_parts.is_number('l')}
  AND len(list_filter(x, lambda v: NOT {sql_parts.is_number('v')})) = 0"""
