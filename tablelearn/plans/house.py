"""House listings: headerless CSV, fields 0-12 features, field 13 price.

Features in order: crime rate, zoned share, industry share, river flag,
NOx, rooms, building age, distance to work centres, highway index, tax
rate, pupil-teacher ratio, park area, low-income share.  Least squares
with an intercept, split by a hash of ``row_id`` with seed 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.time import utc_quarter
from tablelearn.functions.vectors import sparse_from_dense
from tablelearn.operators.expanding import expanding_fits
from tablelearn.plans import labelled, linear
from tablelearn.plans import sql_parts
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.delimited import with_positional_csv
from tablelearn.sources.tables import read_table, rejected_rows, valid_rows
from tablelearn.workspace import reused

TABLE = "house_rows"
FEATURES = list(range(13))
LABEL = 13
SEED = 2
# Iterative-solver settings; with no penalty they do not move the optimum.
TOL, MAX_ITER = 1e-6, 10


def parsed(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return with_positional_csv(read_table(spark, tables_dir, TABLE, where=where), FEATURES, LABEL)


def rows(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return valid_rows(parsed(spark, tables_dir, where)).select("row_id", "region_code", "label", "features")


def csv_parse(spark: SparkSession, tables_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Valid rows ``(row_id, label, features)``; other non-empty lines go
    to a quarantine table, or fail the job when ``fail_on_error``."""
    out = JobOutputs(spark, "house-csv")
    p = parsed(spark, tables_dir)
    bad = rejected_rows(p).filter(~F.col("reason").isin("null", "empty")).select("row_id", "reason", "line")
    if fail_on_error:
        first = bad.first()
        if first is not None:
            raise ValueError(f"row {first['row_id']}: {first['reason']}: {first['line']!r}")
    else:
        out.write(bad, "quarantine")
    return valid_rows(p).select("row_id", "label", "features")


def sparse_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features without zeros, width kept at 13."""
    parts = sparse_from_dense(F.col("features"))
    return rows(spark, tables_dir).select("row_id", parts["size"].alias("size"), parts["indices"].alias("indices"), parts["values"].alias("values"))


def _model(spark, tables_dir):
    train, test = labelled.train_and_test("row_id", SEED, lambda part: rows(spark, tables_dir, part))
    return linear.fit(train, True, TOL, MAX_ITER), test


def price_linear_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ``(mae, mse, n)``; intercept and weights are written out."""
    out = JobOutputs(spark, "house-linear")
    model, test = _model(spark, tables_dir)
    out.write(linear.coefficients(model, len(FEATURES), True), "coefficients")
    return linear.held_out_metrics(model, test)


def coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = _model(spark, tables_dir)
    return linear.coefficients(model, len(FEATURES), True)


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, test = _model(spark, tables_dir)
    return linear.test_predictions(model, test, "row_id")


def region_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the price model per region: ``(region_code, n,
    mae, mse, bias)``, to find regions the linear model serves badly.
    One aggregate with partial sums, so a region holding a large share of
    listings costs no more than any other."""
    model, test = _model(spark, tables_dir)
    scored = linear.test_predictions(model, test, "region_code")
    err = F.col("error")
    return scored.groupBy("region_code").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.avg(err).alias("bias"),
    )


def price_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each quarter's listings are priced by a model fitted on earlier
    ones only: ``(quarter_start, train_rows, n, mae, mse, bias)``.

    The first quarter has no model and no row.  Errors are null where the earlier
    listings do not determine the weights.  Every quarter's coefficients are
    written as ``(quarter_start, term, weight)``.
    """
    out = JobOutputs(spark, "house-backtest")
    width = len(FEATURES)
    listed = valid_rows(parsed(spark, tables_dir)).select(utc_quarter("listed_at").alias("quarter_start"), "label", "features")
    with reused(listed.filter("quarter_start is not null")) as priced:
        fits = expanding_fits(priced, "quarter_start", width)
        names = ["intercept", *(f"f{j}" for j in range(width))]
        terms = [(f.period, name, w) for f in fits if f.weights for name, w in zip(names, [f.intercept, *f.weights])]
        out.write(spark.createDataFrame(terms, "quarter_start date, term string, weight double"), "coefficients")
        models = spark.createDataFrame(
            [(f.period, f.train_rows, f.intercept, f.weights) for f in fits],
            "quarter_start date, train_rows bigint, intercept double, weights array<double>",
        )
        # One row per quarter, so the models can go to every task.
        scored = priced.join(F.broadcast(models), "quarter_start")
        estimate = sum((F.get("features", F.lit(j)) * F.get("weights", F.lit(j)) for j in range(width)), F.col("intercept"))
        error = estimate - F.col("label")
        by_quarter = scored.groupBy("quarter_start", "train_rows").agg(
            F.count("*").alias("n"), F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse"), F.avg(error).alias("bias")
        )
        return out.write(by_quarter, "quarters")


# Reference SQL (DuckDB).
_FIELD = sql_parts.trimmed_piece("f[i]")
_ROWS = f"""rows AS (
    SELECT row_id, list_transform(range(1, 15), lambda i: TRY_CAST({_FIELD} AS DOUBLE)) AS v
    FROM (SELECT row_id, string_split(line, ',') AS f FROM {TABLE} WHERE line IS NOT NULL)
    WHERE len(f) >= 14
      AND len(list_filter(range(1, 15), lambda i: NOT {sql_parts.is_number(_FIELD)})) = 0
)"""

CSV_PARSE_SQL = f"""WITH {_ROWS}
SELECT row_id, v[14] AS label, v[1:13] AS features FROM rows"""

SPARSE_FEATURES_SQL = f"""WITH {_ROWS}
SELECT row_id, 13::INTEGER AS size,
       list_transform(list_filter(range(1, 14), lambda i: v[i] <> 0), lambda i: (i - 1)::INTEGER) AS indices,
       list_transform(list_filter(range(1, 14), lambda i: v[i] <> 0), lambda i: v[i]) AS "values"
FROM rows"""
