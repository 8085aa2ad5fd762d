"""Order facts from line items: revenue regressions and brand baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.logistic import coefficient_rows, fit_logistic
from tablelearn.operators.patterns import association_rules
from tablelearn.operators.regression import coefficient_table, fit_linear
from tablelearn.sources.tables import read_table
from tablelearn.workspace import materialize

# A large order has revenue above this amount.
LARGE_ORDER = 200000
# Brand-basket thresholds.
BRAND_SUPPORT, BRAND_CONFIDENCE = 0.02, 0.15


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: ``n`` line rows, ``q`` total quantity, ``revenue`` total
    price (non-null values only).  One hash aggregate, partial per task."""
    items = read_table(spark, tables_dir, "lineitem", ["l_orderkey", "l_quantity", "l_extendedprice"], spread_narrow=False)
    return items.groupBy("l_orderkey").agg(
        F.count("*").cast("double").alias("n"),
        F.sum("l_quantity").cast("double").alias("q"),
        F.sum("l_extendedprice").cast("double").alias("revenue"),
    )


def revenue_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``revenue ~ b + w_n n + w_q q`` over all orders, least squares."""
    facts = order_facts(spark, tables_dir).filter(F.col("q").isNotNull() & F.col("revenue").isNotNull())
    data = facts.select(F.array("n", "q").alias("features"), F.col("revenue").alias("label"))
    model = fit_linear(data, fit_intercept=True)
    return coefficient_table(model, ["n", "q"])


def large_order_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression of ``revenue > 200000`` on the line count."""
    facts = order_facts(spark, tables_dir).filter(F.col("revenue").isNotNull())
    data = facts.select(
        F.array("n").alias("features"),
        (F.col("revenue") > LARGE_ORDER).cast("double").alias("label"),
    )
    model = fit_logistic(data, max_iter=100)
    rows = coefficient_rows(model, ["n"])
    return spark.createDataFrame(rows, "term string, weight double")


def brand_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct brands per order, from parts matched on ``l_partkey``.

    The join is an ordinary equi-join: Spark broadcasts ``part`` only when
    its measured size is under the broadcast limit, and otherwise shuffles
    both sides by part key.
    """
    items = read_table(spark, tables_dir, "lineitem", ["l_orderkey", "l_partkey"], spread_narrow=False)
    parts = read_table(spark, tables_dir, "part", ["p_partkey", "p_brand"], spread_narrow=False).filter(F.col("p_brand").isNotNull())
    pairs = items.join(parts, items["l_partkey"] == parts["p_partkey"]).select("l_orderkey", "p_brand").distinct()
    return pairs.groupBy("l_orderkey").agg(F.collect_list("p_brand").alias("items"))


def brand_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules among brands bought together, support 0.02, confidence 0.15."""
    baskets = materialize(brand_baskets(spark, tables_dir).select("items"))
    _, rules = association_rules(baskets, BRAND_SUPPORT, BRAND_CONFIDENCE)
    return rules


# Reference SQL (DuckDB): least squares with two regressors in closed form.
REVENUE_LINEAR_SQL = """WITH f AS (
    SELECT count(*)::DOUBLE AS n, sum(l_quantity)::DOUBLE AS q, sum(l_extendedprice)::DOUBLE AS r
    FROM lineitem GROUP BY l_orderkey
), s AS (
    SELECT covar_pop(n, n) AS snn, covar_pop(n, q) AS snq, covar_pop(q, q) AS sqq,
           covar_pop(n, r) AS snr, covar_pop(q, r) AS sqr, avg(n) AS mn, avg(q) AS mq, avg(r) AS mr
    FROM f WHERE q IS NOT NULL AND r IS NOT NULL
), w AS (
    SELECT (sqq * snr - snq * sqr) / (snn * sqq - snq * snq) AS wn,
           (snn * sqr - snq * snr) / (snn * sqq - snq * snq) AS wq, mn, mq, mr FROM s
)
SELECT 'intercept' AS term, mr - wn * mn - wq * mq AS weight FROM w
UNION ALL SELECT 'n', wn FROM w
UNION ALL SELECT 'q', wq FROM w"""
