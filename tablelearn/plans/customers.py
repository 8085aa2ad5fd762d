"""Loyalty customers, seen through all their carts: who comes back, which
segments there are, and what is bought over successive visits.

Every cart counts once, in its latest landed version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.clustering import assign, centres_of, fit_kmeans
from tablelearn.operators.features import scaler_stats, standardize
from tablelearn.operators.logistic import coefficient_rows, fit_logistic, score_logistic
from tablelearn.operators.metrics import binary_accuracy
from tablelearn.operators.patterns import inclusive_share
from tablelearn.plans import cart, labelled
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.baskets import latest_versions
from tablelearn.workspace import materialize

FIT_AT, FORECAST_AT = dt.date(2026, 1, 1), dt.date(2026, 4, 1)
MONTHS_AHEAD = 3
SEGMENTS, SEED = 3, 1
SEQUENCE_SUPPORT = 0.3


def _midnight(day: dt.date) -> Column:
    return F.lit(f"{day} 00:00:00+00:00").cast("timestamp")


def _days(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)


def visits_until(visits: DataFrame, day: dt.date, months: int = MONTHS_AHEAD) -> DataFrame:
    """``(customer_id, visits, days_since, returned)`` of all who came before
    ``day``: how often, how long ago, and whether they came in the months after.
    One aggregate, so that nothing later than ``day`` can slip into the rest."""
    months += day.month - 1
    end = dt.date(day.year + months // 12, months % 12 + 1, day.day)
    at, cut = F.col("checkout_ts"), _midnight(day)
    found = visits.groupBy("customer_id").agg(
        F.count_if(at < cut).alias("visits"),
        _days(F.max(F.when(at < cut, at)), cut).alias("days_since"),
        (F.count_if((at >= cut) & (at < _midnight(end))) > 0).alias("returned"),
    )
    return found.filter("visits > 0")


def return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who will come back within three months: ``(customer_id, visits, days_since,
    probability, returned)``.

    A logistic model learns from the quarter before and is applied unchanged.  Its
    coefficients and its accuracy at 0.5 are written beside the forecast.
    """
    out = JobOutputs(spark, "customer-return")
    visits = latest_versions(cart.carts(spark, tables_dir)).filter("customer_id is not null")
    visits = materialize(visits.select("customer_id", "checkout_ts"))

    def rows(day: dt.date) -> DataFrame:
        features = F.array(F.col("visits").cast("double"), "days_since")
        return visits_until(visits, day).withColumns({"features": features, "label": F.col("returned").cast("double")})

    model = fit_logistic(rows(FIT_AT), fit_intercept=True, max_iter=100)
    out.write(labelled.coefficients_df(spark, coefficient_rows(model, ["visits", "days_since"])), "coefficients")
    forecast = materialize(score_logistic(model, rows(FORECAST_AT)))
    out.write(binary_accuracy(forecast), "accuracy")
    return forecast.select("customer_id", "visits", "days_since", "probability", "returned")


def segmentation(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Customers by how often, how much and how recently they buy: ``(customer_id,
    visits, mean_items, days_idle, segment)``.

    Scaling and centres are saved to a new folder, for scoring later customers (an
    existing one is refused), with each segment's size and its centre in the
    original units.
    """
    out = JobOutputs(spark, "customer-segments", folder)
    baskets = materialize(cart.all_baskets(spark, tables_dir).select("customer_id", "checkout_ts", F.size("items").alias("n_items")))
    last_of_all = baskets.agg(F.unix_micros(F.max("checkout_ts"))).first()[0]
    known = baskets.filter("customer_id is not null").groupBy("customer_id").agg(
        F.count("*").alias("visits"), F.avg("n_items").alias("mean_items"), F.max("checkout_ts").alias("last")
    )
    known = known.withColumn("days_idle", _days(F.col("last"), F.timestamp_micros(F.lit(last_of_all)))).drop("last")
    known = materialize(known.withColumn("raw", F.array(F.log("visits"), F.log("mean_items"), "days_idle")))
    stats = scaler_stats(known, 3, "raw")
    out.write(stats.table(spark), "scaling")
    scaled = materialize(known.withColumn("features", standardize("raw", stats)))
    if scaled.isEmpty():
        return known.select("customer_id", "visits", "mean_items", "days_idle", F.lit(0).alias("segment"))
    centres = centres_of(fit_kmeans(scaled, SEGMENTS, seed=SEED))
    out.write(spark.createDataFrame(list(enumerate(centres)), "segment int, centre array<double>"), "centres")
    found = assign(scaled, centres).withColumnRenamed("cluster", "segment")
    means = [F.avg(c).alias(c) for c in ("visits", "mean_items", "days_idle")]
    out.write(found.groupBy("segment").agg(F.count("*").alias("size"), *means), "segments")
    return found.select("customer_id", "visits", "mean_items", "days_idle", "segment")


def purchase_sequences(spark: SparkSession, tables_dir: str, min_support: float = SEQUENCE_SUPPORT) -> DataFrame:
    """What customers buy one visit after another: ``(sequence, freq)``, every
    list of item sets that a sufficient share of them buys in this order, with any
    visits between.  Baskets of one moment are one visit."""
    visits = cart.all_baskets(spark, tables_dir).filter("customer_id is not null").groupBy("customer_id", "checkout_ts")
    visits = visits.agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).groupBy("customer_id")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("checkout_ts", "items"))), lambda v: v["items"])
    customers = materialize(visits.agg(ordered.alias("sequence")).select("sequence"))
    n = customers.count()
    if not n:
        return spark.createDataFrame([], "sequence array<array<string>>, freq bigint")
    found = PrefixSpan(minSupport=inclusive_share(min_support, n), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(customers)
    return found.select(F.transform("sequence", lambda items: F.array_sort(items)).alias("sequence"), "freq")
