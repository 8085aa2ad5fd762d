"""Air samples: 10 features on very different scales, 0/1 polluted label.

Features in order: PM2.5, NO2, temperature, humidity, wind, pressure,
altitude, traffic count, green share, rain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.time import utc_month
from tablelearn.operators.drift import feature_drift
from tablelearn.operators.features import replace_features, scaler_stats, standardize
from tablelearn.operators.logistic import coefficient_rows, fit_logistic, score_logistic
from tablelearn.operators.metrics import binary_accuracy
from tablelearn.operators.sketches import feature_quantiles
from tablelearn.plans import labelled
from tablelearn.plans import sql_parts
from tablelearn.plans.outputs import JobOutputs
from tablelearn.sources.libsvm import labelled_points
from tablelearn.sources.tables import read_table

TABLE = "air_samples"
WIDTH = 10
SEED = 1
# Probabilities reported by the quantile sketch.
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def points(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    return labelled.points(spark, tables_dir, TABLE, WIDTH, ["sample_id", "station_code"], where)


def libsvm_parse(spark: SparkSession, tables_dir: str, width: int | None = None) -> DataFrame:
    """Sparse labelled points; the width is the largest index seen on a
    valid line unless given.  Rejected lines go to a quarantine table."""
    out = JobOutputs(spark, "air-libsvm")
    valid, rejected, _ = labelled_points(read_table(spark, tables_dir, TABLE), width=width, keep=["sample_id"])
    out.write(rejected.select("sample_id", "reason", "line"), "quarantine")
    return valid.select("sample_id", "label", F.col("size").cast("int"), "indices", "values")


def scaler_stats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(feature_index, mean, std)`` over all valid rows."""
    return scaler_stats(points(spark, tables_dir), WIDTH).table(spark)


def standardized(spark: SparkSession, tables_dir: str, with_mean: bool = True, with_std: bool = True) -> DataFrame:
    """Every valid row centred and scaled; the raw features are replaced."""
    df = points(spark, tables_dir)
    stats = scaler_stats(df, WIDTH)
    scaled = df.withColumn("scaled", standardize(F.col("features"), stats, with_mean, with_std))
    return replace_features(scaled, "features", "scaled").select("sample_id", "label", "features")


def scaled_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale with statistics of all valid rows, fit on the training part,
    report held-out accuracy; the scaler statistics are written out."""
    out = JobOutputs(spark, "air-scaled-logistic")
    stats = scaler_stats(points(spark, tables_dir), WIDTH)
    out.write(stats.table(spark), "scaler")

    def scaled(part: Column) -> DataFrame:
        return points(spark, tables_dir, part).withColumn("features", standardize(F.col("features"), stats))

    train, test = labelled.train_and_test("sample_id", SEED, scaled)
    model = fit_logistic(train, max_iter=100)
    out.write(labelled.coefficients_df(spark, coefficient_rows(model, labelled.feature_names(WIDTH))), "coefficients")
    return binary_accuracy(score_logistic(model, test))


def feature_quantiles_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of each feature in one pass."""
    return feature_quantiles(points(spark, tables_dir), WIDTH, QUANTILES)


# Samples before this moment are the baseline that a model was trained on.
BASELINE_UNTIL = "2026-01-01 00:00:00+00:00"


def feature_drift_job(spark: SparkSession, tables_dir: str, until: str = BASELINE_UNTIL) -> DataFrame:
    """How far each feature has moved from the baseline, by month: ``(feature_index,
    month, n, distance)``.  A distance of 0 is no change and 1 is no overlap; it
    does not depend on the feature's unit."""
    is_new = F.col("sampled_at") >= F.lit(until).cast("timestamp")
    keep = ["sampled_at"]
    rows = labelled.points(spark, tables_dir, TABLE, WIDTH, keep).select(F.when(is_new, utc_month("sampled_at")).alias("month"), "features")
    return feature_drift(rows, "month", WIDTH).withColumnRenamed("period", "month")


# Reference SQL (DuckDB).
_POINTS = sql_parts.libsvm_points(TABLE, "sample_id", WIDTH)

SCALER_STATS_SQL = f"""WITH {_POINTS}
SELECT (j - 1)::INTEGER AS feature_index, avg(dense[j]) AS mean, coalesce(stddev_samp(dense[j]), 0.0) AS std
FROM points, range(1, {WIDTH + 1}) r(j) GROUP BY j"""

LIBSVM_PARSE_SQL = f"""WITH {sql_parts.libsvm_points(TABLE, "sample_id", None)},
w AS (SELECT max(list_max(idx)) AS width FROM points)
SELECT sample_id, label, w.width::INTEGER AS size, indices, vals AS "values" FROM points, w"""

FEATURE_DRIFT_SQL = f"""WITH {_POINTS.replace("sample_id", "sampled_at")},
v AS (
    SELECT CASE WHEN sampled_at >= TIMESTAMPTZ '{BASELINE_UNTIL}' THEN date_trunc('month', sampled_at AT TIME ZONE 'UTC')::DATE END AS month,
           (j - 1)::INTEGER AS feature_index, dense[j] AS x
    FROM (SELECT sampled_at::TIMESTAMPTZ AS sampled_at, dense FROM points), range(1, {WIDTH + 1}) r(j)
),
months AS (SELECT month, feature_index, count(*) AS n FROM v WHERE month IS NOT NULL GROUP BY ALL),
base AS (SELECT feature_index, count(*) AS n FROM v WHERE month IS NULL GROUP BY ALL),
cells AS (SELECT month, feature_index, x, count(*) AS c FROM v GROUP BY ALL),
grid AS (SELECT m.month, m.feature_index, m.n, xs.x FROM months m JOIN (SELECT DISTINCT feature_index, x FROM v) xs USING (feature_index)),
upto AS (
    SELECT g.month, g.feature_index, g.n,
           sum(coalesce(a.c, 0)) OVER w / g.n AS own, sum(coalesce(b.c, 0)) OVER w / base.n AS earlier
    FROM grid g JOIN base USING (feature_index)
    LEFT JOIN cells a ON a.month = g.month AND a.feature_index = g.feature_index AND a.x = g.x
    LEFT JOIN cells b ON b.month IS NULL AND b.feature_index = g.feature_index AND b.x = g.x
    WINDOW w AS (PARTITION BY g.month, g.feature_index ORDER BY g.x)
)
SELECT feature_index, month, any_value(n) AS n, max(abs(own - earlier)) AS distance FROM upto GROUP BY feature_index, month"""
