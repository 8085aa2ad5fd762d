"""Queries agree with their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pytest

from tablelearn.plans import air, biopsy, cart, documents, health, house, landing, orders, plane, quarantine, sensor, sms

CASES = [
    (health.dense_features, health.DENSE_FEATURES_SQL),
    (health.keyed_train_test_split, health.KEYED_SPLIT_SQL),
    (health.libsvm_load, health.LIBSVM_LOAD_SQL),
    (plane.difference_features, plane.DIFFERENCE_FEATURES_SQL),
    (plane.product_features, plane.PRODUCT_FEATURES_SQL),
    (air.scaler_stats_table, air.SCALER_STATS_SQL),
    (air.libsvm_parse, air.LIBSVM_PARSE_SQL),
    (house.csv_parse, house.CSV_PARSE_SQL),
    (house.sparse_features, house.SPARSE_FEATURES_SQL),
    (biopsy.line_parse, biopsy.LINE_PARSE_SQL),
    (sensor.point_parse, sensor.POINT_PARSE_SQL),
    (sensor.saved_models, sensor.SAVED_MODELS_SQL),
    (sensor.saved_model_costs, sensor.SAVED_MODEL_COSTS_SQL),
    (sensor.score_saved, sensor.SCORE_SAVED_SQL),
    (sms.line_parse, sms.LINE_PARSE_SQL),
    (sms.labels, sms.LABELS_SQL),
    (sms.tokens, sms.TOKENS_SQL),
    (sms.report_vocabulary, sms.VOCABULARY_SQL),
    (sms.term_count_vectors, sms.COUNT_VECTORS_SQL),
    (sms.bayes_parameters, sms.BAYES_PARAMETERS_SQL),
    (sms.test_predictions, sms.TEST_PREDICTIONS_SQL),
    (sms.confusion, sms.CONFUSION_SQL),
    (sms.naive_bayes_job, sms.NAIVE_BAYES_JOB_SQL),
    (documents.language_bayes, documents.LANGUAGE_BAYES_SQL),
    (documents.keywords_job, documents.KEYWORDS_SQL),
    (air.feature_drift_job, air.FEATURE_DRIFT_SQL),
    (cart.basket_parse, cart.BASKET_PARSE_SQL),
    (cart.latest, cart.LATEST_SQL),
    (cart.store_support, cart.STORE_SUPPORT_SQL),
    (cart.item_support, cart.ITEM_SUPPORT_SQL),
    (cart.frequent, cart.FREQUENT_SQL),
    (landing.landing_profile, landing.PROFILE_SQL),
    (orders.revenue_linear, orders.REVENUE_LINEAR_SQL),
    (quarantine.libsvm_rejects, quarantine.LIBSVM_REJECTS_SQL),
    (quarantine.delimited_rejects, quarantine.DELIMITED_REJECTS_SQL),
]


def normal(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return float(f"{v:.9g}") if math.isfinite(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def run_duckdb(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__module__.rsplit(".", 1)[-1] + "." + f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql(spark, tables, query, sql):
    df = query(spark, tables)
    got = sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)
    cols, rows = run_duckdb(tables, sql)
    assert cols == df.columns
    want = sorted((tuple(normal(v) for v in r) for r in rows), key=repr)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, bad[:3]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__module__.rsplit(".", 1)[-1] + "." + f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, data_dir, query, sql):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    test_query_matches_reference_sql(spark, odd, query, sql)
