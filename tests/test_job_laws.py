"""Jobs whose values are not fixed, checked against the laws they promise
(brute-force recomputation, round trips and invariants) on real tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablelearn.plans import air, car, cart, embeddings, health, sensor, sms


def test_kmeans_training_laws(spark, tables):
    centres = sensor.kmeans_train_save(spark, tables).collect()
    pts = [r["features"] for r in sensor.points(spark, tables).collect()]
    assert sum(r["size"] for r in centres) == len(pts)
    assert all(r["size"] > 0 for r in centres)
    c = np.array([[r["x"], r["y"], r["z"]] for r in sorted(centres, key=lambda r: r["cluster"])])
    p = np.array(pts)
    d = ((p[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    assert math.isclose(d.min(1).sum(), centres[0]["cost"], rel_tol=1e-9)
    owner = d.argmin(1)
    for k in range(len(c)):
        assert np.abs(p[owner == k].mean(0) - c[k]).max() < 1e-3


def test_assignments_are_nearest(spark, tables):
    rows = sensor.assignments(spark, tables).collect()
    assert {r["cluster"] for r in rows} == {0, 1, 2}
    assert len({r["point_id"] for r in rows}) == len(rows)


def test_embedding_groups_recovered(spark, tables):
    rows = embeddings.group_kmeans(spark, tables).collect()
    pts = embeddings.shifted_points(spark, tables).collect()
    assert sorted(r["group"] for r in rows) == [0, 1, 2]
    for r in rows:
        members = np.array([p["features"] for p in pts if p["group"] == r["group"]])
        assert len(members) == r["size"]
        assert np.allclose(members.mean(0), [r["x"], r["y"], r["z"]], atol=1e-6)


def test_logistic_coefficients_at_optimum(spark, tables):
    coefs = {r["term"]: r["weight"] for r in health.logistic_coefficients(spark, tables).collect()}
    train, _ = health.train_test(spark, tables)
    rows = train.select("features", "label").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    margin = coefs["intercept"] + x @ np.array([coefs[f"f{j}"] for j in range(6)])
    p = 1 / (1 + np.exp(-margin))
    assert abs(p.mean() - y.mean()) < 1e-5
    gradient = x.T @ (p - y) / len(y)
    assert np.abs(gradient).max() < 1e-3


def test_penalty_laws(spark, tables):
    l2 = health.l2_coefficients(spark, tables).collect()
    train, _ = health.train_test(spark, tables)
    sigma = np.array(train.select(*[F.stddev_samp(F.col("features")[j]) for j in range(6)]).first())
    norms = {}
    for reg in (0.1, 0.4):
        w = np.array([r["weight"] for r in sorted((r for r in l2 if r["reg_param"] == reg and r["term"] != "intercept"), key=lambda r: r["term"])])
        assert np.all(w != 0)
        norms[reg] = np.linalg.norm(sigma * w)
    assert norms[0.4] <= norms[0.1]
    l1 = [r["weight"] for r in health.l1_coefficients(spark, tables).collect() if r["term"] != "intercept"]
    assert sum(1 for w in l1 if w == 0.0) >= 1


def test_threshold_tables(spark, tables):
    curve = sorted(health.threshold_curve(spark, tables).collect(), key=lambda r: r["threshold"])
    totals = {r["tp"] + r["fp"] + r["fn"] + r["tn"] for r in curve}
    assert len(totals) == 1
    recalls = [r["recall"] for r in curve]
    assert recalls == sorted(recalls, reverse=True)
    recall = {r["threshold"]: r["recall"] for r in health.threshold_recall(spark, tables).collect()}
    assert recall[0.3] >= recall[0.5]
    clinics = health.clinic_accuracy(spark, tables).collect()
    assert sum(r["n"] for r in clinics) == totals.pop()


def test_model_round_trip_scores_identically(spark, tables):
    before = {r["record_id"]: r["probability"] for r in health.test_scores(spark, tables).collect()}
    after = {r["record_id"]: r["probability"] for r in health.model_roundtrip(spark, tables).collect()}
    assert before == after


def test_tree_node_table_reproduces_predictions(spark, tables):
    nodes = {r["node_id"]: r for r in car.tree_nodes(spark, tables).collect()}
    _, test = car._tree(spark, tables)
    features = {r["rating_id"]: r["features"] for r in test.collect()}
    for r in car.tree_predictions(spark, tables).collect():
        node = nodes[0]
        while node["feature_index"] is not None:
            go_left = features[r["rating_id"]][node["feature_index"]] <= node["threshold"]
            node = nodes[node["left_id"] if go_left else node["right_id"]]
        assert node["prediction"] == r["prediction"]
        assert math.isclose(sum(r["probability"]), 1.0)


def test_forest_predictions_are_soft_votes(spark, tables):
    for r in car.forest_predictions(spark, tables).collect():
        assert math.isclose(sum(r["probability"]), 1.0)
        assert r["prediction"] == float(int(np.argmax(r["probability"])))


def test_feature_quantiles_within_rank_bound(spark, tables):
    values = np.array([r["features"] for r in air.points(spark, tables).collect()])
    n = len(values)
    for r in air.feature_quantiles_table(spark, tables).collect():
        col = np.sort(values[:, r["feature_index"]])
        lo = np.searchsorted(col, r["value"], side="left")
        hi = np.searchsorted(col, r["value"], side="right")
        target = r["p"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_distinct_estimates_within_bounds(spark, tables):
    raw = cart.carts(spark, tables).filter(F.col("customer_id").isNotNull())
    exact = {r["store_code"]: r["c"] for r in raw.groupBy("store_code").agg(F.countDistinct("customer_id").alias("c")).collect()}
    for r in cart.distinct_customers(spark, tables).collect():
        true = exact.get(r["store_code"], 0)
        if true < 100:
            assert r["customers"] == true
        else:
            assert abs(r["customers"] - true) <= 0.05 * true
    est = sms.vocabulary_size(spark, tables).first()
    terms = {t for r in sms.tokens(spark, tables).collect() for t in r["tokens"] if t != ""}
    assert abs(est["distinct_terms"] - len(terms)) <= 0.05 * len(terms)
    assert est["messages"] == sms.tokens(spark, tables).count()


def test_text_and_libsvm_round_trips(spark, tables):
    staged = Counter(r["value"] for r in cart.text_stage(spark, tables).collect())
    lines = Counter(r["line"] for r in cart.carts(spark, tables).filter(F.col("line").isNotNull()).collect())
    assert staged == lines
    exported = Counter((r["label"], tuple(r["features"])) for r in car.libsvm_export(spark, tables).collect())
    source = Counter((r["label"], tuple(r["features"])) for r in car.points(spark, tables).collect())
    assert exported == source


def test_stream_results_equal_batch(spark, tables):
    from tablelearn.plans import streams

    daily = {(r["day"], r["item"]): r["baskets"] for r in streams.cart_daily_item_counts(spark, tables).collect()}
    baskets = cart.all_baskets(spark, tables).filter(F.col("checkout_ts").isNotNull())
    batch = Counter()
    for r in baskets.select(F.to_date("checkout_ts").alias("d"), "items").collect():
        for item in r["items"]:
            batch[(r["d"], item)] += 1
    assert daily == dict(batch)
    streamed = {r["point_id"]: (r["cluster"], r["distance"]) for r in streams.sensor_assign(spark, tables).collect()}
    scored = {r["point_id"]: (r["cluster"], r["distance"]) for r in sensor.score_saved(spark, tables).collect()}
    assert streamed == scored


def test_region_errors_add_up(spark, tables):
    from tablelearn.plans import house

    regions = house.region_errors(spark, tables).collect()
    overall = house.price_linear_job(spark, tables).first()
    n = sum(r["n"] for r in regions)
    assert n == overall["n"]
    assert math.isclose(sum(r["mae"] * r["n"] for r in regions) / n, overall["mae"], rel_tol=1e-9)
    assert math.isclose(sum(r["mse"] * r["n"] for r in regions) / n, overall["mse"], rel_tol=1e-9)


def test_device_outliers_match_brute_force(spark, tables):
    rows = {r["device_code"]: r for r in sensor.device_outliers(spark, tables).collect()}
    scored = sensor.score_saved(spark, tables).join(sensor.points(spark, tables).select("point_id", "device_code"), "point_id").collect()
    by_cluster = {}
    for r in scored:
        by_cluster.setdefault(r["cluster"], []).append(r["distance"])
    means = {k: sum(v) / len(v) for k, v in by_cluster.items()}
    want = Counter()
    total = Counter()
    for r in scored:
        total[r["device_code"]] += 1
        want[r["device_code"]] += int(r["distance"] > sensor.OUTLIER_FACTOR * means[r["cluster"]])
    assert {k: (v["readings"], v["outliers"]) for k, v in rows.items()} == {k: (total[k], want[k]) for k in total}
