"""Jobs that refit, audit, compare or apply models, against plain versions that
loop over every row."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F
from tablelearn.operators.clustering import refine_centres, silhouettes
from tablelearn.plans import biopsy, car, cart, house, sensor, sms
from tablelearn.sources.centres import load_centres
from tablelearn.sources.tables import valid_rows


def row_hash(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def test_price_backtest_fits_each_quarter_on_earlier_rows(spark, tables):
    found = {r.quarter_start: r for r in house.price_backtest_job(spark, tables).collect()}
    rows = valid_rows(house.parsed(spark, tables)).select("listed_at", "features", "label").collect()
    quarter = np.array([dt.date(r.listed_at.year, (r.listed_at.month - 1) // 3 * 3 + 1, 1) for r in rows])
    x, y = np.array([[1, *r.features] for r in rows]), np.array([r.label for r in rows])
    assert sorted(found) == sorted(set(quarter))[1:]
    for start, r in found.items():
        earlier, own = quarter < start, quarter == start
        error = x[own] @ np.linalg.lstsq(x[earlier], y[earlier], rcond=None)[0] - y[own]
        assert (r.train_rows, r.n) == (earlier.sum(), own.sum())
        assert [r.mae, r.mse, r.bias] == pytest.approx([abs(error).mean(), (error**2).mean(), error.mean()], rel=1e-8)


def test_label_audit_equals_a_fit_per_fold(spark, small_tables):
    rows = [(r.msg_id, r.category, r.label, r.tokens, row_hash(1234, r.msg_id) % 5) for r in sms.messages(spark, small_tables).collect()]
    size, want = len({t for r in rows for t in r[3]}), {}
    for fold in range(5):
        counts, n = {0.0: Counter(), 1.0: Counter()}, Counter()
        for r in rows:
            if r[4] != fold:
                counts[r[2]].update(r[3])
                n[r[2]] += 1
        total = {c: sum(found.values()) for c, found in counts.items()}
        for r in (r for r in rows if r[4] == fold):
            scores = [
                math.log((n[c] + 1) / (sum(n.values()) + 2)) + sum(math.log((counts[c][t] + 1) / (total[c] + size)) for t in r[3])
                for c in (0.0, 1.0)
            ]
            if float(scores[1] > scores[0]) != r[2]:
                want[r[0]] = (r[1], r[2], pytest.approx(scores[1] - scores[0], abs=1e-8))
    assert want and {r.msg_id: tuple(r[1:]) for r in sms.label_audit_job(spark, small_tables).collect()} == want


def test_refreshed_model_continues_from_saved_centres(spark, tables):
    saved = spark.read.parquet(f"{tables}/saved_centres.parquet")
    start = np.array(load_centres(saved, "km-b"))
    points = np.array([r.features for r in sensor.points(spark, tables).collect()])
    centres = start
    for _ in range(20):
        own = ((points[:, None] - centres) ** 2).sum(-1).argmin(1)
        moved = np.array([points[own == k].mean(0) for k in range(len(centres))])
        still, centres = np.linalg.norm(moved - centres, axis=1).max() <= 1e-4, moved
        if still:
            break
    sizes = np.bincount(((points[:, None] - centres) ** 2).sum(-1).argmin(1))
    for r in sensor.refreshed_model(spark, tables).collect():
        assert [r.x, r.y, r.z] == pytest.approx(centres[r.cluster]) and r.size == sizes[r.cluster]
        assert r.shift == pytest.approx(np.linalg.norm(centres[r.cluster] - start[r.cluster]))
    assert np.array_equal(load_centres(saved, "km-b"), start)


def test_centre_without_points_stays(spark):
    rows = spark.createDataFrame([([0.0],), ([1.0],), ([5.0],)], "features array<double>")
    assert refine_centres(rows, [[0.0], [4.0], [90.0]]) == [[0.5], [5.0], [90.0]]
    assert refine_centres(rows.limit(0), [[0.0], [4.0]]) == [[0.0], [4.0]]


def all_pairs_silhouette(points, centres):
    own = ((points[:, None] - centres) ** 2).sum(-1).argmin(1)
    if len(set(own)) < 2:
        return None
    apart, scores = ((points[:, None] - points) ** 2).sum(-1), []
    for i, k in enumerate(own):
        mates = (own == k) & (np.arange(len(own)) != i)
        a, b = apart[i, mates].mean() if mates.any() else 0, min(apart[i, own == o].mean() for o in set(own) - {k})
        scores.append((b - a) / max(a, b) if mates.any() and max(a, b) else 0)
    return pytest.approx(np.mean(scores))


def test_silhouettes_equal_those_of_all_pairs(spark):
    random = np.random.default_rng(4)
    points = np.concatenate([random.normal(1000, 1, (40, 2)), random.normal(1004, 1, (25, 2)), [[1200, 1200]], [[1000, 1004]] * 3])
    rows = spark.createDataFrame([(p.tolist(),) for p in points], "features array<double>")
    models = {
        "two": [[1000, 1000], [1004, 1004]],
        "one alone": [[1000, 1000], [1004, 1004], [1200, 1200]],
        "one empty": [[0, 0], [1000, 1000], [1004, 1004]],
        "all in one": [[1000, 1000], [9000, 9000]],
    }
    models = {name: [list(map(float, c)) for c in centres] for name, centres in models.items()}
    found = {r.model: (r.k, r.n_points, r.silhouette) for r in silhouettes(rows, models).collect()}
    assert found == {name: (len(c), len(points), all_pairs_silhouette(points, np.array(c))) for name, c in models.items()}
    assert {r.silhouette for r in silhouettes(rows.limit(0), models).collect()} == {None}


def test_recommendations_equal_trying_every_rule(spark, small_tables):
    rules, bought, offers = {}, {}, {}
    for r in cart.store_rules(spark, small_tables).collect():
        rules.setdefault(r.store_code, []).append(r)
    for basket in cart.all_baskets(spark, small_tables).filter("customer_id is not null").collect():
        items = set(basket["items"])
        bought.setdefault(basket.customer_id, set()).update(items)
        for r in rules.get(basket.store_code, []):
            if set(r.antecedent) <= items:
                key = (basket.customer_id, r.consequent)
                offers[key] = max(r.confidence, offers.get(key, 0))
    want = {(customer, item): share for (customer, item), share in offers.items() if item not in bought[customer]}
    assert {(r.customer_id, r.item): r.confidence for r in cart.recommendations(spark, small_tables).collect()} == want


def impurity(counts, kind):
    shares = [c / sum(counts) for c in counts if c]
    return -sum(s * math.log2(s) for s in shares) if kind == "entropy" else 1 - sum(s * s for s in shares)


def grown(x, y, kind, depth):
    """A class, or (feature, threshold, left, right), split greedily."""
    counts, best = np.bincount(y, minlength=4), (1e-12, None)
    for f in range(x.shape[1] if depth else 0):
        values = np.unique(x[:, f])
        for threshold in (values[1:] + values[:-1]) / 2:
            left = x[:, f] <= threshold
            gain = impurity(counts, kind) - left.mean() * impurity(np.bincount(y[left]), kind) - (~left).mean() * impurity(np.bincount(y[~left]), kind)
            if gain > best[0] + 1e-12:
                best = (gain, (f, threshold))
    if best[1] is None:
        return int(counts.argmax())
    left = x[:, best[1][0]] <= best[1][1]
    return (*best[1], grown(x[left], y[left], kind, depth - 1), grown(x[~left], y[~left], kind, depth - 1))


def hits(tree, x, y):
    def predicted(row):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        return node

    return sum(predicted(row) == label for row, label in zip(x, y))


def test_tree_tuning_equals_greedy_trees_of_every_fold(spark, small_tables):
    rows = car.points(spark, small_tables).collect()
    x, y = np.array([r.features for r in rows]), np.array([int(r.label) for r in rows])
    h = np.array([row_hash(33, r.rating_id) for r in rows])
    train, fold = h < 3435973837, h % 5
    found = {(r.max_depth, r.impurity): r for r in car.tree_tuning_job(spark, small_tables).collect()}
    want = {}
    for depth, kind in found:
        right = 0
        for k in range(5):
            others, own = train & (fold != k), train & (fold == k)
            right += hits(grown(x[others], y[others], kind, depth), x[own], y[own])
        want[depth, kind] = right / train.sum()
    assert {setting: r.cv_accuracy for setting, r in found.items()} == pytest.approx(want)
    best = max(want, key=lambda s: (want[s], -s[0], s[1] == "entropy"))
    assert [s for s, r in found.items() if r.chosen] == [best] == [s for s, r in found.items() if r.test_accuracy is not None]
    tree = grown(x[train], y[train], best[1], best[0])
    assert found[best].test_accuracy == pytest.approx(hits(tree, x[~train], y[~train]) / (~train).sum())


def test_saved_regression_predicts_as_before_saving(spark, tables, scratch):
    path = f"{scratch}/model"
    found = {r.sample_id: r for r in biopsy.saved_linear_job(spark, tables, path).collect()}
    labelled = {r.sample_id: r for r in biopsy.rows(spark, tables).collect()}
    assert labelled.keys() <= found.keys() and all(found[k].label == r.label for k, r in labelled.items())
    train = [r for k, r in labelled.items() if row_hash(1, k) < 3435973837]
    weights = np.linalg.lstsq(np.array([r.features for r in train]), np.array([r.label for r in train]), rcond=None)[0]
    assert all(found[k].prediction == pytest.approx(weights @ r.features, abs=1e-9) for k, r in labelled.items())
    saved = LinearRegressionModel.load(path).coefficients
    assert all(found[k].prediction == pytest.approx(saved.dot(r.features), abs=1e-12) for k, r in labelled.items())
    with pytest.raises(Exception, match="already exists"):
        biopsy.saved_linear_job(spark, tables, path)


def test_samples_without_a_label_are_estimated(spark, scratch):
    numbers = "1 2 3 4 5 6 7 8"
    lines = [f"marker,{numbers}", f",{numbers}", f"1.5, {numbers} ", f"a,b,{numbers}", f"nan,{numbers}", numbers, f"2,{numbers} 9", "", None]
    lines += [f"{k},{' '.join(str((k * j) % 7 + j % 3) for j in range(3, 11))}" for k in range(40)]
    rows = spark.createDataFrame(list(enumerate(lines)), "sample_id bigint, line string").withColumn("lab_code", F.lit("L"))
    rows.write.parquet(f"{scratch}/biopsy_lines.parquet")
    labels = {r.sample_id: r.label for r in biopsy.saved_linear_job(spark, scratch).collect()}
    assert labels == {0: None, 1: None, 2: 1.5, 3: None, 4: None} | {k + 9: float(k) for k in range(40)}
