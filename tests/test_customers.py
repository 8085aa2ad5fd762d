"""Customer jobs against plain versions that loop over every cart."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from tablelearn.plans import cart, customers
from tablelearn.sources.baskets import latest_versions

DAY = dt.timedelta(days=1)


def test_forecast_learns_from_the_quarter_before(spark, tables):
    visits = {}
    for r in latest_versions(cart.carts(spark, tables)).filter("customer_id is not null").collect():
        visits.setdefault(r.customer_id, []).append(r.checkout_ts)

    def rows(start, end):
        for customer, times in visits.items():
            before = [t for t in times if t < start]
            if before:
                yield customer, len(before), (start - max(before)) / DAY, any(start <= t < end for t in times)

    fit = np.array([r[1:] for r in rows(dt.datetime(2026, 1, 1), dt.datetime(2026, 4, 1))], float)
    x, y = np.column_stack([np.ones(len(fit)), fit[:, :2]]), fit[:, 2]
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y))
    found = {r.customer_id: r for r in customers.return_forecast(spark, tables).collect()}
    want = list(rows(dt.datetime(2026, 4, 1), dt.datetime(2026, 7, 1)))
    assert len(found) == len(want)
    for customer, n, days, returned in want:
        r = found[customer]
        assert (r.visits, r.returned) == (n, returned) and r.days_since == pytest.approx(days)
        assert r.probability == pytest.approx(1 / (1 + math.exp(-(w @ [1, n, days]))), abs=1e-5)


def test_segments_hold_the_nearest_customers(spark, tables, scratch):
    rows = customers.segmentation(spark, tables, f"{scratch}/segments").collect()
    baskets = cart.all_baskets(spark, tables).collect()
    last = max(b.checkout_ts for b in baskets)
    known = {}
    for b in (b for b in baskets if b.customer_id is not None):
        known.setdefault(b.customer_id, []).append(b)
    assert len(rows) == len(known)
    for r in rows:
        own = known[r.customer_id]
        assert r.visits == len(own) and r.mean_items == pytest.approx(np.mean([len(b["items"]) for b in own]))
        assert r.days_idle == pytest.approx((last - max(b.checkout_ts for b in own)) / DAY)
    x = np.array([(math.log(r.visits), math.log(r.mean_items), r.days_idle) for r in rows])
    x, segment = (x - x.mean(0)) / x.std(0, ddof=1), np.array([r.segment for r in rows])
    means = np.array([x[segment == k].mean(0) for k in range(3)])
    assert (((x[:, None] - means) ** 2).sum(-1).argmin(1) == segment).mean() >= 0.95
    with pytest.raises(Exception, match="already exists"):
        customers.segmentation(spark, tables, f"{scratch}/segments")


def test_sequences_over_visits(spark, scratch):
    at = [dt.datetime(2026, 3, day, 9) for day in range(1, 6)]
    # Made-up carts: per customer, (visit, items); baskets of one moment are one visit.
    bought = {1: [(0, "a,b"), (1, "c"), (3, "a")], 2: [(0, "b"), (0, "a"), (2, "d"), (4, "c,a,,c")], 3: [(1, "c"), (2, "a,b")], 4: [(0, "a"), (1, "")], None: [(0, "e")]}
    rows = [(customer, visit, line) for customer, own in bought.items() for visit, line in own]
    rows = [(k, "S", customer, at[visit], at[visit], line) for k, (customer, visit, line) in enumerate(rows)]
    spark.createDataFrame(rows, cart.CART_SCHEMA).write.parquet(f"{scratch}/cart_lines.parquet")
    found = {tuple(map(tuple, r.sequence)): r.freq for r in customers.purchase_sequences(spark, scratch, 0.5).collect()}

    histories = []
    for customer in (1, 2, 3, 4):
        visits = {}
        for visit, line in bought[customer]:
            visits.setdefault(visit, set()).update(filter(None, line.split(",")))
        histories.append([visits[v] for v in sorted(visits) if visits[v]])
    sets = [s for n in (1, 2, 3, 4) for s in combinations("abcd", n)]

    def supports(history, sequence):
        visits = iter(history)
        return all(any(set(s) <= visit for visit in visits) for s in sequence)

    want, longer = {}, [(s,) for s in sets]
    while longer:
        counts = {q: sum(supports(h, q) for h in histories) for q in longer}
        kept = {q: n for q, n in counts.items() if n >= 2}
        want |= kept
        longer = [(*q, s) for q in kept for s in sets]
    assert found == want
