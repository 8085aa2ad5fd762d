"""Least squares on all earlier rows, for every period at once.

The normal equations of a fit are sums over its rows, and those of the next fit
add one period's sums.  So one aggregate per period gives every model: nothing is
read again for later periods.  Columns are centred and scaled first, which leaves
the fits as they are but keeps the sums well conditioned.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.features import scaler_stats


@dataclass(frozen=True)
class PeriodFit:
    """The model for rows of ``period``, fitted on the ``train_rows`` before it.
    Its weights are None when those rows do not determine them."""

    period: date
    train_rows: int
    intercept: float | None
    weights: list[float] | None


def expanding_fits(
    rows: DataFrame, period: str, width: int, features_col: str = "features", label_col: str = "label"
) -> list[PeriodFit]:
    """One fit per period with rows, except the first, in order.

    The sums have one row per period and a column per pair of features, so the
    driver holds little however many rows there are.
    """
    both = rows.select(F.col(period).alias("period"), F.concat(features_col, F.array(F.col(label_col))).alias("v"))
    stats = scaler_stats(both, width + 1, "v")
    scale = [s or 1.0 for s in stats.std]
    columns = [F.lit(1.0)] + [(F.get("v", F.lit(j)) - F.lit(m)) / F.lit(s) for j, (m, s) in enumerate(zip(stats.mean, scale))]
    pairs = [(i, j) for i in range(width + 2) for j in range(i, width + 2)]
    terms = both.select("period", *(c.alias(f"z{i}") for i, c in enumerate(columns)))
    sums = terms.groupBy("period").agg(*(F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"s{i}_{j}") for i, j in pairs))

    fits, total = [], np.zeros((width + 2, width + 2))
    for row in sorted(sums.collect(), key=lambda r: r["period"]):
        n = round(total[0, 0])
        if n:
            fits.append(PeriodFit(row["period"], n, *_solved(total, stats.mean, scale)))
        for (i, j), value in zip(pairs, row[1:]):
            total[i, j] += value
            total[j, i] = total[i, j]
    return fits


def _solved(total: np.ndarray, mean: list[float], scale: list[float]) -> tuple[float | None, list[float] | None]:
    """Intercept and weights in the original units."""
    left, right = total[:-1, :-1], total[:-1, -1]
    if np.linalg.matrix_rank(left, tol=1e-11 * total[0, 0], hermitian=True) < len(left):
        return None, None
    found = np.linalg.solve(left, right) * scale[-1]
    weights = found[1:] / scale[:-1]
    return float(found[0] + mean[-1] - weights @ np.array(mean[:-1])), weights.tolist()
