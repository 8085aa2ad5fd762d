"""Whiten embeddings: project them on their leading components, all of variance 1.

Entries are taken in fixed point, so that sums and products over any number of
vectors are exact whatever the order of tasks.  The covariance of all different
vectors is model-sized; its leading eigenvalues are found by slicing the spectrum.
The matrix minus a shift, factored into L D L', has as many negative pivots as
there are eigenvalues below the shift.  Such counts isolate each eigenvalue in an
interval of its own, Rayleigh quotient iteration finds it there, and two more
counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.vectors import fixed_point, usable_vectors, widest
from tablelearn.workspace import new_folder

_BUNCH_PARLETT = (1 + 17**0.5) / 8  # least pivot on the diagonal, as a share of the largest entry


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are smaller than ``shift``."""
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.diag(rest)
        apart = np.abs(rest - np.diag(diagonal))
        one, two = int(np.abs(diagonal).argmax()), divmod(int(apart.argmax()), len(rest))
        if abs(diagonal[one]) >= _BUNCH_PARLETT * apart[two]:
            if diagonal[one] == 0:
                break
            pivot = [one]
            negative += int(diagonal[one] < 0)
        else:  # such a block always has one eigenvalue of each sign
            pivot = list(two)
            negative += 1
        block, side = rest[np.ix_(pivot, pivot)], np.delete(rest[pivot], pivot, 1)
        rest = np.delete(np.delete(rest, pivot, 0), pivot, 1) - side.T @ np.linalg.solve(block, side)
    return negative


def _rayleigh(matrix: np.ndarray, start: np.ndarray, shift: float, found: list[np.ndarray], size: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, orthogonal to ``found``."""
    vector, best = start, np.inf
    for k in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + size * 1e-15) * np.eye(len(matrix)), vector)
        for _ in range(2):
            for other in found:
                vector = vector - other * (other @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if k > 2 and error >= best / 2 and best < 1e-12 * size:
            break
        best = min(best, error)
        if k:  # the first step keeps the given shift, to turn towards it
            shift = value
    return value, vector


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues of a covariance matrix, falling,
    and their unit vectors as rows.  Those that are zero to double precision are
    left out; equal ones get any orthogonal vectors of their space."""
    width = len(matrix)
    size = float(np.abs(matrix).sum(1).max(initial=0)) * (1 + 1e-12)  # no eigenvalue is larger
    counts: dict[float, int] = {}

    def from_(shift: float) -> int:
        if shift not in counts:
            counts[shift] = width - eigenvalues_below(matrix, shift)
        return counts[shift]

    values: list[float] = []
    vectors: list[np.ndarray] = []
    least = size * 1e-13
    random = np.random.default_rng(5)
    while len(values) < min(most, width) and size > 0 and from_(least) > len(values):
        number = len(values)
        low = max((s for s in counts if counts[s] > number), default=least)
        high = min((s for s in counts if counts[s] <= number and s > low), default=size)
        while True:
            isolated = from_(low) == number + 1 and from_(high) == number
            if isolated or high - low <= least:
                value, vector = _rayleigh(matrix, random.standard_normal(width), (low + high) / 2, vectors, size)
                if from_(value - least) > number >= from_(value + least):
                    break
                if high - low <= least / 16:
                    raise ArithmeticError("an eigenvalue could not be certified")
            middle = (low + high) / 2
            low, high = (middle, high) if from_(middle) > number else (low, middle)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, width)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers, without rounding, as Python numbers."""
    largest = int(np.abs(rows).max(initial=0))
    kind = np.float64 if largest**2 * len(rows) < 1 << 53 else object
    products = rows.astype(kind).T @ rows.astype(kind)
    return (products.astype(np.int64) if kind is np.float64 else products).astype(object)


def _summed(vectors: DataFrame, width: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``terms`` of their rows, which is a matrix of
    whole numbers: exact, and added up in each task first."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = terms(batch.column(0).flatten().to_numpy().reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape)
            sums = pa.array([Decimal(int(v)) for v in total.flat], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), sums], names=["i", "j", "total"])

    sums = vectors.mapInArrow(apply, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    shape = [max((r[k] for r in sums), default=-1) + 1 for k in (0, 1)]
    result = np.zeros(shape, object)
    for i, j, total in sums:
        result[i, j] = int(total)
    return result


@dataclass
class Whitening:
    """``n`` different vectors with the given ``sums``; unit ``components`` and
    their ``variances``, and the share of all variance that each explains."""

    width: int
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly."""
        largest = max(int(np.abs(rows).max(initial=0)) * self.n, max(map(abs, self.sums), default=0)) * 2
        kind = np.int64 if largest**2 * max(self.width, 1) < 1 << 63 else object
        return rows.astype(kind) * self.n - np.array(self.sums, kind)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Each row on each component, divided by the standard deviation there."""
        return (self.centred(rows) / self.n).astype(np.float64) @ self.components.T / np.sqrt(self.variances)


def fit(table: DataFrame, components: int = 4, column: str = "embedding") -> Whitening:
    """Learn the whitening of the different vectors in ``table``; copies count
    once.  Vectors that are null or hold null or non-finite entries are left out.
    There are fewer components where the vectors vary in fewer directions, and
    none for an empty table."""
    rows = usable_vectors(table, column)
    width = widest(rows, column)
    path = new_folder(table.sparkSession, "different-vectors")
    rows.select(fixed_point(column, width).alias("x")).distinct().write.parquet(path)
    vectors = table.sparkSession.read.parquet(path)
    n = vectors.count()
    if not n or not width:
        return Whitening(width, n, [0] * width, np.empty((0, width)), np.empty(0), np.empty(0))
    sums = [int(s) for s in _summed(vectors, width, lambda x: x.astype(object).sum(0, keepdims=True))[0]]

    # Products of small numbers: the mean is taken off first, to the next whole number, and the rest of it after.
    near = [round(s / n) for s in sums]
    products = _summed(vectors, width, lambda x: exact_products(x - np.array(near)))
    rest = np.array([s - n * m for s, m in zip(sums, near)], object)
    covariance = ((n * products - np.outer(rest, rest)) / n**2).astype(np.float64)
    variances, directions = leading_components(covariance, components)
    found = Whitening(width, n, sums, directions, variances, variances / max(np.trace(covariance), 1e-300))
    if len(variances):
        found.identity_error = _identity_error(vectors, found)
    return found


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs
    from the identity, measured on all of them."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = model.project(batch.column(0).flatten().to_numpy().reshape(-1, model.width))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], names=names)

    names = [f"w{k}" for k in range(len(model.variances))]
    rows = vectors.mapInArrow(apply, ", ".join(f"{c} double" for c in names))
    pairs = [(a, b) for a in names for b in names if a <= b]
    found = rows.agg(*(F.covar_pop(a, b) for a, b in pairs)).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))


def whiten(table: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for
    every vector that :func:`fit` would use and every component, from 1.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum)**2``, null
    where it needs more than 64 bits.  Dimensions past those of the model are
    left out.
    """
    width, spare = model.width, 1 << 63
    rows = usable_vectors(table, column).select(F.col(id_column).alias("id"), fixed_point(column, width).alias("x"))
    count = len(model.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            vectors = batch.column(1).flatten().to_numpy().reshape(-1, width)
            deviation = (model.centred(vectors) ** 2).sum(1)
            deviation = pa.array([int(d) if d < spare else None for d in deviation], pa.int64())
            each = pa.array(np.repeat(np.arange(batch.num_rows), count))
            columns = [
                batch.column(0).take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(each), model.n)),
                deviation.take(each),
                pa.array(model.project(vectors).ravel()),
                pa.array(np.tile(model.explained, batch.num_rows)),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"`{id_column}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    names = [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.mapInArrow(apply, schema)
