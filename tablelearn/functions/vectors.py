"""Dense and sparse vectors as column expressions.

Inside expressions a dense vector is ``array<double>`` and a sparse one is
the triple ``size``, ``indices`` (zero-based, ascending) and ``values``.
Estimators take Spark ML's vector type, built by :func:`to_vector` (dense)
or :func:`sparse_vector`; :func:`vector_values` reads either back.  None of
these call Python, so plans keep whole-stage code generation.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Widest vector whose dense form is built position by position.
UNROLL_WIDTH = 256


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dense_from_sparse(size, indices, values) -> Column:
    """Fill implicit zeros: ``array<double>`` of length ``size``.

    ``size`` may be an int or a column.  For a known width up to
    :data:`UNROLL_WIDTH` each position is its own lookup, so the lookup map
    is built once per row; wider or variable sizes use a lambda over the
    positions.
    """
    lookup = F.map_from_arrays(_as_col(indices), _as_col(values))
    if isinstance(size, int) and size <= UNROLL_WIDTH:
        return F.array(*[F.coalesce(F.try_element_at(lookup, F.lit(j)), F.lit(0.0)) for j in range(size)])
    size_col = F.lit(size) if isinstance(size, int) else _as_col(size)
    return F.transform(
        F.sequence(F.lit(0), size_col - 1),
        lambda j: F.coalesce(F.try_element_at(lookup, j), F.lit(0.0)),
    )


def sparse_indices(dense) -> Column:
    """Zero-based positions of the non-zero entries (``-0.0`` counts as 0)."""
    dense = _as_col(dense)
    positions = F.transform(dense, lambda x, i: F.when(x != 0.0, i))
    return F.filter(positions, lambda i: i.isNotNull())


def sparse_values(dense) -> Column:
    """The non-zero entries of a dense array, in order."""
    return F.filter(_as_col(dense), lambda x: x != 0.0)


def sparse_from_dense(dense) -> dict[str, Column]:
    """``size``, ``indices`` and ``values`` columns for a dense array."""
    dense = _as_col(dense)
    return {
        "size": F.size(dense).cast("int"),
        "indices": sparse_indices(dense),
        "values": sparse_values(dense),
    }


def to_vector(dense) -> Column:
    """A dense ML vector from ``array<double>``."""
    return array_to_vector(_as_col(dense))


def vector_values(vector) -> Column:
    """``array<double>`` from an ML vector, dense or sparse."""
    return vector_to_array(_as_col(vector))


_VECTOR_HOLDER = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vector(size, indices, values) -> Column:
    """A sparse ML vector from its parts, without a Python UDF.

    The vector type serialises as a struct ``(type, size, indices,
    values)``; going through its JSON form lets ``from_json`` build the
    user-defined type on the JVM side.
    """
    size_col = F.lit(size) if isinstance(size, int) else _as_col(size)
    as_json = F.to_json(
        F.struct(
            F.struct(
                F.lit(0).cast("byte").alias("type"),
                size_col.cast("int").alias("size"),
                _as_col(indices).cast("array<int>").alias("indices"),
                _as_col(values).cast("array<double>").alias("values"),
            ).alias("v")
        )
    )
    return F.from_json(as_json, _VECTOR_HOLDER).getField("v")


def dense_to_sparse_vector(dense) -> Column:
    """Drop zeros from a dense array, keep its width, as an ML vector."""
    parts = sparse_from_dense(dense)
    return sparse_vector(parts["size"], parts["indices"], parts["values"])


def derived_difference(dense, i: int = 0, j: int = 1) -> Column:
    """``(x_i, x_j, x_i - x_j)``; any further features are dropped."""
    dense = _as_col(dense)
    a, b = dense.getItem(i), dense.getItem(j)
    return F.array(a, b, a - b)


def derived_products(dense, pairs: list[tuple[int, int]] | None = None) -> Column:
    """Append pairwise products ``x_i * x_j`` (default ``x0 * x1``).

    Unlike a polynomial expansion, no squares are added.
    """
    dense = _as_col(dense)
    pairs = pairs or [(0, 1)]
    products = [dense.getItem(i) * dense.getItem(j) for i, j in pairs]
    return F.concat(dense, F.array(*products))
