"""Find hard negatives: rows of other labels that an embedding ranks almost as
high as the anchor's own kind.

All anchors are compared with all rows, in blocks.  The anchors of a block form a
spanning tree of least edges.  A row's score with a child lies within the length
of the edge times the row's length of its score with the parent; so going down
the tree gives bounds for every score, and only rows whose bounds reach into the
wanted range are scored again.  Scores are exact inner products in fixed point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.llm.vectors import fixed_point, usable_vectors, widest
from tablelearn.workspace import materialize

ANCHORS_PER_BLOCK = 256
ROWS_PER_SLICE = 4096
MOST_PARTITIONS = 10_000


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """``(point, depth, length of the edge to its parent)``, parents first: the
    parent is the last point before it whose depth is one less."""
    parent, children = np.zeros(len(points), int), [[] for _ in points]
    apart = np.linalg.norm(points - points[0], axis=1)
    edges, apart[0] = apart.copy(), np.inf
    for _ in range(len(points) - 1):
        new = int(apart.argmin())
        edges[new], apart[new] = apart[new], np.inf
        children[parent[new]].append(new)
        distance = np.linalg.norm(points - points[new], axis=1)
        closer = (distance < apart) & (apart < np.inf)
        apart[closer], parent[closer] = distance[closer], new
    order, waiting = [], [(0, 0)]
    while waiting:
        point, depth = waiting.pop()
        order.append((point, depth, float(edges[point])))
        waiting += [(child, depth + 1) for child in children[point]]
    return order


def bounded_scores(
    anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(anchor, places, scores)`` for each anchor: the inner products with the
    rows that ``wanted(anchor, low, high)`` marks, given bounds of all scores."""
    largest = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * anchors.shape[1]
    kind = np.float64 if largest < 1 << 53 else object  # whole numbers up to there are exact
    lengths = np.linalg.norm(rows.astype(np.float64), axis=1) * (1 + 1e-9)
    exact, rows = anchors.astype(kind), rows.astype(kind)
    bounds: list[tuple[np.ndarray, np.ndarray]] = []
    for anchor, depth, edge in spanning_tree(anchors.astype(np.float64)):
        del bounds[depth:]
        if bounds:
            reach = edge * lengths + 1
            low, high = bounds[-1][0] - reach, bounds[-1][1] + reach
            marked = wanted(anchor, low, high)
        if not bounds or 2 * marked.sum() > len(rows):  # then all at once is faster
            low = high = rows @ exact[anchor]
            marked = wanted(anchor, low, high)
            places = np.flatnonzero(marked)
        else:
            places = np.flatnonzero(marked)
            low[places] = high[places] = rows[places] @ exact[anchor]
        bounds.append((low, high))
        yield anchor, places, low[places].astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, equal ones by smaller id."""
    if len(scores) > most:
        least = np.partition(scores, -most)[-most]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:most]]
    return np.lexsort((ids, -scores))


def _rows_of(column: pa.ListArray, k: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Ids, labels, vectors and whatever else each row of a packed list has."""
    ids, labels, vectors, *more = column[k].values.flatten()
    return ids.to_numpy(), labels.to_numpy(zero_copy_only=False), vectors.flatten().to_numpy().reshape(-1, width), more


def _compared(blocks: DataFrame, slices: DataFrame, count: int, width: int, find, result: str) -> DataFrame:
    """``find(anchors, rows)`` for every block of anchors and slice of rows."""
    schema = blocks.sparkSession.createDataFrame([], result).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = list(find(_rows_of(batch.column(0), k, width), _rows_of(batch.column(1), k, width)))
                columns = list(zip(*found)) or [()] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=schema.names)

    blocks = blocks.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))))
    slices = slices.repartition(min(count, MOST_PARTITIONS), "slice")
    return slices.join(blocks, "slice").select("anchors", "rows").mapInArrow(apply, schema)


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    from_percent: int = 50,
    to_percent: int = 95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  Each gets the first ``negatives`` rows of other labels whose
    score lies from ``from_percent`` to ``to_percent`` of its own, higher scores
    first and equal ones by smaller id.  Rows with a null id, label or vector, or
    with null or non-finite entries, take no part.  Ids are whole numbers.  Rows
    with the anchor's own id are never its positives.
    """
    rows = usable_vectors(table, vector_column)
    width = widest(rows, vector_column)
    rows = rows.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(label_column).alias("label"),
        fixed_point(vector_column, width).alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).filter("id is not null and label is not null")
    count = max(1, -(-rows.count() // ROWS_PER_SLICE))
    packed = F.collect_list(F.struct("id", "label", "x"))
    slices = rows.withColumn("slice", F.pmod(F.monotonically_increasing_id(), F.lit(count)))
    slices = materialize(slices.groupBy("slice").agg(packed.alias("rows")))

    # Anchors in the same orthant come into the same blocks: edges are short there.
    side = F.transform(F.slice("x", 1, 16), lambda c: c > 0)
    anchors = rows.filter("anchor").orderBy(side, "id").select("id", "label", "x")
    anchors = materialize(anchors.withColumn("block", F.floor(F.monotonically_increasing_id() / ANCHORS_PER_BLOCK)))

    def alike(own, others):
        (ids, labels, vectors, _), (other_ids, other_labels, rows, _) = own, others

        def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (other_labels == labels[k]) & (other_ids != ids[k])
            if same.sum() > positives:
                same &= high >= np.partition(low[same], -positives)[-positives]
            return same

        for k, places, scores in bounded_scores(vectors, rows, wanted):
            for at in _best(other_ids[places], scores, positives):
                yield ids[k], other_ids[places[at]], scores[at]

    blocks = anchors.groupBy("block").agg(packed.alias("anchors"))
    found = _compared(blocks, slices, count, width, alike, "id bigint, positive bigint, score bigint")
    first = Window.partitionBy("id").orderBy(F.desc("score"), "positive")
    found = found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= positives)
    found = found.groupBy("id").agg(F.collect_list(F.struct("positive", "score")).alias("positives"))

    def unlike(own, others):
        (ids, labels, vectors, more), (other_ids, other_labels, rows, _) = own, others
        pairs = [[(p["positive"], p["score"], -(-from_percent * p["score"] // 100), to_percent * p["score"] // 100) for p in x] for x in more[0].to_pylist()]
        least, most = [min(p[2] for p in x) for x in pairs], [max(p[3] for p in x) for x in pairs]

        def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (other_labels != labels[k]) & (high >= least[k]) & (low <= most[k])

        for k, places, scores in bounded_scores(vectors, rows, wanted):
            for positive, score, low, high in pairs[k]:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                for at in inside[_best(other_ids[places[inside]], scores[inside], negatives)]:
                    yield ids[k], positive, other_ids[places[at]], score, scores[at]

    blocks = anchors.join(found, "id").groupBy("block").agg(F.collect_list(F.struct("id", "label", "x", "positives")).alias("anchors"))
    result = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    found = _compared(blocks, slices, count, width, unlike, result)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
