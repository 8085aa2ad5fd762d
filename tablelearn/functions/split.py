"""Repeatable train/test assignment from a row key.

``DataFrame.randomSplit`` draws per partition, so the same rows land in
different parts when the input is partitioned differently.  Hashing the
key instead makes each row's part a pure function of (seed, key): adding
rows, reordering or repartitioning never moves a row.

The hash is the first 8 hex digits of ``md5("<seed>:<key>")`` read as an
unsigned 32-bit number; a row trains when it is below
``ceil(train_weight * 2**32)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_hash(key, seed: int) -> Column:
    """Unsigned 32-bit hash of ``"<seed>:<key>"`` as a bigint column."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def train_cut(train_weight: float) -> int:
    """Hash values below this number train."""
    if not 0.0 < train_weight < 1.0:
        raise ValueError("train_weight must lie strictly between 0 and 1")
    return math.ceil(train_weight * 2**32)


def is_train(key, seed: int, train_weight: float = 0.8) -> Column:
    return split_hash(key, seed) < F.lit(train_cut(train_weight))


def fold_number(key, seed: int, folds: int) -> Column:
    """Each row's fold for cross-validation, from 0, by the same hash."""
    return (split_hash(key, seed) % folds).cast("int")


def split_name(key, seed: int, train_weight: float = 0.8) -> Column:
    """``'train'`` or ``'test'`` for each row."""
    return F.when(is_train(key, seed, train_weight), "train").otherwise("test")


def keyed_split(df: DataFrame, key: str, seed: int, train_weight: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint (train, test) parts by hashing ``key``.

    Both parts are plain filters over the same plan, so no shuffle happens.
    Split raw rows rather than parsed ones: filters stay above a parse.
    """
    flag = is_train(key, seed, train_weight)
    return df.filter(flag), df.filter(~flag)
