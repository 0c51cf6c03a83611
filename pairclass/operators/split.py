"""Train/test splits.

The keyed split assigns a row by a seeded hash of its key: the same row lands
on the same side however the data is partitioned or ordered, and the split is
a filter on a computed column, so it adds no shuffle or sort. Spark's
``randomSplit`` is kept for tables without a key; it sorts each partition and
depends on the partitioning even when seeded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairclass.functions.keys import split_fraction


def keyed_split(df: DataFrame, key: str, train_share: float = 0.6, seed: int = 1234,
                u_col: str = "u") -> DataFrame:
    """Add ``u`` in [0, 1) and ``side`` ('train' when u < train_share, else 'test')."""
    u = F.col(u_col) if u_col in df.columns else split_fraction(key, seed)
    with_u = df.withColumn(u_col, u)
    return with_u.withColumn("side", F.when(F.col(u_col) < train_share, "train").otherwise("test"))


def train_test(df: DataFrame, train_share: float, key: str | None = None, seed: int | None = 1234,
               u_col: str = "u") -> tuple[DataFrame, DataFrame]:
    """Split into (train, test): by key hash when ``key`` is given, else randomly."""
    if key is None and u_col not in df.columns:
        train, test = df.randomSplit([train_share, 1.0 - train_share], seed)
        return train, test
    u = F.col(u_col) if u_col in df.columns else split_fraction(key, seed if seed is not None else 1234)
    return df.where(u < train_share), df.where(u >= train_share)


def weighted_split(df: DataFrame, weights: Sequence[float], key: str, seed: int = 1234) -> list[DataFrame]:
    """Split into len(weights) disjoint parts by cumulative normalised weight."""
    total = float(sum(weights))
    u = split_fraction(key, seed)
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = 1.0 if i == len(weights) - 1 else lo + w / total
        parts.append(df.where((u >= lo) & (u < hi)))
        lo = hi
    return parts
