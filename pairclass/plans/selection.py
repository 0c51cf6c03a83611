"""Choosing the fields a classifier should keep, by what each adds to those chosen before."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairclass.fields import LABEL, PAIR_KEY
from pairclass.operators.current import current_pairs
from pairclass.operators.distributions import with_parts
from pairclass.plans.delivery import type_fields
from pairclass.session import materialize
from pairclass.sources import tables
from pairclass.sources.header import load_fields


def joint_counts(groups: DataFrame, columns: Sequence[str], sizes: Sequence[int]) -> np.ndarray:
    """How many rows hold each pair of values of any two columns, as one square matrix.

    Column i holds whole numbers from 0 to ``sizes[i]`` - 1. Each task writes its rows as indicators, one for each column
    and value, and multiplies them with themselves; only the matrix leaves it.
    """
    starts, width = np.cumsum([0, *sizes[:-1]]), int(sum(sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((width, width))
        for batch in batches:
            rows = np.zeros((batch.num_rows, width))
            for start, column in zip(starts, batch.columns):
                rows[np.arange(batch.num_rows), start + column.to_numpy()] = 1
            counts += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"counts": pa.array([counts.ravel().astype(np.int64).tolist()], pa.list_(pa.int64()))})

    cells = groups.select(*columns).mapInArrow(run, "counts array<long>").select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n"))
    # as many numbers as pairs of groups, whatever the number of rows
    found = np.zeros(width * width)
    for r in cells.collect():
        found[r["pos"]] = r["n"]
    return found.reshape(width, width)


def shared_information(joint: np.ndarray) -> float:
    """Mutual information, in natural units, of the two variables of a table of counts."""
    if not joint.sum():
        return 0.0
    p = joint / joint.sum()
    independent = p.sum(1, keepdims=True) * p.sum(0, keepdims=True)
    return float((p[p > 0] * np.log(p[p > 0] / independent[p > 0])).sum())


def rank_features(counts: np.ndarray, sizes: Sequence[int], tie: float = 1e-9) -> list[tuple[int, float, float]]:
    """Features by what they tell about the label, the last variable, less what those before them tell about them.

    Returns each feature's place in the table, its relevance and its redundancy, the best first.
    """
    edges = np.cumsum([0, *sizes])
    block = lambda i, j: counts[edges[i]:edges[i + 1], edges[j]:edges[j + 1]]
    label = len(sizes) - 1
    relevance = [shared_information(block(i, label)) for i in range(label)]
    ranked: list[tuple[int, float, float]] = []
    while len(ranked) < label:
        left = [i for i in range(label) if i not in [r[0] for r in ranked]]
        redundancy = {i: float(np.mean([shared_information(block(i, r[0])) for r in ranked])) if ranked else 0.0 for i in left}
        best = max(relevance[i] - redundancy[i] for i in left)
        chosen = next(i for i in left if relevance[i] - redundancy[i] >= best - tie)
        ranked.append((chosen, relevance[chosen], redundancy[chosen]))
    return ranked


def field_selection(spark: SparkSession, root: str) -> DataFrame:
    """Rank all header fields by what each adds to those ranked before.

    Numeric fields count by tenths of their values, so only the order of the values matters; what is missing or
    doesn't parse is a group of its own.
    """
    fields = load_fields(tables.header_lines(spark, root))
    columns = [f.column for f in fields if f.column != LABEL]
    texts = {f.column: f.items or () for f in fields if f.kind == "nominal" and f.column != LABEL}
    current = current_pairs(tables.pair_rows(spark, root).select(PAIR_KEY, "loaded_at", *columns, LABEL))
    rows = materialize(type_fields(current, fields, keep=[PAIR_KEY]).where(F.col(LABEL).isin(0, 1)), "labelled-fields")
    # all numeric cells in one column, so that one pass ranks the values of every field
    numeric = [c for c in columns if c not in texts]
    value = lambda c: F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
    distinct = rows.select(F.explode(F.array(*map(value, numeric))).alias("cell")).select("cell.*").groupBy("feature", "value").count()
    starts = {c: [] for c in numeric}
    for r in with_parts(distinct, ["feature"], "value", weight="count").where("part is not null").groupBy("feature", "part").agg(F.min("value").alias("start")).collect():
        starts[r["feature"]].append(r["start"])
    group = lambda c: sum((F.col(c).cast("double") >= F.lit(s)).cast("int") for s in sorted(starts[c])) if starts[c] else F.lit(0)
    text_group = lambda c: F.array_position(F.array(*map(F.lit, texts[c])), F.col(c)).cast("int")
    grouped = rows.select(*[F.coalesce(text_group(c) if c in texts else group(c), F.lit(0)).cast("int").alias(c) for c in columns], F.col(LABEL).cast("int").alias(LABEL))
    sizes = [1 + len(texts.get(c) or starts.get(c, ())) for c in columns] + [2]
    ranked = rank_features(joint_counts(grouped, [*columns, LABEL], sizes), sizes)
    return spark.createDataFrame([(i + 1, columns[c], relevance, redundancy, relevance - redundancy) for i, (c, relevance, redundancy) in enumerate(ranked)],
                                 "rank INT, feature STRING, relevance DOUBLE, redundancy DOUBLE, score DOUBLE")
