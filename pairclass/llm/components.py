"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pairclass.session import materialize

#: Once no more links than this are left, one task joins their nodes.
FEW_LINKS = 10_000


def joined_at_once(links: DataFrame) -> DataFrame:
    """``node`` and ``into``, one node of its component, for every node of a few ``links``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        into: dict = {}

        def last(node):
            while into.setdefault(node, node) != node:
                into[node] = node = into[into[node]]
            return node

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                low, high = sorted((last(a), last(b)))
                into[high] = low
        if into:
            nodes = list(into)
            yield pa.record_batch({"node": pa.array(nodes), "into": pa.array([last(node) for node in nodes])})

    kind = links.schema["a"].dataType.simpleString()
    return links.coalesce(1).mapInArrow(run, f"node {kind}, into {kind}")


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns ``a`` and ``b``, either order).

    Returns ``node`` and ``component``, its smallest node. Each round every node joins
    the neighbour that comes first in a new random order, and the joined nodes become
    one. At least a fixed share of nodes goes each round, long chains included, so the
    rounds grow with the logarithm of the largest component. The last few links need no
    rounds of their own. Links with a null end count for nothing.
    """
    joined = []
    rest = materialize(links.select("a", "b").where("a != b").distinct(), "links")
    while left := rest.count():
        if joined and left <= FEW_LINKS:
            joined.append(materialize(joined_at_once(rest), "joined-nodes"))
            break
        first = lambda column: F.struct(F.xxhash64(F.col(column), F.lit(len(joined))).alias("order"), F.col(column).alias("node"))
        ends = rest.select("a", "b").union(rest.select("b", "a"))
        chosen = ends.groupBy(F.col("a").alias("node")).agg(F.min(first("b")).alias("other")).withColumn("own", first("node"))
        into = materialize(chosen.select("node", F.least("own", "other")["node"].alias("into")), "joined-nodes")
        joined.append(into)
        renamed = rest.join(into.toDF("a", "to_a"), "a").join(into.toDF("b", "to_b"), "b")
        rest = materialize(renamed.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a != b").distinct(), "links")
    if not joined:
        return rest.toDF("node", "component")
    labels = joined[0]
    for into in joined[1:]:
        labels = labels.join(into.toDF("into", "next"), "into", "left").select("node", F.coalesce("next", "into").alias("into"))
    labels = materialize(labels, "labels")
    smallest = labels.groupBy("into").agg(F.least(F.min("node"), F.col("into")).alias("component"))
    return labels.join(smallest, "into").select("node", "component")
