"""Near-duplicate embeddings: link vectors of high cosine and group what is linked.

The neighbour graph finds links between vectors. A list that is full of links may miss
some. Those that lead to another group are searched for among the vectors with full
lists, leaving out each one's own group, until no groups are left to join. Those inside
a group need no list: every vector is compared with its whole group, block by block.
Only counts leave the tasks, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pairclass.llm.components import components
from pairclass.llm.neighbour_graph import groups, neighbour_graph, stacked, usable_vectors
from pairclass.session import materialize

#: Members of a group that are compared with each other at a time.
BLOCK = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def true_links(edges: DataFrame, vectors: DataFrame, least_cosine: float) -> DataFrame:
    """The edges whose vectors have at least ``least_cosine``, in double precision (``a``, ``b``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = np.einsum("ij,ij->i", _unit(stacked(batch.column("va"))), _unit(stacked(batch.column("vb"))))
                yield batch.select(["a", "b"]).filter(pa.array(cosine >= least_cosine))

    pairs = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    ends = vectors.select("node", "vector")
    both = pairs.join(ends.toDF("a", "va"), "a").join(ends.toDF("b", "vb"), "b")
    return both.mapInArrow(run, "a long, b long")


def linked_groups(vectors: DataFrame, least_cosine: float, k: int = 12) -> DataFrame:
    """The group (``component``, its smallest node) of every ``node`` that has a link.

    A link that is on neither end's list has two ends whose lists are full. So only such
    nodes are searched again, for links to other groups. Each search joins every group
    that still has such a link to another one, so few searches are needed.
    """
    # 2 - 2 cosine is the squared distance of unit vectors; the margin covers the short codes
    within = 2 - 2 * least_cosine + 0.02
    edges = neighbour_graph(vectors, k=k, within=within, projections=6, recall=0.995)
    near = edges.where(F.col("far") <= within)
    links = materialize(true_links(near, vectors, least_cosine), "links")
    full = vectors.join(near.groupBy(F.col("src").alias("node")).count().where(F.col("count") >= k), "node").select("node", "code")
    while True:
        labels = materialize(components(links), "components")
        apart = materialize(full.join(labels, "node", "left").select("node", "code", F.coalesce("component", "node").alias("part")), "full-lists")
        if apart.select("part").distinct().limit(2).count() < 2:
            return labels
        between = neighbour_graph(apart, k=k, within=within, projections=6, recall=0.995, sample=2000, paths=edges)
        found = materialize(true_links(between.where(F.col("far") <= within), vectors, least_cosine), "links")
        if found.isEmpty():
            return labels
        links = links.union(found)


def link_counts(members: DataFrame, least_cosine: float) -> DataFrame:
    """Links of each member (component, node, copies, vector) within its component: ``node``, ``n``."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    meeting = own.withColumn("other", other).withColumn("meeting", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "meeting"):
            component, block, other, copies = (group.column(c).to_numpy() for c in ("component", "block", "other", "copies"))
            vectors = _unit(stacked(group.column("vector")))
            # where two blocks meet, each is compared with the other; a block that meets itself with itself
            comparable = (component[:, None] == component[None, :]) & (other[:, None] == block[None, :])
            linked = comparable & (vectors @ vectors.T >= least_cosine)
            np.fill_diagonal(linked, False)
            yield pa.record_batch({"node": group.column("node"), "n": pa.array((linked * copies[None, :]).sum(1))})

    placed = meeting.select("meeting", "component", "block", "other", "node", "copies", "vector").repartition("meeting").sortWithinPartitions("meeting")
    return placed.mapInArrow(run, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least_cosine: float = 0.9) -> DataFrame:
    """Group vectors that are linked by a cosine of at least ``least_cosine``.

    Returns a row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (it is its own
    component's id). Vectors that are null, empty or zero or hold null or non-finite
    components link with nothing, and vectors of different lengths not with each other.
    Equal vectors are compared once and count as often as they occur.
    """
    def linked(vectors: DataFrame) -> DataFrame:
        labels = linked_groups(vectors, least_cosine)
        counts = link_counts(labels.join(vectors, "node").select("component", "node", "copies", "vector"), least_cosine)
        known = vectors.join(labels, "node", "left").join(counts, "node", "left").where("component is not null or copies > 1").select(
            "vector", F.coalesce("component", "node").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
        return materialize(known, "linked-vectors")

    known = reduce(DataFrame.union, map(linked, usable_vectors(rows, id_column, vector_column, unit=True)))
    as_bytes = with_bytes(rows, id_column, vector_column)
    found = as_bytes.join(known, "vector", "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def with_bytes(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (the components' bytes; null where one of them is) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [None if v is None or None in v else (np.array(v) + 0.0).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "vector": pa.array(data, pa.binary())})

    return rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v")).mapInArrow(run, "id long, vector binary")


def near_embeddings(spark, root: str) -> DataFrame:
    """Group every row of ``embeddings`` by cosines of at least 0.9."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
