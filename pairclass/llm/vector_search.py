"""Approximate nearest neighbours by greedy search on a neighbour graph.

All queries search together. Each keeps the nearest vectors it has met; in each step
the neighbours of those not yet visited are joined in and measured, and the search
ends when no query has anything left to visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from pairclass.llm.neighbour_graph import neighbour_graph, stacked, usable_vectors
from pairclass.llm.near_vectors import with_bytes
from pairclass.session import materialize


def measured(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the Euclidean distance in double precision of each pair (``query``, ``node``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = np.sqrt(((stacked(batch.column("vq")) - stacked(batch.column("vn"))) ** 2).sum(1))
                yield pa.record_batch({"query": batch.column("query"), "node": batch.column("node"), "score": pa.array(score)})

    ends = vectors.select("node", "vector")
    both = pairs.select("query", "node").join(ends.toDF("node", "vn"), "node").join(ends.toDF("query", "vq"), "query")
    return both.select("query", "node", "vq", "vn").mapInArrow(run, "query long, node long, score double")


def greedy_search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, beam: int, degree: int) -> DataFrame:
    """The ``beam`` nearest vectors met from each query's own node: ``query``, ``node``, ``score``.

    ``queries`` has the column ``query``, a node of ``vectors``. A node's neighbours are
    its own list and the nearest ``degree`` nodes whose lists hold it.
    """
    back = Window.partitionBy("dst").orderBy("far", "src")
    reverse = graph.withColumn("place", F.row_number().over(back)).where(F.col("place") <= degree).select("dst", "src")
    steps = materialize(graph.select("src", "dst").union(reverse).distinct().toDF("node", "next"), "search-graph")
    nearest = Window.partitionBy("query").orderBy("score", "node")
    met = materialize(queries.select("query", F.col("query").alias("node"), F.lit(0.0).alias("score"), F.lit(False).alias("visited")), "beam")
    while not met.where("not visited").isEmpty():
        ahead = met.where("not visited").join(steps, "node").select("query", F.col("next").alias("node")).distinct()
        fresh = measured(ahead.join(met.select("query", "node"), ["query", "node"], "left_anti"), vectors).withColumn("visited", F.lit(False))
        ranked = met.withColumn("visited", F.lit(True)).unionByName(fresh).withColumn("place", F.row_number().over(nearest))
        met = materialize(ranked.where(F.col("place") <= beam).drop("place"), "beam")
    return met.select("query", "node", "score")


def _nearest(vectors: DataFrame, rows: DataFrame, queries: DataFrame, k: int, beam: int) -> DataFrame:
    """``nearest_vectors`` among ``vectors`` of one length; rows and queries have ``id`` and ``vector``."""
    graph = neighbour_graph(vectors, k=20, projections=8, recall=0.95, audit_k=k)
    asked = materialize(queries.join(vectors.select("vector", "node"), "vector").select("id", F.col("node").alias("query")).distinct(), "queries")
    found = greedy_search(asked.select("query").distinct(), graph, vectors, max(beam, k + 1), degree=20)

    # a copied vector stands for its k + 1 smallest ids, so that a query may leave itself out
    copied = rows.join(vectors.where("copies > 1").select("vector", "node"), "vector").select("node", "id").distinct()
    by_id = Window.partitionBy("node").orderBy("id")
    copied = copied.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1).select("node", "id")
    listed = found.join(copied.withColumnRenamed("id", "copy"), "node", "left").select("query", F.coalesce("copy", "node").alias("vec_id"), "score")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    named = asked.join(listed, "query").where("id != vec_id").select(F.col("id").alias("query_id"), "vec_id", "score")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", beam: int = 32) -> DataFrame:
    """The ``k`` nearest other vectors of each query, nearest first, ties to the smaller id.

    ``queries`` are rows of ``rows``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (Euclidean distance). Vectors that are null, empty or zero or hold null or
    non-finite components take no part, and a query finds vectors of its own length only.
    Equal vectors are one node of the graph; a result
    lists as many of them as it has room for, smallest ids first.
    """
    tables = usable_vectors(rows, id_column, vector_column, unit=False)
    return reduce(DataFrame.union, (_nearest(t, with_bytes(rows, id_column, vector_column), with_bytes(queries, id_column, vector_column), k, beam) for t in tables))


def nearest_embeddings(spark, root: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth row of ``embeddings``."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(rows, rows.where("vec_id % 100 = 0"))
