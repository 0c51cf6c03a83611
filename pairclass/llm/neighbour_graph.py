"""A graph of nearest neighbours, refined through neighbours of neighbours.

Each round finds candidates in two ways. Fresh random projections sort the vectors
so that near ones stand together, and each stretch of the order is compared with
itself; this finds starting points. Then every node's neighbours, in both
directions, are compared with each other, since a neighbour of a neighbour is
likely a neighbour. A node keeps its nearest candidates. An audit compares the
lists of some nodes with a full search and ends the rounds once recall suffices.
Late rounds take more and more projections.

Comparisons use one byte per component. Callers compute what they report from the
vectors themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from pairclass.session import materialize

#: Vectors compared with each other in one stretch of a projection's order.
STRETCH = 2048
EDGES = "src long, dst long, far float"


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str, unit: bool) -> list[DataFrame]:
    """Distinct usable vectors as stored tables of ``node``, ``copies``, ``vector``, ``code``, one for each number of components.

    ``node`` is the smallest id of those with this vector, ``vector`` its components as
    doubles, ``code`` a short form of it (of unit length if ``unit``). Vectors that are
    null, empty or zero, or that hold null or non-finite components, are left out. Without
    any usable vector there is one empty table.
    """
    found = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    found = found.where("id is not null and size(v) > 0 and not exists(v, x -> x is null or isnan(x) or abs(x) = double('inf')) and exists(v, x -> x != 0)")
    sizes = sorted(r.n for r in found.select(F.size("v").alias("n")).distinct().collect()) or [0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) + 0.0
                yield pa.record_batch({"id": batch.column("id"), "vector": binary(vectors), "code": binary(shortened(vectors, unit))})

    def stored(size: int) -> DataFrame:
        encoded = found.where(F.size("v") == size).mapInArrow(encode, "id long, vector binary, code binary")
        return materialize(encoded.groupBy("vector", "code").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")

    return [stored(size) for size in sizes]


def binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def shortened(vectors: np.ndarray, unit: bool) -> np.ndarray:
    """Each vector as a float32 step followed by one signed byte per component."""
    if unit:
        vectors = vectors / np.abs(vectors).max(1, keepdims=True)
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.maximum(np.abs(vectors).max(1, keepdims=True) / 127, 1e-30).astype(np.float32)
    steps = np.rint(vectors / step).clip(-127, 127).astype(np.int8)
    return np.hstack((step.view(np.uint8).reshape(len(vectors), 4), steps.view(np.uint8)))


def stacked(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A column of equally long binaries as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def lengthened(codes: pa.Array) -> np.ndarray:
    raw = stacked(codes, np.uint8)
    return raw[:, :4].copy().view(np.float32) * raw[:, 4:].view(np.int8)


def squared_distances(x: np.ndarray) -> np.ndarray:
    own = np.einsum("ij,ij->i", x, x)
    return own[:, None] + own[None, :] - 2 * (x @ x.T)


def nearer(nodes: np.ndarray, parts: np.ndarray, codes: pa.Array, worst: np.ndarray, k: int, within: float) -> tuple[np.ndarray, ...]:
    """Up to ``k`` candidates of each node, all of other parts, that are nearer than its ``worst``.

    A list may be full of links (pairs within ``within``) and still miss one that
    holds a group together. So a node with a full list also gets its lowest-numbered link.
    """
    far = squared_distances(lengthened(codes))
    far[parts[:, None] == parts[None, :]] = np.inf
    keep = min(k, len(nodes) - 1)
    nearest = np.argpartition(far, keep - 1, axis=1)[:, :keep]
    rows = np.repeat(np.arange(len(nodes)), keep)
    columns = nearest.ravel()
    good = far[rows, columns] < worst[rows]
    rows, columns = rows[good], columns[good]
    if within > 0:
        links = far <= within
        full = np.flatnonzero(links.sum(1) >= keep)
        lowest = np.where(links[full], nodes[None, :], np.iinfo(np.int64).max).argmin(1)
        rows, columns = np.append(rows, full), np.append(columns, lowest)
        good = far[rows, columns] < np.inf
        rows, columns = rows[good], columns[good]
    return nodes[rows], nodes[columns], far[rows, columns].astype(np.float32)


def groups(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut rows that arrive in the order of ``key`` into one batch per key (or stretches of ``most`` rows)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if most is not None:
            if sum(b.num_rows for b in held) < most:
                continue
            joined = pa.concat_batches(held)
            cuts = [*range(0, joined.num_rows - most + 1, most)]
            last = cuts[-1] + most
        else:
            if batch.column(key)[0] == held[0].column(key)[0] == batch.column(key)[-1]:
                continue
            joined = pa.concat_batches(held)
            keys = joined.column(key).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            last = cuts.pop()
        for a, b in zip(cuts, [*cuts[1:], last]):
            yield joined.slice(a, b - a)
        held = [joined.slice(last)] if last < joined.num_rows else []
    if held:
        yield pa.concat_batches(held)


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, least: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Join rows that arrive in the order of ``key`` into batches that hold every key whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) < least or held[0].column(key)[0] == held[-1].column(key)[-1]:
            continue
        joined = pa.concat_batches(held)
        keys = joined.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        yield joined.slice(0, cut)
        held = [joined.slice(cut)]
    if held:
        yield pa.concat_batches(held)


def compared(rows: DataFrame, key: str, k: int, within: float, most: int | None = None) -> DataFrame:
    """New edges among the rows (node, part, code, worst) of each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for group in groups(batches, key, most):
            if group.num_rows > 1:
                found.append(nearer(group.column("node").to_numpy(), group.column("part").to_numpy(), group.column("code"), group.column("worst").to_numpy(zero_copy_only=False), k, within))
                held += len(found[-1][0])
            if held > 200_000:
                yield pa.record_batch(dict(zip(("src", "dst", "far"), map(pa.array, map(np.concatenate, zip(*found))))))
                found, held = [], 0
        if held:
            yield pa.record_batch(dict(zip(("src", "dst", "far"), map(pa.array, map(np.concatenate, zip(*found))))))

    return rows.mapInArrow(run, EDGES)


def projected(nodes: DataFrame, projections: int, seed: int, bits: int = 32) -> DataFrame:
    """Each node once per random projection, keyed so that near vectors are near in the order of ``spot``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = lengthened(batch.column("code"))
                planes = np.random.default_rng(seed).standard_normal((projections, vectors.shape[1], bits), np.float32)
                for i in range(projections):
                    signs = (vectors @ planes[i] > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    yield pa.record_batch([*batch.columns, pa.array(signs + (i << bits))], names=[*batch.schema.names, "spot"])

    return nodes.mapInArrow(run, "node long, part long, code binary, worst float, spot long")


def everywhere(nodes: DataFrame) -> DataFrame:
    """Each node once per meeting (``spot``) of its block with every other block, so that all nodes meet."""
    blocks = max(-(-2 * nodes.count() // STRETCH), 1)
    block = F.pmod(F.xxhash64("node"), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    placed = nodes.withColumn("block", block).withColumn("other", other)
    return placed.select("node", "part", "code", "worst", (F.least("block", "other") * blocks + F.greatest("block", "other")).alias("spot"))


def around(edges: DataFrame, k: int) -> DataFrame:
    """For each node (``middle``) its neighbours, and up to ``k`` nodes that have it as neighbour (``node``)."""
    back = Window.partitionBy("dst").orderBy("far", "src")
    reverse = edges.withColumn("place", F.row_number().over(back)).where(F.col("place") <= k)
    return edges.select(F.col("src").alias("middle"), F.col("dst").alias("node")).union(reverse.select("dst", "src"))


def joined_neighbours(edges: DataFrame, nodes: DataFrame, k: int, paths: DataFrame | None) -> DataFrame:
    """What is ``around`` each node in ``edges`` and ``paths``, with the codes."""
    members = around(edges, k) if paths is None else around(edges, k).union(around(paths, k))
    return members.distinct().join(nodes, "node").repartition("middle").sortWithinPartitions("middle").select("node", "part", "code", "worst", "middle")


def merged(edges: DataFrame, k: int, within: float) -> DataFrame:
    """Each node's nearest ``k`` candidates, and its lowest-numbered link, if any."""
    each = edges.repartition("src").groupBy("src", "dst").agg(F.min("far").alias("far"))
    lists = each.groupBy("src").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("far", "dst"))), 1, k).alias("near"),
        F.min(F.when(F.col("far") <= within, F.struct("dst", "far"))).alias("low"))
    extra = F.when(F.col("low").isNotNull(), F.array(F.struct(F.col("low.far").alias("far"), F.col("low.dst").alias("dst")))).otherwise(F.slice("near", 1, 0))
    return lists.select("src", F.inline(F.array_union("near", extra))).select("src", "dst", "far")


def audited(nodes: DataFrame, k: int, within: float, sample: int) -> Callable[[DataFrame], float]:
    """A function that gives the recall of a graph on ``sample`` nodes, those with the smallest hash.

    Of equally far neighbours any will do.
    """
    chosen = nodes.orderBy(F.xxhash64("node"), "node").limit(sample).collect()
    asked = np.array([r.node for r in chosen], np.int64)
    parts = np.array([r.part for r in chosen], np.int64)
    codes = [bytes(r.code) for r in chosen]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = lengthened(pa.array(codes, pa.binary()))
        for batch in batches:
            if batch.num_rows:
                there, vectors = batch.column("node").to_numpy(), lengthened(batch.column("code"))
                far = (wanted**2).sum(1)[:, None] + (vectors**2).sum(1)[None, :] - 2 * wanted @ vectors.T
                far[parts[:, None] == batch.column("part").to_numpy()[None, :]] = np.inf
                keep = min(k, len(there))
                columns = np.argpartition(far, keep - 1, axis=1)[:, :keep].ravel()
                rows = np.repeat(np.arange(len(asked)), keep)
                good = far[rows, columns] <= (within if within > 0 else np.finfo(np.float32).max)
                rows, columns = rows[good], columns[good]
                yield pa.record_batch({"src": pa.array(asked[rows]), "dst": pa.array(there[columns]), "far": pa.array(far[rows, columns].astype(np.float32))})

    found = nodes.mapInArrow(run, EDGES) if chosen else nodes.sparkSession.createDataFrame([], EDGES)
    best = Window.partitionBy("src").orderBy("far", "dst")
    truth = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).groupBy("src").agg(F.count("*").alias("n"), F.max("far").alias("last")).collect()
    # the same distance may differ by rounding, which grows with the vectors' lengths
    rounding = dict(zip(asked.tolist(), (1e-6 * (lengthened(pa.array(codes, pa.binary())) ** 2).sum(1)).tolist())) if codes else {}
    wanted = [(r.src, r.n, r.last + rounding[r.src]) for r in truth]

    def recall(edges: DataFrame) -> float:
        if not wanted:
            return 1.0
        asked_for = F.broadcast(nodes.sparkSession.createDataFrame(wanted, "src long, n long, last double"))
        near = edges.join(asked_for, "src").where("far <= last").groupBy("src", "n").count()
        right = near.agg(F.sum(F.least("n", "count"))).first()[0] or 0
        return right / sum(n for _, n, _ in wanted)

    return recall


def neighbour_graph(vectors: DataFrame, k: int = 20, within: float = 0.0, projections: int = 8, recall: float = 0.95,
                    least_rounds: int = 2, usual_rounds: int = 8, patience: int = 4, audit_k: int = 10, sample: int = 500,
                    paths: DataFrame | None = None) -> DataFrame:
    """Edges ``src``, ``dst``, ``far`` (squared distance of the codes) to each node's nearest ``k`` or so.

    ``vectors`` is a stored table from ``usable_vectors``. With ``within`` above 0 only
    pairs at most so far apart matter: the audit looks at them alone, and nodes whose
    lists are full of them get a further link (see ``nearer``).

    If ``vectors`` has a column ``part``, only nodes of different parts become neighbours.
    ``paths`` are then edges within the parts: a neighbour in another part leads over them
    to the nodes beside it.

    Each round after ``usual_rounds`` takes ``projections`` more than the one before. If
    ``patience`` of these pass without a better recall and it is still too low, all nodes are
    compared with each other, block by block.
    """
    nodes = vectors.select("node", F.col("part" if "part" in vectors.columns else "node").alias("part"), "code")
    measure = audited(nodes, audit_k, within, sample)
    edges = nodes.sparkSession.createDataFrame([], EDGES)
    best, best_turn = -1.0, 0
    for turn in count():
        worst = edges.groupBy(F.col("src").alias("node")).agg(F.max("far").alias("worst"), F.count("*").alias("n"))
        unknown = F.lit(float("inf")).cast("float")
        known = materialize(nodes.join(worst, "node", "left").select("node", "part", "code", F.when(F.col("n") >= k, F.col("worst")).otherwise(unknown).alias("worst")), "nodes")
        order = projected(known, projections * max(1, turn - usual_rounds + 2), turn).repartitionByRange("spot", "node").sortWithinPartitions("spot", "node")
        found = compared(order, "spot", k, within, STRETCH)
        if turn:
            found = found.union(compared(joined_neighbours(edges, known, k, paths), "middle", k, within))
        edges = materialize(merged(edges.union(found), k, within), "neighbours")
        if turn + 1 < least_rounds:
            continue
        reached = measure(edges)
        if reached >= recall:
            return edges
        if reached > best:
            best, best_turn = reached, turn
        if turn - max(best_turn, usual_rounds - 1) >= patience:
            met = everywhere(known).repartition("spot").sortWithinPartitions("spot")
            return materialize(merged(edges.union(compared(met, "spot", k, within)), k, within), "neighbours")
