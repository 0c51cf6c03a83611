"""The trie of conversation beginnings, with what storing each shared beginning once would save.

Conversations are sorted by their turns. The number of turns that two neighbours in this
order share, their common prefix, is all that the trie depends on: the conversations that
begin with the first d turns of one of them are a range around it, in which all neighbours
share d turns or more. A sparse table holds the minimum over every 1, 2, 4, ... neighbours.
With it each prefix finds both ends of its range by binary search, independently of all
others. Counts over a range are then differences of running sums.

Spark sorts the conversations into ranges of partitions, and each Arrow batch is searched by
itself. A prefix that reaches the first or last conversation of its batch may go on in
the next. Only these few are added up over batches, under a hash of their turns. For
what two batches share at their seam, what both counted is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from pairclass.llm.mixing import word_count
from pairclass.session import materialize

#: Bytes of a turn's hash in a path, and of the hash of a whole prefix.
KEY = 16
_NO_ENDS = hashlib.sha256().hexdigest()
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_FIELDS = {
    "key": pa.binary(), "parent_key": pa.binary(), "place": pa.int64(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
    **dict.fromkeys(_COUNTS, pa.int64()), "ends": pa.string(), "ends_sha256": pa.string(),
    "first": pa.binary(), "first_words": pa.list_(pa.int64()), "last": pa.binary(),
}
_SCHEMA = pa.schema(list(_FIELDS.items()))
_SPARK_TYPES = {pa.binary(): "binary", pa.int64(): "long", pa.string(): "string", pa.list_(pa.int64()): "array<long>"}
_DDL = ", ".join(f"{name} {_SPARK_TYPES[kind]}" for name, kind in _FIELDS.items())


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row a conversation: ``path``, the hashes of its turns in order, and the ``words`` of each turn.

    Texts are hashed where they are read; only hashes and counts are brought together.
    """
    said = F.concat(F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")))
    length = F.length(F.coalesce("role", F.lit(""))).cast("string")  # tells where the role ends
    key = F.substring(F.sha2(F.concat(length, F.lit(":"), said).cast("binary"), 256), 1, 2 * KEY)
    steps = turns.select("conv_id", F.struct("turn", key.alias("key"), word_count("text").alias("words")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = steps.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return ordered.select("conv_id", F.unhex(F.array_join("steps.key", "")).alias("path"), F.col("steps.words").alias("words"))


def prefix_keys(path: bytes) -> list[bytes]:
    """A hash of the first 0, 1, 2, ... turns of ``path``."""
    running, keys = hashlib.sha256(), [hashlib.sha256().digest()[:KEY]]
    for at in range(0, len(path), KEY):
        running.update(path[at:at + KEY])
        keys.append(running.copy().digest()[:KEY])
    return keys


def minima(values: np.ndarray) -> list[np.ndarray]:
    """The sparse table: ``minima(v)[k][i]`` is the least of the 2^k values from ``i`` on."""
    table = [values]
    while len(table[-1]) > 1 << (len(table) - 1):
        step = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    return table


def last_rows(table: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The last row up to which all neighbours from ``rows`` on share ``depths`` turns."""
    end = rows.copy()
    for k in reversed(range(len(table))):
        known = end + 1 < len(table[k])
        end += (known & (table[k][np.where(known, end + 1, 0)] >= depths)).astype(np.int64) << k
    return end


def first_rows(table: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """The first row from which all neighbours up to ``rows`` share ``depths`` turns."""
    start = rows.copy()
    for k in reversed(range(len(table))):
        at = start - (1 << k) + 1
        start -= ((at >= 0) & (table[k][np.maximum(at, 0)] >= depths)).astype(np.int64) << k
    return start


def least(table: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least value between two rows, both included."""
    found, level = np.empty(len(start), np.int64), np.frexp(end - start + 1)[1] - 1
    for k in np.unique(level):
        at = level == k
        found[at] = np.minimum(table[k][start[at]], table[k][end[at] - (1 << k) + 1])
    return found


def common_turns(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the one before it; -1 for the first."""
    shared = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    unlike = np.flatnonzero((keys[starts[pair] + turn] != keys[starts[pair + 1] + turn]).any(1))
    np.minimum.at(shared, pair[unlike], turn[unlike])
    return np.concatenate(([-1], shared))


def batch_nodes(batch: pa.RecordBatch, place: int) -> pa.RecordBatch:
    """All prefixes of one batch of sorted paths; ``key`` is set if a prefix may reach into the next batch."""
    paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_numpy()
    lengths = np.array([len(p) // KEY for p in paths])
    starts, n = np.cumsum(lengths) - lengths, len(paths)
    common = common_turns(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2), starts, lengths)
    table = minima(common)
    # a prefix is counted at its first conversation, which shares fewer turns with the one before
    new = lengths - common
    at = np.cumsum(new) - new
    row = np.repeat(np.arange(n), new)
    depth = np.arange(len(row)) - at[row] + common[row] + 1
    end = last_rows(table, row, depth)
    above = first_rows(table, row, np.maximum(depth - 1, 0))
    parent = np.where(depth > 0, at[above] + depth - 2 - common[above], -1)
    convs = least(minima(ids), row, end)
    # words of a conversation's first turns, and how many of them the conversation before it had too
    total = np.concatenate(([0], np.cumsum(batch.column("words").flatten().to_numpy(zero_copy_only=False)))).astype(np.int64)
    upto = lambda rows, turns: total[starts[rows] + turns] - total[starts[rows]]
    repeated = np.cumsum(upto(np.arange(n), np.maximum(common, 0)))
    leaf = np.append(common[1:], -1) < lengths
    leaves = np.cumsum(leaf)
    saved = repeated[end] - repeated[row] - (end - row) * upto(row, np.maximum(depth - 1, 0))
    children = np.bincount(parent[parent >= 0], minlength=len(row))
    # equal conversations follow each other in the order of their ids
    ends: list[str | None] = [None] * len(row)
    distinct = np.flatnonzero(new)
    for start, stop in zip(distinct, np.append(distinct[1:], n)):
        ends[at[start] + new[start] - 1] = ",".join(map(str, ids[start:stop]))
    first, last = prefix_keys(paths[0]), prefix_keys(paths[-1])
    keys: list[bytes | None] = [None] * len(row)
    for i in np.flatnonzero((row == 0) | (end == n - 1)):
        keys[i] = (last if end[i] == n - 1 else first)[depth[i]]
    above_keys = [keys[p] if p >= 0 else None for p in parent]
    columns = {
        "key": keys, "parent_key": above_keys, "place": np.full(len(row), place), "conv_id": convs, "depth": depth,
        "parent_conv_id": pa.array(np.where(parent >= 0, convs[parent], 0), mask=np.array([p < 0 or k is not None for p, k in zip(parent, above_keys)])),
        "n_convs": end - row + 1, "n_children": children, "n_leaves": leaves[end] - leaves[row] + leaf[row],
        "saved_tokens": saved, "ends": [e if k else None for e, k in zip(ends, keys)],
        "ends_sha256": [None if k else hashlib.sha256(e.encode()).hexdigest() if e else _NO_ENDS for e, k in zip(ends, keys)],
    }
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(row), f.type) for f in _SCHEMA], schema=_SCHEMA)


def seam(before: bytes, path: bytes, words: list[int]) -> list[dict]:
    """What to add for the prefixes that the last path of one batch shares with the first path of the next."""
    length = min(len(before), len(path)) // KEY
    shared = next((i for i in range(length) if before[i * KEY:(i + 1) * KEY] != path[i * KEY:(i + 1) * KEY]), length)
    ended = shared * KEY == len(before)  # the leaf before the seam goes on behind it, or is met again
    total = np.concatenate(([0], np.cumsum(words[:shared]))).astype(int).tolist()
    return [{"key": key, "n_convs": 0, "n_children": -(depth < shared), "n_leaves": -ended, "saved_tokens": total[shared] - total[max(depth - 1, 0)]}
            for depth, key in enumerate(prefix_keys(path[:shared * KEY]))]


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, first, last = TaskContext.get().partitionId(), None, None
    for i, batch in enumerate(b for b in batches if b.num_rows):
        opening = {"first": batch.column("path")[0].as_py(), "first_words": batch.column("words")[0].as_py()}
        if first:
            yield pa.RecordBatch.from_pylist(seam(last, opening["first"], opening["first_words"]), schema=_SCHEMA)
        first, last = first or opening, batch.column("path")[-1].as_py()
        yield batch_nodes(batch, (part << 32) + i)
    if first:
        yield pa.RecordBatch.from_pylist([first | {"place": part, "last": last}], schema=_SCHEMA)


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(seam(row["before"], row["first"], row["first_words"]), schema=_SCHEMA)


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of equal conversations over all batches, one stretch of ids after the other."""
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    key, running = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] != key:
                done += [(key, running.hexdigest())] if key else []
                key, running = row["key"], hashlib.sha256(row["ends"].encode())
            else:
                running.update(f",{row['ends']}".encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema=schema)
    if key:
        yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": running.hexdigest()}], schema=schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one (depth 0) to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may list ids (``conv_id``), so
    that those without turns count too. Returns, for each beginning: ``conv_id`` (the smallest that begins so),
    ``depth`` (its turns), ``parent_conv_id`` (of the beginning one turn shorter), ``n_convs`` (that begin so),
    ``n_children`` (beginnings one turn longer), ``n_leaves`` (beginnings without longer ones, below or at it),
    ``saved_tokens`` (words saved below and at it if the turn of each beginning were stored once) and ``ends_sha256``
    (hash of the ids, joined by commas, of the conversations that end here).

    Turns are ordered by ``turn``, nulls first, and turns of equal number by their hash; each row is a turn,
    also if it repeats another. A null role or text is empty. Rows without ``conv_id`` are left out, other
    columns are ignored, and without conversations there are no rows. The hashes and word counts of a
    single conversation's turns have to fit in a task (under 50 bytes a turn), its texts don't.
    """
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths")
    found = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_nodes, _DDL), "prefixes")
    # one row for each partition, so one task can put them side by side
    edges = found.where("last is not null").select("first", "first_words", F.lag("last").over(Window.orderBy("place")).alias("before"))
    reaching = found.where("key is not null").unionByName(edges.where("before is not null").mapInArrow(_seams, _DDL))
    summed = reaching.groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in _COUNTS])
    ends = found.where("key is not null and ends is not null").select("key", "place", "ends")
    hashes = ends.repartition("key").sortWithinPartitions("key", "place").mapInArrow(_end_hashes, "key binary, ends_sha256 string")
    merged = materialize(summed.join(hashes, "key", "left").fillna(_NO_ENDS, ["ends_sha256"]), "reaching-prefixes")
    whole = found.where("key is null and conv_id is not null")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.where("parent_key is not null").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    return whole.where("parent_key is null").select(columns).unionByName(below.join(parents, "parent_key", "left").select(columns))
