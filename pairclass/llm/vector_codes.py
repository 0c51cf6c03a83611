"""Short codes for vectors: one entry number for each part of a vector, by ball k-means.

A vector is cut into equal parts, and each part position has a codebook of entries. Rounds
of k-means move the entries. A part keeps its entry of the round before as its ball, and
three bounds spare most distances:

- The ball's radius, its farthest part, tells which entries are neighbours: any entry at
  least twice as far away can't be nearer to any part of the ball.
- Parts nearer to their entry than half way to the nearest neighbour are the stable core.
  They keep their entry without any comparison.
- The other parts lie in rings, by how many neighbours are less than half way beyond them.
  Each ring is compared with those neighbours only.

The bounds are exact, so the result is that of comparing every part with every entry.
Everything is counted in whole numbers, so neither partitions nor reruns change it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pairclass.session import remove_work_path, work_path

#: A component x is counted as floor(SCALE * x); components beyond LARGEST would overflow squared distances.
SCALE, LARGEST = 4096, 16384

_COLUMNS = ("whole array<int>", "codes binary", "error long", "sums array<long>")


def nearest_entries(parts: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry and squared distance, from any entries ``codes`` to start at.

    Equal distances go to the lower entry.
    """
    apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
    far = ((parts - entries[codes]) ** 2).sum(1)
    best, nearest = far.copy(), codes.copy()
    for own in np.unique(codes):
        ball = np.flatnonzero(codes == own)
        reach = 4 * far[ball]  # an entry can only be as near if its own squared distance is within this
        others = np.delete(np.arange(len(entries)), own)
        neighbours = others[apart[own, others] <= reach.max()]
        for other in neighbours[np.argsort(apart[own, neighbours])]:
            within = reach >= apart[own, other]
            ball, reach = ball[within], reach[within]  # the core stays behind, then ring after ring
            distance = ((parts[ball] - entries[other]) ** 2).sum(1)
            nearer = (distance < best[ball]) | ((distance == best[ball]) & (other < nearest[ball]))
            best[ball[nearer]], nearest[ball[nearer]] = distance[nearer], other
    return nearest, best


def _assigned(codebooks: np.ndarray):
    """A pass over all vectors: new codes and errors, and one last row a task with the sums of its parts by entry."""
    n_parts, n_entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, size + 1), np.int64)
        schema = None
        for batch in batches:
            if not batch.num_rows:
                continue
            schema, n = batch.schema, batch.num_rows
            parts = batch.column("whole").flatten().to_numpy().astype(np.int64).reshape(n, n_parts, size)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(n, n_parts).astype(np.int64)
            error = np.zeros(n, np.int64)
            for i in range(n_parts):
                codes[:, i], distance = nearest_entries(parts[:, i], codebooks[i], codes[:, i])
                error += distance
                # sums of whole numbers this small are exact in double precision
                members = (codes[:, i] == np.arange(n_entries)[:, None]).astype(float)
                sums[i] += (members @ np.column_stack((parts[:, i], np.ones(n)))).astype(np.int64)
            coded = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            columns = {"codes": coded, "error": pa.array(error), "sums": pa.nulls(n, schema.field("sums").type)}
            yield pa.RecordBatch.from_arrays([columns.get(name, batch.column(name)) for name in schema.names], schema=schema)
        if schema:
            last = [pa.array([sums.ravel().tolist()], field.type) if field.name == "sums" else pa.nulls(1, field.type) for field in schema]
            yield pa.RecordBatch.from_arrays(last, schema=schema)

    return run


def compress(vectors: DataFrame, keep: Sequence[str] = (), parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Code ``vectors`` (``vec_id``, ``embedding``); returns the codes and the codebooks.

    The codes have ``vec_id``, the columns ``keep``, ``code`` (two hex digits a part) and ``error``, the
    squared distances of all parts from their entries. ``codebooks[part, entry]`` is an entry.
    The codebooks start as the parts of the vectors with the smallest ids. Each round assigns all
    parts, then moves each entry to the rounded-down mean of its parts; an entry without parts stays.

    Left out are vectors that are null or hold null or non-finite components. With fewer vectors than
    ``entries``, the codebooks are as small; an empty table gives no codes. Shorter vectors, and those that
    don't divide into ``parts``, count as if zeros followed. Rows may repeat, and null ids come last among the
    first entries. Components beyond 16,384 raise an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds 1 to 256 entries")
    spark, vector = vectors.sparkSession, F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(vector.isNotNull() & finite).select(F.struct("vec_id", *keep).alias("row"), vector.alias("vector"))
    widest = usable.agg(F.max(F.size("vector")).alias("width"), F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")).first()
    if (widest["largest"] or 0) > LARGEST:
        raise ValueError(f"a component of {widest['largest']} is beyond {LARGEST}")
    size = max(1, -(-(widest["width"] or 0) // parts))
    filled = F.slice(F.concat(F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int")), F.array_repeat(F.lit(0), parts * size)), 1, parts * size)
    state = usable.select("row", filled.alias("whole"), F.lit(bytes(parts)).alias("codes"), F.lit(0).cast("long").alias("error"), F.lit(None).cast("array<long>").alias("sums"))
    first = state.orderBy(F.col("row.vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    codebooks = np.array([r["whole"] for r in first], np.int64).reshape(-1, parts, size).swapaxes(0, 1)
    schema = ", ".join((f"row {state.schema['row'].dataType.simpleString()}", *_COLUMNS))
    written = None
    for left in range(rounds if first else -1, -1, -1):
        before, written = written, work_path(spark, "vector-codes")
        state.mapInArrow(_assigned(codebooks), schema).write.parquet(written)
        state = spark.read.parquet(written)
        if before:
            remove_work_path(spark, before)
        if left:
            sums = state.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum"))
            totals = np.array([r["sum"] for r in sums.orderBy("pos").collect()]).reshape(parts, len(first), size + 1)
            count = totals[:, :, -1:]
            codebooks = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), codebooks)
        state = state.where("sums is null")
    return state.select("row.*", F.lower(F.hex("codes")).alias("code"), "error"), codebooks


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error summed by label and a hash of the codebooks."""
    codes, codebooks = compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), keep=["label"])
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
