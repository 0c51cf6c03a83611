"""Group texts whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

Sets that are similar enough share a signature (see ``shingles.signatures``), so only
sets that meet under a signature are looked at:

1. Under each signature every set is paired with a few that come first there. True links
   among these pairs join most copies of a text into one group.
2. Pairs under a signature that are still in different groups follow. So a group of
   copies never yields all its pairs, and no link between groups is missed.

A pair is first held against sketches, which bound the similarity from above: small ones
under the signatures, then larger ones that grow with the sets. What is left is held
against the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from pairclass.llm.components import components
from pairclass.llm.marks import Marks
from pairclass.llm.neighbour_graph import stacked, whole_keys
from pairclass.llm.shingles import blocks, mixed, set_numbers, shingle_sets, signatures
from pairclass.session import materialize

#: Most bits (as a power of two) of a set's small sketch, and bits of a map of wanted rows.
SKETCH_BITS, MAP_BITS = 10, 24
#: Sets of a block whose pairs are compared in one place.
BLOCK_SETS = 256
#: Random orders whose first sets are compared with all others of a signature.
ORDERS = 4


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def sketches(of: np.ndarray, shingles: np.ndarray, bits: np.ndarray) -> pa.Array:
    """A sketch of each set with 2 to the power of ``bits`` bits.

    The domain is cut into as many regions; a bit says whether the set has an odd number of shingles there.
    """
    ends = np.cumsum(1 << bits)
    width = (1 << bits)[of]
    at = ends[of] - width + (shingles & (width - 1).astype(np.uint64)).astype(np.int64)
    out = np.zeros(ends[-1] >> 3, np.uint8)
    np.bitwise_xor.at(out, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return pa.array([part.tobytes() for part in np.split(out, ends[:-1] >> 3)], pa.binary())


def text_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set`` (digest of the set; null if empty), ``sketch`` and ``small`` sketch of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in blocks(texts):
                of, shingles = shingle_sets(texts[part])
                count = part.stop - part.start
                size, digest = set_numbers(of, shingles, count)
                # a sketch with less than half a bit for each shingle rules out nothing
                small = sketches(of, shingles, np.ceil(np.log2(np.clip(4 * size, 64, 1 << SKETCH_BITS))).astype(np.int64))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(part.start, count), "n_shingles": pa.array(size),
                    "set": pa.array(digest.view(np.int64), mask=size == 0),
                    "sketch": sketches(of, shingles, np.ceil(np.log2(4 * np.maximum(size, 16))).astype(np.int64)),
                    "small": pc.if_else(pa.array(size <= 2 << SKETCH_BITS), small, pa.scalar(b"", pa.binary())),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set long, sketch binary, small binary")


def shared_signatures(docs: DataFrame) -> DataFrame:
    """``signature``, ``set`` and ``firsts`` where different sets share a signature.

    ``firsts`` are the sets that come first there in ``ORDERS`` random orders, which hold everywhere.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal texts of a task give their signatures once
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in blocks(texts):
                of, shingles = shingle_sets(texts[part])
                size, digest = set_numbers(of, shingles, part.stop - part.start)
                fresh = np.array([not (d in seen or seen.add(d)) for d in digest.tolist()], bool)
                kept = fresh[of]
                for text, signature in signatures(of[kept], shingles[kept], np.where(fresh, size, 0)):
                    yield pa.record_batch({"signature": _signed(signature), "set": _signed(digest[text])})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "signature"):
            s, m = (rows.column(c).to_numpy() for c in ("signature", "set"))
            new = np.append(True, (s[1:] != s[:-1]) | (m[1:] != m[:-1]))
            s, m = s[new], m[new]
            start = np.flatnonzero(np.append(True, s[1:] != s[:-1]))
            length = np.diff(np.append(start, len(s)))
            several = np.repeat(length > 1, length)
            s, m, length = s[several], m[several], length[length > 1]
            start, run = np.cumsum(length) - length, np.repeat(np.arange(len(length)), length)
            firsts = [np.repeat(m[np.lexsort((mixed(m.view(np.uint64) ^ np.uint64(i)), run))][start], length) for i in range(ORDERS)]
            ends = np.arange(0, ORDERS * len(m) + 1, ORDERS, dtype=np.int32)
            yield pa.record_batch({"signature": s, "set": m, "firsts": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.stack(firsts, 1).ravel()))})

    signed = docs.select("text").mapInArrow(sign, "signature long, set long")
    return signed.repartition("signature").sortWithinPartitions("signature", "set").mapInArrow(meet, "signature long, set long, firsts array<long>")


def possible(different: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` may be similar if their sketches differ in so many bits.

    Similar sets differ in at most (a + b) / 9 shingles, and each bit in which sketches
    differ stands for at least one of those.
    """
    return 9 * different <= a + b


def different_bits(x: bytes, y: bytes) -> int:
    """Bits in which two sketches differ; the longer one is folded to the length of the other."""
    if not x or not y:
        return 0
    a, b = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0) ^ a).sum())


def possible_pairs(pairs: DataFrame, sets: DataFrame, sketch: str) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches in column ``sketch`` allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                different = np.array([different_bits(x, y) for x, y in zip(batch.column("ra").to_pylist(), batch.column("rb").to_pylist())])
                yield batch.select(["a", "b"]).filter(pa.array(possible(different, *(batch.column(c).to_numpy() for c in ("na", "nb")))))

    ends = sets.select("set", "n_shingles", sketch)
    return pairs.join(ends.toDF("a", "na", "ra"), "a").join(ends.toDF("b", "nb", "rb"), "b").mapInArrow(run, "a long, b long")


def spot(column: str) -> Column:
    """Place of a value in a map of marks."""
    return F.shiftrightunsigned(F.xxhash64(column), 64 - MAP_BITS)


def marks(rows: DataFrame, column: str) -> Broadcast:
    """A bit map of fixed size in which the values of ``column`` are marked, and few others by chance."""
    at = spot(column)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 32).cast("int"))
    found = rows.groupBy(F.shiftright(at, 5).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    words = np.zeros(1 << MAP_BITS - 5, np.uint32)
    words[[r.word for r in found]] = [r.bits for r in found]
    return rows.sparkSession.sparkContext.broadcast(words)


def marked(batch: pa.RecordBatch, words: np.ndarray) -> pa.RecordBatch:
    """The rows whose ``spot`` is marked."""
    at = batch.column("spot").to_numpy()
    return batch.filter(pa.array((words[at >> 5] >> (at % 32).astype(np.uint32)) & 1 == 1))


def sets_in(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Size and sketch of the sets in ``pairs``, and of few others, so that most sketches stay where they are."""
    wanted = marks(pairs.select(F.explode(F.array("a", "b")).alias("set")), "set")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield marked(batch, wanted.value).select(["set", "n_shingles", "sketch"])

    return sets.select("set", "n_shingles", "sketch", spot("set").alias("spot")).mapInArrow(run, "set long, n_shingles long, sketch binary")


def folded(sketch: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Length of each small sketch in words, and for each possible length all longer sketches folded to it."""
    words, tables, width = pc.binary_length(sketch).to_numpy() // 8, {}, 1 << SKETCH_BITS - 6
    table = np.zeros((len(sketch), 2 * width), np.uint64)
    while width:
        table = table[:, :width] ^ table[:, width:]
        own = words == width
        if own.any():
            table[own] = stacked(sketch.filter(pa.array(own)), np.uint64)
        tables[width] = table
        width //= 2
    return words, tables


def pairs_between_groups(shared: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs under one signature that are in different groups and may be similar."""
    def still_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "signature"):
            signature, label = rows.column("signature").to_numpy(), rows.column("label").to_numpy()
            start = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
            several = np.minimum.reduceat(label, start) != np.maximum.reduceat(label, start)
            yield rows.filter(pa.array(np.repeat(several, np.diff(np.append(start, len(label))))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "signature"):
            yield from compare(rows)

    def compare(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        signature, member, size, label = (rows.column(c).to_numpy() for c in ("signature", "set", "n_shingles", "label"))
        words, tables = folded(rows.column("small"))
        end = np.searchsorted(signature, signature, side="right")
        at, apart = np.arange(len(signature)), 0
        while len(at):
            apart += 1
            at = at[at + apart < end[at]]
            a, b = at, at + apart
            good = (label[a] != label[b]) & (5 * np.minimum(size[a], size[b]) >= 4 * np.maximum(size[a], size[b]))
            a, b = a[good], b[good]
            width, different = np.minimum(words[a], words[b]), np.zeros(len(a), np.int64)
            for w in np.unique(width[width > 0]).tolist():
                those = width == w
                different[those] = np.bitwise_count(tables[w][a[those]] ^ tables[w][b[those]]).sum(1, dtype=np.int64)
            good = possible(different, size[a], size[b])
            if good.any():
                yield pa.record_batch({"a": member[a[good]], "b": member[b[good]]})

    rows = shared.select("signature", "set").join(labels.toDF("set", "label"), "set", "left").withColumn("label", F.coalesce("label", "set"))
    # signatures whose sets are all in one group have nothing left to compare
    rows = rows.select("signature", "set", "label").repartition("signature").sortWithinPartitions("signature")
    rows = rows.mapInArrow(still_apart, "signature long, set long, label long").join(sets.select("set", "n_shingles", "small"), "set")
    return rows.repartition("signature").sortWithinPartitions("signature", "set").mapInArrow(run, "a long, b long").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def wanted_shingles(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``set`` and ``shingles`` of the sets in ``pairs``, each read from one of its texts.

    A bit map of fixed size keeps most other texts from being split into shingles; the
    join that follows is exact.
    """
    named = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", "doc_id"), "set")
    wanted = marks(named, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            texts = marked(batch, wanted.value).column("text").to_pylist()
            for part in blocks(texts):
                of, shingles = shingle_sets(texts[part])
                size, digest = set_numbers(of, shingles, part.stop - part.start)
                rows = [(d, s) for d, s in zip(digest.view(np.int64).tolist(), np.split(shingles, np.cumsum(size)[:-1])) if len(s) and not (d in seen or seen.add(d))]
                if rows:
                    yield pa.record_batch({"set": pa.array([d for d, _ in rows]), "shingles": pa.array([s.tobytes() for _, s in rows], pa.binary())})

    read = docs.select("text", spot("doc_id").alias("spot")).mapInArrow(run, "set long, shingles binary")
    return materialize(read.join(named.select("set"), "set", "left_semi").dropDuplicates(["set"]), "shingles")


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether the Jaccard similarity of two sets is at least 0.8."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= 80 * (len(x) + len(y) - both)


def true_pairs(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs whose sets have a Jaccard similarity of at least 0.8.

    Sets that are paired with the same one are cut into blocks, and all pairs between two
    blocks meet in one place. So a set travels once for each block that it meets, not for
    each of its pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there: dict[int, np.ndarray] = {}
        meeting = None
        for batch in batches:
            found = []
            for at, a, b, data in zip(*(batch.column(c).to_pylist() for c in ("meeting", "a", "b", "data"))):
                if at != meeting:
                    there, meeting = {}, at
                if b is None:
                    there[a] = np.frombuffer(data, np.uint64)
                elif similar(there[a], there[b]):
                    found.append((a, b))
            if found:
                yield pa.record_batch(dict(zip(("a", "b"), map(pa.array, zip(*found)))))

    ordered = lambda column: F.struct(F.xxhash64(column).alias("order"), F.col(column).alias("node"))
    ends = pairs.select("a", "b").union(pairs.select("b", "a"))
    near = ends.groupBy(F.col("a").alias("node")).agg(F.min(ordered("b")).alias("other")).select("node", F.least("other", ordered("node"))["node"].alias("lead"))
    near = materialize(near, "leads")
    blocks = near.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    placed = near.join(blocks, "lead").select("node", F.xxhash64("lead", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias("block"))
    met = pairs.join(placed.toDF("a", "block_a"), "a").join(placed.toDF("b", "block_b"), "b")
    met = materialize(met.select(F.xxhash64(F.least("block_a", "block_b"), F.greatest("block_a", "block_b")).alias("meeting"), "a", "b"), "meetings")
    members = met.select("meeting", F.explode(F.array("a", "b")).alias("set")).distinct().join(shingles, "set")
    rows = members.select("meeting", F.col("set").alias("a"), F.lit(None).cast("long").alias("b"), F.col("shingles").alias("data")).union(met.select("meeting", "a", "b", F.lit(None).cast("binary")))
    return rows.repartition("meeting").sortWithinPartitions("meeting", F.col("b").asc_nulls_first()).mapInArrow(run, "a long, b long")


def near_texts(docs: DataFrame) -> DataFrame:
    """Group near-duplicate texts.

    Returns a row per input row: ``doc_id``, ``n_shingles`` (distinct five-word shingles;
    a shorter text has one, its whole sequence) and ``component_id`` (smallest ``doc_id``
    reachable by links). A-Z equal a-z. Texts without words, null texts included, have no
    shingles and link with nothing. Other columns are ignored.
    """
    known = materialize(text_sets(docs), "text-sets")
    sets = materialize(known.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("small").alias("small")), "sets")
    shared = materialize(shared_signatures(docs), "shared-signatures")

    first_pairs = shared.select(F.explode("firsts").alias("first"), "set").where("first != set").select(
        F.least("first", "set").alias("a"), F.greatest("first", "set").alias("b")).distinct()
    first_pairs = materialize(possible_pairs(first_pairs, sets, "small"), "first-candidates")
    starts = materialize(possible_pairs(first_pairs, sets_in(first_pairs, sets), "sketch"), "first-pairs")
    links = materialize(true_pairs(starts, wanted_shingles(docs, sets, starts)), "links")
    others = pairs_between_groups(shared, sets, components(links)).join(starts, ["a", "b"], "left_anti")
    others = materialize(others, "other-candidates")
    rest = materialize(possible_pairs(others, sets_in(others, sets), "sketch"), "other-pairs")
    links = materialize(links.union(true_pairs(rest, wanted_shingles(docs, sets, rest))), "all-links")

    labels = components(links)
    smallest = sets.join(labels.toDF("set", "group"), "set").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    grouped = labels.toDF("set", "group").join(smallest, "group").select("set", "component_id")
    alone = sets.select("set", F.col("doc_id").alias("own"))
    named = materialize(alone.join(grouped, "set", "left").select("set", F.coalesce("component_id", "own").alias("component_id")), "groups")
    return known.join(named, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, and one of rows equal in id and text.

    Rows are told apart by id and text, so different texts may share an id or lack one. Texts without
    words are like no other. All columns are kept. Only documents that may have to go are moved
    to other tasks.
    """
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    own = keyed.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))
    spare = near_texts(own).where("doc_id != component_id").select(F.col("doc_id").alias("row"), F.lit(True).alias("spare"))
    again = keyed.groupBy("row").count().where("count > 1").select("row", F.lit(False).alias("spare"))
    doubtful = materialize(spare.union(again).groupBy("row").agg(F.max("spare").alias("spare")), "doubtful-documents")
    marked = Marks(doubtful, "row").found("row")
    kept = keyed.where(marked).join(doubtful, "row", "left").where("spare is null or not spare").dropDuplicates(["row"])
    return keyed.where(~marked).select("doc.*").unionAll(kept.select("doc.*"))


def near_documents(spark, root: str) -> DataFrame:
    """Group the near-duplicate texts of ``documents``."""
    return near_texts(spark.read.parquet(f"{root}/documents.parquet"))
