"""Pack token sequences of documents into as few fixed-size sequences as possible.

Only the number of pieces of each length matters for the plan, and there are at
most as many lengths as a sequence has tokens. So the plan is made from that
histogram, whatever the number of documents, and Spark then hands every piece
its place:

1. Large lengths are sorted and cut into groups of equal cardinality, each
   rounded up to its largest member.
2. Over these few sizes, configurations are chosen that fill a sequence best.
3. Actual pieces take the places of the rounded ones, which frees some room.
4. Small pieces go where they leave the least room (best fit).
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from pairclass.llm.byte_pairs import SPLIT, Vocabulary, default_rank_file
from pairclass.session import materialize

#: Rows of one length that a single task numbers.
NUMBERED_TOGETHER = 200_000
PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize whole texts, add ``end_id`` and cut what exceeds ``capacity``.

    A long document's first piece takes the remainder, the others are full. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers). A null or empty text
    is a piece of one token. Repeated rows are kept; other columns are ignored.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=tokens.value, special_tokens={})
        for batch in batches:
            ids_of, rows = batch.column("doc_id"), []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or ""), end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                row, piece, start, length, crc = map(np.array, zip(*rows))
                yield pa.record_batch({
                    "doc_id": ids_of.take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                })

    return docs.select("doc_id", "text").mapInArrow(run, PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))


class Plan:
    """Which ranks of which length go to which sequences.

    Sequences that hold the same lengths form a run. ``runs`` keeps, by free room,
    the first number and the count of each run's sequences; ``places`` has a row
    (length, first rank, last rank, sequence of the first rank) for each slot.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.places: list[tuple[int, int, int, int]] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.used: dict[int, int] = defaultdict(int)
        self.sequences = 0

    def put(self, length: int, sequence: int, count: int) -> None:
        """Give the next ``count`` pieces of ``length`` to as many sequences from ``sequence`` on."""
        first = self.used[length]
        self.places.append((length, first, first + count - 1, sequence))
        self.used[length] = first + count

    def open(self, count: int) -> int:
        first = self.sequences
        self.sequences += count
        return first

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces of ``length`` where they leave the least room; open sequences for the rest."""
        while count:
            room = min((r for r, runs in self.runs.items() if r >= length and runs), default=None)
            if room is None:
                each = min(self.capacity // length, count)
                opened = count // each
                self.runs[self.capacity].append((self.open(opened), opened))
                room = self.capacity
            first, size = self.runs[room].pop()
            fits = min(room // length, max(count // size, 1))
            taken = min(size, count)
            for _ in range(fits):
                self.put(length, first, taken)
            count -= fits * taken
            self.runs[room - fits * length].append((first, taken))
            if taken < size:
                self.runs[room].append((first + taken, size - taken))


def best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill ``capacity`` best, the largest size that is left among them."""
    largest = next(i for i, n in enumerate(left) if n)
    reached: dict[int, tuple[int, int]] = {sizes[largest]: (largest, 0)}  # sum: last size added, sum before it
    for i in range(largest, len(sizes)):
        most = min(left[i] - (i == largest), capacity // sizes[i])
        added = {total: 0 for total in reached}
        for total in range(capacity - sizes[i] + 1) if most > 0 else ():
            if total in added and added[total] < most and total + sizes[i] not in reached:
                reached[total + sizes[i]] = (i, total)
                added[total + sizes[i]] = added[total] + 1
    counts, total = [0] * len(sizes), max(reached)
    while total:
        i, total = reached[total]
        counts[i] += 1
    return counts


def plan_sequences(histogram: dict[int, int], capacity: int = 1024, groups: int = 512, large_share: float = 0.25) -> Plan:
    """Plan the packing of ``histogram`` (pieces by length) into sequences of ``capacity`` tokens."""
    plan = Plan(capacity)
    large = sorted((x for x in histogram if x > capacity * large_share), reverse=True)
    bounds = np.cumsum([histogram[x] for x in large])
    total = int(bounds[-1]) if large else 0
    length_at = lambda rank: large[int(np.searchsorted(bounds, rank, side="right"))]
    edges = sorted({total * g // groups for g in range(groups + 1)})
    taken = edges[:-1]
    sizes = [length_at(rank) for rank in taken]
    left = [b - a for a, b in zip(edges, edges[1:])]
    while any(left):
        counts = best_configuration(sizes, left, capacity)
        repeat = min(n // c for n, c in zip(left, counts) if c)
        slots = []
        for i, c in enumerate(counts):
            slots += [taken[i] + k * repeat for k in range(c)]
            taken[i] += c * repeat
            left[i] -= c * repeat
        # the actual pieces of a slot have one length between two bounds of the histogram
        cuts = {0, repeat}
        for slot in slots:
            cuts.update(int(b) - slot for b in bounds[np.searchsorted(bounds, slot, side="right"):np.searchsorted(bounds, slot + repeat)])
        cuts = sorted(cuts)
        for a, b in zip(cuts, cuts[1:]):
            first, lengths = plan.open(b - a), [length_at(slot + a) for slot in slots]
            for length in lengths:
                plan.put(length, first, b - a)
            plan.runs[capacity - sum(lengths)].append((first, b - a))
    for length in sorted((x for x in histogram if x <= capacity * large_share), reverse=True):
        plan.best_fit(length, histogram[length])
    return plan


def ranked_within_length(pieces: DataFrame, most: int) -> DataFrame:
    """Number the pieces of each length from 0, a part of a length in each task."""
    parts = most // NUMBERED_TOGETHER + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return dealt.withColumn("place", F.row_number().over(own)).join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place") - 1)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` should be a stored table, since it is read several times. Each
    sequence is filled from offset 0 without gaps. Equal rows are separate pieces.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacity)
    # as an Arrow table, which Spark reads without further Python processes
    columns = np.array(plan.places, np.int64).reshape(-1, 4).T
    places = spark.createDataFrame(pa.table(dict(zip(("length", "first", "last", "sequence"), columns))))
    ranked = ranked_within_length(pieces, max(histogram.values(), default=0))
    placed = ranked.join(F.broadcast(places), "length").where("rank between first and last")
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0))).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024) -> DataFrame:
    """Tokenize and pack whole documents; one row per piece (see ``token_pieces`` and ``pack``)."""
    return pack(materialize(token_pieces(docs, vocabulary, capacity), "pieces"), capacity)


def packed_documents(spark, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack every row of ``documents`` into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), Vocabulary.from_rank_file(vocabulary_path or default_rank_file()))
