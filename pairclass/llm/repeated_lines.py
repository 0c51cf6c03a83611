"""Delete passages of whole lines that occurred before, by winnowing over line hashes.

From every line a window runs on, and one runs back, until it holds enough words to be a
passage. The line with the smallest hash of each window is selected as a fingerprint. Two equal
passages have equal windows, so they always select the same lines. Selected lines are joined
over all documents. Where one is found at two places, the match is extended both ways: the
windows that selected it are compared as a whole, and they overlap from one end of
the repeated run to the other. All but the first of equal windows go.

A text is only moved to another task if there is something to delete from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from pairclass.llm.marks import Marks
from pairclass.session import materialize

WINDOWS = "doc_id {id}, row long, start int, stop int, selects boolean, fingerprint long, passage long"


def windows(text: str, least_words: int) -> Iterator[tuple[int, int, bool, int, int]]:
    """First and last line, whether it is the first to select its line, fingerprint and hash of every window.

    A window is the shortest run of lines from a line onwards, or back from it, with at
    least ``least_words`` words. White space around lines doesn't count.
    """
    lines = [line.strip() for line in text.split("\n")]
    words = np.cumsum([0, *(len(line.split()) for line in lines)])
    if words[-1] < least_words:
        return
    hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], np.uint64).view(np.int64)
    onward = np.searchsorted(words, words[:-1] + least_words)
    back = np.searchsorted(words, words[1:] - least_words, side="right") - 1
    spans = {(i, int(end) - 1) for i, end in enumerate(onward) if end < len(words)} | {(int(start), i) for i, start in enumerate(back) if start >= 0}
    selected = set()
    for start, stop in sorted(spans):
        part = hashes[start:stop + 1]
        line = start + int(part.argmin())
        yield start, stop, line not in selected, int(hashes[line]), xxhash.xxh3_64_intdigest(part.tobytes()) - (1 << 63)
        selected.add(line)


def without(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the lines of ``spans``, and how many lines that were."""
    lines = text.split("\n")
    keep = np.ones(len(lines), bool)
    for start, stop in spans:
        keep[start:stop + 1] = False
    return "\n".join(line for line, kept in zip(lines, keep) if kept), int((~keep).sum())


def row_key():
    """Tells rows apart that share an id; equal rows have one key."""
    return F.xxhash64("doc_id", "text")


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Lines to delete: ``row`` (hash of id and text) and ``spans`` (first and last line of each run)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [(i, *w) for i, text in enumerate(part.column("text").to_pylist()) for w in windows(text or "", least_words)]
                if found:
                    at, start, stop, selects, fingerprint, passage = zip(*found)
                    at = pa.array(at)
                    yield pa.record_batch({
                        "doc_id": part.column("doc_id").take(at), "row": part.column("row").take(at), "start": pa.array(start, pa.int32()),
                        "stop": pa.array(stop, pa.int32()), "selects": pa.array(selects), "fingerprint": pa.array(fingerprint), "passage": pa.array(passage),
                    })

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(docs.select("doc_id", "text", row_key().alias("row")).mapInArrow(run, WINDOWS.format(id=kind)), "windows")
    shared = found.where("selects").groupBy("fingerprint").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    # a fingerprint that is found by chance only adds windows that equal no other
    matching = materialize(found.drop("selects").where(Marks(shared, "fingerprint").found("fingerprint")), "matching-windows")
    place = F.struct("doc_id", "row", "start", "stop")
    met = matching.groupBy("fingerprint", "passage").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = matching.join(materialize(met.drop("last"), "repeated-passages"), ["fingerprint", "passage"]).where(~place.eqNullSafe(F.col("first")))
    # a passage that repeats itself overlaps its first copy, whose lines stay
    start = F.when(F.col("row") == F.col("first.row"), F.greatest("start", F.col("first.stop") + 1)).otherwise(F.col("start"))
    runs = later.select("row", start.alias("start"), "stop").where("start <= stop")
    return runs.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeats(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages of at least ``least_words`` words cut from ``text``.

    The first copy stays: the one in the smallest ``doc_id``, and there the topmost. If a
    passage repeats itself without a break, its first ``least_words`` words, up to the end of the line, stay.
    All columns are kept, and ``lines_removed`` (long) is added in place of any column of that
    name. Null and shorter texts stay as they are. Rows equal in id and text count as one
    document, so both keep what one would keep.
    """
    spans = materialize(repeated_passages(docs, least_words), "repeated-lines")
    docs = docs.drop("lines_removed")
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("row"))
    marked = Marks(spans, "row").found("row")
    # moved before they are cut, so that no task needs a second Python process, which would stay and hold memory
    joined = keyed.where(marked).repartition("row").join(spans, "row", "left").select("doc", "spans")
    names, schema = docs.columns, docs.select("*", F.lit(0).cast("long").alias("lines_removed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = dict(zip(names, part.column("doc").flatten()))
                cut = [
                    (text, 0) if spans is None else without(text, [(s["start"], s["stop"]) for s in spans])
                    for text, spans in zip(rows["text"].to_pylist(), part.column("spans").to_pylist())
                ]
                rows["text"] = pa.array([text for text, _ in cut], pa.string())
                yield pa.record_batch(rows | {"lines_removed": pa.array([n for _, n in cut], pa.int64())})

    untouched = keyed.where(~marked).select("doc.*", F.lit(0).cast("long").alias("lines_removed"))
    return untouched.unionAll(joined.mapInArrow(run, schema))


def documents_without_repeats(spark, root: str) -> DataFrame:
    """``documents`` without the passages that occurred before: ``doc_id``, ``text``, ``lines_removed``."""
    return without_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
