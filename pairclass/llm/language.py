"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter n-gram counts (one to three bytes of the
lower-cased text, hashed to a fixed number of slots), weighted by the inverse
document frequency and scaled to length one. Each language has a few centroids,
so one language may hold unlike kinds of text. A text gets the language of the
centroid with the largest cosine and is rejected when it is farther from it than
nearly all texts the centroid was learned from, cut to a like length: short texts
are farther from their centroid than long ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

SLOTS = 4096
#: Lengths, in characters, to which learned texts are cut to see how far texts of such a length may be.
LENGTHS = 2 ** np.arange(3, 13)
#: Language of texts that hold no letter.
UNDETERMINED = "und"
_HAS_LETTER = regex.compile(r"\p{L}").search
#: ASCII letters in lower case and all bytes of longer characters stand for themselves; the rest is a gap.
_LETTERS = np.array([b if b >= 0x80 or chr(b).islower() else 0x20 for b in range(256)], np.uint32)


def letter_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed letter n-grams of a whole text (all zero: it has no letter)."""
    if not text or not _HAS_LETTER(text):
        return np.zeros(SLOTS, np.float32)
    one = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)]
    two = one[:-1] * np.uint32(257) + one[1:]
    three = two[:-1] * np.uint32(263) + one[2:]
    slots = np.concatenate([(x * np.uint32(2654435761)) >> np.uint32(20) for x in (one + np.uint32(7), two, three)])
    return np.bincount(slots, minlength=SLOTS).astype(np.float32)


@dataclass
class Centroids:
    """A fitted model: slot weights, one unit vector per centroid, and the language of each.

    ``least`` has the least cosine of an accepted text for each centroid, first for texts
    shorter than all ``LENGTHS``, then from each of these lengths on.
    """

    weights: np.ndarray
    centres: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        return unit(np.sqrt(np.stack([letter_counts(t) for t in texts])) * self.weights)

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and acceptance of each text."""
        if not texts or not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        vectors = self.vectors(texts)
        cosines = vectors @ self.centres.T
        best = cosines.argmax(1)
        lettered = vectors.any(1)
        found = [self.languages[i] if ok else UNDETERMINED for i, ok in zip(best, lettered)]
        score = np.where(lettered, np.clip(cosines.max(1), 0, 1), 0.0).astype(np.float64)
        least = self.least[best, np.searchsorted(LENGTHS, [len(t or "") for t in texts], "right")]
        return found, score, lettered & (score >= least)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths > 0, lengths, 1)


def cluster(vectors: np.ndarray, k: int, steps: int = 12, least_share: float = 0.05) -> np.ndarray:
    """Spherical k-means; each start is the vector farthest from the starts before it.

    Clusters with under ``least_share`` of the vectors are dropped: they stand for
    odd or wrongly labelled texts, not for a kind of text.
    """
    centres = unit(vectors.mean(0, keepdims=True))
    starts = [int((vectors @ centres[0]).argmax())]
    while len(starts) < min(k, len(vectors)):
        nearest = (vectors @ vectors[starts].T).max(1)
        if nearest.min() > 0.9999:
            break
        starts.append(int(nearest.argmin()))
    centres = vectors[starts]
    for _ in range(steps):
        own = (vectors @ centres.T).argmax(1)
        centres = unit(np.stack([vectors[own == i].mean(0) if (own == i).any() else centres[i] for i in range(len(centres))]))
    sizes = np.bincount((vectors @ centres.T).argmax(1), minlength=len(centres))
    return centres[sizes >= least_share * len(vectors)]


def least_cosines(texts: list[str], vectors: np.ndarray, centres: np.ndarray, weights: np.ndarray, floor: float, share: float = 0.01, slack: float = 0.8) -> np.ndarray:
    """A row for each centre: ``slack`` times the cosine that all but ``share`` of its texts reach, by length.

    Where a centre has no text of a length, the next shorter length counts.
    """
    own = (vectors @ centres.T).argmax(1)
    least = np.full((len(centres), len(LENGTHS) + 1), floor)
    for j, length in enumerate(LENGTHS, 1):
        least[:, j] = least[:, j - 1]
        long = [i for i, text in enumerate(texts) if len(text) >= length]
        if long:
            cut = unit(np.sqrt(np.stack([letter_counts(texts[i][:length]) for i in long])) * weights)
            cosines = np.einsum("ij,ij->i", cut, centres[own[long]])
            for c in np.unique(own[long][cut.any(1)]):
                least[c, j] = max(floor, slack * np.quantile(cosines[(own[long] == c) & cut.any(1)], share))
    return least


def fit(labelled: DataFrame, centroids: int = 4, sample_per_language: int = 400, least_cosine: float = 0.1) -> Centroids:
    """Learn from ``text`` and ``lang`` of ``labelled``; rows that lack either teach nothing.

    Slot weights count every row. The centroids of a language come from at most
    about ``sample_per_language`` of its documents, those with the smallest hash
    of ``doc_id``. These also tell how near a text must be to be accepted, at least
    ``least_cosine``. An empty table gives a model that rejects every text.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(SLOTS + 1, np.int64), False
        for batch in batches:
            for text in batch.column("text"):
                total[:-1] += letter_counts(text.as_py()) > 0
                total[-1], seen = total[-1] + 1, True
        if seen:
            yield pa.record_batch({"slot": pa.array(np.arange(SLOTS + 1)), "n": pa.array(total)})

    counted = rows.select("text").mapInArrow(frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    if not counted:
        return Centroids(np.ones(SLOTS, np.float32), np.zeros((0, SLOTS), np.float32), [], np.zeros((0, len(LENGTHS) + 1)))
    n = np.zeros(SLOTS + 1)
    n[[r.slot for r in counted]] = [r.n for r in counted]
    weights = np.log((1 + n[-1]) / (1 + n[:-1]) + 1).astype(np.float32)

    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample_per_language)
    sample = rows.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(np.sqrt(np.stack([letter_counts(t) for t in group["text"]])) * weights)
        texts, vectors = list(group["text"][vectors.any(1)]), vectors[vectors.any(1)]
        found = cluster(vectors, centroids) if len(vectors) else vectors
        least = least_cosines(texts, vectors, found, weights, least_cosine) if len(vectors) else vectors
        return pd.DataFrame({"lang": [group["lang"].iloc[0]] * len(found), "centre": [c.astype(np.float32).tobytes() for c in found], "least": [x.tolist() for x in least]}, dtype=object)

    fitted = sorted(sample.groupBy("lang").applyInPandas(centres, "lang string, centre binary, least array<double>").collect())
    stacked = np.stack([np.frombuffer(r.centre, np.float32) for r in fitted]) if fitted else np.zeros((0, SLOTS), np.float32)
    return Centroids(weights, stacked, [r.lang for r in fitted], np.array([r.least for r in fitted]).reshape(len(fitted), len(LENGTHS) + 1))


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and
    ``accepted`` (false: rejected as too far from every centroid). Texts that are
    null or have no letter get ``und``, score 0 and are rejected. Repeated rows
    are kept; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                found, score, accepted = model.nearest(part.column("text").to_pylist())
                yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": pa.array(found, pa.string()), "score": pa.array(score), "accepted": pa.array(accepted)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def recognised(docs: DataFrame, model: Centroids) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text the model accepts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                yield part.filter(pa.array(model.nearest(part.column("text").to_pylist())[2]))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, root: str) -> DataFrame:
    """Language of every row of ``documents``, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
