"""Byte-level BPE by merge replay over the words of a corpus.

A text is split into words by a pattern, and a word's ids depend on the word
alone. So each task lists the different words of its texts once, keeps an
inverted index from a pair's rank to the places where that pair stands in those
words, and applies the merges in rank order. A merge touches its own places and
their two neighbours; nothing else is looked at again. The texts' ids are then
read off their words.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How byte-level vocabularies of this family split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rank of a pair that no merge joins.
NO_MERGE = np.iinfo(np.int32).max
#: Words that a task remembers before it starts afresh, and characters it encodes at a time.
REMEMBERED_WORDS, BLOCK_CHARS = 400_000, 8_000_000


class Vocabulary:
    """Token bytes by id, where an id is also the rank of the merge that makes the token."""

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = tokens

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Read a file with one ``base64-token rank`` line for each token."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens}

    @cached_property
    def bytes_of(self) -> list[bytes]:
        """Token bytes by id."""
        out = [b""] * (max(self.tokens.values()) + 1)
        for token, i in self.tokens.items():
            out[i] = token
        return out

    @cached_property
    def digits_of(self) -> list[str]:
        """Decimal text of each id."""
        return [str(i) for i in range(len(self.bytes_of))]

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.tokens[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all joinable pairs (left id, right id), and the id each pair becomes."""
        keys, made = [], []
        for token, i in self.tokens.items():
            for cut in range(1, len(token)):
                left, right = self.tokens.get(token[:cut]), self.tokens.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    made.append(i)
        order = np.argsort(np.array(keys, np.int64))
        return np.array(keys, np.int64)[order], np.array(made, np.int64)[order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring ids, NO_MERGE where they don't join."""
        keys, made = self.merges
        wanted = left << 32 | right
        if not len(keys):
            return np.full(len(wanted), NO_MERGE)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, made[at], NO_MERGE)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


def every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The places of ``at`` (rising) that are left when each takes its right neighbour's token."""
    starts = np.append(True, after[at[:-1]] != at[1:])
    order = np.arange(len(at))
    return at[(order - order[starts][np.cumsum(starts) - 1]) % 2 == 0]


def replay(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode all ``words`` together: their ids in one array, and how many each word has.

    Where a pair stands several times in a word, its places are joined from left to
    right, all in one step. Only if a new token opens a merge of lower rank, the places
    after it wait, since that merge comes first.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    size = int(lengths.sum())
    ids = np.append(vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)], 0)
    word = np.repeat(np.arange(len(words)), lengths)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    ends = np.cumsum(lengths)
    filled = lengths > 0
    after[ends[filled] - 1] = size  # ``size`` stands for "no neighbour"
    before[(ends - lengths)[filled]] = size
    rank = np.full(size + 1, NO_MERGE, np.int64)
    inner = np.flatnonzero(after[:size] != size)
    rank[inner] = vocabulary.ranks(ids[inner], ids[inner + 1])
    alive = np.ones(size, bool)

    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def remember(at: np.ndarray) -> None:
        at = at[rank[at] != NO_MERGE]
        if not len(at):
            return
        at = at[np.argsort(rank[at], kind="stable")]
        ranks = rank[at]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for r, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
            if r in places:
                places[r].append(at[start:end])
            else:
                places[r] = [at[start:end]]
                heapq.heappush(waiting, r)

    def behind_lower(at: np.ndarray, r: int) -> np.ndarray:
        """Which places follow one of the same word whose new token opens a merge below ``r``."""
        joined = after[at]
        left, right = before[at], after[joined]
        # the place to the left may have been joined just before
        just_joined = np.append(False, joined[:-1] == left[1:])
        opened = np.minimum(
            np.where(left == size, NO_MERGE, vocabulary.ranks(np.where(just_joined, r, ids[left]), np.full(len(at), r))),
            np.where(right == size, NO_MERGE, vocabulary.ranks(np.full(len(at), r), ids[right])))
        so_far = np.cumsum(opened < r)
        first = np.append(True, word[at[1:]] != word[at[:-1]])
        ahead = so_far - (opened < r)  # such places before this one, in all words
        return ahead > ahead[first][np.cumsum(first) - 1]

    remember(inner)
    while waiting:
        r = heapq.heappop(waiting)
        at = np.unique(np.concatenate(places.pop(r)))
        at = at[rank[at] == r]  # a place may have changed since it was noted
        if not len(at):
            continue
        if (word[at[1:]] == word[at[:-1]]).any():
            noted, at = at, every_other(at, after)
            waits = behind_lower(at, r)
            if waits.any():
                at = at[~waits]
                remember(np.setdiff1d(noted, at, assume_unique=True))
        joined = after[at]
        following = after[joined]
        ids[at] = r
        alive[joined] = False
        rank[joined] = NO_MERGE
        after[at] = following
        before[following] = at
        preceding = before[at]
        touched = np.concatenate((preceding[preceding != size], at))
        right = after[touched]
        rank[touched] = np.where(right == size, NO_MERGE, vocabulary.ranks(ids[touched], ids[right]))
        remember(touched)
    return ids[:size][alive].astype(np.int32), np.bincount(word[alive], minlength=len(words))


class WordIds(dict):
    """Numbers the words of texts and holds the ids of each word once they are encoded."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT):
        super().__init__()
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self.fresh: list[str] = []
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def __reduce__(self):
        return WordIds, (self.vocabulary,)

    def numbers(self, text: str) -> np.ndarray:
        """The number of each word of ``text``, in order."""
        words = self.split(text)
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def learn(self) -> None:
        """Encode the words met since the last call."""
        if self.fresh:
            ids, counts = replay([w.encode("utf-8", "surrogatepass") for w in self.fresh], self.vocabulary)
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
            self.fresh = []

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of words given by number, one after the other."""
        counts = self.counts[numbers]
        ends = np.cumsum(counts)
        shift = np.repeat(self.starts[numbers] - (ends - counts), counts)
        return self.ids[shift + np.arange(len(shift))]


def encoded(texts: Iterable[str | None], known: WordIds) -> Iterator[np.ndarray]:
    """Ids of each text in turn (null: none); words are encoded a block of texts at a time."""
    block: list[np.ndarray] = []
    chars = 0

    def finished() -> Iterator[np.ndarray]:
        known.learn()
        yield from map(known.of, block)
        block.clear()
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            known.__init__(known.vocabulary)

    for text in texts:
        block.append(known.numbers(text or ""))
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield from finished()
            chars = 0
    yield from finished()


def encode_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``ids`` (array of int) and
    ``decoded`` (the bytes the ids stand for). Null and empty texts have no ids
    and no bytes. Repeated rows are kept. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(shared.value)
        for batch in batches:
            for part in _slices(batch):
                ids = list(encoded(part.column("text").to_pylist(), known))
                decoded = [shared.value.decode(x.tolist()) for x in ids]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": _lists(ids), "decoded": pa.array(decoded, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, _id_type(docs) + ", ids array<int>, decoded binary")


def fingerprints(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token count and digests of each text's ids and of the bytes they decode to.

    Returns ``doc_id``, ``n_tokens`` (long), ``ids_sha256`` (of the decimal ids
    joined by one space) and ``decoded_sha256``, both lower-case hex. The ids
    stay in the task that makes them. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = shared.value
        known = WordIds(vocab)
        for batch in batches:
            rows = []
            for ids in encoded(batch.column("text").to_pylist(), known):
                listed = ids.tolist()
                text = " ".join(map(vocab.digits_of.__getitem__, listed))
                rows.append((len(listed), hashlib.sha256(text.encode()).hexdigest(), hashlib.sha256(vocab.decode(listed)).hexdigest()))
            n, ids_hash, decoded_hash = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(n, pa.int64()),
                "ids_sha256": pa.array(ids_hash, pa.string()), "decoded_sha256": pa.array(decoded_hash, pa.string()),
            })

    return docs.select("doc_id", "text").mapInArrow(run, _id_type(docs) + ", n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_fingerprints(spark, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """``fingerprints`` of every row of ``documents``, by the 50k rank file in TOKENIZER_DIR unless given."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return fingerprints(docs, Vocabulary.from_rank_file(vocabulary_path or default_rank_file()))


def default_rank_file() -> str:
    """The 50k rank file of the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _id_type(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32), pa.int32()))
