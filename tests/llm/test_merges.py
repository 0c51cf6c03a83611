"""Merge replay against a plain version that joins one pair at a time."""

from __future__ import annotations

import random
import time

from pairclass.llm import edited_counts
from pairclass.llm.byte_pairs import Vocabulary, replay


def plain(word: bytes, tokens: dict[bytes, int]) -> list[int]:
    """Join the leftmost pair of the lowest rank until none is left."""
    parts = [bytes([b]) for b in word]
    while True:
        pairs = [(tokens[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in tokens]
        if not pairs:
            return [tokens[p] for p in parts]
        i = min(pairs)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_merges_equal_a_plain_version_for_any_vocabulary():
    pick = random.Random(4)
    for _ in range(400):
        # random ranks, so that a new token often opens a merge of lower rank
        longer = list({bytes(pick.choices(b"ab", k=pick.randint(2, 6))) for _ in range(12)})
        pick.shuffle(longer)
        tokens = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate(longer)}
        words = [bytes(pick.choices(b"ab", [pick.random() + 0.1, 0.5], k=pick.randint(0, 40))) for _ in range(10)]
        ids, counts = replay(words, Vocabulary(tokens))
        expected = [plain(w, tokens) for w in words]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(map(len, expected))


def test_very_long_words_take_seconds():
    tokens = {bytes([b]): b for b in range(256)} | {b"a" * 2**n: 255 + n for n in range(1, 8)}
    start = time.process_time()
    ids, _ = replay([b"a" * 1_000_000], Vocabulary(tokens))
    assert len(ids) == 1_000_000 // 128 + 1 and time.process_time() - start < 20


def test_few_short_words_are_counted_without_a_replay(monkeypatch):
    pick = random.Random(6)
    monkeypatch.setattr(edited_counts, "replay", None)
    for _ in range(200):
        longer = list({"".join(pick.choices("abé", k=pick.randint(2, 5))).encode() for _ in range(12)})
        pick.shuffle(longer)
        tokens = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate(longer)}
        words = ["".join(pick.choices("abé", k=pick.randint(0, 16))) for _ in range(10)]
        assert edited_counts.WordCounts(Vocabulary(tokens)).of(words) == [len(plain(w.encode(), tokens)) for w in words]
