"""Sets of word shingles of whole texts, and signatures that similar sets share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words in a shingle.
WORDS = 5
#: Largest average number of shingles in a part of the domain; the smallest is a quarter of it.
PART_FILL = 3.5
#: Characters of text handled together, few enough for the numbers of a block to stay in a processor's cache.
BLOCK_CHARS = 1 << 18

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_rng = np.random.default_rng(5)
#: A random number for each byte; A-Z have those of a-z.
_BYTES = _rng.integers(1, 2**63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_PLACES = _rng.integers(1, 2**63, WORDS + 1, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that close ones lose their likeness."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in UTF-8 ``data``; equal words have equal hashes wherever they stand."""
    inside = ~_SEPARATOR[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    total = np.append(np.uint64(0), np.cumsum(_BYTES[data] * _powers(_BASE, len(data))))
    back = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return starts, mixed((total[ends] - total[starts]) * back[starts])


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: text number and hash, in this order.

    A text with fewer words than a shingle has one for its whole sequence; one without
    words has none.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    limits = np.cumsum([len(p) + 1 for p in parts])
    starts, words = word_hashes(data)
    owner = np.searchsorted(limits, starts, side="right")
    count = np.bincount(owner, minlength=len(texts))
    whole = np.zeros(0, np.uint64)
    full = max(len(words) - WORDS + 1, 0)
    if full:
        whole = sum(words[i:full + i] * _PLACES[i] for i in range(WORDS))
        same = owner[:full] == owner[WORDS - 1:]
        whole, of = whole[same], owner[:full][same]
    else:
        of = np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < WORDS))
    if len(short):
        first = np.cumsum(count) - count
        sums = [sum(int(words[first[i] + k]) * int(_PLACES[k]) for k in range(count[i])) + int(count[i]) * int(_PLACES[WORDS]) for i in short]
        whole, of = np.append(whole, np.array([x % 2**64 for x in sums], np.uint64)), np.append(of, short)
    whole = mixed(whole)
    order = np.lexsort((whole, of))
    whole, of = whole[order], of[order]
    new = np.append(True, (whole[1:] != whole[:-1]) | (of[1:] != of[:-1]))[: len(whole)]
    return of[new], whole[new]


def set_numbers(of: np.ndarray, shingles: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and a 64-bit digest of each text's set (0 for an empty set)."""
    size = np.bincount(of, minlength=texts)
    digest = np.zeros(texts, np.uint64)
    filled = np.flatnonzero(size)
    if len(filled):
        digest[filled] = mixed(np.add.reduceat(mixed(shingles + np.uint64(1)), (np.cumsum(size) - size)[filled]) + size[filled].astype(np.uint64))
    return size, digest


def _level(sizes: np.ndarray) -> np.ndarray:
    """Binary logarithm of the number of parts, a power of 4, in which sets of these sizes are compared."""
    return 2 * np.ceil(np.log2(np.maximum(sizes / PART_FILL, 1)) / 2).astype(np.int64)


def signatures(of: np.ndarray, shingles: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and signatures such that sets of Jaccard similarity 0.8 or more share one.

    The domain is cut into equal parts, and a signature covers what a set has in one
    part. Sets of sizes a and b that are so similar differ in at most (a + b) / 9
    shingles, hence in as many parts, and since neither size exceeds 5/4 of the other,
    in at most a quarter of either size. So a set with more filled parts than that
    shares a filled one with every partner. Where chance leaves a set with fewer, it is
    compared in twice as many parts as well; if neither of a pair has enough, both are.
    The number of parts is that for the smaller set, so each set also takes the number
    for partners of 4/5 of its size.

    Of its filled parts a set takes just one more than may differ, those with most shingles
    first and then in the order of their signatures. This order is the same for all sets, so
    what comes before the first part that two similar sets share differs between them, and
    both take that part. Parts with few shingles, which unlike texts often share, are left out.
    """
    levels = {(i, level) for i, level in enumerate(_level(size)) if size[i]} | {(i, level) for i, level in enumerate(_level(np.ceil(size * 0.8))) if size[i]}
    starts = np.cumsum(size) - size
    own = mixed(shingles)
    while levels:
        chosen = np.array(sorted(levels), np.int64)
        texts, level = chosen[:, 0], chosen[:, 1]
        n = size[texts]
        entry = np.repeat(np.arange(len(texts)), n)
        at = np.repeat(starts[texts] - (np.cumsum(n) - n), n) + np.arange(len(entry))
        # shingles are sorted, so those of a part stand together
        part = np.where(level[entry] > 0, shingles[at] >> (np.uint64(64) - np.maximum(level[entry], 1).astype(np.uint64)), np.uint64(0))
        new = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (entry[1:] != entry[:-1])))
        filled = np.bincount(entry[new], minlength=len(texts))
        sums, of_part = np.add.reduceat(own[at], new), entry[new]
        signature = mixed(sums + mixed((part[new] << np.uint64(6)) + level[of_part].astype(np.uint64)))
        order = np.lexsort((signature, -np.diff(np.append(new, len(entry))), of_part))
        place = np.arange(len(new)) - np.repeat(np.cumsum(filled) - filled, filled)
        taken = order[place <= n[of_part] // 4]
        yield texts[of_part[taken]], signature[taken]
        levels = {(int(i), int(x) + 1) for i, x, few in zip(texts, level, 4 * filled <= n) if few}


def blocks(texts: list[str | None], chars: int = BLOCK_CHARS) -> Iterator[slice]:
    """Cut a list of texts so that each part has about ``chars`` characters."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "") + 1
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
