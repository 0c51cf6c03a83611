"""Vector codes against plain k-means on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pairclass.llm.vector_codes import compress, nearest_entries


def plain(rows: dict, parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """Every part against every entry, in Python's own whole numbers."""
    cut = {i: [[math.floor(4096 * x) for x in part] for part in np.array(v).reshape(parts, -1)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((distance(part, entry), j) for j, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            owner = {i: nearest(cut[i][p], book)[1] for i in cut}
            for j in range(len(book)):
                own = [cut[i][p] for i in cut if owner[i] == j]
                if own:
                    book[j] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    return {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def vectors(n: int, width: int = 16) -> dict[int, list[float]]:
    pick = np.random.default_rng(5)
    rows = {i: (pick.standard_normal(width) * 0.2 + i % 5).astype(np.float32).tolist() for i in range(n)}
    return rows | {i: rows[3] for i in range(10, min(n, 25))}


@pytest.mark.parametrize("n,parts,entries", [(300, 8, 16), (7, 4, 16), (120, 2, 5)])
def test_codes_equal_plain_k_means(spark, n, parts, entries):
    rows = vectors(n)
    odd = [(1000, None, 1), (1001, [float("nan")] * 16, 1), (1002, [float("inf")] * 16, None), (1003, [None] * 16, 1)]
    table = spark.createDataFrame([(i, v, None if i % 3 else i) for i, v in rows.items()] + odd, "vec_id long, embedding array<float>, whole int")
    codes, books = compress(table.repartition(4), keep=["whole"], parts=parts, entries=entries, rounds=6)
    expected, expected_books = plain(rows, parts, entries, 6)
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert {r.vec_id: r.whole for r in codes.collect()} == {i: None if i % 3 else i for i in rows}


def test_bounds_never_change_the_nearest_entry():
    pick = np.random.default_rng(8)
    for _ in range(50):
        parts, entries = pick.integers(-6, 6, (200, 3)), pick.integers(-6, 6, (12, 3))
        far = ((parts[:, None] - entries[None]) ** 2).sum(2)
        nearest, distance = nearest_entries(parts, entries, pick.integers(0, 12, 200))
        assert (nearest == far.argmin(1)).all() and (distance == far.min(1)).all()


def test_odd_widths_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0]), (3, []), (None, [5.0]), (1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    codes, books = compress(table, parts=2, entries=2, rounds=1)
    assert books.shape == (2, 2, 2) and codes.count() == 5
    codes, books = compress(table.limit(0))
    assert codes.count() == 0 and codes.columns == ["vec_id", "code", "error"] and books.size == 0
    with pytest.raises(ValueError, match="beyond"):
        compress(spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>"))
