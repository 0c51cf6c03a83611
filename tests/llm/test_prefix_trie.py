"""The trie of conversation beginnings against a trie built by hand."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from pairclass.llm.prefix_trie import prefix_trie

FIELDS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
SCHEMA = "conv_id long, turn long, role string, text string"


def by_hand(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for i in sorted(talks):
        for d in range(len(talks[i]) + 1):
            members[tuple(talks[i][:d])].append(i)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall("[^\x20\x09-\x0d]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(i) for i in ids if len(talks[i]) == len(node))
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                  sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(params=["3", "10000"])
def batch_rows(request, spark):
    """Batches of three conversations let most beginnings reach over several of them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, request.param)
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_one_built_by_hand(spark, batch_rows, seed):
    pick = random.Random(seed)
    # talks made up for the test: few different turns, so that many are shared
    turn = lambda: (pick.choice("ua"), " ".join("x" * pick.randint(0, 2) for _ in range(2)))
    talks = {i * 3: [turn() for _ in range(pick.randint(0, 4))] for i in range(60)}
    talks |= {i: talks[3] for i in range(1000, 1020)} | {500: [turn() for _ in range(30)], 501: []}
    rows = [(i, t, *said) for i, talk in talks.items() for t, said in enumerate(talk)]
    pick.shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in talks], "conv_id long")).collect()
    expected = by_hand(talks)
    assert len(found) == len(expected) and {tuple(r[f] for f in FIELDS) for r in found} == expected


def test_nulls_repeats_and_empty_tables(spark):
    # talks made up for the test
    rows = [(1, None, None, "b"), (1, 0, "u", None), (2, 0, "", "b"), (2, 1, "u", ""), (3, 0, "u", "c"), (3, 0, "u", "c"), (None, 0, "u", "lost")]
    table = spark.createDataFrame([(*r, b"") for r in rows], f"{SCHEMA}, key binary")
    talks = {1: [("", "b"), ("u", "")], 2: [("", "b"), ("u", "")], 3: [("u", "c")] * 2}
    assert {tuple(r[f] for f in FIELDS) for r in prefix_trie(table).collect()} == by_hand(talks)
    assert prefix_trie(table.limit(0)).count() == 0
    only = prefix_trie(table.limit(0), spark.createDataFrame([(4,), (9,)], "conv_id long")).collect()
    assert {tuple(r[f] for f in FIELDS) for r in only} == by_hand({4: [], 9: []})
