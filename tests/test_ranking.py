"""Ranges of AUC over redrawn chains, and the choice of fields, against brute force."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F
from pairclass.operators.current import current_pairs
from pairclass.plans import predictors
from pairclass.plans.predictors import AT_MOST, ranking_ranges
from pairclass.plans.selection import field_selection


def area(rows: list[tuple[float, int, int]]) -> float | None:
    """AUC of (score, label, times) by comparing every two rows."""
    pos, neg = [[(s, w) for s, y, w in rows if y == label and w] for label in (1, 0)]
    total = sum(w for _, w in pos) * sum(w for _, w in neg)
    return sum(a * b * ((s > t) + 0.5 * (s == t)) for s, a in pos for t, b in neg) / total if total else None


def test_ranges_equal_brute_force(spark):
    pick = random.Random(2)
    # scores made up for the test; predictor c has a single chain, so some draws leave it without scores
    rows = [(p, chain, pick.randint(0, 5 + label * 2) / 7, label) for p in "abc" for chain in (range(6) if p != "c" else [3]) for label in (0, 1, 1)]
    found = {r.predictor: r for r in ranking_ranges(spark.createDataFrame(rows, "predictor string, chain_id long, score double, label int"), 40).collect()}

    def times(draw: int, chain: int) -> int:
        v = int(hashlib.md5(f"1234:{draw}:{chain}".encode()).hexdigest()[:8], 16) / 2**32
        return sum(v >= t for t in AT_MOST)

    drawn = [{p: area([(s, y, times(r, c)) for q, c, s, y in rows if q == p]) for p in "abc"} for r in range(1, 41)]
    for p in "abc":
        own = sorted(d[p] for d in drawn if d[p] is not None)
        led = sum(d[p] is not None and d[p] >= max(a for a in d.values() if a is not None) - 1e-9 for d in drawn)
        k = math.ceil(len(own) / 40)
        assert found[p].auc == pytest.approx(area([(s, y, 1) for q, _, s, y in rows if q == p]))
        assert (found[p].n_draws, found[p].auc_low, found[p].auc_high) == (len(own), pytest.approx(own[k - 1]), pytest.approx(own[-k]))
        assert found[p].share_first == led / 40


def test_draws_are_made_once_a_chain(spark, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    def counted(chain: str, draws: int):
        def times(_):
            made.add(1)
            return [1] * draws
        return F.udf(times, "array<int>")(chain)

    monkeypatch.setattr(predictors, "times_drawn", counted)
    # scores made up for the test: two chains, one of them null, with forty different scores each
    rows = [("a", chain, i / 40, i % 2) for chain in (7, None) for i in range(40)]
    found = ranking_ranges(spark.createDataFrame(rows, "predictor string, chain_id long, score double, label int"), 3).collect()
    assert (found[0].n_draws, found[0].auc_low) == (3, found[0].auc)
    assert made.value == 2


def test_rows_of_draws_are_added_up_without_a_shuffle(spark, monkeypatch):
    plans, store = {}, predictors.materialize

    def stored(df, name: str):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(predictors, "materialize", stored)
    # scores made up for the test, with a null chain, zeros of both signs and rows that come twice
    rows = [("a", 1, 0.0, 1), ("a", None, -0.0, 0), ("a", 2, 0.5, 1), ("a", 2, 0.5, 1), ("a", 3, 0.2, 0), ("b", 1, 0.1, 1)]
    made = spark.createDataFrame(rows, "predictor string, chain_id long, score double, label int")
    found = {r.predictor: r for r in ranking_ranges(made, 20).collect()}
    assert (found["a"].auc, found["b"].auc, found["b"].n_draws) == (pytest.approx((0.5 + 4) / 6), None, 0)
    above, below = plans["drawn-scores"].split("Generate posexplode", 1)
    assert "Exchange" not in above and "Exchange" in below
    assert ranking_ranges(made.limit(0), 3).isEmpty()
