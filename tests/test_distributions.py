"""Exact medians and distances between distributions, and the best pairs of each chain."""

from __future__ import annotations

import random
import statistics

import pytest

from pairclass.operators.distributions import exact_median, largest_gaps
from pairclass.plans.contacts import contact_densities, top_contacts


@pytest.mark.parametrize("n", [0, 1, 2, 7, 400, 401])
def test_median_of_odd_and_even_counts(spark, n):
    pick = random.Random(n)
    values = [float(pick.randint(-20, 20)) for _ in range(n)]
    table = spark.createDataFrame([(v,) for v in values] + [(None,)] * 3, "x double")
    assert exact_median(table.repartition(3), "x") == (statistics.median(values) if n else None)


def test_gaps_equal_brute_force(spark):
    pick = random.Random(4)
    values = {("a", "f"): [pick.randint(0, 9) for _ in range(50)], ("b", "f"): [pick.randint(5, 30) for _ in range(9)],
              ("a", "g"): [3, 3, 3], ("b", "g"): [100], ("a", "h"): [1]}
    reference = {"f": [pick.randint(0, 12) for _ in range(70)], "g": [3, 3, 4, 5]}
    rows = [(file, f, float(v)) for (file, f), own in values.items() for v in own] + [("c", "f", None)]
    table = spark.createDataFrame(rows, "file string, feature string, value double")
    other = spark.createDataFrame([(f, float(v)) for f, own in reference.items() for v in own], "feature string, value double")
    share = lambda own, x: sum(v <= x for v in own) / len(own)
    expected = {(file, f): max(abs(share(own, x) - share(reference[f], x)) for x in own + reference[f]) for (file, f), own in values.items() if f in reference}
    found = {(r.file, r.feature): r.ks for r in largest_gaps(table, other, ["file"]).collect()}
    assert found == pytest.approx(expected)
    assert {k: v for k, v in found.items() if k in [("b", "g")]} == {("b", "g"): 1.0}
    twice = {(r.file, r.feature): r.ks for r in largest_gaps(table.unionAll(table), other, ["file"]).collect()}
    assert twice == pytest.approx(found)


def test_best_pairs_of_a_hot_chain_with_ties(spark):
    pick = random.Random(6)
    pairs = [(i, 500 if i % 3 else i % 7, i % 2) for i in range(600)]
    # scores made up for the test
    scores = [(i, "P" if i % 2 else " q ", p, pick.choice([0.1, 0.5, 0.9, float("nan"), None]), 1) for i, (p, _, _) in enumerate(pairs)]
    labelled = spark.createDataFrame(pairs, "pair_id long, chain_id long, label int")
    sent = spark.createDataFrame(scores, "score_id long, predictor string, pair_id long, score double, submitted_at int").repartition(6)
    found = {(r.predictor, r.chain_id): r for r in top_contacts(sent, labelled).collect()}
    groups: dict = {}
    for (_, name, pair, score, _), (_, chain, label) in zip(scores, pairs):
        if score is not None and score == score:
            groups.setdefault((name.strip().lower(), chain), []).append((-score, pair, label))
    assert set(found) == set(groups)
    for key, own in groups.items():
        best = sorted(own)[:5]
        r = found[key]
        assert (r.n_scored, r.n_taken, r.n_contacts) == (len(own), len(best), sum(b[2] for b in best))
        assert r.precision == r.n_contacts / r.n_taken and r.base_rate == pytest.approx(sum(b[2] for b in own) / len(own))


def test_chains_without_residues_or_contacts(spark):
    pairs = spark.createDataFrame([(1, 1, 30), (1, 1, 8), (2, 0, 15), (3, 1, 15), (4, 1, 2), (9, 1, 9)], "chain_id long, label int, distance int")
    chains = spark.createDataFrame([(1, " acde "), (2, "AC"), (3, ""), (4, "A"), (5, "AAA")], "chain_id long, sequence string")
    found = {r.chain_id: r for r in contact_densities(pairs, chains).collect()}
    assert {i: (r.seq_length, r.n_contacts, r.contacts_per_residue, r.long_per_residue, r.ratio_to_median) for i, r in found.items()} == {
        1: (4, 2, 0.5, 0.25, 1.0), 2: (2, 0, 0.0, 0.0, 0.0), 3: (0, 1, None, None, None), 4: (1, 1, 1.0, 0.0, 2.0)}
