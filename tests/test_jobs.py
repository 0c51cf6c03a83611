"""End-to-end jobs: restarts, replays, approximations within bounds, odd input."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from pairclass.fields import CHOSEN, TEXT_COLUMNS
from pairclass.operators.current import latest_rows
from pairclass.plans import classify, history, predictors, quality
from pairclass.sources.tables import header_lines, pair_rows

T0 = dt.datetime(2024, 5, 1)


def _made_up_pairs(spark, n_pairs: int, seed: int):
    """Invented pair records: repeats, redeliveries and a dirty class now and then."""
    rnd = random.Random(seed)
    rows = []
    for p in range(n_pairs):
        for version in range(rnd.choice([1, 1, 2, 3])):
            loaded = T0 + dt.timedelta(days=rnd.randint(0, 9), hours=version * 30)
            cls = rnd.choice(["0", "1", "1", " 0 ", "?", None])
            vals = {c: str(rnd.randint(-3, 3)) for c in TEXT_COLUMNS}
            vals["class"] = cls
            row = (p, 500 if p % 3 == 0 else p, 1, 9, *[vals[c] for c in TEXT_COLUMNS],
                   loaded - dt.timedelta(hours=rnd.choice([1, 60])), loaded)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
    schema = pair_rows(spark, data_dir("sf0.001")).schema
    return spark.createDataFrame(rows, schema)


def _write_parts(df, folder: str, parts: int, start: int = 0):
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=4)):
        part.coalesce(1).write.parquet(f"{folder}/part{start + i}")


def test_replay_days_in_parts_matches_one_pass(spark, scratch):
    rows = _made_up_pairs(spark, 150, 7)
    whole = history.replay_days(spark, rows, f"{scratch}/a")
    history.replay_days(spark, rows, f"{scratch}/b", days_per_step=1, until_day=dt.date(2024, 5, 4))
    parted = history.replay_days(spark, rows, f"{scratch}/b", days_per_step=2)
    assert sorted(whole.collect()) == sorted(parted.collect())
    again = history.replay_days(spark, rows, f"{scratch}/b")
    assert sorted(again.collect()) == sorted(parted.collect())
    last = max(whole.collect(), key=lambda r: r.load_day)
    assert last.n_pairs == latest_rows(rows).count()
    total = whole.agg(F.sum("n_inserted")).first()[0]
    assert total == rows.select("pair_id").distinct().count()


def test_forest_beats_majority(spark):
    root = data_dir("sf0.01")
    r = classify.forest_10_trees(spark, root).first()
    labels = classify.keyed_split(spark, root, 0.7).where("side = 'test'").join(
        classify.labelled_vectors(spark, root), "pair_id")
    majority = labels.groupBy("label").count().agg(F.max("count")).first()[0] / labels.count()
    assert r.accuracy > majority and r.num_trees == 10 and r.num_features == 6
    assert r.n_test == labels.count()


def test_forest_summary_bounds(spark):
    r = classify.forest_summary(spark, data_dir("sf0.001")).first()
    assert r.num_trees == 100 and 100 <= r.total_nodes <= 6300 and 0 <= r.max_depth <= 5


def test_logreg_scores_follow_coefficients(spark):
    root = data_dir("sf0.01")
    w = {r.term: r.weight for r in classify.logreg_coefficients(spark, root).collect()}
    scores = classify.logreg_scores(spark, root).join(classify.labelled_vectors(spark, root), ["pair_id", "label"])
    for r in scores.limit(50).collect():
        m = w["(intercept)"] + sum(w[c] * x for c, x in zip(CHOSEN, r.features))
        assert r.margin == pytest.approx(m, abs=1e-9)
        assert r.prediction == int(r.probability > 0.5)


def test_binned_auc_close_to_exact(spark):
    root = data_dir("sf0.01")
    exact = {r.predictor: r.auc for r in predictors.roc_auc_by_predictor(spark, root).collect()}
    for r in predictors.roc_auc_binned(spark, root).collect():
        assert abs(r.auc - exact[r.predictor]) <= 0.002


def test_current_pairs_merge_is_idempotent(spark, scratch):
    root = data_dir("sf0.001")
    first = sorted(classify.current_pairs(spark, root, target=f"{scratch}/t").collect())
    again = sorted(classify.current_pairs(spark, root, target=f"{scratch}/t").collect())
    assert first == again and len(first) == pair_rows(spark, root).select("pair_id").distinct().count()


def test_validation_writes_clean_rows_bad_cells_and_counts(spark, scratch):
    root = data_dir("sf0.001")
    bad = quality.validate_pair_rows(spark, root, f"{scratch}/out")
    counts = spark.read.parquet(f"{scratch}/out/counts").first()
    assert counts.quarantined_cells == bad.count() > 0
    assert counts.clean_rows == spark.read.parquet(f"{scratch}/out/clean").count() > 0
    clean = spark.read.parquet(f"{scratch}/out/clean")
    assert clean.join(bad, ["pair_id", "loaded_at"]).isEmpty()


def test_preset_comparison_agrees_with_each_job(spark):
    root = data_dir("sf0.01")
    rows = {r.preset: r for r in classify.preset_comparison(spark, root).collect()}
    jobs_by_preset = {
        "logreg_10": classify.logreg_auc_10, "logreg_1000": classify.logreg_auc_1000,
        "naive_bayes_60": classify.naive_bayes_60_40, "naive_bayes_70": classify.naive_bayes_70_30,
        "forest_10": classify.forest_10_trees,
    }
    for preset, job in jobs_by_preset.items():
        one = job(spark, root).first()
        r = rows[preset]
        assert (r.n_train, r.n_test) == (one.n_train, one.n_test), preset
        assert r.accuracy == pytest.approx(one.accuracy, abs=1e-12), preset
        if "auc" in one.asDict():
            assert r.auc == pytest.approx(one.auc, abs=1e-12), preset
    assert set(rows) == set(jobs_by_preset) | {"forest_100"}
    assert rows["naive_bayes_60"].train_share == 0.6 and rows["forest_100"].train_share == 0.7


def test_forest_predictions_and_importance_are_consistent(spark):
    root = data_dir("sf0.01")
    preds = classify.forest_predictions(spark, root).collect()
    n_test = classify.keyed_split(spark, root, 0.7).where("side = 'test'").count()
    assert len(preds) == n_test
    for r in preds:
        assert 0.0 <= r.probability <= 1.0
        assert r.predicted_label == ("1" if r.probability > 0.5 else "0") or r.probability == 0.5
    imp = classify.forest_feature_importance(spark, root).collect()
    assert [r.feature for r in imp] == CHOSEN and sum(r.importance for r in imp) == pytest.approx(1.0)
