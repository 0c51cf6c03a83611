"""Training from CSV folders, monthly releases, folds of whole chains, and forests over every field."""

from __future__ import annotations

import datetime as dt
import functools

import pytest
from conftest import data_dir
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairclass.fields import CHOSEN, KIND, LABEL
from pairclass.operators import logistic
from pairclass.operators.chain import saved_chain
from pairclass.plans import training
from pairclass.sources import tables


def test_training_from_csv_with_and_without_header(spark, scratch):
    rows = tables.pair_rows(spark, data_dir("sf0.01")).select(*CHOSEN, LABEL)
    rows.write.csv(f"{scratch}/bare", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    names = dict(zip(CHOSEN + [LABEL], training._PREPARED))
    # columns are found by name, whatever their order
    mixed = rows.withColumnsRenamed(names).select(*reversed(names.values()))
    mixed.write.csv(f"{scratch}/headed", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    bare = training.train_from_csv(spark, f"{scratch}/bare", header=False).first()
    assert bare == training.train_from_csv(spark, f"{scratch}/headed").first()
    assert bare.n_read == rows.count() == bare.n_invalid + bare.n_train + bare.n_test and bare.auc > 0.6


def test_saved_monthly_models_are_kept_and_continued(spark, scratch):
    deliveries = tables.pair_rows(spark, data_dir("sf0.01"))
    early = deliveries.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 4, 1)))
    first = training.release_models(spark, early, scratch).orderBy("month").collect()
    assert [r.month.month for r in first] == [2, 3]
    kept = saved_chain(spark, f"{scratch}/2024-03").steps
    every = training.release_models(spark, deliveries.where("class is not null"), scratch).orderBy("month").collect()
    assert saved_chain(spark, f"{scratch}/2024-03").steps == kept and len(every) == 12
    # the table has changed since, but February and March still use their saved models
    assert [r.n_train for r in every[:2]] == [r.n_train for r in first]


def test_months_without_usable_rows_are_still_released(spark, scratch):
    one = spark.range(1).select(*[F.lit("0.5" if KIND[c] == "real" else "1").alias(c) for c in CHOSEN])
    # deliveries made up for the test: pair 3 comes twice, pair 4 has no class, and no row is usable before March
    made = [(1, 1, None), (2, 2, "x"), (3, 3, "1"), (3, 3, "1"), (4, 4, None), (3, 5, "0"), (5, 5, "1"), (6, 5, "0")]
    parts = [one.withColumns({"pair_id": F.lit(p).cast("long"), "loaded_at": F.lit(dt.datetime(2024, m, 2)), LABEL: F.lit(c).cast("string")}) for p, m, c in made]
    releases = training.release_models(spark, functools.reduce(DataFrame.unionByName, parts), scratch)
    # the two months with a model are read for accuracy and for area; all counts are known by then
    assert releases._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 4
    found = releases.orderBy("month").collect()
    assert [tuple(r)[1:3] for r in found] == [(0, 0), (0, 1), (1, 0), (1, 2)]
    assert [r.accuracy for r in found] == [None, None, None, 0.5] and [r.auc for r in found] == [None, None, None, 0.5]
    assert training.release_models(spark, parts[0].limit(0), f"{scratch}/none").isEmpty()


def test_no_chain_is_on_both_sides_of_a_fold(spark):
    data = training.ChainFolds(spark, data_dir("sf0.01"))
    assert data.rows.groupBy("chain_id").agg(F.count_distinct("fold").alias("n")).where("n != 1").isEmpty()
    assert {r.fold for r in data.rows.select("fold").distinct().collect()} == {0, 1, 2} and all(map(data.trainable, range(3)))


def test_penalty_search_chooses_one_setting(spark):
    found = training.penalty_search_by_chain(spark, data_dir("sf0.01"), penalties=[0.3, 0.003]).collect()
    assert len(found) == 4 and {r.n_folds for r in found} == {3}
    assert [r.mean_auc for r in found if r.chosen] == [max(r.mean_auc for r in found)]
    # the strongest penalty removes every weight, so all margins are equal
    assert next(r.mean_auc for r in found if (r.penalty, r.l1_share) == (0.3, 0.8)) == 0.5


def test_flipped_labels_are_suspect_more_often(spark, scratch):
    rows = tables.pair_rows(spark, data_dir("sf0.01"))
    flip = F.col("pair_id") % 50 == 0
    turned = F.when(flip & (F.col(LABEL) == "0"), "1").when(flip & (F.col(LABEL) == "1"), "0").otherwise(F.col(LABEL))
    rows.withColumn(LABEL, turned).write.parquet(f"{scratch}/pair_rows.parquet")
    found = training.suspect_labels(spark, scratch).collect()
    share = lambda flipped: (lambda s: sum(s) / len(s))([r.suspect for r in found if (r.pair_id % 50 == 0) == flipped])
    assert share(True) > 2 * share(False) and all(0 < r.probability < 1 for r in found)


def test_settings_of_a_fold_share_its_assembled_rows(spark, monkeypatch):
    assembled, assemble = [], logistic.assemble
    monkeypatch.setattr(logistic, "assemble", lambda *a: assembled.append(1) or assemble(*a))
    found = training.penalty_search_by_chain(spark, data_dir("sf0.01"), penalties=[0.3, 0.03]).collect()
    assert len(found) == 4 and len(assembled) == 3
