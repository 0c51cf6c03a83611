"""Chains of steps: fitting order, unseen values, and saving."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from pairclass.operators import forest
from pairclass.operators.chain import Chain, saved_chain, to_fit
from pairclass.operators.features import CategoryIndex, LabelIndex, MinMaxRanges
from pairclass.operators.forest import ForestModel
from pairclass.operators.logistic import LogisticModel
from pairclass.operators.naive_bayes import NaiveBayesModel
from pairclass.plans.experiment import PRESETS, Experiment


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, float(i % 7), float(i % 3), "HEC"[i % 3], int(i % 7 > 3)) for i in range(210)],
                                 "pair_id long, a double, b double, shape string, label int")


def test_each_step_learns_from_what_those_before_it_return(spark, rows):
    chain = Chain(to_fit(MinMaxRanges, columns=["a", "b"]), to_fit(MinMaxRanges, columns=["a"]), to_fit(NaiveBayesModel, features=["a", "b"])).fit(rows)
    assert (chain.steps[0].mins, chain.steps[0].maxs) == ((0.0, 0.0), (6.0, 2.0))
    assert (chain.steps[1].mins, chain.steps[1].maxs) == ((0.0,), (1.0,))
    by_hand = NaiveBayesModel.fit(chain.steps[0].transform(rows), ["a", "b"])
    assert chain.steps[2].log_theta == by_hand.log_theta
    # ranges that were fitted on other rows are used as they are
    fixed = MinMaxRanges(("a", "b"), (0.0, 0.0), (60.0, 20.0))
    assert Chain(fixed, to_fit(NaiveBayesModel, features=["a", "b"])).fit(rows).steps[0] is fixed


@pytest.mark.parametrize("kind", ["naive_bayes", "logistic", "forest"])
def test_a_saved_chain_scores_alike(spark, rows, scratch, kind):
    steps = {
        "naive_bayes": (to_fit(MinMaxRanges, columns=["a", "b"], clip=True), to_fit(NaiveBayesModel, features=["a", "b"])),
        "logistic": (to_fit(LogisticModel, features=["a", "b"], reg=0.01),),
        "forest": (to_fit(LabelIndex), to_fit(CategoryIndex, features=["a", "b", "shape"], unseen="keep", texts=["shape"]),
                   to_fit(ForestModel, features=["a", "b", "shape"], num_trees=3)),
    }[kind]
    chain = Chain(*steps).fit(rows)
    assert saved_chain(spark, f"{scratch}/model") is None
    chain.save(spark, f"{scratch}/model")
    back = saved_chain(spark, f"{scratch}/model")
    scores = lambda c: sorted((r.pair_id, r.probability, r.prediction) for r in c.transform(rows).collect())
    assert scores(back) == scores(chain)
    with pytest.raises(FileExistsError):
        chain.save(spark, f"{scratch}/model")


def test_values_not_seen_in_training(spark, rows):
    fresh = spark.createDataFrame([(1, 2.0, -99.0, "X", 1), (2, 2.0, 1.0, "H", None), (3, 2.0, None, None, 5)], rows.schema)
    steps = lambda unseen: (to_fit(LabelIndex), to_fit(CategoryIndex, features=["a", "b", "shape"], unseen=unseen, texts=["shape"]),
                            to_fit(ForestModel, features=["a", "b", "shape"], num_trees=3))
    scored = {r.pair_id: r for r in Chain(*steps("keep")).fit(rows).transform(fresh).collect()}
    assert list(scored[1].encoded)[1:] == [3.0, 3.0] and list(scored[2].encoded)[1:] == [1.0, 2.0]
    assert all(0 <= r.probability <= 1 for r in scored.values())
    assert scored[1].indexedLabel is not None and scored[2].indexedLabel is None and scored[3].indexedLabel is None
    with pytest.raises(Exception, match="not seen in training"):
        Chain(*steps("error")).fit(rows).transform(fresh.where("pair_id = 1")).collect()


def test_encoders_of_a_preset_can_learn_from_training_rows_only(spark):
    exp = Experiment(spark, data_dir("sf0.01"))
    preset = PRESETS["forest_10"]
    before, along = exp.fit(preset), exp.fit(preset, fit_on="train")
    assert before.chain.steps[1].unseen == "error" and along.chain.steps[1].unseen == "keep"
    assert along.chain.steps[0].labels == ("0", "1")
    majority = exp.test(0.7).where("label = 0").count() / exp.test(0.7).count()
    assert exp.metrics(along, with_auc=False)["accuracy"] > majority
    with pytest.raises(ValueError, match="fit_on"):
        exp.fit(preset, fit_on="test")


def test_large_training_sets_are_dealt_out_to_more_tasks(spark, monkeypatch):
    rows = spark.range(4000).coalesce(1).select(F.col("id").cast("double").alias("a"), F.when(F.col("id") % 3 == 0, "1").otherwise("0").alias("label"))
    encoded = CategoryIndex.fit(rows, features=["a"]).transform(LabelIndex.fit(rows).transform(rows))
    assert forest.dealt_out(encoded, 1, 100).rdd.getNumPartitions() == 1
    # a row with the draws of 100 trees takes more than 400 bytes
    monkeypatch.setattr(forest, "TASK_BYTES", 40_000)
    tasks = forest.dealt_out(encoded, 1, 100).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) <= 100
    assert ForestModel.fit(encoded, ["a"], num_trees=100).forest.getNumTrees == 100
