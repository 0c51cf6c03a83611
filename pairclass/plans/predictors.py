"""Evaluation of outside predictors' submitted scores against current contact labels.

A predictor may resubmit a score for a pair; only its latest submission
counts. Predictor names arrive in mixed case and with stray spaces and are
folded together. Labels are the current class of each pair, kept when it
parses to 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairclass.fields import PAIR_KEY
from pairclass.functions.keys import split_fraction
from pairclass.functions.names import predictor_name
from pairclass.functions.parse import parse_int
from pairclass.operators import metrics as M
from pairclass.operators.current import current_pairs, latest_rows
from pairclass.operators.distributions import with_parts
from pairclass.plans.classify import naive_bayes_scores
from pairclass.session import materialize
from pairclass.sources import tables

#: A row drawn with replacement from very many appears at most 0, 1, 2, ... times with these chances.
AT_MOST = (0.367879, 0.735759, 0.919699, 0.981012, 0.99634, 0.999406)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each predictor's latest score per pair: latest submitted_at, then larger score_id.

    A null latest score stays null. Keyed by (predictor, pair), so a
    predictor that sends a third of all scores still spreads over its pairs.
    """
    named = scores.select(predictor_name().alias("predictor"), PAIR_KEY, "score_id", "score", "submitted_at")
    return latest_rows(named, key=["predictor", PAIR_KEY], order=["submitted_at", "score_id"])


def current_labels(pair_rows: DataFrame) -> DataFrame:
    """(pair_id, label) for current pairs whose class parses to 0 or 1."""
    cur = current_pairs(pair_rows.select(PAIR_KEY, "loaded_at", "class"))
    return cur.select(PAIR_KEY, parse_int("class").alias("label")).where(F.col("label").isin(0, 1))


def scored_rows(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest non-null scores that meet a usable label, one row per predictor and pair."""
    latest = latest_scores(scores).where(F.col("score").isNotNull())
    return latest.join(labels, PAIR_KEY).select("predictor", PAIR_KEY, "score", "label")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return scored_rows(tables.submitted_scores(spark, root), current_labels(tables.pair_rows(spark, root)))


def latest_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Each predictor's latest score per pair, predictor names folded."""
    return latest_scores(tables.submitted_scores(spark, root))


def roc_auc_by_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of each predictor's latest scores, ties counted half."""
    return M.roc_auc(_scored(spark, root), "score", groups=["predictor"])


def roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """Cheap approximate AUC per predictor from a fixed grid of score bins."""
    return M.roc_auc_binned(_scored(spark, root), "score", groups=["predictor"])


def _confusion(spark: SparkSession, root: str) -> DataFrame:
    rows = _scored(spark, root).withColumn("prediction", M.above_half("score"))
    return M.confusion(rows, "prediction", groups=["predictor"])


def accuracy_by_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and error of each predictor, reading a score above one half as class 1."""
    return _confusion(spark, root).select("predictor", "n_scored", "accuracy", "error")


def confusion_by_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts at threshold one half, with true-positive and true-negative rates."""
    return _confusion(spark, root).select("predictor", "tp", "fp", "tn", "fn", "tpr", "tnr")


def roc_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """Each predictor's ROC curve: one point per distinct score threshold."""
    return M.roc_points(_scored(spark, root), "score", groups=["predictor"])


def predictor_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Predictors ranked by AUC, with accuracy, coverage of labelled pairs and counts."""
    labels = current_labels(tables.pair_rows(spark, root))
    scored = scored_rows(tables.submitted_scores(spark, root), labels)
    n_labelled = labels.count()
    auc = M.roc_auc(scored, "score", groups=["predictor"])
    conf = M.confusion(scored.withColumn("prediction", M.above_half("score")), "prediction", groups=["predictor"])
    board = auc.join(conf.select("predictor", "accuracy", "n_scored"), "predictor")
    # one row per predictor: the ranking window is small
    order = Window.orderBy(F.col("auc").desc_nulls_last())
    return board.select(
        "predictor", F.rank().over(order).cast("int").alias("rank"), "auc", "accuracy",
        (F.col("n_scored") / F.lit(float(max(n_labelled, 1)))).alias("coverage"), "n_scored",
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Mean score and contact rate of each predictor's score deciles; for a calibrated predictor they are close.

    ``scored`` has ``predictor``, ``score`` and ``label``. Equal scores share a decile.
    """
    placed = with_parts(materialize(scored.select("predictor", "score", "label"), "scored"), ["predictor"], "score")
    return placed.groupBy("predictor", F.col("part").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("score").alias("mean_score"), F.avg("label").alias("contact_rate"))


def predictor_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whether each predictor's scores can be read as contact probabilities, by deciles."""
    return calibration(_scored(spark, root).where(~F.isnan("score")))


def compared_with_model(scores: DataFrame, model: DataFrame) -> DataFrame:
    """Each predictor's AUC and the model's over the pairs that both have scored.

    ``model`` has ``pair_id``, ``label`` and ``probability`` of held-out pairs.
    """
    sure = latest_scores(scores).where(F.col("score").isNotNull() & ~F.isnan("score"))
    both = materialize(sure.join(model, PAIR_KEY).select("predictor", "label", "score", "probability"), "common-pairs")
    own = M.roc_auc(both, "probability", groups=["predictor"]).select("predictor", F.col("auc").alias("model_auc"))
    outside = M.roc_auc(both, "score", groups=["predictor"])
    return outside.withColumnRenamed("auc", "predictor_auc").join(own, "predictor").select("predictor", "n_pos", "n_neg", "predictor_auc", "model_auc")


def model_versus_predictors(spark: SparkSession, root: str) -> DataFrame:
    """The 60/40 naive Bayes model beside each outside predictor, on the same held-out pairs."""
    model = naive_bayes_scores(spark, root).select(PAIR_KEY, "label", "probability")
    return compared_with_model(tables.submitted_scores(spark, root), model)


def combined(scores: DataFrame, labels: DataFrame, train_share: float = 0.6) -> DataFrame:
    """One contact probability per pair from the latest scores of all predictors.

    A score counts by its decile among its predictor's scores. What a decile is worth is learned from training
    pairs: how much more often contacts than other pairs score there. So a predictor weighs as much as it has proved
    reliable, and only the order of its scores matters. The worths of a pair's scores are added to the
    prior, as if predictors erred independently.
    """
    sure = latest_scores(scores).where(F.col("score").isNotNull() & ~F.isnan("score"))
    train = F.col("label").isNotNull() & (split_fraction(PAIR_KEY) < train_share)
    known = materialize(sure.join(labels, PAIR_KEY, "left").select("predictor", PAIR_KEY, "score", "label", train.alias("train")), "sure-scores")
    placed = materialize(with_parts(known, ["predictor"], "score"), "placed-scores")
    # one row for each predictor and decile
    n = lambda label: F.sum((F.col("train") & (F.col("label") == label)).cast("long"))
    deciles = placed.groupBy("predictor", "part").agg(F.coalesce(n(1), F.lit(0)).alias("pos"), F.coalesce(n(0), F.lit(0)).alias("neg"))
    predictor = Window.partitionBy("predictor")
    chance = lambda c: (F.col(c) + 1) / (F.sum(c).over(predictor) + 10)
    worth = materialize(deciles.select("predictor", "part", F.ln(chance("pos") / chance("neg")).alias("worth")), "decile-worths")
    pairs = materialize(placed.join(worth, ["predictor", "part"]).groupBy(PAIR_KEY).agg(
        F.max("train").alias("train"), F.max("label").alias("label"), F.count(F.lit(1)).alias("n_predictors"), F.sum("worth").alias("worth")), "pair-worths")
    prior = pairs.where("train").agg(F.ln((F.coalesce(F.sum("label"), F.lit(0)) + 1) / (F.coalesce(F.sum(1 - F.col("label")), F.lit(0)) + 1))).first()[0]
    return pairs.select(PAIR_KEY, F.when(F.col("train"), "train").otherwise("test").alias("side"), "label", "n_predictors",
                        (1 / (1 + F.exp(-(F.lit(prior) + F.col("worth"))))).alias("probability"))


def combine_predictors(spark: SparkSession, root: str) -> DataFrame:
    """The outside predictors' scores merged into one contact probability per scored pair."""
    return combined(tables.submitted_scores(spark, root), current_labels(tables.pair_rows(spark, root)))


def times_drawn(chain: str, draws: int):
    """How often a chain appears in each of ``draws`` redrawn sets of chains (an array), by hashes of draw and chain."""
    by_chance = F.transform(F.sequence(F.lit(1), F.lit(draws)), lambda r: split_fraction(F.concat_ws(":", r.cast("string"), F.col(chain).cast("string"))))
    return F.transform(by_chance, lambda v: sum((v >= t).cast("int") for t in AT_MOST))


def ranking_ranges(scored: DataFrame, draws: int = 200) -> DataFrame:
    """Each predictor's AUC, its range over redrawn sets of chains, and how often it leads.

    ``scored`` has ``predictor``, ``chain_id``, ``score`` and ``label``. A chain's rows are drawn together, because pairs of one
    chain are alike. The range leaves out the lowest and the highest fortieth of the draws.
    """
    # rows of a chain with equal scores count together, so draws multiply counts instead of rows
    counts = materialize(scored.groupBy("predictor", "chain_id", "score").agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")), "chain-scores")
    # draws are hashed once a chain, not for each of its scores; draw 0 takes every chain once
    chains = counts.select("chain_id").distinct().select(
        F.col("chain_id").alias("chain"), F.concat(F.array(F.lit(1)), times_drawn("chain_id", draws)).cast("array<tinyint>").alias("all_times"))
    chains = materialize(chains, "drawn-chains")
    # a predictor's equal scores, at most one for each chain, meet before they become a row for every draw; those rows are then never shuffled
    drawn = counts.join(chains, F.col("chain_id").eqNullSafe(F.col("chain"))).repartition("predictor", "score").select(
        "predictor", "score", "pos", "neg", F.posexplode("all_times").alias("draw", "times")).where("times > 0")
    times = lambda c: F.sum((F.col(c) * F.col("times")).cast("double"))
    by_score = drawn.groupBy("predictor", "draw", "score").agg(times("pos").alias("n_pos"), times("neg").alias("n_neg"))
    # stored, because dealing them out by range reads them twice
    by_score = materialize(by_score, "drawn-scores")
    areas = materialize(M.auc_from_counts(by_score, "score", ["predictor", "draw"]), "drawn-areas")
    best = areas.groupBy("draw").agg(F.max("auc").alias("best"))
    again = areas.where("draw > 0").join(best, "draw").groupBy("predictor").agg(
        F.sort_array(F.collect_list("auc")).alias("found"), F.sum((F.col("auc") >= F.col("best") - 1e-9).cast("int")).alias("led"))
    n = F.size("found")
    edge = F.ceil(n / 40).cast("int")
    at = lambda place: F.when(n > 0, F.try_element_at("found", place))
    return areas.where("draw = 0").select("predictor", "auc").join(again, "predictor", "left").select(
        "predictor", "auc", F.coalesce(n, F.lit(0)).alias("n_draws"), at(edge).alias("auc_low"), at(n - edge + 1).alias("auc_high"),
        (F.coalesce("led", F.lit(0)) / F.lit(float(draws))).alias("share_first"))


def ranking_confidence(spark: SparkSession, root: str, draws: int = 200) -> DataFrame:
    """How far the ranking of predictors can be trusted, from 200 redrawn sets of chains."""
    pairs = current_pairs(tables.pair_rows(spark, root).select(PAIR_KEY, "loaded_at", "class", "chain_id"))
    labels = pairs.select(PAIR_KEY, "chain_id", parse_int("class").alias("label")).where(F.col("label").isin(0, 1))
    sure = latest_scores(tables.submitted_scores(spark, root)).where(F.col("score").isNotNull() & ~F.isnan("score"))
    return ranking_ranges(sure.join(labels, PAIR_KEY), draws)
