"""Training jobs that keep their models, and trials that hold out whole chains.

``train_from_csv`` trains from a folder of prepared samples. ``release_models`` saves a model
for each month of deliveries and goes on after the last saved one. ``train_forest`` saves
a forest with its encoders, to score later deliveries. The penalty search and the search for
suspect labels never score a chain with a model that was trained on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairclass.fields import CHOSEN, CHOSEN_HEADER_NAMES, LABEL, PAIR_FIELDS, PAIR_KEY, column_name
from pairclass.functions.keys import split_fraction, utc_day
from pairclass.operators.chain import Chain, FittedChain, saved_chain, to_fit
from pairclass.operators.current import current_pairs
from pairclass.operators.features import CategoryIndex, LabelIndex, MinMaxRanges
from pairclass.operators.forest import ForestModel
from pairclass.operators.logistic import LogisticModel
from pairclass.operators.metrics import roc_auc
from pairclass.operators.naive_bayes import NaiveBayesModel
from pairclass.operators.samples import DEFAULT_SEED, typed_samples
from pairclass.plans.delivery import prepare_narrow, type_fields
from pairclass.plans.experiment import PRESETS, Experiment, Preset, job_row
from pairclass.plans.quality import clean_records
from pairclass.session import materialize, work_path
from pairclass.sources import tables
from pairclass.sources.delimited import csv_scan, named_rows, read_csv
from pairclass.sources.header import Field, load_fields

_CSV_METRICS = ("n_read BIGINT, n_invalid BIGINT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE, error DOUBLE, "
                "auc DOUBLE")
_RELEASES = "month DATE, n_train BIGINT, n_test BIGINT"
#: The chosen fields and the class under their header-file names, in header order.
_PREPARED = [name for name, _ in PAIR_FIELDS if name in CHOSEN_HEADER_NAMES]


def prepared_samples(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The text of prepared samples, one column a field.

    With ``header``, columns are found by the names in each file's header line. Without, the files
    hold the six features and the class in header order.
    """
    if header:
        rows = read_csv(spark, path, _PREPARED)
    else:
        rows = csv_scan(spark, path)
        if len(rows.columns) != len(_PREPARED):
            raise ValueError(f"{path} has {len(rows.columns)} columns in its first line, not {len(_PREPARED)}")
    return rows.toDF(*map(column_name, _PREPARED))


def train_from_csv(spark: SparkSession, path: str, header: bool = True, preset: Preset = PRESETS["naive_bayes_60"]) -> DataFrame:
    """Train a preset on a CSV folder of prepared samples; one row of counts and test metrics.

    The samples have no key. A hash of all their text decides whether a row trains or tests, so
    repeats of a row are never on both sides.
    """
    rows = prepared_samples(spark, path, header).withColumn("u", split_fraction(F.concat_ws(",", *CHOSEN, LABEL), DEFAULT_SEED))
    exp = Experiment(spark, typed=typed_samples(rows, keep=["u"]))
    m = exp.metrics(exp.fit(preset))
    m.update(n_read=m["n_invalid"] + m["n_train"] + m["n_test"], error=None if m["accuracy"] is None else 1.0 - m["accuracy"])
    return job_row(spark, m, _CSV_METRICS)


def train_from_prepared_csv(spark: SparkSession, root: str) -> DataFrame:
    """The whole run: write the delivery lines' chosen fields as a CSV folder, then train from that folder."""
    folder = work_path(spark, "narrow_csv")
    prepare_narrow(spark, f"{root.rstrip('/')}/wide_lines.parquet", f"{root.rstrip('/')}/header_lines.parquet", folder)
    return train_from_csv(spark, folder)


def _known_then(typed: DataFrame) -> DataFrame:
    """Each pair's last row of each month, with the month that replaces it and the pair's first month."""
    pair = Window.partitionBy(PAIR_KEY)
    dated = typed.withColumn("month", F.trunc(utc_day("loaded_at"), "month"))
    rows = dated.select("*", F.lead("month").over(pair.orderBy("loaded_at")).alias("replaced"), F.min("month").over(pair).alias("first_month"))
    return rows.where("replaced is null or replaced > month").drop("loaded_at", PAIR_KEY)


def _month_model(stats: Sequence, month, smoothing: float) -> FittedChain:
    """Ranges and naive Bayes of the rows known before ``month``, from sums by label and time."""
    known = [r for r in stats if r["month"] < month and (r["replaced"] is None or r["replaced"] >= month)]
    low = tuple(min((r[f"min_{c}"] for r in known), default=None) for c in CHOSEN)
    high = tuple(max((r[f"max_{c}"] for r in known), default=None) for c in CHOSEN)
    sums = {}
    for label in {r["label"] for r in known}:
        own = [r for r in known if r["label"] == label]
        n = sum(r["n"] for r in own)
        sums[label] = (n, [0.5 * n if hi == lo else (sum(r[f"sum_{c}"] for r in own) - n * lo) / (hi - lo) for c, lo, hi in zip(CHOSEN, low, high)])
    return FittedChain(MinMaxRanges(tuple(CHOSEN), low, high), NaiveBayesModel.from_sums(CHOSEN, sums, smoothing))


def release_models(spark: SparkSession, deliveries: DataFrame, folder: str, smoothing: float = 1.0) -> DataFrame:
    """A naive Bayes model for each month, from the pairs as they were known when it began.

    Every month with deliveries gets one but the first. The models are saved under ``folder`` by
    month; one that is there already is kept, so a rerun only adds months. Each saved model is loaded
    back and measured on the pairs that first arrive in its month.

    A row is known from the month after its arrival until the month in which a later one replaces
    it. Sums by label, first and last month thus hold all that any month's model needs, and one pass
    over the deliveries is enough for all of them.
    """
    needed = deliveries.select(PAIR_KEY, "loaded_at", *CHOSEN, LABEL)
    rows = materialize(_known_then(typed_samples(needed, keep=[PAIR_KEY, "loaded_at"])), "monthly-rows")
    # one row of sums for each label and pair of months: bounded by the time span
    value = {c: F.col(c).cast("double") for c in CHOSEN}
    sums = rows.groupBy("valid", F.when(F.col("valid"), F.col("label")).alias("label"), "month", "replaced").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("month") == F.col("first_month")).alias("n_new"),
        *[f(value[c]).alias(f"{name}_{c}") for c in CHOSEN for name, f in (("sum", F.sum), ("min", F.min), ("max", F.max))]).collect()
    months = sorted({r["month"] for r in sums})[1:]
    stats = [r for r in sums if r["valid"]]
    new = rows.where("valid and month = first_month")
    released, scored = [], None
    for month in months:
        path = f"{folder.rstrip('/')}/{month:%Y-%m}"
        model = saved_chain(spark, path)
        if model is None:
            _month_model(stats, month, smoothing).save(spark, path)
            model = saved_chain(spark, path)
        n_train = sum(model.steps[-1].class_counts)
        released.append((month, n_train, sum(r["n_new"] for r in stats if r["month"] == month)))
        if n_train:
            tests = model.transform(new.where(F.col("month") == F.lit(month))).select("month", "label", "probability", "prediction")
            scored = tests if scored is None else scored.unionByName(tests)
    out = spark.createDataFrame(released, _RELEASES)
    if scored is None:
        return out.select("*", F.lit(None).cast("double").alias("accuracy"), F.lit(None).cast("double").alias("auc"))
    right = scored.groupBy("month").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    areas = roc_auc(scored, "probability", groups=["month"]).select("month", "auc")
    return out.join(right, "month", "left").join(areas, "month", "left").select("month", "n_train", "n_test", "accuracy", "auc")


def monthly_model_releases(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Monthly models of the pair records, saved under ``folder`` (a new work folder unless given)."""
    return release_models(spark, tables.pair_rows(spark, root), folder or work_path(spark, "model-releases"))


def chain_fold(folds: int) -> Column:
    """The fold of a row by a hash of its chain, so a chain is never divided."""
    return F.floor(split_fraction("chain_id", DEFAULT_SEED) * folds).cast("int")


class ChainFolds:
    """Labelled samples in folds of whole chains."""

    def __init__(self, spark: SparkSession, root: str, folds: int = 3):
        self.rows = Experiment(spark, root, keys=(PAIR_KEY, "chain_id")).rows.withColumn("fold", chain_fold(folds))
        found = self.rows.groupBy("fold").agg(F.collect_set("label").alias("labels")).collect()
        self.labels = {k: set() for k in range(folds)} | {r["fold"]: set(r["labels"]) for r in found}

    def trainable(self, fold: int) -> bool:
        """Whether the other folds have both labels."""
        return set().union(*(labels for k, labels in self.labels.items() if k != fold)) == {0, 1}

    def models(self, fold: int, settings: Sequence[tuple[float, float]]) -> list[LogisticModel]:
        """The logistic models of all folds but this one, for each penalty and L1 share."""
        return LogisticModel.fit_each(self.rows.where(F.col("fold") != fold), CHOSEN, settings, max_iter=1000)


def penalty_search_by_chain(spark: SparkSession, root: str, penalties: Sequence[float] = (0.3, 0.03, 0.003),
                            l1_shares: Sequence[float] = (0.8, 0.0), folds: int = 3) -> DataFrame:
    """Mean AUC of each logistic regression penalty on held-out chains; the best is chosen.

    Each fold is scored by all settings' models at once. A fold where either side lacks a label is left out.
    """
    data = ChainFolds(spark, root, folds)
    settings = [(r, a) for r in penalties for a in l1_shares]
    scored = None
    for fold in range(folds):
        if not data.trainable(fold) or data.labels[fold] != {0, 1}:
            continue
        margins = F.array(*[m.margin() for m in data.models(fold, settings)])
        held_out = data.rows.where(F.col("fold") == fold).select("fold", "label", F.posexplode(margins).alias("setting", "margin"))
        scored = held_out if scored is None else scored.unionByName(held_out)
    # one row for each setting and fold
    areas = [] if scored is None else roc_auc(scored, "margin", groups=["setting", "fold"]).orderBy("fold").collect()
    by_setting = [[r["auc"] for r in areas if r["setting"] == i] for i in range(len(settings))]
    means = [sum(found) / len(found) if found else None for found in by_setting]
    best = max(range(len(settings)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
    return spark.createDataFrame([(*s, len(by_setting[i]), means[i], i == best) for i, s in enumerate(settings)],
                                 "penalty DOUBLE, l1_share DOUBLE, n_folds INT, mean_auc DOUBLE, chosen BOOLEAN")


def suspect_labels(spark: SparkSession, root: str, penalty: float = 0.003, folds: int = 3) -> DataFrame:
    """Pairs whose class looks wrong to a model that never saw their chain.

    A label is suspect if the model finds the other class at least as likely as it does, on average, for pairs
    that have that other class.
    """
    data = ChainFolds(spark, root, folds)
    probability = F.lit(None).cast("double")
    for fold in range(folds):
        if data.labels[fold] and data.trainable(fold):
            chance = 1.0 / (1.0 + F.exp(-data.models(fold, [(penalty, 0.0)])[0].margin()))
            probability = F.when(F.col("fold") == fold, chance).otherwise(probability)
    scored = materialize(data.rows.select(PAIR_KEY, "chain_id", "label", probability.alias("probability")), "held-out-scores")
    limits = scored.agg(F.avg(F.when(F.col("label") == 1, F.col("probability"))).alias("t1"),
                        F.avg(F.when(F.col("label") == 0, 1 - F.col("probability"))).alias("t0")).first()
    other = F.when(F.col("label") == 0, F.col("probability") >= F.lit(limits["t1"])).otherwise(1 - F.col("probability") >= F.lit(limits["t0"]))
    return scored.select("*", other.alias("suspect"))


def train_forest(samples: DataFrame, fields: Sequence[Field], num_trees: int = 100) -> FittedChain:
    """A forest over every feature of the header file, with the encoders fitted on the same rows.

    ``samples`` are typed; their ``label`` is 0 or 1. Values that no sample has share a category of their own,
    so later deliveries that hold them can be scored.
    """
    features = [f.column for f in fields if f.column != LABEL]
    texts = [f.column for f in fields if f.column in features and f.kind == "nominal"]
    return Chain(to_fit(LabelIndex), to_fit(CategoryIndex, features=features, unseen="keep", texts=texts),
                 to_fit(ForestModel, features=features, num_trees=num_trees)).fit(samples)


def score_lines(lines: DataFrame, model: FittedChain) -> DataFrame:
    """The forest's share of label 1 and its label text for each typed line; null if a feature is missing."""
    features = model.steps[-1].features
    complete = F.lit(True)
    for feature in features:
        complete = complete & F.col(feature).isNotNull()
    scored = model.transform(lines.withColumn("label", F.when(F.col(LABEL).isin(0, 1), F.col(LABEL)).cast("int")))
    return scored.select("line_id", "label", F.when(complete, F.col("probability")).alias("probability"),
                         F.when(complete, F.col("predictedLabel")).alias("predicted_label"))


def forest_all_fields(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train a 100-tree forest on every field of flawless pair records, save it, and score the delivery lines.

    A model that ``folder`` (a new work folder unless given) already holds is used as it is.
    """
    fields = load_fields(tables.header_lines(spark, root))
    folder = folder or work_path(spark, "forest-of-all-fields")
    if saved_chain(spark, folder) is None:
        clean = clean_records(current_pairs(tables.pair_rows(spark, root)), fields)
        samples = type_fields(clean, fields, keep=[]).drop("n_bad").withColumnRenamed(LABEL, "label")
        train_forest(materialize(samples, "flawless-samples"), fields).save(spark, folder)
    lines = type_fields(named_rows(tables.wide_lines(spark, root), fields, keep=["line_id"]), fields)
    return score_lines(lines, saved_chain(spark, folder))
