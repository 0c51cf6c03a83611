"""Classification jobs over a dataset root: train, evaluate and report models.

Each function takes a session and the folder holding the tables and returns
a DataFrame. The job functions (``logreg_auc_10`` ... ``forest_100_trees``)
are the end-to-end runs: parse, split, fit, score and report one row of
metrics. The others expose one step or one fitted model as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairclass.fields import CHOSEN, KIND, LABEL, NUMERIC_FEATURES, PAIR_KEY
from pairclass.functions.parse import parse_as, parse_int
from pairclass.operators import samples as S
from pairclass.operators.current import current_pairs as latest_per_pair
from pairclass.operators.features import category_maps, label_index as fit_label_index
from pairclass.operators.split import keyed_split as add_side
from pairclass.operators.upsert import KeyedTable
from pairclass.plans.experiment import PRESETS, Experiment, job_row
from pairclass.session import work_path
from pairclass.sources import tables
from pairclass.sources.delimited import named_rows
from pairclass.sources.header import load_fields

_METRICS = "n_train BIGINT, n_test BIGINT, n_invalid BIGINT, accuracy DOUBLE, error DOUBLE"
_AUC_METRICS = ("n_train BIGINT, n_test BIGINT, n_invalid BIGINT, auc DOUBLE, auc_complement DOUBLE, "
                "accuracy DOUBLE, error DOUBLE")
_FOREST_METRICS = (_METRICS + ", num_trees INT, num_classes INT, num_features INT")


def _one_minus(x):
    return None if x is None else 1.0 - x


def current_pairs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One row per pair: its latest delivery, raw text unchanged.

    The deliveries are merged into a keyed target table (a new one under the
    checkpoint folder unless ``target`` names an existing one); merging the
    same deliveries again leaves the table as it is.
    """
    table = KeyedTable(spark, target or work_path(spark, "current_pairs"))
    rows = tables.pair_rows(spark, root)
    done = table.committed()
    table.upsert(rows, step=(done[-1] + 1) if done else 0)
    return table.read()


def typed_samples(spark: SparkSession, root: str) -> DataFrame:
    """Current pairs with the six chosen features and label parsed, and a valid flag."""
    return S.typed_samples(_narrow_current(spark, root, [*CHOSEN, LABEL]))


def labelled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows as a feature array beside the label."""
    return S.labelled_vectors(_narrow_current(spark, root, [*CHOSEN, LABEL]))


def keyed_split(spark: SparkSession, root: str, train_share: float = 0.6) -> DataFrame:
    """Train or test side of each valid row by the seeded hash of its pair_id."""
    rows = S.labelled_rows(_narrow_current(spark, root, [*CHOSEN, LABEL]))
    return add_side(rows.select(PAIR_KEY, "u"), PAIR_KEY, train_share).select(PAIR_KEY, "u", "side")


def minmax_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Scaler fitted on all valid rows: each chosen feature's min and max."""
    return Experiment(spark, root).ranges.to_frame(spark)


def minmax_scaled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows with the six features rescaled to [0, 1] by the fitted ranges."""
    exp = Experiment(spark, root)
    scaled = exp.ranges.transform(exp.rows)
    return scaled.select(PAIR_KEY, "label", F.array(*[F.col(c) for c in exp.features]).alias("scaled"))


def _narrow_current(spark: SparkSession, root: str, columns) -> DataFrame:
    rows = tables.pair_rows(spark, root).select(PAIR_KEY, "loaded_at", *columns)
    return latest_per_pair(rows)


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Label indexer fitted on all valid rows: most frequent label first."""
    rows = S.labelled_rows(_narrow_current(spark, root, [*CHOSEN, LABEL]))
    return fit_label_index(rows, "label")


def categorical_feature_maps(spark: SparkSession, root: str, max_categories: int = 4) -> DataFrame:
    """Numeric features with at most four distinct parsed values, and their category indexes."""
    cur = _narrow_current(spark, root, NUMERIC_FEATURES)
    parsed = cur.select(*[parse_as(c, KIND[c]).alias(c) for c in NUMERIC_FEATURES])
    return category_maps(parsed, NUMERIC_FEATURES, max_categories)


def _classic_job(spark: SparkSession, root: str, preset_name: str, with_auc: bool = False):
    exp = Experiment(spark, root)
    fitted = exp.fit(PRESETS[preset_name])
    return exp.metrics(fitted, with_auc), fitted


def logreg_auc_10(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net logistic regression, at most 10 iterations, 60/40: test AUC and accuracy."""
    m, _ = _classic_job(spark, root, "logreg_10", with_auc=True)
    m.update(auc_complement=_one_minus(m["auc"]), error=_one_minus(m["accuracy"]))
    return job_row(spark, m, _AUC_METRICS)


def logreg_auc_1000(spark: SparkSession, root: str) -> DataFrame:
    """As logreg_auc_10 with up to 1000 iterations, so the fit reaches the optimum."""
    m, _ = _classic_job(spark, root, "logreg_1000", with_auc=True)
    m.update(auc_complement=_one_minus(m["auc"]), error=_one_minus(m["accuracy"]))
    return job_row(spark, m, _AUC_METRICS)


def naive_bayes_60_40(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scaled multinomial naive Bayes, smoothing 1.0, 60/40: test accuracy."""
    m, _ = _classic_job(spark, root, "naive_bayes_60")
    m.update(error=_one_minus(m["accuracy"]))
    return job_row(spark, m, _METRICS)


def naive_bayes_70_30(spark: SparkSession, root: str) -> DataFrame:
    """As naive_bayes_60_40 with a 70/30 split and smoothing 0.5."""
    m, _ = _classic_job(spark, root, "naive_bayes_70")
    m.update(error=_one_minus(m["accuracy"]))
    return job_row(spark, m, _METRICS)


def naive_bayes_train_scaler(spark: SparkSession, root: str) -> DataFrame:
    """60/40 naive Bayes with the scaler fitted on training rows only and clipping."""
    exp = Experiment(spark, root)
    fitted = exp.fit(PRESETS["naive_bayes_60"], fit_on="train")
    m = exp.metrics(fitted, with_auc=False)
    m.update(error=_one_minus(m["accuracy"]))
    return job_row(spark, m, _METRICS)


def _forest_job(spark: SparkSession, root: str, preset_name: str) -> DataFrame:
    m, fitted = _classic_job(spark, root, preset_name)
    f = fitted.model.forest
    m.update(error=_one_minus(m["accuracy"]), num_trees=int(f.getNumTrees),
             num_classes=int(f.numClasses), num_features=int(f.numFeatures))
    return job_row(spark, m, _FOREST_METRICS)


def forest_10_trees(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 10 trees on indexed labels and categories, 70/30: accuracy and size."""
    return _forest_job(spark, root, "forest_10")


def forest_100_trees(spark: SparkSession, root: str) -> DataFrame:
    """As forest_10_trees with 100 trees."""
    return _forest_job(spark, root, "forest_100")


def preset_comparison(spark: SparkSession, root: str) -> DataFrame:
    """All six presets on the same rows: split sizes, test AUC and accuracy side by side."""
    exp = Experiment(spark, root)
    rows = []
    for name, preset in PRESETS.items():
        m = exp.metrics(exp.fit(preset))
        rows.append((name, preset.train_share, m["n_train"], m["n_test"], m["auc"], m["accuracy"]))
    return spark.createDataFrame(
        rows, "preset STRING, train_share DOUBLE, n_train BIGINT, n_test BIGINT, auc DOUBLE, accuracy DOUBLE"
    )


def logreg_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Weights on the original feature scale and the intercept of the 1000-iteration model."""
    exp = Experiment(spark, root)
    return exp.fit(PRESETS["logreg_1000"]).model.to_frame(spark)


def logreg_scores(spark: SparkSession, root: str) -> DataFrame:
    """Margin, probability and predicted class of every valid row, both sides."""
    exp = Experiment(spark, root)
    model = exp.fit(PRESETS["logreg_1000"]).model
    scored = model.transform(exp.rows)
    side = F.when(F.col("u") < 0.6, "train").otherwise("test")
    return scored.select(PAIR_KEY, side.alias("side"), "label", "margin", "probability",
                         F.col("prediction").cast("int").alias("prediction"))


def naive_bayes_model(spark: SparkSession, root: str) -> DataFrame:
    """Log priors and per-feature log likelihoods of the 60/40, smoothing 1.0 model."""
    exp = Experiment(spark, root)
    return exp.fit(PRESETS["naive_bayes_60"]).model.to_frame(spark)


def naive_bayes_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per-class raw scores, class-1 probability and prediction of the 60/40 test rows."""
    exp = Experiment(spark, root)
    test = exp.fit(PRESETS["naive_bayes_60"]).test
    return test.select(PAIR_KEY, "label", "raw_0", "raw_1", "probability", "prediction")


def forest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """10-tree forest scores of the 70/30 test rows, decoded to label text."""
    exp = Experiment(spark, root)
    test = exp.fit(PRESETS["forest_10"]).test
    return test.select(PAIR_KEY, "label", "probability", F.col("predictedLabel").alias("predicted_label"))


def forest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size of the 100-tree forest: trees, classes, features, nodes and depth."""
    exp = Experiment(spark, root)
    return exp.fit(PRESETS["forest_100"]).model.summary(spark)


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Each chosen feature's share of the 100-tree forest's impurity reduction."""
    exp = Experiment(spark, root)
    return exp.fit(PRESETS["forest_100"]).model.importances(spark)


def score_new_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Score newly delivered wide-file lines with the naive Bayes model of the pair records.

    The lines are named by the header file and parsed like pair records;
    lines with any of the seven fields missing or invalid are left out. The
    scaler ranges come from the pair records and are not clipped.
    """
    exp = Experiment(spark, root)
    fitted = exp.fit(PRESETS["naive_bayes_60"])
    fields = load_fields(tables.header_lines(spark, root))
    lines = named_rows(tables.wide_lines(spark, root), fields, keep=("line_id",))
    typed = lines.select("line_id", *[parse_as(c, KIND[c]).cast("double").alias(c) for c in CHOSEN],
                         parse_int(LABEL).alias("label"))
    ok = F.col("label").isin(0, 1)
    for c in CHOSEN:
        ok = ok & F.col(c).isNotNull()
    scored = fitted.chain.transform(typed.where(ok))
    return scored.select("line_id", "label", "probability", "prediction")
