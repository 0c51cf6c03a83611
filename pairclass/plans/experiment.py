"""The six classification presets and the experiment that runs them.

Every preset reads the current pair records, parses the six chosen features
and the class, keeps valid rows, and splits them by the seeded key hash. The
presets differ only in the learner and its parameters:

========== =============== ===== =========================================
preset     learner         train parameters
========== =============== ===== =========================================
logreg_10       logistic   0.6   10 iterations, penalty 0.3, L1 share 0.8
logreg_1000     logistic   0.6   1000 iterations, penalty 0.3, L1 share 0.8
naive_bayes_60  naive Bayes 0.6  min-max scaled, smoothing 1.0
naive_bayes_70  naive Bayes 0.7  min-max scaled, smoothing 0.5
forest_10       forest     0.7   10 trees, labels and categories indexed
forest_100      forest     0.7   100 trees, labels and categories indexed
========== =============== ===== =========================================

Each preset is a chain of steps (:mod:`pairclass.operators.chain`). The scaler and
the label and category indexers are fitted on all valid rows before the split, so
every preset sees the same encodings. With ``fit_on='train'`` they are fitted on the
training rows, along with the model: scaled values are clipped then, and values
that no training row had share one more category.

The typed table is computed once per experiment (for pair records, one scan and one
shuffle) and written as Parquet to the shared checkpoint folder,
because fits and evaluations pass over it several times.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairclass.fields import CHOSEN, LABEL, PAIR_KEY
from pairclass.functions.keys import split_fraction
from pairclass.operators.chain import Chain, FittedChain, to_fit
from pairclass.operators.current import current_pairs
from pairclass.operators.features import CategoryIndex, LabelIndex, MinMaxRanges
from pairclass.operators.forest import ForestModel
from pairclass.operators.logistic import LogisticModel
from pairclass.operators.metrics import roc_auc
from pairclass.operators.naive_bayes import NaiveBayesModel
from pairclass.operators.samples import DEFAULT_SEED, typed_samples
from pairclass.session import materialize
from pairclass.sources.tables import pair_rows


@dataclass(frozen=True)
class Preset:
    name: str
    learner: str
    train_share: float
    params: dict = field(default_factory=dict)


PRESETS = {
    "logreg_10": Preset("logreg_10", "logistic", 0.6, {"max_iter": 10, "reg": 0.3, "l1_ratio": 0.8}),
    "logreg_1000": Preset("logreg_1000", "logistic", 0.6, {"max_iter": 1000, "reg": 0.3, "l1_ratio": 0.8}),
    "naive_bayes_60": Preset("naive_bayes_60", "naive_bayes", 0.6, {"smoothing": 1.0}),
    "naive_bayes_70": Preset("naive_bayes_70", "naive_bayes", 0.7, {"smoothing": 0.5}),
    "forest_10": Preset("forest_10", "forest", 0.7, {"num_trees": 10}),
    "forest_100": Preset("forest_100", "forest", 0.7, {"num_trees": 100}),
}


@dataclass
class Fitted:
    """A fitted preset: its chain of steps and its scored test rows."""

    preset: Preset
    chain: FittedChain
    test: DataFrame  # keys, label, score, prediction (+ learner columns)

    @property
    def model(self):
        """The classifier, the chain's last step."""
        return self.chain.steps[-1]


class Experiment:
    """Typed, split samples shared by all presets of one run.

    They come from the pair records under ``root``, from ``current`` pairs, or typed already:
    ``typed`` has the features, ``label``, ``valid`` and the split value ``u``, with any keys.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, current: DataFrame | None = None,
                 features=CHOSEN, seed: int = DEFAULT_SEED, keys=(PAIR_KEY,), typed: DataFrame | None = None):
        self.spark = spark
        self.features = list(features)
        if typed is None:
            if current is None:
                # only the keys, load time, chosen features and class take part
                needed = [*keys, "loaded_at", *self.features, LABEL]
                current = current_pairs(pair_rows(spark, root).select(*needed))
            typed = typed_samples(current, self.features, keys).withColumn("u", split_fraction(PAIR_KEY, seed))
        self.typed = materialize(typed, "typed_samples")
        self.rows = self.typed.where("valid").select(
            *[c for c in self.typed.columns if c not in (*self.features, "label", "valid", "u")],
            *[F.col(c).cast("double").alias(c) for c in self.features],
            F.col("label").cast("int").alias("label"), "u",
        )
        self._counts: dict = {}
        self._ranges: MinMaxRanges | None = None

    def _summarise(self, shares) -> None:
        """Split counts for ``shares`` and the min-max ranges, in one pass over the typed table."""
        u, valid = F.col("u"), F.col("valid")
        aggs = [F.sum((~valid).cast("long")).alias("n_invalid")]
        for i, share in enumerate(shares):
            aggs += [F.sum((valid & (u < share)).cast("long")).alias(f"n_train_{i}"),
                     F.sum((valid & (u >= share)).cast("long")).alias(f"n_test_{i}")]
        need_ranges = self._ranges is None
        if need_ranges:
            for j, c in enumerate(self.features):
                x = F.when(valid, F.col(c).cast("double"))
                aggs += [F.min(x).alias(f"min_{j}"), F.max(x).alias(f"max_{j}")]
        r = self.typed.agg(*aggs).first()
        for i, share in enumerate(shares):
            self._counts[share] = {"n_train": int(r[f"n_train_{i}"] or 0), "n_test": int(r[f"n_test_{i}"] or 0),
                                   "n_invalid": int(r["n_invalid"] or 0)}
        if need_ranges:
            n = len(self.features)
            self._ranges = MinMaxRanges(tuple(self.features), tuple(r[f"min_{j}"] for j in range(n)),
                                        tuple(r[f"max_{j}"] for j in range(n)))

    def counts(self, train_share: float) -> dict:
        if train_share not in self._counts:
            self._summarise(sorted({train_share, *(p.train_share for p in PRESETS.values())}))
        return self._counts[train_share]

    def train(self, share: float) -> DataFrame:
        return self.rows.where(F.col("u") < share)

    def test(self, share: float) -> DataFrame:
        return self.rows.where(F.col("u") >= share)

    @property
    def ranges(self) -> MinMaxRanges:
        """Min-max ranges fitted on all valid rows, before any split."""
        if self._ranges is None:
            self._summarise(sorted({p.train_share for p in PRESETS.values()}))
        return self._ranges

    def steps(self, preset: Preset, fit_on: str = "all") -> Chain:
        """The preset's steps, encodings fitted already unless they are to learn from the training rows only."""
        if fit_on not in ("all", "train"):
            raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
        before, p = fit_on == "all", preset.params
        if preset.learner == "logistic":
            return Chain(to_fit(LogisticModel, features=self.features, **p))
        if preset.learner == "naive_bayes":
            scaler = self.ranges if before else to_fit(MinMaxRanges, columns=self.features, clip=True)
            return Chain(scaler, to_fit(NaiveBayesModel, features=self.features, **p))
        if preset.learner == "forest":
            encoders = [to_fit(LabelIndex), to_fit(CategoryIndex, features=self.features, unseen="error" if before else "keep")]
            return Chain(*[e.fit(self.rows) if before else e for e in encoders], to_fit(ForestModel, features=self.features, **p))
        raise ValueError(f"unknown learner {preset.learner!r}")

    def fit(self, preset: Preset, fit_on: str = "all") -> Fitted:
        chain = self.steps(preset, fit_on).fit(self.train(preset.train_share))
        scored = chain.transform(self.test(preset.train_share))
        return Fitted(preset, chain, scored.withColumn("score", F.col("margin" if preset.learner == "logistic" else "probability")))

    def metrics(self, fitted: Fitted, with_auc: bool = True) -> dict:
        """Test accuracy (and exact AUC when asked) of a fitted preset, with the split counts."""
        test = fitted.test
        if fitted.preset.learner == "forest":
            right = F.col("prediction") == F.col("indexedLabel")
        else:
            right = F.col("prediction") == F.col("label")
        acc = test.agg(F.avg(right.cast("double")).alias("a")).first()["a"]
        out = dict(self.counts(fitted.preset.train_share))
        out["accuracy"] = acc
        if with_auc:
            out["auc"] = roc_auc(test.select("score", "label"), "score").first()["auc"]
        return out


def job_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    """A one-row result table from already computed values."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.createDataFrame([tuple(values[n] for n in names)], schema)
