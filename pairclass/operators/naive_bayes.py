"""Multinomial naive Bayes with additive smoothing.

Fitting is one grouped aggregation: per class, the row count and the sum of
each feature. Each task folds its rows into one partial row per class before
the shuffle, so the shuffle carries (tasks x classes) rows whatever the data
size. With smoothing s, K classes, D features, n training rows, n_c of class
c and T_cj the sum of feature j over class c:

    log prior      p_c  = ln((n_c + s) / (n + K s))
    log likelihood t_cj = ln((T_cj + s) / (sum_j T_cj + D s))

A row's raw score for class c is p_c + sum_j t_cj x_j; the prediction is the
class with the largest score, the smallest class on an exact tie, and the
probability is the softmax of the scores. Features must be non-negative.
This is the model MLlib's ``NaiveBayes`` fits with ``modelType='multinomial'``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NaiveBayesModel:
    features: tuple
    classes: tuple
    class_counts: tuple
    log_prior: tuple
    log_theta: tuple  # per class, per feature

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], label: str = "label",
            smoothing: float = 1.0, classes: Sequence[int] = (0, 1)) -> NaiveBayesModel:
        features = list(features)
        negative = F.lit(False)
        for c in features:
            negative = negative | (F.col(c) < 0)
        rows = (
            train.groupBy(F.col(label).cast("int").alias("_c"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.max(negative.cast("int")).alias("_neg"),
                 *[F.sum(F.col(c).cast("double")).alias(f"_t{j}") for j, c in enumerate(features)])
            .collect()
        )
        if any(r["_neg"] for r in rows):
            raise ValueError("naive Bayes needs non-negative feature values")
        sums = {r["_c"]: (r["_n"], [r[f"_t{j}"] or 0.0 for j in range(len(features))]) for r in rows}
        return cls.from_sums(features, sums, smoothing, classes)

    @classmethod
    def from_sums(cls, features: Sequence[str], sums: dict, smoothing: float = 1.0, classes: Sequence[int] = (0, 1)) -> NaiveBayesModel:
        """The model of rows that are known by their number and feature sums: ``sums[class] = (n, [sum, ...])``."""
        classes = tuple(sorted(set(classes) | set(sums)))
        k, d, s = len(classes), len(features), float(smoothing)
        n = sum(count for count, _ in sums.values())
        counts, priors, thetas = [], [], []
        for c in classes:
            n_c, t = sums.get(c, (0, [0.0] * d))
            total = sum(t)
            counts.append(n_c)
            priors.append(math.log((n_c + s) / (n + k * s)))
            thetas.append(tuple(math.log((tj + s) / (total + d * s)) for tj in t))
        return cls(tuple(features), classes, tuple(counts), tuple(priors), tuple(thetas))

    def raw(self, i: int) -> Column:
        """Raw score of class index ``i`` as an expression over the feature columns."""
        expr = F.lit(self.log_prior[i])
        for j, c in enumerate(self.features):
            expr = expr + F.lit(self.log_theta[i][j]) * F.col(c).cast("double")
        return expr

    def transform(self, df: DataFrame) -> DataFrame:
        """Add raw_<class>, probability (of the last class) and prediction."""
        raws = {f"raw_{c}": self.raw(i) for i, c in enumerate(self.classes)}
        out = df.withColumns(raws)
        names = list(raws)
        top = F.greatest(*[F.col(r) for r in names]) if len(names) > 1 else F.col(names[0])
        denom = F.lit(0.0)
        for r in names:
            denom = denom + F.exp(F.col(r) - top)
        out = out.withColumn("probability", F.exp(F.col(names[-1]) - top) / denom)
        pred = F.lit(self.classes[-1])
        for r, c in reversed(list(zip(names[:-1], self.classes[:-1]))):
            pred = F.when(F.col(r) == top, F.lit(c)).otherwise(pred)
        return out.withColumn("prediction", pred.cast("int"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (int(c), f, j, int(self.class_counts[i]), float(self.log_prior[i]), float(self.log_theta[i][j]))
            for i, c in enumerate(self.classes) for j, f in enumerate(self.features)
        ]
        return spark.createDataFrame(
            rows, "label INT, feature STRING, position INT, n_class BIGINT, log_prior DOUBLE, log_theta DOUBLE"
        )
