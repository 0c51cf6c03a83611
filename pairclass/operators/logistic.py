"""Elastic-net logistic regression, fitted with MLlib.

MLlib minimises mean log-loss + reg * (l1 * |w|_1 + (1 - l1) / 2 * |w|_2^2)
with the penalty on weights of standardised features and a free intercept,
and reports weights on the original scale. Each optimiser step is one
distributed gradient aggregation; only the weights live on the driver.
Scoring uses the fitted weights as a plain column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairclass.operators.features import assemble


@dataclass(frozen=True)
class LogisticModel:
    features: tuple
    weights: tuple
    intercept: float
    iterations: int

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], label: str = "label", max_iter: int = 100,
            reg: float = 0.3, l1_ratio: float = 0.8, tol: float = 1e-6) -> LogisticModel:
        return cls._of(cls._vectors(train, features, label), features, max_iter, reg, l1_ratio, tol)

    @classmethod
    def fit_each(cls, train: DataFrame, features: Sequence[str], penalties: Sequence[tuple[float, float]],
                 label: str = "label", max_iter: int = 100, tol: float = 1e-6) -> list[LogisticModel]:
        """A model of the same rows for each pair of penalty and L1 share.

        The rows are read and assembled once, and kept by the executors until the last model is fitted.
        """
        data = cls._vectors(train, features, label).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return [cls._of(data, features, max_iter, reg, l1_ratio, tol) for reg, l1_ratio in penalties]
        finally:
            data.unpersist()

    @staticmethod
    def _vectors(train: DataFrame, features: Sequence[str], label: str) -> DataFrame:
        return assemble(train.select(*features, F.col(label).cast("double").alias("label")), features).select("features", "label")

    @classmethod
    def _of(cls, data: DataFrame, features: Sequence[str], max_iter: int, reg: float, l1_ratio: float, tol: float) -> LogisticModel:
        lr = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio, tol=tol,
                                standardization=True, fitIntercept=True, family="binomial",
                                featuresCol="features", labelCol="label")
        model = lr.fit(data)
        try:
            iters = int(model.summary.totalIterations)
        except Exception:
            iters = -1
        return cls(tuple(features), tuple(float(w) for w in model.coefficients), float(model.intercept), iters)

    def margin(self) -> Column:
        expr = F.lit(self.intercept)
        for w, c in zip(self.weights, self.features):
            if w != 0.0:
                expr = expr + F.lit(w) * F.col(c).cast("double")
        return expr

    def transform(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add margin, probability of class 1 and prediction (1 above the threshold)."""
        out = df.withColumn("margin", self.margin())
        out = out.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
        return out.withColumn("prediction", (F.col("probability") > threshold).cast("int"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, c, w) for i, (c, w) in enumerate(zip(self.features, self.weights))]
        rows.append((len(self.features), "(intercept)", self.intercept))
        return spark.createDataFrame(rows, "position INT, term STRING, weight DOUBLE")
