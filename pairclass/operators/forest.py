"""Random forest classification with MLlib, over indexed labels and categories.

MLlib grows trees level by level: each level is one distributed aggregation
of split statistics, so the data never leaves the executors; only the trees
reach the driver. Predictions are indexes, compared with indexed labels, and
decoded back to label text.

MLlib keeps beside each row how often every tree draws it, so rows take far more room
there than in a table. Large training sets are dealt out anew for that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairclass.operators.features import decode_labels

#: Bytes of training rows, with their draws, that one task reads.
TASK_BYTES = 128 << 20


def dealt_out(train: DataFrame, num_features: int, num_trees: int) -> DataFrame:
    """``encoded`` and ``indexedLabel`` in tasks of about ``TASK_BYTES`` at most.

    Rows that fit one task stay where they are. Rows that are dealt out may come in another order in
    another run, and the trees then draw others.
    """
    rows = train.select("encoded", "indexedLabel")
    tasks = -(-train.count() * (220 + 4 * num_features + 4 * num_trees) // TASK_BYTES)
    if tasks <= 1:
        return rows
    return rows.repartition(max(tasks, train.sparkSession.sparkContext.defaultParallelism))


@dataclass(frozen=True)
class ForestModel:
    """A forest with the label texts its predictions stand for."""

    forest: RandomForestClassificationModel
    features: tuple
    labels: tuple

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], num_trees: int = 10, seed: int = 7) -> ForestModel:
        """Grow trees on ``encoded`` and ``indexedLabel``, as the label and category indexes make them."""
        trees = RandomForestClassifier(featuresCol="encoded", labelCol="indexedLabel", numTrees=num_trees, seed=seed)
        labels = train.schema["indexedLabel"].metadata["ml_attr"]["vals"]
        return cls(trees.fit(dealt_out(train, len(features), num_trees)), tuple(features), tuple(labels))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add prediction (an index), predictedLabel and the share of label 1.

        The share is 0 if no fitted row had label 1.
        """
        out = decode_labels(self.forest.transform(df), "prediction", self.labels)
        share = vector_to_array("probability")[self.labels.index("1")] if "1" in self.labels else F.lit(0.0)
        return out.withColumn("probability", share)

    def summary(self, spark: SparkSession) -> DataFrame:
        f = self.forest
        trees = f.trees
        row = (int(f.getNumTrees), int(f.numClasses), int(f.numFeatures),
               int(sum(t.numNodes for t in trees)), int(max(t.depth for t in trees)))
        return spark.createDataFrame(
            [row], "num_trees INT, num_classes INT, num_features INT, total_nodes BIGINT, max_depth INT"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        imp = self.forest.featureImportances.toArray()
        rows = [(i, c, float(imp[i])) for i, c in enumerate(self.features)]
        return spark.createDataFrame(rows, "position INT, feature STRING, importance DOUBLE")
