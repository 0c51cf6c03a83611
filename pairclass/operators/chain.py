"""Chains of steps: fitted one after the other, applied in order, saved as one model.

A step is anything with ``transform(rows)``: feature ranges, label and category indexes, a
classifier. One that still has to learn is given as :func:`to_fit`. It learns from the rows
as the steps before it leave them. Steps fitted beforehand, on other rows, may stand in the
same chain:

    Chain(ranges_of_all_rows, to_fit(NaiveBayesModel, features=names)).fit(training_rows)
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from pairclass.operators.features import CategoryIndex, LabelIndex, MinMaxRanges
from pairclass.operators.forest import ForestModel
from pairclass.operators.logistic import LogisticModel
from pairclass.operators.naive_bayes import NaiveBayesModel

_MODELS = {m.__name__: m for m in (MinMaxRanges, LabelIndex, CategoryIndex, LogisticModel, NaiveBayesModel, ForestModel)}


@dataclass(frozen=True)
class ToFit:
    """A step to be learned by ``model.fit(rows, **arguments)``."""

    model: type
    arguments: dict

    def fit(self, rows: DataFrame):
        return self.model.fit(rows, **self.arguments)


def to_fit(model: type, **arguments) -> ToFit:
    return ToFit(model, arguments)


class Chain:
    """Steps in order, fitted or still to fit."""

    def __init__(self, *steps):
        self.steps = steps

    def fit(self, rows: DataFrame) -> FittedChain:
        """Fit what is still to fit, each on what the steps before it make of ``rows``."""
        fitted = []
        for i, step in enumerate(self.steps):
            fitted.append(step.fit(rows) if isinstance(step, ToFit) else step)
            # what no later step learns from need not be transformed
            if any(isinstance(later, ToFit) for later in self.steps[i + 1:]):
                rows = fitted[-1].transform(rows)
        return FittedChain(*fitted)


class FittedChain:
    """Fitted steps, applied in order."""

    def __init__(self, *steps):
        self.steps = steps

    def transform(self, rows: DataFrame) -> DataFrame:
        for step in self.steps:
            rows = step.transform(rows)
        return rows

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all steps under ``path``, where no chain may be saved yet.

        The table ``steps`` is written last and at once, so a chain of which only a part was
        written does not count as saved and can be saved again.
        """
        if saved_chain(spark, path) is not None:
            raise FileExistsError(f"a chain is already saved in {path}")
        rows = []
        for i, step in enumerate(self.steps):
            content = {f.name: getattr(step, f.name) for f in fields(step)}
            for name, value in content.items():
                if isinstance(value, MLWritable):
                    folder = f"{i}-{name}-{uuid.uuid4().hex}"
                    value.write().save(f"{path}/{folder}")
                    content[name] = {"folder": folder}
            rows.append((i, type(step).__name__, json.dumps(content)))
        table = spark.createDataFrame(rows, "position INT, model STRING, content STRING")
        table.coalesce(1).write.mode("append").parquet(f"{path}/steps")


def _frozen(value):
    return tuple(map(_frozen, value)) if isinstance(value, list) else value


def saved_chain(spark: SparkSession, path: str) -> FittedChain | None:
    """The chain saved under ``path``, or None if there is none."""
    try:
        rows = spark.read.parquet(f"{path}/steps").orderBy("position").collect()
    except AnalysisException:
        return None
    steps = []
    for row in rows:
        content = {name: _frozen(value) for name, value in json.loads(row["content"]).items()}
        forest = content.get("forest")
        if forest:
            content["forest"] = RandomForestClassificationModel.load(f"{path}/{forest['folder']}")
        steps.append(_MODELS[row["model"]](**content))
    return FittedChain(*steps)
