"""Drift of delivered features from the pair records that models are trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairclass.fields import CHOSEN, KIND, PAIR_KEY
from pairclass.functions.parse import parse_as
from pairclass.operators.current import current_pairs
from pairclass.operators.distributions import largest_gaps
from pairclass.session import materialize
from pairclass.sources import tables
from pairclass.sources.delimited import named_rows
from pairclass.sources.header import load_fields


def feature_values(rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row for each cell of ``features``: its ``feature`` and parsed ``value``, null if it doesn't parse."""
    cells = [F.struct(F.lit(c).alias("feature"), parse_as(c, KIND[c]).cast("double").alias("value")) for c in features]
    return rows.select(*keep, F.explode(F.array(*cells)).alias("cell")).select(*keep, "cell.*")


def file_drift(delivered: DataFrame, reference: DataFrame, features: Sequence[str] = CHOSEN) -> DataFrame:
    """For each ``file_name`` of ``delivered`` and feature: values, invalid cells, and the distance ``ks`` to the reference.

    ``ks`` is null if either side has no value.
    """
    cells = materialize(feature_values(delivered, features, ["file_name"]), "delivered-cells")
    counts = cells.groupBy("file_name", "feature").agg(
        F.count("value").alias("n_values"), F.sum(F.col("value").isNull().cast("long")).alias("n_invalid"))
    gaps = largest_gaps(cells, feature_values(reference, features), ["file_name"])
    return counts.join(gaps, ["file_name", "feature"], "left")


def delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each chosen feature of each delivered file has drifted from the current pairs."""
    fields = load_fields(tables.header_lines(spark, root))
    delivered = named_rows(tables.wide_lines(spark, root), fields, keep=["file_name"])
    return file_drift(delivered, current_pairs(tables.pair_rows(spark, root).select(PAIR_KEY, "loaded_at", *CHOSEN)))
