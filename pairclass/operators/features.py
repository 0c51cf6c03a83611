"""Feature transforms: min-max scaling, label and category indexing, assembly.

Fitting a transform is one aggregation whose result is bounded by the number
of features or classes; applying it is a column expression (code-generated,
no Python per row). Vector assembly uses MLlib's ``VectorAssembler`` so
fitted MLlib models can consume the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features",
             handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns into one vector of doubles, in the given order."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid).transform(df)


def feature_columns(df: DataFrame, ignore: Sequence[str]) -> list[str]:
    """Every column not on the ignore list, in table order."""
    return [c for c in df.columns if c not in set(ignore)]


@dataclass(frozen=True)
class MinMaxRanges:
    """Per-feature minimum and maximum, fitted on some rows, applied to any.

    With ``clip``, values outside the fitted range count as its nearer end.
    """

    columns: tuple
    mins: tuple
    maxs: tuple
    clip: bool = False

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], clip: bool = False) -> MinMaxRanges:
        row = df.agg(*[F.min(c).cast("double").alias(f"min_{i}") for i, c in enumerate(columns)],
                     *[F.max(c).cast("double").alias(f"max_{i}") for i, c in enumerate(columns)]).first()
        n = len(columns)
        return cls(tuple(columns), tuple(row[f"min_{i}"] for i in range(n)), tuple(row[f"max_{i}"] for i in range(n)), clip)

    def scaled(self, column: str, clip: bool = False) -> Column:
        """(x - min) / (max - min); 0.5 for a constant feature; optionally clipped to [0, 1]."""
        i = self.columns.index(column)
        lo, hi = self.mins[i], self.maxs[i]
        x = F.col(column).cast("double")
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        if hi == lo:
            v = F.when(x.isNotNull(), F.lit(0.5))
        else:
            v = (x - F.lit(lo)) / F.lit(hi - lo)
        if clip:
            v = F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0))
        return v

    def transform(self, df: DataFrame, clip: bool | None = None) -> DataFrame:
        """Replace each fitted column by its scaled value; ``clip`` overrides the fitted choice."""
        clip = self.clip if clip is None else clip
        return df.withColumns({c: self.scaled(c, clip) for c in self.columns})

    def to_frame(self, spark) -> DataFrame:
        rows = [(i, c, self.mins[i], self.maxs[i]) for i, c in enumerate(self.columns)]
        return spark.createDataFrame(rows, "position INT, feature STRING, min DOUBLE, max DOUBLE")


def label_index(df: DataFrame, label: str = "label") -> DataFrame:
    """Index each distinct label, most frequent first; ties by label text ascending.

    The label is compared as text, so '10' sorts before '2'. Returns
    ``label STRING, n_rows BIGINT, label_index DOUBLE``. The counts are one
    partial aggregation; the ranking runs over the distinct labels only.
    """
    counts = df.groupBy(F.col(label).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    # one row per class: a classifier's labels are few
    order = Window.orderBy(F.col("n_rows").desc(), F.col("label").asc())
    return counts.select(
        "label", F.col("n_rows").cast("bigint"), (F.row_number().over(order) - 1).cast("double").alias("label_index")
    )


def _nominal(values) -> dict:
    """Column metadata that tells MLlib the values behind indexes."""
    return {"ml_attr": {"type": "nominal", "vals": [str(v) for v in values]}}


def _position(column: Column, values: Sequence) -> Column:
    """Index of the column's value in ``values``; null if it is null or not among them."""
    found = F.array_position(F.array(*[F.lit(v) for v in values]), column)
    return F.when(found > 0, found.cast("double") - 1)


@dataclass(frozen=True)
class LabelIndex:
    """Label texts by index, the most frequent first; adds the column ``indexedLabel``.

    A label that is null or was not fitted has no index.
    """

    labels: tuple
    label: str = "label"

    @classmethod
    def fit(cls, df: DataFrame, label: str = "label") -> LabelIndex:
        return cls(tuple(r["label"] for r in label_index(df, label).orderBy("label_index").collect()), label)

    def transform(self, df: DataFrame) -> DataFrame:
        index = _position(F.col(self.label).cast("string"), self.labels)
        return df.select("*", index.alias("indexedLabel", metadata=_nominal(self.labels)))


@dataclass(frozen=True)
class CategoryIndex:
    """The categories of features with few values; adds all features as the vector ``encoded``.

    ``unseen`` says what becomes of a value that no fitted row had: 'error' stops the job, 'keep' puts
    it into one more category, ``other``, that every such feature then has. With 'keep', features that are
    null get no value (NaN) and the row stays.
    """

    features: tuple
    categories: dict
    unseen: str = "error"

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], max_categories: int = 4, unseen: str = "error",
            texts: Sequence[str] = ()) -> CategoryIndex:
        """Categories of the numeric ``features`` with few values, and of the text features ``texts`` among them."""
        if unseen not in ("error", "keep"):
            raise ValueError(f"unseen must be 'error' or 'keep', not {unseen!r}")
        categories: dict[str, tuple] = {}
        for r in category_maps(df, [f for f in features if f not in texts], max_categories).orderBy("feature", "category").collect():
            categories[r["feature"]] = (*categories.get(r["feature"], ()), r["value"])
        for text in texts:
            # a text feature takes few values: those that its declaration lists
            categories[text] = tuple(r[0] for r in df.select(text).where(F.col(text).isNotNull()).distinct().orderBy(text).collect())
        return cls(tuple(features), categories, unseen)

    def _index(self, feature: str) -> Column:
        values = self.categories[feature]
        value = F.col(feature) if values and isinstance(values[0], str) else F.col(feature).cast("double")
        other = F.lit(float(len(values))) if self.unseen == "keep" else F.raise_error(
            F.concat(F.lit(f"{feature} has a value that was not seen in training: "), value.cast("string"))).cast("double")
        return F.when(value.isNotNull(), F.coalesce(_position(value, values), other))

    def transform(self, df: DataFrame) -> DataFrame:
        columns = []
        for i, feature in enumerate(self.features):
            if feature in self.categories:
                values = (*self.categories[feature], "other") if self.unseen == "keep" else self.categories[feature]
                columns.append(self._index(feature).alias(f"_encoded_{i}", metadata=_nominal(values)))
            else:
                columns.append(F.col(feature).cast("double").alias(f"_encoded_{i}"))
        names = [f"_encoded_{i}" for i in range(len(columns))]
        return assemble(df.select("*", *columns), names, "encoded", self.unseen).drop(*names)


def decode_labels(df: DataFrame, index_col: str, labels: Sequence[str], output: str = "predictedLabel") -> DataFrame:
    """Map a predicted index back to its label text."""
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(float(i)), F.lit(lab))])
    return df.withColumn(output, mapping[F.col(index_col).cast("double")])


def category_maps(df: DataFrame, columns: Sequence[str], max_categories: int = 4) -> DataFrame:
    """Categorical features and their value indexes.

    A feature is categorical when it has at most ``max_categories`` distinct
    non-null values. Its value 0, if present, gets category 0 and the others
    follow in ascending order.

    Returns ``feature STRING, value DOUBLE, category INT``.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
    found = df.select(cells.alias("cell")).select("cell.*").where("value is not null").distinct()
    sizes = found.groupBy("feature").agg(F.count(F.lit(1)).alias("_n"))
    small = found.join(sizes.where(F.col("_n") <= max_categories), "feature")
    # at most max_categories rows per feature remain
    order = Window.partitionBy("feature").orderBy((F.col("value") != 0).cast("int"), F.col("value"))
    return small.select("feature", "value", (F.row_number().over(order) - 1).cast("int").alias("category"))

