"""Evaluation aggregates: area under the ROC curve, ROC points, accuracy.

All metrics are computed per group (a predictor, a preset, or one group for a
whole test set) and returned as DataFrames. The exact AUC counts ties as one
half: it is the probability that a random positive scores above a random
negative. It needs running counts of negatives in score order. Scores are dealt
out by range, so a large group is spread over many tasks, and each task sends on
only sums of its runs of scores. ROC points take their running counts from
:func:`pairclass.operators.running.running_sums`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairclass.operators.running import running_sums
from pairclass.session import materialize


def _score_counts(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per (group, distinct score); partial-aggregated map-side."""
    return df.groupBy(*groups, score).agg(
        F.sum((F.col(label) == 1).cast("double")).alias("n_pos"),
        F.sum((F.col(label) == 0).cast("double")).alias("n_neg"),
    )


def roc_auc(df: DataFrame, score: str, label: str = "label", groups: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group with ties counted half.

    Returns ``groups..., n_pos, n_neg, auc``; auc is null when a group lacks
    positives or negatives. Rows with a null score or a label other than 0/1
    should be removed by the caller.
    """
    groups = list(groups)
    return auc_from_counts(_score_counts(df, groups, score, label), score, groups)


def auc_from_counts(counts: DataFrame, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group from positives and negatives per distinct score.

    ``counts`` holds ``groups..., score, n_pos, n_neg`` with one row per
    group and score, as kept by a stream that updates counts incrementally.
    """
    groups = list(groups)

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Positives, negatives and pairs in the right order (``_w``) of each group in each batch of sorted scores."""
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            new[0] = True
            groups = batch.select(batch.schema.names[:-2])
            for column in groups.columns:
                here, last = column.slice(1), column.slice(0, len(column) - 1)
                other = pc.fill_null(pc.not_equal(here, last), False)
                new[1:] |= pc.or_(other, pc.xor(here.is_null(), last.is_null())).to_numpy(zero_copy_only=False)
            start = np.flatnonzero(new)
            pos, neg = (batch.column(c).to_numpy() for c in ("n_pos", "n_neg"))
            below = np.cumsum(neg) - neg
            below -= np.repeat(below[start], np.diff(np.append(start, len(neg))))
            sums = [np.add.reduceat(x, start) for x in (pos, neg, pos * (below + 0.5 * neg))]
            places = [pa.array(np.full(len(start), x, np.int32)) for x in (task, number)]
            yield pa.RecordBatch.from_arrays([*[c.take(pa.array(start)) for c in groups.columns], *places, *map(pa.array, sums)],
                                             names=[*groups.schema.names, "_task", "_run", "_p", "_n", "_w"])

    n = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.select(*groups, score, F.col("n_pos").cast("double"), F.col("n_neg").cast("double"))
    dealt = dealt.repartitionByRange(n, *groups, score).sortWithinPartitions(*groups, score).drop(*{score} - set(groups))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema if f.name in groups]
    runs = dealt.select(*groups, "n_pos", "n_neg").mapInArrow(runs_of, ", ".join([*kinds, "_task int, _run int, _p double, _n double, _w double"]))
    # a row for each group and batch: few next to the scores
    before = Window.partitionBy(*groups).orderBy("_task", "_run").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("_w") + F.col("_p") * F.coalesce(F.sum("_n").over(before), F.lit(0.0))
    agg = runs.withColumn("_w", wins).groupBy(*groups).agg(*[F.sum(c).alias(c) for c in ("_p", "_n", "_w")])
    return agg.select(
        *groups,
        F.col("_p").cast("bigint").alias("n_pos"),
        F.col("_n").cast("bigint").alias("n_neg"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )


def roc_auc_binned(df: DataFrame, score: str, label: str = "label", groups: Sequence[str] = (), bins: int = 1000) -> DataFrame:
    """Approximate AUC per group from bins cut at the group's own score quantiles.

    Rows in one bin count as ties. A score that is itself a cut has a bin of its
    own, so frequent scores are never mixed with others, and any other bin holds
    about 1 / ``bins`` of the rows, whatever the range of the scores. The error is at
    most half the share of positive-negative pairs that share a mixed bin.
    """
    groups = list(groups)
    scores = _score_counts(df.withColumn("_score", F.col(score).cast("double")), groups, "_score", label)
    quantiles = F.percentile_approx(F.col(score).cast("double"), [i / bins for i in range(bins + 1)], 10 * bins)
    cuts = df.where(F.col(label).isNotNull()).groupBy(*groups).agg(F.array_distinct(quantiles).alias("_cuts"))
    near = scores.join(cuts, groups) if groups else scores.crossJoin(F.broadcast(cuts))
    below = F.size(F.filter("_cuts", lambda c: c < F.col("_score")))
    own = F.array_contains("_cuts", F.col("_score")).cast("int")
    binned = near.withColumn("_bin", 2 * below + own).groupBy(*groups, "_bin")
    counts = binned.agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"))
    # Each group's bins are bounded by the grid, so one window per group is small.
    w = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n_neg").over(w), F.lit(0.0))
    wins = counts.select(*groups, "n_pos", "n_neg", (F.col("n_pos") * (below + 0.5 * F.col("n_neg"))).alias("_w"))
    agg = wins.groupBy(*groups).agg(F.sum("n_pos").alias("_p"), F.sum("n_neg").alias("_n"), F.sum("_w").alias("_w"))
    return agg.select(
        *groups,
        F.col("_p").cast("bigint").alias("n_pos"),
        F.col("_n").cast("bigint").alias("n_neg"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.least(F.greatest(F.col("_w") / (F.col("_p") * F.col("_n")), F.lit(0.0)), F.lit(1.0))).alias("auc"),
    )


def roc_points(df: DataFrame, score: str, label: str = "label", groups: Sequence[str] = ()) -> DataFrame:
    """One ROC point per group and distinct score threshold t.

    tp and fp count positives and negatives scoring at least t; tpr and fpr
    divide them by the group's positives and negatives (null when zero).
    """
    keys = list(groups) or ["_all"]
    if not groups:
        df = df.withColumn("_all", F.lit(0))
    counts = materialize(_score_counts(df, keys, score, label), "score_counts")
    cum = running_sums(counts, keys, score, ["n_pos", "n_neg"], descending=True)
    # one row per group: small next to the points
    totals = counts.groupBy(*keys).agg(F.sum("n_pos").alias("_p"), F.sum("n_neg").alias("_n"))
    joined = cum.join(totals, keys)
    return joined.select(
        *groups,
        F.col(score).alias("threshold"),
        F.col("cum_n_pos").cast("bigint").alias("tp"),
        F.col("cum_n_neg").cast("bigint").alias("fp"),
        F.when(F.col("_p") > 0, F.col("cum_n_pos") / F.col("_p")).alias("tpr"),
        F.when(F.col("_n") > 0, F.col("cum_n_neg") / F.col("_n")).alias("fpr"),
    )


def above_half(score) -> Column:
    """Class read from a score: 1 above one half, else 0 (one half itself is 0)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > 0.5, F.lit(1)).otherwise(F.lit(0))


def confusion(df: DataFrame, prediction: str, label: str = "label", groups: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn, accuracy, error, tpr and tnr per group, in one aggregation."""
    p, y = F.col(prediction), F.col(label)

    def count(cond: Column) -> Column:
        return F.sum(cond.cast("long"))

    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_scored"),
        count((p == 1) & (y == 1)).alias("tp"),
        count((p == 1) & (y == 0)).alias("fp"),
        count((p == 0) & (y == 0)).alias("tn"),
        count((p == 0) & (y == 1)).alias("fn"),
        count(p == y).alias("_right"),
    )
    return agg.select(
        *groups,
        F.col("n_scored").cast("bigint").alias("n_scored"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")],
        (F.col("_right") / F.col("n_scored")).alias("accuracy"),
        (1.0 - F.col("_right") / F.col("n_scored")).alias("error"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("tpr"),
        F.when(F.col("tn") + F.col("fp") > 0, F.col("tn") / (F.col("tn") + F.col("fp"))).alias("tnr"),
    )


def accuracy(prediction: str, label: str = "label") -> Column:
    """Aggregate expression: share of rows whose prediction equals the label."""
    return F.avg((F.col(prediction) == F.col(label)).cast("double"))


def complement(metric) -> Column:
    """1 - metric, for reporting an error beside an accuracy or AUC."""
    m = F.col(metric) if isinstance(metric, str) else metric
    return F.lit(1.0) - m
