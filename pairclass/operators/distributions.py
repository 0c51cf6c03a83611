"""Exact comparisons of distributions whose values don't fit in one task.

Values are counted first, then added up in order by :func:`pairclass.operators.running.running_sums`,
which spreads a large group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairclass.operators.running import running_sums
from pairclass.session import materialize


def exact_median(df: DataFrame, column: str) -> float | None:
    """The median of a column's non-null values; for an even count, the mean of the middle two."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    upto = materialize(running_sums(counts, [], "value", ["n"]), "value-counts")
    n = upto.agg(F.sum("n")).first()[0]
    if not n:
        return None
    at = lambda rank: F.min(F.when(F.col("cum_n") >= rank, F.col("value")))
    middle = upto.agg(at((n + 1) // 2).alias("low"), at(n // 2 + 1).alias("high")).first()
    return (middle["low"] + middle["high"]) / 2


def largest_gaps(samples: DataFrame, reference: DataFrame, groups: Sequence[str], feature: str = "feature") -> DataFrame:
    """How far each group's values of each feature are distributed from the reference's (``ks``, 0 to 1).

    Both tables have ``feature`` and ``value``, the samples also ``groups``. The result is the largest difference, over
    all x, between the shares of values up to x. Between two of a group's values only the reference's share
    changes, and only upwards. So the largest difference lies at one of the group's values or
    just before it, and the reference is needed at these values only. It is added up once for all groups.
    """
    groups = [*groups, feature]
    known = F.col("value").isNotNull()
    own = materialize(samples.where(known).groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("n")), "sample-values")
    counted = reference.where(known).groupBy(feature, "value").agg(F.count(F.lit(1)).alias("m"))
    asked = own.select(feature, "value").distinct().withColumn("m", F.lit(0).cast("long"))
    at = materialize(counted.unionByName(asked).groupBy(feature, "value").agg(F.sum("m").alias("m")), "reference-values")
    share = lambda table, keys, n: running_sums(table, keys, "value", [n]).join(
        table.groupBy(*keys).agg(F.sum(n).alias(f"all_{n}")), keys)
    both = share(own, groups, "n").join(share(at, [feature], "m").where("all_m > 0"), [feature, "value"])
    upto = F.col("cum_n") / F.col("all_n") - F.col("cum_m") / F.col("all_m")
    before = (F.col("cum_n") - F.col("n")) / F.col("all_n") - (F.col("cum_m") - F.col("m")) / F.col("all_m")
    return both.groupBy(*groups).agg(F.max(F.greatest(F.abs(upto), F.abs(before))).alias("ks"))


def with_parts(df: DataFrame, groups: Sequence[str], value: str, parts: int = 10, weight: str | None = None) -> DataFrame:
    """Add ``part``, 1 to ``parts``: where each row's value falls among its group's values.

    With b of the group's n non-null values strictly lower, that is 1 + floor(parts * b / n). Equal values share
    a part, and the order of the values is all that counts. Rows whose value is null have no part.
    A row stands for as many values as ``weight`` says, if given. A group has at most ``parts`` starts,
    so rows meet one small row for each group.
    """
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_value")).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n")), "value-counts")
    lower = running_sums(counts, groups, "_value", ["n"]).join(counts.groupBy(*groups).agg(F.sum("n").alias("all")), list(groups))
    part = (F.floor(parts * (F.col("cum_n") - F.col("n")) / F.col("all")) + 1).cast("int")
    starts = lower.groupBy(*groups, part.alias("part")).agg(F.min("_value").alias("start"))
    by_group = materialize(starts.groupBy(*groups).agg(F.sort_array(F.collect_list(F.struct("start", "part"))).alias("_starts")), "part-starts")
    reached = F.filter("_starts", lambda s: s["start"] <= F.col(value))
    found = F.when(F.col(value).isNotNull(), F.element_at(reached, -1)["part"])
    return df.join(by_group, list(groups), "left").withColumn("part", found).drop("_starts")
