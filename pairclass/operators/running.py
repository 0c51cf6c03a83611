"""Running totals in key order per group, without one task per group.

A window ``partitionBy(group).orderBy(key)`` sends every row of a group to a
single task; when one group holds a third of the data that task becomes the
whole job. Instead the rows are range-partitioned by group and key, and the
number of its partition is a row's bucket, so a large group spreads over many
buckets. Each (group, bucket) computes local running sums with a window; a
small table of bucket totals (at most groups + buckets rows) gives each
bucket's offset, which is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairclass.session import materialize

_BUCKET = "_bucket"


def running_sums(df: DataFrame, groups: Sequence[str], key: str, values: Sequence[str],
                 descending: bool = False, buckets: int | None = None) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group whose key
    comes before or equals this row's key in the chosen direction.

    Keys must be unique within a group (aggregate ties first).
    """
    groups, values = list(groups), list(values)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # stored, because a partition number only holds for the run that dealt the rows out
    dealt = df.repartitionByRange(n, *groups, key).withColumn(_BUCKET, F.spark_partition_id())
    with_bucket = materialize(dealt, "running_sums")
    towards = F.desc if descending else F.asc
    local_w = Window.partitionBy(*groups, _BUCKET).orderBy(towards(key)).rowsBetween(Window.unboundedPreceding, 0)
    local = with_bucket.select("*", *[F.sum(v).over(local_w).alias(f"_local_{v}") for v in values])
    totals = with_bucket.groupBy(*groups, _BUCKET).agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy(towards(_BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, _BUCKET,
        *[F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    joined = local.join(offsets, [*groups, _BUCKET], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_local_{v}") + F.coalesce(F.col(f"_off_{v}"), F.lit(0))).alias(f"cum_{v}") for v in values],
    )
