"""Current state of delivered records: the latest delivery of each key wins.

Pair records are delivered, repeated and redelivered. The current table holds
one row per pair: the row with the greatest ``loaded_at``. Rows equal in key
and load time are identical copies, so picking any of them is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairclass.fields import PAIR_KEY, TEXT_COLUMNS


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_rows(df: DataFrame, key=PAIR_KEY, order="loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    ``key`` and ``order`` are a column or a list of columns (a list orders
    by its columns in turn). One shuffle on the key and one sort: each task
    first keeps only the latest row per key (a partial group limit), so
    repeats are dropped before the shuffle. A hot chain or source does not
    matter because the key is the pair, not the chain.
    """
    orders = _names(order)
    w = Window.partitionBy(*[F.col(c) for c in _names(key)]).orderBy(*[F.col(c).desc() for c in orders])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_latest(target: DataFrame, updates: DataFrame, key=PAIR_KEY, order="loaded_at") -> DataFrame:
    """Upsert ``updates`` into ``target``: the later ``order`` wins per key.

    An older update never overwrites a newer stored row; merging the same
    updates twice gives the same result.
    """
    return latest_rows(target.unionByName(updates), key, order)


def current_pairs(pair_rows: DataFrame) -> DataFrame:
    """One current row per pair_id, all columns kept as delivered."""
    return latest_rows(pair_rows)


def exact_duplicates(pair_rows: DataFrame) -> DataFrame:
    """(pair_id, loaded_at) values delivered more than once, with their copy count."""
    return (
        pair_rows.groupBy(PAIR_KEY, "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def distinct_deliveries(pair_rows: DataFrame) -> DataFrame:
    """Pair records with exact repeats folded: one row per (pair_id, loaded_at).

    Exact repeats are identical rows, so a distinct over all columns folds
    them; it runs as a hash aggregation with map-side folding.
    """
    return pair_rows.distinct()


def redelivery_changes(pair_rows: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """For pairs delivered at two or more load times, the fields that changed.

    Compares the earliest and latest delivery of each pair with null-safe
    equality on raw text, so null versus a value counts as a change and two
    nulls do not. One aggregation on pair_id finds both ends.
    """
    cols = list(columns)
    row = F.struct(*[F.col(c) for c in cols])
    per_pair = (
        pair_rows.groupBy(PAIR_KEY)
        .agg(
            F.count_distinct("loaded_at").alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by(row, "loaded_at").alias("_first"),
            F.max_by(row, "loaded_at").alias("_last"),
        )
        .where(F.col("n_versions") >= 2)
    )
    flags = F.array(*[
        F.when(~F.col("_first")[c].eqNullSafe(F.col("_last")[c]), F.lit(c)) for c in cols
    ])
    changed = F.filter(flags, lambda x: x.isNotNull())
    return per_pair.select(
        PAIR_KEY,
        F.col("n_versions").cast("bigint").alias("n_versions"),
        "first_loaded_at",
        "last_loaded_at",
        changed.alias("changed"),
        F.array_contains(changed, "class").alias("class_changed"),
    )


def apply_log(deliveries: DataFrame, stored: DataFrame | None, day_col: str = "load_day",
              key: str = PAIR_KEY, order: str = "loaded_at") -> DataFrame:
    """What applying ``deliveries`` in ``order`` does to a current table.

    Each distinct (key, order) delivery is an insert when the key is neither
    stored nor seen earlier, an update when it is later than everything before
    it, and unchanged otherwise. ``stored`` holds the table's (key, order)
    pairs before the deliveries. Returns per-day counts.
    """
    rows = deliveries.select(key, order, day_col).dropDuplicates([key, order])
    if stored is not None:
        before = stored.select(key, F.col(order).alias("_stored_at"))
        rows = rows.join(before, key, "left")
    else:
        rows = rows.withColumn("_stored_at", F.lit(None).cast("timestamp"))
    # Earlier deliveries of the same pair; groups are one pair's deliveries.
    w = Window.partitionBy(key).orderBy(order)
    prev = F.max(order).over(w.rowsBetween(Window.unboundedPreceding, -1))
    seen = F.greatest(prev, F.col("_stored_at"))
    action = (
        F.when(seen.isNull(), F.lit("insert"))
        .when(F.col(order) > seen, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return (
        rows.withColumn("_action", action)
        .groupBy(day_col)
        .agg(
            F.sum((F.col("_action") == "insert").cast("long")).alias("n_inserted"),
            F.sum((F.col("_action") == "update").cast("long")).alias("n_updated"),
            F.sum((F.col("_action") == "unchanged").cast("long")).alias("n_unchanged"),
        )
    )
