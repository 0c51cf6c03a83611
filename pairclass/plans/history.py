"""Replaying deliveries day by day into the current-pairs table, with a log.

Days are applied in order. A step merges a run of consecutive days into the
target table at once (one rewrite of the target per step) and logs, for each
of its days, how many deliveries inserted a pair, updated one or changed
nothing, and the table size after the day. Steps are numbered by the last day
they cover, so rerunning an applied day changes nothing and a restart begins
at the first day not yet applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pairclass.functions.keys import utc_day
from pairclass.operators.current import apply_log
from pairclass.operators.upsert import KeyedTable
from pairclass.session import work_path
from pairclass.sources import tables

_LOG = "load_day DATE, n_inserted BIGINT, n_updated BIGINT, n_unchanged BIGINT, n_pairs BIGINT"


def _read_log(spark: SparkSession, path: str, steps: list[int]) -> DataFrame | None:
    """The log of the steps whose merge was committed; a step that stopped before that is applied again."""
    try:
        return spark.read.parquet(f"{path}/day_log").where(F.col("step").isin(steps)).drop("step")
    except AnalysisException:
        return None


def replay_days(spark: SparkSession, deliveries: DataFrame, path: str, days_per_step: int | None = None,
                until_day=None) -> DataFrame:
    """Apply deliveries not yet applied, by UTC day of loaded_at, into ``<path>/target``.

    Each step rewrites the target once, so ``days_per_step`` trades restart
    granularity against rewrites; by default all pending days form one step
    (the log is still per day). ``until_day`` (a date) stops after that day,
    so a replay can be run in parts. Returns the full day log so far.
    """
    table = KeyedTable(spark, f"{path}/target")
    dated = deliveries.withColumn("load_day", utc_day("loaded_at"))
    # one value per calendar day: bounded by the time span, not the row count
    days = sorted(r.load_day for r in dated.select("load_day").distinct().collect())
    done = table.committed()
    last = done[-1] if done else None
    pending = [d for d in days if (last is None or _day_number(d) > last)
               and (until_day is None or d <= until_day)]
    size = days_per_step or max(len(pending), 1)
    for start in range(0, len(pending), size):
        chunk = pending[start:start + size]
        step = _day_number(chunk[-1])
        rows = dated.where(F.col("load_day").isin(chunk))
        stored = table.read()
        size_before = 0 if stored is None else stored.count()
        counts = apply_log(rows, stored)
        running = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
        # one row per day of the step
        log = counts.select(
            "load_day", "n_inserted", "n_updated", "n_unchanged",
            (F.lit(size_before) + F.sum("n_inserted").over(running)).cast("bigint").alias("n_pairs"),
        )
        log.write.mode("overwrite").parquet(f"{path}/day_log/step={step}")
        table.upsert(rows.drop("load_day"), step=step)
    got = _read_log(spark, path, table.committed())
    if got is None:
        return spark.createDataFrame([], _LOG)
    return got.select(*[c.split(" ")[0] for c in _LOG.split(", ")])


def _day_number(day) -> int:
    import datetime as dt

    return (day - dt.date(1970, 1, 1)).days


def daily_upsert_log(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day replay of pair deliveries into a fresh current-pairs table, with the log."""
    return replay_days(spark, tables.pair_rows(spark, root), work_path(spark, "daily_upsert"))

