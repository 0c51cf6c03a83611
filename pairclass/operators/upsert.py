"""A keyed target table that takes upserts in numbered, idempotent steps.

Merge on read: each step writes only its own rows (the latest per key within
the step) under ``<path>/delta/step-<n>`` and then records ``n`` in
``<path>/log``. Readers resolve the latest row per key over the last
compacted base and the deltas after it. Every ``compact_every`` steps the
table is compacted: the resolved rows are written once as a new base under
``<path>/base/step-<n>``. A step therefore costs what its own rows cost, and
the full rewrite happens once per ``compact_every`` steps.

Readers see only steps whose log entry exists, so a step interrupted half way
is invisible and simply rewritten when it runs again. Applying a step number
that is already logged changes nothing, which makes reruns and restarts safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pairclass.fields import PAIR_KEY
from pairclass.operators.current import latest_rows


class KeyedTable:
    """Latest-row-per-key table stored as Parquet steps with a commit log."""

    def __init__(self, spark: SparkSession, path: str, key=PAIR_KEY, order="loaded_at", compact_every: int = 1):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        self.compact_every = max(int(compact_every), 1)

    def _log(self) -> list[tuple[int, str]]:
        try:
            rows = self.spark.read.parquet(f"{self.path}/log").select("version", "kind").collect()
        except AnalysisException:
            return []
        # one entry per step and compaction: bounded by the number of steps
        return sorted((int(r.version), r.kind) for r in rows)

    def committed(self) -> list[int]:
        """Step numbers applied so far, ascending."""
        return sorted({v for v, kind in self._log() if kind == "delta"})

    def latest_version(self, before: int | None = None) -> int | None:
        done = [v for v in self.committed() if before is None or v < before]
        return done[-1] if done else None

    def read(self, version: int | None = None, log: list | None = None) -> DataFrame | None:
        """The table as of step ``version`` (default: the latest committed step)."""
        log = self._log() if log is None else log
        steps = sorted({v for v, kind in log if kind == "delta"})
        v = steps[-1] if (version is None and steps) else version
        if v is None:
            return None
        bases = [s for s, kind in log if kind == "base" and s <= v]
        base = bases[-1] if bases else None
        deltas = [s for s in steps if s <= v and (base is None or s > base)]
        parts = ([f"{self.path}/base/step-{base}"] if base is not None else []) + [
            f"{self.path}/delta/step-{s}" for s in deltas
        ]
        if not parts:
            return None
        rows = self.spark.read.parquet(*parts)
        if len(parts) == 1:
            # a base, or a first delta, already holds one latest row per key
            return rows
        return latest_rows(rows, self.key, self.order)

    def upsert(self, updates: DataFrame, step: int) -> bool:
        """Merge ``updates`` as step ``step``; returns False when already applied."""
        log = self._log()
        if (step, "delta") in log:
            return False
        latest_rows(updates, self.key, self.order).write.mode("overwrite").parquet(
            f"{self.path}/delta/step-{step}")
        self._commit(step, "delta")
        log = sorted(log + [(step, "delta")])
        bases = [s for s, kind in log if kind == "base"]
        pending = [s for s, kind in log if kind == "delta" and (not bases or s > bases[-1])]
        # a lone first delta is already the whole table: nothing to fold yet
        if len(pending) >= self.compact_every and (bases or len(pending) > 1):
            self.compact(step, log)
        return True

    def compact(self, step: int | None = None, log: list | None = None) -> None:
        """Write the table as of ``step`` as a new base, folding in the deltas before it."""
        v = self.latest_version() if step is None else step
        if v is None:
            return
        table = self.read(v, log)
        table.write.mode("overwrite").parquet(f"{self.path}/base/step-{v}")
        self._commit(v, "base")

    def _commit(self, step: int, kind: str) -> None:
        entry = self.spark.range(1).select(F.lit(step).cast("long").alias("version"), F.lit(kind).alias("kind"))
        entry.write.mode("overwrite").parquet(f"{self.path}/log/entry={kind}-{step}")
