"""Column operators: keep, cast, drop, rename, select and preview.

Each takes and returns a DataFrame and compiles to one projection, so long
chains of them collapse into a single step of the plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairclass.functions.parse import parse_int, parse_real


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns in the table's own order; unknown names are ignored."""
    wanted = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in wanted])


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Project in the requested order."""
    return df.select(*[F.col(f"`{c}`") for c in names])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns once they are consumed."""
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, e.g. to name the label or swap a scaled vector in."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str], mode: str = "strict") -> DataFrame:
    """Cast text columns to 'int' or 'float' in place, in one projection.

    ``mode='strict'`` applies the strict parse rule of
    :mod:`pairclass.functions.parse` (invalid text becomes null);
    ``mode='spark'`` uses Spark's own ``try_cast``.
    """
    def cast(c: str, t: str):
        if mode == "spark":
            return F.col(f"`{c}`").try_cast(t)
        if t in ("int", "integer"):
            return parse_int(F.col(f"`{c}`"))
        if t in ("float", "real"):
            return parse_real(F.col(f"`{c}`"))
        return F.col(f"`{c}`").try_cast(t)

    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in key order when ``order`` is given (a top-n, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)
