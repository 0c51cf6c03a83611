"""Seeded hashing of row keys and time bucketing that ignore the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def split_fraction(key, seed: int = 1234) -> Column:
    """A value in [0, 1) fixed by the key and seed alone.

    The first eight hex digits of md5('<seed>:<key>') read as an unsigned
    32-bit integer, divided by 2^32. Rows keep their side however the data is
    partitioned or ordered, and the expression needs no shuffle.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_TO_32)


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(t) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(_MICROS_PER_HOUR))
