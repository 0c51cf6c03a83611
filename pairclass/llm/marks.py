"""Marks for a set of hashes in a table of bits of fixed size, so that few other rows need to be joined.

A marked hash is always found. One that is not marked is found by chance if it shares a bit with
another, so what is found has to be joined with the exact set. Only the rest is spared that. The table
has the same size however many hashes there are; the fuller it is, the less it spares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, functions as F

#: The table has 2^BITS bits, 8 MB.
BITS = 26
#: Spark's own bitmaps hold so many bits each.
_PIECE = 32768


class Marks:
    """Which values of a column of hashes (long) are marked."""

    def __init__(self, hashes: DataFrame, column: str):
        # places start at 1, as Spark numbers the bits of its bitmaps
        place = F.shiftrightunsigned(column, 64 - BITS) + 1
        pieces = hashes.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        table = np.zeros((2**BITS // _PIECE, _PIECE // 8), np.uint8)
        for row in pieces.collect():
            table[row["piece"] - 1] = np.frombuffer(row["bits"], np.uint8)
        self._table = SparkContext.getOrCreate().broadcast(table.ravel())

    def found(self, column: str) -> Column:
        """Whether the column's hash is marked; only the hashes go to Python."""
        table = self._table

        @F.pandas_udf("boolean")
        def look_up(hashes: pd.Series) -> pd.Series:
            place = (hashes.to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
            return pd.Series((table.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1)

        return look_up(column)
