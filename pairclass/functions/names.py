"""Normalising names that arrive in mixed case or with stray white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE = " \t\r\n"


def predictor_name(col: str = "predictor") -> Column:
    """Predictor name without surrounding white space, lower-cased."""
    return F.lower(F.btrim(F.col(col), F.lit(_WHITE)))
