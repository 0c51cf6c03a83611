"""From current pair records to typed, labelled training rows.

The classifier uses six chosen features (two reals, four integers) and the
contact class. Each is parsed from raw text by the strict rule of
:mod:`pairclass.functions.parse`; a row is valid when all seven parse and the
label is 0 or 1. Invalid rows are kept out of training, never filled in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairclass.fields import CHOSEN, KIND, LABEL, PAIR_KEY
from pairclass.functions.keys import split_fraction
from pairclass.functions.parse import parse_as, parse_int, strip_blanks

DEFAULT_SEED = 1234


def usable_label(label: Column) -> Column:
    return label.isin(0, 1)


def typed_samples(current: DataFrame, features: Sequence[str] = CHOSEN, keep: Sequence[str] = (PAIR_KEY,)) -> DataFrame:
    """Typed chosen features and label per pair, with a ``valid`` flag, beside the columns ``keep``.

    Three projections: strip each cell once, parse each stripped cell once,
    then derive the flag from the parsed values. Each step's results are used
    more than once by the next, so the optimizer keeps the steps apart
    instead of repeating the work per use.
    """
    stripped = current.select(*keep, *[strip_blanks(c).alias(c) for c in features],
                              strip_blanks(LABEL).alias("_label"))
    typed = stripped.select(*keep, *[parse_as(c, KIND[c], stripped=True).alias(c) for c in features],
                            parse_int("_label", stripped=True).alias("label"))
    all_parsed = F.lit(True)
    for c in features:
        all_parsed = all_parsed & F.col(c).isNotNull()
    valid = F.coalesce(all_parsed & usable_label(F.col("label")), F.lit(False))
    return typed.select("*", valid.alias("valid"))


def labelled_rows(current: DataFrame, features: Sequence[str] = CHOSEN, seed: int = DEFAULT_SEED,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Valid rows with features widened to double, label, and split value ``u``.

    Reals are widened from their 32-bit values, not parsed again. ``u`` is
    the seeded key hash that decides the train/test side.
    """
    typed = typed_samples(current, features).where("valid")
    out = typed.select(
        PAIR_KEY,
        *[F.col(c).cast("double").alias(c) for c in features],
        F.col("label").cast("int").alias("label"),
        split_fraction(PAIR_KEY, seed).alias("u"),
    )
    if keep:
        out = out.join(current.select(PAIR_KEY, *keep), PAIR_KEY)
    return out


def labelled_vectors(current: DataFrame, features: Sequence[str] = CHOSEN) -> DataFrame:
    """Valid rows as ``(pair_id, label, features ARRAY<DOUBLE>)`` in header order."""
    rows = labelled_rows(current, features)
    return rows.select(PAIR_KEY, "label", F.array(*[F.col(c) for c in features]).alias("features"))
