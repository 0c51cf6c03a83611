"""The strict parse rule for delivered feature text, as Column expressions.

Feature cells arrive as text and may be padded, empty or malformed. The rule:
drop leading and trailing ASCII spaces and tabs; valid text is an optional
sign then digits with an optional fraction, at least one digit in all.
Integers take the value truncated toward zero and must fit in 32 bits; reals
take the nearest 32-bit float. Anything else (exponents, decimal commas,
'NaN', a Unicode minus, a no-break space) is null.

Everything stays a built-in expression, so parsing runs inside whole-stage
code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_BLANKS = " \t"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Text without leading and trailing ASCII spaces and tabs."""
    return F.btrim(_col(c), F.lit(_BLANKS))


def is_blank(c) -> Column:
    """Non-null text that is empty once spaces and tabs are dropped."""
    return _col(c).isNotNull() & (strip_blanks(c) == "")


def is_decimal(c) -> Column:
    """Whether the stripped text follows the decimal rule."""
    return strip_blanks(c).rlike(DECIMAL_TEXT)


def parse_int(c, stripped: bool = False) -> Column:
    """Text to INT, truncated toward zero; null when invalid or out of range.

    ``stripped=True`` skips the blank stripping for text already stripped.
    """
    t = _col(c) if stripped else strip_blanks(c)
    # valid text has at most one '.', so the part before it is the integer part
    whole = F.substring_index(t, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(DECIMAL_TEXT), whole.try_cast("int"))


def parse_real(c, stripped: bool = False) -> Column:
    """Text to the nearest FLOAT; null when invalid."""
    t = _col(c) if stripped else strip_blanks(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("float"))


def parse_as(c, kind: str, stripped: bool = False) -> Column:
    """Parse by declared kind: 'integer' to INT, 'real' to FLOAT."""
    if kind == "integer":
        return parse_int(c, stripped)
    if kind == "real":
        return parse_real(c, stripped)
    raise ValueError(f"no numeric parse for kind {kind!r}")


def parse_item(c, items) -> Column:
    """Stripped text when it is exactly one of ``items`` (case-sensitive)."""
    t = strip_blanks(c)
    return F.when(t.isin(list(items)), t)
