"""The parse rule and the split hash against plain-Python versions on generated input."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pairclass.functions.keys import split_fraction
from pairclass.functions.parse import parse_int, parse_real

_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def python_int(text):
    if text is None:
        return None
    t = text.strip(" \t")
    if not _DECIMAL.fullmatch(t):
        return None
    whole = t.split(".")[0]
    v = int(whole) if whole not in ("", "+", "-") else 0
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def python_real(text):
    if text is None:
        return None
    t = text.strip(" \t")
    return float(np.float32(float(t))) if _DECIMAL.fullmatch(t) else None


cells = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. \t e, −", max_size=12),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,11}(\.[0-9]{0,4})?[ \t]?\Z"),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(cells, min_size=1, max_size=40))
def test_parse_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: (r.a, r.b) for r in df.select("i", parse_int("t").alias("a"), parse_real("t").alias("b")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == python_int(t), repr(t)
        want = python_real(t)
        assert (got[i][1] is None and want is None) or got[i][1] == want, repr(t)


def test_split_fraction_matches_md5(spark):
    ids = list(range(0, 5000, 7)) + [2 ** 40, -3]
    df = spark.createDataFrame([(i,) for i in ids], "pair_id BIGINT")
    got = {r.pair_id: r.u for r in df.select("pair_id", split_fraction("pair_id").alias("u")).collect()}
    for i in ids:
        want = int(hashlib.md5(f"1234:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert got[i] == want
