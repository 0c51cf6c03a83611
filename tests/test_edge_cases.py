"""Text, time and score cases at the edge of the rules; all input is made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pairclass.functions.parse import parse_int, parse_real
from pairclass.operators.metrics import roc_auc, roc_auc_binned
from pairclass.plans.quality import lowest_keys


def test_text_that_ends_in_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("5\n",), ("5\r",), ("5",)], "t string")
    assert [tuple(r) for r in rows.select(parse_int("t"), parse_real("t")).collect()] == [(None, None), (None, None), (5, 5.0)]


@pytest.mark.parametrize("low,high,digits", [(0, 100, 3), (-5, -1, 6), (0.5, 0.5 + 1e-7, 12)])
def test_binned_auc_is_near_the_exact_one_on_any_scale(spark, low, high, digits):
    pick = random.Random(3)
    data = [(round(low + (high - low) * pick.betavariate(2 + y, 2), digits), y) for y in (pick.randint(0, 1) for _ in range(6000))]
    rows = spark.createDataFrame(data, "score double, label int").withColumn("g", F.lit("one"))
    exact, binned = roc_auc(rows, "score", groups=["g"]).first(), roc_auc_binned(rows, "score", groups=["g"]).first()
    assert (exact.n_pos, exact.n_neg) == (binned.n_pos, binned.n_neg) and abs(exact.auc - binned.auc) < 0.002


def test_preview_keeps_both_records_of_a_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # the clock showed 01:30 twice on this day
        rows = spark.createDataFrame([(1, 1730611800), (1, 1730615400), (1, 1730615400), (2, 0)], "id long, s long").select("id", F.timestamp_seconds("s").alias("at"))
        found = lowest_keys(rows, ["id", "at"], 3).select("id", F.unix_seconds("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in found] == [(1, 1730611800), (1, 1730615400), (2, 0)]
