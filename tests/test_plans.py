"""Physical plans: pruned scans, no Python in the hot paths, no extra shuffles."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from pairclass.fields import CHOSEN, LABEL, PAIR_KEY
from pairclass.operators.current import current_pairs
from pairclass.operators.samples import labelled_rows, typed_samples
from pairclass.plans import classify, quality
from pairclass.sources.tables import pair_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typed_samples_read_only_needed_columns_and_stay_in_the_jvm(spark):
    p = plan(classify.typed_samples(spark, data_dir("sf0.01")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    for unused in ("chain_id", "res_i", "propensity", "pssm_r2_1_g", "computed_at"):
        assert unused not in scan
    assert "Python" not in p and "ArrowEval" not in p


def test_keyed_split_adds_no_exchange(spark):
    cur = current_pairs(pair_rows(spark, data_dir("sf0.01")).select(PAIR_KEY, "loaded_at", *CHOSEN, LABEL))
    rows = labelled_rows(cur)
    base = plan(typed_samples(cur)).count("Exchange")
    split = plan(rows.where(F.col("u") < 0.6)).count("Exchange")
    assert split == base == 1


def test_current_pairs_shuffles_once(spark):
    p = plan(current_pairs(pair_rows(spark, data_dir("sf0.01"))))
    assert p.count("Exchange") == 1 and "WindowGroupLimit" in p


def test_chain_checks_narrow_chains_before_the_join(spark):
    p = plan(quality.pair_bounds_check(spark, data_dir("sf0.01")))
    chain_scans = [line for line in p.splitlines() if "FileScan parquet" in line and "sequence" in line]
    assert chain_scans and all("organism" not in line and "resolution" not in line for line in chain_scans)
