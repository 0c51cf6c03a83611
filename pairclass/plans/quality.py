"""Data-quality checks over delivered pair records and chains.

Every check is a DataFrame job over whole tables. Joins of pair records with
chains first narrow chains to the few columns needed (a chain id and a
length or a share), so the dimension side stays small; a hot chain that holds
a large share of the pairs is handled by adaptive skew-join splitting, and
per-chain aggregations fold rows map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairclass.fields import AMINO_ACIDS, KIND, PAIR_KEY, SECONDARY_STRUCTURE, TEXT_COLUMNS
from pairclass.functions.keys import hours_between, utc_day
from pairclass.functions.parse import parse_as, parse_int, parse_real, strip_blanks
from pairclass.operators import current as cur_ops
from pairclass.session import work_path
from pairclass.sources import tables
from pairclass.sources.header import Field, load_fields

_WHITE = " \t\r\n"


def _current(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current pairs narrowed to ``columns`` before the latest-row aggregation."""
    rows = tables.pair_rows(spark, root).select(PAIR_KEY, "loaded_at", *columns)
    return cur_ops.current_pairs(rows)


def _unpivot(df: DataFrame, keep: Sequence[str], structs: list[Column], alias: str = "_u") -> DataFrame:
    return df.select(*keep, F.explode(F.array(*structs)).alias(alias)).select(*keep, f"{alias}.*")


def _cell_state(c: str) -> Column:
    """0 null, 1 blank, 2 not a number (or not an item), 3 usable; from text stripped once."""
    if KIND[c] == "nominal" and c != "class":
        ok = F.col(c).isin(*SECONDARY_STRUCTURE)
    else:
        ok = (parse_real(c, stripped=True) if KIND[c] == "real" else parse_int(c, stripped=True)).isNotNull()
    return (F.when(F.col(c).isNull(), F.lit(0)).when(F.col(c) == "", F.lit(1))
            .when(ok, F.lit(3)).otherwise(F.lit(2)))


def invalid_cells(pair_rows: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Null, blank, not-a-number and usable cells per text column, in one pass.

    Integer fields and the class use the integer rule, real fields the real
    rule; the secondary-structure field must trim to exactly H, E or C. Each
    cell is stripped once and classified once before the counts.
    """
    stripped = pair_rows.select(*[strip_blanks(c).alias(c) for c in columns])
    states = stripped.select(*[_cell_state(c).alias(c) for c in columns])
    aggs = [F.sum((F.col(c) == k).cast("long")).alias(f"{c}__{k}") for c in columns for k in range(4)]
    wide = states.agg(*aggs)
    names = ("n_null", "n_blank", "n_not_number", "n_ok")
    rows = [
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                 *[F.coalesce(F.col(f"{c}__{k}"), F.lit(0)).cast("bigint").alias(n) for k, n in enumerate(names)])
        for i, c in enumerate(columns)
    ]
    return _unpivot(wide, [], rows)


def invalid_cells_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Per feature and class column: null, blank, not-number and usable cells."""
    return invalid_cells(tables.pair_rows(spark, root))


def _cell_reason(f: Field) -> Column:
    """Why a cell fails, from its stripped text in ``_t_<column>`` and raw text in the column."""
    raw, t = F.col(f.column), F.col(f"_t_{f.column}")
    reason = F.when(raw.isNull(), F.lit("null")).when(t == "", F.lit("blank"))
    if f.kind in ("integer", "real"):
        v = F.col(f"_v_{f.column}")
        reason = reason.when(v.isNull(), F.lit("not_number"))
        if f.lo is not None:
            reason = reason.when(v < F.lit(f.lo), F.lit("out_of_range"))
        if f.hi is not None:
            reason = reason.when(v > F.lit(f.hi), F.lit("out_of_range"))
    else:
        reason = reason.when(~t.isin(*(f.items or ())), F.lit("not_in_set"))
    return reason


def _with_parsed(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add each field's stripped text and, for numeric fields, its parsed value, once per cell."""
    stripped = rows.select("*", *[strip_blanks(f.column).alias(f"_t_{f.column}") for f in fields])
    return stripped.select("*", *[parse_as(f"_t_{f.column}", f.kind, stripped=True).cast("double")
                                  .alias(f"_v_{f.column}") for f in fields if f.kind in ("integer", "real")])


def bad_cells(pair_rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """One row per (pair_id, loaded_at, column) whose cell fails its declared type or range.

    Exact repeats give one result. Reasons, first applying: null, blank,
    not_number, not_in_set, out_of_range; ``raw`` is the cell as delivered.
    """
    rows = _with_parsed(pair_rows, fields)
    cells = [
        F.struct(F.lit(f.column).alias("column_name"), F.col(f.column).alias("raw"), _cell_reason(f).alias("reason"))
        for f in fields
    ]
    out = _unpivot(rows, [PAIR_KEY, "loaded_at"], cells)
    # repeats are folded among the bad cells, so no whole record is shuffled
    return out.where(F.col("reason").isNotNull()).distinct()


def clean_records(pair_rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """The records without a bad cell, unchanged.

    A filter parses a cell again wherever its condition names the value. So each value stands there once,
    in an array beside its bounds; null, for text that is no number, is within no bounds.
    """
    good, numbers = F.lit(True), []
    for f in fields:
        if f.kind in ("integer", "real"):
            low, high = (float("-inf") if f.lo is None else f.lo), (float("inf") if f.hi is None else f.hi)
            numbers.append(F.struct(F.col(f"_v_{f.column}").alias("value"), F.lit(low).alias("low"), F.lit(high).alias("high")))
        else:
            good = good & _cell_reason(f).isNull()
    if numbers:
        good = good & F.forall(F.array(*numbers), lambda n: n["value"].between(n["low"], n["high"]))
    return _with_parsed(pair_rows, fields).where(good).select(*pair_rows.columns)


def validate_pair_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check the pair records against the header's declared types and ranges; return the bad cells.

    Writes three tables under ``out`` (default: a new work folder): ``clean`` records,
    ``quarantine`` with the bad cells, and ``counts`` with one row of both tables' counts.
    """
    fields = load_fields(tables.header_lines(spark, root))
    out = out or work_path(spark, "validated_pairs")
    counts = quarantine(tables.pair_rows(spark, root), fields, f"{out}/clean", f"{out}/quarantine")
    spark.range(1).select(*[F.lit(n).cast("bigint").alias(c) for c, n in counts.items()]).write.parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/quarantine")


def quarantine(pair_rows: DataFrame, fields: Sequence[Field], clean_path: str, bad_path: str) -> dict:
    """Write rows without a bad cell to ``clean_path`` and bad cells to ``bad_path``.

    Both are Parquet folders that must not exist yet. Returns the row counts.
    """
    clean = cur_ops.distinct_deliveries(clean_records(pair_rows, fields))
    clean.write.mode("errorifexists").parquet(clean_path)
    bad_cells(pair_rows, fields).write.mode("errorifexists").parquet(bad_path)
    spark = pair_rows.sparkSession
    clean = spark.read.parquet(clean_path).count()
    bad = spark.read.parquet(bad_path)
    return {"clean_rows": clean, "quarantined_cells": bad.count(),
            "quarantined_rows": bad.select(PAIR_KEY, "loaded_at").distinct().count()}


def quarantine_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many pair records are clean and how many quarantined, after writing both tables under ``out``."""
    out = out or work_path(spark, "quarantined_pairs")
    validate_pair_rows(spark, root, out)
    return spark.read.parquet(f"{out}/counts").select(
        (F.col("clean_rows") + F.col("quarantined_rows")).alias("n_records"), F.col("clean_rows").alias("n_clean"),
        F.col("quarantined_rows").alias("n_quarantined"), F.col("quarantined_cells").alias("n_bad_cells"))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """(pair_id, loaded_at) records delivered more than once, with copy counts."""
    return cur_ops.exact_duplicates(tables.pair_rows(spark, root))


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields that changed between a pair's first and latest delivery."""
    return cur_ops.redelivery_changes(tables.pair_rows(spark, root))


def clean_sequence(col: str = "sequence") -> Column:
    """Sequence without surrounding white space, upper-cased."""
    return F.upper(F.btrim(F.col(col), F.lit(_WHITE)))


def chain_checks(chains: DataFrame) -> DataFrame:
    """Per chain: declared and actual length, unknown letters, case and space flags."""
    clean = clean_sequence()
    return chains.select(
        "chain_id",
        F.col("length").cast("int").alias("declared"),
        F.length(clean).cast("int").alias("seq_length"),
        F.length(F.regexp_replace(clean, f"[{AMINO_ACIDS}]", "")).cast("int").alias("n_unknown"),
        F.col("sequence").rlike("[a-z]").alias("had_lower"),
        (F.col("sequence") != F.btrim(F.col("sequence"), F.lit(_WHITE))).alias("had_space"),
    )


def chain_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Chains whose sequence disagrees with the declared length or alphabet, or is untidy."""
    c = chain_checks(tables.chains(spark, root))
    bad = ((F.col("seq_length") != F.col("declared")) | (F.col("n_unknown") > 0)
           | F.col("had_lower") | F.col("had_space"))
    return c.where(bad)


def pair_bounds(current: DataFrame, chains: DataFrame) -> DataFrame:
    """Current pairs outside their chain or disagreeing with their separation field."""
    lengths = chains.select("chain_id", F.length(clean_sequence()).alias("_len"), F.lit(True).alias("_known"))
    joined = current.select(PAIR_KEY, "chain_id", "res_i", "res_j", "separation").join(lengths, "chain_id", "left")
    sep = parse_int("separation")
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_chain"))
        .when((F.col("res_i") < 1) | (F.col("res_j") > F.col("_len")), F.lit("out_of_chain"))
        .when(sep.isNotNull() & (sep != F.col("res_j") - F.col("res_i")), F.lit("separation_mismatch"))
    )
    return joined.select(PAIR_KEY, "chain_id", "res_i", "res_j", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def pair_bounds_check(spark: SparkSession, root: str) -> DataFrame:
    """Current pairs with residues outside their chain or a wrong separation."""
    return pair_bounds(_current(spark, root, "chain_id", "res_i", "res_j", "separation"), tables.chains(spark, root))


def aa_freq_consistency(spark: SparkSession, root: str, tolerance: float = 1e-5) -> DataFrame:
    """Per chain: pairs whose tyrosine-share feature differs from the share of Y in the sequence.

    The feature is a chain-level share, so a chain's pairs carry few distinct
    values: pairs are first counted per (chain, value), folding a hot chain
    map-side, and only those counts meet the chains.
    """
    clean = clean_sequence()
    n = F.length(clean)
    n_y = n - F.length(F.regexp_replace(clean, "Y", ""))
    expected = tables.chains(spark, root).select(
        "chain_id", F.when(n > 0, n_y / n).alias("expected")
    )
    cur = _current(spark, root, "chain_id", "aa_freq_global_y").select(
        "chain_id", parse_real("aa_freq_global_y").cast("double").alias("_y"))
    per_value = cur.where(F.col("_y").isNotNull()).groupBy("chain_id", "_y").agg(F.count(F.lit(1)).alias("_n"))
    checked = per_value.join(expected, "chain_id")
    miss = F.coalesce(F.abs(F.col("_y") - F.col("expected")) > tolerance, F.lit(True))
    return checked.groupBy("chain_id").agg(
        F.sum("_n").cast("bigint").alias("n_checked"),
        F.sum(F.when(miss, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("n_mismatch"),
        F.first("expected").alias("expected"),
    )


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Pair records naming absent chains, and scores naming absent pairs."""
    rows = tables.pair_rows(spark, root)
    chain_ids = tables.chains(spark, root).select("chain_id")
    pair_chain = (
        rows.select(F.col(PAIR_KEY).alias("from_id"), F.col("chain_id").alias("missing_id")).distinct()
        .join(chain_ids, F.col("missing_id") == chain_ids["chain_id"], "left_anti")
        .select(F.lit("pair_chain").alias("kind"), "from_id", "missing_id")
    )
    pair_ids = rows.select(PAIR_KEY).distinct()
    scores = tables.submitted_scores(spark, root)
    score_pair = (
        scores.select(F.col("score_id").alias("from_id"), F.col(PAIR_KEY).alias("missing_id"))
        .join(pair_ids, F.col("missing_id") == pair_ids[PAIR_KEY], "left_anti")
        .select(F.lit("score_pair").alias("kind"), "from_id", "missing_id")
    )
    return pair_chain.unionByName(score_pair)


def chains_without_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Chains that no pair record refers to."""
    used = tables.pair_rows(spark, root).select("chain_id").distinct()
    return tables.chains(spark, root).join(used, "chain_id", "left_anti").select("chain_id", "code", "length")


def late_arrivals(spark: SparkSession, root: str, late_hours: float = 24.0) -> DataFrame:
    """Per UTC arrival day: records, records later than a day, longest delay."""
    rows = tables.pair_rows(spark, root)
    delay = hours_between("loaded_at", "computed_at")
    return rows.groupBy(utc_day("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum((delay > late_hours).cast("long")).cast("bigint").alias("n_late"),
        F.max(delay).alias("max_delay_hours"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_rows"))


def lowest_keys(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the smallest distinct ``keys``, one row per key.

    Spark's top-n finds the smallest keys, from the last one found onwards where
    repeats took up places. Only those rows are then read in full.
    """
    keys = list(keys)
    # timestamps are compared as microseconds, which no time zone changes
    ordered = [F.unix_micros(k) if df.schema[k].dataType.typeName() == "timestamp" else F.col(k) for k in keys]
    found, last = set(), None
    while len(found) < n:
        rest = df if last is None else df.where(F.struct(*ordered) > last)
        rows = rest.select(*[c.alias(k) for c, k in zip(ordered, keys)]).orderBy(*keys).limit(n).collect()
        if not rows:
            break
        found.update(tuple(r) for r in rows)
        kinds = [df.select(c.alias("k")).schema["k"].dataType for c in ordered]
        last = F.struct(*[F.lit(v).cast(t) for v, t in zip(rows[-1], kinds)])
    lowest = df.limit(0) if last is None else df.where(F.struct(*ordered) <= last)
    return lowest.dropDuplicates(keys).orderBy(*keys).limit(n)


def preview_lowest_pairs(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first twenty distinct delivered records in (pair_id, loaded_at) order."""
    rows = tables.pair_rows(spark, root).select(PAIR_KEY, "loaded_at", "chain_id", "class")
    return lowest_keys(rows, [PAIR_KEY, "loaded_at"], n)

