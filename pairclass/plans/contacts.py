"""Contact maps by chain: how dense they are, and how well predictors find their contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairclass.fields import LABEL, PAIR_KEY
from pairclass.functions.parse import parse_int
from pairclass.operators.current import current_pairs
from pairclass.operators.distributions import exact_median
from pairclass.plans.predictors import latest_scores
from pairclass.plans.quality import clean_sequence
from pairclass.session import materialize
from pairclass.sources import tables

#: Sequence separations: each band reaches up to the next one's start.
SHORT, MEDIUM, LONG = 6, 12, 24


def labelled_pairs(pair_rows: DataFrame) -> DataFrame:
    """Current pairs with a usable class: key, chain, ``label`` and the residues' ``distance`` in the sequence."""
    current = current_pairs(pair_rows.select(PAIR_KEY, "loaded_at", "chain_id", "res_i", "res_j", LABEL))
    distance = (F.col("res_j") - F.col("res_i")).alias("distance")
    return current.select(PAIR_KEY, "chain_id", parse_int(LABEL).alias("label"), distance).where(F.col("label").isin(0, 1))


def top_contacts(scores: DataFrame, pairs: DataFrame, k: int = 5) -> DataFrame:
    """Per predictor and chain, how many of its ``k`` highest scores among ``pairs`` are contacts.

    Equal scores go by the smaller pair id. Each task keeps only the best ``k`` of a group before they are
    dealt out by chain, so a chain with very many pairs costs no more than others.
    """
    sure = latest_scores(scores).where(F.col("score").isNotNull() & ~F.isnan("score"))
    scored = materialize(sure.join(pairs, PAIR_KEY).select("predictor", "chain_id", PAIR_KEY, "score", "label"), "scored-pairs")
    group = ["predictor", "chain_id"]
    order = Window.partitionBy(*group).orderBy(F.desc("score"), PAIR_KEY)
    best = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    taken = best.groupBy(*group).agg(F.count(F.lit(1)).alias("n_taken"), F.sum("label").cast("bigint").alias("n_contacts"))
    every = scored.groupBy(*group).agg(F.count(F.lit(1)).alias("n_scored"), F.avg("label").alias("base_rate"))
    return every.join(taken, group).select(
        *group, "n_scored", "n_taken", "n_contacts", (F.col("n_contacts") / F.col("n_taken")).alias("precision"), "base_rate")


def top_contacts_by_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each predictor's five most confident long-range pairs of each chain, against the true contacts."""
    distant = labelled_pairs(tables.pair_rows(spark, root)).where(F.col("distance") >= LONG)
    return top_contacts(tables.submitted_scores(spark, root), distant)


def contact_densities(pairs: DataFrame, chains: DataFrame) -> DataFrame:
    """Contacts per residue of each chain with labelled pairs, overall and by separation, and against the median chain.

    ``chains`` has ``chain_id`` and ``sequence``.
    """
    contact, distance = F.col("label") == 1, F.col("distance")
    within = lambda low, high=None: contact & (distance >= low) & (F.lit(True) if high is None else distance < high)
    bands = {"short": within(SHORT, MEDIUM), "medium": within(MEDIUM, LONG), "long": within(LONG)}
    counts = pairs.groupBy("chain_id").agg(
        F.sum("label").cast("bigint").alias("n_contacts"), *[F.sum(band.cast("long")).alias(name) for name, band in bands.items()])
    lengths = chains.select("chain_id", F.length(clean_sequence()).cast("int").alias("seq_length"))
    per_residue = lambda n: F.when(F.col("seq_length") > 0, F.col(n) / F.col("seq_length"))
    densities = materialize(counts.join(lengths, "chain_id").select(
        "chain_id", "seq_length", "n_contacts", per_residue("n_contacts").alias("contacts_per_residue"),
        *[per_residue(name).alias(f"{name}_per_residue") for name in bands]), "contact-densities")
    median = exact_median(densities, "contacts_per_residue")
    ratio = F.col("contacts_per_residue") / F.lit(median) if median else F.lit(None).cast("double")
    return densities.withColumn("ratio_to_median", ratio)


def chain_contact_map_density(spark: SparkSession, root: str) -> DataFrame:
    """Contacts per residue of every chain, to spot chains out of line with their length."""
    return contact_densities(labelled_pairs(tables.pair_rows(spark, root)), tables.chains(spark, root))
