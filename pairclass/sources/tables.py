"""Readers for the dataset's tables, each a Parquet file or folder under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def pair_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered residue-pair records (the largest table)."""
    return read_table(spark, root, "pair_rows")


def chains(spark: SparkSession, root: str) -> DataFrame:
    """Protein chains, one row per chain."""
    return read_table(spark, root, "chains")


def wide_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of headerless comma-separated delivery files."""
    return read_table(spark, root, "wide_lines")


def header_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the header file that names the delivery fields."""
    return read_table(spark, root, "header_lines")


def submitted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores that outside predictors submitted for pairs."""
    return read_table(spark, root, "submitted_scores")
