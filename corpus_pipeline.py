"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the tables. Its result is stored as Parquet and read again by the next stage. Documents
may lack an id or share one, and may have any further columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pairclass.llm import language, near_texts, packing, repeated_lines
from pairclass.llm.byte_pairs import Vocabulary, default_rank_file
from pairclass.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlike every language of the labelled ones.

    Null texts and texts without letters are like none and go. Where no document with letters has a
    language, nothing is known to tell them by, and all documents stay.
    """
    model = language.fit(docs)
    return language.recognised(docs, model) if model.languages else docs


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before, and drop documents of which nothing is left.

    Null and empty texts stay as they are. Rows equal in id and text keep or lose the same lines.
    """
    cut = repeated_lines.without_repeats(docs).where("lines_removed = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return cut.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of rows equal in id and text.

    Different texts stay apart even if they share an id or have none. Null texts and those without words are like no other.
    """
    return near_texts.without_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens; a null text counts as empty."""
    return packing.pack_documents(docs, Vocabulary.from_rank_file(default_rank_file()))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
