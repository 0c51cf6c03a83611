"""Mix sources to target amounts of words, by thresholds on a hash of each document.

Documents are not sorted. Each one has a place between 0 and 2^60, a hash of its id and
text. Histograms sum the words of each source by ranges of places. They show in which
range a source's budget runs out, and only the documents of that range are counted again,
by smaller ranges. In the end each source has one limit: documents placed below it are in
the mix, the one at the limit is cut to the words that are left, and the rest is out.

The budgets are nested. If a source has to give more than it holds, all its documents are
taken once, and those below the limit once more. A larger target always contains the
smaller one's mix, and reruns take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pairclass.session import materialize

#: Places have so many bits, and each histogram splits a range by so many of them.
PLACE_BITS, STEP_BITS = 60, 10


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Divide ``share`` times all words among sources by weight (adds ``target``).

    ``sources`` holds ``source_size`` and ``weight`` (above 0), one row a source. No target
    exceeds ``most`` times its source's size. What is cut there goes to the other sources by
    weight, until none is above. All sources whose limit is small for their weight stop at it;
    the others get the same amount for each unit of weight. So one pass over the sources, by
    limit for each unit of weight, finds that amount. There are few sources, so one task ranks them.
    """
    limit = most * F.col("source_size")
    fill = (limit / F.col("weight")).alias("fill")
    total = Window.partitionBy()
    upto = total.orderBy("fill", "weight").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sources.select("*", limit.alias("limit"), fill).select(
        "*", F.least(share * F.sum("source_size").over(total), F.sum("limit").over(total)).alias("all"),
        F.coalesce(F.sum("limit").over(upto), F.lit(0.0)).alias("stopped"),
        (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))).alias("open"))
    # from the first source whose limit is not reached on, this amount only falls
    amount = (F.col("all") - F.col("stopped")) / F.col("open")
    level = F.max(F.when(amount <= F.col("fill"), amount)).over(total)
    given = F.when(level.isNull(), F.col("limit")).otherwise(F.least("limit", F.col("weight") * level))
    return ranked.select("*", given.alias("target")).select(*sources.columns, "target")


def _limits(placed: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's budget runs out: ``source_key``, ``at``, and ``words_left`` of the ``words_at`` there."""
    found = budgets.select("source_key", F.lit(0).cast("long").alias("range"), F.col("budget").alias("words_left"))
    inside = placed
    for low in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        ranges = inside.groupBy("source_key", F.shiftright("place", low).alias("range")).agg(
            F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"))
        before = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        counted = ranges.join(found.select("source_key", "words_left"), "source_key").withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        crossed = counted.where("before <= words_left and words_left < before + words")
        found = materialize(crossed.select("source_key", "range", (F.col("words_left") - F.col("before")).alias("words_left"), "words", "first", "last"), "budget-ranges")
        if found.where("first < last").isEmpty():
            break
        here = found.select(F.col("source_key").alias("key"), F.col("range").alias("only"))
        inside = placed.join(here, (placed["source_key"] == here["key"]) & (F.shiftright("place", low) == here["only"])).drop("key", "only")
    return found.select("source_key", F.col("first").alias("at"), "words_left", F.col("words").alias("words_at"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 1.0) -> DataFrame:
    """How many words of each document go into a mix of ``share`` times all words.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has ``source`` and ``weight``, one row
    a source. Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of the source)
    and ``taken``: the words that the mix takes from the document, up to ``most`` times its size.

    Null texts have no words. A null source is a source like any other. Documents of sources without
    a weight or with one of 0 or less count for nothing: they give no words, and their target is 0. Rows with equal id and text share
    one place; if it is the limit, each gives the same part. Other columns of ``docs`` are ignored.
    """
    key = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("source").cast("string"))).alias("source_key")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - PLACE_BITS).alias("place")
    placed = materialize(docs.select("doc_id", "source", key, word_count("text").alias("size"), place), "placed-documents")
    sizes = placed.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    known = weights.where("weight > 0").select(key, F.col("weight").cast("double").alias("weight"))
    plan = materialize(targets(sizes.join(known, "source_key"), share, most), "mix-targets")
    words, held = F.round("target").cast("long"), F.greatest(F.col("source_size"), F.lit(1))
    budgets = plan.select("source_key", "target", F.floor(words / held).alias("rounds"), (words % held).alias("budget"))
    limits = budgets.join(_limits(placed, budgets), "source_key", "left")
    # stored, so that Spark knows how small it is and need not deal documents out by source
    by_source = materialize(sizes.join(limits, "source_key", "left"), "source-limits")
    once_more = F.when(F.col("place") < F.col("at"), F.col("size")).when(
        F.col("place") == F.col("at"), F.floor(F.col("size") * F.col("words_left") / F.col("words_at"))).otherwise(0)
    taken = F.coalesce(F.col("rounds") * F.col("size") + once_more, F.lit(0)).cast("long")
    return placed.join(by_source, "source_key").select(
        "doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), taken.alias("taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix half as large again as all documents, at most two rounds of each source.

    The sources weigh 5, 2 and 1 in turn, in the order of their names, documents without a source last.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    # one row a source, so one task can number them
    turn = (F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1) % 3
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), turn + 1).alias("weight"))
    return mix(docs, weights, share=1.5, most=2.0).drop("source")
