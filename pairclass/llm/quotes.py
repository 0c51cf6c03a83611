"""Link replies to the messages they quote and order them into conversations.

A message is cut into passages: lines of one quote level, broken by blank lines. What a
reply quotes stood in its parent one level less deep: the first level as the parent's own
words, deeper ones as what the parent quoted itself. So a short answer that many
conversations share is told apart by the question quoted with it. The longest stretch of
passages that an earlier message holds names the parent, in whatever case and spacing.
Replies often quote only part of a passage, so where no whole one is found, its lines and
sentences are looked up. Messages then follow their parents up to the first message of the
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from pairclass.session import materialize

#: Lines by which mail programs introduce a quotation, if one follows.
ATTRIBUTION = r"(?i)^\s*\S.*\bwrote:\s*$"
#: The message order is cut into the square of this many shares, in which the latest earlier passage is looked up.
SHARES = 16


def passages(messages: DataFrame) -> DataFrame:
    """``message_id``, ``level`` (0: own words), ``first`` line, ``words`` (as written) and ``hash`` of each passage."""
    line = messages.select("message_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\r?\n")).alias("line", "written"))
    marks = F.regexp_extract("written", r"^((?:[ \t]*>)*)", 1)
    line = line.select("message_id", "line", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.trim(F.expr("substring(written, length(regexp_extract(written, '^((?:[ \\\\t]*>)*)', 1)) + 1)")).alias("words"))
    in_order = Window.partitionBy("message_id").orderBy("line")
    blank = F.col("words") == ""
    breaks = (F.lag("level", 1, -1).over(in_order) != F.col("level")) | blank
    line = line.withColumn("passage", F.sum(breaks.cast("int")).over(in_order)).where(F.col("words") != "")
    introduces = F.col("words").rlike(ATTRIBUTION) & (F.lead("level", 1, 0).over(in_order) > F.col("level"))
    line = line.withColumn("introduces", introduces).where("not introduces")
    found = line.groupBy("message_id", "passage", "level").agg(F.sort_array(F.collect_list(F.struct("line", "words"))).alias("lines"))
    written = F.array_join("lines.words", "\n")
    normal = F.regexp_replace(F.lower(written), r"\s+", " ")
    return found.select("message_id", "level", F.col("lines")[0]["line"].alias("first"), written.alias("words"), F.xxhash64(normal).alias("hash"))


def stretches(passages: DataFrame) -> DataFrame:
    """What can name a message: ``message_id``, ``length``, ``whole`` and ``hash`` of stretches of its passages.

    These are every passage of its own words, every two passages in a row and all passages
    together (``whole``), with their levels. Each holds some of the message's own words, as its quotations
    alone would also fit other replies to the same message.
    """
    placed = passages.select("message_id", "first", "level", "hash", F.length("words").cast("long").alias("length"))
    before = F.lag(F.struct("level", "hash", "length")).over(Window.partitionBy("message_id").orderBy("first"))
    single = F.struct(F.col("level").alias("least"), "length", F.lit(False).alias("whole"), F.xxhash64("level", "hash").alias("hash"))
    double = F.struct(F.least("level", "before.level").alias("least"), (F.col("length") + F.col("before.length")).alias("length"), F.lit(False).alias("whole"),
                      F.xxhash64("before.level", "before.hash", "level", "hash").alias("hash"))
    short = placed.withColumn("before", before).select("message_id", F.explode(F.array(single, F.when(F.col("before").isNotNull(), double))).alias("stretch"))
    whole = placed.groupBy("message_id").agg(F.min("level").alias("least"), F.sum("length").alias("length"), F.sort_array(F.collect_list(F.struct("first", "level", "hash"))).alias("all"))
    whole = whole.select("message_id", F.struct("least", "length", F.lit(True).alias("whole"), F.xxhash64(F.lit("whole"), "all.level", "all.hash").alias("hash")).alias("stretch"))
    return short.union(whole).where("stretch.least = 0").select("message_id", "stretch.length", "stretch.whole", "stretch.hash")


def pieces(passages: DataFrame) -> DataFrame:
    """The lines (``kind`` 0) and the sentences (1) of each passage: ``message_id``, ``first``, ``kind``, ``length``, ``hash``."""
    normal = lambda text: F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    kinds = F.array(F.transform(F.split("words", "\n"), normal), F.split(normal(F.col("words")), r"(?<=[.!?]) "))
    each = passages.select("message_id", "first", F.posexplode(kinds).alias("kind", "parts")).select("message_id", "first", "kind", F.explode("parts").alias("part"))
    return each.select("message_id", "first", "kind", F.length("part").alias("length"), F.xxhash64("part").alias("hash"))


def parents_by_pieces(quoted: DataFrame, own: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of messages that quote parts of earlier passages.

    At least half of a quoted passage must be found, so that a greeting that many messages
    share links nothing. The longest piece found names the parent.
    """
    asked = materialize(pieces(quoted), "quoted-pieces")
    known = pieces(own).select("message_id", "hash").join(asked.select("hash").distinct(), "hash", "left_semi").distinct()
    found = latest_earlier(asked.select("message_id", "hash", F.struct("first", "kind", "length").alias("quote")), materialize(known, "own-pieces"))
    there = F.col("source").isNotNull()
    by_passage = found.groupBy("message_id", "quote.first", "quote.kind").agg(
        F.sum("quote.length").alias("total"), F.sum(F.when(there, F.col("quote.length"))).alias("known"),
        F.max(F.when(there, F.struct("quote.length", "source"))).alias("best"))
    return by_passage.where("2 * known >= total").groupBy("message_id").agg(F.max("best")["source"].alias("parent_id"))


def share_of(bounds: list[int]) -> Column:
    """How many of ``bounds`` (rising) are at most ``message_id``: every ``SHARES``-th is looked at first, then those up to the next."""
    reached = lambda some: F.size(F.filter(some, lambda b: b <= F.col("message_id")))
    coarse = reached(F.array(*map(F.lit, bounds[SHARES - 1::SHARES]))) * SHARES
    return coarse + reached(F.slice(F.array(*map(F.lit, bounds)), coarse + 1, SHARES))


def latest_earlier(quoted: DataFrame, own: DataFrame) -> DataFrame:
    """``message_id`` and ``quote`` of each row of ``quoted``, and ``source``: the largest ``message_id`` below the quoting one that has ``hash`` among its own passages.

    The order of messages is cut into shares of about as many rows, whatever gaps the ids
    have, so a passage that very many messages share is looked up in many tasks.
    """
    n = SHARES**2
    bounds = own.agg(F.percentile_approx("message_id", [i / n for i in range(1, n)])).first()[0] or [0] * (n - 1)
    both = own.select("hash", "message_id", F.col("message_id").alias("source"), F.lit(None).cast(quoted.schema["quote"].dataType).alias("quote")).union(
        quoted.select("hash", "message_id", F.lit(None).cast("long"), "quote"))
    both = both.withColumn("share", share_of(bounds))
    before = Window.partitionBy("hash").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("hash", "share").agg(F.max("source").alias("source")).select("hash", "share", F.max("source").over(before).alias("carried"))
    near = Window.partitionBy("hash", "share").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("near", F.max("source").over(near)).where("quote is not null").join(carried, ["hash", "share"])
    return found.select("message_id", "quote", F.coalesce("near", "carried").alias("source"))


def follow_parents(parents: DataFrame) -> DataFrame:
    """Root and depth of every message from ``message_id`` and ``parent_id`` (null at a root).

    Each round doubles how far a message has looked up, so the rounds grow with the
    logarithm of the deepest reply.
    """
    reached = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("up"), F.col("parent_id").isNotNull().cast("long").alias("depth"), F.col("parent_id").isNull().alias("done"))
    reached = materialize(reached, "ancestors")
    while not reached.where("not done").isEmpty():
        further = reached.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        moved = reached.where("not done").join(further, "up").select("message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"))
        reached = materialize(reached.where("done").unionByName(moved), "ancestors")
    return reached.select("message_id", F.col("up").alias("conversation_id"), "depth")


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of messages that quote each other.

    ``messages`` has ``message_id`` (long, rising in time) and ``text``. Returns
    ``conversation_id`` (its first message), ``depth`` (replies above the message),
    ``message_id``, ``parent_id`` and ``text`` without quotations. Sorted by the first
    three, every reply follows what it answers. The longest stretch of quoted passages with a
    source names the parent; without any, the longest line or sentence. If several messages hold
    it, one that holds nothing else is the parent, then the latest one. Messages that quote nothing known begin a conversation;
    null texts are empty. Rows without an id are left out, and of rows that repeat an id the
    smallest text stays. Other columns are ignored.
    """
    messages = messages.where("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id")).agg(F.min("text").alias("text"))
    found = materialize(passages(messages), "passages")
    quoted, said = found.where("level = 1"), found.where("level = 0")
    asked = materialize(stretches(found.where("level > 0").withColumn("level", F.col("level") - 1)), "quoted-stretches")
    known = stretches(found).join(asked.select("hash").distinct(), "hash", "left_semi").select("message_id", "hash").distinct()
    sources = latest_earlier(asked.select("message_id", "hash", F.struct("length", "whole").alias("quote")), materialize(known, "known-stretches")).where("source is not null")
    parents = materialize(sources.groupBy("message_id").agg(F.max(F.struct("quote.length", "quote.whole", "source"))["source"].alias("parent_id")), "parents")
    parents = parents.union(parents_by_pieces(quoted.join(parents, "message_id", "left_anti"), said))
    own = found.where("level = 0").groupBy("message_id").agg(F.array_join(F.sort_array(F.collect_list(F.struct("first", "words")))["words"], "\n\n").alias("text"))
    named = materialize(messages.select("message_id").join(parents, "message_id", "left").join(own, "message_id", "left"), "replies")
    placed = follow_parents(named.select("message_id", "parent_id"))
    return placed.join(named, "message_id").select("conversation_id", "depth", "message_id", "parent_id", F.coalesce("text", F.lit("")).alias("text"))
