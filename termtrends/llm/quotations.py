"""Conversations in reply order, from messages that quote one another.

Runs of lines with the same number of leading ``>`` marks are passages.  What
a message wrote itself and what it quotes are hashed after white space and
case are evened out, and quoted passages are joined to the message that wrote
them first.  The quotes then go, and every message is placed under the one it
answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrends.operators.graph import thread_depth
from termtrends.session import written

MARKS = r"^[ \t>]*>[ \t]?"
# A line such as "Ann wrote:" that stands directly above a deeper quote.
ATTRIBUTION = r"(?m)^((?:[ \t>]*>)?)[^\n>]*\b(?:wrote|writes|schrieb|escribió|a écrit)[ \t]?:[ \t]*\n(?=\1[ \t]*>)"


def with_passages(messages: DataFrame) -> DataFrame:
    """``row``, ``message`` (a key) and ``passages`` (level and lines without marks) of every message.

    Level 0 is the message's own text.  A null text has no passage.
    """
    step = messages.select(
        F.struct("*").alias("row"), F.struct("conv_id", "turn", F.xxhash64("role", "text").alias("text_hash")).alias("message"),
        F.split(F.regexp_replace("text", ATTRIBUTION, ""), "\n").alias("lines"))
    step = step.withColumn("levels", F.transform("lines", lambda line: F.regexp_count(F.regexp_substr(line, F.lit(MARKS)), F.lit(">"))))
    level = lambda i: F.coalesce(F.get("levels", i), F.lit(0))
    step = step.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("levels") - 1),
                                              lambda i: (i == 0) | (level(i) != level(i - 1))))
    end = lambda k: F.coalesce(F.get("starts", k + 1), F.size("lines"))
    passage = lambda start, k: F.struct(level(start).alias("level"), F.transform(
        F.slice("lines", start + 1, end(k) - start), lambda line: F.regexp_replace(line, MARKS, "")).alias("lines"))
    return step.select("row", "message", F.when(F.col("lines").isNotNull(), F.transform("starts", passage)).alias("passages"))


def _even(text: Column) -> Column:
    return F.lower(F.btrim(F.regexp_replace(text, r"\s+", " ")))


def passage_hashes(parsed: DataFrame) -> DataFrame:
    """message, level and hash of every passage, and of each of its lines, for quotes that leave lines out."""
    texts = F.transform("passages", lambda p: F.struct(p["level"].alias("level"), F.filter(F.transform(
        F.concat(F.array(F.array_join(p["lines"], " ")), p["lines"]), _even), lambda text: text != "").alias("texts")))
    pieces = parsed.select("message", F.explode(texts).alias("p")).select("message", "p.level", F.explode("p.texts").alias("text"))
    return pieces.select("message", "level", F.xxhash64("text").alias("hash")).distinct()


def answered_messages(hashes: DataFrame) -> DataFrame:
    """``message`` and ``answers``, the message that it replies to, for messages that quote an earlier one.

    A passage belongs to the first message of the conversation that wrote it,
    so a line that thousands repeat still joins to one row.  The shallowest
    quotes tell whom a message answers; among their writers it is the latest.
    """
    conversation = F.col("message.conv_id").alias("conv_id")
    wrote = hashes.where((F.col("level") == 0) & F.col("message.turn").isNotNull()) \
        .groupBy(conversation, "hash").agg(F.min(F.struct("message.turn", "message")).alias("writer"))
    quoted = hashes.where("level > 0").select(conversation, "hash", "message", "level")
    return (quoted.join(wrote, ["conv_id", "hash"]).where(F.col("writer.turn") < F.col("message.turn"))
            .groupBy("message").agg(F.max(F.struct((-F.col("level")).alias("depth"), "writer")).alias("best"))
            .select("message", F.col("best.writer.message").alias("answers")))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, in reply order.

    ``messages`` has conv_id, turn (the order of posting), role and text.
    Returns each row as ``row`` with ``root_turn`` (the message that began its
    thread), ``depth``, ``answers_turn`` (null for a message that quotes
    nothing known) and ``own_text``.  Rows are sorted by conversation, thread,
    depth and turn, so every message comes after the one it answers.  A null
    text stays null, a message of nothing but quotes keeps an empty one, and a
    message without a turn starts a thread.  Repeated rows are placed alike.
    """
    parsed = with_passages(messages)
    answers = answered_messages(written(passage_hashes(parsed), "quotation-hashes"))
    keys = parsed.select("message").distinct()
    replies = written(keys.join(answers, "message", "left"), "quotation-replies")
    placed = thread_depth(replies.select(F.col("message").alias("comment_id"), F.col("answers").alias("parent_id"))) \
        .select(F.col("comment_id").alias("message"), F.col("root_id.turn").alias("root_turn"), "depth")
    places = placed.join(replies, "message").select("message", "root_turn", "depth", F.col("answers.turn").alias("answers_turn"))
    own_lines = F.flatten(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["lines"]))
    quotes = F.exists("passages", lambda p: p["level"] > 0)
    own = parsed.select("row", "message", F.when(quotes, F.btrim(F.array_join(own_lines, "\n"), F.lit(" \t\r\n")))
                        .otherwise(F.col("row.text")).alias("own_text"))
    order = [F.col("row.conv_id"), F.col("root_turn"), F.col("depth"), F.col("row.turn")]
    return own.join(places, "message").select("row", "root_turn", "depth", "answers_turn", "own_text") \
        .repartitionByRange(*order).sortWithinPartitions(*order)
