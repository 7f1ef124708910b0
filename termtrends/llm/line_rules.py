"""Line-first cleaning: drop poor lines, then documents that lost too much.

Every line is judged on its own for punctuation, navigation, symbols and
boilerplate.  Lines that fail are removed, and a document is rejected when the
removed lines held too large a share of its text or when it fails the base
rules on length and repetition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.llm.tables import SPACE_CHARS, SPACES, documents, rows_where, with_text

SYMBOLS = r"[#*$%&|<>]"
# A sentence ends in one of these marks, perhaps followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？؟।]["'”’»)\]]{0,3}\z"""
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|we use cookies"
               r"|enable javascript|lorem ipsum|licen[sc]ed under|released under the|subscribe to our newsletter"
               r"|sign up for our|skip to (main )?content)\b")


def line_passes(line: Column) -> Column:
    """Whether one line reads as running text.

    A line fails when it is under 80 characters long without a closing mark,
    with two or more column separators (a menu), with a run of symbols or
    exclamation marks in every 50 characters or fewer, or with a boilerplate
    phrase.  Lines without a word pass.
    """
    tight = F.btrim(line, F.lit(SPACE_CHARS))
    menu = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    noise = F.regexp_count(line, F.lit(r"[#*$%&<>]+|!{2,}"))
    reads = (F.length(tight) >= 80) | F.substring(tight, -4, 4).rlike(SENTENCE_END)
    return (tight == "") | (reads & (menu < 2) & (noise * 50 < F.length(line)) & ~line.rlike(BOILERPLATE))


def clean_lines(docs: DataFrame, max_lost: float = 0.2, min_words: int = 50) -> DataFrame:
    """Base counts, verdict and cleaned text of every row of ``docs``.

    Returns ``row`` (the input row), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``lost`` (share of word characters on failing lines), ``kept`` and
    ``clean_text``.  A null text counts as empty, has no words and fails the
    base rules.  Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    step = docs.select(F.struct("*").alias("row"), text.alias("text"))
    trimmed = F.btrim("text", F.lit(SPACE_CHARS))
    step = step.withColumns({
        "hashes": F.when(trimmed != "", F.transform(F.split(trimmed, SPACES), lambda w: F.xxhash64(w)))
                   .otherwise(F.array().cast("array<bigint>")),
        "lines": F.split("text", "\n")})
    step = step.withColumn("n_words", F.size("hashes").cast("long"))
    step = step.withColumn("windows", _windows(F.col("hashes"), F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")))
    step = _with_repeats(step)
    worded = F.filter("lines", lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    step = step.select(
        "row", "n_words", _word_chars(F.col("text")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), worded.alias("worded"),
        F.size(F.array_distinct("covered")).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.filter("lines", line_passes).alias("passing"))
    step = step.withColumn("clean_text", F.array_join("passing", "\n"))
    unchanged = (F.size("passing") == F.col("n_lines")) | (F.col("word_chars") == 0)
    step = step.withColumns({
        "n_dup_lines": (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long"),
        "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "lost": F.when(unchanged, 0.0).otherwise(1 - _word_chars(F.col("clean_text")) / F.col("word_chars"))})
    return step.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       "lost", (~F.col("base_failed") & (F.col("lost") <= max_lost)).alias("kept"), "clean_text")


def _word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, SPACES, "")).cast("long")


def _windows(hashes: Column, n: Column) -> Column:
    """One hash for every three words in a row."""
    pairs = F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))
    return F.zip_with(pairs, F.slice(hashes, 3, n), lambda ab, c: F.xxhash64(ab, c))


def _with_repeats(step: DataFrame) -> DataFrame:
    """Adds ``covered``, the positions of words in windows that occur at least twice.

    Sorting (hash, position) puts equal windows side by side; the positions
    of each such pair are spread to the three words they cover.  A first sort
    of plain integers, half a hash above the position, leaves few windows for
    the sort by the whole hash.  Each sorted array is a column of its own, so
    that it is computed once.
    """
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.withColumn("packed", F.when(some, F.sort_array(F.transform(
        "windows", lambda h, i: F.shiftleft(h, 32).bitwiseOR(i.cast("long"))))).otherwise(F.array().cast("array<bigint>")))
    likely = F.flatten(_neighbours("packed", lambda a, b: F.when(
        F.shiftright(a, 32) == F.shiftright(b, 32), F.array(_position(a), _position(b)))))
    step = step.withColumn("hashed", F.sort_array(F.transform(
        F.array_distinct(likely), lambda i: F.struct(F.get("windows", i).alias("h"), i.alias("i")))))
    return step.withColumn("covered", F.flatten(_neighbours("hashed", lambda a, b: F.when(
        a["h"] == b["h"], F.array(*[p["i"] + k for p in (a, b) for k in range(3)])))))


def _neighbours(items: str, pair) -> Column:
    """The non-null results of ``pair`` for every two items of a column side by side."""
    n = F.greatest(F.size(items) - 1, F.lit(0))
    return F.filter(F.zip_with(F.slice(items, 1, n), F.slice(items, 2, n), pair), lambda x: x.isNotNull())


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(0xFFFFFFFF).cast("int")


def line_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base counts and verdict of every document."""
    return clean_lines(documents(spark, tables_dir).select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The accepted documents with their failing lines removed, in the columns of ``docs``."""
    return rows_where(clean_lines(docs), F.col("kept"), **with_text(docs.columns, "clean_text"))
