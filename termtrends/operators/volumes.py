"""Comment volume at every level of detail in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.text import DELETED_MARKER
from termtrends.functions.time import comment_event_time, utc_day
from termtrends.sources.captures import COMMENT_TIME_SQL, LATEST_COMMENTS_SQL

LEVELS = [["forum", "year", "month"], ["forum", "year"], ["forum"], ["year", "month"], ["year"], []]


def comment_volume_subtotals(current_comments: DataFrame) -> DataFrame:
    """Comments and distinct authors by forum and month, with the subtotals of forum, year and everything.

    A column is null in rows that sum over it.  Comments are first counted per
    author, forum and month, so the six levels are built from that smaller
    table, and an author of several months or forums counts once in each
    subtotal.  Deleted authors count as none, and comments without a readable
    time not at all; those without a forum count only in the totals over forums.
    """
    day = utc_day(comment_event_time("created_utc"))
    rows = current_comments.select("forum", F.year(day).alias("year"), F.month(day).alias("month"),
                                   F.when(F.col("author") != DELETED_MARKER, F.col("author")).alias("author")).where("year is not null")
    counts = rows.groupBy("forum", "year", "month", "author").agg(F.count("*").alias("c"))
    # Each row counts once at each level; the level keeps totals apart from forums without a name.
    level = lambda i, kept: F.struct(F.lit(i).alias("level"), *[(F.col(c) if c in kept else F.lit(None).cast("string" if c == "forum" else "int")).alias(c)
                                                               for c in LEVELS[0]])
    levels = F.explode(F.array(*[level(i, kept) for i, kept in enumerate(LEVELS)]))
    keys = ["level", *LEVELS[0]]
    per_author = counts.select("author", "c", levels.alias("k")).select("k.*", "author", "c").where("level > 2 or forum is not null") \
        .groupBy(*keys, "author").agg(F.sum("c").alias("c"))
    return per_author.groupBy(*keys).agg(F.sum("c").alias("comments"), F.count("author").alias("authors")).drop("level")


# DuckDB SQL for the same six levels.
COMMENT_VOLUME_SUBTOTALS_SQL = f"""
WITH rows AS (SELECT forum, {COMMENT_TIME_SQL} AS t, CASE WHEN author <> '[deleted]' THEN author END AS author FROM ({LATEST_COMMENTS_SQL}) c),
dated AS (SELECT forum, author, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month FROM rows WHERE t IS NOT NULL)
SELECT forum, year, month, count(*) AS comments, count(DISTINCT author) AS authors FROM dated
GROUP BY GROUPING SETS ((forum, year, month), (forum, year), (forum), (year, month), (year), ())
HAVING forum IS NOT NULL OR grouping(forum) = 1"""
