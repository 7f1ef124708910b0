"""How many authors take up a term, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.functions.text import DELETED_MARKER
from termtrends.functions.time import utc_month
from termtrends.operators.terms import terms_once, terms_sql
from termtrends.sources.captures import TIMED_POSTS_SQL


def term_adoption(timed: DataFrame, stop_terms: DataFrame | None) -> DataFrame:
    """Per platform, term and month: authors using it, those who never did before, and all up to then.

    The uses of a term by an author are sorted by month, where repeats follow
    each other and the first use has none before it.  No task has to hold sets
    of months or authors.  Deleted and missing authors and posts without a
    readable time don't count.
    """
    dated = timed.where(F.col("event_time").isNotNull() & (F.col("author") != DELETED_MARKER)).select("platform", "author", utc_month("event_time").alias("month"), "text")
    by_author = Window.partitionBy("platform", "term", "author").orderBy("month")
    uses = terms_once(dated, stop_terms, keep=("platform", "author", "month")).withColumn("before", F.lag("month").over(by_author))
    months = uses.where("before is null or before < month")
    counts = months.groupBy("platform", "term", "month").agg(F.count("*").alias("authors"), F.count_if(F.col("before").isNull()).alias("new_authors"))
    so_far = Window.partitionBy("platform", "term").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("total_authors", F.sum("new_authors").over(so_far))


# DuckDB SQL for the same counts.
TERM_ADOPTION_SQL = f"""
WITH dated AS (SELECT platform, author, CAST(date_trunc('month', event_time) AS DATE) AS month, text FROM ({TIMED_POSTS_SQL}) p
               WHERE event_time IS NOT NULL AND author <> '[deleted]'),
uses AS (SELECT DISTINCT * FROM ({terms_sql('dated', keep=('platform', 'author', 'month'))}) t),
firsts AS (SELECT *, min(month) OVER (PARTITION BY platform, term, author) AS first FROM uses),
counts AS (SELECT platform, term, month, count(*) AS authors, count(*) FILTER (month = first) AS new_authors FROM firsts GROUP BY ALL)
SELECT *, CAST(sum(new_authors) OVER (PARTITION BY platform, term ORDER BY month) AS BIGINT) AS total_authors FROM counts"""
