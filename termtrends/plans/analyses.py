"""The project's analyses as DataFrame plans over posts.

Each function takes the posts bag (and the stop-term list) and returns a
lazy DataFrame; nothing is computed until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from termtrends.operators.filters import epoch_split, popular_posts
from termtrends.operators.terms import post_terms, term_counts, top_terms
from termtrends.operators.trends import (period_top_lists, rank_changes_from_lists, top_movers,
                                         year_periods)
from termtrends.sources.dumps import REDDIT, TWITTER


def popular_terms(posts: DataFrame, stop_terms: DataFrame | None, threshold: int = 100, k: int = 20,
                  observation: Observation | None = None) -> DataFrame:
    """Top ``k`` terms of forum comments with popularity at least ``threshold``.

    When an ``Observation`` is given, the number of posts in scope is
    recorded on it while the result is computed, with no extra pass.
    """
    scope = popular_posts(posts.where(F.col("platform") == REDDIT), threshold)
    if observation is not None:
        scope = scope.observe(observation, F.count(F.lit(1)).alias("posts"))
    return top_terms(term_counts(post_terms(scope, stop_terms, keep=()), by=()), k=k, by=())


def popular_post_count(posts: DataFrame, threshold: int = 100) -> DataFrame:
    scope = popular_posts(posts.where(F.col("platform") == REDDIT), threshold)
    return scope.agg(F.count(F.lit(1)).alias("posts"))


def year_trends(posts: DataFrame, stop_terms: DataFrame | None, year_before: str = "2012",
                year_after: str = "2014", k: int = 100, m: int = 10) -> DataFrame:
    """Tweet terms that rose or fell most in rank between two years."""
    tweets = posts.where(F.col("platform") == TWITTER)
    lists = period_top_lists(year_periods(tweets, year_before, year_after), stop_terms, k)
    return top_movers(rank_changes_from_lists(lists, k), m)


def epoch_trends(posts: DataFrame, stop_terms: DataFrame | None, cutoff: int = 1359529600,
                 threshold: int = 100, k: int = 100, m: int = 10) -> DataFrame:
    """Popular-comment terms that rose or fell most across an epoch cutoff."""
    comments = popular_posts(posts.where(F.col("platform") == REDDIT), threshold)
    lists = period_top_lists(epoch_split(comments, cutoff), stop_terms, k)
    return top_movers(rank_changes_from_lists(lists, k), m)


def monthly_top_terms(timed: DataFrame, stop_terms: DataFrame | None, k: int = 20) -> DataFrame:
    """Top ``k`` terms per platform and UTC month of event time."""
    from termtrends.functions.time import utc_month
    dated = timed.where(F.col("event_time").isNotNull()).select(
        "platform", utc_month("event_time").alias("month"), "text")
    terms = post_terms(dated, stop_terms, keep=("platform", "month"))
    top = top_terms(term_counts(terms, by=("platform", "month")), k=k, by=("platform", "month"))
    return top.select("platform", "month", "rank", "term", "n")


def monthly_term_share(timed: DataFrame, stop_terms: DataFrame | None, k: int = 20) -> DataFrame:
    """Share of each month's term occurrences taken by its top ``k`` terms.

    Per platform and UTC month: the top ``k`` terms with their count ``n``,
    the month's total occurrences ``total``, the term's ``share`` of it and
    the running share ``cum_share`` of the terms ranked up to it.  A rising
    ``cum_share`` at rank ``k`` means the vocabulary is concentrating.
    The totals and the top lists come from the same per-term counts, which
    are reduced map-side before their one shuffle.
    """
    from termtrends.functions.time import utc_month
    dated = timed.where(F.col("event_time").isNotNull()).select(
        "platform", utc_month("event_time").alias("month"), "text")
    counts = term_counts(post_terms(dated, stop_terms, keep=("platform", "month")), by=("platform", "month"))
    totals = counts.groupBy("platform", "month").agg(F.sum("n").cast("bigint").alias("total"))
    top = top_terms(counts, k=k, by=("platform", "month"))
    w = Window.partitionBy("platform", "month").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return top.join(totals, on=["platform", "month"]).select(
        "platform", "month", "rank", "term", "n", "total",
        (F.col("n") / F.col("total")).alias("share"),
        (F.sum("n").over(w) / F.col("total")).alias("cum_share"))


def _popular_terms_sql() -> str:
    from termtrends.operators.terms import terms_sql
    from termtrends.sources.dumps import POSTS_SQL
    return f"""
WITH scope AS (SELECT * FROM ({POSTS_SQL}) p WHERE platform = 'Reddit' AND popularity >= 100),
terms AS ({terms_sql('scope', keep=())}),
counts AS (SELECT term, count(*) AS n FROM terms GROUP BY term)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
               FROM counts) r WHERE rank <= 20"""


def _epoch_lists_sql() -> str:
    from termtrends.operators.filters import EPOCH_SPLIT_SQL
    from termtrends.operators.terms import terms_sql
    return f"""
WITH labelled AS (SELECT * FROM ({EPOCH_SPLIT_SQL}) s WHERE popularity >= 100),
terms AS ({terms_sql('labelled', keep=('period',))}),
counts AS (SELECT period, term, count(*) AS n FROM terms GROUP BY period, term),
lists AS (
  SELECT * FROM (SELECT period, term, n,
                        row_number() OVER (PARTITION BY period ORDER BY n DESC, term) AS rank FROM counts) r
  WHERE rank <= 100)"""


def _year_trends_sql() -> str:
    from termtrends.operators.trends import TOP_MOVERS_SQL
    return TOP_MOVERS_SQL


def _epoch_trends_sql() -> str:
    from termtrends.operators.trends import movers_sql
    return movers_sql(_epoch_lists_sql())


# DuckDB SQL stating what the analyses return with default parameters.
POPULAR_TERMS_SQL = _popular_terms_sql()
YEAR_TRENDS_SQL = _year_trends_sql()
EPOCH_TRENDS_SQL = _epoch_trends_sql()


def _monthly_top_terms_sql() -> str:
    from termtrends.operators.terms import terms_sql
    from termtrends.sources.captures import TIMED_POSTS_SQL
    return f"""
WITH dated AS (SELECT platform, CAST(date_trunc('month', event_time) AS DATE) AS month, text
               FROM ({TIMED_POSTS_SQL}) p WHERE event_time IS NOT NULL),
terms AS ({terms_sql('dated', keep=('platform', 'month'))}),
counts AS (SELECT platform, month, term, count(*) AS n FROM terms GROUP BY ALL)
SELECT platform, month, CAST(rank AS INTEGER) AS rank, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, month ORDER BY n DESC, term) AS rank FROM counts) r
WHERE rank <= 20"""


MONTHLY_TOP_TERMS_SQL = _monthly_top_terms_sql()


def _monthly_term_share_sql() -> str:
    from termtrends.operators.terms import terms_sql
    from termtrends.sources.captures import TIMED_POSTS_SQL
    return f"""
WITH dated AS (SELECT platform, CAST(date_trunc('month', event_time) AS DATE) AS month, text
               FROM ({TIMED_POSTS_SQL}) p WHERE event_time IS NOT NULL),
terms AS ({terms_sql('dated', keep=('platform', 'month'))}),
counts AS (SELECT platform, month, term, count(*) AS n FROM terms GROUP BY ALL),
totals AS (SELECT platform, month, sum(n) AS total FROM counts GROUP BY ALL),
top AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, month ORDER BY n DESC, term) AS rank FROM counts) r
  WHERE rank <= 20)
SELECT platform, month, CAST(rank AS INTEGER) AS rank, term, n, CAST(total AS BIGINT) AS total,
       n / total AS share,
       sum(n) OVER (PARTITION BY platform, month ORDER BY rank) / total AS cum_share
FROM top JOIN totals USING (platform, month)"""


MONTHLY_TERM_SHARE_SQL = _monthly_term_share_sql()
