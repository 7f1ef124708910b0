"""Rank changes between two periods and the terms that moved most.

Both periods are counted in one aggregation grouped by ``(period, term)``;
a post that falls in both periods is counted in both.  The ranked top lists
are at most ``k`` rows each, so the join between them is a broadcast of a
proven-small side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrends.operators.terms import post_terms, term_counts, top_terms

BEFORE = "before"
AFTER = "after"

# A top list with at most this many rows is broadcast in the rank join.
MAX_BROADCAST_TOP_LIST = 1_000_000


def period_top_lists(labelled_posts: DataFrame, stop_terms: DataFrame | None, k: int = 100,
                     hashtags_only: bool = False) -> DataFrame:
    """Top-k ``(period, rank, term, n)`` per period for posts with a period label.

    ``labelled_posts`` has a ``periods`` array column (a post may belong to
    several periods) or a ``period`` string column.
    """
    if "periods" in labelled_posts.columns:
        exploded = labelled_posts.select("text", F.explode("periods").alias("period"))
    else:
        exploded = labelled_posts.select("text", "period")
    terms = post_terms(exploded, stop_terms, keep=("period",))
    if hashtags_only:
        terms = terms.where(F.col("term").startswith("#") & (F.length("term") >= 2))
    return top_terms(term_counts(terms, by=("period",)), k=k, by=("period",))


def year_periods(posts: DataFrame, year_before: str, year_after: str) -> DataFrame:
    """Posts labelled by which of two years their creation string contains."""
    c = F.col("created_at")
    periods = F.filter(F.array(F.when(c.contains(F.lit(year_before)), F.lit(BEFORE)),
                               F.when(c.contains(F.lit(year_after)), F.lit(AFTER))),
                       lambda x: x.isNotNull())
    return posts.where(c.contains(F.lit(year_before)) | c.contains(F.lit(year_after))) \
        .select("text", periods.alias("periods"))


def rank_changes_from_lists(lists: DataFrame, k: int = 100) -> DataFrame:
    """One row per term of the before list with its after rank (0 if absent)."""
    before = lists.where(F.col("period") == BEFORE).select(
        "term", F.col("rank").cast("bigint").alias("rank_before"))
    after = lists.where(F.col("period") == AFTER).select(
        "term", F.col("rank").cast("bigint").alias("rank_after"))
    if k <= MAX_BROADCAST_TOP_LIST:
        after = F.broadcast(after)
    joined = before.join(after, on="term", how="left")
    rank_after = F.coalesce(F.col("rank_after"), F.lit(0).cast("bigint"))
    return joined.select("term", "rank_before", rank_after.alias("rank_after"),
                         (F.col("rank_before") - rank_after).alias("rank_change"))


def top_movers(changes: DataFrame, m: int = 10) -> DataFrame:
    """The ``m`` biggest fallers ('down') and risers ('up').

    Terms absent from the later list (rank_after 0) are left out.  'down' is
    ordered by (rank_change, rank_before) ascending, 'up' by both descending;
    the two lists may overlap when fewer than ``2m`` terms remain.  The input
    holds at most one top list of rows, so the unpartitioned windows here
    only ever see that many rows.
    """
    kept = changes.where(F.col("rank_after") != 0)
    down_order: list[Column] = [F.col("rank_change").asc(), F.col("rank_before").asc()]
    up_order: list[Column] = [F.col("rank_change").desc(), F.col("rank_before").desc()]
    cols = ["term", "rank_before", "rank_after", "rank_change"]
    down = kept.orderBy(*down_order).limit(m).select(
        F.lit("down").alias("direction"),
        F.row_number().over(Window.orderBy(*down_order)).cast("int").alias("position"), *cols)
    up = kept.orderBy(*up_order).limit(m).select(
        F.lit("up").alias("direction"),
        F.row_number().over(Window.orderBy(*up_order)).cast("int").alias("position"), *cols)
    return down.unionByName(up)


def emerging_from_lists(lists: DataFrame, k: int = 100) -> DataFrame:
    """Terms of the after list missing from the before list.

    The before list holds at most ``k`` rows, so it is broadcast when ``k``
    is within the bound; a larger list is left to the planner.
    """
    before = lists.where(F.col("period") == BEFORE).select("term")
    if k <= MAX_BROADCAST_TOP_LIST:
        before = F.broadcast(before)
    after = lists.where(F.col("period") == AFTER).select(
        "term", F.col("rank").cast("bigint").alias("rank_after"), F.col("n").alias("n_after"))
    return after.join(before, on="term", how="left_anti")


def year_top_lists(tweets: DataFrame, stop_terms: DataFrame | None, year_before: str = "2012",
                   year_after: str = "2014", k: int = 100) -> DataFrame:
    return period_top_lists(year_periods(tweets, year_before, year_after), stop_terms, k)


def rank_changes(tweets: DataFrame, stop_terms: DataFrame | None, year_before: str = "2012",
                 year_after: str = "2014", k: int = 100) -> DataFrame:
    """Term rank changes between two years of tweets (positive = rose)."""
    return rank_changes_from_lists(year_top_lists(tweets, stop_terms, year_before, year_after, k), k)


def year_movers(tweets: DataFrame, stop_terms: DataFrame | None, year_before: str = "2012",
                year_after: str = "2014", k: int = 100, m: int = 10) -> DataFrame:
    return top_movers(rank_changes(tweets, stop_terms, year_before, year_after, k), m)


def hashtag_trends(tweets: DataFrame, stop_terms: DataFrame | None, year_before: str = "2012",
                   year_after: str = "2014", k: int = 100, m: int = 10) -> DataFrame:
    """The year-trend movers computed over hashtags only ('#' plus at least one character)."""
    lists = period_top_lists(year_periods(tweets, year_before, year_after), stop_terms, k, hashtags_only=True)
    return top_movers(rank_changes_from_lists(lists, k), m)


def emerging_terms(tweets: DataFrame, stop_terms: DataFrame | None, year_before: str = "2012",
                   year_after: str = "2014", k: int = 100) -> DataFrame:
    return emerging_from_lists(year_top_lists(tweets, stop_terms, year_before, year_after, k), k)


def _year_lists_sql(a: str = "2012", b: str = "2014", k: int = 100) -> str:
    from termtrends.operators.terms import terms_sql
    from termtrends.sources.dumps import POSTS_SQL
    return f"""
WITH tweets AS (SELECT * FROM ({POSTS_SQL}) p WHERE platform = 'Twitter'),
labelled AS (
  SELECT 'before' AS period, text FROM tweets WHERE contains(created_at, '{a}')
  UNION ALL
  SELECT 'after' AS period, text FROM tweets WHERE contains(created_at, '{b}')),
terms AS ({terms_sql('labelled', keep=('period',))}),
counts AS (SELECT period, term, count(*) AS n FROM terms GROUP BY period, term),
lists AS (
  SELECT * FROM (SELECT period, term, n,
                        row_number() OVER (PARTITION BY period ORDER BY n DESC, term) AS rank FROM counts) r
  WHERE rank <= {k})"""


def changes_sql(lists_sql: str) -> str:
    return f"""{lists_sql},
changes AS (
  SELECT b.term, CAST(b.rank AS BIGINT) AS rank_before, CAST(coalesce(a.rank, 0) AS BIGINT) AS rank_after,
         CAST(b.rank - coalesce(a.rank, 0) AS BIGINT) AS rank_change
  FROM lists b LEFT JOIN lists a ON a.term = b.term AND a.period = 'after'
  WHERE b.period = 'before')"""


def movers_sql(lists_sql: str, m: int = 10) -> str:
    return f"""{changes_sql(lists_sql)},
kept AS (SELECT * FROM changes WHERE rank_after <> 0)
SELECT * FROM (
  SELECT 'down' AS direction,
         CAST(row_number() OVER (ORDER BY rank_change, rank_before) AS INTEGER) AS position,
         term, rank_before, rank_after, rank_change FROM kept) d WHERE position <= {m}
UNION ALL
SELECT * FROM (
  SELECT 'up' AS direction,
         CAST(row_number() OVER (ORDER BY rank_change DESC, rank_before DESC) AS INTEGER) AS position,
         term, rank_before, rank_after, rank_change FROM kept) u WHERE position <= {m}
"""


def _hashtag_lists_sql() -> str:
    base = _year_lists_sql()
    return base.replace("counts AS (SELECT period, term, count(*) AS n FROM terms GROUP BY period, term)",
                        "counts AS (SELECT period, term, count(*) AS n FROM terms "
                        "WHERE starts_with(term, '#') AND length(term) >= 2 GROUP BY period, term)")


# DuckDB SQL stating what the year-trend jobs return with default parameters.
RANK_CHANGES_SQL = changes_sql(_year_lists_sql()) + "\nSELECT * FROM changes"
TOP_MOVERS_SQL = movers_sql(_year_lists_sql())
EMERGING_TERMS_SQL = _year_lists_sql() + """
SELECT a.term, CAST(a.rank AS BIGINT) AS rank_after, a.n AS n_after FROM lists a
WHERE a.period = 'after' AND a.term NOT IN (SELECT term FROM lists WHERE period = 'before')
"""
HASHTAG_TRENDS_SQL = movers_sql(_hashtag_lists_sql())
