"""Per-forum term lists and distinctive terms, bursts and keyword expansion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrends.functions.text import is_term, token_array
from termtrends.functions.time import utc_day
from termtrends.operators.terms import MAX_BROADCAST_STOP_TERMS, post_terms, term_counts, top_terms
from termtrends.session import bounded_broadcast, written
from termtrends.sources.dumps import REDDIT


def forum_top_terms(timed: DataFrame, stop_terms: DataFrame | None, k: int = 10) -> DataFrame:
    """Top ``k`` terms of each forum's comments.

    Counting pre-aggregates per task and the per-forum cut applies a partial
    limit before the shuffle, so a forum holding a large share of comments
    sends only ``k`` rows per task to its final task.
    """
    comments = timed.where(F.col("platform") == REDDIT).select("forum", "text")
    counts = term_counts(post_terms(comments, stop_terms, keep=("forum",)), by=("forum",))
    return top_terms(counts, k=k, by=("forum",)).select("forum", "rank", "term", "n")


def distinctive_forum_terms(timed: DataFrame, stop_terms: DataFrame | None, k: int = 10) -> DataFrame:
    """Each forum's top ``k`` terms by tf * ln(F / df), score above 0.

    F (forums with at least one term) enters as a scalar subquery, so no
    row-wide join or global window is needed to attach it.
    """
    comments = timed.where(F.col("platform") == REDDIT).select("forum", "text")
    tf = term_counts(post_terms(comments, stop_terms, keep=("forum",)), by=("forum",)).withColumnRenamed("n", "tf")
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_forums = tf.select(F.countDistinct(F.col("forum")).alias("f")).scalar()
    scored = tf.join(df_, on="term").withColumn(
        "score", (F.col("tf") * F.log(n_forums.cast("double") / F.col("df"))).cast("double"))
    w = Window.partitionBy("forum").orderBy(F.col("score").desc(), F.col("term").asc())
    ranked = scored.where(F.col("score") > 0).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("forum", "rank", "term", F.col("tf").cast("bigint"),
                                                   F.col("df").cast("bigint"), "score")


def burst_detection(timed: DataFrame, stop_terms: DataFrame | None, k: float = 3.0, m: int = 20,
                    lookback_days: int = 28, only: Column | None = None) -> DataFrame:
    """Days on which a term's count is at least ``m`` and ``k * (base + 1)``.

    base is the mean daily count over the previous ``lookback_days`` days
    (missing days count 0), limited to days on or after the platform's first
    day with posts.  The look-back sum is a range window over a term's days,
    so a window partition never holds more rows than there are days.
    ``only`` is a condition on ``term`` that leaves other terms out.
    """
    dated = timed.where(F.col("event_time").isNotNull()).select(
        "platform", "text", F.unix_date(utc_day("event_time")).alias("d"))
    # One row per platform, a bound known before running, so it is broadcast.
    first = F.broadcast(dated.groupBy("platform").agg(F.min("d").alias("first_d")))
    found = post_terms(dated, stop_terms, keep=("platform", "d"))
    daily = term_counts(found if only is None else found.where(only), by=("platform", "d"))
    w = Window.partitionBy("platform", "term").orderBy("d").rangeBetween(-lookback_days, -1)
    with_prev = daily.withColumn("prev", F.coalesce(F.sum("n").over(w), F.lit(0)))
    joined = with_prev.join(first, on="platform")
    days = F.least(F.lit(lookback_days), F.col("d") - F.col("first_d"))
    base = (F.col("prev") / days).cast("double")
    bursts = joined.where((days > 0) & (F.col("n") >= m)).withColumn("base", base) \
        .where(F.col("n") >= F.lit(k) * (F.col("base") + 1))
    return bursts.select("platform", "term", F.date_from_unix_date("d").alias("day"),
                         F.col("n").cast("bigint"), "base")


def hashtag_bursts(timed: DataFrame, stop_terms: DataFrame | None, k: float = 3.0, m: int = 20) -> DataFrame:
    """``burst_detection`` of hashtags only, to tell campaigns from ordinary vocabulary."""
    return burst_detection(timed, stop_terms, k, m, only=F.col("term").startswith("#")).withColumnRenamed("term", "hashtag")


def keyword_expansion(timed: DataFrame, stop_terms: DataFrame | None, seed: str, rounds: int = 5,
                      checkpoint: bool = True) -> DataFrame:
    """Grow ``{seed}`` by repeatedly adding the strongest co-occurring term.

    Each round takes the posts with at least one term of the set, counts
    their other terms and adds the most frequent (ties by term).  Posts are
    written once as arrays of their terms, so a round reads them where they
    lie and shuffles only counts.  Stop terms are taken out of the counts.
    Only the winning term of a round returns to the driver.
    """
    spark = timed.sparkSession
    if stop_terms is not None:
        if not stop_terms.where(F.col("term") == seed).isEmpty():
            rounds = 0  # No post has a stop term among its terms.
        stop_terms = bounded_broadcast(stop_terms.select("term").distinct(), MAX_BROADCAST_STOP_TERMS)
    posts = timed.select(F.filter(token_array("text"), is_term).alias("terms")).where("size(terms) > 0")
    if checkpoint and rounds:
        posts = written(posts, "expansion-posts")
    chosen: list[tuple[int, str, int]] = []
    current = [seed]
    for rnd in range(1, rounds + 1):
        members = [F.lit(term) for term in current]
        matched = posts.where(F.arrays_overlap("terms", F.array(*members)))
        counts = term_counts(matched.select(F.explode("terms").alias("term")).where(~F.col("term").isin(current)), by=())
        if stop_terms is not None:
            counts = counts.join(stop_terms, "term", "left_anti")
        best = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(1).collect()
        if not best:
            break
        chosen.append((rnd, best[0]["term"], int(best[0]["n"])))
        current.append(best[0]["term"])
    return spark.createDataFrame(chosen, "round int, term string, n bigint")


def _forum_terms_sql() -> str:
    from termtrends.operators.terms import terms_sql
    from termtrends.sources.captures import TIMED_POSTS_SQL
    return f"""
WITH comments AS (SELECT forum, text FROM ({TIMED_POSTS_SQL}) p WHERE platform = 'Reddit'),
terms AS ({terms_sql('comments', keep=('forum',))}),
tf AS (SELECT forum, term, count(*) AS tf FROM terms GROUP BY ALL)"""


# DuckDB SQL stating what the forum term jobs return with default parameters.
FORUM_TOP_TERMS_SQL = _forum_terms_sql() + """
SELECT forum, CAST(rank AS INTEGER) AS rank, term, n FROM (
  SELECT forum, term, tf AS n, row_number() OVER (PARTITION BY forum ORDER BY tf DESC, term) AS rank FROM tf) r
WHERE rank <= 10"""

DISTINCTIVE_FORUM_TERMS_SQL = _forum_terms_sql() + """,
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
scored AS (SELECT tf.forum, tf.term, tf.tf, df.df,
                  tf.tf * ln((SELECT count(DISTINCT forum) FROM tf) / df.df) AS score
           FROM tf JOIN df USING (term))
SELECT forum, CAST(rank AS INTEGER) AS rank, term, CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df,
       CAST(score AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY forum ORDER BY score DESC, term) AS rank FROM scored
  WHERE score > 0) r WHERE rank <= 10"""


def _burst_sql() -> str:
    from termtrends.operators.terms import terms_sql
    from termtrends.sources.captures import TIMED_POSTS_SQL
    return f"""
WITH dated AS (SELECT platform, text, CAST(event_time AS DATE) AS d FROM ({TIMED_POSTS_SQL}) p
               WHERE event_time IS NOT NULL),
firsts AS (SELECT platform, min(d) AS first_d FROM dated GROUP BY platform),
terms AS ({terms_sql('dated', keep=('platform', 'd'))}),
daily AS (SELECT platform, term, d, count(*) AS n FROM terms GROUP BY ALL),
prev AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY platform, term ORDER BY d
                  RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS prev FROM daily),
based AS (SELECT prev.*, least(28, datediff('day', first_d, d)) AS days FROM prev JOIN firsts USING (platform))
SELECT platform, term, d AS day, n, CAST(prev AS DOUBLE) / days AS base FROM based
WHERE days > 0 AND n >= 20 AND n >= 3 * (CAST(prev AS DOUBLE) / days + 1)"""


BURST_DETECTION_SQL = _burst_sql()
HASHTAG_BURSTS_SQL = f"SELECT platform, term AS hashtag, day, n, base FROM ({BURST_DETECTION_SQL}) b WHERE term LIKE '#%'"
