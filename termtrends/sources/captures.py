"""Current state of repeatedly captured posts, and posts with event time.

Dumps hold exact repeats and re-captures of the same id.  The current row
of an id is its capture with the greatest ``ingested_at``.  It is computed
as ``max(struct(ingested_at, ...))`` per id: an aggregate with a partial
phase, so repeats collapse inside each task before the shuffle on the id,
and ties are broken deterministically by the remaining columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.functions.text import retweet_popularity
from termtrends.functions.time import comment_event_time, tweet_event_time
from termtrends.sources.dumps import COMMENT_DUMP_COLUMNS, REDDIT, TWEET_DUMP_COLUMNS, TWITTER

TIMED_POST_COLUMNS = ["platform", "post_id", "text", "popularity", "forum", "author", "event_time"]


def latest_by_key(captures: DataFrame, key: str, order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the capture with the greatest ``order`` value."""
    others = [c for c in captures.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in others])).alias("_best")
    reduced = captures.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return reduced.select(*[F.col(key) if c == key else
                            F.col("_best._o").alias(order) if c == order else
                            F.col(f"_best.{c}").alias(c) for c in captures.columns])


def merge_latest(current: DataFrame, captures: DataFrame, key: str) -> DataFrame:
    """Upsert: the current-state table after merging a batch of captures."""
    return latest_by_key(current.unionByName(captures.select(*current.columns)), key)


def upsert_table(spark: SparkSession, current_path: str | None, captures: DataFrame, key: str,
                 new_path: str) -> DataFrame:
    """Merge captures into the table at ``current_path`` and write ``new_path``.

    The result is written as a new version, so readers of the previous
    version are never disturbed and a failed run leaves it intact.
    """
    if current_path is None:
        merged = latest_by_key(captures, key)
    else:
        merged = merge_latest(spark.read.parquet(current_path), captures, key)
    merged.write.mode("overwrite").parquet(new_path)
    return spark.read.parquet(new_path)


def latest_tweets(tweet_dump: DataFrame) -> DataFrame:
    return latest_by_key(tweet_dump.select(*TWEET_DUMP_COLUMNS), "tweet_id")


def latest_comments(comment_dump: DataFrame, *columns: str) -> DataFrame:
    """Current comments with all columns, or only with id, arrival and ``columns``.

    Naming the columns that a job needs keeps the others, above all the text,
    out of the scan and the shuffle.
    """
    wanted = [c for c in COMMENT_DUMP_COLUMNS if not columns or c in (*columns, "comment_id", "ingested_at")]
    return latest_by_key(comment_dump.select(*wanted), "comment_id")


def timed_tweets(current_tweets: DataFrame) -> DataFrame:
    return current_tweets.where(F.col("text").isNotNull()).select(
        F.lit(TWITTER).alias("platform"), F.col("tweet_id").alias("post_id"), "text",
        retweet_popularity("retweet_count").alias("popularity"),
        F.lit(None).cast("string").alias("forum"), F.col("user_handle").alias("author"),
        tweet_event_time("created_at").alias("event_time"))


def timed_comments(current_comments: DataFrame) -> DataFrame:
    return current_comments.where(F.col("body").isNotNull()).select(
        F.lit(REDDIT).alias("platform"), F.col("comment_id").alias("post_id"),
        F.col("body").alias("text"), F.col("ups").cast("bigint").alias("popularity"), "forum", "author",
        comment_event_time("created_utc").alias("event_time"))


def timed_posts(tweet_dump: DataFrame, comment_dump: DataFrame) -> DataFrame:
    """One row per distinct post (current capture) with its parsed event time."""
    return timed_tweets(latest_tweets(tweet_dump)).unionByName(
        timed_comments(latest_comments(comment_dump)))


# DuckDB SQL for the current capture per id and for posts with event time.
LATEST_TWEETS_SQL = """
SELECT tweet_id, text, created_at, retweet_count, user_handle, lang, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at DESC, text DESC NULLS LAST,
         created_at DESC NULLS LAST, retweet_count DESC NULLS LAST, user_handle DESC NULLS LAST,
         lang DESC NULLS LAST) AS rn
  FROM tweet_dump WHERE tweet_id IS NOT NULL) t WHERE rn = 1
"""

LATEST_COMMENTS_SQL = """
SELECT comment_id, body, created_utc, ups, forum, author, parent_id, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC, body DESC NULLS LAST,
         created_utc DESC NULLS LAST, ups DESC NULLS LAST, forum DESC NULLS LAST, author DESC NULLS LAST,
         parent_id DESC NULLS LAST) AS rn
  FROM comment_dump WHERE comment_id IS NOT NULL) c WHERE rn = 1
"""

TWEET_TIME_SQL = """CASE
  WHEN regexp_full_match(created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
    THEN timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))
  WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END"""

COMMENT_TIME_SQL = """CASE WHEN regexp_full_match(created_utc, '[0-9]+([.]0+)?')
  THEN timezone('UTC', to_timestamp(CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT))) END"""

TIMED_POSTS_SQL = f"""
SELECT 'Twitter' AS platform, tweet_id AS post_id, text,
       CASE WHEN regexp_full_match(replace(retweet_count, '+', ''), '[+-]?[0-9]+')
            THEN TRY_CAST(replace(retweet_count, '+', '') AS BIGINT) END AS popularity,
       CAST(NULL AS VARCHAR) AS forum, user_handle AS author, {TWEET_TIME_SQL} AS event_time
FROM ({LATEST_TWEETS_SQL}) lt WHERE text IS NOT NULL
UNION ALL
SELECT 'Reddit' AS platform, comment_id AS post_id, body AS text, CAST(ups AS BIGINT) AS popularity, forum, author,
       {COMMENT_TIME_SQL} AS event_time
FROM ({LATEST_COMMENTS_SQL}) lc WHERE body IS NOT NULL
"""
