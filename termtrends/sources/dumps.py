"""Bulk dumps to posts: the one table every analysis reads.

A post is ``(text, created_at, platform, popularity)``.  Tweets and forum
comments are mapped to it column by column; nothing is parsed except the
popularity, and nothing is removed except rows without text.  Repeated
captures stay, so posts are a bag without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.functions.text import retweet_popularity

POST_COLUMNS = ["text", "created_at", "platform", "popularity"]
TWITTER = "Twitter"
REDDIT = "Reddit"

TWEET_DUMP_COLUMNS = ["tweet_id", "text", "created_at", "retweet_count", "user_handle", "lang",
                      "ingested_at"]
COMMENT_DUMP_COLUMNS = ["comment_id", "body", "created_utc", "ups", "forum", "author", "parent_id",
                        "ingested_at"]


def read_tweet_dump(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TWEET_DUMP_COLUMNS)


def read_comment_dump(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*COMMENT_DUMP_COLUMNS)


def tweets_to_posts(tweet_dump: DataFrame) -> DataFrame:
    """Tweets as posts; popularity is the retweet count without '+'."""
    return (tweet_dump.where(F.col("text").isNotNull())
            .select(F.col("text"), F.col("created_at"), F.lit(TWITTER).alias("platform"),
                    retweet_popularity("retweet_count").alias("popularity")))


def comments_to_posts(comment_dump: DataFrame) -> DataFrame:
    """Forum comments as posts; popularity is the net vote count."""
    return (comment_dump.where(F.col("body").isNotNull())
            .select(F.col("body").alias("text"), F.col("created_utc").alias("created_at"),
                    F.lit(REDDIT).alias("platform"), F.col("ups").cast("bigint").alias("popularity")))


def build_posts(tweet_dump: DataFrame, comment_dump: DataFrame) -> DataFrame:
    """The bag union of tweet posts and comment posts."""
    return tweets_to_posts(tweet_dump).unionByName(comments_to_posts(comment_dump))


def write_posts(posts: DataFrame, path: str) -> None:
    """Write the posts table partitioned by platform.

    Partitioning by platform lets single-platform analyses prune whole
    folders at the scan.
    """
    posts.write.mode("overwrite").partitionBy("platform").parquet(path)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*POST_COLUMNS)


def read_stop_terms(spark: SparkSession, path: str) -> DataFrame:
    """The stop-term list as distinct entries, exactly as written."""
    return stop_term_set(spark.read.parquet(path))


def stop_term_set(stop_terms: DataFrame) -> DataFrame:
    return stop_terms.select("term").where(F.col("term").isNotNull()).distinct()


def read_stop_terms_text(spark: SparkSession, path: str) -> DataFrame:
    """A plain one-term-per-line file as a stop-term list (lines kept exactly)."""
    return stop_term_set(spark.read.text(path).withColumnRenamed("value", "term"))


# DuckDB SQL over the raw tables: the posts bag, as build_posts makes it.
POSTS_SQL = """
SELECT text, created_at, 'Twitter' AS platform,
       CASE WHEN regexp_full_match(replace(retweet_count, '+', ''), '[+-]?[0-9]+')
            THEN TRY_CAST(replace(retweet_count, '+', '') AS BIGINT) END AS popularity
FROM tweet_dump WHERE text IS NOT NULL
UNION ALL
SELECT body AS text, created_utc AS created_at, 'Reddit' AS platform, CAST(ups AS BIGINT) AS popularity
FROM comment_dump WHERE body IS NOT NULL
"""

LOAD_POSTS_SQL = POSTS_SQL
LOAD_TWEETS_SQL = f"SELECT * FROM ({POSTS_SQL}) p WHERE platform = 'Twitter'"
LOAD_COMMENTS_SQL = f"SELECT * FROM ({POSTS_SQL}) p WHERE platform = 'Reddit'"
LOAD_STOP_TERMS_SQL = "SELECT DISTINCT term FROM stop_terms WHERE term IS NOT NULL"
