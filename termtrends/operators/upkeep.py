"""Stored tables kept true while posts arrive late, change or disappear.

Daily term counts are stored as changes.  For each batch of captures the
store gets, in one append, the posts whose newest capture changed and by how
much every count changed: what the post added before is withdrawn and what it
adds now is put in, also on another day.  The current table is the sum of all
changes.  An append is visible as a whole or not at all, so a failed batch
leaves nothing behind and can simply be applied again, and applying a batch
that is already in changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.functions.text import is_term, token_array
from termtrends.functions.time import comment_event_time, tweet_event_time, utc_day
from termtrends.operators.terms import MAX_BROADCAST_STOP_TERMS, terms_sql
from termtrends.session import bounded_broadcast, fresh_dir, written
from termtrends.sources.captures import LATEST_TWEETS_SQL, TIMED_POSTS_SQL
from termtrends.sources.dumps import REDDIT, TWITTER
from termtrends.sources.lines import deleted_tweet_ids

# Rows of kind 'post' hold a post's newest capture, rows of kind 'count' a change of one count.
STORE_SCHEMA = ("platform string, post_id bigint, capture struct<ingested_at: timestamp, day: date, tokens: array<string>>, "
                "day date, term string, change bigint, kind string")


def _capture(platform: str, post_id: str, text: str, event_time: Column) -> list[Column]:
    """What one capture of a post counts for; all of its tokens are kept, as the stop list may change."""
    tokens = F.when(event_time.isNotNull(), F.filter(token_array(text), is_term))
    return [F.lit(platform).alias("platform"), F.col(post_id).alias("post_id"),
            F.struct("ingested_at", utc_day(event_time).alias("day"), tokens.alias("tokens")).alias("capture")]


def tweet_captures(tweet_dump: DataFrame) -> DataFrame:
    return tweet_dump.select(*_capture(TWITTER, "tweet_id", "text", tweet_event_time("created_at")))


def comment_captures(comment_dump: DataFrame) -> DataFrame:
    return comment_dump.select(*_capture(REDDIT, "comment_id", "body", comment_event_time("created_utc")))


def _newest(captures: DataFrame) -> DataFrame:
    return captures.where("post_id is not null").groupBy("platform", "post_id").agg(F.max("capture").alias("capture"))


def _counted(changes: DataFrame, capture: str, sign: int) -> DataFrame:
    return changes.select("platform", F.col(capture)["day"].alias("day"), F.explode(F.col(capture)["tokens"]).alias("term"), F.lit(sign).alias("change"))


def open_store(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the store at ``path``, which is created if there is none."""
    spark.createDataFrame([], STORE_SCHEMA).write.partitionBy("kind").mode("append").parquet(path)
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def update_daily_counts(spark: SparkSession, path: str, captures: DataFrame) -> None:
    """Brings the store at ``path`` up to date with a further batch of captures.

    ``captures`` come from ``tweet_captures`` or ``comment_captures``.  Batches
    may overlap, repeat and come in any order; of a post's captures the one
    that arrived last counts.  Only stored posts that the batch names are
    compared, and only what changed is written.  One update runs at a time.
    """
    batch = written(_newest(captures), "newest-captures")
    posts = open_store(spark, path).where("kind = 'post'").select("platform", "post_id", "capture")
    known = _newest(posts.join(batch.select("platform", "post_id"), ["platform", "post_id"], "left_semi")).withColumnRenamed("capture", "old")
    changes = written(batch.join(known, ["platform", "post_id"], "left").where("old is null or capture > old"), "changed-posts")
    counts = _counted(changes, "capture", 1).union(_counted(changes, "old", -1)).groupBy("platform", "day", "term") \
        .agg(F.sum("change").alias("change")).where("change != 0")
    rows = changes.select("platform", "post_id", "capture", F.lit("post").alias("kind")).unionByName(
        counts.withColumn("kind", F.lit("count")), allowMissingColumns=True)
    rows.write.partitionBy("kind").mode("append").parquet(path)


def read_daily_counts(spark: SparkSession, path: str, stop_terms: DataFrame | None) -> DataFrame:
    """platform, day, term and n from the store; terms whose count fell to 0 have no row."""
    counts = open_store(spark, path).where("kind = 'count'").groupBy("platform", "day", "term").agg(F.sum("change").alias("n")).where("n != 0")
    if stop_terms is None:
        return counts
    return counts.join(bounded_broadcast(stop_terms.select("term").distinct(), MAX_BROADCAST_STOP_TERMS), "term", "left_anti") \
        .select("platform", "day", "term", "n")


def compact_daily_counts(spark: SparkSession, path: str, new_path: str) -> None:
    """Writes the store at ``path`` to ``new_path`` with one row per post and count, for when many batches have piled up."""
    store = open_store(spark, path)
    posts = _newest(store.where("kind = 'post'")).withColumn("kind", F.lit("post"))
    counts = read_daily_counts(spark, path, None).withColumnRenamed("n", "change").withColumn("kind", F.lit("count"))
    posts.unionByName(counts, allowMissingColumns=True).write.partitionBy("kind").parquet(new_path)


def remove_deleted_tweets(tweets: DataFrame, tweet_lines: DataFrame) -> DataFrame:
    """``tweets`` without those that a delete notice among the raw lines names.

    Time and order don't matter.  Repeated notices, notices for unknown tweets
    and lines that can't be read remove nothing.
    """
    return tweets.join(deleted_tweet_ids(tweet_lines), "tweet_id", "left_anti").select(*tweets.columns)


def rewrite_without_deleted(spark: SparkSession, table_path: str, tweet_lines: DataFrame, new_path: str | None = None) -> DataFrame:
    """Writes the stored tweet table anew without the deleted tweets and returns the new version.

    The old version stays as it is until its owner drops it.
    """
    path = new_path or fresh_dir(spark, "kept-tweets")
    remove_deleted_tweets(spark.read.parquet(table_path), tweet_lines).write.parquet(path)
    return spark.read.parquet(path)


# DuckDB SQL for a full count of all captures, and for the tweets that no notice names.
DAILY_TERM_COUNTS_SQL = f"""
WITH dated AS (SELECT platform, text, CAST(event_time AS DATE) AS day FROM ({TIMED_POSTS_SQL}) p WHERE event_time IS NOT NULL),
terms AS ({terms_sql('dated', keep=('platform', 'day'))})
SELECT platform, day, term, count(*) AS n FROM terms GROUP BY platform, day, term"""

REMOVE_DELETED_TWEETS_SQL = f"""
SELECT * FROM ({LATEST_TWEETS_SQL}) t WHERE tweet_id NOT IN (
  SELECT CAST(json_extract(value, '$.delete.status.id') AS BIGINT) FROM tweet_lines
  WHERE json_valid(value) AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))"""
