"""A tweet table from the raw stream that honours delete notices.

Tweets and notices of one id meet in the state of a streaming aggregate,
however far apart they arrive.  It keeps no watermark, since a notice also
counts against a tweet that comes much later; the state of a deleted tweet is
its id and a flag.  Each batch writes the ids that it touched, and the newest
row of an id decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtrends.sources import lines
from termtrends.streaming import runner
from termtrends.streaming.aggregates import STREAM_DEDUP_TWEETS_SQL

FIELDS = ["line_id", "text", "created_at", "popularity"]
CHANGE_SCHEMA = "tweet_id bigint, deleted boolean, tweet struct<line_id: bigint, text: string, created_at: string, popularity: bigint>"


def tweet_changes(tweet_lines: DataFrame) -> DataFrame:
    """Per tweet id whether a notice named it and, unless one did, its first line."""
    classified = lines.classify_lines(tweet_lines, "text")
    tweet = F.when(~F.col("deleted"), F.struct(*FIELDS))
    marked = lines.tweets_and_notices(classified).where("tweet_id is not null").select("tweet_id", "deleted", tweet.alias("tweet"))
    states = marked.groupBy("tweet_id").agg(F.max("deleted").alias("deleted"), F.min("tweet").alias("tweet"))
    return states.withColumn("tweet", F.when(~F.col("deleted"), F.col("tweet")))


def start_removals(tweet_lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    sink = lambda batch, batch_id: runner.write_batch(batch, out_dir, batch_id)
    return runner.start(tweet_changes(tweet_lines), sink, checkpoint, "update", available_now)


def write_kept_tweets(spark: SparkSession, out_dir: str, new_path: str) -> DataFrame:
    """Writes the tweets that no notice has named so far to ``new_path`` and returns them."""
    newest = runner.newest_per_key(runner.read_batches(spark, out_dir, CHANGE_SCHEMA), ["tweet_id"])
    newest.where("not deleted").select("tweet_id", "tweet.*").write.parquet(new_path)
    return spark.read.parquet(new_path)


# DuckDB SQL for the table after all lines.
STREAM_REMOVE_DELETED_TWEETS_SQL = f"""
SELECT * FROM ({STREAM_DEDUP_TWEETS_SQL}) t WHERE tweet_id NOT IN (
  SELECT CAST(json_extract(value, '$.delete.status.id') AS BIGINT) FROM tweet_lines
  WHERE json_valid(value) AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))"""
