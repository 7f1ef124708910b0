"""Continuous ingestion of raw lines into the posts table and quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtrends.sources import lines
from termtrends.streaming import runner

TWEET_POSTS_SCHEMA = "line_id bigint, tweet_id bigint, text string, created_at string, platform string, popularity bigint"
COMMENT_POSTS_SCHEMA = "line_id bigint, text string, created_at string, platform string, forum string, popularity bigint"
QUARANTINE_SCHEMA = "line_id bigint, reason string, value string"


def _ingest_sink(kind: str, out_dir: str):
    posts_root, quarantine_root = os.path.join(out_dir, "posts"), os.path.join(out_dir, "quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        text_field = "text" if kind == "tweets" else "body"
        classified = lines.classify_lines(batch, text_field)
        posts = lines.tweet_posts_from(classified) if kind == "tweets" else lines.comment_posts_from(classified)
        runner.write_batch(posts, posts_root, batch_id)
        runner.write_batch(lines.quarantine_from(classified), quarantine_root, batch_id)
    return sink


def start_ingest(stream: DataFrame, kind: str, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append each batch of lines to ``out_dir/posts`` and ``out_dir/quarantine``.

    ``kind`` is ``'tweets'`` or ``'comments'``.  Stopping and restarting
    with the same ``out_dir`` and ``checkpoint`` loses no line and writes
    none twice.
    """
    if kind not in ("tweets", "comments"):
        raise ValueError("kind must be 'tweets' or 'comments'")
    return runner.start(stream, _ingest_sink(kind, out_dir), checkpoint, "append", available_now)


def read_ingested(spark: SparkSession, out_dir: str, kind: str) -> tuple[DataFrame, DataFrame]:
    schema = TWEET_POSTS_SCHEMA if kind == "tweets" else COMMENT_POSTS_SCHEMA
    posts = runner.read_batches(spark, os.path.join(out_dir, "posts"), schema).drop("batch_id")
    quarantine = runner.read_batches(spark, os.path.join(out_dir, "quarantine"), QUARANTINE_SCHEMA).drop("batch_id")
    return posts, quarantine
