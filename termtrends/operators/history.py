"""Every version of each comment with the time for which it was valid.

The store keeps one row per comment and capture time.  A batch only appends
the captures that the store lacks, so batches may overlap, repeat or arrive
late, and a failed one can be applied again.  Versions are read off the stored
captures, since a late one can split a version that seemed unbroken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.operators.replies import last_before, last_in_slices
from termtrends.session import written

STATE = ["body", "created_utc", "ups", "forum", "author", "parent_id"]
STORE_SCHEMA = ("comment_id bigint, ingested_at timestamp, "
                "state struct<body: string, created_utc: string, ups: bigint, forum: string, author: string, parent_id: bigint>")


def open_history(spark: SparkSession, path: str) -> DataFrame:
    """The captures stored at ``path``, where an empty store is made if there is none."""
    spark.createDataFrame([], STORE_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def update_history(spark: SparkSession, path: str, comment_dump: DataFrame) -> None:
    """Adds a further batch of captures to the store at ``path``.

    Captures without an id or arrival time are left out.  Of different states
    with one arrival time the greatest counts, or the one that is stored
    already.  One update runs at a time.
    """
    batch = comment_dump.where("comment_id is not null and ingested_at is not null") \
        .groupBy("comment_id", "ingested_at").agg(F.max(F.struct(*STATE)).alias("state"))
    stored = open_history(spark, path).select("comment_id", "ingested_at")
    batch.join(stored, ["comment_id", "ingested_at"], "left_anti").write.mode("append").parquet(path)


def comment_versions(captures: DataFrame) -> DataFrame:
    """One row per version: its state, when it was first seen and when the next version was (null for the last).

    Both neighbours are found over the same range slices of the order, so a
    comment with very many captures is spread over tasks.  Only times and digests of
    the states travel for that; the states join the finished versions.
    """
    digest = F.unhex(F.substring(F.sha2(F.to_json("state"), 256), 1, 32))
    marked = written(captures.select("comment_id", F.col("ingested_at").alias("at"), digest.alias("digest")), "comment-captures")
    starts = last_before(marked, marked, "comment_id").where("last is null or last.digest != digest")
    # With numbers turned round, the same slices run backwards, and the next version is the last one before.
    starts = written(starts.select((-F.col("slice")).alias("slice"), F.bitwise_not("comment_id").alias("comment_id"), (-F.unix_micros("at")).alias("at")), "comment-versions")
    versions = last_in_slices(starts, "comment_id").select(
        F.bitwise_not("comment_id").alias("comment_id"), F.timestamp_micros(-F.col("at")).alias("ingested_at"), F.timestamp_micros(-F.col("last.at")).alias("valid_to"))
    return captures.join(versions, ["comment_id", "ingested_at"]).select("comment_id", F.col("ingested_at").alias("valid_from"), "valid_to", "state.*")


# DuckDB SQL for the versions of all captures.
COMMENT_HISTORY_SQL = """
WITH captures AS (
  SELECT * FROM comment_dump WHERE comment_id IS NOT NULL AND ingested_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id, ingested_at ORDER BY body DESC NULLS LAST, created_utc DESC NULLS LAST,
          ups DESC NULLS LAST, forum DESC NULLS LAST, author DESC NULLS LAST, parent_id DESC NULLS LAST) = 1),
compared AS (
  SELECT *, {'a': body, 'b': created_utc, 'c': ups, 'd': forum, 'e': author, 'f': parent_id} AS state,
         lag(state) OVER w AS before, row_number() OVER w AS place FROM captures WINDOW w AS (PARTITION BY comment_id ORDER BY ingested_at))
SELECT comment_id, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY comment_id ORDER BY ingested_at) AS valid_to,
       body, created_utc, ups, forum, author, parent_id
FROM compared WHERE place = 1 OR state IS DISTINCT FROM before"""
