"""The posts most relevant to each topic of a watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.functions.text import is_term, token_array
from termtrends.operators.terms import MAX_BROADCAST_STOP_TERMS, post_terms, terms_sql
from termtrends.session import bounded_broadcast, written
from termtrends.sources.captures import TIMED_POSTS_SQL

# Longer lists of query terms are joined with a shuffle.
MAX_BROADCAST_QUERY_TERMS = 100_000


def post_hits(timed: DataFrame, stop_terms: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each post with its number of terms (``length``) and how often it holds each ``wanted`` term (``hits``).

    All other terms of a post fall into one count inside the task that reads
    it, so neither texts nor ordinary terms are shuffled.
    """
    # The null stands for the post itself, which may have no term.
    tokens = F.concat(F.filter(token_array("text"), is_term), F.array(F.lit(None).cast("string")))
    terms = timed.select("platform", "post_id", F.explode(tokens).alias("term")) \
        .join(bounded_broadcast(stop_terms.select("term").distinct(), MAX_BROADCAST_STOP_TERMS), "term", "left_anti")
    asked = bounded_broadcast(wanted.select("term", F.col("term").alias("hit")), MAX_BROADCAST_QUERY_TERMS)
    counts = terms.join(asked, "term", "left").groupBy("platform", "post_id", "hit").agg(F.count("term").alias("f"))
    return counts.groupBy("platform", "post_id").agg(
        F.sum("f").alias("length"), F.collect_list(F.when(F.col("hit").isNotNull(), F.struct(F.col("hit").alias("term"), "f"))).alias("hits"))


def topic_search(timed: DataFrame, stop_terms: DataFrame, watch_terms: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best posts per topic by BM25 (k1 = 1.2, b = 0.75) over the terms of its watch list.

    Rare terms weigh more, repeats add less and less, and long posts count
    for less.  Ties go by platform, then post id.
    """
    queries = written(post_terms(watch_terms.select("topic", F.col("term").alias("text")), stop_terms, keep=("topic",)).distinct(), "topic-queries")
    posts = written(post_hits(timed, stop_terms, queries.select("term").distinct()), "post-hits")
    n, mean = posts.select(F.count("*")).scalar(), posts.select(F.avg("length")).scalar()
    hits = posts.select("platform", "post_id", "length", F.inline("hits"))
    found = hits.groupBy("term").agg(F.count("*").alias("d"))
    weights = queries.join(found, "term").select("topic", "term", F.log(1 + (n - F.col("d") + 0.5) / (F.col("d") + 0.5)).alias("w"))
    part = F.col("w") * F.col("f") * 2.2 / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / mean))
    scored = hits.join(bounded_broadcast(weights, MAX_BROADCAST_QUERY_TERMS), "term") \
        .groupBy("topic", "platform", "post_id").agg(F.round(F.sum(part), 6).alias("score"))
    best = Window.partitionBy("topic").orderBy(F.col("score").desc(), "platform", "post_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("topic", "rank", "platform", "post_id", "score")


# DuckDB SQL for the 20 best posts of each topic.
TOPIC_SEARCH_SQL = f"""
WITH timed AS ({TIMED_POSTS_SQL}), watched AS (SELECT topic, term AS text FROM watch_terms),
queries AS (SELECT DISTINCT topic, term FROM ({terms_sql('watched', keep=('topic',))}) q),
counts AS (SELECT platform, post_id, term, count(*) AS f FROM ({terms_sql('timed', keep=('platform', 'post_id'))}) t GROUP BY ALL),
lengths AS (SELECT platform, post_id, sum(f) AS length FROM counts GROUP BY ALL),
totals AS (SELECT count(*) AS n, (SELECT sum(length) FROM lengths)::DOUBLE / count(*) AS mean FROM timed),
weights AS (SELECT term, ln(1 + (any_value(n) - count(*) + 0.5::DOUBLE) / (count(*) + 0.5::DOUBLE)) AS w FROM counts, totals GROUP BY term),
scored AS (SELECT topic, platform, post_id, round(sum(w * f * 2.2::DOUBLE / (f + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * length / mean))), 6) AS score
           FROM queries JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (platform, post_id), totals GROUP BY ALL)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY score DESC, platform, post_id) AS INTEGER) AS rank, platform, post_id, score
FROM scored QUALIFY rank <= 20"""
