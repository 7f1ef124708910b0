"""Terms that burst together in the same posts, told as events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.time import utc_day
from termtrends.operators.components import connected_components
from termtrends.operators.forums import BURST_DETECTION_SQL, burst_detection
from termtrends.operators.terms import terms_once, terms_sql
from termtrends.session import bounded_broadcast, written
from termtrends.sources.captures import TIMED_POSTS_SQL

# More bursts than this are joined with a shuffle instead of being broadcast.
MAX_BROADCAST_BURSTS = 1_000_000


def event_digest(timed: DataFrame, stop_terms: DataFrame, s: float = 0.2) -> DataFrame:
    """Events: terms bursting on one platform and day, linked where they share posts.

    Two terms are linked if at least the share ``s`` of the posts with either
    holds both.  Each event has its most used term, all its terms, its number
    of posts and the most popular of them.  Dated posts are written once for
    all steps, then kept as one row with their bursting terms.  Pairs are formed
    inside one post and counted before they are shuffled.
    """
    day = ["platform", "day"]
    timed = written(timed.where("event_time is not null").select("platform", "post_id", "popularity", "text", "event_time"), "dated-posts")
    bursts = written(burst_detection(timed, stop_terms).select(*day, "term", "n"), "bursts")
    dated = timed.select("platform", "post_id", "popularity", "text", utc_day("event_time").alias("day"))
    found = terms_once(dated, stop_terms, keep=(*day, "post_id", "popularity")).join(
        bounded_broadcast(bursts.select(*day, "term"), MAX_BROADCAST_BURSTS), [*day, "term"])
    together = written(found.groupBy(*day, "post_id").agg(
        F.max("popularity").alias("popularity"), F.array_sort(F.collect_set("term")).alias("terms")), "burst-posts")
    hits = together.select(*day, "post_id", "popularity", F.explode("terms").alias("term"))
    posts = hits.groupBy(*day, "term").agg(F.count("*").alias("posts"))
    pairs = together.select(*day, "terms", F.posexplode("terms").alias("i", "a")) \
        .select(*day, "a", F.explode(F.expr("slice(terms, i + 2, size(terms))")).alias("b")).groupBy(*day, "a", "b").agg(F.count("*").alias("both"))
    linked = pairs.join(posts.select(*day, F.col("term").alias("a"), F.col("posts").alias("with_a")), [*day, "a"]) \
        .join(posts.select(*day, F.col("term").alias("b"), F.col("posts").alias("with_b")), [*day, "b"]) \
        .where(F.col("both") / (F.col("with_a") + F.col("with_b") - F.col("both")) >= s)

    def node(term):
        return F.struct(*day, F.col(term).alias("term"))

    # A link to itself keeps a term that has no other.
    links = written(linked.select(node("a").alias("a"), node("b").alias("b")).union(bursts.select(node("term"), node("term"))), "event-links")
    members = written(connected_components(links).select("node.*", F.col("component.term").alias("component")), "event-terms")
    event = [*day, "component"]
    named = members.join(bursts, [*day, "term"]).groupBy(*event).agg(
        F.min(F.struct(-F.col("n"), "term")).getField("term").alias("event"), F.array_sort(F.collect_list("term")).alias("terms"))
    read = hits.join(bounded_broadcast(members, MAX_BROADCAST_BURSTS), [*day, "term"]).groupBy(*event, "post_id").agg(F.max("popularity").alias("popularity")).groupBy(*event).agg(
        F.count("*").alias("posts"), F.max(F.struct("popularity", (-F.col("post_id")).alias("id"))).alias("top"))
    return named.join(read, event).select(*day, "event", "terms", "posts", (-F.col("top.id")).alias("top_post_id"))


# DuckDB SQL for events with the default share.
EVENT_DIGEST_SQL = f"""
WITH RECURSIVE bursts AS ({BURST_DETECTION_SQL}),
dated AS (SELECT platform, post_id, popularity, text, CAST(event_time AS DATE) AS day FROM ({TIMED_POSTS_SQL}) p WHERE event_time IS NOT NULL),
hits AS MATERIALIZED (SELECT DISTINCT t.* FROM ({terms_sql('dated', keep=('platform', 'day', 'post_id', 'popularity'))}) t SEMI JOIN bursts USING (platform, day, term)),
sizes AS (SELECT platform, day, term, count(*) AS posts FROM hits GROUP BY ALL),
pairs AS (SELECT platform, day, a.term AS a, b.term AS b, count(*) AS shared FROM hits a JOIN hits b USING (platform, day, post_id) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT p.platform, p.day, a, b FROM pairs p JOIN sizes x ON (x.platform, x.day, x.term) = (p.platform, p.day, a)
  JOIN sizes y ON (y.platform, y.day, y.term) = (p.platform, p.day, b) WHERE shared::DOUBLE / (x.posts + y.posts - shared) >= 0.2::DOUBLE),
reached AS (SELECT platform, day, term, term AS other FROM bursts
  UNION SELECT r.platform, r.day, r.term, l.b FROM reached r JOIN links l ON (l.platform, l.day, l.a) = (r.platform, r.day, r.other)),
members AS (SELECT platform, day, term, min(other) AS component FROM reached GROUP BY ALL),
named AS (SELECT platform, day, component, first(term ORDER BY n DESC, term) AS event, list(term ORDER BY term) AS terms
          FROM members JOIN bursts USING (platform, day, term) GROUP BY ALL),
posts AS (SELECT DISTINCT platform, day, component, post_id, popularity FROM hits JOIN members USING (platform, day, term))
SELECT platform, day, event, terms, count(*) AS posts, first(post_id ORDER BY popularity DESC NULLS LAST, post_id) AS top_post_id
FROM named JOIN posts USING (platform, day, component) GROUP BY platform, day, event, terms"""
