"""Two-word phrases that occur more often than their words alone suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.text import is_term, token_array
from termtrends.operators.terms import MAX_BROADCAST_STOP_TERMS
from termtrends.session import bounded_broadcast, written
from termtrends.sources.captures import TIMED_POSTS_SQL


def pair_counts(posts: DataFrame, stop_terms: DataFrame | None) -> DataFrame:
    """platform, first_term, second_term and n for terms directly after one another in a post.

    Any token between two terms keeps them apart, also an empty one or a stop
    term.  Stop terms are taken out of the counted pairs, so the stop list is
    not looked up for every occurrence.
    """
    tokens = posts.select("platform", token_array("text").alias("tokens"))
    pairs = tokens.select("platform", F.inline(F.arrays_zip(F.col("tokens").alias("first_term"),
                                                            F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(0))).alias("second_term"))))
    counts = pairs.where(is_term("first_term") & is_term("second_term")).groupBy("platform", "first_term", "second_term").agg(F.count("*").alias("n"))
    if stop_terms is not None:
        stop = bounded_broadcast(stop_terms.select("term").distinct(), MAX_BROADCAST_STOP_TERMS)
        for side in ("first_term", "second_term"):
            counts = counts.join(stop.withColumnRenamed("term", side), side, "left_anti")
    return counts.select("platform", "first_term", "second_term", "n")


def phrase_scores(posts: DataFrame, stop_terms: DataFrame | None, m: int = 20) -> DataFrame:
    """Pairs of terms used at least ``m`` times, scored by ln(n * N / (n1 * n2)).

    N counts all pairs of the platform, n1 those with the same first term and
    n2 those with the same second term, rare pairs included.
    """
    pairs = written(pair_counts(posts, stop_terms), "pair-counts")
    total = lambda name, *keys: pairs.groupBy("platform", *keys).agg(F.sum("n").cast("double").alias(name))
    scored = pairs.where(F.col("n") >= m).join(total("n1", "first_term"), ["platform", "first_term"]) \
        .join(total("n2", "second_term"), ["platform", "second_term"]).join(total("all"), "platform")
    return scored.select("platform", "first_term", "second_term", "n", F.log(F.col("n") * F.col("all") / (F.col("n1") * F.col("n2"))).alias("score"))


# DuckDB SQL for phrase scores; each token keeps its place in the post.
PHRASE_SCORES_SQL = f"""
WITH split AS (
  SELECT platform, string_split(regexp_replace(translate(lower(replace(text, chr(304), 'i' || chr(775))), '.,', ''),
         '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' ') AS t FROM ({TIMED_POSTS_SQL}) p),
pairs AS (SELECT platform, unnest(t[:-2]) AS a, unnest(t[2:]) AS b FROM split WHERE len(t) > 1),
kept AS (SELECT * FROM pairs WHERE (length(a) >= 2 OR strlen(a) >= 4) AND (length(b) >= 2 OR strlen(b) >= 4)
         AND a NOT IN (SELECT term FROM stop_terms WHERE term IS NOT NULL) AND b NOT IN (SELECT term FROM stop_terms WHERE term IS NOT NULL)),
counts AS (SELECT platform, a, b, count(*) AS n FROM kept GROUP BY ALL),
scored AS (SELECT *, sum(n) OVER (PARTITION BY platform) AS total, sum(n) OVER (PARTITION BY platform, a) AS n1,
                  sum(n) OVER (PARTITION BY platform, b) AS n2 FROM counts)
SELECT platform, a AS first_term, b AS second_term, n, ln(n * total::DOUBLE / (n1 * n2::DOUBLE)) AS score FROM scored WHERE n >= 20"""
