"""Cross-platform comparisons: keyword scopes, co-occurrence, unique terms
and post lengths.

Per-platform top lists come from one aggregation grouped by platform, so a
keyword scope is read once for both platforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtrends.functions.text import contains_all, is_deleted, utf16_length
from termtrends.operators.terms import post_terms, term_counts, top_terms
from termtrends.sources.dumps import REDDIT, TWITTER


def analysis_scope(posts: DataFrame, threshold: int = 100) -> DataFrame:
    """All tweets plus the popular forum comments: the scope of keyword work."""
    return posts.where((F.col("platform") == TWITTER)
                       | ((F.col("platform") == REDDIT) & (F.col("popularity") >= threshold)))


def keyword_terms(posts: DataFrame, stop_terms: DataFrame | None, keyword: str, k: int = 20,
                  threshold: int = 100) -> DataFrame:
    """Top ``k`` terms per platform among scoped posts containing ``keyword``."""
    scoped = analysis_scope(posts, threshold).where(contains_all("text", [keyword]))
    return top_terms(term_counts(post_terms(scoped, stop_terms)), k=k)


def cooccurring_terms(posts: DataFrame, stop_terms: DataFrame | None, keyword: str, probe: str,
                      k: int = 1000, threshold: int = 100) -> DataFrame:
    """Top ``k`` terms per platform of scoped posts containing both terms,
    with the probe term removed after the cut (rank is the position before)."""
    scoped = analysis_scope(posts, threshold).where(contains_all("text", [keyword, probe]))
    top = top_terms(term_counts(post_terms(scoped, stop_terms)), k=k)
    return top.where(F.col("term") != F.lit(probe)).select("platform", "rank", "term", "n")


def combine_term_counts(per_platform: DataFrame) -> DataFrame:
    """Concatenate per-platform lists and sum n by term."""
    return per_platform.groupBy("term").agg(F.sum("n").cast("bigint").alias("n"))


def cooccurrence_table(per_platform: DataFrame) -> DataFrame:
    """Each term's Reddit and Twitter counts side by side, 0 where absent."""
    def side(name: str):
        return F.coalesce(F.sum(F.when(F.col("platform") == name, F.col("n"))), F.lit(0)).cast("bigint")
    return per_platform.groupBy("term").agg(side(REDDIT).alias("reddit"), side(TWITTER).alias("twitter"))


def unique_terms(posts: DataFrame, stop_terms: DataFrame | None, keyword: str, k: int = 100,
                 m: int = 20, threshold: int = 100) -> DataFrame:
    """Top-k terms of one platform absent from the other's top-k list.

    The two top lists hold at most ``k`` rows per platform, so the anti join
    is a broadcast of a bounded side.
    """
    scoped = analysis_scope(posts, threshold).where(contains_all("text", [keyword]))
    lists = top_terms(term_counts(post_terms(scoped, stop_terms)), k=k)
    other = lists.select(
        F.when(F.col("platform") == REDDIT, F.lit(TWITTER)).otherwise(F.lit(REDDIT)).alias("platform"),
        "term")
    missing = lists.join(F.broadcast(other), on=["platform", "term"], how="left_anti")
    w = Window.partitionBy("platform").orderBy("rank")
    best = missing.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= m)
    return best.select("platform", "term", F.col("rank").cast("bigint"))


def post_lengths(posts: DataFrame) -> DataFrame:
    """Posts other than '[deleted]' with their UTF-16 length."""
    return (posts.where(~is_deleted("text"))
            .select("platform", utf16_length("text").alias("length")))


def length_histogram(posts: DataFrame, width: int = 5, tweet_limit: int = 140,
                     max_buckets: int = 1000) -> DataFrame:
    """Posts per platform by length rounded to the nearest ``width``.

    Tweets longer than ``tweet_limit`` weigh 0 but still create their
    bucket.  Only the ``max_buckets`` smallest buckets per platform are kept.
    """
    lengths = post_lengths(posts)
    bucket = (F.floor((F.col("length") + F.lit(width // 2)) / F.lit(width)) * F.lit(width)).cast("bigint")
    weight = F.when((F.col("platform") == TWITTER) & (F.col("length") > tweet_limit), 0).otherwise(1)
    hist = lengths.groupBy("platform", bucket.alias("length_bucket")).agg(
        F.sum(weight).cast("bigint").alias("n"))
    w = Window.partitionBy("platform").orderBy("length_bucket")
    return (hist.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= max_buckets)
            .drop("_pos"))


def length_comparison(spark: SparkSession, histogram: DataFrame, width: int = 5, buckets: int = 100,
                      tweet_limit: int = 140) -> DataFrame:
    """Both histograms side by side for buckets ``width`` .. ``width*buckets``."""
    grid = spark.range(1, buckets + 1).select((F.col("id") * width).cast("bigint").alias("length_bucket"))
    wide = histogram.groupBy("length_bucket").agg(
        F.sum(F.when(F.col("platform") == REDDIT, F.col("n"))).alias("r"),
        F.sum(F.when(F.col("platform") == TWITTER, F.col("n"))).alias("t"))
    joined = grid.join(wide, on="length_bucket", how="left")
    twitter = F.when(F.col("length_bucket") > tweet_limit, F.lit(0)).otherwise(F.coalesce("t", F.lit(0)))
    return joined.select("length_bucket", F.coalesce("r", F.lit(0)).cast("bigint").alias("reddit"),
                         twitter.cast("bigint").alias("twitter"))


def length_stats(posts: DataFrame) -> DataFrame:
    """Count, mean, exact median and 90th percentile, and maximum length.

    Lengths are folded into a ``(platform, length)`` histogram first, so the
    exact percentiles come from a running sum over distinct lengths rather
    than from sorting every post of a platform in one task.
    """
    hist = post_lengths(posts).groupBy("platform", "length").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("platform").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("platform")
    cum = hist.select("platform", "length", "c", F.sum("c").over(w).alias("cum"),
                      F.sum("c").over(total).alias("tot"))
    return cum.groupBy("platform").agg(
        F.max("tot").cast("bigint").alias("posts"),
        (F.sum(F.col("length") * F.col("c")) / F.max("tot")).cast("double").alias("mean_length"),
        F.min(F.when(F.col("cum") >= 0.5 * F.col("tot"), F.col("length"))).alias("median_length"),
        F.min(F.when(F.col("cum") >= 0.9 * F.col("tot"), F.col("length"))).alias("p90_length"),
        F.max("length").alias("max_length"))


def _scoped_terms_sql(*keywords: str) -> str:
    from termtrends.operators.terms import terms_sql
    from termtrends.sources.dumps import POSTS_SQL
    cond = " AND ".join(f"contains(text, '{k}')" for k in keywords)
    return f"""
WITH scope AS (SELECT * FROM ({POSTS_SQL}) p
               WHERE (platform = 'Twitter' OR (platform = 'Reddit' AND popularity >= 100)) AND {cond}),
terms AS ({terms_sql('scope')}),
counts AS (SELECT platform, term, count(*) AS n FROM terms GROUP BY platform, term),
ranked AS (SELECT platform, term, n,
                  row_number() OVER (PARTITION BY platform ORDER BY n DESC, term) AS rank FROM counts)"""


def _cooccurring_sql() -> str:
    return _scoped_terms_sql("netbill", "kestrova") + """,
lists AS (SELECT platform, CAST(rank AS INTEGER) AS rank, term, n FROM ranked
          WHERE rank <= 1000 AND term <> 'kestrova')"""


# DuckDB SQL stating what the comparison jobs return with default parameters.
KEYWORD_TERMS_SQL = _scoped_terms_sql("netbill") + """
SELECT platform, CAST(rank AS INTEGER) AS rank, term, n FROM ranked WHERE rank <= 20"""
COOCCURRING_TERMS_SQL = _cooccurring_sql() + "\nSELECT * FROM lists"
COMBINE_TERM_COUNTS_SQL = _cooccurring_sql() + "\nSELECT term, CAST(sum(n) AS BIGINT) AS n FROM lists GROUP BY term"
COOCCURRENCE_TABLE_SQL = _cooccurring_sql() + """
SELECT term, CAST(coalesce(sum(n) FILTER (WHERE platform = 'Reddit'), 0) AS BIGINT) AS reddit,
       CAST(coalesce(sum(n) FILTER (WHERE platform = 'Twitter'), 0) AS BIGINT) AS twitter
FROM lists GROUP BY term"""
UNIQUE_TERMS_SQL = _scoped_terms_sql("netbill") + """,
lists AS (SELECT * FROM ranked WHERE rank <= 100),
missing AS (SELECT l.* FROM lists l WHERE NOT EXISTS (
  SELECT 1 FROM lists o WHERE o.term = l.term AND o.platform <> l.platform))
SELECT platform, term, CAST(rank AS BIGINT) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY platform ORDER BY rank) AS pos FROM missing) x WHERE pos <= 20"""


def _lengths_sql() -> str:
    from termtrends.sources.dumps import POSTS_SQL
    return f"""
WITH lengths AS (
  SELECT platform,
         length(text) + length(regexp_replace(text, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS length
  FROM ({POSTS_SQL}) p WHERE text <> '[deleted]'),
hist AS (
  SELECT platform, CAST(floor((length + 2) / 5) * 5 AS BIGINT) AS length_bucket,
         CAST(sum(CASE WHEN platform = 'Twitter' AND length > 140 THEN 0 ELSE 1 END) AS BIGINT) AS n
  FROM lengths GROUP BY ALL),
kept AS (SELECT platform, length_bucket, n FROM (
  SELECT *, row_number() OVER (PARTITION BY platform ORDER BY length_bucket) AS pos FROM hist) h
  WHERE pos <= 1000)"""


LENGTH_HISTOGRAM_SQL = _lengths_sql() + "\nSELECT * FROM kept"
LENGTH_COMPARISON_SQL = _lengths_sql() + """
SELECT CAST(g.b AS BIGINT) AS length_bucket,
       CAST(coalesce((SELECT n FROM kept WHERE platform = 'Reddit' AND length_bucket = g.b), 0) AS BIGINT) AS reddit,
       CAST(CASE WHEN g.b > 140 THEN 0 ELSE
            coalesce((SELECT n FROM kept WHERE platform = 'Twitter' AND length_bucket = g.b), 0) END AS BIGINT) AS twitter
FROM (SELECT range * 5 AS b FROM range(1, 101)) g"""
LENGTH_STATS_SQL = _lengths_sql() + """
SELECT platform, count(*) AS posts, CAST(avg(length) AS DOUBLE) AS mean_length,
       CAST(quantile_disc(length, 0.5) AS BIGINT) AS median_length,
       CAST(quantile_disc(length, 0.9) AS BIGINT) AS p90_length, CAST(max(length) AS BIGINT) AS max_length
FROM lengths GROUP BY platform"""
