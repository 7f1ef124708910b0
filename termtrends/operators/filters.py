"""Row filters over posts and the seeded exact sample.

Each filter is a plain predicate, so Catalyst pushes what it can (the
popularity bound, keyword ``contains``) into the Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.text import contains_all, is_deleted
from termtrends.functions.time import epoch_seconds


def popular_posts(posts: DataFrame, threshold: int = 100) -> DataFrame:
    """Posts whose popularity is known and at least ``threshold``."""
    return posts.where(F.col("popularity") >= F.lit(threshold))


def keyword_posts(posts: DataFrame, *keywords: str) -> DataFrame:
    """Posts whose raw text contains every keyword (case-sensitive)."""
    if not keywords:
        raise ValueError("at least one keyword is required")
    return posts.where(contains_all("text", keywords))


def year_posts(posts: DataFrame, year: str, platform: str | None = "Twitter") -> DataFrame:
    """Posts whose creation string contains ``year`` as a substring."""
    scoped = posts if platform is None else posts.where(F.col("platform") == platform)
    return scoped.where(F.col("created_at").contains(F.lit(str(year))))


def epoch_split(posts: DataFrame, cutoff: int = 1359529600, platform: str | None = "Reddit") -> DataFrame:
    """Label posts 'before' or 'after' an epoch-second cutoff.

    Times are read as plain decimal seconds; posts exactly on the cutoff or
    without a readable time are dropped.
    """
    scoped = posts if platform is None else posts.where(F.col("platform") == platform)
    secs = epoch_seconds("created_at")
    c = F.lit(cutoff).cast("decimal(38,9)")
    period = F.when(secs < c, F.lit("before")).when(secs > c, F.lit("after"))
    return scoped.withColumn("period", period).where(F.col("period").isNotNull())


def drop_deleted_posts(posts: DataFrame) -> DataFrame:
    """All posts except those whose whole text is '[deleted]'."""
    return posts.where(~is_deleted("text") | F.col("text").isNull())


_HASH_SPAN = 2.0 ** 64
_HASH_MIN = -(2 ** 63)


def sample_exact(df: DataFrame, n: int = 100000, seed: int = 4372,
                 key_columns: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable by seed.

    Each row gets a seeded 64-bit hash of its key columns (all columns by
    default) and the ``n`` smallest hashes win, so the draw does not depend
    on partitioning or row order.  To keep the final top-n small, rows are
    first cut at a hash threshold chosen to keep a little more than ``n``
    rows; the threshold widens until at least ``n`` rows survive, so the
    cut never changes the result.
    """
    if n <= 0:
        return df.limit(0)
    cols = key_columns or df.columns
    keyed = df.withColumn("_sample_hash", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    total = df.count()
    if n >= total:
        return df
    fraction = min(1.0, (n + 6.0 * math.sqrt(n) + 64.0) / total)
    while True:
        bound = _HASH_MIN + int(fraction * _HASH_SPAN) if fraction < 1.0 else None
        cut = keyed if bound is None else keyed.where(F.col("_sample_hash") < F.lit(bound))
        if bound is None or cut.count() >= n:
            break
        fraction = min(1.0, fraction * 2.0)
    order = [F.col("_sample_hash")] + [F.col(c).asc_nulls_first() for c in cols]
    return cut.orderBy(*order).limit(n).drop("_sample_hash")


def _over_posts(where: str, extra: str = "") -> str:
    from termtrends.sources.dumps import POSTS_SQL
    return f"SELECT text, created_at, platform, popularity{extra} FROM ({POSTS_SQL}) p WHERE {where}"


# DuckDB SQL stating what the filters return with their default parameters.
POPULAR_POSTS_SQL = _over_posts("popularity >= 100")
KEYWORD_POSTS_SQL = _over_posts("contains(text, 'netbill')")
YEAR_POSTS_SQL = _over_posts("platform = 'Twitter' AND contains(created_at, '2012')")
DROP_DELETED_POSTS_SQL = _over_posts("text <> '[deleted]'")
EPOCH_SPLIT_SQL = f"""
SELECT * FROM (
  SELECT text, created_at, platform, popularity,
         CASE WHEN secs < 1359529600 THEN 'before' WHEN secs > 1359529600 THEN 'after' END AS period
  FROM (SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]+([.][0-9]+)?')
                       THEN TRY_CAST(created_at AS DECIMAL(38, 9)) END AS secs
        FROM ({_over_posts("platform = 'Reddit'")}) r) s) l
WHERE period IS NOT NULL
"""
