"""Posts to terms, term counts, top-k lists and ranks.

The stop-term list is joined with a size-checked broadcast anti join, so the
tokenising pipeline (lower, translate, btrim, split, explode, filter) runs in
one code-generated stage with no shuffle.  Counting is a two-phase hash
aggregate: each task pre-aggregates its own terms before the shuffle, which
also absorbs very frequent terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrends.functions.text import is_term, token_array
from termtrends.session import bounded_broadcast

# Stop lists are small by nature; a list larger than this is joined with a
# shuffle instead of being broadcast.
MAX_BROADCAST_STOP_TERMS = 1_000_000


def post_terms(posts: DataFrame, stop_terms: DataFrame | None, keep: tuple[str, ...] = ("platform",),
               strip_newlines: bool = False) -> DataFrame:
    """One row per surviving term occurrence, with the ``keep`` columns."""
    tokens = posts.select(*[F.col(c) for c in keep],
                          F.explode(token_array("text", strip_newlines)).alias("term"))
    tokens = tokens.where(is_term("term"))
    if stop_terms is None:
        return tokens
    stop = bounded_broadcast(stop_terms.select("term").distinct(), MAX_BROADCAST_STOP_TERMS)
    return tokens.join(stop, on="term", how="left_anti").select(*keep, "term")


def terms_once(posts: DataFrame, stop_terms: DataFrame | None, keep: tuple[str, ...] = ("platform",)) -> DataFrame:
    """Each term of a post once, with the ``keep`` columns; repeats are dropped inside the post, without a shuffle."""
    terms = posts.select(*keep, F.explode(F.array_distinct(F.filter(token_array("text"), is_term))).alias("term"))
    if stop_terms is None:
        return terms
    stop = bounded_broadcast(stop_terms.select("term").distinct(), MAX_BROADCAST_STOP_TERMS)
    return terms.join(stop, on="term", how="left_anti").select(*keep, "term")


def tweet_terms_view(tweets: DataFrame, stop_terms: DataFrame | None, keyword: str | None = None,
                     view_name: str = "tweet_terms") -> DataFrame:
    """Tweet term occurrences as one column ``text``, registered for SQL.

    With ``keyword``, only tweets whose raw text contains it are used.
    """
    scoped = tweets if keyword is None else tweets.where(F.col("text").contains(F.lit(keyword)))
    view = post_terms(scoped, stop_terms, keep=()).select(F.col("term").alias("text"))
    view.createOrReplaceTempView(view_name)
    return view.sparkSession.table(view_name)


def term_counts(terms: DataFrame, by: tuple[str, ...] = ("platform",)) -> DataFrame:
    """Occurrences per group and term; repeats in one post count each time."""
    return terms.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n"))


def _term_order() -> list[Column]:
    return [F.col("n").desc(), F.col("term").asc()]


def top_terms(counts: DataFrame, k: int = 20, by: tuple[str, ...] = ("platform",)) -> DataFrame:
    """The ``k`` most frequent terms per group: n descending, then term.

    ``row_number() <= k`` lets Spark insert a partial window group limit
    before the shuffle, so each task forwards at most ``k`` rows per group
    and a huge group never lands whole on one task.  Spark does that only
    for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``; a
    larger ``k`` numbers the terms over range slices instead.
    """
    if not by:
        return _top_terms_global(counts, k)
    threshold = int(counts.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if k > threshold:
        ranked = term_ranks(counts, by).where(F.col("rank") <= k)
        return ranked.select(*by, F.col("rank").cast("int"), "term", "n")
    w = Window.partitionBy(*by).orderBy(*_term_order())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*by, F.col("rank").cast("int"), "term", "n")


def _top_terms_global(counts: DataFrame, k: int) -> DataFrame:
    top = counts.orderBy(*_term_order()).limit(k)
    w = Window.orderBy(*_term_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n")


def term_ranks(counts: DataFrame, by: tuple[str, ...] = ("platform",)) -> DataFrame:
    """Every term numbered from 1 per group by n descending, then term.

    Numbering is distributed over range slices of the order (see
    ``termtrends.operators.ranking``), so a group's whole vocabulary is
    never sorted in one task.
    """
    from termtrends.operators.ranking import distributed_row_number
    ranked = distributed_row_number(counts.select(*by, "term", "n"), by, _term_order(), "rank")
    return ranked.select(*by, "term", "n", "rank")


def total_word_count(posts: DataFrame, stop_terms: DataFrame | None,
                     by: tuple[str, ...] = ("platform",)) -> DataFrame:
    """Surviving tokens per group, with newlines deleted before splitting."""
    terms = post_terms(posts, stop_terms, keep=by, strip_newlines=True)
    return terms.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def post_counts(posts: DataFrame, by: tuple[str, ...] = ("platform",)) -> DataFrame:
    return posts.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def term_document_frequency(timed: DataFrame, stop_terms: DataFrame | None) -> DataFrame:
    """Per platform and term: distinct posts containing it, and occurrences.

    Occurrences are first folded per post, so the distinct-post count is a
    plain count after one more aggregation rather than a distinct aggregate.
    """
    terms = post_terms(timed, stop_terms, keep=("platform", "post_id"))
    per_post = terms.groupBy("platform", "term", "post_id").agg(F.count(F.lit(1)).alias("c"))
    return per_post.groupBy("platform", "term").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("c").cast("bigint").alias("n"))


def hashtag_counts(timed: DataFrame, stop_terms: DataFrame | None) -> DataFrame:
    """Terms starting with '#' (and longer than it): uses and distinct posts."""
    terms = post_terms(timed, stop_terms, keep=("platform", "post_id"))
    tags = terms.where(F.col("term").startswith("#") & (F.length("term") >= 2))
    per_post = tags.groupBy("platform", F.col("term").alias("hashtag"), "post_id").agg(
        F.count(F.lit(1)).alias("c"))
    return per_post.groupBy("platform", "hashtag").agg(
        F.sum("c").cast("bigint").alias("uses"), F.count(F.lit(1)).alias("posts"))


def term_lifespan(timed: DataFrame, stop_terms: DataFrame | None) -> DataFrame:
    """Per platform and term: first and last UTC day used, and days used.

    Terms are first folded to one row per (platform, term, day), so the day
    count is a plain count after the second aggregation.
    """
    from termtrends.functions.time import utc_day
    dated = timed.where(F.col("event_time").isNotNull()).select(
        "platform", "text", utc_day("event_time").alias("day"))
    days = post_terms(dated, stop_terms, keep=("platform", "day")).groupBy("platform", "term", "day").agg(
        F.count(F.lit(1)).alias("c"))
    return days.groupBy("platform", "term").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"), F.sum("c").cast("bigint").alias("n"))


# '@' + a run of ASCII word characters, not preceded by one.
MENTION_PATTERN = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def mention_counts(timed: DataFrame) -> DataFrame:
    """Handles mentioned with '@' per platform: occurrences and distinct posts."""
    handles = timed.select("platform", "post_id",
                           F.explode(F.regexp_extract_all("text", F.lit(MENTION_PATTERN), 1)).alias("h"))
    per_post = handles.groupBy("platform", F.lower("h").alias("handle"), "post_id").agg(
        F.count(F.lit(1)).alias("c"))
    return per_post.groupBy("platform", "handle").agg(
        F.sum("c").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("posts"))


def terms_sql(source: str, keep: tuple[str, ...] = ("platform",), strip_newlines: bool = False) -> str:
    """DuckDB SQL for the term occurrences of the posts in ``source``.

    DuckDB lower-cases U+0130 to a plain 'i'; the full Unicode mapping that
    Spark applies gives 'i' followed by U+0307, so that is spelled out.
    """
    deleted = "'.,' || chr(10)" if strip_newlines else "'.,'"
    cols = "".join(f"{c}, " for c in keep)
    return f"""
SELECT {cols}tok AS term FROM (
  SELECT {cols}unnest(string_split(regexp_replace(translate(lower(replace(text, chr(304), 'i' || chr(775))), {deleted}, ''),
         '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ' ')) AS tok
  FROM {source}) toks
WHERE (length(tok) >= 2 OR strlen(tok) >= 4)
  AND tok NOT IN (SELECT term FROM stop_terms WHERE term IS NOT NULL)
"""


def _posts_with(body: str) -> str:
    from termtrends.sources.dumps import POSTS_SQL
    return f"WITH posts AS ({POSTS_SQL}), terms AS ({terms_sql('posts')})\n{body}"


# DuckDB SQL stating what the term jobs over the posts bag return.
POST_TERMS_SQL = _posts_with("SELECT platform, term FROM terms")
TERM_COUNTS_SQL = _posts_with("SELECT platform, term, count(*) AS n FROM terms GROUP BY platform, term")
TOP_TERMS_SQL = _posts_with("""
SELECT platform, CAST(rank AS INTEGER) AS rank, term, n FROM (
  SELECT platform, term, n, row_number() OVER (PARTITION BY platform ORDER BY n DESC, term) AS rank
  FROM (SELECT platform, term, count(*) AS n FROM terms GROUP BY platform, term) c) r
WHERE rank <= 20""")
TERM_RANKS_SQL = _posts_with("""
SELECT platform, term, n, CAST(row_number() OVER (PARTITION BY platform ORDER BY n DESC, term) AS BIGINT) AS rank
FROM (SELECT platform, term, count(*) AS n FROM terms GROUP BY platform, term) c""")
POST_COUNTS_SQL = _posts_with("SELECT platform, count(*) AS n FROM posts GROUP BY platform")


def _total_word_count_sql() -> str:
    from termtrends.sources.dumps import POSTS_SQL
    return (f"WITH posts AS ({POSTS_SQL}), terms AS ({terms_sql('posts', strip_newlines=True)})\n"
            "SELECT platform, count(*) AS n FROM terms GROUP BY platform")


TOTAL_WORD_COUNT_SQL = _total_word_count_sql()


def _tweet_terms_view_sql() -> str:
    from termtrends.sources.dumps import POSTS_SQL
    return (f"WITH posts AS (SELECT * FROM ({POSTS_SQL}) p WHERE platform = 'Twitter')\n"
            f"SELECT term AS text FROM ({terms_sql('posts', keep=())}) t")


TWEET_TERMS_VIEW_SQL = _tweet_terms_view_sql()


def _timed_terms_sql(body: str) -> str:
    from termtrends.sources.captures import TIMED_POSTS_SQL
    return (f"WITH timed AS ({TIMED_POSTS_SQL}), terms AS ({terms_sql('timed', keep=('platform', 'post_id'))})\n"
            + body)


TERM_DOCUMENT_FREQUENCY_SQL = _timed_terms_sql(
    "SELECT platform, term, count(DISTINCT post_id) AS posts, count(*) AS n FROM terms GROUP BY platform, term")
HASHTAG_COUNTS_SQL = _timed_terms_sql("""
SELECT platform, term AS hashtag, count(*) AS uses, count(DISTINCT post_id) AS posts FROM terms
WHERE starts_with(term, '#') AND length(term) >= 2 GROUP BY platform, term""")


def _mention_sql(where: str = "") -> str:
    from termtrends.sources.captures import TIMED_POSTS_SQL
    # RE2 has no look-behind, so the character before '@' is matched explicitly.
    return f"""
WITH timed AS ({TIMED_POSTS_SQL}),
mentions AS (
  SELECT platform, post_id, lower(h) AS handle FROM (
    SELECT platform, post_id,
           unnest(regexp_extract_all(text, '(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 2)) AS h
    FROM timed {where}) m)"""


MENTION_COUNTS_SQL = _mention_sql() + """
SELECT platform, handle, count(*) AS mentions, count(DISTINCT post_id) AS posts FROM mentions GROUP BY ALL"""


def _term_lifespan_sql() -> str:
    from termtrends.sources.captures import TIMED_POSTS_SQL
    return (f"WITH dated AS (SELECT platform, text, CAST(event_time AS DATE) AS day FROM ({TIMED_POSTS_SQL}) p "
            "WHERE event_time IS NOT NULL),\n"
            f"terms AS ({terms_sql('dated', keep=('platform', 'day'))})\n"
            "SELECT platform, term, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days, "
            "count(*) AS n FROM terms GROUP BY platform, term")


TERM_LIFESPAN_SQL = _term_lifespan_sql()
