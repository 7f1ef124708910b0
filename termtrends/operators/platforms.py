"""How links and terms travel between the two platforms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.time import utc_day, utc_month
from termtrends.operators.terms import post_terms, term_counts, terms_once, terms_sql
from termtrends.session import ship_by_value, written
from termtrends.sources.captures import TIMED_POSTS_SQL
from termtrends.sources.dumps import REDDIT, TWITTER

# A link runs up to the next control character or space; punctuation at its end belongs to the sentence.
LINK = r"https?://[^\x00-\x20]+"
AFTER_LINK = ".,!?)]"
MOST_DAYS_APART = 7


def _dated(timed: DataFrame) -> DataFrame:
    return timed.where(F.col("event_time").isNotNull())


def link_spread(timed: DataFrame) -> DataFrame:
    """Links posted on both platforms: first sightings, the seconds between them, and posts on each.

    ``lag_s`` is negative where the comment came first.
    """
    found = F.transform(F.regexp_extract_all("text", F.lit(LINK), 0), lambda link: F.rtrim(link, F.lit(AFTER_LINK)))
    links = _dated(timed).select("platform", "event_time", F.explode(F.array_distinct(found)).alias("link")).where(F.col("link").rlike("(?s)^https?://."))
    on = lambda platform, column: F.when(F.col("platform") == platform, column)
    spread = links.groupBy("link").agg(
        F.min(on(TWITTER, F.col("event_time"))).alias("first_tweet"), F.min(on(REDDIT, F.col("event_time"))).alias("first_comment"),
        F.count(on(TWITTER, F.lit(1))).alias("tweets"), F.count(on(REDDIT, F.lit(1))).alias("comments"))
    return spread.where("tweets > 0 and comments > 0").select(
        "link", "first_tweet", "first_comment", (F.unix_seconds("first_comment") - F.unix_seconds("first_tweet")).alias("lag_s"), "tweets", "comments")


def vocabulary_distance(timed: DataFrame, stop_terms: DataFrame | None) -> DataFrame:
    """Jensen-Shannon divergence (base 2) between the platforms' term shares, month by month.

    It is 0 where all terms have equal shares and 1 where no term is shared.
    Months in which a platform has no term are left out.
    """
    dated = _dated(timed).select("platform", utc_month("event_time").alias("month"), "text")
    counts = term_counts(post_terms(dated, stop_terms, keep=("platform", "month")), by=("platform", "month"))
    on = lambda platform, name: F.coalesce(F.sum(F.when(F.col("platform") == platform, F.col("n"))), F.lit(0)).alias(name)
    terms = written(counts.groupBy("month", "term").agg(on(TWITTER, "t"), on(REDDIT, "c")), "monthly-terms")
    totals = terms.groupBy("month").agg(F.sum("t").alias("all_t"), F.sum("c").alias("all_c")).where("all_t > 0 and all_c > 0")
    shares = terms.join(totals, "month").select("month", "t", "c", (F.col("t") / F.col("all_t")).alias("p"), (F.col("c") / F.col("all_c")).alias("q"))
    part = lambda share: F.when(F.col(share) > 0, F.col(share) * F.log2(F.col(share) * 2 / (F.col("p") + F.col("q")))).otherwise(0.0)
    distance = F.sum(part("p") + part("q")) / 2
    return shares.groupBy("month").agg(
        F.count_if(F.col("t") > 0).alias("tweet_terms"), F.count_if(F.col("c") > 0).alias("comment_terms"),
        F.count_if((F.col("t") > 0) & (F.col("c") > 0)).alias("shared_terms"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), distance)).alias("distance"))


def best_lags(tweets: np.ndarray, comments: np.ndarray, most: int = MOST_DAYS_APART) -> tuple[np.ndarray, np.ndarray]:
    """For each row of daily shares the shift with the highest correlation, and that correlation.

    Ties go to the shift nearest to 0, then to the negative one.  Both are NaN
    where one of the rows is constant under every shift.
    """
    days = tweets.shape[1]
    best_r, best_lag = np.full(len(tweets), np.nan), np.full(len(tweets), np.nan)
    for lag in sorted(range(-most, most + 1), key=lambda lag: (abs(lag), lag)):
        if days - abs(lag) < 2:
            continue
        x, y = tweets[:, max(0, -lag):days - max(0, lag)], comments[:, max(0, lag):days - max(0, -lag)]
        varied = (x.max(axis=1) > x.min(axis=1)) & (y.max(axis=1) > y.min(axis=1))
        x, y = x - x.mean(axis=1, keepdims=True), y - y.mean(axis=1, keepdims=True)
        with np.errstate(invalid="ignore", divide="ignore"):
            r = np.where(varied, (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)), np.nan)
        # Equal correlations can differ in their last digits.
        better = ~np.isnan(r) & (np.isnan(best_r) | (r > best_r + 1e-12))
        best_r[better], best_lag[better] = r[better], lag
    return best_lag, best_r


def platform_lead_lag(timed: DataFrame, stop_terms: DataFrame | None, m: int = 20) -> DataFrame:
    """For each term in at least ``m`` posts of either platform, how many days one platform leads the other.

    Daily shares of posts with the term are correlated under shifts of up to
    seven days; a positive ``lag_days`` means that tweets led.  Spark counts
    posts per term and day; only then does a term become one row, with one
    entry for each day of the period, and its shifts are compared in blocks.
    """
    dated = _dated(timed).select("platform", utc_day("event_time").alias("day"), "text")
    posts = dated.groupBy("day").pivot("platform", [TWITTER, REDDIT]).count()
    period = posts.where(F.col(TWITTER).isNotNull() & F.col(REDDIT).isNotNull()).agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    result = "term string, tweets long, comments long, lag_days int, correlation double"
    if period["first"] is None:
        return timed.sparkSession.createDataFrame([], result)
    first, days = period["first"], (period["last"] - period["first"]).days + 1
    place = F.date_diff("day", F.lit(first))
    inside = dated.where(F.col("day").between(first, period["last"]))
    # One row per day: how many posts a share is taken of.
    totals = posts.where(F.col("day").between(first, period["last"])).select("day", F.explode(F.create_map(
        F.lit(TWITTER), F.col(TWITTER), F.lit(REDDIT), F.col(REDDIT))).alias("platform", "all")).where("all is not null")
    terms = terms_once(inside, stop_terms, keep=("platform", "day"))
    daily = terms.groupBy("term", "platform", "day").agg(F.count("*").alias("n")).join(totals, ["platform", "day"])
    on = lambda platform, column: F.when(F.col("platform") == platform, column)
    series = daily.groupBy("term").agg(
        F.coalesce(F.sum(on(TWITTER, F.col("n"))), F.lit(0)).alias("tweets"), F.coalesce(F.sum(on(REDDIT, F.col("n"))), F.lit(0)).alias("comments"),
        F.collect_list(F.struct((place + on(REDDIT, days).otherwise(0)).alias("at"), (F.col("n") / F.col("all")).alias("share"))).alias("shares")) \
        .where(F.least("tweets", "comments") >= m)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                entries, rows = batch["shares"].flatten(), np.repeat(np.arange(len(batch)), batch["shares"].value_lengths())
                dense = np.zeros((len(batch), 2 * days))
                dense[rows, entries.field("at").to_numpy()] = entries.field("share").to_numpy()
                lag, r = best_lags(dense[:, :days], dense[:, days:])
                yield pa.RecordBatch.from_arrays(
                    [batch["term"], batch["tweets"], batch["comments"], pa.array(lag, pa.float64(), from_pandas=True).cast(pa.int32()),
                     pa.array(r, pa.float64(), from_pandas=True)], ["term", "tweets", "comments", "lag_days", "correlation"])

    return series.mapInArrow(run, result)


ship_by_value(__name__)


# DuckDB SQL for links on both platforms and for the distance of their vocabularies.
LINK_SPREAD_SQL = f"""
WITH links AS (
  SELECT DISTINCT platform, post_id, event_time, rtrim(unnest(regexp_extract_all(text, 'https?://[^\\x00-\\x20]+')), '.,!?)]') AS link
  FROM ({TIMED_POSTS_SQL}) p WHERE event_time IS NOT NULL),
spread AS (SELECT link, min(event_time) FILTER (platform = 'Twitter') AS first_tweet, min(event_time) FILTER (platform = 'Reddit') AS first_comment,
                  count(*) FILTER (platform = 'Twitter') AS tweets, count(*) FILTER (platform = 'Reddit') AS comments
           FROM links WHERE link NOT IN ('http://', 'https://') GROUP BY link)
SELECT link, first_tweet, first_comment, CAST(epoch(first_comment) - epoch(first_tweet) AS BIGINT) AS lag_s, tweets, comments
FROM spread WHERE tweets > 0 AND comments > 0"""

VOCABULARY_DISTANCE_SQL = f"""
WITH dated AS (SELECT platform, CAST(date_trunc('month', event_time) AS DATE) AS month, text FROM ({TIMED_POSTS_SQL}) p WHERE event_time IS NOT NULL),
terms AS ({terms_sql('dated', keep=('platform', 'month'))}),
counts AS (SELECT month, term, count(*) FILTER (platform = 'Twitter') AS t, count(*) FILTER (platform = 'Reddit') AS c FROM terms GROUP BY month, term),
shares AS (SELECT *, t / sum(t) OVER (PARTITION BY month) AS p, c / sum(c) OVER (PARTITION BY month) AS q FROM counts)
SELECT month, count(*) FILTER (t > 0) AS tweet_terms, count(*) FILTER (c > 0) AS comment_terms, count(*) FILTER (t > 0 AND c > 0) AS shared_terms,
       sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS distance
FROM shares GROUP BY month HAVING sum(t) > 0 AND sum(c) > 0"""
