"""Runnable jobs: each takes a session and a folder of input tables.

The folder holds one Parquet table per name (``tweet_dump.parquet``,
``comment_dump.parquet``, ``stop_terms.parquet`` and so on).  Every job
returns a lazy DataFrame; jobs that must write tables write them under the
session's shared folder (see ``termtrends.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtrends.operators import compare, filters, terms, trends
from termtrends.plans import analyses
from termtrends.session import fresh_dir, table_path
from termtrends.sources import captures, dumps

DEFAULT_KEYWORD = "netbill"
DEFAULT_PROBE = "kestrova"


def tweet_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.read_tweet_dump(spark, table_path(tables_dir, "tweet_dump"))


def comment_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.read_comment_dump(spark, table_path(tables_dir, "comment_dump"))


def stop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.read_stop_terms(spark, table_path(tables_dir, "stop_terms"))


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.build_posts(tweet_dump(spark, tables_dir), comment_dump(spark, tables_dir))


def tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.tweets_to_posts(tweet_dump(spark, tables_dir))


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.comments_to_posts(comment_dump(spark, tables_dir))


def timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.timed_posts(tweet_dump(spark, tables_dir), comment_dump(spark, tables_dir))


# Loaders ---------------------------------------------------------------

def load_tweets_job(spark, tables_dir):
    return tweets(spark, tables_dir)


def load_comments_job(spark, tables_dir):
    return comments(spark, tables_dir)


def load_posts_job(spark, tables_dir):
    """Write the posts table (partitioned by platform) and read it back."""
    path = fresh_dir(spark, "posts")
    dumps.write_posts(posts(spark, tables_dir), path)
    return dumps.read_posts(spark, path)


def load_stop_terms_job(spark, tables_dir):
    return stop_terms(spark, tables_dir)


# Filters ---------------------------------------------------------------

def popular_posts_job(spark, tables_dir):
    return filters.popular_posts(posts(spark, tables_dir), 100)


def keyword_posts_job(spark, tables_dir):
    return filters.keyword_posts(posts(spark, tables_dir), DEFAULT_KEYWORD)


def year_posts_job(spark, tables_dir):
    return filters.year_posts(posts(spark, tables_dir), "2012", "Twitter")


def epoch_split_job(spark, tables_dir):
    return filters.epoch_split(comments(spark, tables_dir), 1359529600)


def drop_deleted_posts_job(spark, tables_dir):
    return filters.drop_deleted_posts(posts(spark, tables_dir))


def sample_tweets_job(spark, tables_dir):
    return filters.sample_exact(tweets(spark, tables_dir), n=100000, seed=4372)


# Terms -----------------------------------------------------------------

def post_terms_job(spark, tables_dir):
    return terms.post_terms(posts(spark, tables_dir), stop_terms(spark, tables_dir))


def tweet_terms_view_job(spark, tables_dir, keyword: str | None = None):
    """Tweet term occurrences as column ``text``, registered as ``tweet_terms``."""
    return terms.tweet_terms_view(tweets(spark, tables_dir), stop_terms(spark, tables_dir), keyword)


def post_counts_job(spark, tables_dir):
    return terms.post_counts(posts(spark, tables_dir))


def term_counts_job(spark, tables_dir):
    return terms.term_counts(terms.post_terms(posts(spark, tables_dir), stop_terms(spark, tables_dir)))


def top_terms_job(spark, tables_dir, k: int = 20):
    return terms.top_terms(term_counts_job(spark, tables_dir), k=k)


def term_ranks_job(spark, tables_dir):
    return terms.term_ranks(term_counts_job(spark, tables_dir))


def total_word_count_job(spark, tables_dir):
    return terms.total_word_count(posts(spark, tables_dir), stop_terms(spark, tables_dir))


# Trends ----------------------------------------------------------------

def rank_changes_job(spark, tables_dir):
    return trends.rank_changes(tweets(spark, tables_dir), stop_terms(spark, tables_dir), "2012", "2014", 100)


def top_movers_job(spark, tables_dir):
    return trends.year_movers(tweets(spark, tables_dir), stop_terms(spark, tables_dir), "2012", "2014", 100, 10)


def emerging_terms_job(spark, tables_dir):
    return trends.emerging_terms(tweets(spark, tables_dir), stop_terms(spark, tables_dir), "2012", "2014", 100)


def year_trends_job(spark, tables_dir):
    return analyses.year_trends(posts(spark, tables_dir), stop_terms(spark, tables_dir))


def epoch_trends_job(spark, tables_dir):
    return analyses.epoch_trends(posts(spark, tables_dir), stop_terms(spark, tables_dir))


def popular_terms_job(spark, tables_dir, count_dir=None):
    """The most frequent terms of popular comments.

    The number of comments behind them is written to ``count_dir``, by default a new folder.
    """
    popular_post_count_job(spark, tables_dir).write.parquet(count_dir or fresh_dir(spark, "popular_post_count"))
    return analyses.popular_terms(posts(spark, tables_dir), stop_terms(spark, tables_dir))


def popular_post_count_job(spark, tables_dir):
    """How many comments the popular terms are taken from."""
    return analyses.popular_post_count(posts(spark, tables_dir))


# Comparisons -----------------------------------------------------------

def keyword_terms_job(spark, tables_dir):
    return compare.keyword_terms(posts(spark, tables_dir), stop_terms(spark, tables_dir), DEFAULT_KEYWORD)


def cooccurring_terms_job(spark, tables_dir):
    return compare.cooccurring_terms(posts(spark, tables_dir), stop_terms(spark, tables_dir),
                                     DEFAULT_KEYWORD, DEFAULT_PROBE)


def combine_term_counts_job(spark, tables_dir):
    return compare.combine_term_counts(cooccurring_terms_job(spark, tables_dir))


def cooccurrence_table_job(spark, tables_dir):
    return compare.cooccurrence_table(cooccurring_terms_job(spark, tables_dir))


def unique_terms_job(spark, tables_dir):
    return compare.unique_terms(posts(spark, tables_dir), stop_terms(spark, tables_dir), DEFAULT_KEYWORD)


def length_histogram_job(spark, tables_dir):
    return compare.length_histogram(posts(spark, tables_dir))


def length_comparison_job(spark, tables_dir):
    return compare.length_comparison(spark, length_histogram_job(spark, tables_dir))


def length_stats_job(spark, tables_dir):
    return compare.length_stats(posts(spark, tables_dir))


# Captures --------------------------------------------------------------

def latest_tweets_job(spark, tables_dir, current_path=None, new_path=None):
    """Merge every tweet capture into the current-state table at ``current_path``, or into a fresh one.

    The merged table is written to ``new_path``, by default a new folder.
    """
    return captures.upsert_table(spark, current_path, tweet_dump(spark, tables_dir), "tweet_id",
                                 new_path or fresh_dir(spark, "latest_tweets"))


def latest_comments_job(spark, tables_dir, current_path=None, new_path=None):
    return captures.upsert_table(spark, current_path, comment_dump(spark, tables_dir), "comment_id",
                                 new_path or fresh_dir(spark, "latest_comments"))


def timed_posts_job(spark, tables_dir):
    return timed(spark, tables_dir)


def monthly_top_terms_job(spark, tables_dir):
    return analyses.monthly_top_terms(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def monthly_term_share_job(spark, tables_dir):
    """Top terms per platform and month with their share of the month's term occurrences."""
    return analyses.monthly_term_share(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def term_document_frequency_job(spark, tables_dir):
    return terms.term_document_frequency(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def hashtag_counts_job(spark, tables_dir):
    return terms.hashtag_counts(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def mention_counts_job(spark, tables_dir):
    return terms.mention_counts(timed(spark, tables_dir))


# Raw lines -------------------------------------------------------------

def _lines(spark, tables_dir, name):
    from termtrends.sources.lines import read_lines
    return read_lines(spark, table_path(tables_dir, name))


def ingest_tweet_lines_job(spark, tables_dir):
    """Parse tweet lines, write posts and quarantine, return the posts."""
    from termtrends.sources import lines
    posts_df, quarantine = lines.ingest_tweet_lines(_lines(spark, tables_dir, "tweet_lines"))
    posts_path, _ = lines.write_ingested(posts_df, quarantine, fresh_dir(spark, "tweet_lines"))
    return spark.read.parquet(posts_path)


def ingest_comment_lines_job(spark, tables_dir):
    from termtrends.sources import lines
    posts_df, quarantine = lines.ingest_comment_lines(_lines(spark, tables_dir, "comment_lines"))
    posts_path, _ = lines.write_ingested(posts_df, quarantine, fresh_dir(spark, "comment_lines"))
    return spark.read.parquet(posts_path)


def quarantine_report_job(spark, tables_dir):
    from termtrends.sources import lines
    return lines.quarantine_report(_lines(spark, tables_dir, "tweet_lines"),
                                   _lines(spark, tables_dir, "comment_lines"))


# Activity --------------------------------------------------------------

def _current_comments(spark, tables_dir, *columns):
    return captures.latest_comments(comment_dump(spark, tables_dir), *columns)


def author_activity_job(spark, tables_dir):
    from termtrends.operators import activity
    return activity.author_activity(_current_comments(spark, tables_dir, "author", "ups", "forum", "created_utc"))


def thread_reply_lag_job(spark, tables_dir):
    """How long replies take to arrive, per forum: exact median and mean delay."""
    from termtrends.operators import activity
    return activity.thread_reply_lag(_current_comments(spark, tables_dir, "parent_id", "forum", "created_utc"))


def _current_comment_marks(spark, tables_dir, *columns):
    """Current comments whose text is only a deletion mark, empty or null, so that no full text is shuffled."""
    from pyspark.sql import functions as F
    from termtrends.functions.text import is_deleted_or_removed
    mark = F.when(is_deleted_or_removed("body"), F.col("body")).when(F.col("body").isNotNull(), "")
    return captures.latest_comments(comment_dump(spark, tables_dir).withColumn("body", mark), "body", *columns)


def forum_activity_job(spark, tables_dir):
    from termtrends.operators import activity
    return activity.forum_activity(_current_comment_marks(spark, tables_dir, "forum", "ups", "created_utc"))


def handle_activity_job(spark, tables_dir):
    from termtrends.operators import activity
    current = captures.timed_tweets(captures.latest_tweets(tweet_dump(spark, tables_dir)))
    return activity.handle_activity(current)


def retweet_share_job(spark, tables_dir):
    from termtrends.operators import activity
    current = captures.timed_tweets(captures.latest_tweets(tweet_dump(spark, tables_dir)))
    return activity.retweet_share(current)


def ingest_lag_job(spark, tables_dir):
    from termtrends.operators import activity
    return activity.ingest_lag(tweet_dump(spark, tables_dir), comment_dump(spark, tables_dir))


def dump_quality_report_job(spark, tables_dir):
    from termtrends.operators import activity
    return activity.dump_quality_report(tweet_dump(spark, tables_dir), comment_dump(spark, tables_dir))


def watch_term_mentions_job(spark, tables_dir):
    from termtrends.operators import activity
    watch = spark.read.parquet(table_path(tables_dir, "watch_terms"))
    return activity.watch_term_mentions(timed(spark, tables_dir), watch)


def keyword_volume_daily_job(spark, tables_dir):
    from termtrends.operators import activity
    return activity.keyword_volume_daily(timed(spark, tables_dir), DEFAULT_KEYWORD)


# Forums, bursts, expansion, approximations -----------------------------

def forum_top_terms_job(spark, tables_dir):
    from termtrends.operators import forums
    return forums.forum_top_terms(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def distinctive_forum_terms_job(spark, tables_dir):
    from termtrends.operators import forums
    return forums.distinctive_forum_terms(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def burst_detection_job(spark, tables_dir):
    from termtrends.operators import forums
    return forums.burst_detection(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def hashtag_bursts_job(spark, tables_dir):
    from termtrends.operators import forums
    return forums.hashtag_bursts(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def keyword_expansion_job(spark, tables_dir):
    from termtrends.operators import forums
    return forums.keyword_expansion(timed(spark, tables_dir), stop_terms(spark, tables_dir), DEFAULT_KEYWORD)


def approx_distinct_authors_job(spark, tables_dir):
    from termtrends.operators import approx
    return approx.approx_distinct_authors(captures.timed_comments(
        _current_comment_marks(spark, tables_dir, "forum", "ups", "created_utc", "author")))


def approx_distinct_terms_job(spark, tables_dir):
    from termtrends.operators import approx
    return approx.approx_distinct_terms(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def approx_heavy_terms_job(spark, tables_dir):
    from termtrends.operators import approx
    return approx.approx_heavy_terms(terms.post_terms(posts(spark, tables_dir), stop_terms(spark, tables_dir)))


def approx_length_quantiles_job(spark, tables_dir):
    from termtrends.operators import approx
    return approx.approx_length_quantiles(posts(spark, tables_dir))


def approx_popular_share_job(spark, tables_dir):
    from termtrends.operators import approx
    return approx.approx_popular_share(_current_comments(spark, tables_dir, "forum", "ups"))


# Reply graph -----------------------------------------------------------

def thread_depth_job(spark, tables_dir):
    from termtrends.operators import graph
    return graph.thread_depth(_current_comments(spark, tables_dir, "parent_id"))


def thread_sizes_job(spark, tables_dir):
    from termtrends.operators import graph
    current = _current_comments(spark, tables_dir, "parent_id", "forum", "author")
    return graph.thread_sizes(current, graph.thread_depth(current))


def reply_components_job(spark, tables_dir):
    from termtrends.operators import graph
    return graph.reply_components(_current_comments(spark, tables_dir, "parent_id", "author"))


def reply_reciprocity_job(spark, tables_dir):
    """Per replying author: reply partners and the share of them who replied back."""
    from termtrends.operators import graph
    return graph.reply_reciprocity(_current_comments(spark, tables_dir, "parent_id", "author"))


def reply_pagerank_job(spark, tables_dir):
    from termtrends.operators import graph
    return graph.reply_pagerank(_current_comments(spark, tables_dir, "parent_id", "author"))


# Learned models --------------------------------------------------------

def platform_classifier_job(spark, tables_dir):
    from termtrends.operators import learn
    return learn.platform_classifier(timed(spark, tables_dir))


def popularity_classifier_job(spark, tables_dir):
    from termtrends.operators import learn
    return learn.popularity_classifier(
        captures.timed_comments(captures.latest_comments(comment_dump(spark, tables_dir))))


def topic_clusters_job(spark, tables_dir):
    from termtrends.operators import learn
    return learn.topic_clusters(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def term_neighbors_job(spark, tables_dir):
    from termtrends.operators import learn
    return learn.term_neighbors(timed(spark, tables_dir), stop_terms(spark, tables_dir))


# Streams ---------------------------------------------------------------

def _stream_dirs(spark, name, run_dir):
    """Output and checkpoint of a stream: in ``run_dir``, where a later run resumes, or in a new folder."""
    base = run_dir or fresh_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_ingest_tweets_job(spark, tables_dir, run_dir=None):
    """Ingest tweet lines as a stream until caught up; return the posts table."""
    from termtrends.streaming import ingest, runner
    out, ckpt = _stream_dirs(spark, "stream_ingest_tweets", run_dir)
    runner.run_to_end(ingest.start_ingest(runner.line_stream(spark, runner.table_glob(tables_dir, "tweet_lines")),
                                          "tweets", out, ckpt))
    return ingest.read_ingested(spark, out, "tweets")[0]


def stream_ingest_comments_job(spark, tables_dir, run_dir=None):
    from termtrends.streaming import ingest, runner
    out, ckpt = _stream_dirs(spark, "stream_ingest_comments", run_dir)
    runner.run_to_end(ingest.start_ingest(runner.line_stream(spark, runner.table_glob(tables_dir, "comment_lines")),
                                          "comments", out, ckpt))
    return ingest.read_ingested(spark, out, "comments")[0]


def stream_hourly_term_counts_job(spark, tables_dir, run_dir=None):
    from termtrends.streaming import aggregates, runner
    out, ckpt = _stream_dirs(spark, "stream_hourly_term_counts", run_dir)
    stream = runner.line_stream(spark, runner.table_glob(tables_dir, "tweet_lines"))
    runner.run_to_end(aggregates.start_hourly_term_counts(stream, stop_terms(spark, tables_dir), out, ckpt))
    return aggregates.read_hourly_term_counts(spark, out)


def stream_keyword_alerts_job(spark, tables_dir, run_dir=None):
    from termtrends.streaming import aggregates, runner
    out, ckpt = _stream_dirs(spark, "stream_keyword_alerts", run_dir)
    stream = runner.line_stream(spark, runner.table_glob(tables_dir, "tweet_lines"))
    runner.run_to_end(aggregates.start_keyword_alerts(stream, DEFAULT_KEYWORD, out, ckpt))
    return aggregates.read_keyword_alerts(spark, out)


def stream_top_terms_job(spark, tables_dir, run_dir=None):
    from termtrends.streaming import aggregates, runner
    out, ckpt = _stream_dirs(spark, "stream_top_terms", run_dir)
    stream = runner.line_stream(spark, runner.table_glob(tables_dir, "comment_lines"))
    runner.run_to_end(aggregates.start_top_terms(stream, stop_terms(spark, tables_dir), out, ckpt))
    return aggregates.read_top_terms(spark, out)


def stream_dedup_tweets_job(spark, tables_dir, run_dir=None):
    from termtrends.streaming import aggregates, runner
    out, ckpt = _stream_dirs(spark, "stream_dedup_tweets", run_dir)
    stream = runner.line_stream(spark, runner.table_glob(tables_dir, "tweet_lines"))
    runner.run_to_end(aggregates.start_dedup_tweets(stream, out, ckpt))
    return aggregates.read_dedup_tweets(spark, out)


def stream_forum_counts_job(spark, tables_dir, run_dir=None):
    from termtrends.streaming import aggregates, runner
    out, ckpt = _stream_dirs(spark, "stream_forum_counts", run_dir)
    stream = runner.line_stream(spark, runner.table_glob(tables_dir, "comment_lines"))
    runner.run_to_end(aggregates.start_forum_counts(stream, out, ckpt))
    return aggregates.read_forum_counts(spark, out)


def analysis_report_job(spark, tables_dir, out_dir=None):
    """The whole analysis, written to ``out_dir`` (replacing an earlier report) or to a new folder."""
    from termtrends.plans import report
    return report.analysis_report(spark, tweet_dump(spark, tables_dir), comment_dump(spark, tables_dir),
                                  stop_terms(spark, tables_dir), out_dir or fresh_dir(spark, "analysis_report"),
                                  DEFAULT_KEYWORD, DEFAULT_PROBE)


# Stored tables ---------------------------------------------------------

def daily_term_counts_job(spark, tables_dir, store_dir=None):
    """Brings the stored daily term counts up to date with both dumps and returns the table.

    The counts stay in ``store_dir``, where a later run goes on, by default a new folder.
    """
    from termtrends.operators import upkeep
    store = store_dir or fresh_dir(spark, "daily_term_counts")
    upkeep.update_daily_counts(spark, store, upkeep.tweet_captures(tweet_dump(spark, tables_dir)))
    upkeep.update_daily_counts(spark, store, upkeep.comment_captures(comment_dump(spark, tables_dir)))
    return upkeep.read_daily_counts(spark, store, stop_terms(spark, tables_dir))


def remove_deleted_tweets_job(spark, tables_dir, table_path=None):
    """The stored tweet table written anew without tweets that the raw feed has a delete notice for.

    ``table_path`` holds the current tweets; without it they are taken from the dump first.
    """
    from termtrends.operators import upkeep
    if table_path is None:
        table_path = fresh_dir(spark, "latest_tweets")
        latest_tweets_job(spark, tables_dir, new_path=table_path)
    return upkeep.rewrite_without_deleted(spark, table_path, _lines(spark, tables_dir, "tweet_lines"))


def stream_remove_deleted_tweets_job(spark, tables_dir, run_dir=None):
    """Tweets of the raw stream that no notice in it names, written as a new table."""
    from termtrends.streaming import removals, runner
    out, ckpt = _stream_dirs(spark, "stream_remove_deleted_tweets", run_dir)
    runner.run_to_end(removals.start_removals(runner.line_stream(spark, runner.table_glob(tables_dir, "tweet_lines")), out, ckpt))
    return removals.write_kept_tweets(spark, out, fresh_dir(spark, "kept_tweets"))


def comment_history_job(spark, tables_dir, store_dir=None):
    """Every version of each comment with its period of validity.

    Captures are kept in ``store_dir``, where a later run goes on, by default a new folder.
    """
    from termtrends.operators import history
    store = store_dir or fresh_dir(spark, "comment_history")
    history.update_history(spark, store, comment_dump(spark, tables_dir))
    return history.comment_versions(history.open_history(spark, store))


# Phrases, links and platforms -----------------------------------------

def phrase_scores_job(spark, tables_dir):
    """Two-word phrases that occur more often than their words suggest."""
    from termtrends.operators import phrases
    return phrases.phrase_scores(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def forum_overlap_job(spark, tables_dir):
    """For each forum the ten whose commenters overlap most with its own."""
    from termtrends.operators import overlap
    return overlap.forum_overlap(_current_comments(spark, tables_dir, "forum", "author"))


def link_spread_job(spark, tables_dir):
    """Links posted on both platforms, where each came first and how long it took to reach the other."""
    from termtrends.operators import platforms
    return platforms.link_spread(timed(spark, tables_dir))


def platform_lead_lag_job(spark, tables_dir):
    """How many days tweets lead comments, or follow them, in taking up each term."""
    from termtrends.operators import platforms
    return platforms.platform_lead_lag(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def vocabulary_distance_job(spark, tables_dir):
    """How far apart the vocabularies of the platforms are, month by month."""
    from termtrends.operators import platforms
    return platforms.vocabulary_distance(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def parent_votes_at_reply_job(spark, tables_dir):
    """The votes that a parent comment had when each reply was written."""
    from termtrends.operators import replies
    return replies.parent_votes_at_reply(_current_comments(spark, tables_dir, "parent_id", "created_utc"), comment_dump(spark, tables_dir))


def comment_volume_subtotals_job(spark, tables_dir):
    """Comments and authors by forum, year and month with all subtotals."""
    from termtrends.operators import volumes
    return volumes.comment_volume_subtotals(_current_comments(spark, tables_dir, "forum", "author", "created_utc"))


def thread_transcripts_job(spark, tables_dir):
    """The comments of every thread in reading order."""
    from termtrends.operators import graph, transcripts
    current = _current_comments(spark, tables_dir, "parent_id", "ups", "author", "body")
    return transcripts.thread_transcripts(current, graph.thread_depth(_current_comments(spark, tables_dir, "parent_id")))


def term_adoption_job(spark, tables_dir):
    """How many authors take up each term, month by month."""
    from termtrends.operators import adoption
    return adoption.term_adoption(timed(spark, tables_dir), stop_terms(spark, tables_dir))


def topic_search_job(spark, tables_dir):
    """The posts most relevant to each topic of the watch list."""
    from termtrends.operators import search
    return search.topic_search(timed(spark, tables_dir), stop_terms(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "watch_terms")))


def event_digest_job(spark, tables_dir):
    """Terms that burst together in the same posts, with the leading post of each event."""
    from termtrends.operators import events
    return events.event_digest(timed(spark, tables_dir), stop_terms(spark, tables_dir))


# Further term analyses ------------------------------------------------

def hashtag_trends_job(spark, tables_dir):
    """Hashtags that rose or fell most in rank between 2012 and 2014 tweets."""
    return trends.hashtag_trends(tweets(spark, tables_dir), stop_terms(spark, tables_dir))


def term_lifespan_job(spark, tables_dir):
    """First and last day, active days and uses of every term per platform."""
    return terms.term_lifespan(timed(spark, tables_dir), stop_terms(spark, tables_dir))
