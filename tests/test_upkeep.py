import datetime as dt
import random

from pyspark.sql import functions as F

from folders import tables
from termtrends.operators import upkeep
from termtrends.plans import jobs
from termtrends.session import fresh_dir
from termtrends.sources import captures
from termtrends.sources.dumps import COMMENT_DUMP_COLUMNS

START = dt.datetime(2013, 1, 1)
TEXTS = ["red fox. red", "the den", "red  den", "[deleted]", None, "", "fox"]


def _invented_captures(spark, n=120):
    """Repeated captures of 25 comments, made up for the test: texts and times change, and some become unreadable."""
    rng = random.Random(4)
    rows = [(rng.randrange(25), rng.choice(TEXTS), rng.choice(["1326880800", "1326980800.0", "1359529600", "x", None]), 1, "f", "a", None,
             START + dt.timedelta(minutes=i)) for i in range(n)]
    rows += rng.sample(rows, 20)
    schema = "comment_id long, body string, created_utc string, ups long, forum string, author string, parent_id long, ingested_at timestamp"
    return spark.createDataFrame(rows, schema).withColumn("batch", (F.rand(7) * 4).cast("int"))


def _table(df):
    return sorted(map(tuple, df.collect()))


def _full_count(spark, dump, stop):
    posts = captures.timed_comments(captures.latest_comments(dump.select(*COMMENT_DUMP_COLUMNS))).where("event_time is not null")
    counts = {}
    for row in posts.collect():
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=row.event_time.timestamp())).date()
        for term in row.text.lower().replace(".", "").strip().split(" "):
            if len(term) >= 2 and term not in stop:
                counts["Reddit", day, term] = counts.get(("Reddit", day, term), 0) + 1
    return sorted((*key, n) for key, n in counts.items())


def test_any_split_into_batches_gives_the_full_count(spark, stop):
    dump = _invented_captures(spark).cache()
    words = {row.term for row in stop.collect()}
    for order in ([0, 1, 2, 3], [3, 1, 1, 0, 2, 3]):
        store = fresh_dir(spark, "test-counts")
        so_far = set()
        for batch in order:
            upkeep.update_daily_counts(spark, store, upkeep.comment_captures(dump.where(F.col("batch") == batch)))
            so_far.add(batch)
            expected = _full_count(spark, dump.where(F.col("batch").isin(*so_far)), words)
            assert _table(upkeep.read_daily_counts(spark, store, stop)) == expected
        rows = upkeep.open_store(spark, store).count()
        upkeep.update_daily_counts(spark, store, upkeep.comment_captures(dump))
        assert upkeep.open_store(spark, store).count() == rows, "a repeated batch writes nothing"
        smaller = fresh_dir(spark, "test-counts")
        upkeep.compact_daily_counts(spark, store, smaller)
        assert _table(upkeep.read_daily_counts(spark, smaller, stop)) == expected
        upkeep.update_daily_counts(spark, smaller, upkeep.comment_captures(dump))
        assert _table(upkeep.read_daily_counts(spark, smaller, stop)) == expected


def test_no_captures_give_an_empty_table(spark, stop):
    store = fresh_dir(spark, "test-counts")
    assert upkeep.read_daily_counts(spark, store, stop).count() == 0
    upkeep.update_daily_counts(spark, store, upkeep.comment_captures(_invented_captures(spark).limit(0)))
    assert upkeep.read_daily_counts(spark, store, None).count() == 0


def test_only_named_tweets_are_removed(spark):
    # Made-up notices, some of them broken.
    lines = ['{"delete":{"status":{"id":1}}}', '{"delete":{"status":{"id":1}}}', '{"delete":{"status":{"id":"2"}}}', '{"delete":{"status":{"id":3.5}}}',
             '{"delete":{"status":{"id":4}', "", "null", "[5]", '{"text":"x","delete":{"status":{"id":6}}}', '{"delete":7}', '{"delete":{"status":{"id":99}}}',
             '{"delete":{"status":{"id":8}}} x', None]
    tweets = spark.createDataFrame([(i, "t") for i in range(1, 10)], "tweet_id long, text string")
    kept = upkeep.remove_deleted_tweets(tweets, spark.createDataFrame(list(enumerate(lines)), "line_id long, value string"))
    assert sorted(row.tweet_id for row in kept.collect()) == [2, 3, 4, 5, 7, 8, 9]


def test_kept_and_named_tweets_make_up_the_table(spark):
    folder = tables("sf0.01")
    current = jobs.latest_tweets_job(spark, folder)
    # The feed names no tweet of the dump, so made-up notices do.
    notices = current.where("tweet_id % 7 = 0").select(F.lit(1).cast("long").alias("line_id"), F.format_string('{"delete":{"status":{"id":%d}}}', "tweet_id").alias("value"))
    feed = spark.read.parquet(f"{folder}/tweet_lines.parquet").select("line_id", "value").union(notices).union(notices)
    path = fresh_dir(spark, "test-tweets")
    current.write.parquet(path)
    kept = upkeep.rewrite_without_deleted(spark, path, feed)
    assert kept.where("tweet_id % 7 = 0").isEmpty() and kept.count() + notices.count() == current.count() and kept.columns == current.columns
