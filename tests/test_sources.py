import datetime as dt

from termtrends.sources import captures, dumps

TWEET_SCHEMA = ("tweet_id long, text string, created_at string, retweet_count string, user_handle string, "
                "lang string, ingested_at timestamp")
COMMENT_SCHEMA = ("comment_id long, body string, created_utc string, ups long, forum string, author string, "
                  "parent_id long, ingested_at timestamp")
T0 = dt.datetime(2012, 1, 18, 10, 5)
T1 = dt.datetime(2012, 1, 19, 10, 5)


def test_tweet_popularity(spark):
    counts = ["100+", "7", "n/a", "1.2K", "", None, "-3"]
    rows = [(i, f"t{i}", "Wed Jan 18 10:00:00 +0000 2012", c, "h", None, T0) for i, c in enumerate(counts)]
    rows.append((99, None, None, "5", "h", None, T0))
    posts = dumps.tweets_to_posts(spark.createDataFrame(rows, TWEET_SCHEMA))
    got = {r["text"]: r["popularity"] for r in posts.collect()}
    assert got == {"t0": 100, "t1": 7, "t2": None, "t3": None, "t4": None, "t5": None, "t6": -3}


def test_comments_keep_repeats(spark):
    rows = [(1, "a", "1326880800", 5, "f", "u", None, T0)] * 2 + [(2, None, "1", 1, "f", "u", None, T0)]
    posts = dumps.comments_to_posts(spark.createDataFrame(rows, COMMENT_SCHEMA))
    assert posts.count() == 2
    assert posts.columns == ["text", "created_at", "platform", "popularity"]


def test_latest_and_merge(spark):
    first = [(1, "a", "1", 5, "f", "u", None, T0), (2, "b", "1", 5, "f", "u", None, T0)]
    later = [(1, "[deleted]", "1", 9, "f", "[deleted]", None, T1), (1, "[deleted]", "1", 9, "f", "[deleted]", None, T1)]
    a = spark.createDataFrame(first, COMMENT_SCHEMA)
    b = spark.createDataFrame(later, COMMENT_SCHEMA)
    together = captures.latest_comments(a.unionByName(b))
    merged = captures.merge_latest(captures.latest_comments(a), b, "comment_id")
    as_set = lambda df: sorted(tuple(r) for r in df.collect())
    assert as_set(together) == as_set(merged)
    assert {r["comment_id"]: r["body"] for r in together.collect()} == {1: "[deleted]", 2: "b"}


def test_event_times(spark):
    tweets = [(1, "x", "Wed Jan 18 10:00:00 +0000 2012", "1", "h", None, T0),
              (2, "x", "2012-01-18T10:00:00Z", "1", "h", None, T0),
              (3, "x", "", "1", "h", None, T0), (4, "x", None, "1", "h", None, T0)]
    comments = [(5, "x", "1326880800", 1, "f", "u", None, T0), (6, "x", "1326880800.0", 1, "f", "u", None, T0),
                (7, "x", "", 1, "f", "u", None, T0), (8, "x", "abc", 1, "f", "u", None, T0)]
    timed = captures.timed_posts(spark.createDataFrame(tweets, TWEET_SCHEMA),
                                 spark.createDataFrame(comments, COMMENT_SCHEMA))
    got = {r["post_id"]: r["event_time"] for r in timed.collect()}
    want = dt.datetime(2012, 1, 18, 10, 0)
    assert got[1] == want and got[2] == want
    assert got[3] is None and got[4] is None and got[7] is None and got[8] is None
    assert got[5] == dt.datetime(2012, 1, 18, 10, 0) and got[6] == got[5]


# Invented raw lines covering each rejection reason.
TWEET_LINES = [
    (1, '{"created_at": "Wed Jan 18 10:00:00 +0000 2012", "id": 10, "text": "hi", "retweet_count": "100+"}'),
    (2, '{"id": 11, "text": "yo", "retweet_count": 7}'),
    (3, '{"delete": {"status": {"id": 1}}}'),
    (4, '{"id": 12, "text": null}'),
    (5, '{"id": 13, "text": "cut'),
    (6, '   '),
    (7, '{"id": "14", "text": "q", "retweet_count": "n/a"}'),
    (8, '{"id": 15, "text": 5}'),
    (9, '[1, 2]'),
    (10, '{"id": 16, "text": "a"} trailing'),
    (11, '{"id": 17, "text": "b"}{"id": 18, "text": "c"}'),
    (12, '{"id": 19, "text": "d"}]'),
    (13, '{"id": 20, "text": "e"}, {"id": 21, "text": "f"}'),
    (14, '  {"id": 22, "text": "g} z"}  '),
]
