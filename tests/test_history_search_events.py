import datetime as dt
import math
import random

from pyspark.sql import functions as F

from termtrends.operators import events, history, search
from termtrends.session import fresh_dir

START = dt.datetime(2013, 1, 1)
COMMENTS = "comment_id long, body string, created_utc string, ups long, forum string, author string, parent_id long, ingested_at timestamp"
POSTS = "platform string, post_id long, text string, popularity long, event_time timestamp"


def _versions(rows):
    """All versions by a walk over each comment's captures."""
    out, seen = [], {}
    for row in sorted(set(rows), key=lambda row: row[-1]):
        seen.setdefault(row[0], []).append(row)
    for comment, captures in seen.items():
        starts = [row for i, row in enumerate(captures) if not i or row[1:-1] != captures[i - 1][1:-1]]
        out += [(comment, row[-1], after, *row[1:-1]) for row, after in zip(starts, [*(later[-1] for later in starts[1:]), None])]
    return sorted(out, key=lambda row: row[:2])


def test_batches_in_any_order_give_the_full_history(spark):
    # Invented captures; comment 0 has most of them, and states come back after others.
    rng = random.Random(5)
    rows = [(rng.choice([0, 0, 0, 1, 2, 3]), rng.choice(["a", "", None]), "1", rng.choice([1, 1, 1, None]), "f", None, None, START + dt.timedelta(minutes=i))
            for i in range(150)]
    store, so_far = fresh_dir(spark, "test-history"), []
    for batch in (rows[100:], rows[:60], rows[40:110] + rows[40:50]):
        history.update_history(spark, store, spark.createDataFrame(batch, COMMENTS))
        so_far += batch
        found = history.comment_versions(history.open_history(spark, store)).collect()
        assert sorted(map(tuple, found), key=lambda row: row[:2]) == _versions(so_far)
    stored = history.open_history(spark, store).count()
    history.update_history(spark, store, spark.createDataFrame(rows, COMMENTS))
    assert history.open_history(spark, store).count() == stored == len(rows)


def test_versions_are_told_apart_without_moving_texts(spark, monkeypatch):
    moved = []
    last_before = history.last_before
    monkeypatch.setattr(history, "last_before", lambda asked, known, key: moved.extend(asked.columns + known.columns) or last_before(asked, known, key))
    rows = [(1, body, "1", 1, "f", "a", None, START + dt.timedelta(minutes=i)) for i, body in enumerate("aab")]
    store = fresh_dir(spark, "test-history")
    history.update_history(spark, store, spark.createDataFrame(rows, COMMENTS))
    assert sorted(row.body for row in history.comment_versions(history.open_history(spark, store)).collect()) == ["a", "b"]
    assert set(moved) == {"comment_id", "at", "digest"}


def test_captures_are_put_in_order_once(spark, monkeypatch):
    # Invented captures of comments with the least and greatest ids; the middle one has most of them and fills several slices.
    ordered = []
    frame = type(spark.range(0))
    by_range = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda self, *by: ordered.append(by) or by_range(self, *by))
    rows = [(comment, body, "1", None, "f", "a", None, START + dt.timedelta(minutes=i))
            for comment, n in ((-2**63, 3), (0, 90), (2**63 - 1, 4)) for i, body in enumerate(("aab" * n)[:n])]
    store = fresh_dir(spark, "test-history")
    history.update_history(spark, store, spark.createDataFrame(rows, COMMENTS))
    found = history.comment_versions(history.open_history(spark, store)).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == _versions(rows)
    assert len(ordered) == 1


def test_scores_follow_the_formula(spark, stop):
    texts = ["Red fox. red the", "fox", "", "the", "den den den red owl", "owl"]
    posts = spark.createDataFrame([("Twitter", i, text, None, None) for i, text in enumerate(texts)], POSTS)
    watch = spark.createDataFrame([(1, "RED", "x"), (2, "red fox", "x"), (3, "nothing", "y"), (4, "the", "z"), (5, "owl", None)], "id long, term string, topic string")
    tokens = [[word for word in text.lower().replace(".", "").split(" ") if len(word) > 1 and word != "the"] for text in texts]
    mean = sum(map(len, tokens)) / len(texts)

    def score(query, words):
        total = 0
        for term in query:
            d, f = sum(term in other for other in tokens), words.count(term)
            total += math.log(1 + (len(texts) - d + 0.5) / (d + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        return round(total, 6)

    expected = set()
    for topic, query in (("x", {"red", "fox"}), (None, {"owl"})):
        best = sorted((-score(query, words), i) for i, words in enumerate(tokens) if query & set(words))[:2]
        expected |= {(topic, rank, "Twitter", i, -value) for rank, (value, i) in enumerate(best, 1)}
    assert {tuple(row) for row in search.topic_search(posts, stop, watch, k=2).collect()} == expected


def test_linked_bursts_become_one_event(spark, stop):
    # Invented posts: one quiet day, then "quake" and "tremor" share posts, "tremor" and "coast" too, "match" stands alone.
    rows = [("quiet", None)] + [("quake tremor", 1)] * 20 + [("tremor coast", 5)] * 20 + [("match", None)] * 25
    posts = spark.createDataFrame([("Twitter", i, text, likes, START + dt.timedelta(days=min(i, 1))) for i, (text, likes) in enumerate(rows)], POSTS)
    found = {row.event: (row.terms, row.posts, row.top_post_id) for row in events.event_digest(posts, stop).collect()}
    assert found == {"tremor": (["coast", "quake", "tremor"], 40, 21), "match": (["match"], 25, 41)}
    alone = events.event_digest(posts, stop, s=0.9)
    assert alone.count() == 4 and alone.where(F.size("terms") > 1).isEmpty()
    assert events.event_digest(posts.limit(0), stop).isEmpty()


def test_events_read_each_post_once(spark, stop):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    rows = [("Twitter", i, "quake tremor" if i else "quiet", 1, START + dt.timedelta(days=min(i, 1))) for i in range(31)]
    posts = spark.createDataFrame(rows, POSTS).withColumn("text", counted.asNondeterministic()("text"))
    assert [row.terms for row in events.event_digest(posts, stop).collect()] == [["quake", "tremor"]]
    assert read.value == len(rows)
