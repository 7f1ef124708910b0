from pyspark.sql import functions as F

from folders import tables
from termtrends.operators import compare, filters, terms, trends
from termtrends.plans import analyses, jobs
from termtrends.session import fresh_dir


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_popular_terms(fixture_posts, stop):
    got = rows(analyses.popular_terms(fixture_posts, stop).orderBy("rank"), "term", "n")
    assert got == [("obama", 3), ("sopa", 2), ("veto", 2), ("[deleted]", 1), ("blackout", 1)]


def test_filters(fixture_posts):
    ids = lambda df: sorted(r["post_id"] for r in df.collect())
    reddit = fixture_posts.where(F.col("platform") == "Reddit")
    assert ids(filters.popular_posts(reddit)) == [5, 7, 8]
    assert ids(filters.keyword_posts(fixture_posts, "sopa")) == [1, 2, 3, 5, 6]
    assert ids(filters.year_posts(fixture_posts, "2012")) == [1, 2]
    split = filters.epoch_split(fixture_posts)
    assert ids(split.where(F.col("period") == "before")) == [5]
    assert ids(split.where(F.col("period") == "after")) == [7, 8]
    assert ids(filters.drop_deleted_posts(fixture_posts)) == [1, 2, 3, 4, 5, 6, 8]
    got = {r["platform"]: r["n"] for r in terms.post_counts(fixture_posts).collect()}
    assert got == {"Twitter": 4, "Reddit": 4}


def test_rank_changes_and_movers(fixture_posts, stop):
    tweets = fixture_posts.where(F.col("platform") == "Twitter")
    changes = rows(trends.rank_changes(tweets, stop).orderBy("rank_before"),
                   "term", "rank_before", "rank_after", "rank_change")
    assert changes == [("sopa", 1, 3, -2), ("obama", 2, 2, 0), ("veto", 3, 1, 2), ("web", 4, 0, 4)]
    movers = trends.year_movers(tweets, stop, m=2)
    down = [r["term"] for r in movers.where("direction = 'down'").orderBy("position").collect()]
    up = [r["term"] for r in movers.where("direction = 'up'").orderBy("position").collect()]
    assert down == ["sopa", "obama"] and up == ["veto", "obama"]
    emerging = rows(trends.emerging_terms(tweets, stop), "term")
    assert emerging == [("selfie",)]


def test_epoch_trends(fixture_posts, stop):
    got = analyses.epoch_trends(fixture_posts, stop, m=1)
    assert rows(got.orderBy("direction"), "direction", "term", "rank_before", "rank_after", "rank_change") == [
        ("down", "veto", 4, 3, 1), ("up", "obama", 3, 1, 2)]


def test_keyword_terms(fixture_posts, stop):
    got = compare.keyword_terms(fixture_posts, stop, "sopa")
    tw = rows(got.where("platform = 'Twitter'").orderBy("rank"), "term", "n")
    rd = rows(got.where("platform = 'Reddit'").orderBy("rank"), "term", "n")
    assert tw == [("obama", 5), ("sopa", 5), ("veto", 5), ("web", 1)]
    assert rd == [("sopa", 2), ("blackout", 1), ("obama", 1), ("veto", 1)]


def test_cooccurrence(fixture_posts, stop):
    per = compare.cooccurring_terms(fixture_posts, stop, "sopa", "obama")
    combined = dict(rows(compare.combine_term_counts(per), "term", "n"))
    assert combined == {"sopa": 7, "veto": 6, "blackout": 1, "web": 1}
    table = {r["term"]: (r["reddit"], r["twitter"]) for r in compare.cooccurrence_table(per).collect()}
    assert table == {"sopa": (2, 5), "veto": (1, 5), "blackout": (1, 0), "web": (0, 1)}
    for term, (r, t) in table.items():
        assert r + t == combined[term]


def test_unique_terms(fixture_posts, stop):
    got = sorted(rows(compare.unique_terms(fixture_posts, stop, "sopa"), "platform", "term", "rank"))
    assert got == [("Reddit", "blackout", 2), ("Twitter", "web", 4)]


def test_tweet_terms_view(spark, fixture_posts, stop):
    tweets = fixture_posts.where(F.col("platform") == "Twitter")
    view = terms.tweet_terms_view(tweets, stop, keyword="sopa")
    assert view.count() == 16
    assert spark.sql("SELECT count(*) AS c FROM tweet_terms").first()["c"] == 16


def test_term_ranks_have_no_gaps(fixture_posts, stop):
    ranks = terms.term_ranks(terms.term_counts(terms.post_terms(fixture_posts, stop)))
    for platform in ("Twitter", "Reddit"):
        got = sorted(r["rank"] for r in ranks.where(F.col("platform") == platform).collect())
        assert got == list(range(1, len(got) + 1))


def test_popular_terms_report_how_many_comments_they_come_from(spark):
    path = fresh_dir(spark, "test-post-count")
    jobs.popular_terms_job(spark, tables("sf0.001"), path)
    assert spark.read.parquet(path).first()[0] == jobs.popular_posts_job(spark, tables("sf0.001")).where("platform = 'Reddit'").count()
