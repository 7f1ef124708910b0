import datetime as dt
import math
import random

import numpy as np

from termtrends.operators import platforms

SCHEMA = "platform string, post_id long, text string, popularity long, forum string, author string, event_time timestamp"
DAY = dt.datetime(2013, 5, 1, 12)


def _posts(spark, posts):
    """Invented posts from (platform, days after the first, text)."""
    return spark.createDataFrame([(platform, i, text, 1, "f", "a", None if day is None else DAY + dt.timedelta(days=day))
                                  for i, (platform, day, text) in enumerate(posts)], SCHEMA)


def test_a_planted_lead_is_found(spark):
    rng = random.Random(1)
    uses = [rng.randrange(6) for _ in range(40)]
    posts = []
    for day in range(40):
        posts += [("Twitter", day, "storm here")] * uses[day] + [("Twitter", day, "calm")] * (10 - uses[day])
        late = uses[day - 3] if day >= 3 else 0
        posts += [("Reddit", day, "the storm storm")] * late + [("Reddit", day, "calm")] * (10 - late)
    posts += [("Twitter", 60, "storm"), ("Reddit", None, "storm")]
    found = {row.term: row for row in platforms.platform_lead_lag(_posts(spark, posts), None, m=5).collect()}
    assert found["storm"].lag_days == 3 and found["storm"].correlation > 0.999
    assert found["storm"].tweets == sum(uses) and found["storm"].comments == sum(uses[:37])
    assert "here" not in found


def test_lags_follow_the_pearson_correlation_and_its_ties():
    rng = np.random.default_rng(3)
    x, y = rng.random((20, 30)), rng.random((20, 30))
    x[0], y[1] = 0.5, 0
    x[2], y[2] = [1, 0] * 15, [1, 0] * 15
    x[3], y[3] = [1, 0] * 15, [0, 1] * 15
    lags, best = platforms.best_lags(x, y)
    assert np.isnan(lags[:2]).all() and np.isnan(best[:2]).all()
    assert lags[2] == 0 and lags[3] == -1
    for i in range(4, 20):
        r = {lag: np.corrcoef(x[i, max(0, -lag):30 - max(0, lag)], y[i, max(0, lag):30 + min(0, lag)])[0, 1] for lag in range(-7, 8)}
        assert lags[i] == max(r, key=r.get) and math.isclose(best[i], max(r.values()))


def test_platforms_without_a_common_day_have_no_lag(spark):
    assert platforms.platform_lead_lag(_posts(spark, [("Twitter", 0, "one"), ("Reddit", 1, "one")]), None, m=1).count() == 0
    single = platforms.platform_lead_lag(_posts(spark, [("Twitter", 0, "one"), ("Reddit", 0, "one")]), None, m=1).collect()
    assert [tuple(row) for row in single] == [("one", 1, 1, None, None)]


def test_distance_of_vocabularies(spark):
    def distance(tweets, comments):
        posts = [("Twitter", 0, text) for text in tweets] + [("Reddit", 0, text) for text in comments]
        return [tuple(row)[1:] for row in platforms.vocabulary_distance(_posts(spark, posts), None).collect()]

    assert distance(["aa bb"], ["bb aa", "aa bb"]) == [(2, 2, 2, 0.0)]
    assert distance(["aa"], ["bb cc"]) == [(1, 2, 0, 1.0)]
    assert distance(["aa aa bb"], ["bb dd"])[0][3] == distance(["bb dd"], ["aa aa bb"])[0][3]
    assert distance(["aa"], ["b"]) == []


def test_links_lose_the_punctuation_of_their_sentence(spark):
    posts = [("Twitter", 2, "see http://t.co/A?!). and http://t.co/A"), ("Twitter", 3, "http://t.co/A"), ("Reddit", 0, "(http://t.co/A)\thttps://x.y/b"),
             ("Reddit", 1, "http://t.co/a http://... HTTP://t.co/A"), ("Twitter", 1, "https://x.y/b\x01more http://..."), ("Reddit", None, "http://t.co/A")]
    found = {row.link: (row.lag_s, row.tweets, row.comments) for row in platforms.link_spread(_posts(spark, posts)).collect()}
    assert found == {"http://t.co/A": (-2 * 86400, 2, 1), "https://x.y/b": (-86400, 1, 1)}
