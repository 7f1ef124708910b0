from termtrends.operators import compare

# Invented posts of chosen lengths; the emoji counts two UTF-16 units.
TWEETS = [2, 3, 138, 140, 141, 143]
COMMENTS = [3, 7, 143, 502, 503]


def _posts(spark):
    rows = [("x" * n, "Twitter") for n in TWEETS] + [("x" * n, "Reddit") for n in COMMENTS]
    rows += [("[deleted]", "Reddit"), ("😀😀", "Reddit")]
    return spark.createDataFrame(rows, "text string, platform string")


def test_length_histogram(spark):
    hist = compare.length_histogram(_posts(spark))
    got = {(r["platform"], r["length_bucket"]): r["n"] for r in hist.collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "Twitter"} == {0: 1, 5: 1, 140: 2, 145: 0}
    assert {k[1]: v for k, v in got.items() if k[0] == "Reddit"} == {5: 3, 145: 1, 500: 1, 505: 1}


def test_length_comparison(spark):
    table = compare.length_comparison(spark, compare.length_histogram(_posts(spark)))
    got = [(r["length_bucket"], r["reddit"], r["twitter"]) for r in table.orderBy("length_bucket").collect()]
    assert len(got) == 100
    assert [g for g in got if g[1] or g[2]] == [(5, 3, 1), (140, 0, 2), (145, 1, 0), (500, 1, 0)]


def test_length_stats(spark):
    stats = {r["platform"]: r for r in compare.length_stats(_posts(spark)).collect()}
    tw = stats["Twitter"]
    assert (tw["posts"], tw["median_length"], tw["p90_length"], tw["max_length"]) == (6, 138, 143, 143)
    assert abs(tw["mean_length"] - sum(TWEETS) / 6) < 1e-9
    rd = stats["Reddit"]
    assert (rd["posts"], rd["median_length"], rd["max_length"]) == (6, 7, 503)
