from pyspark.sql import functions as F

from termtrends.operators.terms import post_terms, total_word_count

CASES = [
    ("U.S., the U.S.", ["us", "us"], ["us", "us"]),
    ("go go  go", ["go", "go", "go"], ["go", "go", "go"]),
    ("one\ntwo", ["one\ntwo"], ["onetwo"]),
    ("th\ne cat", ["th\ne", "cat"], ["cat"]),
    ("\tcat dog\n", ["cat", "dog"], ["cat", "dog"]),
    ("wow! #Tag @bob", ["wow!", "#tag", "@bob"], ["wow!", "#tag", "@bob"]),
    ("😀 x é", ["😀"], ["😀"]),
    ("http://t.co/Ab 1,000.50", ["http://tco/ab", "100050"], ["http://tco/ab", "100050"]),
    ("[deleted]", ["[deleted]"], ["[deleted]"]),
    ("", [], []),
]


def _terms(spark, stop, text, strip):
    df = spark.createDataFrame([(0, text, "x")], "id long, text string, platform string")
    rows = post_terms(df, stop, keep=("id",), strip_newlines=strip).collect()
    return sorted(r["term"] for r in rows)


def test_tokenising_rules(spark, stop):
    for text, plain, stripped in CASES:
        assert _terms(spark, stop, text, False) == sorted(plain), text
        assert _terms(spark, stop, text, True) == sorted(stripped), text


def test_stop_terms_compare_exactly(spark):
    # 'The' and 'and ' are different entries from 'the' and 'and'.
    stop = spark.createDataFrame([("The",), ("and ",), ("",)], "term string")
    df = spark.createDataFrame([("the and The x", "p")], "text string, platform string")
    got = sorted(r["term"] for r in post_terms(df, stop).collect())
    assert got == ["and", "the", "the"]


def test_total_word_count(fixture_posts, stop):
    got = {r["platform"]: r["n"] for r in total_word_count(fixture_posts, stop).collect()}
    assert got == {"Twitter": 20, "Reddit": 12}


def test_terms_keep_repeats(spark, stop):
    df = spark.createDataFrame([("a b b", "p"), ("a b b", "p")], "text string, platform string")
    counts = post_terms(df, None).groupBy("term").count().where(F.col("term") == "b").first()
    assert counts is None  # one-character tokens are dropped
    df = spark.createDataFrame([("ab cd cd", "p"), ("ab cd cd", "p")], "text string, platform string")
    got = {r["term"]: r["count"] for r in post_terms(df, None).groupBy("term").count().collect()}
    assert got == {"ab": 2, "cd": 4}


def test_top_terms_beyond_group_limit_threshold(spark):
    # Made-up counts with ties: 3,000 terms over two groups, n from 0 to 39.
    rows = [("p" + str(i % 2), "t%04d" % i, (i * 7919) % 40) for i in range(3000)]
    counts = spark.createDataFrame(rows, "platform string, term string, n long")
    from termtrends.operators.terms import top_terms
    for k in (5, 1200):
        got = sorted((r["platform"], r["rank"], r["term"], r["n"]) for r in top_terms(counts, k=k).collect())
        want = []
        for p in ("p0", "p1"):
            ordered = sorted((r for r in rows if r[0] == p), key=lambda r: (-r[2], r[1]))[:k]
            want += [(p, i + 1, t, n) for i, (_, t, n) in enumerate(ordered)]
        assert got == sorted(want)
