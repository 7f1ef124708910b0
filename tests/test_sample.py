from collections import Counter

from termtrends.operators.filters import sample_exact


def test_exact_size_and_stability(spark):
    df = spark.range(0, 5000).selectExpr("id", "cast(id % 7 as string) AS text")
    a = sample_exact(df, n=300, seed=4372)
    b = sample_exact(df.repartition(13), n=300, seed=4372)
    ra, rb = sorted(r["id"] for r in a.collect()), sorted(r["id"] for r in b.collect())
    assert len(ra) == 300 and ra == rb
    c = sorted(r["id"] for r in sample_exact(df, n=300, seed=1).collect())
    assert c != ra


def test_repeats_and_whole_input(spark):
    rows = [("a",)] * 5 + [("b",)] * 3 + [(None,)]
    df = spark.createDataFrame(rows, "text string")
    got = Counter(r["text"] for r in sample_exact(df, n=4, seed=7).collect())
    assert sum(got.values()) == 4
    assert all(got[k] <= Counter(r[0] for r in rows)[k] for k in got)
    assert sample_exact(df, n=100).count() == 9
