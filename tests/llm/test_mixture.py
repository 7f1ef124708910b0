import re

from pyspark.sql import functions as F

from termtrends.llm.mixture import mix_plan, mixture_job, source_targets, take_mix


def shared_targets(sizes, weights=(1, 2, 3)):
    """Shares words by weight, stops sources at three times their size and shares the excess until none is above."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
    capped = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in sizes if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / free for s in sizes}
        above = {s for s in sizes if target[s] > 3 * sizes[s] + 1e-9}
        if not above:
            return target
        capped |= above


def test_excess_of_small_sources_is_shared_again(spark):
    sizes = {"a": 1000, "b": 10, "c": 40, "d": 500, "e": 3, "f": 700}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    want = shared_targets(sizes)
    assert len(found) == 6 and all(abs(row["target"] - want[row["source"]]) < 1e-6 for row in found)


def test_mix_comes_near_its_targets(spark, tables_dir):
    rows = mixture_job(spark, tables_dir)
    largest = rows.agg(F.max("size")).first()[0]
    for row in rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row["taken"] - row["target"]) <= largest
    assert rows.where("taken > 3 * size").isEmpty()
    assert rows.exceptAll(mixture_job(spark, tables_dir)).isEmpty()


def test_odd_rows(odd_docs, no_docs):
    size = {row["source"]: row["source_size"] for row in mix_plan(odd_docs).collect()}
    assert set(size) == {None, "a", "b", "c"} and size["a"] == 0
    assert size["b"] == sum(len(re.findall(r"\S+", row["text"])) for row in odd_docs.where("source = 'b'").collect())
    assert take_mix(odd_docs).columns == odd_docs.columns
    assert take_mix(no_docs).count() == 0
