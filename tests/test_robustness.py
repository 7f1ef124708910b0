import pytest
from oracle import compare

from folders import tables
from pyspark.sql import functions as F
from termtrends.functions.text import whole_number
from termtrends.functions.time import comment_event_time, tweet_event_time
from termtrends.operators import forums, graph, terms
from termtrends.plans import jobs
from termtrends.session import fresh_dir


def test_unreadable_numbers_and_times_are_null(spark):
    values = spark.createDataFrame([("7\n",), ("13268808000000000",), ("1326880800\n",), ("9" * 40,), ("2012-01-18T10:00:00Z\n",)], "v string")
    for parse in (comment_event_time, tweet_event_time):
        assert values.where(parse("v").isNotNull()).isEmpty()
    assert [row[0] for row in values.select(whole_number("v")).collect()] == [None, 13268808000000000, None, None, None]


def test_a_long_reply_chain_is_one_community(spark):
    n = 2000
    comments = spark.range(n).select(F.col("id").alias("comment_id"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_id"),
                                     F.format_string("author%05d", (F.col("id") * 7) % n).alias("author"))
    found = graph.reply_components(comments)
    assert found.select("component", "size").distinct().collect() == [("author00000", n)]
    assert found.count() == n


@pytest.mark.parametrize("job", [jobs.author_activity_job, jobs.thread_reply_lag_job, jobs.approx_popular_share_job])
def test_jobs_without_text_do_not_read_it(spark, job):
    plan = job(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "comment_id" in plan and "body" not in plan.split("Relation")[0]


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    counts = spark.range(5000).select(F.lit("x").alias("platform"), F.concat(F.lit("t"), F.col("id")).alias("term"), (F.col("id") % 7).alias("n"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = {row["term"]: row["rank"] for row in terms.term_ranks(counts).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    order = sorted((-(i % 7), f"t{i}") for i in range(5000))
    assert ranks == {term: rank for rank, (_, term) in enumerate(order, 1)}


def test_hashtag_bursts_are_the_bursts_of_hashtags(spark):
    ok, message = compare(jobs.hashtag_bursts_job(spark, tables("sf0.01")), tables("sf0.01"), forums.HASHTAG_BURSTS_SQL)
    assert ok, message


def test_merging_into_the_current_table_and_resuming_a_stream(spark):
    small, large = tables("sf0.001"), tables("sf0.01")
    first, second = fresh_dir(spark, "current"), fresh_dir(spark, "current")
    jobs.latest_tweets_job(spark, small, new_path=first)
    merged = jobs.latest_tweets_job(spark, large, current_path=first, new_path=second)
    ids = spark.read.parquet(f"{small}/tweet_dump.parquet").select("tweet_id").union(
        spark.read.parquet(f"{large}/tweet_dump.parquet").select("tweet_id")).distinct()
    assert merged.count() == ids.count()
    run = fresh_dir(spark, "stream")
    once = jobs.stream_ingest_tweets_job(spark, small, run_dir=run).collect()
    assert sorted(map(str, jobs.stream_ingest_tweets_job(spark, small, run_dir=run).collect())) == sorted(map(str, once))


def test_a_second_report_replaces_the_first(spark):
    out = fresh_dir(spark, "report")
    rows = [sorted(map(tuple, jobs.analysis_report_job(spark, tables("sf0.001"), out).collect())) for _ in range(2)]
    assert rows[0] == rows[1]
    posts = spark.read.parquet(f"{out}/popular_post_count").first()[0]
    assert posts == jobs.popular_post_count_job(spark, tables("sf0.001")).first()[0] > 0
