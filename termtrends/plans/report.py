"""The whole analysis job: raw dumps to one written folder per analysis."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession

from termtrends.operators import compare
from termtrends.plans import analyses
from termtrends.sources import dumps


def analysis_report(spark: SparkSession, tweet_dump: DataFrame, comment_dump: DataFrame,
                    stop_terms: DataFrame, out_dir: str, keyword: str, probe: str,
                    parallel: int = 4) -> DataFrame:
    """Build the posts table, run every analysis on it, write each result.

    Results go to ``out_dir/<analysis>`` and replace what a previous run
    wrote there; ``popular_post_count`` holds the number of posts behind the
    popular terms.  Returns one row per analysis with the rows written.  The
    posts table is written once (partitioned by platform) and every analysis
    reads it, so the dumps are scanned a single time.  Up to ``parallel``
    analyses run at once.
    """
    posts_path = os.path.join(out_dir, "posts")
    dumps.write_posts(dumps.build_posts(tweet_dump, comment_dump), posts_path)
    posts = dumps.read_posts(spark, posts_path)
    popular_count = Observation("popular_posts")
    cooc = compare.cooccurring_terms(posts, stop_terms, keyword, probe)
    results = {
        "popular_terms": analyses.popular_terms(posts, stop_terms, observation=popular_count),
        "year_trends": analyses.year_trends(posts, stop_terms),
        "epoch_trends": analyses.epoch_trends(posts, stop_terms),
        "keyword_terms": compare.keyword_terms(posts, stop_terms, keyword),
        "cooccurring_terms": cooc,
        "cooccurrence_table": compare.cooccurrence_table(cooc),
        "unique_terms": compare.unique_terms(posts, stop_terms, keyword),
        "length_comparison": compare.length_comparison(spark, compare.length_histogram(posts)),
    }

    def write(name: str) -> tuple[str, int]:
        path = os.path.join(out_dir, name)
        results[name].write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    # The analyses are independent jobs over the same table; submitting them
    # from a few threads lets the scheduler fill the slots that one job's
    # narrow stages leave idle.
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(write, results))
    spark.createDataFrame([(popular_count.get["posts"],)], "posts bigint").write.mode("overwrite").parquet(
        os.path.join(out_dir, "popular_post_count"))
    return spark.createDataFrame(written, "analysis string, rows bigint")


def _analysis_report_sql() -> str:
    from termtrends.operators.compare import (COOCCURRENCE_TABLE_SQL, COOCCURRING_TERMS_SQL, KEYWORD_TERMS_SQL,
                                              LENGTH_COMPARISON_SQL, UNIQUE_TERMS_SQL)
    from termtrends.plans.analyses import EPOCH_TRENDS_SQL, POPULAR_TERMS_SQL, YEAR_TRENDS_SQL
    parts = [("popular_terms", POPULAR_TERMS_SQL), ("year_trends", YEAR_TRENDS_SQL),
             ("epoch_trends", EPOCH_TRENDS_SQL), ("keyword_terms", KEYWORD_TERMS_SQL),
             ("cooccurring_terms", COOCCURRING_TERMS_SQL), ("cooccurrence_table", COOCCURRENCE_TABLE_SQL),
             ("unique_terms", UNIQUE_TERMS_SQL), ("length_comparison", LENGTH_COMPARISON_SQL)]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS analysis, count(*) AS rows FROM ({sql}) r{i}"
                                for i, (name, sql) in enumerate(parts))


# DuckDB SQL for the rows each analysis of the report writes.
ANALYSIS_REPORT_SQL = _analysis_report_sql()
