"""Turns a crawled corpus into training tokens, stage by stage.

Every stage reads what the one before it kept, as a Parquet table with the
columns of documents; the last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtrends.llm import byte_bpe, line_rules, line_spread, mixture, near_duplicates
from termtrends.llm.tables import documents
from termtrends.session import written


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops failing lines, and documents that fail or lose too much."""
    return line_rules.keep_clean(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops boilerplate lines that spread over many sites."""
    return line_spread.drop_wide_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and selects documents until sources have their target weights."""
    return mixture.take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return byte_bpe.encode_texts(docs, byte_bpe.rank_file_path()).select("doc_id", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixture", source_mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
