"""Removing boilerplate lines that spread across many sites.

Every line is hashed, and one HyperLogLog sketch of the sites it occurs on is
merged per hash by a grouped aggregate.  Sketches decide clear cases; lines
whose estimate lies near the threshold get an exact count of their sites.
Boilerplate is removed from every document but the first that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.llm.tables import SPACE_CHARS, documents, rows_where, with_text
from termtrends.session import written

# 2^12 sketch registers: a standard error of 1.6 %.
SKETCH_BITS = 12
NEAR = 0.08


def line_occurrences(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: hashes of the line, its site, document and position.

    Two hashes of different kinds name a line.  Its document is named by a
    hash of id and text, so rows may share an id or have none.
    """
    lines = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", F.coalesce("source", F.lit("")).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    line = F.btrim("line", F.lit(SPACE_CHARS))
    return lines.where(line != "").select(
        F.xxhash64(line).alias("h"), F.crc32(line.cast("binary")).alias("c"), "site", "doc_id", "doc", "pos")


def wide_lines(occurrences: DataFrame, min_sites: int = 10) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites: their hashes, first place and number of sites."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc", "pos"))
    sketched = (occurrences.groupBy("h", "c").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), first.alias("first"))
                .select("h", "c", "first.doc", "first.pos", F.hll_sketch_estimate("sketch").alias("sites"))
                .where(F.col("sites") >= int(min_sites * (1 - NEAR))))
    sketched = written(sketched, "line-sites")
    clear = sketched.where(F.col("sites") > min_sites * (1 + NEAR) + 1)
    near = sketched.where(F.col("sites") <= min_sites * (1 + NEAR) + 1).drop("sites")
    exact = (occurrences.join(near.select("h", "c"), ["h", "c"], "left_semi").select("h", "c", "site").distinct()
             .groupBy("h", "c").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites))
    return clear.unionByName(near.join(exact, ["h", "c"]))


def without_wide_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``clean_text``, ``n_lines`` and ``n_removed``.

    A line on ``min_sites`` or more sites stays only in the document with the
    smallest id that holds it, where it stands first.  A null text stays null;
    a document made up of boilerplate keeps an empty text.  Rows with the same
    id and text are one document.
    """
    occurrences = written(line_occurrences(docs.select("doc_id", "text", "source")), "line-places")
    wide = wide_lines(occurrences, min_sites).select("h", "c", F.col("doc").alias("first_doc"), F.col("pos").alias("first_pos"))
    removed = (occurrences.join(wide, ["h", "c"]).where((F.col("doc") != F.col("first_doc")) | (F.col("pos") != F.col("first_pos")))
               .groupBy("doc").agg(F.collect_set("pos").alias("removed")))
    lined = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"), F.split("text", "\n").alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    return lined.join(removed, "doc", "left").select(
        "row", F.size("lines").alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("row.text"))
         .otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")).alias("clean_text"))


def line_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that spread over ten or more sites."""
    return without_wide_lines(documents(spark, tables_dir).select("doc_id", "text", "source")).select(
        "row.doc_id", F.col("clean_text").alias("text"), "n_lines", "n_removed")


def drop_wide_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without boilerplate lines, and without the documents that held nothing else."""
    holds_text = (F.col("n_removed") == 0) | (F.btrim("clean_text", F.lit(SPACE_CHARS)) != "")
    return rows_where(without_wide_lines(docs), holds_text, **with_text(docs.columns, "clean_text"))
