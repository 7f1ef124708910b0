"""Mixing sources to target weights by nested hash thresholds.

A source that needs more words than it has repeats all its documents a whole
number of times; what is still missing comes from the documents whose hash
lies below the source's threshold.  The threshold is read from a histogram of
words by source and hash bucket, and only the bucket on the boundary is
refined, so documents are never sorted.  A smaller budget selects a subset of
what a larger one selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtrends.llm.tables import documents, word_count
from termtrends.session import bounded_broadcast, written

BITS = 10
BUCKETS = 1 << BITS
# Source tables up to this many rows are broadcast; larger ones join by shuffle.
BROADCAST_SOURCES = 20_000


def with_slot(docs: DataFrame) -> DataFrame:
    """Adds ``size`` (words) and ``slot``, a uniform hash of 2 x BITS bits, to the rows of ``docs`` as ``row``."""
    return docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id", "text").bitwiseAND(BUCKETS * BUCKETS - 1).alias("slot"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Word target of every source: its weighted share of all words, at most ``max_repeats`` times its own words.

    Weights go to the sources in code-point order, null last, repeating.
    What capped sources leave over is shared among the others by weight until
    none is above its cap.  That ends at one level of words per unit of
    weight; ordered by cap per weight, it is the highest level that the
    remaining words allow.  Works on one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    used = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - used("cap")) / (F.sum("weight").over(everything) - used("weight"))
    return (per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
            .withColumn("cap", F.col("source_size") * max_repeats)
            .withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target")))


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For every source the whole number of repeats and the slot below which documents are taken once more."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("repeats", repeats.cast("long"))
               .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size")))
    coarse = sizes.groupBy("source", F.shiftright("slot", BITS).alias("bucket")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bucket")
    coarse = coarse.withColumn("upto", F.sum("words").over(running))
    rests = bounded_broadcast(targets.select(F.col("source").alias("rest_source"), "rest"), BROADCAST_SOURCES)
    edge = (coarse.join(rests, F.col("source").eqNullSafe(F.col("rest_source"))).where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
            .select("source", "bucket", (F.col("rest") - F.col("upto") + F.col("words")).alias("open")))

    edge = bounded_broadcast(edge.withColumnRenamed("source", "edge_source"), BROADCAST_SOURCES)
    fine = (sizes.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.shiftright("slot", BITS) == F.col("bucket")))
            .groupBy("source", "bucket", "open", F.col("slot").alias("fine")).agg(F.sum("size").alias("words")))
    running = Window.partitionBy("source").orderBy("fine")
    # A fine bucket is taken when more than half of it fits, which ends nearest to the budget.
    taken = F.sum("words").over(running) - F.col("words") / 2 <= F.col("open")
    cut = (fine.withColumn("taken", taken).groupBy("source")
           .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("fine") + 1)), F.min(F.col("bucket")) * BUCKETS).alias("threshold")))
    cut = cut.withColumnRenamed("source", "cut_source")
    return (targets.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select("source", "source_size", "target", "repeats", F.coalesce("threshold", F.lit(0)).alias("threshold")))


def mix_plan(docs: DataFrame) -> DataFrame:
    """``source_thresholds`` of documents with columns doc_id, text and source."""
    sizes = written(with_slot(docs.select("doc_id", "text", "source")).select("source", "size", "slot"), "mixture-sizes")
    return source_thresholds(sizes, written(source_targets(sizes), "mixture-targets"))


def with_copies(slotted: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds to rows with source and slot their plan and ``copies``, how often the mix takes each."""
    plan = bounded_broadcast(written(plan, "mixture-plan").withColumnRenamed("source", "plan_source"), BROADCAST_SOURCES)
    copies = F.col("repeats") + (F.col("slot") < F.col("threshold")).cast("long")
    return slotted.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("copies", copies)


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes.

    A null text has size 0; documents without a source form a source of their
    own.  Rows with the same id and text share their slot and are taken alike.
    An empty table gives an empty result.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    sizes = written(with_slot(docs).select("row.doc_id", "source", "size", "slot"), "mixture-sizes")
    targets = written(source_targets(sizes), "mixture-targets")
    return with_copies(sizes, source_thresholds(sizes, targets)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus in the columns of ``docs``: each document as many times as the mix takes it."""
    mixed = with_copies(with_slot(docs), mix_plan(docs)).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
