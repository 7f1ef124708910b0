"""Row numbers over a total order without sending a group to one task.

A window ``row_number()`` partitioned by a group sorts the whole group in a
single task; for a platform's full vocabulary that is one task for most of
the data.  Here the rows are range-partitioned on (group, order) instead, so
every task holds one contiguous slice of the global order.  Each row gets
its number inside the slice, and each slice adds the number of rows of the
same group in earlier slices; that offset table has one row per slice and
group, small enough for adaptive execution to broadcast it at run time.
The slices are written once and read by both branches, so both see the same
numbers whatever Spark plans for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrends.session import written


def distributed_row_number(df: DataFrame, by: tuple[str, ...], order: list[Column], name: str = "rank",
                           slices: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, 3, ... per ``by`` group in ``order``.

    ``order`` must be a total order within a group (ties give arbitrary but
    still gap-free numbers).  After the range shuffle each slice is sorted,
    so ``monotonically_increasing_id`` is consecutive along the order inside
    a slice; a row's number is its id minus the first id of its (slice,
    group), plus the rows of its group in earlier slices.  Apart from the
    range shuffle only the small per-slice count table is shuffled.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    parted = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys) \
        .withColumn("_slice", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    parted = written(parted, "ranked-slices")
    counts = parted.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_c"), F.min("_id").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *by, "_first",
                            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))
    joined = parted.join(offsets, on=["_slice", *by])
    number = F.col("_offset") + (F.col("_id") - F.col("_first")) + F.lit(1)
    return joined.withColumn(name, number.cast("bigint")).drop("_slice", "_id", "_first", "_offset")
