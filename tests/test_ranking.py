from pyspark.sql import Window
from pyspark.sql import functions as F

from termtrends.operators.ranking import distributed_row_number


def test_matches_window_row_number(spark):
    # Skewed invented groups: group 0 holds most rows, many counts tie.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 13).alias("g"),
        (F.col("id") % 17).alias("n"), F.col("id").cast("string").alias("term"))
    order = [F.col("n").desc(), F.col("term").asc()]
    got = distributed_row_number(df.repartition(7), ("g",), order, "rank", slices=9)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    a = sorted(tuple(r) for r in got.select("g", "term", "rank").collect())
    b = sorted(tuple(r) for r in want.select("g", "term", "rank").collect())
    assert a == b
