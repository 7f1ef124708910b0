"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) from undirected links.

    ``links`` has two columns of one orderable type; self links keep a node
    that has no other.  Every round ties the larger neighbours of each node
    to the smallest one around it, then the smaller neighbours likewise, so
    whole groups merge at once and a chain of n nodes takes about log n
    rounds.  Each round is written and read back, which keeps plans short, and
    rounds end when the links no longer change.  Smallest neighbours come from
    aggregates and joins, so a node with very many links is never one group.
    """
    left, right = links.columns
    nodes = links.select(F.col(left).alias("node")).union(links.select(right)).where("node is not null").distinct()
    links = links.select(F.greatest(left, right).alias("big"), F.least(left, right).alias("small")) \
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("big") != F.col("small"))).distinct()
    links, before = written(links, "component-links"), None
    while before != (before := _fingerprint(links)):
        links = written(_tie_smaller(_tie_larger(links)), "component-links")
    return nodes.join(links.withColumnRenamed("big", "node"), "node", "left").select(
        "node", F.coalesce("small", "node").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first())


def _tie_larger(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = links.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("least"))
    # Links whose smaller end is itself tied to something smaller move there.
    return links.join(smallest, links["small"] == smallest["node"], "left").select(
        "big", F.coalesce("least", "small").alias("small")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("least"))
    tied = links.join(smallest, links["big"] == smallest["node"]).select(F.col("small").alias("big"), F.col("least").alias("small"))
    return tied.where(F.col("big") != F.col("small")).union(smallest.select("node", "least")).distinct()
