"""Reply threads and the author reply graph as iterative DataFrame jobs.

Every iteration ends with a reliable ``checkpoint()`` into the shared
checkpoint folder, so lineage stays short and a lost executor only costs
the current iteration.  Iterations stop on a data-driven condition; the
driver receives only one count (or one sum) per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtrends.functions.text import DELETED_MARKER
from termtrends.operators.components import connected_components
from termtrends.session import shared_dir, written


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def thread_depth(current_comments: DataFrame) -> DataFrame:
    """Root and depth of every comment by pointer jumping (path doubling).

    Each comment points at its parent when the parent is in the input.
    Every round replaces a pointer by the pointer of its target and adds the
    distances, so a chain of length L resolves in about log2(L) rounds.
    Comments whose pointer has reached a root are final.  A chain without a
    root (a cycle, or a path into one) never becomes final; the number of
    unresolved comments then stops falling, which ends the loop, and those
    comments get null root and depth.
    """
    nodes = current_comments.select(F.col("comment_id").alias("id"), "parent_id").where(F.col("id").isNotNull())
    ids = nodes.select(F.col("id").alias("pid"))
    linked = nodes.join(ids, nodes["parent_id"] == ids["pid"], "left")
    state = linked.select(
        "id",
        F.coalesce("pid", "id").alias("ptr"),
        F.when(F.col("pid").isNotNull(), 1).otherwise(0).alias("dist"),
        F.col("pid").isNull().alias("done"))
    state = _checkpoint(state)
    open_count = state.where(~F.col("done")).count()
    while open_count:
        active = state.where(~F.col("done"))
        target = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"),
                              F.col("dist").alias("dist2"), F.col("done").alias("done2"))
        stepped = active.join(target, on="ptr").select(
            "id", F.col("ptr2").alias("ptr"), (F.col("dist") + F.col("dist2")).alias("dist"),
            F.col("done2").alias("done"))
        state = _checkpoint(state.where(F.col("done")).unionByName(stepped))
        new_open = state.where(~F.col("done")).count()
        if new_open == open_count:
            break
        open_count = new_open
    return state.select(F.col("id").alias("comment_id"),
                        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
                        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))


def thread_sizes(current_comments: DataFrame, depths: DataFrame) -> DataFrame:
    """Per thread root: comments, deepest level, distinct authors, root forum."""
    members = depths.where(F.col("root_id").isNotNull()).join(
        current_comments.select("comment_id", "author"), on="comment_id")
    author = F.when(F.col("author") != F.lit(DELETED_MARKER), F.col("author"))
    sizes = members.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("comments"), F.max("depth").cast("int").alias("max_depth"),
        F.countDistinct(author).alias("authors"))
    roots = current_comments.select(F.col("comment_id").alias("root_id"), "forum")
    return sizes.join(roots, on="root_id", how="left").select(
        "root_id", "forum", "comments", "max_depth", "authors")


def reply_edges(current_comments: DataFrame) -> DataFrame:
    """(src, dst, w): comments of author src replying to comments of dst."""
    c = current_comments.select("comment_id", "parent_id", "author")
    parents = current_comments.select(F.col("comment_id").alias("pid"), F.col("author").alias("dst"))
    pairs = c.join(parents, c["parent_id"] == parents["pid"]).select(F.col("author").alias("src"), "dst")
    valid = (F.col("src") != F.lit(DELETED_MARKER)) & (F.col("dst") != F.lit(DELETED_MARKER)) \
        & (F.col("src") != F.col("dst"))
    return pairs.where(valid).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def comment_authors(current_comments: DataFrame) -> DataFrame:
    return current_comments.select("author").where(
        F.col("author").isNotNull() & (F.col("author") != F.lit(DELETED_MARKER))).distinct()


def reply_reciprocity(current_comments: DataFrame) -> DataFrame:
    """Per author who replies to others: partners, partners who replied back, share.

    A partner is an author this author replied to (``[deleted]`` and
    self-replies left out).  Each edge is matched with its reverse by an
    equi-join on the author pair, so a prolific author's edges spread over
    many tasks; the per-author counts are then two-phase aggregates.
    """
    edges = reply_edges(current_comments).select("src", "dst")
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    matched = edges.join(back, on=["src", "dst"], how="left")
    return matched.groupBy(F.col("src").alias("author")).agg(
        F.count(F.lit(1)).alias("partners"),
        F.count("back").alias("mutual"),
        (F.count("back") / F.count(F.lit(1))).alias("share"))


def reply_components(current_comments: DataFrame) -> DataFrame:
    """Communities of authors linked by replies, in either direction.

    The component name is the smallest author in it; an author without
    replies is a component of its own.
    """
    alone = comment_authors(current_comments).select(F.col("author").alias("src"), F.col("author").alias("dst"))
    labels = connected_components(written(reply_edges(current_comments).select("src", "dst").union(alone), "reply-links"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("author"), "component", "size")


def reply_pagerank(current_comments: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                   max_iterations: int = 400, batch: int = 8) -> DataFrame:
    """Weighted PageRank over the author reply graph (scores sum to 1).

    Each author passes ``damping`` of its score along out-edges in
    proportion to weight; authors without out-edges spread it over all
    authors; every author also receives ``(1 - damping) / N``.

    With uniform teleport and uniform spreading of dangling mass, the
    stationary vector is proportional to the fixed point of
    ``y = (1 - damping) / N + damping * P'y`` in which dangling authors pass
    nothing on.  That iteration needs no per-round scalar from the driver, so
    ``batch`` rounds run as one plan between reliable checkpoints, and the
    result is ``y`` divided by its sum.  Edges (plus one zero-weight self
    edge per author, so every author appears in each round's aggregate) are
    hash-partitioned by source once; scores stay partitioned by author, so a
    round shuffles only the summed contributions by destination.  Iteration
    stops when the bound on the normalised L1 error,
    ``2 * damping / (1 - damping) * delta / sum(y)``, falls below ``tol``.
    """
    spark = current_comments.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = reply_edges(current_comments)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    authors = _checkpoint(comment_authors(current_comments).select(F.col("author").alias("v")))
    n = authors.count()
    if n == 0:
        return authors.select(F.col("v").alias("author"), F.lit(0.0).alias("score"))
    weighted = edges.join(out_w, on="src").select(
        "src", "dst", (F.col("w") / F.col("out")).alias("p"), F.lit(False).alias("own"))
    selfs = authors.select(F.col("v").alias("src"), F.col("v").alias("dst"), F.lit(0.0).alias("p"),
                           F.lit(True).alias("own"))
    links = _checkpoint(weighted.unionByName(selfs).repartition(parts, "src"))
    teleport = (1.0 - damping) / n
    ys = _checkpoint(authors.select("v", F.lit(1.0 / n).alias("y")).repartition(parts, "v"))

    def step(scores: DataFrame) -> DataFrame:
        # The self edge carries the author's previous score, so the change
        # needs no second join.
        return links.join(scores.select(F.col("v").alias("src"), "y"), on="src") \
            .groupBy(F.col("dst").alias("v")) \
            .agg((F.lit(teleport) + F.lit(damping) * F.sum(F.col("p") * F.col("y"))).alias("y"),
                 F.max(F.when(F.col("own"), F.col("y"))).alias("old"))

    done = 0
    while done < max_iterations:
        rounds = min(batch, max_iterations - done)
        last = ys
        for _ in range(rounds):
            last = step(last)
        last = _checkpoint(last)
        done += rounds
        row = last.agg(F.sum(F.abs(F.col("y") - F.col("old"))).alias("delta"),
                       F.sum("y").alias("total")).first()
        ys = last.select("v", "y")
        if 2.0 * damping / (1.0 - damping) * row["delta"] / row["total"] < tol:
            break
    total = row["total"]
    return ys.select(F.col("v").alias("author"), (F.col("y") / F.lit(total)).cast("double").alias("score"))


def _thread_sql() -> str:
    from termtrends.sources.captures import LATEST_COMMENTS_SQL
    return f"""
WITH RECURSIVE c AS ({LATEST_COMMENTS_SQL}),
walk(comment_id, root_id, depth) AS (
  SELECT comment_id, comment_id, 0 FROM c
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT comment_id FROM c)
  UNION ALL
  SELECT c.comment_id, walk.root_id, walk.depth + 1 FROM c JOIN walk ON c.parent_id = walk.comment_id),
depths AS (SELECT c.comment_id, w.root_id, CAST(w.depth AS INTEGER) AS depth
           FROM c LEFT JOIN walk w ON w.comment_id = c.comment_id)"""


# DuckDB SQL for thread roots and depths (a walk down from the roots) and thread sizes.
THREAD_DEPTH_SQL = _thread_sql() + "\nSELECT * FROM depths"
THREAD_SIZES_SQL = _thread_sql() + """
SELECT d.root_id, r.forum, count(*) AS comments, max(d.depth) AS max_depth,
       count(DISTINCT CASE WHEN m.author <> '[deleted]' THEN m.author END) AS authors
FROM depths d JOIN c m ON m.comment_id = d.comment_id LEFT JOIN c r ON r.comment_id = d.root_id
WHERE d.root_id IS NOT NULL GROUP BY d.root_id, r.forum"""


def _reply_edges_sql() -> str:
    from termtrends.sources.captures import LATEST_COMMENTS_SQL
    return f"""
WITH c AS ({LATEST_COMMENTS_SQL}),
edges AS (SELECT DISTINCT a.author AS src, p.author AS dst FROM c a JOIN c p ON a.parent_id = p.comment_id
          WHERE a.author <> '[deleted]' AND p.author <> '[deleted]' AND a.author <> p.author)"""


# DuckDB SQL for each replying author's partners and the share who replied back.
REPLY_RECIPROCITY_SQL = _reply_edges_sql() + """
SELECT e.src AS author, count(*) AS partners, count(r.src) AS mutual, count(r.src) / count(*) AS share
FROM edges e LEFT JOIN edges r ON r.src = e.dst AND r.dst = e.src GROUP BY e.src"""
