"""Forums related by their commenters: an exact set-similarity join.

Every author contributes one pair for any two of their forums.  An author in
very many forums would make one task build a quadratic number of pairs, so the
forums of such an author are dealt into parts and each part is paired with all
of them in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtrends.functions.text import DELETED_MARKER
from termtrends.session import written
from termtrends.sources.captures import LATEST_COMMENTS_SQL

# Forums of one author that one task pairs with all forums of that author.
FORUMS_PER_PART = 1000


def shared_commenters(members: DataFrame, forums_per_part: int = FORUMS_PER_PART) -> DataFrame:
    """forum, other_forum (greater than forum) and shared, the authors that both have.

    ``members`` holds each forum and author once.
    """
    parts = members.groupBy("author").agg(F.ceil(F.count("*") / forums_per_part).cast("int").alias("parts"))
    dealt = members.join(parts, "author")
    left = dealt.select("author", "forum", F.pmod(F.xxhash64("forum"), "parts").cast("int").alias("part"))
    right = dealt.select("author", F.col("forum").alias("other_forum"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return left.join(right, ["author", "part"]).where("forum < other_forum").groupBy("forum", "other_forum").agg(F.count("*").alias("shared"))


def forum_overlap(current_comments: DataFrame, k: int = 10, forums_per_part: int = FORUMS_PER_PART) -> DataFrame:
    """For each forum the ``k`` others whose commenters overlap most with its own.

    ``jaccard`` is the number of shared commenters divided by the number of
    commenters of either forum.  Forums that share no commenter have no row.
    Comments without an author or a forum, or by a deleted author, don't count.
    """
    members = current_comments.where(F.col("forum").isNotNull() & (F.col("author") != DELETED_MARKER)).select("forum", "author").distinct()
    members = written(members, "forum-members")
    pairs = shared_commenters(members, forums_per_part)
    sizes = members.groupBy("forum").agg(F.count("*").alias("size"))
    sized = pairs.join(sizes, "forum").join(sizes.select(F.col("forum").alias("other_forum"), F.col("size").alias("other_size")), "other_forum")
    jaccard = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    sides = F.explode(F.array(F.struct("forum", "other_forum"), F.struct(F.col("other_forum").alias("forum"), F.col("forum").alias("other_forum"))))
    both = sized.select(sides.alias("side"), "shared", jaccard.alias("jaccard")).select("side.*", "shared", "jaccard")
    best = Window.partitionBy("forum").orderBy(F.desc("jaccard"), "other_forum")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("forum", "rank", "other_forum", "shared", "jaccard")


# DuckDB SQL for the ten nearest forums of each.
FORUM_OVERLAP_SQL = f"""
WITH members AS (SELECT DISTINCT forum, author FROM ({LATEST_COMMENTS_SQL}) c WHERE author <> '[deleted]' AND forum IS NOT NULL),
sizes AS (SELECT forum, count(*) AS size FROM members GROUP BY forum),
pairs AS (SELECT a.forum, b.forum AS other_forum, count(*) AS shared FROM members a JOIN members b ON a.author = b.author AND a.forum <> b.forum
          GROUP BY ALL),
scored AS (SELECT p.*, shared / (s.size + o.size - shared) AS jaccard
           FROM pairs p JOIN sizes s ON s.forum = p.forum JOIN sizes o ON o.forum = p.other_forum)
SELECT forum, CAST(rank AS INTEGER) AS rank, other_forum, shared, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY forum ORDER BY jaccard DESC, other_forum) AS rank FROM scored) r WHERE rank <= 10"""
