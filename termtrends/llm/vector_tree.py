"""Nearest vectors by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; then every vector is filed under a
leaf.  A query goes down the tree best bin first: a priority queue holds the
branches seen so far, ordered by the largest inner product that a branch can
hold, and gives the leaves in the order to visit.  On sample queries with
exactly known answers the number of visited leaves is widened until the
wanted recall is reached; every query then visits that many.  Leaves are
searched in blocks of bounded size, so a very full leaf is many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtrends.operators.filters import sample_exact
from termtrends.session import read_table, ship_by_value, written

NEAREST = 20
# Bounds on what the driver receives: vectors to fit the tree on, and queries to measure recall with.
SAMPLE, TRIALS = 20_000, 200
BRANCHES, LEAF_SAMPLE = 8, 100
RECALL = 0.98
BLOCK = 20_000


class Tree:
    """Nodes of a k-means tree: centre, radius and children; leaves are numbered."""

    def __init__(self, centres: np.ndarray, radii: np.ndarray, children: list[list[int]], leaf: np.ndarray):
        self.centres, self.radii, self.children, self.leaf = centres, radii, children, leaf

    @classmethod
    def fit(cls, vectors: np.ndarray) -> Tree:
        rng, nodes, leaves = np.random.default_rng(0), [], 0

        def grow(rows: np.ndarray) -> int:
            nonlocal leaves
            centre = rows.mean(axis=0)
            at = len(nodes)
            nodes.append([centre, np.quantile(np.linalg.norm(rows - centre, axis=1), 0.9), [], -1])
            groups = _k_means(rows, rng) if len(rows) > LEAF_SAMPLE else np.zeros(len(rows), int)
            found = np.unique(groups)
            if len(found) > 1:
                nodes[at][2] = [grow(rows[groups == g]) for g in found]
            else:
                nodes[at][3], leaves = leaves, leaves + 1
            return at

        grow(vectors)
        return cls(np.stack([x[0] for x in nodes]), np.array([x[1] for x in nodes]), [x[2] for x in nodes], np.array([x[3] for x in nodes]))

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector: the nearest centre at each level."""
        at = np.zeros(len(vectors), int)
        for node, children in enumerate(self.children):
            rows = np.flatnonzero(at == node) if children else []
            if len(rows):
                centres = self.centres[children]
                away = (centres ** 2).sum(axis=1) - 2 * vectors[rows] @ centres.T
                at[rows] = np.array(children)[away.argmin(axis=1)]
        return self.leaf[at]

    def visit(self, query: np.ndarray, most: int | None = None) -> list[int]:
        """Leaves in best-bin-first order, all of them or the first ``most``."""
        bound = -(self.centres @ query + np.linalg.norm(query) * self.radii)
        queue, order = [(bound[0], 0)], []
        while queue and len(order) != most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                order.append(int(self.leaf[node]))
            for child in self.children[node]:
                heapq.heappush(queue, (bound[child], child))
        return order


def _k_means(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
    for _ in range(10):
        groups = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        centres = np.stack([rows[groups == g].mean(axis=0) if (groups == g).any() else centres[g] for g in range(BRANCHES)])
    return groups


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of a block for every query, by exact inner product, ties to the smaller id.

    Equal vectors are compared once.  Products of whole blocks only preselect;
    scores are added up dimension by dimension, the same way everywhere.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    starts = np.searchsorted(group.ravel()[by_group], np.arange(len(distinct) + 1))
    out = []
    for first in range(0, len(queries), 256):
        some = queries[first:first + 256]
        rough = some @ distinct.T
        # One more than k distinct vectors, as a query's own row drops out.
        n = min(k + 1, len(distinct))
        least = np.partition(rough, len(distinct) - n, axis=1)[:, len(distinct) - n]
        slack = 1e-12 * np.linalg.norm(some, axis=1) * np.linalg.norm(distinct, axis=1).max()
        row, column = np.nonzero(rough >= (least - slack)[:, None])
        score = np.zeros(len(row))
        for d in range(queries.shape[1]):
            score += some[row, d] * distinct[column, d]
        n_ids = np.minimum(starts[column + 1] - starts[column], k + 1)
        nth = np.arange(n_ids.sum()) - np.repeat(np.cumsum(n_ids) - n_ids, n_ids)
        found = pd.DataFrame({"query_id": query_ids[first:first + 256][np.repeat(row, n_ids)],
                              "vec_id": ids[by_group[np.repeat(starts[column], n_ids) + nth]], "score": np.repeat(score, n_ids)})
        found = found[found.query_id != found.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        out.append(found.groupby("query_id").head(k))
    return pd.concat(out)


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector (double) of rows that can take part.

    Leaves out null, empty and zero vectors and those with null or non-finite
    components.  Shorter vectors are extended by zeros, which changes no product.
    """
    vector = F.col("embedding").cast("array<double>")
    good = table.where("vec_id is not null").select("vec_id", vector.alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0))
    size = good.agg(F.max(F.size("vector"))).first()[0] or 0
    return good.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, (pa.Array, pa.ChunkedArray)) else column.to_numpy())


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def calibrated_visits(vectors: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """How many leaves queries must visit for the wanted recall, from trial queries compared with every vector."""
    trial = sample_exact(queries, TRIALS, key_columns=["vec_id"]).toArrow()
    ids, matrix = trial["vec_id"].to_numpy(), _matrix(trial["vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                block = _matrix(batch["vector"])
                found = nearest_in_block(ids, matrix, batch["vec_id"].to_numpy(), block, k)
                leaf = dict(zip(batch["vec_id"].to_pylist(), tree.file(block).tolist()))
                yield pa.RecordBatch.from_pandas(found.assign(leaf=found.vec_id.map(leaf)), preserve_index=False)

    truth = _top(vectors.mapInArrow(run, "query_id long, vec_id long, score double, leaf long"), k).toPandas()
    turns = {query: {leaf: turn for turn, leaf in enumerate(tree.visit(vector), 1)} for query, vector in zip(ids.tolist(), matrix)}
    needed = np.array([turns[query][leaf] for query, leaf in zip(truth.query_id, truth.leaf)])
    visits = 1
    while (needed <= visits).mean() < recall:
        visits += 1
    return visits


def search(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors of every query, itself left out.

    Both tables have vec_id and vector, as ``usable_vectors`` gives them.
    Fewer than ``k`` candidates are all returned.
    """
    result = "query_id long, vec_id long, score double"
    sample = sample_exact(vectors, SAMPLE, key_columns=["vec_id"]).toArrow().sort_by("vec_id")
    if not len(sample) or queries.isEmpty():
        return _top(vectors.sparkSession.createDataFrame([], result), k).select("query_id", "rank", "vec_id", "score")
    tree = Tree.fit(_matrix(sample["vector"]))
    # A search that meets too few candidates in its leaves visits them all.
    visits = calibrated_visits(vectors, queries, tree, k, recall) if len(sample) > 10 * k else None

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("leaf", pa.array(tree.file(_matrix(batch["vector"])), pa.int64()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = pa.array([tree.visit(vector, visits) for vector in _matrix(batch["vector"])], pa.list_(pa.int64()))
                yield batch.append_column("leaves", leaves)

    filed = written(vectors.mapInArrow(file, "vec_id long, vector array<double>, leaf long"), "vector-leaves")
    asked = written(queries.mapInArrow(visit, "vec_id long, vector array<double>, leaves array<long>"), "vector-queries") \
        .select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    # A block is one part of a leaf's vectors against one part of its queries.
    parts = lambda table, name: table.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(parts(filed, "v").join(parts(asked, "q"), "leaf"))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = filed.join(sizes, "leaf").withColumn("vp", part("v")).select("leaf", "vp", every("q").alias("qp"), "vec_id", "vector")
    right = asked.join(sizes, "leaf").withColumn("qp", part("q")).select("leaf", every("v").alias("vp"), "qp", "vec_id", "vector")

    def compare(block: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(ask):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
        return nearest_in_block(ask.vec_id.to_numpy(), _matrix(ask.vector), block.vec_id.to_numpy(), _matrix(block.vector), k)

    keys = ["leaf", "vp", "qp"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(compare, result)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector among all others."""
    vectors = written(usable_vectors(read_table(spark, tables_dir, "embeddings")), "vectors")
    return search(vectors, vectors.where("vec_id % 20 = 0"))


ship_by_value(__name__)
