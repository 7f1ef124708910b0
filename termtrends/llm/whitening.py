"""Whitens embeddings by a shifted Cholesky QR factorisation.

The rows A of the fit list, centred, are factorised as Q R without ever
forming their covariance from uncentred sums.  Each pass adds up the Gram
matrix of the rows' present Q over all tasks, factorises it on the driver (it
has one row per dimension) and divides the rows by the factor with a
triangular solve.  The first factor is shifted, so it exists for any rows, and
two or more further passes make Q orthogonal to working precision.  The
singular values and vectors of R are then those of A.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.llm.tables import matrix
from termtrends.session import read_table, ship_by_value, written

COMPONENTS = 4
# Whole numbers that one unit of a component is divided into.
UNITS = 256
PASSES = 6
# A direction with less than this part of the total variance counts as flat.
FLAT = 1e-20
# Sums of whole numbers beyond this size are added up without a limit of 64 bits.
EXACT_LIMIT = 1 << 31


@dataclass
class Whitening:
    """Number and sums of the fitted rows, and what whitens a centred row."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(table: DataFrame) -> DataFrame:
    """vec_id and ``x``, the embedding in whole units, of rows without null or non-finite entries.

    Shorter vectors are extended by zeros to the longest, which leaves out no row.
    """
    good = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = table.where(good).select("vec_id", F.transform("embedding", lambda c: F.floor(F.lit(UNITS) * c.cast("double"))).alias("x"))
    size = x.agg(F.max(F.size("x"))).first()[0] or 0
    return x.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x"))))


def _exact(x: np.ndarray) -> np.ndarray:
    """Whole numbers in a type in which their sums and squares don't overflow."""
    return x.astype(object) if x.size and np.abs(x.astype(float)).max() >= EXACT_LIMIT else x


def _sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and exact sum of every dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                total = [len(batch), *_exact(matrix(batch["x"])).sum(axis=0).tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(str, total), pa.string())], ["i", "total"])

    sums = rows.select("x").mapInArrow(run, "i int, total string").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = [int(row["total"]) for row in sums.orderBy("i").collect()]
    return (found[0], found[1:]) if found else (0, [])


def _gram(rows: DataFrame, mean: np.ndarray, solve: np.ndarray) -> np.ndarray:
    """Gram matrix of the centred rows times ``solve``, added up over all tasks.

    A task sends one row per dimension; the driver receives the sum.
    """
    size = solve.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                part = (matrix(batch["x"]).astype(float) - mean) @ solve
                total += part.T @ part
        place = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(total.ravel())], ["place", "total"])

    sums = rows.select("x").mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    return sums.sort_values("place").total.to_numpy().reshape(size, size)


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper factor R with R'R = gram + shift, raising the shift until it exists."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fits on every distinct ``x`` of ``vectors`` once.

    Directions in which the rows don't differ give no component, so equal
    rows, a single one or none give none at all.
    """
    rows = written(vectors.select("x").distinct(), "whitening-rows")
    n, sums = _sums(rows)
    size = len(sums)
    mean = np.array([total / n for total in sums])
    factor, solve = np.eye(size), np.eye(size)
    for done in range(PASSES if size else 0):
        gram = _gram(rows, mean, solve)
        if not gram.any() or done > 1 and np.abs(gram - np.eye(size)).max() < 1e-14 * size:
            break
        # The shift of the first pass covers the rounding of a Gram matrix of n rows.
        step = _cholesky(gram, 0.0 if done else np.finfo(float).eps * size * np.trace(gram))
        factor, solve = step @ factor, solve @ np.linalg.solve(step, np.eye(size))
    if n < 2 or not size or not gram.any():
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    _, spread, directions = np.linalg.svd(factor)
    variance = spread ** 2 / n
    kept = np.flatnonzero(variance > FLAT * variance.sum())[:components]
    projection = directions[kept].T / np.sqrt(variance[kept])
    error = np.abs(_gram(rows, mean, projection) / n - np.eye(len(kept))).max()
    return Whitening(n, sums, projection, variance[kept] / variance.sum(), float(error))


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error.

    One row per row of ``vectors`` and component, from the widest on.
    ``deviation`` is the exact squared distance of n times the row from the
    sums, as a decimal without places.
    """
    w, count = whitening, whitening.projection.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, limit = np.array([total / w.n for total in w.sums]), EXACT_LIMIT ** 2 // max(1, len(w.sums))
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = matrix(batch["x"])
            largest = (np.abs(x.astype(float)).max() * w.n + max(map(abs, w.sums))) ** 2
            away = (x.astype(object) if largest >= limit else x) * w.n - np.array(w.sums, object if largest >= limit else np.int64)
            each = lambda column: np.repeat(np.asarray(column), count)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(each(np.arange(len(x))))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(map(str, each((away ** 2).sum(axis=1)).tolist()), pa.string()),
                 pa.array(((x.astype(float) - mean) @ w.projection).ravel()), pa.array(np.tile(w.explained, len(x)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    found = vectors.select("vec_id", "x").mapInArrow(run, "vec_id long, component int, deviation string, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(w.n).cast("long").alias("n"), F.col("deviation").try_cast("decimal(38,0)").alias("deviation"),
                        "whitened", "explained", F.lit(w.identity_error).alias("identity_error"))


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four whitened components of every embedding."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return whiten(vectors, fit(vectors)).withColumn("deviation", F.col("deviation").try_cast("long"))


ship_by_value(__name__)
