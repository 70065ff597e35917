"""Whitening of embedding vectors by shifted Cholesky QR.

The centred rows A of a table are orthogonalised without ever meeting in one
place: Spark adds up the small Gram matrix of all rows, its Cholesky factor R1
turns every row into one of Q1 = A R1^-1, and the next pass does the same to
Q1. A small shift keeps each factor invertible, also where dimensions depend on
each other. The product R of the factors then has A's singular values and right
singular vectors, which give the principal components and their variances.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.storage import read_table, store
from ledgerlink.llm.topk import quantised

EPSILON = float(np.finfo(float).eps)
#: Rows are orthogonal enough once their Gram matrix is this close to a projection.
NEAR_ORTHOGONAL = 1e-3
MAX_PASSES = 12
#: Components whose standard deviation is a smaller share of the greatest one are rounding errors.
LEAST_SHARE = 1e-12
LARGEST_LONG = 2.0**63 - 2.0**12


@dataclass(frozen=True)
class Whitening:
    """Principal components (rows of ``components``) of ``n`` vectors with the given sums, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / max(self.n, 1)) @ self.components.T / np.sqrt(self.variances)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column of whole numbers, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _sums(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            total[0] += batch.num_rows
            total[1:] += _matrix(batch["vector"], width).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1, dtype=np.int32)), pa.array(total)], names=["i", "part"])

    found = dict(vectors.mapInArrow(add, "i int, part long").groupBy("i").agg(F.sum("part")).collect())
    total = np.array([found.get(i, 0) for i in range(width + 1)], np.int64)
    return int(total[0]), total[1:]


def gram(vectors: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray], out: int) -> np.ndarray:
    """Sum of the outer products of all changed rows, ``out`` numbers wide.

    Each task adds up its own rows; Spark adds the tasks' matrices entry by
    entry, and only one matrix reaches the driver.
    """
    upper = np.triu_indices(out)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((out, out))
        for batch in batches:
            rows = change(_matrix(batch["vector"], width).astype(float))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]), dtype=np.int32)), pa.array(total[upper])], names=["i", "part"])

    found = vectors.mapInArrow(add, "i int, part double").groupBy("i").agg(F.sum("part").alias("part")).toArrow()
    total = np.zeros((out, out))
    places = found["i"].to_numpy()
    total[upper[0][places], upper[1][places]] = found["part"].to_numpy()
    return np.triu(total) + np.triu(total, 1).T


def _shifted_factor(matrix: np.ndarray) -> np.ndarray:
    """Upper Cholesky factor of the matrix plus the smallest shift that rounding errors call for."""
    shift = len(matrix) * EPSILON * np.linalg.norm(matrix, 2)
    while True:
        try:
            return np.linalg.cholesky(matrix + shift * np.eye(len(matrix))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit(vectors: DataFrame, n_components: int) -> Whitening:
    """The first principal components of a table's ``vector`` column, arrays of whole numbers.

    Every row counts; NULL vectors take no part. Shorter vectors count as
    filled up with zeros. There are fewer components than asked for when the
    vectors vary in fewer directions, and none for an empty table or one that
    holds only copies of one vector. The table is read once per pass, so store
    it first if it is costly to compute.
    """
    vectors = vectors.select("vector").filter("vector is not null")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    n, sums = _sums(vectors, width)
    mean = sums / max(n, 1)
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = rows - mean
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    product = np.eye(width)
    for _ in range(MAX_PASSES):
        found = gram(vectors, width, orthogonalised, width)
        if not found.any():
            return Whitening(n, sums, np.zeros((0, width)), np.zeros(0), 0.0)
        factors.append(_shifted_factor(found))
        product = factors[-1] @ product
        if len(factors) > 1 and np.abs(found @ found - found).max() < NEAR_ORTHOGONAL:
            break
    _, lengths, directions = np.linalg.svd(product)
    kept = np.flatnonzero(lengths > LEAST_SHARE * lengths[0])[:n_components]
    largest = np.abs(directions[kept]).argmax(1)
    signs = np.sign(directions[kept, largest])
    return Whitening(n, sums, directions[kept] * signs[:, None], lengths[kept] ** 2 / n, float((lengths**2).sum() / n))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    size = len(model.components)
    covariance = gram(vectors.select("vector").filter("vector is not null"), len(model.sums), model.project, size) / max(model.n, 1)
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (one number per component) and ``deviation`` of each row with a vector.

    ``deviation`` is the exact squared distance from the mean times n squared,
    or NULL where that is more than a long holds. Vectors longer than those of
    the fit are compared in their first dimensions. Other columns are left out.
    """
    width = len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            fits = np.square(rows.astype(float) * model.n - model.sums).sum(1) < LARGEST_LONG
            deviation = np.square(np.where(fits[:, None], rows, 0) * model.n - np.where(fits[:, None], model.sums, 0)).sum(1)
            whitened = model.project(rows)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(deviation, mask=~fits), lists], names=["vec_id", "deviation", "whitened"])

    kept = vectors.filter("vector is not null").select("vec_id", F.slice("vector", 1, max(width, 1)).alias("vector"))
    return kept.mapInArrow(project, f"vec_id {dict(kept.dtypes)['vec_id']}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, source_dir: str, n_components: int = 4) -> DataFrame:
    """Every usable embedding on the first principal components of the distinct ones, one row per component."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", quantised(F.col("embedding"), 256).alias("vector"))
    distinct = store(vectors.select("vector").filter("vector is not null").distinct(), "distinct-vectors")
    model = fit(distinct, n_components)
    error = identity_error(distinct, model)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
