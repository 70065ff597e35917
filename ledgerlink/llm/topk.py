"""Exact top-k inner-product search with pivot bounds.

Inner products are turned into distances by giving every candidate one more
coordinate, so that all have the same length. Distances from the candidates to
many pivots, computed once, then bound the distance to any query from below by
the triangle inequality, and the score from above. Each query looks at the
candidates in the order of their bounds and stops when no bound reaches its
k-th best score. One block of candidates is searched first. Its k-th best scores go
to all other blocks, which skip whatever cannot reach them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.llm.storage import read_table, store

PIVOTS = 32
#: Rows of candidates and of queries that one task compares.
CANDIDATES, QUERIES = 4096, 4096
#: Candidates scored at once, in the order of their bounds.
STEP = 256


def quantised(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) for each component; NULL if the vector or a component is NULL, or one isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The coordinate that brings each vector to the squared length ``longest``."""
    return np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", vectors, vectors), 0))


def _pivot_table(pivots: np.ndarray, longest: float):
    """Adds each vector's distances to the pivots, as ``distances``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(pa.chunked_array([batch.column(1)]), pivots.shape[1])
            products = vectors @ pivots.T + np.outer(_lift(vectors, longest), _lift(pivots, longest))
            distances = np.sqrt(np.maximum(2 * longest - 2 * products, 0)).astype(np.float32)
            ends = np.arange(len(vectors) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, distances.ravel())], names=["vec_id", "vector", "distances"])

    return run


def search_block(
    ids: np.ndarray, vectors: np.ndarray, to_pivots: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray,
    pivots: np.ndarray, longest: float, k: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its k best candidates in this block that reach its floor.

    ``longest`` is the largest squared length of any vector. Whole numbers stay
    exact in double precision while it is below 2**53.
    """
    squares = np.einsum("ij,ij->i", queries, queries)
    from_query = np.sqrt(np.maximum(squares[:, None] + longest - 2 * queries @ pivots.T, 0))
    slack = 2e-6 * longest + 1e-6
    for own, query, floor, square, distances in zip(query_ids, queries, floors, squares, from_query, strict=True):
        nearest = np.abs(to_pivots - distances).max(1)
        bounds = (square + longest - nearest * nearest) / 2 + slack
        able = np.flatnonzero((bounds >= floor) & (ids != own))
        order = able[np.argsort(-bounds[able])]
        best_ids, best = ids[:0], np.zeros(0)
        for at in range(0, len(order), STEP):
            some = order[at : at + STEP]
            if len(best) == k and bounds[some[0]] < best[-1]:
                break
            best_ids, best = np.concatenate([best_ids, ids[some]]), np.concatenate([best, vectors[some] @ query])
            keep = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[keep], best[keep]
        yield int(own), best_ids[best >= floor], best[best >= floor]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, n_pivots: int = PIVOTS) -> DataFrame:
    """The k highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers, NULL
    for rows that take no part. Shorter vectors count as filled up with zeros.
    Ties go to the smaller id. Rows with the query's own id are never its
    results, and rows without an id take no part. Candidates and queries are
    dealt into blocks of bounded size, and every pair of blocks meets in one task.
    """
    vectors, queries = (x.select("vec_id", "vector").filter("vec_id is not null and vector is not null") for x in (vectors, queries))
    queries = queries.distinct()
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    if n and longest >= 2**53:
        raise ValueError("vectors are too long for exact scores")
    pivots = np.zeros((0, width or 0)) if not n else np.array([r[0] + [0] * (width - len(r[0])) for r in vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(n_pivots).select("vector").collect()], float)
    blocks, query_blocks = max(1, -(-(n or 0) // CANDIDATES)), max(1, -(-queries.count() // QUERIES))
    spread = lambda m, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id", "vector"), F.lit(m)).cast("int")
    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    distances = vectors.mapInArrow(_pivot_table(pivots, longest or 0.0), "vec_id long, vector array<long>, distances array<float>")
    dealt = store(distances.withColumn("block", spread(blocks, 1)), "pivot-distances")

    def compare(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if candidates.num_rows and asked.num_rows:
            found = search_block(
                candidates["vec_id"].to_numpy(), _matrix(candidates["vector"], width), _matrix(candidates["distances"], len(pivots)),
                asked["vec_id"].to_numpy(), _matrix(asked["vector"], width), asked["floor"].to_numpy(), pivots, longest, k,
            )
            rows = [(np.full(len(ids), own), ids, scores.astype(np.int64)) for own, ids, scores in found]
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    def search(candidates: DataFrame, asked: DataFrame, which: Column) -> DataFrame:
        keys = ("block", "query_block")
        left = candidates.withColumn("query_block", every(query_blocks)).groupBy(*keys)
        right = asked.withColumn("query_block", spread(query_blocks, 2)).withColumn("block", F.explode(which)).groupBy(*keys)
        return left.cogroup(right).applyInArrow(compare, "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    lowest = F.lit(float("-inf"))
    found = search(dealt.filter("block = 0"), queries.withColumn("floor", lowest), F.array(F.lit(0)))
    if blocks > 1:
        found = store(ranked(found), "first-block")
        floors = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("reached"))
        asked = queries.join(floors, "vec_id", "left").select("vec_id", "vector", F.coalesce("reached", lowest).alias("floor"))
        found = found.drop("rank").unionByName(search(dealt.filter("block > 0"), asked, F.sequence(F.lit(1), F.lit(blocks - 1))))
    return ranked(found).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    table = read_table(spark, source_dir, "embeddings")
    vectors = store(table.select("vec_id", quantised(F.col("embedding")).alias("vector")), "vectors")
    return top_k(vectors, vectors.filter("vec_id % 100 = 0"))
