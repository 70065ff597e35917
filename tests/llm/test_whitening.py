"""Whitening against numpy's eigenvectors, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlink.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n long, whitened string"


def table(spark, vectors):
    """Rows with extra columns whose names clash with those of the result."""
    return spark.createDataFrame([(i, v, i, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def made_up(n: int, width: int, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.floor(rng.normal(size=(n, width)) * 2.0 ** np.arange(width, 0, -1) * 20 + 300).astype(int)


def test_components_are_eigenvectors_of_the_covariance(spark):
    rows = made_up(300, 6)
    rows = np.hstack([rows, rows[:, :1] + rows[:, 1:2]])  # one dimension depends on two others
    vectors = table(spark, [*map(list, rows.tolist()), None])
    model = whitening.fit(vectors, 10)
    centred = rows - rows.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    assert model.n == 300 and len(model.components) == 6
    np.testing.assert_allclose(model.variances, values[:0:-1], rtol=1e-9)
    np.testing.assert_allclose(np.abs(np.einsum("ij,ji->i", model.components, directions[:, :0:-1])), 1, atol=1e-12)
    assert model.total_variance == pytest.approx(values.sum())
    assert whitening.identity_error(vectors, model) < 1e-9

    found = {r.vec_id: r for r in whitening.whiten(vectors, model).collect()}
    assert sorted(found) == list(range(300))
    sums = rows.sum(0)
    for i, row in enumerate(rows.tolist()):
        assert found[i].deviation == sum((300 * x - int(s)) ** 2 for x, s in zip(row, sums, strict=True))
    np.testing.assert_allclose([found[i].whitened for i in range(300)], centred @ model.components.T / np.sqrt(model.variances), atol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[3, 4]] * 5, [[]]])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    rows = table(spark, vectors)
    model = whitening.fit(rows, 4)
    assert len(model.components) == 0 and whitening.identity_error(rows, model) == 0
    assert [(r.whitened, r.deviation) for r in whitening.whiten(rows, model).collect()] == [([], 0) for v in vectors if v is not None]


def test_short_vectors_are_filled_up_and_great_distances_are_null(spark):
    rows = table(spark, [[2**40, 5], [1], [1, 0], [0, 1]])
    model = whitening.fit(rows, 4)
    found = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert found[1].whitened == found[2].whitened and found[0].deviation is None


def test_copies_do_not_weigh_more_in_the_embedding_job(spark, scratch):
    rows = [(i, [x / 256 for x in v], None) for i, v in enumerate(made_up(40, 5).tolist())]
    rows += [(100 + i, rows[0][1], None) for i in range(60)] + [(200, None, None), (201, [None] * 5, None), (202, [float("nan")] * 5, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, scratch)
    assert found.count() == 400 and found.filter("vec_id >= 200").isEmpty()
    once = found.filter("vec_id < 40").groupBy("component").agg(F.avg("whitened").alias("mean"), F.avg(F.pow("whitened", F.lit(2))).alias("variance")).collect()
    assert [r.n for r in found.select("n").distinct().collect()] == [40]
    assert all(abs(r["mean"]) < 1e-9 and abs(r.variance - 1) < 1e-9 for r in once)
