"""Whitening: eigenvectors against another solver, unit covariance, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from churnlens.llm import whitening


@pytest.mark.parametrize("size,rank", [(1, 1), (2, 2), (7, 7), (20, 20), (20, 6)])
def test_factor_and_rotations_give_the_eigenvectors(size, rank):
    rng = np.random.default_rng(size + rank)
    data = rng.normal(size=(300, rank)) @ (rng.normal(size=(rank, size)) * np.logspace(0, 3, size))
    matrix = data.T @ data / 300
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix, rtol=1e-10, atol=1e-9 * matrix.max())
    turned = whitening.orthogonal_columns(factor)
    values = np.sort((turned * turned).sum(0))[::-1]
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-12 * matrix.max())
    shares = turned / np.sqrt((turned * turned).sum(0))
    assert np.allclose(shares.T @ shares, np.eye(rank), atol=1e-12)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "id int, v array<double>")


def test_whitened_vectors_have_unit_covariance_far_from_zero(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(2000, 8)) @ rng.normal(size=(8, 8)) + 1e6
    # Made up: rows without a usable vector among them.
    rows = vectors(spark, [*data.tolist(), None, [], [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("inf")]])
    fit = whitening.fit_whitening(rows, "v", 5)
    assert fit.rows == 2000 and fit.components.shape == (8, 5) and (np.diff(fit.variances) <= 0).all()
    done = rows.where(whitening.usable("v")).withColumn("whitened", fit.apply("v"))
    assert whitening.identity_error(done) < 1e-9
    back = np.array([r.whitened for r in done.orderBy("id").collect()]) * np.sqrt(fit.variances) @ fit.components.T
    lost = ((data - data.mean(0) - back) ** 2).sum(1).mean()
    assert np.isclose(lost, fit.total_variance - fit.variances.sum(), rtol=1e-6)


def test_equal_and_missing_vectors_have_no_components(spark):
    for rows in ([], [None], [[1.0, 2.0]] * 3):
        df = vectors(spark, rows)
        fit = whitening.fit_whitening(df, "v")
        done = df.where(whitening.usable("v")).withColumn("whitened", fit.apply("v"))
        assert [r.whitened for r in done.collect()] == [[]] * len([r for r in rows if r]) and not whitening.identity_error(done)
    with pytest.raises(ValueError):
        whitening.fit_whitening(vectors(spark, [[1.0], [1.0, 2.0]]), "v")


def test_directions_do_not_depend_on_the_partitions(spark):
    rng = np.random.default_rng(2)
    rows = vectors(spark, (rng.integers(-50, 50, size=(500, 4)) * [4, 3, 2, 1]).astype(float).tolist())
    one, many = (whitening.fit_whitening(rows.repartition(n), "v") for n in (1, 9))
    assert np.allclose(np.abs(one.components), np.abs(many.components), atol=1e-9)
    assert (one.sums == many.sums).all()
