"""Contour eigenvectors against a dense solver, and whitened vectors against plain numpy."""

import numpy as np
import pytest

from tallyframe.llm import feast, whitening


def matrix_with(values):
    turned, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    return turned @ np.diag(values) @ turned.T


SPECTRA = {
    "even": np.linspace(60, 70, 64),
    "steep": 2.0 ** -np.arange(40),
    "equal": np.array([5.0] * 20 + [3.0] * 20 + [1.0] * 10),
    "few": np.array([4.0, 2.0] + [0.0] * 30),
    "single": np.array([2.0]),
    "none": np.zeros(5),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs(name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    matrix = matrix_with(spectrum)
    values, vectors = feast.largest_eigenpairs((matrix + matrix.T) / 2, 32)
    expected = spectrum[:32][spectrum[:32] > spectrum.max(initial=0) * 1e-11]
    assert np.allclose(values, expected, rtol=1e-10, atol=1e-13 * spectrum.max()) and vectors.shape == (len(spectrum), len(expected))
    assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) <= 1e-11 * max(spectrum.max(), 1)


def test_counts_of_eigenvalues():
    draw = np.random.default_rng(1)
    for size in (1, 2, 7, 30):
        matrix = draw.standard_normal((size, size))
        matrix += matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in draw.uniform(values[0] - 1, values[-1] + 1, 20):
            assert feast.count_above(matrix, shift) == (values > shift).sum()
    assert feast.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_whitened_vectors_equal_numpy(spark):
    vectors = (np.random.default_rng(0).standard_normal((700, 12)) @ np.random.default_rng(5).standard_normal((12, 12))).astype(np.float32)
    vectors[9] = vectors[8]
    odd = [(1000, None), (1001, [1.0, None] * 6), (1002, [float("inf")] * 12), (1003, [1.0]), (1004, []), (None, [0.0] * 12)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in whitening.whiten(table.selectExpr("*", "1 AS n"), components=5).collect()}
    assert set(found) == {*range(700), None}
    whole = np.floor(64 * np.vstack([vectors, np.zeros(12)]).astype(float)).astype(int) + 1_000_000
    n, sums = len(whole), whole.sum(axis=0)
    centred = whole - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    got = np.array([found[i].whitened for i in [*range(700), None]])
    expected = centred @ directions / np.sqrt(values)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert found[3].deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[3], sums)) and found[3].n == n
    assert np.allclose(found[3].explained, values / np.trace(centred.T @ centred / n)) and found[3].identity_error < 1e-10


def test_equal_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(table).collect()] == [(2, 0, [])] * 2
    assert whitening.whiten(table.limit(0)).collect() == []
