"""Whitening against numpy's eigenvectors of the full covariance matrix."""

import math

import numpy as np
import pytest

from pricewake.llm.whitening import leading_eigenvectors, run_whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, component string"


@pytest.mark.parametrize("spectrum", [
    np.linspace(5, 1, 90), np.r_[1e9, np.linspace(1.0001, 1, 89)], np.ones(90), np.r_[np.arange(9, 0, -1), np.zeros(81)],
    np.r_[np.ones(40) * 3, np.ones(50)], np.zeros(90), 0.5 ** np.arange(90),
], ids=["even", "one large", "equal", "few", "two levels", "none", "steep"])
def test_eigenvectors_of_any_spectrum(spectrum):
    axes = np.linalg.qr(np.random.default_rng(2).standard_normal((90, 90)))[0]
    matrix = (axes * spectrum) @ axes.T
    values, vectors = leading_eigenvectors(lambda q: matrix @ q, 90, 12)
    scale = max(spectrum[0], 1e-300)
    assert np.allclose(values, spectrum[:12], rtol=0, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * scale


def write(spark, folder, vectors):
    rows = [(i, vector, "clash", "clash") for i, vector in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(folder / "embeddings.parquet"))
    return run_whitening(spark, str(folder)).orderBy("vec_id", "component").collect()


def test_whitened_vectors_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(4)
    sound = (rng.standard_normal((300, 50)) * np.linspace(2, 0.5, 50) + 7).astype(np.float32).tolist()
    sound += [sound[0]] * 100
    rows = write(spark, tmp_path, sound + [None, [], [None] * 50, [math.nan] * 50, [math.inf] * 50, [1.0] * 49])
    grid = np.floor(64 * np.array(sound)).astype(int) + 1_000_000
    n = len(grid)
    away = n * grid - grid.sum(axis=0)
    values, axes = np.linalg.eigh((away / n).T @ (away / n) / n)
    expected = (away / n @ axes / np.sqrt(values))[:, ::-1][:, :32]
    got = np.array([r.whitened for r in rows]).reshape(n, 32)
    assert [r.vec_id for r in rows[::32]] == list(range(n)) and rows[31].component == 32
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert [r.deviation for r in rows[::32]] == (away**2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in rows[:32]], (values / values.sum())[::-1][:32], rtol=1e-10)
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-10


def test_axes_without_variance_and_huge_entries(spark, tmp_path):
    rows = write(spark, tmp_path, [[1.0, 5.0, 3e38], [2.0, 5.0, -3e38], [3.0, 5.0, 0.0]])
    assert len(rows) == 9 and all(r.deviation is None or r.deviation > 0 for r in rows)
    assert [r.whitened is None for r in rows] == [False, True, True] * 3


def test_equal_vectors_and_no_vectors(spark, tmp_path):
    for name in ("equal", "none"):
        (tmp_path / name).mkdir()
    rows = write(spark, tmp_path / "equal", [[1.0, 2.0]] * 4)
    assert [(r.deviation, r.whitened, r.explained) for r in rows] == [(0, None, 0.0)] * 8
    assert write(spark, tmp_path / "none", [None, []]) == []
