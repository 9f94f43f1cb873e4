"""Whitening against NumPy's own eigenvectors on small made-up vectors."""

import numpy as np
import pytest

from clientele.llm.whitening import leading_components, polar_factor, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_components_equal_known_eigenvectors():
    rng = np.random.default_rng(3)
    for values in (np.geomspace(1, 1e-6, 20), [5, 5, 5, 1, 0], [3.0], [2, 2, 2], [4, 2, 0], np.arange(30) ** 2):
        values = np.sort(np.asarray(values, float))[::-1]
        basis, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
        matrix = (basis * values) @ basis.T
        got, vectors = leading_components((matrix + matrix.T) / 2, min(6, len(values)))
        assert np.allclose(got, values[:6], atol=1e-13 * values[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * got, atol=1e-12 * values[0])


def test_polar_factor_keeps_signs():
    matrix = np.diag([3.0, -1e-9, 2.0, -5.0])
    assert np.allclose(polar_factor(matrix), np.diag([1, -1, 1, -1]), atol=1e-12)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    rows = (rng.standard_normal((300, 8)) @ rng.standard_normal((8, 8)) + 2).astype(np.float32).tolist()
    return rows + [rows[0]] * 100


def test_whitened_rows_equal_numpy(spark, vectors):
    odd = [None, [], [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("inf")], [3e38] * 8, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    rows.append(rows[0])
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 5).toPandas()
    grid = np.floor(64 * np.asarray(vectors)).astype(int) + 1_000_000
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    assert len(got) == 5 * len(vectors) + 5 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    deviation = ((n * grid - sums) ** 2).sum(axis=1)
    for place in range(5):
        part = got[got["component"] == place + 1].drop_duplicates("vec_id").sort_values("vec_id")
        assert (part["deviation"].to_numpy() == deviation).all()
        assert np.allclose(part["explained"], values[place] / values.sum())
        known = ((grid - sums / n) @ basis[:, place] / np.sqrt(values[place]))
        sign = np.sign(known[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * known, atol=1e-9)


def test_vectors_without_variance_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)).count() == 0
    two = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 3.0], "x")], SCHEMA)).collect()
    assert sorted(round(r["whitened"] ** 2, 9) for r in two) == [1, 1] and two[0]["explained"] == 1
