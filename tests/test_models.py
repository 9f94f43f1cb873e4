"""Statistics and models on small exact cases, closed forms and planted signal."""

import numpy as np
import pandas as pd
import pytest
from clientele.plans import models
from clientele.plans.models import (
    FEATURES,
    eliminate_features,
    fit_lasso,
    fit_ridge,
    forest_importances,
    forest_input,
)


@pytest.fixture(scope="module")
def xy(spark):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))]
    return spark.createDataFrame(rows, "id long, x double, y double")


def _random_design(seed=3, n=300, p=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    x[:, 1] += 0.8 * x[:, 0]
    y = x @ np.array([1.5, -2.0, 0.0, 0.3, 0.0]) + rng.normal(scale=0.5, size=n) + 4.0
    return x, y


def test_ridge_matches_closed_form(spark):
    x, y = _random_design()
    cols = [f"f{i}" for i in range(x.shape[1])]
    df = spark.createDataFrame(pd.DataFrame(x, columns=cols).assign(y=y))
    model = fit_ridge(df, cols, "y", alpha=1.0)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc)
    np.testing.assert_allclose(model.coefficients.toArray(), w, atol=1e-8)
    assert model.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ w, abs=1e-8)


def test_lasso_satisfies_optimality_conditions(spark):
    x, y = _random_design(seed=5)
    cols = [f"f{i}" for i in range(x.shape[1])]
    df = spark.createDataFrame(pd.DataFrame(x, columns=cols).assign(y=y))
    alpha = 0.05
    model = fit_lasso(df, cols, "y", alpha=alpha)
    w, b = model.coefficients.toArray(), model.intercept
    grad = x.T @ (y - b - x @ w) / len(y)
    for g, wi in zip(grad, w):
        if abs(wi) > 1e-8:
            assert g == pytest.approx(alpha * np.sign(wi), abs=1e-4)
        else:
            assert abs(g) <= alpha + 1e-4
    assert np.mean(y - b - x @ w) == pytest.approx(0.0, abs=1e-6)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(2000, 6))
    y = 5 * x[:, 0] + 2 * x[:, 1] ** 2 + 0.1 * rng.normal(size=2000)
    cols = [f"x{i + 1}" for i in range(6)]
    pdf = pd.DataFrame(x, columns=cols).assign(y=y, id=np.arange(2000))
    return spark.createDataFrame(pdf).repartition(4, "id").sortWithinPartitions("id").cache(), cols


def test_forest_importance_laws(planted):
    df, cols = planted
    imp = forest_importances(df, cols, "y", trees=20, depth=5, seed=7)
    assert all(v >= 0 for v in imp) and sum(imp) == pytest.approx(1.0, abs=1e-6)
    assert imp == forest_importances(df, cols, "y", trees=20, depth=5, seed=7)
    assert np.argmax(imp) == 0


def test_forest_input_has_few_partitions_and_puts_alike_rows_together(planted, monkeypatch):
    df, cols = planted
    assert forest_input(df, cols, "y") is df
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(models, "FOREST_PARTITIONS", 2)
    got = forest_input(df, cols, "y")
    assert sorted(got.collect()) == sorted(df.collect())
    assert (df.rdd.getNumPartitions(), got.rdd.getNumPartitions()) == (4, 2)
    steps = [np.abs(np.diff([r["y"] for r in table.collect()])).mean() for table in (df, got)]
    assert steps[1] < 0.2 * steps[0]


def test_elimination_ranks_planted_features_first(planted):
    df, cols = planted
    ranks = dict(eliminate_features(df, cols, "y", trees=20, depth=5, seed=7))
    assert sorted(ranks.values()) == list(range(1, 7))
    assert ranks["x1"] == 1 and ranks["x2"] == 2


@pytest.fixture(scope="module")
def store_table():
    """Made-up customers; a constant feature, one that only held-out ids have, and missing incomes."""
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame(rng.integers(0, 50, (240, len(FEATURES))).astype(float), columns=FEATURES)
    pdf = pdf.assign(id=np.arange(240), complain=1.0, response=np.where(pdf.index % 5 == 0, 1.0, np.nan))
    pdf.loc[rng.choice(240, 25, replace=False), "income"] = np.nan
    return pdf.assign(num_store=(0.3 * pdf["mnt_wines"] + pdf["recency"] / 4 + rng.normal(0, 1, 240)).round().astype(int))


def _lasso_by_hand(x, y, alpha):
    w, centred, target = np.zeros(x.shape[1]), x - x.mean(axis=0), y - y.mean()
    for _ in range(2000):
        for j in np.flatnonzero(centred.any(axis=0)):
            part = centred[:, j] @ (target - centred @ w + centred[:, j] * w[j]) / len(y)
            w[j] = np.sign(part) * max(abs(part) - alpha, 0) / (centred[:, j] @ centred[:, j] / len(y))
    return w, y.mean() - x.mean(axis=0) @ w
