"""Cross-validated classifiers against plain NumPy fits of each fold on a small made-up table."""

from __future__ import annotations

import numpy as np
import pytest

from quillstat.operators import model_choice as M

FOLDS, FEATURES = 3, ["a", "b"]


@pytest.fixture(scope="module")
def table(spark):
    r = np.random.default_rng(8)
    x = np.round(r.normal(size=(90, 2)) * [3, 0.5] + [100, -1], 1)
    y = (x[:, 0] - 100 + 2 * x[:, 1] + r.normal(size=90) * 3 > -2).astype(int)
    fold = np.arange(90) % FOLDS
    rows = [(i, float(a), float(b), int(c), int(f)) for i, ((a, b), c, f) in enumerate(zip(x, y, fold))]
    df = spark.createDataFrame(rows + [(900, None, 1.0, 1, 0)], "id long, a double, b double, y int, fold int").repartition(4)
    return df, x, y, fold


def _logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Gradient of the penalised log-loss driven to zero by damped Newton steps."""
    z, w = np.column_stack([np.ones(len(x)), x - x.mean(axis=0)]), np.zeros(3)
    ridge = np.diag([0, 1 / c, 1 / c])
    for _ in range(500):
        p = 1 / (1 + np.exp(-z @ w))
        w += 0.5 * np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
    return np.r_[w[0] - w[1:] @ x.mean(axis=0), w[1:]]


def test_logistic_models(table):
    df, x, y, fold = table
    found = M.fit_logistic(M.model_rows(df, FEATURES, "y", "fold"), [0.05, 20.0], FOLDS)
    assert len(found) == 2 * (FOLDS + 1)
    for (c, f), model in found.items():
        assert np.r_[model.constant, model.linear] == pytest.approx(_logistic(x[fold != f], y[fold != f], c), rel=1e-6)


def test_discriminants_and_counts(table):
    df, x, y, fold = table
    found = M.fit_discriminants(df, FEATURES, "y", "fold", FOLDS)
    want = np.zeros((2, 4))
    for f in range(FOLDS):
        kept = [x[(fold != f) & (y == c)] for c in (0, 1)]
        own = [np.cov(k.T) for k in kept]
        pooled = sum((len(k) - 1) * c for k, c in zip(kept, own)) / (sum(map(len, kept)) - 2)
        for i, covs in enumerate(([pooled] * 2, own)):
            dense = [len(k) * np.exp(-0.5 * np.einsum("ni,ij,nj->n", x - k.mean(axis=0), np.linalg.inv(c), x - k.mean(axis=0))) / np.sqrt(np.linalg.det(c)) for k, c in zip(kept, covs)]
            odds = np.log(dense[1] / dense[0])
            assert found[("lda", "qda")[i], f](x) == pytest.approx(odds, abs=1e-8)
            for label, guess in zip(y[fold == f], odds[fold == f] >= 0):
                want[i, 2 * label + guess] += 1
    got = M.held_out_counts(M.model_rows(df, FEATURES, "y", "fold"), [{f: found[name, f] for f in (-1, *range(FOLDS))} for name in ("lda", "qda")])
    assert (got == want).all()


def test_nearest_neighbour_counts(table):
    df, x, y, fold = table
    ks = [1, 4, 80]
    got = M.knn_held_out_counts(df.where("id < 900"), "id", FEATURES, "y", "fold", FOLDS, ks)
    for k in ks:
        want = np.zeros(4)
        for i in range(len(x)):
            others = [j for j in range(len(x)) if fold[j] != fold[i]]
            near = sorted(others, key=lambda j: (round(float(((x[i] - x[j]) ** 2).sum()), 6), j))[:k]
            ones = sum(y[j] for j in near)
            want[2 * y[i] + (y[near[0]] if 2 * ones == len(near) else 2 * ones > len(near))] += 1
        assert (got[k] == want).all()


def test_saved_model(spark, tmp_path):
    model = M.Scorer(0.5, np.array([1.0, -2.0]), np.array([[1.0, 0.25], [0.25, 3.0]]))
    M.save_scorer(spark, model, str(tmp_path / "model"))
    x = np.array([[1.0, 2.0], [0.0, -1.0]])
    assert M.load_scorer(spark, str(tmp_path / "model"))(x) == pytest.approx(model(x))
