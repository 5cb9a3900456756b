"""Losses with kinks and kernel classifiers against plain solvers on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from quillstat.operators import convex as C
from quillstat.operators import kernels as K
from quillstat.operators.model_choice import model_rows, permutation_importance, sum_over_rows


def _table(spark, x: np.ndarray, y: np.ndarray):
    names = [f"x{j}" for j in range(x.shape[1])]
    rows = [(i, *map(float, a), float(b), i % 3) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, f"id long, {', '.join(n + ' double' for n in names)}, y double, fold int").repartition(3), names


def _least_absolute(x: np.ndarray, y: np.ndarray) -> float:
    """The minimum lies on a line through two of the points."""
    best = np.inf
    for i in range(len(x)):
        for j in range(i):
            if x[i] != x[j]:
                slope = (y[i] - y[j]) / (x[i] - x[j])
                best = min(best, np.abs(y[i] + slope * (x - x[i]) - y).sum())
    return best


def test_losses_reach_their_minimum(spark):
    r = np.random.default_rng(4)
    x, y = np.round(r.normal(size=45) * 20 + 500, 1), r.standard_t(2, size=45)
    table, names = _table(spark, x[:, None], y)

    def pinball(score: np.ndarray, label: np.ndarray) -> np.ndarray:  # a loss of the caller's own: the median again, at half the cost
        return np.maximum(0.5 * (label - score), 0.5 * (score - label))

    rows = model_rows(table, names, "y", "fold")
    absolute, squared, own, held = C.minimise(rows, [C.Task(C.absolute_loss), C.Task(C.squared_loss), C.Task(pinball), C.Task(C.absolute_loss, held=1)])
    least, kept = _least_absolute(x, y), np.arange(45) % 3 != 1
    assert least <= absolute.cost * (1 + 1e-12) <= least * 1.0001
    assert own.cost == pytest.approx(least / 2, rel=1e-4)
    assert held.cost == pytest.approx(_least_absolute(x[kept], y[kept]), rel=1e-4)
    assert np.abs(absolute.constant + x * absolute.weights[0] - y).sum() == pytest.approx(absolute.cost)
    assert squared.cost == pytest.approx(np.linalg.lstsq(np.column_stack([np.ones(45), x]), y, rcond=None)[1][0], rel=1e-6)


def test_large_tables_start_from_a_sample(spark, monkeypatch):
    r = np.random.default_rng(8)
    x = r.normal(size=(6000, 3))
    table, names = _table(spark, x, (x.sum(axis=1) + r.normal(size=6000) > 0).astype(float))
    rows, passes, found = model_rows(table, names, "y", "fold"), [], []

    def counted(df, body):
        passes[-1] += df is rows
        return sum_over_rows(df, body)

    monkeypatch.setattr(C, "sum_over_rows", counted)
    for first in (100_000, 1000):
        monkeypatch.setattr(C, "FIRST_ROWS", first)
        passes.append(0)
        found.append(C.minimise(rows, [C.Task(C.hinge_loss, 1.0), C.Task(C.hinge_loss, 10.0, 2)], accuracy=1e-3))
    for a, b in zip(*found):
        assert a.cost == pytest.approx(b.cost, rel=1e-3)
    assert passes[1] <= passes[0] / 2


def _exact_svm_cost(kernel: np.ndarray, y: np.ndarray, c: float) -> float:
    """Dual optimum by steps on pairs of rows, which keep the sum of the signed weights at zero."""
    sign, a = 2 * y - 1, np.zeros(len(y))
    signed = kernel * np.outer(sign, sign)
    for _ in range(20_000):
        slope = sign * (1 - signed @ a)
        up = np.where((sign > 0) & (a < c) | (sign < 0) & (a > 0), slope, -np.inf)
        down = np.where((sign > 0) & (a > 0) | (sign < 0) & (a < c), slope, np.inf)
        i, j = np.argmax(up), np.argmin(down)
        if up[i] - down[j] < 1e-7:
            break
        step = (up[i] - down[j]) / max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(step, c - a[i] if sign[i] > 0 else a[i], a[j] if sign[j] > 0 else c - a[j])
        a[i] += sign[i] * step
        a[j] -= sign[j] * step
    return float(a.sum() - a @ signed @ a / 2)


def test_radial_classifier_matches_exact_one(spark):
    r = np.random.default_rng(9)
    x = r.normal(size=(60, 2))
    y = ((x ** 2).sum(axis=1) + r.normal(size=60) * 0.3 > 1.3).astype(float)
    table, names = _table(spark, x, y)
    rows = model_rows(table, names, "y", "fold")
    scaled = K.standardiser(rows)
    assert K.kernel_error(scaled, K.radial_features(scaled, K.landmarks(rows, 60), 0.5), 0.5, x) < 1e-2
    features = K.radial_features(scaled, K.landmarks(rows, 12), 0.5)
    f = features(x)
    fit = C.minimise(rows, [C.Task(C.hinge_loss, 1.0)], features, accuracy=1e-3)[0]
    assert fit.cost == pytest.approx(_exact_svm_cost(f @ f.T, y, 1.0), rel=2e-3)


def test_polynomial_classifier_beats_the_majority(spark):
    r = np.random.default_rng(9)
    x = r.normal(size=(60, 2))
    y = ((x ** 2).sum(axis=1) + r.normal(size=60) * 0.3 > 1.3).astype(float)
    table, names = _table(spark, x, y)
    rows = model_rows(table, names, "y", "fold")
    models = K.fit_svm(rows, K.polynomial_features(K.standardiser(rows)), [1.0], 3)
    assert K.svm_errors(rows, models, [1.0], 3)[0] < 0.2 < min(y.mean(), 1 - y.mean())
    assert ((models[1.0, -1](x) >= 0) == y).mean() > 0.85


def test_shuffling_hurts_only_what_counts(spark):
    x = np.random.default_rng(2).normal(size=(400, 2))
    table, names = _table(spark, x, (x[:, 0] > 0).astype(float))
    (_, used, _), (_, unused, spread) = permutation_importance(table, "id", names, "y", lambda z: z[:, 0], 5, 1)
    assert used == pytest.approx(0.5, abs=0.05) and unused == spread == 0
