"""Support vector classifiers with a kernel, as linear models on explicit features.

The polynomial kernel of degree two has exact features. The radial kernel is approximated from its
values at some landmark rows (Nystrom's method), and `kernel_error` measures by how much.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .convex import Task, hinge_loss, minimise
from .model_choice import Scorer, held_out_counts, sum_over_rows

Features = Callable[[np.ndarray], np.ndarray]


def standardiser(rows: DataFrame) -> Features:
    """x to (x - mean) / deviation, with a constant feature left at 0."""
    sums = sum_over_rows(rows, lambda x, y, fold: np.concatenate(([len(x)], x.sum(axis=0), (x ** 2).sum(axis=0))))
    p = (len(sums) - 1) // 2
    mean = sums[1:p + 1] / sums[0]
    scale = np.sqrt(np.maximum(sums[p + 1:] / sums[0] - mean ** 2, 0))
    scale[scale == 0] = np.inf
    return lambda x: (x - mean) / scale


def polynomial_features(scaled: Features) -> Features:
    """The features and their products: those of the kernel (x . z + 1)^2, up to their weights."""
    def features(x: np.ndarray) -> np.ndarray:
        z = scaled(x)
        a, b = np.triu_indices(z.shape[1])
        return np.column_stack([z, z[:, a] * z[:, b]])

    return features


def landmarks(rows: DataFrame, count: int) -> np.ndarray:
    """`count` different rows of features, chosen by hash."""
    return np.array([r.x for r in rows.select("x").distinct().orderBy(F.xxhash64("x"), "x").limit(count).collect()])


def radial_features(scaled: Features, marks: np.ndarray, gamma: float) -> Features:
    """Features whose products are near exp(-gamma |x - z|^2), and equal to it at the landmarks."""
    def kernel(x: np.ndarray) -> np.ndarray:
        square = (x ** 2).sum(axis=1)[:, None] + (z ** 2).sum(axis=1) - 2 * x @ z.T
        return np.exp(-gamma * np.maximum(square, 0))

    z = scaled(marks)
    values, vectors = np.linalg.eigh(kernel(z))
    kept = values > 1e-6 * values[-1]
    turn = vectors[:, kept] / np.sqrt(values[kept])
    return lambda x: kernel(scaled(x)) @ turn


def kernel_error(scaled: Features, features: Features, gamma: float, checked: np.ndarray) -> float:
    """Root mean squared difference between the radial kernel and the products of `features`, over all pairs of `checked`."""
    z, f = scaled(checked), features(checked)
    exact = np.exp(-gamma * ((z[:, None] - z[None]) ** 2).sum(axis=2))
    return float(np.sqrt(((exact - f @ f.T) ** 2).mean()))


def fit_svm(rows: DataFrame, features: Features, costs: list[float], folds: int) -> dict[tuple[float, int], Callable[[np.ndarray], np.ndarray]]:
    """Classifiers that minimise |w|^2 / 2 + C * summed hinge loss, for each C and held-out fold, and from all rows under the fold -1."""
    keys = [(c, f) for c in costs for f in (-1, *range(folds))]
    fits = minimise(rows, [Task(hinge_loss, 1 / c, f) for c, f in keys], features, accuracy=1e-3)
    return {key: lambda x, s=Scorer(fit.constant, fit.weights): s(features(x)) for key, fit in zip(keys, fits)}


def svm_errors(rows: DataFrame, models: dict[tuple[float, int], Callable], costs: list[float], folds: int) -> list[float]:
    """Held-out error for each C."""
    counts = held_out_counts(rows, [{f: models[c, f] for f in range(folds)} for c in costs])
    return [float((fp + fn) / (tn + fp + fn + tp)) for tn, fp, fn, tp in counts]
