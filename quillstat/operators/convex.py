"""Linear models under any convex loss, also losses with kinks, fitted for many folds and penalties at once.

A loss is averaged over a short interval around each score, which rounds its kinks off and leaves Newton's
method a slope and a curvature to work with; they come from values of the loss alone, so callers need no derivatives. The
interval shrinks until the rounded loss and the real one differ less than the answer may be off.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from ..session import cut_lineage
from .model_choice import sum_over_rows

Loss = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Parts of a step among which the lowest point is looked for.
STEPS = np.array([0.0, 1 / 64, 1 / 16, 1 / 4, 1 / 2, 1.0, 2.0])
#: Shares of the curvature over the interval itself, over ones 8 and 64 times as wide.
WIDER = (1.0, 0.1, 0.001)
#: Rows, about, on which the models of larger tables are fitted first.
FIRST_ROWS = 100_000


def squared_loss(score: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (score - y) ** 2


def absolute_loss(score: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.abs(score - y)


def cubic_loss(score: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.abs(score - y) ** 3


def hinge_loss(score: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For labels 0 and 1: how far the score is from being at least 1 on its own side."""
    return np.maximum(0, 1 - (2 * y - 1) * score)


@dataclass(frozen=True)
class Task:
    """One model to fit: its loss (score and label to cost per row), ridge penalty (times half the squared weights), and the fold it doesn't learn from."""

    loss: Loss
    ridge: float = 0.0
    held: int = -1


@dataclass(frozen=True)
class Fit:
    """score = constant + features(x) . weights. `cost` is the summed loss with its penalty, at most `gap` above the minimum."""

    constant: float
    weights: np.ndarray
    cost: float
    gap: float
    #: Half the interval over which the loss was averaged at last.
    width: float = 0.0


def minimise(rows: DataFrame, tasks: list[Task], features: Callable[[np.ndarray], np.ndarray] | None = None, accuracy: float = 5e-5, max_passes: int = 1000) -> list[Fit]:
    """Fit all `tasks` on `rows` (x array<double>, y double, fold int) side by side.

    `features` maps the rows of x to the model's features. A pass over the rows gives slope and curvature for all models and
    the next one how far to go along their steps. `gap` bounds what the rounding of the loss can hide and adds Newton's
    estimate of what is left to gain. With many rows the search starts from the models of a sample, which saves passes; when
    it ends depends on all rows. Raises RuntimeError if a model isn't within `accuracy` of its minimum after `max_passes`.
    """
    features = features or (lambda x: x)
    spread = sum_over_rows(rows, lambda x, y, fold: np.concatenate(([len(x)], (z := features(x)).sum(axis=0), (z ** 2).sum(axis=0), [y.sum(), (y ** 2).sum()])))
    n, y_mean = spread[0], spread[-2] / spread[0]
    p = (len(spread) - 3) // 2
    mean = spread[1:p + 1] / n
    scale = np.sqrt(np.maximum(spread[p + 1:2 * p + 1] / n - mean ** 2, 0))
    scale[scale <= 1e-9 * np.abs(mean)] = np.inf
    # Weights are found for standardised features, where a weight of the given ones is `scale` times as large.
    upper, held, ridge = np.triu_indices(p + 1), np.array([t.held for t in tasks]), np.array([t.ridge for t in tasks])[:, None] * np.r_[0, 1 / scale ** 2]
    width = np.full(len(tasks), np.sqrt(max(spread[-1] / n - y_mean ** 2, 1e-12)))
    smallest = width * 1e-7
    weights = np.zeros((len(tasks), p + 1))
    weights[:, 0] = y_mean
    if n > 2 * FIRST_ROWS:
        share = FIRST_ROWS / n
        first = minimise(cut_lineage(rows.sample(share, seed=1)), [replace(t, ridge=t.ridge * share) for t in tasks], features, accuracy, max_passes)
        used = np.isfinite(scale)
        weights = np.array([np.r_[f.constant + f.weights @ mean, np.where(used, f.weights * np.where(used, scale, 0), 0)] for f in first])
        width = np.array([max(f.width, w) for f, w in zip(first, smallest)])
    losses = {loss: [i for i, t in enumerate(tasks) if t.loss is loss] for loss in {t.loss for t in tasks}}

    def slope(score: np.ndarray, y: np.ndarray, around: np.ndarray) -> np.ndarray:
        out = np.empty_like(score)
        for loss, own in losses.items():
            out[:, own] = (loss(score[:, own] + around[own], y) - loss(score[:, own] - around[own], y)) / (2 * around[own])
        return out

    def pieces(x: np.ndarray, y: np.ndarray, fold: np.ndarray, most: int):
        for start in range(0, len(x), most):
            part = slice(start, start + most)
            yield np.column_stack([np.ones(len(x[part])), (features(x[part]) - mean) / scale]), y[part, None], fold[part, None] != held

    for _ in range(max_passes // 2):
        def curve(x: np.ndarray, y: np.ndarray, fold: np.ndarray, weights=weights, width=width) -> np.ndarray:
            out, small = 0, width / 100
            for z, label, learns in pieces(x, y, fold, max(1, 10_000_000 // len(upper[0]))):
                score = z @ weights.T
                # With few rows near a kink the curvature there says nothing about some directions; that of wider intervals does.
                bend = sum(part * (slope(score + w, label, small) - slope(score - w, label, small)) / (2 * w) for part, w in zip(WIDER, (width, 8 * width, 64 * width))) * learns
                cost, hidden = np.empty_like(score), np.empty_like(score)
                for loss, own in losses.items():
                    cost[:, own] = loss(score[:, own], label)
                    hidden[:, own] = (loss(score[:, own] + width[own], label) + loss(score[:, own] - width[own], label)) / 2 - cost[:, own]
                out = out + np.column_stack([(cost * learns).sum(axis=0), (hidden * learns).sum(axis=0), (slope(score, label, width) * learns).T @ z,
                                             np.maximum(bend, 0).T @ (z[:, upper[0]] * z[:, upper[1]])])
            return out

        found = sum_over_rows(rows, curve).reshape(len(tasks), -1)
        cost, hidden, down = found[:, 0] + (ridge * weights ** 2).sum(axis=1) / 2, np.maximum(found[:, 1], 0), found[:, 2:p + 3] + ridge * weights
        bent = np.zeros((len(tasks), p + 1, p + 1))
        bent[:, upper[0], upper[1]] = bent[:, upper[1], upper[0]] = found[:, p + 3:]
        bent += ridge[:, None] * np.eye(p + 1)
        bent += (1e-9 * np.trace(bent, axis1=1, axis2=2) / (p + 1) + 1e-12)[:, None, None] * np.eye(p + 1)
        step = -np.linalg.solve(bent, down[..., None])[..., 0]
        left = -(down * step).sum(axis=1) / 2
        close = left <= accuracy / 4 * cost
        done = close & (hidden <= accuracy / 2 * cost) | (width <= smallest)
        if done.all():
            return [Fit(w[0] - (w[1:] * mean / scale).sum(), w[1:] / scale, float(c), float(g), float(h)) for w, c, g, h in zip(weights, cost, left + hidden, width)]

        def along(x: np.ndarray, y: np.ndarray, fold: np.ndarray, weights=weights, step=step, width=width) -> np.ndarray:
            out = 0
            for z, label, learns in pieces(x, y, fold, 100_000):
                score, ahead = z @ weights.T, z @ step.T
                out = out + np.stack([(slope(score + t * ahead, label, width) * ahead * learns).sum(axis=0) for t in STEPS], axis=1)
            return out

        rise = sum_over_rows(rows, along).reshape(len(tasks), -1) + ((ridge * weights * step).sum(axis=1)[:, None] + (ridge * step ** 2).sum(axis=1)[:, None] * STEPS)
        # The way is convex: the slope along it rises, and the lowest point lies where it crosses zero.
        after = np.where((rise > 0).any(axis=1), np.argmax(rise > 0, axis=1), len(STEPS))
        low, high = np.maximum(after - 1, 0), np.minimum(after, len(STEPS) - 1)
        all_, a, b = np.arange(len(tasks)), STEPS[low], STEPS[high]
        drop, climb = -rise[all_, low], rise[all_, high]
        share = np.where(low < high, a + (b - a) * drop / np.maximum(drop + climb, 1e-300), b)
        weights = np.where(done[:, None], weights, weights + share[:, None] * step)
        width = np.where(close & ~done, width / 4, width)
    raise RuntimeError(f"a model isn't within {accuracy} of its minimum after {max_passes} passes")
