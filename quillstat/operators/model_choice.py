"""Cross-validated comparison of classifiers of a 0/1 label.

All folds and parameters are fitted side by side. A pass over the rows gives what every model
needs for its next step, summed on the executors, so the Spark driver gets as much from four partitions as from four thousand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .classify import majority_votes
from .moments import Moments, compute_group_moments
from .nearest import nearest_points
from .resampling import next_in_shuffle


#: Numbers that travel together when tasks' sums are added up.
SLICE = 8192


@dataclass(frozen=True)
class Scorer:
    """log odds of label 1 = constant + x . linear + x' quadratic x."""

    constant: float
    linear: np.ndarray
    quadratic: np.ndarray | None = None

    def __call__(self, x: np.ndarray) -> np.ndarray:
        odds = self.constant + x @ self.linear
        return odds if self.quadratic is None else odds + ((x @ self.quadratic) * x).sum(axis=1)


def sum_over_rows(rows: DataFrame, body: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of body(x, y, fold) over all batches of `rows` (x array<double>, y double, fold int), as a flat array.

    The tasks' sums are cut into slices, which are added up on the executors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if b.num_rows:
                y = b.column("y").to_numpy()
                new = body(b.column("x").flatten().to_numpy().reshape(len(y), -1), y, b.column("fold").to_numpy()).ravel().astype(float)
                total = new if total is None else total + new
        if total is not None:
            yield as_batch({i: total[i:i + SLICE] for i in range(0, len(total), SLICE)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for at, values in zip(b.column("at").to_pylist(), b.column("part").to_pylist()):
                sums[at] = sums.get(at, 0) + np.frombuffer(values)
        if sums:
            yield as_batch(sums)

    def as_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["at", "part"])

    parts = rows.mapInArrow(run, "at long, part binary").repartition("at").mapInArrow(add, "at long, part binary").collect()
    return np.concatenate([np.frombuffer(r.part) for r in sorted(parts, key=lambda r: r.at)] or [np.zeros(0)])


def model_rows(df: DataFrame, features: list[str], label: str, fold: str) -> DataFrame:
    """The complete rows of `df` as x array<double>, y double and fold int."""
    return (df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("x"), F.col(label).cast("double").alias("y"), F.col(fold).cast("int").alias("fold"))
            .where(~F.exists("x", lambda v: v.isNull()) & F.col("y").isNotNull() & F.col("fold").isNotNull()))


def fit_logistic(rows: DataFrame, strengths: list[float], folds: int, tolerance: float = 1e-9, max_steps: int = 100) -> dict[tuple[float, int], Scorer]:
    """Logistic models that minimise summed log-loss + |w|^2 / (2 C) for each C in `strengths`, by Newton's method.

    One model for each C and held-out fold, and one from all rows under the fold -1. `rows` are those of
    `model_rows`. Raises RuntimeError if a model hasn't settled after `max_steps` passes.
    """
    keys = [(c, f) for c in strengths for f in (-1, *range(folds))]
    spread = sum_over_rows(rows, lambda x, y, fold: np.concatenate(([len(x)], x.sum(axis=0), (x ** 2).sum(axis=0))))
    p = (len(spread) - 1) // 2
    mean = spread[1:p + 1] / spread[0]
    scale = np.sqrt(np.maximum(spread[p + 1:] / spread[0] - mean ** 2, 0))
    scale[scale == 0] = 1
    held, upper = np.array([f for _, f in keys]), np.triu_indices(p + 1)
    # On the scale of standardised features the penalty of weight j is 1 / (C scale_j^2).
    penalty = np.array([np.r_[0, 1 / (c * scale ** 2)] for c, _ in keys])
    weights, loss, step = np.zeros((len(keys), p + 1)), np.full(len(keys), np.inf), np.zeros((len(keys), p + 1))
    for _ in range(max_steps):
        tried = weights + step

        def derivatives(x: np.ndarray, y: np.ndarray, fold: np.ndarray, tried=tried) -> np.ndarray:
            z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
            odds, learns = z @ tried.T, fold[:, None] != held
            chance = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            return np.column_stack([((np.logaddexp(0, odds) - y[:, None] * odds) * learns).sum(axis=0), ((y[:, None] - chance) * learns).T @ z,
                                    (chance * (1 - chance) * learns).T @ (z[:, upper[0]] * z[:, upper[1]])])

        found = sum_over_rows(rows, derivatives).reshape(len(keys), -1)
        new = found[:, 0] + (penalty * tried ** 2).sum(axis=1) / 2
        worse = new > loss + 1e-9 * np.abs(loss)
        hessian = np.zeros((len(keys), p + 1, p + 1))
        hessian[:, upper[0], upper[1]] = hessian[:, upper[1], upper[0]] = found[:, p + 2:]
        hessian += penalty[:, None] * np.eye(p + 1) + 1e-12 * np.eye(p + 1)
        ahead = np.linalg.solve(hessian, (found[:, 1:p + 2] - penalty * tried)[..., None])[..., 0]
        # A step that made things worse is halved; the others are taken.
        weights, loss, step = np.where(worse[:, None], weights, tried), np.where(worse, loss, new), np.where(worse[:, None], step / 2, ahead)
        if np.abs(step).max() < tolerance * max(1.0, np.abs(weights).max()):
            break
    else:
        raise RuntimeError(f"logistic models haven't settled after {max_steps} passes")
    return {key: Scorer(w[0] - (w[1:] * mean / scale).sum(), w[1:] / scale) for key, w in zip(keys, weights)}


def _discriminant(classes: list[Moments], names: list[str], quadratic: bool) -> Scorer | None:
    """Log odds between two Gaussian classes with empirical priors; None if a covariance is singular."""
    n = sum(m.n for m in classes)
    covs = [m.n * m.cov / (m.n - 1) if quadratic else sum(c.n * c.cov for c in classes) / (n - 2) for m in classes if m.n > 1 and n > 2]
    if len(covs) < 2 or any(np.linalg.matrix_rank(c) < len(names) for c in covs):
        return None
    inverse, means = [np.linalg.inv(c) for c in covs], [m.mean for m in classes]
    height = [math.log(m.n / n) - np.linalg.slogdet(c)[1] / 2 - mu @ i @ mu / 2 for m, c, i, mu in zip(classes, covs, inverse, means)]
    return Scorer(height[1] - height[0], inverse[1] @ means[1] - inverse[0] @ means[0], (inverse[0] - inverse[1]) / 2 if quadratic else None)


def fit_discriminants(df: DataFrame, features: list[str], label: str, fold: str, folds: int) -> dict[tuple[str, int], Scorer | None]:
    """Linear (`lda`, pooled covariance) and quadratic (`qda`) discriminants without each fold, and from all rows under -1. One pass."""
    groups = compute_group_moments(df, features, [fold, label])

    def moments(held: int, value: int) -> Moments:
        parts = [m for (f, y), m in groups.items() if f != held and y == value]
        n = sum(m.n for m in parts)
        mean = sum(m.n * m.mean for m in parts) / n if n else np.zeros(len(features))
        return Moments(n, features, mean, sum(m.n * (m.cov + np.outer(m.mean - mean, m.mean - mean)) for m in parts) / n if n else np.zeros((len(features),) * 2))

    return {(name, f): _discriminant([moments(f, 0), moments(f, 1)], features, name == "qda") for name in ("lda", "qda") for f in (-1, *range(folds))}


def held_out_counts(rows: DataFrame, models: list[dict[int, Scorer | None]]) -> np.ndarray:
    """Per model tn, fp, fn and tp, each row scored by the version that held out its fold; all in one pass. Chances of 0.5 count as 1."""
    def count(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
        out = np.zeros((len(models), 4))
        for i, versions in enumerate(models):
            for f in np.unique(fold):
                mine = fold == f
                if versions[f]:
                    out[i] += np.bincount((2 * y[mine] + (versions[f](x[mine]) >= 0)).astype(int), minlength=4)
        return out

    return sum_over_rows(rows, count).reshape(-1, 4)


def knn_held_out_counts(df: DataFrame, id_col: str, features: list[str], label: str, fold: str, folds: int, ks: list[int]) -> dict[int, np.ndarray]:
    """tn, fp, fn and tp of the majority vote of the k nearest rows of the other folds, for every k from one search.

    Squared distances are compared to six decimals; ties go to the smaller id, tied votes to the nearest row's label.
    """
    rows = df.select(F.col(id_col).alias("id"), *features, F.col(label).cast("int").alias("label"), F.col(fold).cast("int").alias("fold"))
    given = rows.select("id", *features, "label", F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))).alias("fold"))
    votes = majority_votes(nearest_points(rows.drop("label"), given, "id", features, max(ks), by="fold", decimals=6), "label", ks)
    # Rows with equal features in the same fold get the same answer.
    place = [F.col(f).cast("double").alias(f"at{i}") for i, f in enumerate(features)]
    alike = rows.groupBy(F.col("fold").alias("group"), *place, "label").count()
    guesses = alike.join(votes, ["group", *[f"at{i}" for i in range(len(features))]]).select("label", "count", F.posexplode("guess").alias("i", "guess"))
    counts = guesses.groupBy("i", (2 * F.col("label") + F.col("guess")).alias("cell")).agg(F.sum("count").alias("n")).collect()
    out = {k: np.zeros(4) for k in ks}
    for r in counts:
        out[ks[r.i]][r.cell] = r.n
    return out


def save_scorer(spark, scorer: Scorer, path: str) -> None:
    """Write a fitted model as a one-row Parquet table."""
    quadratic = None if scorer.quadratic is None else scorer.quadratic.ravel().tolist()
    spark.createDataFrame([(float(scorer.constant), scorer.linear.tolist(), quadratic)], "constant double, linear array<double>, quadratic array<double>").write.parquet(path)


def load_scorer(spark, path: str) -> Scorer:
    """Read a model that `save_scorer` wrote."""
    row = spark.read.parquet(path).first()
    return Scorer(row.constant, np.array(row.linear), None if row.quadratic is None else np.array(row.quadratic).reshape(len(row.linear), -1))


def permutation_importance(df: DataFrame, id_col: str, features: list[str], label: str, score: Callable[[np.ndarray], np.ndarray], repeats: int, seed: int) -> list[tuple[str, float, float]]:
    """(feature, mean, standard deviation) of the accuracy that a classifier loses when one feature is shuffled over the rows.

    `score` maps rows of features to a number that is at least 0 for label 1.
    """
    copies = df.select(id_col, *[F.col(f).cast("double").alias(f) for f in features], label, F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    shuffled = next_in_shuffle(copies, features, F.md5(F.concat_ws(":", F.lit(str(seed)), "repeat", id_col)), "repeat")
    rows = model_rows(shuffled.withColumns({f"__{f}": F.col("shuffled")[f] for f in features}), [*features, *[f"__{f}" for f in features]], label, "repeat")
    p = len(features)

    def correct(x: np.ndarray, y: np.ndarray, repeat: np.ndarray) -> np.ndarray:
        right = [np.ones(len(x))]
        for j in range(-1, p):
            changed = x[:, :p].copy()
            if j >= 0:
                changed[:, j] = x[:, p + j]
            right.append((score(changed) >= 0) == y)
        return np.stack([np.bincount(repeat, weights=r, minlength=repeats) for r in right])

    n, base, *own = sum_over_rows(rows, correct).reshape(p + 2, repeats)
    return [(f, float(((base - o) / n).mean()), float(((base - o) / n).std(ddof=1))) for f, o in zip(features, own)]
