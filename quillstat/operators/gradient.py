"""Full-batch gradient descent from zero on standardised features.

Squared loss: the mean gradient 2 E[e x] is linear in the weights, so every
epoch is evaluated from one moments aggregation of [x, y] with no further scan.

Absolute loss: the gradient E[sign(e) x] is piecewise constant in the weights.
From the current weights one aggregation gives the gradient g and, for every
row, the epoch at which its residual would change sign if g stayed fixed; the
minimum over rows tells how many epochs can be taken at once with exactly that
gradient. Each block is therefore exact and costs two aggregations; the number
of blocks is the number of sign changes met (at most the number of epochs).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .moments import compute_moments


def standardise_population(df: DataFrame, cols: list[str]) -> tuple[DataFrame, dict]:
    """(x - mean) / population sd, a zero deviation replaced by 1."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    scale = {}
    for i, c in enumerate(cols):
        s = stats[f"s{i}"]
        scale[c] = (stats[f"m{i}"], s if s and s > 0 else 1.0)
    out = df.select(*[((F.col(c).cast("double") - F.lit(scale[c][0])) / F.lit(scale[c][1])).alias(c)
                      for c in cols], *[c for c in df.columns if c not in cols])
    return out, scale


def _squared_loss(m, xs, y, epochs, eta):
    n = m.n
    ex = m.means(xs)
    ey = float(m.means([y])[0])
    exx = m.raw(xs) / n
    exy = m.raw(xs, [y])[:, 0] / n
    w = np.zeros(len(xs))
    b = 0.0
    for _ in range(epochs):
        # mean of 2 e x and 2 e with e = w.x + b - y
        gw = 2.0 * (exx @ w + ex * b - exy)
        gb = 2.0 * (ex @ w + b - ey)
        w = w - eta * gw
        b = b - eta * gb
    return w, b


def _mse(m, xs, y, w, b) -> float:
    n = m.n
    cols = xs + [y]
    raw = m.raw(cols) / n
    mean = m.means(cols)
    v = np.concatenate([w, [-1.0]])
    # E[(v'z + b)^2] = v'E[zz']v + 2 b v'E[z] + b^2
    return float(v @ raw @ v + 2.0 * b * (v @ mean) + b * b)


def _absolute_loss(data: DataFrame, xs, y, epochs, eta):
    w = np.zeros(len(xs))
    b = 0.0
    done = 0
    while done < epochs:
        e = F.lit(b)
        for j, x in enumerate(xs):
            e = e + F.lit(float(w[j])) * F.col(x)
        e = e - F.col(y)
        sign = F.signum(e)
        g = data.agg(*[F.avg(sign * F.col(x)).alias(f"g{j}") for j, x in enumerate(xs)],
                     F.avg(sign).alias("gb")).collect()[0]
        gw = np.array([g[f"g{j}"] for j in range(len(xs))], dtype=float)
        gb = float(g["gb"])
        # Residual after k more epochs with this gradient: e - k * eta * (gw.x + gb).
        slope = F.lit(eta * gb)
        for j, x in enumerate(xs):
            slope = slope + F.lit(float(eta * gw[j])) * F.col(x)
        # Step k (0-based) uses sign(e - k * slope). All steps 0..K-1 keep the
        # current signs when K <= ceil(e / slope) for rows moving towards 0, and
        # K = 1 for rows now exactly at 0 that move.
        k_row = F.when(e == 0, F.when(slope != 0, F.lit(1.0))).when(
            e * slope > 0, F.ceil(e / slope).cast("double"))
        first = data.agg(F.min(k_row).alias("k")).collect()[0]["k"]
        step = epochs - done if first is None else int(max(1, min(epochs - done, first)))
        w = w - step * eta * gw
        b = b - step * eta * gb
        done += step
    return w, b


def gradient_descent(spark: SparkSession, df: DataFrame, y: str, xs: list[str],
                     epochs: int = 1000, eta: float = 1e-4) -> DataFrame:
    """Weights after `epochs` full-batch steps under squared and absolute loss.

    One row per loss and term (features in order, then 'bias'), with the final
    weight and the mean squared error at the final weights.
    """
    data = df.select(*xs, y).na.drop()
    data, _ = standardise_population(data, xs)
    data = data.select(*xs, F.col(y).cast("double").alias(y)).persist()
    m = compute_moments(data, xs + [y])
    rows = []
    w, b = _squared_loss(m, xs, y, epochs, eta)
    mse = _mse(m, xs, y, w, b)
    rows += [("squared", x, float(w[j]), mse) for j, x in enumerate(xs)] + [("squared", "bias", float(b), mse)]
    w, b = _absolute_loss(data, xs, y, epochs, eta)
    mse = _mse(m, xs, y, w, b)
    rows += [("absolute", x, float(w[j]), mse) for j, x in enumerate(xs)] + [("absolute", "bias", float(b), mse)]
    data.unpersist()
    return spark.createDataFrame(rows, "loss string, term string, weight double, final_mse double")
