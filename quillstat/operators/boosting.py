"""Gradient boosting of depth-one trees (stumps) under squared loss, from binned sufficient statistics.

Each feature is cut into at most `bins` bins at quantile split points. A stump
model is additive: F(x) = f0 + sum_j g_j(bin_j(x)). For squared loss the
residual sum in bin b of feature j is

    R[j, b] = Y[j, b] - f0 N[j, b] - sum_{j', b'} C[j, b, j', b'] g_j'[b'],

where Y and N are per-bin sums of y and counts, and C counts rows falling in
bin b of feature j and bin b' of feature j'. One Spark aggregation yields Y, N
and C (size p^2 bins^2, independent of the row count); every boosting round
then runs on that summary, exactly as it would on the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_points(df: DataFrame, feats: list[str], bins: int) -> list[np.ndarray]:
    """Up to bins - 1 distinct approximate quantile split points per feature (one aggregation)."""
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, 10000).alias(f) for f in feats]).collect()[0]
    return [np.unique(np.asarray(row[f] or [], dtype=float)) for f in feats]


def bin_column(col: str, cuts: np.ndarray) -> Column:
    """Bin index: number of split points strictly below the value (value <= cut goes left)."""
    expr = F.lit(0)
    for c in cuts:
        expr = expr + (F.col(col).cast("double") > F.lit(float(c))).cast("int")
    return expr


def cooccurrence(df: DataFrame, feats: list[str], label: str, cuts: list[np.ndarray], bins: int):
    """Per-bin label sums Y, counts N and pairwise bin counts C, over the rows without nulls."""
    p = len(feats)
    values = df.select(*[F.col(f).cast("double").alias(f"__b{j}") for j, f in enumerate(feats)], F.col(label).cast("double").alias("__y"))

    def run(batches):
        import pandas as pd

        y = np.zeros((p, bins))
        n = np.zeros((p, bins))
        c = np.zeros((p, bins, p, bins))
        for pdf in batches:
            pdf = pdf.dropna()
            b = np.column_stack([np.searchsorted(cuts[j], pdf[f"__b{j}"].to_numpy(), side="left") for j in range(p)])
            sy = pdf["__y"].to_numpy()
            for j in range(p):
                y[j] += np.bincount(b[:, j], weights=sy, minlength=bins)
                n[j] += np.bincount(b[:, j], minlength=bins)
                for k in range(p):
                    pair = b[:, j] * bins + b[:, k]
                    c[j, :, k, :] += np.bincount(pair, minlength=bins * bins).reshape(bins, bins)
        yield pd.DataFrame({"y": [y.ravel().tolist()], "n": [n.ravel().tolist()], "c": [c.ravel().tolist()]})

    parts = values.mapInPandas(run, "y array<double>, n array<double>, c array<double>").collect()
    y = sum(np.array(r["y"]) for r in parts).reshape(p, bins)
    n = sum(np.array(r["n"]) for r in parts).reshape(p, bins)
    c = sum(np.array(r["c"]) for r in parts).reshape(p, bins, p, bins)
    return y, n, c


def boost_stumps(y: np.ndarray, n: np.ndarray, c: np.ndarray, rounds: int, rate: float):
    """Squared-loss boosting of stumps on the binned summary.

    Returns (f0, g with shape (p, bins), gains per feature).
    """
    p, bins = n.shape
    total_n = n[0].sum()
    f0 = y[0].sum() / total_n
    g = np.zeros((p, bins))
    gains = np.zeros(p)
    for _ in range(rounds):
        r = y - f0 * n - np.einsum("abcd,cd->ab", c, g)
        best = (0.0, -1, -1, 0.0, 0.0)
        for j in range(p):
            sl = np.cumsum(r[j])[:-1]
            nl = np.cumsum(n[j])[:-1]
            s, m = r[j].sum(), n[j].sum()
            ok = (nl > 0) & (m - nl > 0)
            if not ok.any():
                continue
            gain = np.where(ok, sl ** 2 / np.where(ok, nl, 1) + (s - sl) ** 2 / np.where(ok, m - nl, 1)
                            - s ** 2 / m, -np.inf)
            t = int(np.argmax(gain))
            if gain[t] > best[0]:
                best = (float(gain[t]), j, t, sl[t] / nl[t], (s - sl[t]) / (m - nl[t]))
        gain, j, t, left, right = best
        if j < 0:
            break
        g[j, : t + 1] += rate * left
        g[j, t + 1:] += rate * right
        gains[j] += gain
    return f0, g, gains


def stump_prediction(feats: list[str], cuts: list[np.ndarray], f0: float, g: np.ndarray) -> Column:
    """The boosted model as a column expression: f0 plus a lookup per feature's bin."""
    expr = F.lit(float(f0))
    for j, f in enumerate(feats):
        table = F.array(*[F.lit(float(v)) for v in g[j]])
        expr = expr + F.element_at(table, bin_column(f, cuts[j]) + 1)
    return expr
