"""Penalised and reduced-rank regression with leave-one-out error.

Ridge (free intercept): with Sxx = V diag(l) V' and z = V'(x - xbar), the fit
and the leverage under penalty a are sums over components of z_j g_j/(l_j + a)
and z_j^2/(l_j + a); the leave-one-out residual e/(1 - h) is exact for any
quadratic penalty, so every penalty is scored in one scan (rows x penalties,
reduced by partial aggregation on the penalty index).

Principal-component regression with components fixed on all rows: the scores
are uncorrelated, so the fit and leverage for m components are prefix sums
over components; all m are scored in the same single scan.

Lasso and partial least squares refit per left-out row: the moments without
row i are a rank-one downdate of the full moments, so each executor refits the
rows of its partition from the broadcast p x p summary (vectorised over the
rows of an Arrow batch) and only per-penalty sums of squared errors are
shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .moments import Moments


def _eig_desc(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vals, vecs = np.linalg.eigh((s + s.T) / 2.0)
    order = np.argsort(vals)[::-1]
    return vals[order], vecs[:, order]


def _project(xs: list[str], mean: np.ndarray, vecs: np.ndarray, k: int):
    cols = []
    for j in range(k):
        expr = None
        for i, x in enumerate(xs):
            term = F.lit(float(vecs[i, j])) * (F.col(x).cast("double") - F.lit(float(mean[i])))
            expr = term if expr is None else expr + term
        cols.append(expr.alias(f"__z{j}"))
    return cols


def lookup(values: list, index) -> "F.Column":
    """values[index] for a 0-based integer column, from a literal array."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _score_partitions(df: DataFrame, cols: list[str], keys: list, score) -> DataFrame:
    """Sum per-key squared errors over all rows with vectorised NumPy in each task.

    `score(block)` maps an (rows x len(cols)) array to an (rows x len(keys))
    array of squared errors. Only one (key, sum, count) row per key and task is
    shuffled; returns (key index `i`, loocv_mse).
    """
    k = len(keys)

    def run(batches):
        sums = np.zeros(k)
        count = 0
        for pdf in batches:
            block = pdf[cols].to_numpy(float)
            if len(block) == 0:
                continue
            sums += np.asarray(score(block)).sum(axis=0)
            count += len(block)
        if count:
            yield pd.DataFrame({"i": np.arange(k, dtype=np.int32), "sq": sums,
                                "cnt": np.full(k, count, dtype=np.int64)})

    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    parts = data.mapInPandas(run, "i int, sq double, cnt long")
    return parts.groupBy("i").agg((F.sum("sq") / F.sum("cnt")).alias("loocv_mse"))


def ridge_loocv(df: DataFrame, m: Moments, y: str, xs: list[str], alphas: list[float]) -> DataFrame:
    """Leave-one-out MSE of ridge (RSS + a |beta|^2, free intercept) for every penalty.

    Returns (i, alpha, loocv_mse).
    """
    n = m.n
    s = m.centred(xs)
    sxy = m.centred(xs, [y])[:, 0]
    lam, vecs = _eig_desc(s)
    g = vecs.T @ sxy
    xbar = m.means(xs)
    ybar = float(m.means([y])[0])
    inv = 1.0 / (lam[:, None] + np.asarray(alphas, dtype=float)[None, :])

    def score(block):
        z = (block[:, :-1] - xbar) @ vecs
        fit = (z * g) @ inv
        lev = 1.0 / n + (z * z) @ inv
        return ((block[:, -1:] - ybar - fit) / (1.0 - lev)) ** 2

    out = _score_partitions(df, list(xs) + [y], alphas, score)
    return out.select("i", lookup(alphas, F.col("i")).alias("alpha"), "loocv_mse")


def pcr_loocv(df: DataFrame, m: Moments, y: str, xs: list[str]) -> DataFrame:
    """Leave-one-out MSE of regression on the first m fixed principal components, m = 1..p.

    `xs` must already be the (standardised) columns whose covariance defines
    the components. Returns (m, loocv_mse).
    """
    n = m.n
    s = m.centred(xs)
    lam, vecs = _eig_desc(s)
    xbar = m.means(xs)
    ybar = float(m.means([y])[0])
    sxy = m.centred(xs, [y])[:, 0]
    g = vecs.T @ sxy
    p = len(xs)
    ok = lam > 1e-12 * max(lam[0], 1e-300)
    coef = np.where(ok, g / np.where(ok, lam, 1.0), 0.0)
    inv = np.where(ok, 1.0 / np.where(ok, lam, 1.0), 0.0)

    def score(block):
        z = (block[:, :-1] - xbar) @ vecs
        fit = np.cumsum(z * coef, axis=1)
        lev = 1.0 / n + np.cumsum(z * z * inv, axis=1)
        return ((block[:, -1:] - ybar - fit) / (1.0 - lev)) ** 2

    out = _score_partitions(df, list(xs) + [y], list(range(1, p + 1)), score)
    return out.select((F.col("i") + 1).alias("m"), "loocv_mse")


def ols_loocv_many(df: DataFrame, fits: list, cols_of: list[list[str]], y: str) -> DataFrame:
    """Exact leave-one-out MSE, mean of (e / (1 - h))^2, of several least-squares fits in one scan.

    `fits[i]` is a fitted model (with intercept) over the columns `cols_of[i]`.
    Returns (i, loocv_mse).
    """
    cols = sorted({c for cs in cols_of for c in cs})
    pos = {c: j for j, c in enumerate(cols)}
    parts = []
    for fit in fits:
        idx = [pos[t] for t in fit.kept]
        b = np.array([fit.coef[t] for t in fit.kept])
        parts.append((idx, b, float(fit.coef["Intercept"]), fit.xbar, fit.s_inv, fit.n))

    def score(block):
        x, yv = block[:, :-1], block[:, -1]
        out = np.empty((len(block), len(parts)))
        for j, (idx, b, b0, xbar, s_inv, n) in enumerate(parts):
            xk = x[:, idx]
            e = yv - b0 - xk @ b
            d = xk - xbar
            h = 1.0 / n + np.einsum("bi,ij,bj->b", d, s_inv, d)
            out[:, j] = (e / (1.0 - h)) ** 2
        return out

    return _score_partitions(df, cols + [y], list(range(len(fits))), score)


def lasso_cd(sxx: np.ndarray, sxy: np.ndarray, m: np.ndarray, alpha: float, beta0: np.ndarray,
             tol: float = 1e-12, max_sweeps: int = 200000) -> np.ndarray:
    """Coordinate descent for RSS/(2m) + alpha |beta|_1 on centred moments, vectorised over rows.

    sxx: (B, p, p), sxy: (B, p), m: (B,) row counts, beta0: (B, p) warm start.
    """
    beta = beta0.copy()
    diag = np.einsum("bii->bi", sxx)
    thresh = alpha * m
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(beta.shape[1]):
            rho = sxy[:, j] - np.einsum("bk,bk->b", sxx[:, j, :], beta) + diag[:, j] * beta[:, j]
            new = np.sign(rho) * np.maximum(np.abs(rho) - thresh, 0.0) / np.where(diag[:, j] > 0, diag[:, j], 1.0)
            new = np.where(diag[:, j] > 0, new, 0.0)
            change = np.abs(new - beta[:, j])
            scale = np.maximum(np.abs(new), 1.0)
            biggest = max(biggest, float(np.max(change / scale)) if change.size else 0.0)
            beta[:, j] = new
        if biggest < tol:
            break
    return beta


def _downdate(m: Moments, cols: list[str], batch: np.ndarray):
    """Centred scatter and means of all rows but each row of `batch` (B, q)."""
    n = m.n
    mean = m.means(cols)
    scatter = m.centred(cols)
    d = batch - mean
    mean_out = (n * mean - batch) / (n - 1)
    scatter_out = scatter[None, :, :] - (n / (n - 1.0)) * np.einsum("bi,bj->bij", d, d)
    return mean_out, scatter_out


def lasso_loocv(df: DataFrame, m: Moments, y: str, xs: list[str], alphas: list[float]) -> DataFrame:
    """Leave-one-out MSE of the lasso for every penalty, refitting per left-out row.

    Returns (i, loocv_mse). Penalties are solved from largest to smallest with
    warm starts.
    """
    cols = list(xs) + [y]
    p = len(xs)
    order = sorted(range(len(alphas)), key=lambda i: -alphas[i])

    def run(batches):
        for pdf in batches:
            data = pdf[cols].to_numpy(float)
            if len(data) == 0:
                continue
            mean_o, scat_o = _downdate(m, cols, data)
            sxx = scat_o[:, :p, :p]
            sxy = scat_o[:, :p, p]
            count = np.full(len(data), m.n - 1.0)
            beta = np.zeros((len(data), p))
            sums = np.zeros(len(alphas))
            for i in order:
                beta = lasso_cd(sxx, sxy, count, alphas[i], beta)
                pred = mean_o[:, p] + np.einsum("bj,bj->b", data[:, :p] - mean_o[:, :p], beta)
                sums[i] = float(np.sum((data[:, p] - pred) ** 2))
            yield pd.DataFrame({"i": np.arange(len(alphas), dtype=np.int32), "sq": sums,
                                "cnt": np.full(len(alphas), len(data), dtype=np.int64)})

    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    parts = data.mapInPandas(run, "i int, sq double, cnt long")
    return parts.groupBy("i").agg((F.sum("sq") / F.sum("cnt")).alias("loocv_mse"))


def lasso_full(m: Moments, y: str, xs: list[str], alpha: float) -> np.ndarray:
    p = len(xs)
    sxx = m.centred(xs)[None]
    sxy = m.centred(xs, [y])[:, 0][None]
    return lasso_cd(sxx, sxy, np.array([float(m.n)]), alpha, np.zeros((1, p)))[0]


def pls_coefficients(sxx: np.ndarray, sxy: np.ndarray, n_comp: int) -> np.ndarray:
    """Single-response kernel PLS on centred moments, vectorised over rows.

    sxx: (B, p, p), sxy: (B, p). Returns (B, n_comp, p): the coefficient vector
    after 1..n_comp components. Weight vectors are the current X'y; X and y are
    deflated by each component (Dayal and MacGregor's kernel algorithm).
    """
    b, p = sxy.shape
    xty = sxy.copy()
    rs = np.zeros((b, n_comp, p))
    ps = np.zeros((b, n_comp, p))
    coefs = np.zeros((b, n_comp, p))
    beta = np.zeros((b, p))
    for a in range(n_comp):
        norm = np.linalg.norm(xty, axis=1, keepdims=True)
        w = np.where(norm > 0, xty / np.where(norm > 0, norm, 1.0), 0.0)
        r = w - np.einsum("bj,bji->bi", np.einsum("bji,bi->bj", ps[:, :a], w), rs[:, :a])
        sr = np.einsum("bij,bj->bi", sxx, r)
        tt = np.einsum("bi,bi->b", r, sr)
        safe = np.where(tt > 0, tt, 1.0)
        pa = np.where(tt[:, None] > 0, sr / safe[:, None], 0.0)
        qa = np.where(tt > 0, np.einsum("bi,bi->b", r, xty) / safe, 0.0)
        xty = xty - pa * (qa * tt)[:, None]
        rs[:, a], ps[:, a] = r, pa
        beta = beta + r * qa[:, None]
        coefs[:, a] = beta
    return coefs


def pls_loocv(df: DataFrame, m: Moments, y: str, xs: list[str]) -> DataFrame:
    """Leave-one-out MSE of PLS with 1..p components, refitting per left-out row.

    Returns (m, loocv_mse).
    """
    cols = list(xs) + [y]
    p = len(xs)

    def run(batches):
        for pdf in batches:
            data = pdf[cols].to_numpy(float)
            if len(data) == 0:
                continue
            mean_o, scat_o = _downdate(m, cols, data)
            coefs = pls_coefficients(scat_o[:, :p, :p], scat_o[:, :p, p], p)
            dx = data[:, :p] - mean_o[:, :p]
            pred = mean_o[:, p][:, None] + np.einsum("bj,baj->ba", dx, coefs)
            sq = np.sum((data[:, p][:, None] - pred) ** 2, axis=0)
            yield pd.DataFrame({"m": np.arange(1, p + 1, dtype=np.int32), "sq": sq,
                                "cnt": np.full(p, len(data), dtype=np.int64)})

    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    parts = data.mapInPandas(run, "m int, sq double, cnt long")
    return parts.groupBy("m").agg((F.sum("sq") / F.sum("cnt")).alias("loocv_mse"))


def flag_best(df: DataFrame, key: str, value: str, prefer: str = "smaller") -> DataFrame:
    """Mark the row with the least `value`; ties to the smaller (or larger) key.

    The input is one row per tuning value (a bounded table).
    """
    from pyspark.sql.window import Window

    order_key = F.col(key).asc() if prefer == "smaller" else F.col(key).desc()
    w = Window.orderBy(F.col(value).asc(), order_key)
    return df.withColumn("best", F.row_number().over(w) == 1)
