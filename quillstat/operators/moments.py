"""One distributed aggregation of first and second moments.

`compute_moments` reduces a table to n, the column means and the population
covariance matrix of a list of columns in a single Spark aggregation (partial
aggregation on every partition, one small final merge). Spark's `covar_pop`
merges partial results with the pairwise update of Chan, Golub and LeVeque, so
large offsets do not cancel catastrophically. Many columns are reduced by the same
update in NumPy. Only the p x p summary reaches
the Spark driver; every linear model, ANOVA, VIF, selection path, ridge, lasso,
PCA, PCR and PLS solve in this package starts from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Widest moment matrix collected to the Spark driver (p x p doubles).
MAX_MOMENT_COLUMNS = 400
# From this many columns on, the generated code of one covar_pop per pair is so long that every row costs far more than in NumPy.
WIDE_MOMENT_COLUMNS = 12


@dataclass
class Moments:
    """n, means and population covariance of named columns (one group)."""

    n: int
    names: list[str]
    mean: np.ndarray
    cov: np.ndarray
    key: tuple = field(default_factory=tuple)

    def index(self, cols) -> list[int]:
        return [self.names.index(c) for c in cols]

    def centred(self, a, b=None) -> np.ndarray:
        """Centred cross-product matrix S_ab = sum (a - mean a)(b - mean b)'."""
        b = a if b is None else b
        return self.n * self.cov[np.ix_(self.index(a), self.index(b))]

    def raw(self, a, b=None) -> np.ndarray:
        """Uncentred cross-product matrix sum a b'."""
        b = a if b is None else b
        ia, ib = self.index(a), self.index(b)
        return self.n * (self.cov[np.ix_(ia, ib)] + np.outer(self.mean[ia], self.mean[ib]))

    def means(self, cols) -> np.ndarray:
        return self.mean[self.index(cols)]

    def minus_rows(self, other: "Moments") -> "Moments":
        """Moments of the rows in self but not in `other` (a subset of them)."""
        n = self.n - other.n
        if n <= 0:
            raise ValueError("removing all rows")
        mean = (self.n * self.mean - other.n * other.mean) / n
        d_self = self.mean - mean
        d_other = other.mean - mean
        scatter = (self.n * (self.cov + np.outer(d_self, d_self))
                   - other.n * (other.cov + np.outer(d_other, d_other)))
        return Moments(n, list(self.names), mean, scatter / n, self.key)


def _cov_name(i: int, j: int) -> str:
    return f"__cov_{i}_{j}"


def moments_agg_exprs(cols: list[str]) -> list:
    exprs = [F.count(F.lit(1)).alias("__n")]
    exprs += [F.avg(F.col(c).cast("double")).alias(f"__mean_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            exprs.append(F.covar_pop(F.col(a).cast("double"), F.col(cols[j]).cast("double"))
                         .alias(_cov_name(i, j)))
    return exprs


def _row_to_moments(row, cols: list[str], key: tuple = ()) -> Moments:
    p = len(cols)
    n = int(row["__n"])
    mean = np.array([row[f"__mean_{i}"] if row[f"__mean_{i}"] is not None else np.nan
                     for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[_cov_name(i, j)]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return Moments(n, list(cols), mean, cov, key)


def compute_moments(df: DataFrame, cols: list[str], drop_incomplete: bool = True) -> Moments:
    """Moments of `cols` over the complete rows of `df`, in one scan."""
    if drop_incomplete and len(cols) >= WIDE_MOMENT_COLUMNS:
        return compute_moments_wide(df, cols)
    if len(cols) > MAX_MOMENT_COLUMNS:
        raise ValueError(f"{len(cols)} columns exceed the moment limit {MAX_MOMENT_COLUMNS}")
    data = df.select([F.col(c).cast("double").alias(c) for c in cols])
    if drop_incomplete:
        data = data.na.drop()
    row = data.agg(*moments_agg_exprs(cols)).collect()[0]
    return _row_to_moments(row, cols)


def compute_group_moments(df: DataFrame, cols: list[str], by: list[str],
                          max_groups: int = 100000) -> dict[tuple, Moments]:
    """Moments per group; the group count is checked before collecting."""
    data = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    grouped = data.groupBy(*by).agg(*moments_agg_exprs(cols))
    rows = grouped.limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        raise ValueError(f"more than {max_groups} groups; solve per group on the executors")
    return {tuple(r[b] for b in by): _row_to_moments(r, cols, tuple(r[b] for b in by))
            for r in rows}


def compute_moments_wide(df: DataFrame, cols: list[str]) -> Moments:
    """Moments of many columns: per-partition NumPy blocks merged with Chan's pairwise update.

    Each task reduces its complete rows to (n, mean, centred scatter) with one
    matrix product per Arrow batch; the Spark driver merges one p x p block per
    partition. Used for wide designs (spline bases, many indicators) where one
    `covar_pop` expression per pair would be slow to generate.
    """
    import pandas as pd

    if len(cols) > MAX_MOMENT_COLUMNS:
        raise ValueError(f"{len(cols)} columns exceed the moment limit {MAX_MOMENT_COLUMNS}")
    p = len(cols)

    def run(batches):
        n, mean, scatter = 0, np.zeros(p), np.zeros((p, p))
        for pdf in batches:
            x = pdf.to_numpy(float)
            if len(x) == 0:
                continue
            bm = x.mean(axis=0)
            d = x - bm
            bs = d.T @ d
            n, mean, scatter = _chan_merge(n, mean, scatter, len(x), bm, bs)
        if n:
            yield pd.DataFrame({"n": [n], "mean": [mean.tolist()], "scatter": [scatter.ravel().tolist()]})

    data = df.select([F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    parts = data.mapInPandas(run, "n long, mean array<double>, scatter array<double>").collect()
    n, mean, scatter = 0, np.zeros(p), np.zeros((p, p))
    for r in parts:
        n, mean, scatter = _chan_merge(n, mean, scatter, int(r["n"]), np.array(r["mean"]),
                                       np.array(r["scatter"]).reshape(p, p))
    if n == 0:
        return Moments(0, list(cols), np.full(p, np.nan), np.full((p, p), np.nan))
    return Moments(n, list(cols), mean, scatter / n)


def _chan_merge(na, ma, sa, nb, mb, sb):
    if na == 0:
        return nb, mb, sb
    n = na + nb
    delta = mb - ma
    return n, ma + delta * (nb / n), sa + sb + np.outer(delta, delta) * (na * nb / n)


def standardized_moments(m: Moments, cols: list[str], keep: list[str]) -> tuple[Moments, dict]:
    """Moments of z = (x - mean) / population sd for `cols`, plus unchanged `keep` columns.

    Derived algebraically from `m`, so standardising costs no further scan.
    Returns the new moments (names `cols` + `keep`) and {col: (mean, sd)}.
    """
    names = list(cols) + list(keep)
    idx = m.index(names)
    cov = m.cov[np.ix_(idx, idx)].copy()
    mean = m.mean[idx].copy()
    scale = {}
    for i, c in enumerate(cols):
        sd = float(np.sqrt(max(cov[i, i], 0.0)))
        sd = sd if sd > 0 else 1.0
        scale[c] = (float(mean[i]), sd)
        cov[i, :] /= sd
        cov[:, i] /= sd
        mean[i] = 0.0
    return Moments(m.n, names, mean, cov, m.key), scale
