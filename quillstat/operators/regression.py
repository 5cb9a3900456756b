"""Least squares with full inference, solved from one moments aggregation.

`fit_ols` reads the moments of [terms..., y], detects the rank of the design in
term order (a term that is a linear combination of earlier ones is aliased and
gets no coefficient), and solves the small normal equations on the Spark
driver. Everything row-level (fitted values, residuals, leverage, intervals,
influence) is then a column expression with the coefficients inlined as
literals, so it stays lazy, needs no second shuffle and runs inside generated
code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import distributions as D
from .moments import Moments, compute_moments

# Relative residual variance below which a term counts as collinear.
ALIAS_TOLERANCE = 1e-9


def _aliased_terms(scatter: np.ndarray, tol: float = ALIAS_TOLERANCE) -> list[bool]:
    """Sequential rank detection on the correlation scale, in term order."""
    p = scatter.shape[0]
    aliased = [False] * p
    diag = np.diag(scatter).astype(float)
    kept: list[int] = []
    for j in range(p):
        if not diag[j] > 0:
            aliased[j] = True
            continue
        if kept:
            skk = scatter[np.ix_(kept, kept)]
            skj = scatter[kept, j]
            resid = diag[j] - skj @ np.linalg.solve(skk, skj)
        else:
            resid = diag[j]
        if resid <= tol * diag[j]:
            aliased[j] = True
        else:
            kept.append(j)
    return aliased


@dataclass
class OLSFit:
    """A fitted linear model: bounded summary plus column expressions."""

    y: str
    terms: list[str]
    intercept: bool
    n: int
    coef: dict[str, float]          # kept terms (and 'Intercept') -> estimate
    aliased: dict[str, bool]
    kept: list[str]                 # kept slope terms, in order
    xbar: np.ndarray                # means of kept terms (zeros without intercept)
    ybar: float
    s_inv: np.ndarray               # inverse of the (centred or raw) kept scatter
    rss: float
    tss: float                      # centred total sum of squares
    tss_raw: float                  # uncentred sum of y^2

    @property
    def p(self) -> int:
        return len(self.kept) + (1 if self.intercept else 0)

    @property
    def df_resid(self) -> int:
        return self.n - self.p

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else math.nan

    @property
    def sigma(self) -> float:
        return math.sqrt(self.sigma2) if self.sigma2 == self.sigma2 else math.nan

    @property
    def r2(self) -> float:
        if self.intercept:
            return 1.0 - self.rss / self.tss if self.tss > 0 else math.nan
        return 1.0 - self.rss / self.tss_raw if self.tss_raw > 0 else math.nan

    @property
    def adj_r2(self) -> float:
        if self.df_resid <= 0:
            return math.nan
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / self.df_resid

    def coef_cov(self) -> tuple[list[str], np.ndarray]:
        """Unscaled (X'X)^-1 over ['Intercept'?] + kept terms."""
        if not self.intercept:
            return list(self.kept), self.s_inv.copy()
        k = len(self.kept)
        c = np.zeros((k + 1, k + 1))
        sx = self.s_inv @ self.xbar
        c[0, 0] = 1.0 / self.n + self.xbar @ sx
        c[0, 1:] = c[1:, 0] = -sx
        c[1:, 1:] = self.s_inv
        return ["Intercept"] + list(self.kept), c

    def loglik(self) -> float:
        n = self.n
        return -n / 2.0 * (math.log(2 * math.pi) + math.log(self.rss / n) + 1.0)

    def aic(self) -> float:
        return -2.0 * self.loglik() + 2.0 * self.p

    def bic(self) -> float:
        return -2.0 * self.loglik() + self.p * math.log(self.n)

    def step_aic(self) -> float:
        return self.n * math.log(self.rss / self.n) + 2.0 * self.p

    def coefficient_rows(self, level: float = 0.95) -> list[dict]:
        names, c = self.coef_cov()
        tq = float(D.t_ppf(0.5 + level / 2.0, self.df_resid)) if self.df_resid > 0 else math.nan
        se_of = {nm: math.sqrt(max(c[i, i], 0.0) * self.sigma2) for i, nm in enumerate(names)}
        out = []
        order = (["Intercept"] if self.intercept else []) + list(self.terms)
        for term in order:
            if term != "Intercept" and self.aliased.get(term):
                out.append(dict(term=term, estimate=None, std_error=None, t_value=None,
                                p_value=None, ci_low=None, ci_high=None, aliased=True))
                continue
            est = self.coef[term]
            se = se_of[term]
            t = est / se if se > 0 else math.nan
            p = float(D.t_two_sided_p(t, self.df_resid)) if t == t else math.nan
            out.append(dict(term=term, estimate=est, std_error=se, t_value=t, p_value=p,
                            ci_low=est - tq * se, ci_high=est + tq * se, aliased=False))
        return out

    # Column expressions -------------------------------------------------
    def fitted_col(self) -> Column:
        expr = F.lit(self.coef.get("Intercept", 0.0))
        for t in self.kept:
            expr = expr + F.lit(self.coef[t]) * F.col(t).cast("double")
        return expr

    def residual_col(self) -> Column:
        return F.col(self.y).cast("double") - self.fitted_col()

    def whitened_cols(self) -> list[Column]:
        """z = W (x - xbar) with W'W = s_inv, so leverage = 1/n + |z|^2."""
        k = len(self.kept)
        if k == 0:
            return []
        w = _whitener(self.s_inv)
        cols = []
        for r in range(k):
            expr = None
            for j, t in enumerate(self.kept):
                if w[r, j] == 0.0:
                    continue
                term = F.lit(float(w[r, j])) * (F.col(t).cast("double") - F.lit(float(self.xbar[j])))
                expr = term if expr is None else expr + term
            cols.append(expr if expr is not None else F.lit(0.0))
        return cols

    def leverage_col(self) -> Column:
        base = F.lit(1.0 / self.n) if self.intercept else F.lit(0.0)
        for z in self.whitened_cols():
            base = base + z * z
        return base

    def leverage_at(self, x: dict[str, float]) -> float:
        v = np.array([x[t] for t in self.kept], dtype=float) - self.xbar
        return (1.0 / self.n if self.intercept else 0.0) + float(v @ self.s_inv @ v)

    def predict_at(self, x: dict[str, float]) -> float:
        return self.coef.get("Intercept", 0.0) + sum(self.coef[t] * x[t] for t in self.kept)


def _whitener(s_inv: np.ndarray) -> np.ndarray:
    """Upper-triangular W with W'W = s_inv (Cholesky of the inverse)."""
    s_inv = (s_inv + s_inv.T) / 2.0
    try:
        low = np.linalg.cholesky(s_inv)
        return low.T
    except np.linalg.LinAlgError:
        vals, vecs = np.linalg.eigh(s_inv)
        return (vecs * np.sqrt(np.clip(vals, 0, None))).T


def fit_from_moments(m: Moments, y: str, terms: list[str], intercept: bool = True,
                     tol: float = ALIAS_TOLERANCE) -> OLSFit:
    """Solve least squares for y on terms from moments that contain both."""
    n = m.n
    if intercept:
        s = m.centred(terms) if terms else np.zeros((0, 0))
        sxy = m.centred(terms, [y])[:, 0] if terms else np.zeros(0)
        xbar_all = m.means(terms) if terms else np.zeros(0)
    else:
        s = m.raw(terms)
        sxy = m.raw(terms, [y])[:, 0]
        xbar_all = np.zeros(len(terms))
    syy_c = float(m.centred([y])[0, 0])
    syy_raw = float(m.raw([y])[0, 0])
    aliased_flags = _aliased_terms(s, tol) if terms else []
    kept_idx = [i for i, a in enumerate(aliased_flags) if not a]
    kept = [terms[i] for i in kept_idx]
    if kept:
        s_k = s[np.ix_(kept_idx, kept_idx)]
        s_inv = np.linalg.inv(s_k)
        b = s_inv @ sxy[kept_idx]
        fit_ss = float(sxy[kept_idx] @ b)
    else:
        s_inv = np.zeros((0, 0))
        b = np.zeros(0)
        fit_ss = 0.0
    ybar = float(m.means([y])[0])
    xbar = xbar_all[kept_idx] if kept else np.zeros(0)
    coef = {t: float(v) for t, v in zip(kept, b)}
    if intercept:
        coef["Intercept"] = ybar - float(xbar @ b) if kept else ybar
        rss = syy_c - fit_ss
    else:
        rss = syy_raw - fit_ss
    rss = max(rss, 0.0)
    return OLSFit(y=y, terms=list(terms), intercept=intercept, n=n, coef=coef,
                  aliased={t: a for t, a in zip(terms, aliased_flags)}, kept=kept,
                  xbar=xbar, ybar=ybar, s_inv=s_inv, rss=rss, tss=syy_c, tss_raw=syy_raw)


def fit_ols(df: DataFrame, y: str, terms: list[str], intercept: bool = True) -> OLSFit:
    """Fit y on terms over the complete rows of df (one aggregation)."""
    m = compute_moments(df, list(terms) + [y])
    return fit_from_moments(m, y, terms, intercept)


COEFFICIENT_SCHEMA = ("term string, estimate double, std_error double, t_value double, "
                      "p_value double, ci_low double, ci_high double, aliased boolean")


def coefficient_table(spark: SparkSession, fit: OLSFit, level: float = 0.95) -> DataFrame:
    """Estimate, standard error, t, p and confidence interval per coefficient."""
    return spark.createDataFrame(fit.coefficient_rows(level), COEFFICIENT_SCHEMA)


def with_fit_columns(df: DataFrame, fit: OLSFit) -> DataFrame:
    """Add fitted, residual and leverage columns (lazy projection)."""
    return (df.withColumn("fitted", fit.fitted_col())
              .withColumn("residual", fit.residual_col())
              .withColumn("leverage", fit.leverage_col()))


def simple_regressions(df: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """One straight line of y per predictor, all lines in one global aggregation.

    Each line uses the rows where y and that predictor are present. slope =
    Sxy/Sxx, intercept, slope standard error sqrt(RSS/(n-2)/Sxx) and R^2;
    slope statistics are null when Sxx is 0. One scan, no shuffle key.
    """
    yc = F.col(y).cast("double")
    exprs = []
    for i, x in enumerate(xs):
        xc = F.col(x).cast("double")
        both = xc.isNotNull() & yc.isNotNull()
        exprs += [
            F.count(F.when(both, 1)).alias(f"n{i}"),
            F.avg(F.when(both, xc)).alias(f"mx{i}"),
            F.avg(F.when(both, yc)).alias(f"my{i}"),
            F.covar_pop(F.when(both, xc), F.when(both, yc)).alias(f"cxy{i}"),
            F.var_pop(F.when(both, xc)).alias(f"vx{i}"),
            F.var_pop(F.when(both, yc)).alias(f"vy{i}"),
        ]
    wide = df.agg(*exprs)
    rows = []
    for i, x in enumerate(xs):
        n = F.col(f"n{i}")
        sxx = F.col(f"vx{i}") * n
        sxy = F.col(f"cxy{i}") * n
        syy = F.col(f"vy{i}") * n
        slope = F.when(sxx > 0, sxy / sxx)
        rss = F.greatest(syy - slope * sxy, F.lit(0.0))
        rows.append(F.struct(
            F.lit(x).alias("predictor"), n.cast("bigint").alias("n"), slope.alias("slope"),
            F.coalesce(F.col(f"my{i}") - slope * F.col(f"mx{i}"), F.col(f"my{i}")).alias("intercept"),
            F.when((sxx > 0) & (n > 2), F.sqrt(rss / (n - 2) / sxx)).alias("se_slope"),
            F.when((sxx > 0) & (syy > 0), sxy * sxy / (sxx * syy)).alias("r2"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
