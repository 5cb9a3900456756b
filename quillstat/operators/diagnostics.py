"""Regression diagnostics as column expressions after one fit.

Leverage comes from the whitened design (h = 1/n + |W(x - xbar)|^2), never from
the n x n hat matrix; standardised and studentised residuals, Cook's distance,
DFFITS, COVRATIO and DFBETAS are closed-form functions of e, h and the fit's
summary, so the whole table is one projection with no shuffle.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import distributions as D
from .regression import OLSFit


def influence_columns(df: DataFrame, fit: OLSFit) -> DataFrame:
    """Add e, leverage, r (standardised), t (studentised), s_i2, cooks_d, dffits, covratio."""
    n, p = fit.n, fit.p
    s2 = fit.sigma2
    out = df.withColumn("e", fit.residual_col()).withColumn("leverage", fit.leverage_col())
    one_minus = F.lit(1.0) - F.col("leverage")
    ok = one_minus > 1e-12
    r = F.when(ok, F.col("e") / (F.lit(math.sqrt(s2)) * F.sqrt(one_minus)))
    out = out.withColumn("r", r)
    denom = F.lit(float(n - p)) - F.col("r") * F.col("r")
    t = F.when(ok & (denom > 0), F.col("r") * F.sqrt(F.lit(float(n - p - 1)) / denom))
    s_i2 = F.when(ok, (F.lit((n - p) * s2) - F.col("e") * F.col("e") / one_minus) / F.lit(float(n - p - 1)))
    out = out.withColumn("t", t).withColumn("s_i2", s_i2)
    cooks = F.when(ok, F.col("r") * F.col("r") * F.col("leverage") / (F.lit(float(p)) * one_minus))
    dffits = F.when(ok, F.col("t") * F.sqrt(F.col("leverage") / one_minus))
    covratio = F.when(ok, F.pow(F.col("s_i2") / F.lit(s2), F.lit(float(p))) / one_minus)
    return out.withColumn("cooks_d", cooks).withColumn("dffits", dffits).withColumn("covratio", covratio)


def outlier_flags(df: DataFrame, fit: OLSFit, alpha: float = 0.05) -> DataFrame:
    """|r| > 3, |t| > 2 and the Bonferroni cutoff t(1 - alpha/(2n), n - p - 1)."""
    n, p = fit.n, fit.p
    cutoff = float(D.t_ppf(1.0 - alpha / (2.0 * n), n - p - 1))
    out = influence_columns(df, fit)
    return out.select(
        "*",
        F.coalesce(F.abs("r") > 3, F.lit(False)).alias("flag_r"),
        F.coalesce(F.abs("t") > 2, F.lit(False)).alias("flag_t"),
        F.coalesce(F.abs("t") > F.lit(cutoff), F.lit(False)).alias("flag_bonferroni"),
    )


def dfbetas_long(df: DataFrame, fit: OLSFit, id_col: str) -> DataFrame:
    """Scaled change in each coefficient when a row is deleted, one row per (id, term).

    With C = (X'X)^-1 over [1, x]: dfbetas_j = (C x)_j e / ((1 - h) s_i sqrt(C_jj)).
    """
    names, c = fit.coef_cov()
    scored = influence_columns(df, fit)
    xs = ([F.lit(1.0)] if fit.intercept else []) + [F.col(t).cast("double") for t in fit.kept]
    items = []
    for j, name in enumerate(names):
        cx = None
        for k, xk in enumerate(xs):
            term = F.lit(float(c[j, k])) * xk
            cx = term if cx is None else cx + term
        value = F.when(F.col("s_i2") > 0,
                       cx * F.col("e") / ((F.lit(1.0) - F.col("leverage")) * F.sqrt("s_i2")
                                          * F.lit(math.sqrt(c[j, j]))))
        items.append(F.struct(F.lit(name).alias("term"), value.alias("dfbetas")))
    return scored.select(id_col, F.explode(F.array(*items)).alias("x")).select(id_col, "x.*")


def normal_qq(spark, residual_quantiles: list[float], probs: list[float]):
    """Pair sample quantiles with standard normal quantiles of the same probabilities."""
    z = np.atleast_1d(D.norm_ppf(np.array(probs)))
    return [(i + 1, float(p), float(q), float(zz))
            for i, (p, q, zz) in enumerate(zip(probs, residual_quantiles, z))]
