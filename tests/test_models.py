"""Linear models, diagnostics, shrinkage and classifiers against NumPy refits on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from quillstat.operators import moments
from quillstat.operators import regression as R
from quillstat.operators import shrinkage as SH
from quillstat.operators.diagnostics import dfbetas_long, influence_columns
from quillstat.operators.moments import compute_moments, compute_moments_wide


def _table(spark, n=60, p=3, seed=1, offset=1e6):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p)) + offset
    y = 2.0 + x @ np.arange(1, p + 1) * 0.5 + rng.normal(size=n)
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(n)]
    cols = [f"x{j}" for j in range(p)]
    return spark.createDataFrame(rows, ["id", *cols, "y"]), x, y, cols


def test_ols_matches_lstsq(spark):
    df, x, y, cols = _table(spark)
    fit = R.fit_ols(df, "y", cols)
    design = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.coef["Intercept"] == pytest.approx(beta[0], rel=1e-6)
    for j, c in enumerate(cols):
        assert fit.coef[c] == pytest.approx(beta[j + 1], rel=1e-6)


def test_leverage_and_loo_match_deletion(spark):
    df, x, y, cols = _table(spark, n=40, offset=0.0)
    fit = R.fit_ols(df, "y", cols)
    out = influence_columns(df, fit).orderBy("id").toPandas()
    design = np.column_stack([np.ones(len(y)), x])
    h = np.diag(design @ np.linalg.inv(design.T @ design) @ design.T)
    assert np.allclose(out["leverage"], h)
    assert out["leverage"].sum() == pytest.approx(fit.p)
    b_full = np.linalg.lstsq(design, y, rcond=None)[0]
    dfb = dfbetas_long(df, fit, "id").toPandas()
    for i in [0, 7, 19]:
        keep = np.arange(len(y)) != i
        b_i = np.linalg.lstsq(design[keep], y[keep], rcond=None)[0]
        e_i = y[keep] - design[keep] @ b_i
        s_i = np.sqrt(e_i @ e_i / (keep.sum() - design.shape[1]))
        c = np.linalg.inv(design.T @ design)
        expect = (b_full - b_i) / (s_i * np.sqrt(np.diag(c)))
        got = dfb[dfb["id"] == i].set_index("term").loc[["Intercept", *cols], "dfbetas"].to_numpy()
        assert np.allclose(got, expect, rtol=1e-6, atol=1e-9)


def test_ridge_and_pcr_limits_equal_ols(spark):
    df, x, y, cols = _table(spark, n=50, offset=0.0)
    m = compute_moments(df, cols + ["y"])
    design = np.column_stack([np.ones(len(y)), x])
    loo = []
    for i in range(len(y)):
        keep = np.arange(len(y)) != i
        b = np.linalg.lstsq(design[keep], y[keep], rcond=None)[0]
        loo.append((y[i] - design[i] @ b) ** 2)
    ols = float(np.mean(loo))
    ridge = SH.ridge_loocv(df, m, "y", cols, [1e-12, 1.0]).orderBy("i").collect()
    assert ridge[0]["loocv_mse"] == pytest.approx(ols, rel=1e-6)
    pcr = SH.pcr_loocv(df, m, "y", cols).orderBy("m").collect()
    assert pcr[-1]["loocv_mse"] == pytest.approx(ols, rel=1e-6)
    pls = SH.pls_loocv(df, m, "y", cols).orderBy("m").collect()
    assert pls[-1]["loocv_mse"] == pytest.approx(ols, rel=1e-6)


def test_wide_moments_equal_narrow(spark):
    df, _, _, cols = _table(spark, n=80, offset=1e4)
    a = compute_moments(df.repartition(5), cols + ["y"])
    b = compute_moments_wide(df.repartition(3), cols + ["y"])
    assert a.n == b.n
    assert np.allclose(a.mean, b.mean)
    assert np.allclose(a.cov, b.cov, rtol=1e-8)


def test_many_columns_are_not_aggregated_pair_by_pair(spark, monkeypatch):
    def pairs(cols):
        raise AssertionError("one expression per pair of columns")

    monkeypatch.setattr(moments, "moments_agg_exprs", pairs)
    x = np.random.default_rng(5).normal(1e4, 2.0, size=(60, 17))
    cols = [f"c{i}" for i in range(17)]
    odd = [[None] * 17, [None] + x[0, 1:].tolist(), [float("nan")] + x[1, 1:].tolist()]
    rows = x.tolist() + [x[0].tolist()] + odd
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)).repartition(5)
    m = compute_moments(df, cols)
    known = np.vstack([x, x[:1]])
    assert m.n == 61
    assert np.allclose(m.mean, known.mean(axis=0))
    assert np.allclose(m.cov, np.cov(known.T, bias=True), rtol=1e-8)
    none = compute_moments(df.where("c0 < 0"), cols)
    assert none.n == 0 and np.isnan(none.mean).all() and np.isnan(none.cov).all()
