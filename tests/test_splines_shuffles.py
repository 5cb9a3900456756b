"""Spline errors against a least-squares refit, and shuffles that hand on every value once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.operators import regression as R
from quillstat.operators import shrinkage as SH
from quillstat.operators.moments import compute_moments_wide
from quillstat.operators.resampling import next_in_shuffle
from quillstat.plans.hitters import spline_basis


@pytest.mark.parametrize("knots", [3, 8, 14])
def test_spline_errors_match_deleted_rows(spark, knots):
    rng = np.random.default_rng(knots)
    u = np.concatenate([np.linspace(0, 1, 60), rng.uniform(size=60)])
    y = np.sin(6 * u) + rng.normal(scale=0.2, size=len(u))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(u, y)], "u double, y double")
    df, (names,) = spline_basis(df, "u", [knots])
    fit = R.fit_from_moments(compute_moments_wide(df, ["y", *names]), "y", names)
    got = SH.ols_loocv_many(df, [fit], [names], "y").first()["loocv_mse"]

    # Truncated powers span the same space; an orthogonal factor of them gives the hat matrix.
    inner = np.arange(1, knots - 1) / (knots - 1)
    design = np.column_stack([u ** i for i in range(4)] + [np.maximum(u - k, 0) ** 3 for k in inner])
    q, _ = np.linalg.qr(design)
    hat = q @ q.T
    assert got == pytest.approx(np.mean(((y - hat @ y) / (1 - np.diag(hat))) ** 2), rel=1e-8)


@pytest.mark.parametrize("rows_per_block", [7, 1000])
def test_shuffle_hands_on_every_value_once(spark, rows_per_block):
    # Made-up rows: repeated ids, and a null value now and then.
    rows = [(g, i % 90, None if i % 17 == 0 else i) for g in (0, 1) for i in range(100)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    key = F.md5(F.concat_ws(":", "g", "id"))
    out = next_in_shuffle(df, ["v"], key, "g", rows_per_block).select("g", "v", F.col("shuffled.v").alias("s")).collect()
    for g in (0, 1):
        mine = [r for r in out if r.g == g]
        assert sorted(str(r.v) for r in mine) == sorted(str(r.s) for r in mine)
        assert sum(r.v == r.s for r in mine) <= 3
