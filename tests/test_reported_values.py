"""Published textbook results whose inputs are literals: they pin the normal, t and chi-square tails."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from quillstat.operators import hypothesis as H


def _bernoulli(spark, groups):
    rows = []
    rid = 0
    for g, (x, n) in groups.items():
        for i in range(n):
            rows.append((rid, g, 1 if i < x else 0))
            rid += 1
    return spark.createDataFrame(rows, "id long, g int, s int")


def test_one_proportion(spark):
    df = _bernoulli(spark, {1: (130, 200)})
    r = H.proportion_test_one(df, F.col("s") == 1, 0.7).collect()[0]
    # 130 of 200 against 0.7: z test p = 0.1228226; corrected chi-square 2.1488, p 0.1427, CI (0.5790769, 0.7150579).
    assert r["p_value_z"] == pytest.approx(0.1228226, abs=1e-6)
    assert r["chi2"] == pytest.approx(2.1488, abs=1e-4)
    assert r["p_value_chi2"] == pytest.approx(0.1427, abs=1e-4)
    assert r["ci_low"] == pytest.approx(0.5790769, abs=1e-6)
    assert r["ci_high"] == pytest.approx(0.7150579, abs=1e-6)


def test_two_proportions(spark):
    df = _bernoulli(spark, {1: (14, 150), 2: (15, 125)})
    r = H.proportion_test_two(df, F.col("s") == 1, F.col("g"), 1, 2).collect()[0]
    # 14/150 against 15/125: one-sided p 0.2367125, chi-square 0.51397.
    assert r["chi2"] == pytest.approx(0.51397, abs=1e-5)
    assert r["p_value"] / 2 == pytest.approx(0.2367125, abs=1e-6)


def test_t_from_summaries(spark):
    summary = spark.createDataFrame([(350, 2.0, 0.812, 150, 1.85, 0.837)],
                                    "n1 long, m1 double, s1 double, n2 long, m2 double, s2 double")
    r = H.t_test_from_summaries(summary, *[F.col(c) for c in ["n1", "m1", "s1", "n2", "m2", "s2"]]).collect()[0]
    # (350, 2, 0.812) against (150, 1.85, 0.837): one-sided p 0.03225135.
    assert r["p_value"] == pytest.approx(0.03225135, abs=1e-7)
