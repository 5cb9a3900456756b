"""Draws with replacement: fair, complete and the same under any partitioning."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.operators.resampling import _draws_of_block, bootstrap_sums, draw_with_replacement
from quillstat.plans.lifestyle import gpa_line_bootstrap, stress_balanced_resample


def test_draws_are_fair_and_repeatable(spark):
    table = spark.createDataFrame([(i, "a" if i < 50 else "b") for i in range(80)], "id long, g string")
    found = draw_with_replacement(table.repartition(7), "id", "g", 25_000, 3).collect()
    assert sorted(found) == sorted(draw_with_replacement(table.coalesce(1), "id", "g", 25_000, 3).collect())
    for g, ids in (("a", range(50)), ("b", range(50, 80))):
        own = [r for r in found if r.g == g]
        assert sorted(r.draw for r in own) == list(range(1, 25_001))
        counts, fair = Counter(r.id for r in own), 25_000 / len(ids)
        # Mean len(ids) - 1; both ends are far out on either side.
        assert len(ids) / 4 < sum((counts[i] - fair) ** 2 / fair for i in ids) < 3 * len(ids)


@pytest.mark.parametrize("n,size", [(10, 3), (1000, 7), (5, 10)])
def test_blocks_share_all_draws(n, size):
    parts = np.array([_draws_of_block(b, size, n, 400, 1) for b in range(-(-n // size))])
    assert (parts.sum(axis=0) == n).all()
    assert parts[0].mean() == pytest.approx(min(size, n), rel=0.1)


def test_bootstrap_sums_have_the_right_spread(spark):
    values = [float(i % 17) for i in range(300)]
    table = spark.createDataFrame(list(enumerate(values)), "id long, v double")
    found = bootstrap_sums(table.repartition(6), "id", {"n": F.lit(1), "v": F.col("v")}, 1500, 2, rows_per_block=40).toPandas().sort_values("replicate")
    assert (found.n == 300).all() and len(found) == 1500
    assert found.v.mean() == pytest.approx(sum(values), rel=0.01)
    assert found.v.std() == pytest.approx(np.std(values) * 300 ** 0.5, rel=0.1)
    again = bootstrap_sums(table.coalesce(1), "id", {"n": F.lit(1), "v": F.col("v")}, 1500, 2, rows_per_block=40).toPandas().sort_values("replicate")
    assert np.allclose(found.v, again.v)


def test_line_of_students(spark, sf001):
    rows = {r.term: r for r in gpa_line_bootstrap(spark, sf001).collect()}
    assert set(rows) == {"Intercept", "Study_Hours_Per_Day"}
    df = spark.read.parquet(f"{sf001}/lifestyle.parquet").dropDuplicates(["Student_ID"]).where("GPA is not null").toPandas()
    x, y = df.Study_Hours_Per_Day, df.GPA
    design = np.column_stack([np.ones(len(x)), x])
    fit, rss = np.linalg.lstsq(design, y, rcond=None)[:2]
    error = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss / (len(x) - 2))
    for r, b, e in zip((rows["Intercept"], rows["Study_Hours_Per_Day"]), fit, error):
        assert (r.estimate, r.formula_error) == pytest.approx((b, e))
        assert r.boot_error == pytest.approx(e, rel=0.15) and r.ci_low < b < r.ci_high


def test_balanced_students(spark, odd):
    found = stress_balanced_resample(spark, odd).toPandas()
    sizes = found.groupby("stress_level").draw.agg(["count", "nunique", "max"])
    assert set(sizes.index) == {"Low", "Moderate", "High"} and sizes.to_numpy().min() == sizes.to_numpy().max()
