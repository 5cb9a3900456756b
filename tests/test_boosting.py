"""Boosted stumps from binned co-occurrence statistics equal boosting run directly on the rows."""

from __future__ import annotations

import numpy as np

from quillstat.operators import boosting as B


def _row_boost(bins_of_rows, y, rounds, rate, nbins):
    n, p = bins_of_rows.shape
    f = np.full(n, y.mean())
    for _ in range(rounds):
        r = y - f
        best = (0.0, None)
        for j in range(p):
            for t in range(nbins - 1):
                left = bins_of_rows[:, j] <= t
                if left.all() or not left.any():
                    continue
                gain = r[left].sum() ** 2 / left.sum() + r[~left].sum() ** 2 / (~left).sum() - r.sum() ** 2 / n
                if gain > best[0] + 1e-12:
                    best = (gain, (j, t, r[left].mean(), r[~left].mean()))
        if best[1] is None:
            break
        j, t, lv, rv = best[1]
        f = f + rate * np.where(bins_of_rows[:, j] <= t, lv, rv)
    return f


def test_boosting_summary_equals_rows(spark):
    rng = np.random.default_rng(4)
    n, p, nbins = 120, 3, 6
    x = rng.integers(0, 20, size=(n, p)).astype(float)
    y = 0.3 * x[:, 0] - 0.1 * x[:, 2] + rng.normal(size=n)
    df = spark.createDataFrame([(*map(float, xi), float(yi)) for xi, yi in zip(x, y)], ["a", "b", "c", "y"])
    feats = ["a", "b", "c"]
    cuts = B.split_points(df, feats, nbins)
    ys, ns, cs = B.cooccurrence(df, feats, "y", cuts, nbins)
    f0, g, _ = B.boost_stumps(ys, ns, cs, rounds=40, rate=0.1)
    bins_of_rows = np.column_stack([np.searchsorted(cuts[j], x[:, j], side="left") for j in range(p)])
    expect = _row_boost(bins_of_rows, y, 40, 0.1, nbins)
    got = df.select(B.stump_prediction(feats, cuts, f0, g).alias("f")).toPandas()["f"].to_numpy()
    assert np.allclose(got, expect, atol=1e-9)
