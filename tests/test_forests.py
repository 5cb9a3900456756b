"""Forests of regression trees against a plain search for splits on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.operators import forests
from quillstat.operators.trees import grow_trees, split_gains


def _table(spark, n: int):
    r = random.Random(5)
    rows = [(i, float(r.randint(0, 9)), r.choice([0.5, 1.5, 7.0])) for i in range(n)]
    return spark.createDataFrame([(i, a, b, a * b + r.gauss(0, 1)) for i, a, b in rows] + [(n, None, 1.5, 3.0), (n + 1, 1.0, 1.5, None)], "id long, a double, b double, y double").repartition(7)


def _best(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, int, float]:
    """Smallest squared error by one cut, its feature and the mean on its left."""
    found = []
    for j in range(x.shape[1]):
        for v in np.unique(x[w > 0, j])[:-1]:
            sides = [(y[s], w[s]) for s in (x[:, j] <= v, x[:, j] > v)]
            means = [np.average(a, weights=b) for a, b in sides]
            found.append((sum(float((b * (a - m) ** 2).sum()) for (a, b), m in zip(sides, means)), j, means[0]))
    return min(found)


@pytest.mark.parametrize("part_rows", [10 ** 6, 40])
def test_trees_split_their_samples_best(spark, monkeypatch, part_rows):
    monkeypatch.setattr(forests, "PART_ROWS", part_rows)
    table = _table(spark, 150)
    forest = forests.grow_forest(table, ["a", "b"], "y", "id", trees=5, depth=2, seed=4)
    known = forests._known(table, ["a", "b"], "y", "id")
    mean = known.agg(F.avg("y")).first()[0]
    rows = known.withColumn("y", F.col("y") - mean).select("x", "y", F.xxhash64("x", "y", "id").alias("key")).toPandas()
    x, y, key = np.array(rows.x.tolist()), rows.y.to_numpy() + mean, rows.key.to_numpy().view(np.uint64)
    assert len(x) == 150
    for t in range(5):
        w = forests.times_drawn(key, 4, t).astype(float)
        _, j, left = _best(x, y, w)
        assert forest.feature[t, 0] == j and forest.value[t, 1] == pytest.approx(left)
        below = x[:, j] <= forest.cuts[j][forest.cut[t, 0]]
        _, j, left = _best(x[below], y[below], w[below])
        assert forest.feature[t, 1] == j and forest.value[t, 3] == pytest.approx(left)
    assert forest.importance.sum() == pytest.approx(1)
    assert forest.mean_squared_error(table, "y") < np.var(y) / 2


def test_rows_are_counted_in_few_parts(spark):
    known = forests._known(_table(spark, 150).repartition(40), ["a", "b"], "y", "id")
    blocks, copies = forests._blocks(known, [np.array([4.0]), np.array([1.0])], 150, 1000)
    # Each tree belongs to one copy, so its counts come from one task, not from 40.
    assert {r.place for r in blocks.select("place").collect()} == set(range(copies))


def test_held_out_error_and_gains_of_one_tree(spark):
    table = spark.createDataFrame([(1.0, 0.0, 1.0, 1), (1.0, 0.0, 3.0, 1), (2.0, 0.0, 8.0, 1), (2.0, 0.0, 5.0, 0)], "a double, b double, y double, fold int")
    tree = grow_trees(table, ["a", "b"], "y", "fold", 0, [0.0])
    assert tree.test_error[0] == pytest.approx(9)
    assert split_gains(tree, 0.0) == pytest.approx({"a": 24})
