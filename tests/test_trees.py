"""Regression trees and their pruning against a plain recursive version on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quillstat.operators.trees import grow_trees, tree_nodes

FOLDS = 4
SHARES = [0.0, 1e-4, 0.003, 0.01, 0.03, 0.1, 2.0]


class Node:
    """Grown by trying every cut between two values; pruned by comparing each node with its best branches."""

    def __init__(self, rows: list[tuple]):
        self.y = np.array([r[-1] for r in rows])
        self.sse = float(((self.y - self.y.mean()) ** 2).sum())
        self.cut = self.kids = None
        found = [(self._left(rows, j, v), -j, -v) for j in range(len(rows[0]) - 1) for v in sorted({r[j] for r in rows})[:-1]] if self.sse > 1e-9 else []
        if found:
            least = min(f[0] for f in found)
            _, j, v = max((f for f in found if f[0] <= least + 1e-9), key=lambda f: f[1:])
            self.cut = -j, -v
            self.kids = [Node([r for r in rows if (r[-j] > -v) == side]) for side in (False, True)]

    @staticmethod
    def _left(rows: list[tuple], j: int, v: float) -> float:
        return sum(float(((y - y.mean()) ** 2).sum()) for y in (np.array([r[-1] for r in rows if (r[j] > v) == side]) for side in (False, True)))

    def prune(self, penalty: float) -> tuple[float, list[Node]]:
        if self.kids:
            parts = [k.prune(penalty) for k in self.kids]
            cost = parts[0][0] + parts[1][0]
            if cost + 1e-9 < self.sse + penalty:
                return cost, parts[0][1] + parts[1][1]
        return self.sse + penalty, [self]

    def predict(self, row: tuple, leaves: list[Node]) -> float:
        return self.y.mean() if self in leaves else self.kids[row[self.cut[0]] > self.cut[1]].predict(row, leaves)


def _rows(seed: int) -> list[tuple]:
    r = random.Random(seed)
    out = [(r.randint(0, 9), r.choice([0.5, 1.5, 7.0]), r.random()) for _ in range(70)]
    out = [(a, b, c, a * b + 3 * (c > 0.5) + r.gauss(0, 1)) for a, b, c in out]
    return out + out[:10] + [(1, 0.5, 0.25, 4.0), (1, 0.5, 0.25, 9.0)]


@pytest.mark.parametrize("rows_per_task", [10 ** 6, 15])
def test_pruning_equals_brute_force(spark, rows_per_task):
    rows = _rows(3)
    table = spark.createDataFrame([(*r, i % FOLDS, "n") for i, r in enumerate(rows)] + [(None, 1.5, 0.5, 3.0, 1, "n"), (1, 1.5, 0.5, None, 1, "n")],
                                  "a int, b double, c double, value double, part int, node string").repartition(5)
    trees = grow_trees(table, ["a", "b", "c"], "value", "part", FOLDS, SHARES, rows_per_task)
    full = Node(rows)
    others = [Node([r for i, r in enumerate(rows) if i % FOLDS != f]) for f in range(FOLDS)]
    variance = float(np.var([r[-1] for r in rows]))
    for share, got in zip(SHARES, trees.path.itertuples()):
        penalty = share * variance
        _, leaves = full.prune(penalty * len(rows))
        error = 0.0
        for f, tree in enumerate(others):
            _, kept = tree.prune(penalty * len(tree.y))
            error += sum((tree.predict(r, kept) - r[-1]) ** 2 for i, r in enumerate(rows) if i % FOLDS == f)
        assert got.leaves == len(leaves)
        assert (got.penalty, got.train_mse, got.cv_mse) == pytest.approx((penalty, sum(n.sse for n in leaves) / len(rows), error / len(rows)), abs=1e-9)
    assert trees.path.leaves.iloc[-1] == 1

    penalty = SHARES[3] * variance
    nodes = tree_nodes(trees, penalty).toPandas().set_index("node")
    leaves = nodes[nodes.feature.isna()]
    assert sorted(zip(leaves.n, leaves["mean"].round(9))) == sorted((len(n.y), round(n.y.mean(), 9)) for n in full.prune(penalty * len(rows))[1])
    assert len(nodes) == 2 * len(leaves) - 1 and set(nodes.parent.dropna()) == set(nodes.index[nodes.feature.notna()])


def test_rows_that_are_all_equal(spark):
    table = spark.createDataFrame([(1.0, 2.0, i % 2) for i in range(40)], "a double, value double, part int")
    trees = grow_trees(table, ["a"], "value", "part", 2, [0.0], rows_per_task=5)
    assert trees.path.iloc[0].tolist() == [0, 1, 0, 0]
    assert [tuple(r)[1:] for r in tree_nodes(trees, 0.0).collect()] == [(None, 0, None, None, None, 40, 2.0)]


def test_no_rows(spark):
    with pytest.raises(ValueError):
        grow_trees(spark.createDataFrame([], "a double, value double, part int"), ["a"], "value", "part", 2, [0.0])
