"""Full regression trees, cost-complexity pruning and the choice of its penalty by cross-validation.

Features are cut at up to 255 quantiles, so a row is a few bytes. One tree is grown on all rows and
one without each fold, all at the same time. Nodes with many rows are split from histograms
that all tasks fill together, a level at a time; once a node is small enough, its rows go to one task, which grows the
rest of that branch. Both ways find the same splits.

Every row passes through every tree, also the trees that didn't learn from it. So each node knows
n, sum and sum of squares of the rows it learned from and of the held-out ones, and the cost of every pruned tree and its
held-out error follow from the nodes alone, without scoring a row again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .boosting import split_points

BINS = 256
#: Two splits whose gains differ by less than this part are equal; the first feature and the lowest cut win.
TIE = 1e-9
#: Smaller parts of a node's sum of squares are rounding errors.
ROUNDING = 1e-12


def best_cuts(node: np.ndarray, bins: np.ndarray, n: np.ndarray, s: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the largest gain in sum of squares by cutting after one of its bins, and that bin.

    The arrays have an entry for each filled bin of each node, in order. Gain is -1 if a node fills one bin only.
    """
    first = np.searchsorted(node, np.arange(nodes))
    below_n, below_s = np.cumsum(n), np.cumsum(s)
    below_n, below_s = below_n - (below_n - n)[first][node], below_s - (below_s - s)[first][node]
    all_n, all_s = np.add.reduceat(n, first)[node], np.add.reduceat(s, first)[node]
    above = all_n - below_n
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(above > 0, np.maximum(below_s ** 2 / below_n + (all_s - below_s) ** 2 / above - all_s ** 2 / all_n, 0), -1.0)
    most = np.maximum.reduceat(gain, first)
    good = np.flatnonzero(gain >= (most - np.abs(most) * TIE)[node])
    return most, bins[good[np.searchsorted(node[good], np.arange(nodes))]]


@dataclass
class Branch:
    """Levels of nodes from the top down.

    Each level has arrays: stats (count, sum and sum of squares of the rows that a node learned from, then of the held-out
    ones), feature (-1 for a leaf), cut, and child (place of the left child in the next level).
    """

    levels: list[dict[str, np.ndarray]] = field(default_factory=list)

    @classmethod
    def grow(cls, x: np.ndarray, sums: np.ndarray, held: np.ndarray) -> Branch:
        """Split until the rows of a node are equal in the label or in all features.

        `x` has the features' bins; `sums` the count, sum and sum of squares of the label over the rows that have them.
        """
        branch, node, nodes = cls(), np.zeros(len(x), np.int64), 1
        while nodes:
            stats = np.column_stack([np.bincount(node[rows], weights=c[rows], minlength=nodes) for rows in (~held, held) for c in sums.T])
            n, s, ss = stats[:, :3].T
            feature, cut = np.full(nodes, -1), np.zeros(nodes, np.int64)
            open_ = ss - s ** 2 / np.maximum(n, 1) > ROUNDING * ss
            rows = np.flatnonzero(open_[node] & ~held)
            if len(rows):
                place = np.cumsum(open_) - 1
                own, count = place[node[rows]], int(open_.sum())
                best, at, by = np.full(count, -1.0), np.zeros(count, np.int64), np.full(count, -1)
                for j in range(x.shape[1]):
                    key = own * BINS + x[rows, j]
                    order = np.argsort(key, kind="stable")
                    key = key[order]
                    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
                    gains, cuts = best_cuts(key[start] // BINS, key[start] % BINS, *np.add.reduceat(sums[rows[order], :2], start).T, count)
                    better = gains > np.where(best < 0, -0.5, best * (1 + TIE))
                    best, at, by = np.where(better, gains, best), np.where(better, cuts, at), np.where(better, j, by)
                feature[open_], cut[open_] = by, at
            inner = feature >= 0
            child = np.where(inner, 2 * (np.cumsum(inner) - 1), -1)
            branch.levels.append({"stats": stats, "feature": feature, "cut": cut, "child": child})
            stay = inner[node]
            x, sums, held, node = x[stay], sums[stay], held[stay], node[stay]
            node = child[node] + (x[np.arange(len(node)), feature[node]] > cut[node])
            nodes = 2 * int(inner.sum())
        return branch

    def prune(self, penalties: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The root's row of `pruned`, and per level whether a node is a leaf at each penalty."""
        below, leaves = np.zeros((0, 3, len(penalties))), []
        for level in reversed(self.levels):
            inner, child = level["feature"] >= 0, level["child"]
            split = np.full((len(inner), 3, len(penalties)), np.inf)
            split[inner] = below[child[inner]] + below[child[inner] + 1]
            below, leaf = pruned(level["stats"], split, penalties)
            leaves.append(leaf)
        return below[0], leaves[::-1]


def pruned(stats: np.ndarray, split: np.ndarray, penalties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest pruned tree below each node at each penalty: (cost with penalties, leaves, held-out sum of squares), and whether it is the node alone.

    `split` has the same three figures for the two branches together. The smaller tree wins ties.
    """
    n, s, ss, m, hs, hss = stats.T
    mean = s / np.maximum(n, 1)
    alone = np.stack([np.maximum(ss - s * mean, 0)[:, None] + penalties, np.ones((len(n), len(penalties))),
                      np.broadcast_to((hss - 2 * mean * hs + m * mean ** 2)[:, None], (len(n), len(penalties)))], axis=1)
    leaf = alone[:, 0] <= split[:, 0] + ROUNDING * ss[:, None]
    return np.where(leaf[:, None], alone, split), leaf


@dataclass
class Trunk:
    """The nodes of one tree that were split from histograms; a node without a feature is handed to a task."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [-1])

    def split(self, node: int, feature: int, cut: int) -> int:
        self.feature[node], self.cut[node], self.left[node] = feature, cut, len(self.feature)
        for _ in range(2):
            self.feature.append(-1)
            self.cut.append(0)
            self.left.append(-1)
        return self.left[node]

    def place(self, x: np.ndarray) -> np.ndarray:
        feature, cut, left = map(np.array, (self.feature, self.cut, self.left))
        node = np.zeros(len(x), np.int64)
        while (rows := np.flatnonzero(feature[node] >= 0)).size:
            at = node[rows]
            node[rows] = left[at] + (x[rows, feature[at]] > cut[at])
        return node


@dataclass
class PrunedTrees:
    """Trees grown by `grow_trees`: the last one from all rows, the others each without one fold."""

    rows: DataFrame
    features: list[str]
    cuts: list[np.ndarray]
    trunks: list[Trunk]
    size: int
    mean: float
    #: Per penalty: leaves and mean squared error of the tree from all rows, and the mean held-out error of the others.
    path: pd.DataFrame
    #: Per penalty: the squared error of the last tree, summed over the rows held out from it.
    test_error: np.ndarray

    def best_penalty(self) -> float:
        """The penalty with the lowest held-out error; the largest one if several have it."""
        return float(self.path[self.path.cv_mse <= self.path.cv_mse.min() * (1 + TIE)].penalty.max())


def _read(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.uint8).reshape(-1, width)
    return x, batch.column("y").to_numpy(), batch.column("fold").to_numpy()


def _binned(df: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = b.column("x").flatten().to_numpy().reshape(-1, len(cuts))
            x = np.column_stack([np.searchsorted(c, values[:, i], side="left") for i, c in enumerate(cuts)]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), b.column("y"), b.column("fold")], names=["x", "y", "fold"])

    return df.mapInArrow(run, "x binary, y double, fold int")


def _split_large(rows: DataFrame, width: int, trunks: list[Trunk], large: list[tuple[int, int]]) -> list:
    """Best split of each (tree, node) in `large`, from histograms summed over all tasks."""
    shared = rows.sparkSession.sparkContext.broadcast((trunks, large))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        trunks, large = shared.value
        n, s = np.zeros((2, len(large), width, BINS))
        for b in batches:
            x, y, fold = _read(b, width)
            places = {t: trunks[t].place(x) for t in {t for t, _ in large}}
            for i, (t, node) in enumerate(large):
                mine = (places[t] == node) & (fold != t)
                for j in range(width):
                    n[i, j] += np.bincount(x[mine, j], minlength=BINS)
                    s[i, j] += np.bincount(x[mine, j], weights=y[mine], minlength=BINS)
        i, j, b = np.nonzero(n)
        if len(i):
            yield pa.RecordBatch.from_pydict({"i": i, "feature": j, "bin": b, "n": n[i, j, b], "s": s[i, j, b]})

    def choose(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values(["feature", "bin"])
        best = (-0.5, -1, 0, 0.0, 0.0)
        for j, own in bins.groupby("feature"):
            n = own.n.to_numpy()
            gain, cut = best_cuts(np.zeros(len(own), np.int64), own.bin.to_numpy(), n, own.s.to_numpy(), 1)
            if gain[0] > (best[0] if best[0] < 0 else best[0] * (1 + TIE)):
                left = n[own.bin.to_numpy() <= cut[0]].sum()
                best = (gain[0], j, cut[0], left, n.sum() - left)
        return pd.DataFrame([(bins.i.iloc[0], *best[1:])], columns=["i", "feature", "cut", "n_left", "n_right"])

    sums = rows.mapInArrow(count, "i long, feature long, bin long, n double, s double").groupBy("i", "feature", "bin").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return sums.groupBy("i").applyInPandas(choose, "i long, feature long, cut long, n_left double, n_right double").collect()


def _branches(rows: DataFrame, width: int, trunks: list[Trunk], trees: list[int]) -> DataFrame:
    """The rows of every branch of `trees`: a copy for each tree, with the trunk's node that they reach. Rows with equal features are summed."""
    shared = rows.sparkSession.sparkContext.broadcast(trunks)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, _, fold = _read(b, width)
            for t in trees:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), t)), pa.array(shared.value[t].place(x)), pa.array(fold == t), b.column("x"), b.column("y")],
                                                 names=["tree", "node", "held", "x", "y"])

    return (rows.mapInArrow(place, "tree long, node long, held boolean, x binary, y double").groupBy("tree", "node", "held", "x")
            .agg(F.count("*").cast("double").alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss")))


def _grown(rows: pd.DataFrame, width: int) -> Branch:
    rows = rows.sort_values(["x", "held"])
    return Branch.grow(np.frombuffer(b"".join(rows.x), np.uint8).reshape(-1, width), rows[["n", "s", "ss"]].to_numpy(), rows.held.to_numpy(bool))


def _pruned_branches(rows: DataFrame, width: int, penalties: np.ndarray) -> dict[int, dict[int, tuple]]:
    """Per tree and branch, the root's stats and figures at the tree's row of `penalties`."""
    def prune(branch: pd.DataFrame) -> pd.DataFrame:
        found, tree = _grown(branch, width), branch.tree.iloc[0]
        return pd.DataFrame({"tree": [tree], "node": [branch.node.iloc[0]], "stats": [found.levels[0]["stats"][0]], "figures": [found.prune(penalties[tree])[0].ravel()]})

    out: dict[int, dict[int, tuple]] = {}
    for r in rows.groupBy("tree", "node").applyInPandas(prune, "tree long, node long, stats array<double>, figures array<double>").collect():
        out.setdefault(r.tree, {})[r.node] = np.array(r.stats), np.array(r.figures).reshape(3, -1)
    return out


def grow_trees(df: DataFrame, features: list[str], label: str, fold: str, folds: int, shares: list[float], rows_per_task: int = 100_000) -> PrunedTrees:
    """Grow a full tree and one without each fold, and prune them at every penalty.

    `fold` names an integer column from 0 to folds - 1. A penalty is the growth of the mean squared error that saving
    one leaf may cost; the ones tried are `shares` of the label's variance. Rows with a null are left out.
    Rows whose fold is `folds` are held out from the last tree, which is the only one if `folds` is 0.
    What reaches the Spark driver grows with the number of branches, not with their rows.
    """
    # One array, as a condition on many columns would make Spark derive a condition for each combination of them.
    known = (df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("x"), F.col(label).cast("double").alias("y"), F.col(fold).cast("int").alias("fold"))
             .where(~F.exists("x", lambda v: v.isNull()) & F.col("y").isNotNull() & F.col("fold").isNotNull()))
    size, mean, variance = known.agg(F.count("y"), F.avg("y"), F.var_pop("y")).first()
    if not size:
        raise ValueError("no complete row to grow a tree from")
    cuts = split_points(known.select(*[F.col("x")[i].alias(f) for i, f in enumerate(features)]), features, BINS)
    # Smaller numbers round less.
    rows = cut_lineage(_binned(known.withColumn("y", F.col("y") - mean), cuts))
    width = len(features)
    held = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    learned = [size - held.get(t, 0) for t in range(folds)] + [size]
    trunks = [Trunk() for _ in learned]
    large = [(t, 0) for t, n in enumerate(learned) if n > rows_per_task]
    while large:
        following = []
        for r in _split_large(rows, width, trunks, large):
            if r.feature >= 0:
                tree, node = large[r.i]
                left = trunks[tree].split(node, r.feature, r.cut)
                following += [(tree, left + side) for side, n in enumerate((r.n_left, r.n_right)) if n > rows_per_task]
        large = following
    penalties = np.array(shares) * variance
    scaled = np.outer(learned, penalties)
    branches = _pruned_branches(_branches(rows, width, trunks, list(range(folds + 1))), width, scaled)
    cost, leaves, error = np.moveaxis([_joined(trunk, branches[t], scaled[t])[0][0][1] for t, trunk in enumerate(trunks) if t in branches], 0, 1)
    path = pd.DataFrame({"penalty": penalties, "leaves": leaves[-1].astype(int), "train_mse": cost[-1] / size - penalties * leaves[-1], "cv_mse": error[:-1].sum(axis=0) / size})
    return PrunedTrees(rows, features, cuts, trunks, size, mean, path, error[-1])


def _joined(trunk: Trunk, branches: dict[int, tuple], penalties: np.ndarray) -> tuple[dict[int, tuple], dict[int, np.ndarray]]:
    """Stats and figures of every node of the trunk, from its branches upwards, and at which penalties a node is a leaf."""
    found, leaves = dict(branches), {}
    nothing = np.zeros(6), np.stack([np.zeros(len(penalties))] * 3)
    for node in reversed(range(len(trunk.feature))):
        if trunk.feature[node] >= 0:
            (a, f), (b, g) = (found.get(trunk.left[node] + side, nothing) for side in range(2))
            figures, leaf = pruned((a + b)[None], (f + g)[None], penalties)
            found[node], leaves[node] = (a + b, figures[0]), leaf[0]
    return found, leaves


def split_gains(trees: PrunedTrees, penalty: float) -> dict[str, float]:
    """Per feature that splits the tree at `penalty`: the decrease in the sum of squares by its splits."""
    nodes = tree_nodes(trees, penalty).select("node", "parent", "feature", (F.col("n") * (F.col("mean") - trees.mean) ** 2).alias("square"))
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.sum("square").alias("below"))
    return {r.feature: r.gain for r in nodes.join(below, "node").groupBy("feature").agg(F.sum(F.col("below") - F.col("square")).alias("gain")).collect()}


def tree_nodes(trees: PrunedTrees, penalty: float) -> DataFrame:
    """The nodes of the tree from all rows, pruned at `penalty`.

    Returns node, parent (null for the root), depth, feature and threshold (null for a leaf; rows up to the threshold
    go to the child that is listed as `below`), below, n and mean (of the label).
    """
    at, last, width = np.array([penalty * trees.size]), len(trees.trunks) - 1, len(trees.features)
    trunk, features, cuts, mean = trees.trunks[last], trees.features, trees.cuts, trees.mean
    schema = "node string, parent string, depth int, feature string, threshold double, below string, n long, mean double"

    def row(name: str, stats: np.ndarray, feature: int, cut: int) -> tuple:
        inner = feature >= 0
        return (name, name[:-1] or None, len(name) - 1, features[feature] if inner else None, float(cuts[feature][cut]) if inner else None,
                name + "0" if inner else None, int(stats[0]), mean + float(stats[1] / stats[0]))

    def list_nodes(branch: pd.DataFrame) -> pd.DataFrame:
        found, out = _grown(branch, width), []
        _, leaves = found.prune(at)
        names = {0: shared.value[branch.node.iloc[0]]}
        for level, leaf in zip(found.levels, leaves):
            following = {}
            for i, name in names.items():
                feature = -1 if leaf[i, 0] else level["feature"][i]
                out.append(row(name, level["stats"][i], feature, level["cut"][i]))
                if feature >= 0:
                    following |= {level["child"][i]: name + "0", level["child"][i] + 1: name + "1"}
            names = following
        return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")]).astype(object).where(lambda x: x.notna(), None)

    rows, spark = _branches(trees.rows, width, trees.trunks, [last]), trees.rows.sparkSession
    names, out = {0: "r"}, []
    if trunk.feature[0] >= 0:
        found, leaves = _joined(trunk, _pruned_branches(rows, width, np.tile(at, (last + 1, 1)))[last], at)
        for node, feature in enumerate(trunk.feature):
            if node in names and feature >= 0:
                leaf = leaves[node][0]
                out.append(row(names[node], found[node][0], -1 if leaf else feature, trunk.cut[node]))
                if not leaf:
                    names |= {trunk.left[node] + side: names[node] + str(side) for side in range(2)}
        names = {node: name for node, name in names.items() if trunk.feature[node] < 0}
    shared = spark.sparkContext.broadcast(names)
    below = rows.where(F.col("node").isin(list(names))).groupBy("tree", "node").applyInPandas(list_nodes, schema)
    return below.unionByName(spark.createDataFrame(out, schema)) if out else below
