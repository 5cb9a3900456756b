"""Forests of regression trees on bootstrap samples, all grown at the same time.

Features are cut at up to 63 quantiles, so a row is a few bytes. The trees grow a level at a time. A task holds a
part of the rows and some of the trees, and counts the rows of each of their nodes by bin; the counts of a tree are then
summed over the parts, and its nodes split. Parts are large, so there are few counts to sum, and small tables
are copied to several tasks that share out the trees. The Spark driver only gets the splits.

How often a row is in a tree's sample follows from the row's hash and the tree's number, so it is
the same at every level and for any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .boosting import split_points

BINS = 64
#: Rows of a part, about, at most.
PART_ROWS = 1_000_000
#: A split must lower a node's sum of squares by more than this part of the label's square sum there.
ROUNDING = 1e-12
_BLOCK = "place int, x binary, y binary, key binary"


def _poisson() -> np.ndarray:
    """Quantiles of the Poisson distribution with mean 1 at 65,536 equal steps."""
    chance = np.exp(-1) / np.cumprod(np.r_[1.0, np.arange(1, 12)])
    return np.searchsorted(np.cumsum(chance), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


_DRAWS = _poisson()


def times_drawn(key: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often the bootstrap sample of `tree` holds each row, from the rows' 64-bit hashes."""
    start = (seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
    z = key + np.uint64(start)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return _DRAWS.take((z >> np.uint64(48)).view(np.int64))


@dataclass
class Forest:
    """Trees as rows of arrays; the children of node i are 2 i + 1 (values up to the cut) and 2 i + 2.

    A node without a split sends all its rows to the left, so every row ends at the lowest level.
    """

    features: list[str]
    cuts: list[np.ndarray]
    #: Per tree and node: the feature that splits it, the last bin on the left, and the mean label.
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    #: Per feature: share of the decrease in squared error, averaged over the trees.
    importance: np.ndarray

    def mean_squared_error(self, df: DataFrame, label: str) -> float:
        """Mean squared error of the trees' mean prediction over the rows of `df` without nulls."""
        shared = df.sparkSession.sparkContext.broadcast((self.feature, self.cut, self.value))
        cuts, depth = self.cuts, self.feature.shape[1].bit_length() - 1

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            feature, cut, value = shared.value
            for b in batches:
                x, total = _bins(b, cuts), np.zeros(b.num_rows)
                for t in range(len(feature)):
                    total += value[t].take(_walk(x, feature[t], cut[t], depth))
                error = (total / len(feature) - b.column("y").to_numpy()) ** 2
                yield pa.RecordBatch.from_pydict({"n": [b.num_rows], "error": [float(error.sum())]})

        return _known(df, self.features, label).drop("id").mapInArrow(score, "n long, error double").agg(F.sum("error") / F.sum("n")).first()[0]


def _known(df: DataFrame, features: list[str], label: str, id_col: str | None = None) -> DataFrame:
    rows = df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("x"), F.col(label).cast("double").alias("y"), (F.col(id_col) if id_col else F.lit(None)).alias("id"))
    return rows.where(~F.exists("x", lambda v: v.isNull()) & F.col("y").isNotNull())


def _bins(batch: pa.RecordBatch, cuts: list[np.ndarray]) -> np.ndarray:
    """One row per feature: the bin of every row of the batch."""
    values = batch.column("x").flatten().to_numpy().reshape(-1, len(cuts))
    return np.stack([np.searchsorted(c, values[:, i], side="left") for i, c in enumerate(cuts)]).astype(np.uint8)


def _walk(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after so many levels."""
    rows, flat = np.arange(x.shape[1]), x.ravel()
    node, start = np.zeros(len(rows), np.int64), feature * len(rows)
    for _ in range(levels):
        right = flat.take(start.take(node) + rows) > cut.take(node)
        node = 2 * node + 1 + right
    return node


def _tried(seed: int, tree: int, level: int, width: int, tried: int) -> np.ndarray:
    """The features tried at each node of a level."""
    if tried == width:
        return np.tile(np.arange(width), (1 << level, 1))
    return np.argsort(np.random.default_rng((seed, tree, level)).random((1 << level, width)), axis=1)[:, :tried]


def _blocks(known: DataFrame, cuts: list[np.ndarray], size: int, trees: int) -> tuple[DataFrame, int]:
    """The rows in binned blocks, each part of them in as many partitions as share out the trees; and that number."""
    parts = -(-size // PART_ROWS)
    copies = min(trees, -(-2 * known.sparkSession.sparkContext.defaultParallelism // parts))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Consecutive blocks go to different parts.
        part = TaskContext.get().partitionId()
        for b in batches:
            block = _bins(b, cuts).tobytes(), b.column("y").to_numpy().tobytes(), b.column("key").to_numpy().tobytes()
            part += 1
            for copy in range(copies):
                yield pa.RecordBatch.from_arrays([pa.array([part % parts * copies + copy], pa.int32()), *[pa.array([v], pa.binary()) for v in block]], names=["place", "x", "y", "key"])

    keyed = known.withColumn("key", F.xxhash64("x", "y", "id")).select("x", "y", "key")
    return cut_lineage(keyed.mapInArrow(pack, _BLOCK).repartitionById(parts * copies, F.col("place"))), copies


def _split_level(blocks: DataFrame, copies: int, feature: np.ndarray, cut: np.ndarray, level: int, tried: int, width: int, seed: int) -> DataFrame:
    """Per tree, the best split of each node of a level (with gain 0 if there is none), the mean labels below it and the node's own."""
    shared = blocks.sparkSession.sparkContext.broadcast((feature, cut))
    nodes, first = 1 << level, (1 << level) - 1
    size = nodes * BINS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature, cut = shared.value
        held, places = [], []
        for b in batches:
            places += b.column("place").to_pylist()
            for x, y, key in zip(*(b.column(c).to_pylist() for c in ("x", "y", "key"))):
                held.append((np.frombuffer(x, np.uint8).reshape(width, -1), np.frombuffer(y), np.frombuffer(key, np.uint64)))
        for t in range(places[0] % copies, len(feature), copies) if held else ():
            by, (n, s) = _tried(seed, t, level, width, tried), np.zeros((2, tried, size))
            for x, y, key in held:
                times = times_drawn(key, seed, t)
                rows = np.flatnonzero(times)
                x = x.take(rows, axis=1)
                node = _walk(x, feature[t], cut[t], level) - first
                weight, at, start = times[rows].astype(float), np.arange(len(rows)), node * BINS
                sums = weight * y[rows]
                for k in range(tried):
                    bins = start + (x[k] if tried == width else x.ravel().take(by[:, k].take(node) * len(at) + at))
                    n[k] += np.bincount(bins, weight, size)
                    s[k] += np.bincount(bins, sums, size)
            yield pa.RecordBatch.from_arrays([pa.array([t], pa.int32()), pa.array([n.astype(np.int32).tobytes()], pa.binary()), pa.array([s.tobytes()], pa.binary())], names=["tree", "n", "s"])

    def choose(counted: pa.Table) -> pa.Table:
        t = counted.column("tree")[0].as_py()
        n, s = (np.sum([np.frombuffer(v.as_buffer(), kind) for v in counted.column(c)], axis=0, dtype=float).reshape(tried, nodes, BINS).swapaxes(0, 1) for c, kind in (("n", np.int32), ("s", float)))
        below_n, below_s = n.cumsum(axis=2), s.cumsum(axis=2)
        all_n, all_s = below_n[:, :, -1:], below_s[:, :, -1:]
        above_n, above_s = all_n - below_n, all_s - below_s
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where((below_n > 0) & (above_n > 0), below_s ** 2 / below_n + above_s ** 2 / above_n - all_s ** 2 / all_n, 0.0).reshape(nodes, -1)
            best, node = gain.argmax(axis=1), np.arange(nodes)
            most = gain[node, best]
            means = np.stack([(a / b).reshape(nodes, -1)[node, best] for a, b in ((below_s, below_n), (above_s, above_n))], axis=1)
            own = all_s[:, 0, 0] / all_n[:, 0, 0]
        split = most > ROUNDING * (means ** 2).sum(axis=1) * all_n[:, 0, 0]
        by, at = np.where(split, _tried(seed, t, level, width, tried)[node, best // BINS], 0), np.where(split, best % BINS, BINS)
        below = np.where(split[:, None], means, own[:, None])
        return pa.table({"tree": pa.array([t], pa.int32()), "feature": [by], "cut": [at], "gain": [np.where(split, most, 0)], "below": [below.ravel()], "mean": [own]})

    counted = blocks.mapInArrow(count, "tree int, n binary, s binary")
    return counted.groupBy("tree").applyInArrow(choose, "tree int, feature array<long>, cut array<long>, gain array<double>, below array<double>, mean array<double>")


def grow_forest(df: DataFrame, features: list[str], label: str, id_col: str, trees: int, depth: int, tried: int | None = None, seed: int = 1) -> Forest:
    """Grow `trees` regression trees of at most `depth` levels of splits, each on its own bootstrap sample.

    Every split is the best one among `tried` features (default: all) drawn for the node. `id_col` tells
    equal rows apart; rows equal in all columns are drawn together. Rows with a null feature or label are left out.
    """
    width = len(features)
    tried = tried or width
    known = _known(df, features, label, id_col)
    size, mean = known.agg(F.count("y"), F.avg("y")).first()
    if not size:
        raise ValueError("no complete row to grow a tree from")
    cuts = split_points(known.select(*[F.col("x")[i].alias(f) for i, f in enumerate(features)]), features, BINS)
    # Smaller numbers round less.
    blocks, copies = _blocks(known.withColumn("y", F.col("y") - mean), cuts, size, trees)
    nodes = (2 << depth) - 1
    feature, cut, value = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), BINS), np.zeros((trees, nodes))
    gains = np.zeros((trees, width))
    for level in range(depth):
        first = (1 << level) - 1
        for r in _split_level(blocks, copies, feature, cut, level, tried, width, seed).collect():
            t, here = r.tree, slice(first, 2 * first + 1)
            feature[t, here], cut[t, here] = r.feature, r.cut
            if not level:
                value[t, 0] = r.mean[0]
            value[t, 2 * first + 1:4 * first + 3] = r.below
            np.add.at(gains[t], r.feature, r.gain)
    total = gains.sum(axis=1, keepdims=True)
    share = (gains / np.where(total > 0, total, 1)).sum(axis=0)
    return Forest(features, cuts, feature, cut, value + mean, share / (share.sum() or 1.0))
