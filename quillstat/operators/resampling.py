"""Splits, samples and the bootstrap, all reproducible from (seed, id) or (seed, replicate).

The bootstrap of a quantile uses the fact that a resample of n rows drawn with
replacement is a multinomial draw of counts over the distinct values. Spark
reduces the column to its (value, count) histogram, whose size is the number of
distinct values, not rows; replicates then run in parallel on the executors
(`mapInPandas` over a range of replicate ids), each drawing multinomial counts
and taking the interpolated quantile of the weighted sorted values. This is the
same resampling distribution as drawing rows, at a cost independent of n.
Columns with more distinct values than the histogram limit use Poisson(1)
row weights per replicate instead, computed from a hash of (seed, replicate,
row id) inside one distributed aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Most distinct values shipped to every replicate task.
MAX_HISTOGRAM_VALUES = 2_000_000


def next_in_shuffle(df: DataFrame, cols: list[str], key: Column, by: str, rows_per_block: int = 10_000) -> DataFrame:
    """Give every row the values that `cols` have in the next row of a random order, within each value of `by`.

    `key` is a hexadecimal digest per row that sets the order; the last row takes the first one's
    values, so each value is handed on exactly once. Blocks of about `rows_per_block` rows are
    ordered on their own and linked through their first rows, so no task sorts a whole group.
    Adds the struct column `shuffled`; `by` must not be null.
    """
    largest = df.groupBy(by).count().agg(F.max("count")).first()[0] or 0
    block = F.pmod(F.xxhash64("__key"), F.lit(largest // rows_per_block + 1))
    rows = df.withColumn("__key", key).withColumn("__block", block).withColumn("__own", F.struct(*cols))
    starts = rows.groupBy(by, "__block").agg(F.min(F.struct("__key", "__own")).alias("first"))
    blocks = Window.partitionBy(by).orderBy("__block")
    following = starts.select(by, "__block", F.coalesce(F.lead("first").over(blocks), F.first("first").over(blocks))["__own"].alias("__after"))
    inside = Window.partitionBy(by, "__block").orderBy("__key", "__own")
    return (rows.withColumn("__next", F.lead("__own").over(inside)).join(following, [by, "__block"])
            .withColumn("shuffled", F.coalesce("__next", "__after")).drop("__key", "__block", "__own", "__next", "__after"))


def weighted_quantile(values: np.ndarray, counts: np.ndarray, q: float) -> float:
    """Quantile at position (m - 1) q (from 0) among m = sum(counts) sorted values.

    `values` must be sorted ascending; counts are their multiplicities.
    """
    m = counts.sum()
    if m <= 0:
        return float("nan")
    pos = (m - 1) * q
    lo = int(np.floor(pos))
    frac = pos - lo
    cum = np.cumsum(counts)
    i_lo = int(np.searchsorted(cum, lo + 1))
    v_lo = values[i_lo]
    if frac == 0:
        return float(v_lo)
    i_hi = int(np.searchsorted(cum, lo + 2))
    return float(v_lo + frac * (values[i_hi] - v_lo))


def exact_quantile(df: DataFrame, col: str, q: float) -> float:
    """Interpolated quantile of a column over all its non-null rows (one aggregation)."""
    return df.where(F.col(col).isNotNull()).agg(F.percentile(F.col(col).cast("double"), F.lit(q))).collect()[0][0]


def bootstrap_quantile(df: DataFrame, col: str, q: float, replicates: int = 2000, seed: int = 2024,
                       partitions: int | None = None) -> pd.DataFrame:
    """Replicate values of the q quantile of `col` under row resampling with replacement.

    Returns a small DataFrame (replicate, value) built on the executors.
    """
    spark = df.sparkSession
    data = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    hist = data.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    rows = hist.orderBy("v").limit(MAX_HISTOGRAM_VALUES + 1).collect()
    if len(rows) > MAX_HISTOGRAM_VALUES:
        return _poisson_bootstrap(df, col, q, replicates, seed)
    values = np.array([r["v"] for r in rows], dtype=float)
    counts = np.array([r["c"] for r in rows], dtype=np.int64)
    n = int(counts.sum())
    probs = counts / n
    shared = spark.sparkContext.broadcast((values, probs, n))
    parts = partitions or max(1, min(replicates // 50, spark.sparkContext.defaultParallelism * 4))

    def run(batches):
        vals, pr, size = shared.value
        for b in batches:
            out = []
            for rep in b["id"].to_numpy():
                rng = np.random.default_rng([seed, int(rep)])
                draw = rng.multinomial(size, pr)
                out.append(weighted_quantile(vals, draw, q))
            yield pd.DataFrame({"replicate": b["id"].to_numpy(), "value": np.array(out, dtype=float)})

    return spark.range(0, replicates, numPartitions=parts).mapInPandas(run, "replicate bigint, value double")


def _poisson_bootstrap(df: DataFrame, col: str, q: float, replicates: int, seed: int) -> DataFrame:
    """Fallback for near-continuous columns: Poisson(1) weights from a hash of (seed, replicate, row)."""
    data = df.select(F.col(col).cast("double").alias("v"), F.monotonically_increasing_id().alias("__row")) \
        .where(F.col("v").isNotNull())
    reps = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate")
    u = (F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("replicate"), F.col("__row"))), 1, 8),
                16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    # Inverse CDF of Poisson(1), enough terms for u < 1 - 1e-12.
    cdf, term, k, weight = 0.0, np.exp(-1.0), 0, F.lit(0)
    cuts = []
    while cdf < 1 - 1e-12 and k < 20:
        cdf += term
        cuts.append(cdf)
        k += 1
        term /= k
    weight = sum((u > F.lit(c)).cast("int") for c in cuts)
    weighted = data.select("v", reps).select("replicate", "v", weight.alias("w")).where(F.col("w") > 0)
    return weighted.groupBy("replicate").agg(F.percentile("v", F.lit(q), F.col("w")).alias("value"))


def summarise_replicates(reps: DataFrame, estimate: float) -> DataFrame:
    """Mean, bias, standard error (divisor B - 1) and percentile bounds of replicate values."""
    agg = reps.agg(
        F.avg("value").alias("boot_mean"), F.stddev_samp("value").alias("std_error"),
        F.percentile("value", F.array(F.lit(0.95), F.lit(0.025), F.lit(0.975))).alias("qs"),
        F.count(F.lit(1)).alias("replicates"))
    return agg.select(
        F.lit(float(estimate)).alias("estimate"), "boot_mean", (F.col("boot_mean") - F.lit(float(estimate))).alias("bias"),
        "std_error", F.col("qs")[0].alias("upper_95"), F.col("qs")[1].alias("ci_low"), F.col("qs")[2].alias("ci_high"),
        F.col("replicates").cast("bigint").alias("replicates"))


def number_rows(df: DataFrame, id_col: str, by: list[str], rows_per_block: int = 10_000) -> DataFrame:
    """Add `row`: each row's place (from 0) in its group, in an order set by `id_col` alone, which must be unique in the group.

    Rows are numbered within blocks by a hash of the id, and the blocks' sizes are added up, so no task sorts a whole group.
    """
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    rows = df.withColumn("__block", F.pmod(F.xxhash64(id_col), F.lit(largest // rows_per_block + 1)))
    before = Window.partitionBy(*by).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*by, "__block").count().select(*by, "__block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(*by, "__block").orderBy(id_col)
    return (rows.withColumn("__place", F.row_number().over(inside) - 1).join(starts, [*by, "__block"])
            .withColumn("row", F.col("__start") + F.col("__place")).drop("__block", "__place", "__start"))


def draw_with_replacement(df: DataFrame, id_col: str, by: str, draws: int, seed: int) -> DataFrame:
    """`draws` rows of each group of `by`, drawn with replacement: (by, draw from 1, id_col).

    Draw i takes the row whose number is a hash of (seed, group, i), so every run draws the same rows, however they are partitioned.
    `by` and `id_col` must not be null, and `id_col` unique in its group.
    """
    sizes = df.groupBy(by).agg(F.count("*").alias("__n"))
    step = 10_000
    numbers = (sizes.withColumn("__from", F.explode(F.sequence(F.lit(1), F.lit(draws), F.lit(step)))).repartition(by, "__from")
               .withColumn("draw", F.explode(F.sequence("__from", F.least(F.col("__from") + step - 1, F.lit(draws))))))
    picked = numbers.select(by, F.col("draw").cast("long").alias("draw"), F.pmod(F.xxhash64(F.lit(seed), by, "draw"), F.col("__n")).alias("row"))
    return picked.join(number_rows(df.select(by, id_col), id_col, [by]), [by, "row"]).select(by, "draw", id_col)


def _draws_of_block(block: int, size: int, n: int, replicates: int, seed: int) -> np.ndarray:
    """How many of each replicate's n draws fall into rows block * size to (block + 1) * size - 1.

    The draws are shared out between halves of the rows, then between quarters and so on; a half's share
    depends on the seed and the half alone, so all tasks agree on it.
    """
    count, low, high = np.full(replicates, n), 0, -(-n // size)
    while high - low > 1:
        middle = (low + high) // 2
        rows = min(high * size, n) - low * size
        left = np.random.default_rng([seed, low, high]).binomial(count, (middle - low) * size / rows)
        count, low, high = (left, low, middle) if block < middle else (count - left, middle, high)
    return count


def bootstrap_sums(df: DataFrame, id_col: str, terms: dict[str, Column], replicates: int, seed: int, rows_per_block: int = 1000) -> DataFrame:
    """Sums of `terms` over bootstrap samples: (replicate, one column for each term).

    Each replicate draws as many rows as `df` has, with replacement, all from one scan: a task works out how often
    every replicate draws each of its rows. `id_col` must be unique and not null; the result depends on the ids and `seed` only.
    """
    rows = number_rows(df.select(F.lit(0).alias("__all"), F.col(id_col).alias("__id"), *[t.cast("double").alias(name) for name, t in terms.items()]), "__id", ["__all"])
    n, names = df.count(), list(terms)

    def draw(part: pd.DataFrame) -> pd.DataFrame:
        block = int(part["__part"].iloc[0])
        part = part.sort_values("row")
        count = _draws_of_block(block, rows_per_block, n, replicates, seed)
        weights = np.random.default_rng([seed, block]).multinomial(count, np.full(len(part), 1 / len(part)))
        return pd.DataFrame(weights @ part[names].to_numpy(), columns=names).assign(replicate=np.arange(replicates))

    sums = (rows.withColumn("__part", F.floor(F.col("row") / rows_per_block)).groupBy("__part")
            .applyInPandas(draw, ", ".join(f"`{name}` double" for name in terms) + ", replicate long"))
    return sums.groupBy("replicate").agg(*[F.sum(name).alias(name) for name in terms])
