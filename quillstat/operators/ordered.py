"""Order-dependent computations within a key: prefix sums, sentinels, budgets, batching.

Rows carry no order in Spark, so every operator takes an explicit total order
(`order`, a list of column names, the last of them unique within the key).

Prefix sums use a blocked parallel scan instead of one window per key: each
key is cut into blocks of `block_span` consecutive values of the first order
column, a window runs inside each block (many small tasks), block totals are
scanned per key (one row per block) and joined back as offsets. A key holding
a large share of the rows is therefore spread over many tasks.

Next-fit batching and the greedy budget are true sequential folds: an item's
fate depends on every earlier decision. They run as a sorted stream per key
partition (`mapInArrow`), carrying the fold state from one Arrow batch to the
next, so memory stays bounded by the batch size however long a key is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .joins import join_small

# Width of a prefix-sum block in units of the first order column.
DEFAULT_BLOCK_SPAN = 1 << 16


def running_total(df: DataFrame, value: str, order: list[str], by: str,
                  block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Add `position` (1-based) and `running_total` of `value` along `order` within `by`.

    Rows with a null `value` must be removed by the caller; the first order
    column must be integral.
    """
    lead = order[0]
    blocked = df.withColumn("__block", F.floor(F.col(lead) / F.lit(block_span)).cast("bigint"))
    per_block = blocked.groupBy(by, "__block").agg(
        F.sum(value).alias("__block_sum"), F.count(F.lit(1)).alias("__block_n"))
    before = Window.partitionBy(by).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        by, "__block",
        F.coalesce(F.sum("__block_sum").over(before), F.lit(0.0)).alias("__offset_sum"),
        F.coalesce(F.sum("__block_n").over(before), F.lit(0)).alias("__offset_n"))
    inner = Window.partitionBy(by, "__block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.withColumn("__local_sum", F.sum(value).over(inner)).withColumn(
        "__local_n", F.row_number().over(Window.partitionBy(by, "__block").orderBy(*order)))
    joined = join_small(local, offsets, [by, "__block"])
    return joined.withColumn("position", (F.col("__offset_n") + F.col("__local_n")).cast("bigint")) \
        .withColumn("running_total", F.col("__offset_sum") + F.col("__local_sum")) \
        .drop("__block", "__local_sum", "__local_n", "__offset_sum", "__offset_n")


def take_until_sentinel(df: DataFrame, value: str, is_stop: Column, order: list[str], by: str) -> DataFrame:
    """Per key: count and total of non-null values strictly before the first stop row.

    The first stop position per key (one row per key) is found by a grouped
    `min` of the order struct and joined back; rows before it are aggregated.
    Keys without a stop row take all their rows. Returns by, n_items, total,
    sentinel_seen.
    """
    pos = F.struct(*[F.col(c) for c in order])
    first_stop = df.where(is_stop).groupBy(by).agg(F.min(pos).alias("__stop"))
    joined = join_small(df, first_stop, by, how="left")
    before = F.col("__stop").isNull() | (pos < F.col("__stop"))
    counted = before & F.col(value).isNotNull() & ~F.coalesce(is_stop, F.lit(False))
    return joined.groupBy(by).agg(
        F.count_if(counted).cast("bigint").alias("n_items"),
        F.coalesce(F.sum(F.when(counted, F.col(value))), F.lit(0.0)).cast("double").alias("total"),
        F.max(F.col("__stop").isNotNull()).alias("sentinel_seen"))


def budget_prefix(df: DataFrame, value: str, cap: float, order: list[str], by: str,
                  block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Longest prefix per key whose total stays within `cap` (values must be positive).

    With positive values the running total is increasing, so the prefix is the
    rows whose running total is <= cap. Returns by, n_taken, total, stopped.
    """
    run = running_total(df, value, order, by, block_span)
    taken = F.col("running_total") <= F.lit(cap)
    return run.groupBy(by).agg(
        F.count_if(taken).cast("bigint").alias("n_taken"),
        F.coalesce(F.max(F.when(taken, F.col("running_total"))), F.lit(0.0)).alias("total"),
        F.max(~taken).alias("stopped"))


def release_below(df: DataFrame, value: str, limit: float, order: list[str], by: str, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Add `running_total` and `released`: whether it and all earlier ones of the key are strictly below `limit`.

    Values may be negative: once the limit is reached, all later rows are held. Rows with a null value must be removed by the caller.
    """
    run = running_total(df, value, order, by, block_span)
    place = F.struct(*order)
    held = run.where(F.col("running_total") >= limit).groupBy(by).agg(F.min(place).alias("__held"))
    return join_small(run, held, by, how="left").withColumn("released", F.col("__held").isNull() | (place < F.col("__held"))).drop("__held")


def _sorted_stream(df: DataFrame, by: str, order: list[str], cols: list[str]) -> DataFrame:
    """Rows of each key in one partition, sorted by key then order (the sort spills)."""
    return df.select(by, *order, *cols).repartition(by).sortWithinPartitions(by, *order)


def _fold_partitions(batches: Iterator[pa.RecordBatch], by: str, value: str, step, emit,
                     schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Drive a per-key fold over a key-sorted partition, one Arrow batch at a time.

    `step(state, value) -> (state, finished_rows)` advances the fold (state is
    None at the start of a key); `emit(key, state)` gives the rows still open
    when the key ends. Output is flushed every few thousand rows.
    """
    key = None
    state = None
    out: list[tuple] = []
    for batch in batches:
        keys = batch.column(by).to_pylist()
        vals = batch.column(value).to_pylist()
        for k, v in zip(keys, vals):
            if k != key:
                if key is not None:
                    out.extend(emit(key, state))
                key, state = k, None
            state, done = step(state, v)
            out.extend((key, *r) for r in done)
        if len(out) >= 4096:
            yield _rows_to_batch(out, schema)
            out = []
    if key is not None:
        out.extend(emit(key, state))
    if out:
        yield _rows_to_batch(out, schema)


def _rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)],
                                      schema=schema)


def budget_greedy(df: DataFrame, value: str, cap: float, order: list[str], by: str) -> DataFrame:
    """Walk each key's rows in order, taking a row when total + value <= cap, else skipping it.

    Returns by, n_taken, n_skipped, total. A sequential fold: see the module notes.
    """
    schema = pa.schema([(by, pa.int64()), ("n_taken", pa.int64()), ("n_skipped", pa.int64()),
                        ("total", pa.float64())])

    def step(state, v):
        taken, skipped, total = state or (0, 0, 0.0)
        if total + v <= cap:
            return (taken + 1, skipped, total + v), ()
        return (taken, skipped + 1, total), ()

    def run(batches):
        yield from _fold_partitions(batches, by, value, step, lambda k, s: [(k, *s)], schema)

    return _sorted_stream(df, by, order, [value]).mapInArrow(
        run, f"{by} bigint, n_taken bigint, n_skipped bigint, total double")


def next_fit_batches(df: DataFrame, value: str, cap: float, order: list[str], by: str) -> DataFrame:
    """Next-fit packing along `order` within each key: one row per batch.

    An item joins the open batch while the batch total stays <= cap, otherwise
    it opens a new batch (an item above cap fills a batch alone). Returns by,
    batch_no (from 1), n_items, total.
    """
    schema = pa.schema([(by, pa.int64()), ("batch_no", pa.int32()), ("n_items", pa.int64()),
                        ("total", pa.float64())])

    def step(state, v):
        if state is None:
            return (1, 1, v), ()
        batch_no, n, total = state
        if total + v <= cap:
            return (batch_no, n + 1, total + v), ()
        return (batch_no + 1, 1, v), ((batch_no, n, total),)

    def run(batches):
        yield from _fold_partitions(batches, by, value, step, lambda k, s: [(k, *s)], schema)

    return _sorted_stream(df, by, order, [value]).mapInArrow(
        run, f"{by} bigint, batch_no int, n_items bigint, total double")


def sign_summary(df: DataFrame, value: str, by: str) -> DataFrame:
    """Counts by sign, sum of positives, and the product of negatives as sign and log10 magnitude."""
    v = F.col(value)
    n_neg = F.count_if(v < 0)
    return df.where(v.isNotNull()).groupBy(by).agg(
        F.count_if(v > 0).cast("bigint").alias("n_positive"),
        n_neg.cast("bigint").alias("n_negative"),
        F.count_if(v == 0).cast("bigint").alias("n_zero"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0.0)).cast("double").alias("sum_positive"),
        F.when(n_neg % 2 == 1, F.lit(-1)).otherwise(F.lit(1)).cast("int").alias("product_sign"),
        F.coalesce(F.sum(F.when(v < 0, F.log10(F.abs(v)))), F.lit(0.0)).cast("double").alias("log10_abs_product"))


def extreme_groups(df: DataFrame, value: str, by: str) -> DataFrame:
    """Totals per key, then the highest and lowest key (ties to the smaller key) and the grand total."""
    totals = df.where(F.col(value).isNotNull()).groupBy(by).agg(F.sum(value).alias("t"))
    return totals.agg(
        F.min_by(F.col(by), F.struct(-F.col("t"), F.col(by))).alias(f"max_{by}"),
        F.max("t").alias("max_total"),
        F.min_by(F.col(by), F.struct(F.col("t"), F.col(by))).alias(f"min_{by}"),
        F.min("t").alias("min_total"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.sum("t").alias("grand_total"))
