"""Ordered item feeds: per-feed sign summaries, totals, running sums, sentinels, budgets and batching.

Each feed is an ordered input sequence (seq, then item_id, breaks ties).
Re-sent rows share an item_id and count once. The value -999 marks the end of
input; budgets and batching only consider positive values other than it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ordered as O
from ..session import read_table

SENTINEL = -999.0
ORDER = ["seq", "item_id"]
BUDGET = 50.0
CAPACITY = 100.0


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed items with re-sent copies removed."""
    return read_table(spark, data_dir, "feed_items").dropDuplicates(["item_id"])


def counted_values(df: DataFrame) -> DataFrame:
    """Items whose value is present and not the sentinel."""
    return df.where(F.col("value").isNotNull() & (F.col("value") != F.lit(SENTINEL)))


def packable(df: DataFrame) -> DataFrame:
    """Items a budget or a batch can take: positive values other than the sentinel."""
    return df.where((F.col("value") > 0) & (F.col("value") != F.lit(SENTINEL)))


def feed_sign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by sign, sum of positives and product of negatives per feed."""
    return O.sign_summary(counted_values(items(spark, data_dir)), "value", "feed_id")


FEED_SIGN_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT * FROM feed_items WHERE value IS NOT NULL AND value <> -999)
SELECT feed_id, count(*) FILTER (WHERE value > 0) AS n_positive,
       count(*) FILTER (WHERE value < 0) AS n_negative, count(*) FILTER (WHERE value = 0) AS n_zero,
       coalesce(sum(value) FILTER (WHERE value > 0), 0)::DOUBLE AS sum_positive,
       (CASE WHEN count(*) FILTER (WHERE value < 0) % 2 = 1 THEN -1 ELSE 1 END)::INT AS product_sign,
       coalesce(sum(log10(abs(value))) FILTER (WHERE value < 0), 0)::DOUBLE AS log10_abs_product
FROM v GROUP BY feed_id"""


def feed_extreme_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest feed total (ties to the smaller feed_id) and the grand total."""
    return O.extreme_groups(counted_values(items(spark, data_dir)), "value", "feed_id") \
        .withColumnRenamed("n_keys", "n_feeds")


FEED_EXTREME_TOTALS_SQL = """
WITH t AS (SELECT feed_id, sum(value) AS t FROM (SELECT DISTINCT * FROM feed_items)
           WHERE value IS NOT NULL AND value <> -999 GROUP BY feed_id)
SELECT arg_min(feed_id, (-t, feed_id)) AS max_feed_id, max(t) AS max_total,
       arg_min(feed_id, (t, feed_id)) AS min_feed_id, min(t) AS min_total,
       count(*) AS n_feeds, sum(t) AS grand_total FROM t"""


def feed_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and running total of each item along its feed."""
    run = O.running_total(counted_values(items(spark, data_dir)), "value", ORDER, "feed_id")
    return run.select("feed_id", "item_id", "seq", "position", "value", "running_total")


FEED_RUNNING_TOTALS_SQL = """
SELECT feed_id, item_id, seq,
       row_number() OVER (PARTITION BY feed_id ORDER BY seq, item_id) AS position, value,
       sum(value) OVER (PARTITION BY feed_id ORDER BY seq, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_total
FROM (SELECT DISTINCT * FROM feed_items) WHERE value IS NOT NULL AND value <> -999"""


def feed_sentinel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of the values before each feed's first sentinel."""
    df = items(spark, data_dir)
    return O.take_until_sentinel(df, "value", F.col("value") == F.lit(SENTINEL), ORDER, "feed_id")


FEED_SENTINEL_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM feed_items),
s AS (SELECT feed_id, min((seq, item_id)) AS stop FROM d WHERE value = -999 GROUP BY feed_id)
SELECT d.feed_id,
       count(*) FILTER (WHERE (s.stop IS NULL OR (seq, item_id) < s.stop) AND value IS NOT NULL AND value <> -999)
         AS n_items,
       coalesce(sum(value) FILTER (WHERE (s.stop IS NULL OR (seq, item_id) < s.stop) AND value <> -999), 0)::DOUBLE
         AS total,
       bool_or(s.stop IS NOT NULL) AS sentinel_seen
FROM d LEFT JOIN s USING (feed_id) GROUP BY d.feed_id"""


def feed_budget_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest prefix of each feed's items within a budget of 50."""
    return O.budget_prefix(packable(items(spark, data_dir)), "value", BUDGET, ORDER, "feed_id")


FEED_BUDGET_PREFIX_SQL = """
WITH r AS (SELECT feed_id, sum(value) OVER (PARTITION BY feed_id ORDER BY seq, item_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
           FROM (SELECT DISTINCT * FROM feed_items) WHERE value > 0 AND value <> -999)
SELECT feed_id, count(*) FILTER (WHERE run <= 50) AS n_taken,
       coalesce(max(run) FILTER (WHERE run <= 50), 0)::DOUBLE AS total, bool_or(run > 50) AS stopped
FROM r GROUP BY feed_id"""


def feed_budget_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy walk of each feed within a budget of 50, skipping items that do not fit."""
    return O.budget_greedy(packable(items(spark, data_dir)), "value", BUDGET, ORDER, "feed_id")


FEED_BUDGET_GREEDY_SQL = """
WITH RECURSIVE v AS (
  SELECT feed_id, value, row_number() OVER (PARTITION BY feed_id ORDER BY seq, item_id) AS i
  FROM (SELECT DISTINCT * FROM feed_items) WHERE value > 0 AND value <> -999),
w(feed_id, i, n_taken, n_skipped, total) AS (
  SELECT feed_id, 1::BIGINT, CASE WHEN value <= 50 THEN 1 ELSE 0 END::BIGINT,
         CASE WHEN value <= 50 THEN 0 ELSE 1 END::BIGINT, CASE WHEN value <= 50 THEN value ELSE 0 END::DOUBLE
  FROM v WHERE i = 1
  UNION ALL
  SELECT w.feed_id, w.i + 1,
         w.n_taken + CASE WHEN w.total + v.value <= 50 THEN 1 ELSE 0 END,
         w.n_skipped + CASE WHEN w.total + v.value <= 50 THEN 0 ELSE 1 END,
         CASE WHEN w.total + v.value <= 50 THEN w.total + v.value ELSE w.total END
  FROM w JOIN v ON v.feed_id = w.feed_id AND v.i = w.i + 1)
SELECT feed_id, arg_max(n_taken, i) AS n_taken, arg_max(n_skipped, i) AS n_skipped, arg_max(total, i) AS total
FROM w GROUP BY feed_id"""


def feed_capacity_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-fit batches of capacity 100 per feed, with the lower bound ceil(sum / 100)."""
    batches = O.next_fit_batches(packable(items(spark, data_dir)), "value", CAPACITY, ORDER, "feed_id")
    return batches.groupBy("feed_id").agg(
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("total").alias("sum_items"),
        F.count(F.lit(1)).cast("bigint").alias("n_batches"),
    ).withColumn("lower_bound", F.ceil(F.col("sum_items") / F.lit(CAPACITY)).cast("bigint"))


FEED_CAPACITY_BATCHES_SQL = """
WITH RECURSIVE v AS (
  SELECT feed_id, value, row_number() OVER (PARTITION BY feed_id ORDER BY seq, item_id) AS i
  FROM (SELECT DISTINCT * FROM feed_items) WHERE value > 0 AND value <> -999),
w(feed_id, i, open_total, n_batches) AS (
  SELECT feed_id, 1::BIGINT, value, 1::BIGINT FROM v WHERE i = 1
  UNION ALL
  SELECT w.feed_id, w.i + 1,
         CASE WHEN w.open_total + v.value <= 100 THEN w.open_total + v.value ELSE v.value END,
         w.n_batches + CASE WHEN w.open_total + v.value <= 100 THEN 0 ELSE 1 END
  FROM w JOIN v ON v.feed_id = w.feed_id AND v.i = w.i + 1),
agg AS (SELECT feed_id, count(*) AS n_items, sum(value) AS sum_items FROM v GROUP BY feed_id)
SELECT agg.feed_id, n_items, sum_items, last.n_batches, ceil(sum_items / 100)::BIGINT AS lower_bound
FROM agg JOIN (SELECT feed_id, max(n_batches) AS n_batches FROM w GROUP BY feed_id) last USING (feed_id)"""
