"""Paired oxygen saturation readings: spread of each reading, a paired t test and a quantile bootstrap.

`pos` is the pulse-oximeter reading and `osm` the blood-gas reading of the same
pair; agreement is studied through their difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hypothesis as H
from ..operators import resampling as RS
from ..operators.joins import join_small
from ..session import read_table

MEASURES = ["pos", "osm"]
MAD_SCALE = 1.4826
BOOTSTRAP_REPLICATES = 2000
BOOTSTRAP_SEED = 20240


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "oxygen_pairs")


def spread_summary(df: DataFrame, measures: list[str]) -> DataFrame:
    """Count, mean, sd, range, quartiles, IQR, scaled MAD and two-sigma coverage per column.

    Two aggregations grouped by measure: the first gives moments and
    quartiles, the second (after a broadcast join of those per-measure rows)
    the median absolute deviation and the share within two deviations.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures]))
        .alias("r")).select("r.*").where(F.col("x").isNotNull())
    first = long.groupBy("measure").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("qs"))
    first = first.select("measure", "n", "mean", "sd", "min", "max", F.col("qs")[0].alias("q1"),
                         F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"))
    joined = join_small(long, first.select("measure", "mean", "sd", "median"), "measure")
    z = F.try_divide(F.col("x") - F.col("mean"), F.col("sd"))
    second = joined.groupBy("measure").agg(
        F.median(F.abs(F.col("x") - F.col("median"))).alias("mad_raw"),
        F.avg(((z > -2) & (z < 2)).cast("double")).alias("within"))
    out = first.join(second, "measure")
    return out.select(
        "measure", "n", "mean", "sd", "min", "max", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.lit(MAD_SCALE) * F.col("mad_raw")).alias("mad"),
        F.when(F.col("sd").isNotNull() & (F.col("sd") > 0), F.col("within")).alias("within_2sd"))


def reading_spread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread summary of the oximeter and blood-gas readings."""
    return spread_summary(pairs(spark, data_dir), MEASURES)


READING_SPREAD_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS measure, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min, max(x) AS max,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
       1.4826 * (SELECT quantile_cont(abs(o.{m} - (SELECT quantile_cont({m}, 0.5) FROM oxygen_pairs)), 0.5)
                 FROM oxygen_pairs o WHERE o.{m} IS NOT NULL) AS mad,
       CASE WHEN stddev_samp(x) > 0 THEN avg(CASE WHEN abs((x - (SELECT avg({m}) FROM oxygen_pairs))
            / (SELECT stddev_samp({m}) FROM oxygen_pairs)) < 2 THEN 1.0 ELSE 0.0 END) END AS within_2sd
FROM (SELECT {m} AS x FROM oxygen_pairs WHERE {m} IS NOT NULL)""" for m in MEASURES)


def oxygen_difference_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired t test that the mean of pos - osm is zero, with a 95% interval."""
    df = pairs(spark, data_dir).where(F.col("pos").isNotNull() & F.col("osm").isNotNull())
    return H.t_test_one_sample(df, F.col("pos") - F.col("osm"), mu=0.0)


def oxygen_quantile_bootstrap(spark: SparkSession, data_dir: str,
                              replicates: int = BOOTSTRAP_REPLICATES, seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Bootstrap of the 0.9 quantile of |pos - osm|: estimate, bias, standard error, percentile bounds."""
    df = pairs(spark, data_dir).where(F.col("pos").isNotNull() & F.col("osm").isNotNull()) \
        .select(F.abs(F.col("pos") - F.col("osm")).alias("agreement"))
    estimate = RS.exact_quantile(df, "agreement", 0.9)
    reps = RS.bootstrap_quantile(df, "agreement", 0.9, replicates=replicates, seed=seed)
    return RS.summarise_replicates(reps, estimate)
