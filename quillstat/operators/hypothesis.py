"""Hypothesis tests as one aggregation followed by a tail probability.

Each test reduces its input to a handful of sums in one Spark aggregation (per
group where a `by` is given); statistics, degrees of freedom, p-values and
intervals are column expressions over that aggregated row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as DC

Z975 = 1.959963984540054


def t_test_one_sample(df: DataFrame, value: Column, mu: float = 0.0, level: float = 0.95) -> DataFrame:
    """Two-sided one-sample t test of mean(value) = mu with a `level` interval.

    Returns n, mean, sd, t, df, p_value, ci_low, ci_high (one row).
    """
    agg = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"))
    se = F.col("sd") / F.sqrt(F.col("n"))
    t = F.try_divide(F.col("mean") - F.lit(mu), se)
    dof = F.col("n") - 1
    half = DC.t_quantile(F.lit(0.5 + level / 2.0), dof) * se
    return agg.select(
        F.col("n").cast("bigint").alias("n"), "mean", "sd", t.alias("t"), dof.cast("bigint").alias("df"),
        DC.t_two_sided_p(t, dof).alias("p_value"),
        (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"))


def t_test_two_sample(df: DataFrame, value: Column, group: Column, first, second,
                      alternative: str = "two-sided") -> DataFrame:
    """Pooled and unpooled (Welch) two-sample t tests of mean(first) - mean(second).

    One row per variant: variant, n1, n2, mean1, mean2, t, df, p_value. The
    unpooled test uses the Welch-Satterthwaite degrees of freedom.
    """
    v = value.cast("double")
    g1, g2 = group == F.lit(first), group == F.lit(second)
    agg = df.where(v.isNotNull()).agg(
        F.count_if(g1).alias("n1"), F.count_if(g2).alias("n2"),
        F.avg(F.when(g1, v)).alias("m1"), F.avg(F.when(g2, v)).alias("m2"),
        F.var_samp(F.when(g1, v)).alias("v1"), F.var_samp(F.when(g2, v)).alias("v2"))
    n1, n2, m1, m2, v1, v2 = (F.col(c) for c in ["n1", "n2", "m1", "m2", "v1", "v2"])
    pooled_var = ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)
    t_pooled = F.try_divide(m1 - m2, F.sqrt(pooled_var * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    a, b = v1 / n1, v2 / n2
    t_welch = F.try_divide(m1 - m2, F.sqrt(a + b))
    df_welch = F.try_divide((a + b) * (a + b), a * a / (n1 - 1) + b * b / (n2 - 1))

    def p(t, dof):
        if alternative == "greater":
            return DC.t_upper_p(t, dof)
        if alternative == "less":
            return DC.t_upper_p(-t, dof)
        return DC.t_two_sided_p(t, dof)

    rows = F.array(
        F.struct(F.lit("pooled").alias("variant"), t_pooled.alias("t"), (n1 + n2 - 2).cast("double").alias("df")),
        F.struct(F.lit("welch").alias("variant"), t_welch.alias("t"), df_welch.alias("df")))
    out = agg.select("n1", "n2", "m1", "m2", F.explode(rows).alias("r")).select(
        "r.variant", F.col("n1").cast("bigint").alias("n1"), F.col("n2").cast("bigint").alias("n2"),
        F.col("m1").alias("mean1"), F.col("m2").alias("mean2"), "r.t", "r.df")
    return out.withColumn("p_value", p(F.col("t"), F.col("df")))


def proportion_test_one(df: DataFrame, success: Column, p0: float, level: float = 0.95) -> DataFrame:
    """One-proportion tests of P(success) = p0: z with the null standard error, and
    Yates-corrected chi-square with a Wilson score interval (with continuity correction).

    Rows with a null `success` are left out. Returns n, x, p_hat, z, p_value_z,
    chi2, p_value_chi2, ci_low, ci_high.
    """
    agg = df.where(success.isNotNull()).agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(success).alias("x"))
    n, x = F.col("n").cast("double"), F.col("x").cast("double")
    ph = x / n
    z = F.try_divide(ph - F.lit(p0), F.sqrt(F.lit(p0 * (1 - p0)) / n))
    # Yates: |x - n p0| reduced by 0.5 (not below 0).
    dev = F.greatest(F.abs(x - n * F.lit(p0)) - F.lit(0.5), F.lit(0.0))
    chi2 = dev * dev / (n * F.lit(p0 * (1 - p0)))
    zc = DC.norm_quantile(F.lit(0.5 + level / 2.0))
    ci_low = _wilson_cc(x, n, zc, lower=True)
    ci_high = _wilson_cc(x, n, zc, lower=False)
    return agg.select(
        F.col("n").cast("bigint").alias("n"), F.col("x").cast("bigint").alias("x"), ph.alias("p_hat"),
        z.alias("z"), DC.norm_two_sided_p(z).alias("p_value_z"), chi2.alias("chi2"),
        DC.chi2_upper_p(chi2, F.lit(1.0)).alias("p_value_chi2"), ci_low.alias("ci_low"), ci_high.alias("ci_high"))


def _wilson_cc(x: Column, n: Column, z: Column, lower: bool) -> Column:
    """Wilson score bound with continuity correction (Newcombe 1998, method 4)."""
    p = x / n
    z2 = z * z
    if lower:
        core = 2 * n * p + z2 - 1 - z * F.sqrt(z2 - 2 - 1 / n + 4 * p * (n * (1 - p) + 1))
        return F.when(p <= 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), core / (2 * (n + z2))))
    core = 2 * n * p + z2 + 1 + z * F.sqrt(z2 + 2 - 1 / n + 4 * p * (n * (1 - p) - 1))
    return F.when(p >= 1, F.lit(1.0)).otherwise(F.least(F.lit(1.0), core / (2 * (n + z2))))


def proportion_test_two(df: DataFrame, success: Column, group: Column, first, second) -> DataFrame:
    """Pooled two-proportion z test of P(success | first) = P(success | second).

    Returns n1, x1, n2, x2, z, chi2 = z^2, two-sided p_value and the unpooled
    95% interval of p1 - p2.
    """
    g1, g2 = group == F.lit(first), group == F.lit(second)
    agg = df.where(success.isNotNull() & group.isNotNull()).agg(
        F.count_if(g1).alias("n1"), F.count_if(g1 & success).alias("x1"),
        F.count_if(g2).alias("n2"), F.count_if(g2 & success).alias("x2"))
    n1, x1, n2, x2 = (F.col(c).cast("double") for c in ["n1", "x1", "n2", "x2"])
    p1, p2 = x1 / n1, x2 / n2
    pp = (x1 + x2) / (n1 + n2)
    z = F.try_divide(p1 - p2, F.sqrt(pp * (1 - pp) * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    half = F.lit(Z975) * F.sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2)
    return agg.select(
        *[F.col(c).cast("bigint").alias(c) for c in ["n1", "x1", "n2", "x2"]],
        z.alias("z"), (z * z).alias("chi2"), DC.norm_two_sided_p(z).alias("p_value"),
        (p1 - p2 - half).alias("ci_low"), (p1 - p2 + half).alias("ci_high"))


def t_test_from_summaries(summary: DataFrame, n1: Column, m1: Column, s1: Column, n2: Column, m2: Column,
                          s2: Column, alternative: str = "greater") -> DataFrame:
    """Two-sample t test on pre-aggregated (n, mean, sd) pairs, one test per summary row.

    Unpooled standard error sqrt(s1^2/n1 + s2^2/n2) with df = n1 + n2 - 2.
    Adds se, t, df and p_value to the summary rows.
    """
    se = F.sqrt(s1 * s1 / n1 + s2 * s2 / n2)
    t = F.try_divide(m1 - m2, se)
    dof = (n1 + n2 - 2).cast("double")
    if alternative == "greater":
        p = DC.t_upper_p(t, dof)
    elif alternative == "less":
        p = DC.t_upper_p(-t, dof)
    else:
        p = DC.t_two_sided_p(t, dof)
    return summary.withColumn("se", se).withColumn("t", t).withColumn("df", dof.cast("bigint")) \
        .withColumn("p_value", p)
