"""Wine tasting jobs: quality against panel scores and region.

Region is a nominal factor with treatment contrasts against Region 1, so the
full model is Quality ~ 1 + Clarity + Aroma + Body + Flavor + Oakiness +
Region[2] + Region[3]. Every model here is solved from one moments
aggregation of the design; the row-level outputs (fitted values, residuals,
leave-one-out errors) are single projections. Re-sent samples (same sample_id)
are copies and count once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import distributions as D
from ..operators import aggregates as A
from ..operators import cleaning as C
from ..operators import regression as R
from ..operators import selection as S
from ..operators import shrinkage as K
from ..operators.diagnostics import normal_qq
from ..operators.joins import join_small
from ..operators.moments import compute_moments
from ..session import read_table

SCORES = ["Clarity", "Aroma", "Body", "Flavor", "Oakiness"]
ALL_SCORES = SCORES + ["Quality"]
REFERENCE_REGION = 1


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per wine sample (re-sent copies removed)."""
    return read_table(spark, data_dir, "wine").dropDuplicates(["sample_id"])


def region_design(df: DataFrame):
    """Add Region treatment indicators; returns (df, safe columns, display labels)."""
    levels = C.distinct_levels(df, "Region", max_levels=1000)
    return C.indicator_columns(df, "Region", levels, reference=REFERENCE_REGION)


def _design(spark, data_dir):
    df = samples(spark, data_dir)
    df, region_cols, region_labels = region_design(df)
    labels = dict(zip(region_cols, region_labels))
    return df, region_cols, labels


def _full_terms(region_cols):
    return SCORES + region_cols


def _relabel(rows, labels):
    for r in rows:
        r["term"] = labels.get(r["term"], r["term"])
    return rows


def _full_fit(spark, data_dir):
    df, region_cols, labels = _design(spark, data_dir)
    cols = _full_terms(region_cols) + ["Quality"]
    m = compute_moments(df, cols)
    fit = R.fit_from_moments(m, "Quality", _full_terms(region_cols))
    return df, m, fit, region_cols, labels


def wine_quality_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient inference for Quality on the five scores and Region as a factor."""
    _, _, fit, _, labels = _full_fit(spark, data_dir)
    rows = [dict(r, df_resid=int(fit.df_resid)) for r in fit.coefficient_rows() if not r["aliased"]]
    for r in rows:
        r.pop("aliased")
    return spark.createDataFrame(_relabel(rows, labels),
                                 "term string, estimate double, std_error double, t_value double, "
                                 "p_value double, ci_low double, ci_high double, df_resid bigint")


def wine_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """sigma, R^2, adjusted R^2, overall F, log-likelihood, AIC, BIC and step AIC of the full model."""
    _, _, fit, _, _ = _full_fit(spark, data_dir)
    p = fit.p
    f = ((fit.tss - fit.rss) / (p - 1)) / (fit.rss / fit.df_resid)
    row = dict(n=fit.n, p=p, sigma=fit.sigma, r2=fit.r2, adj_r2=fit.adj_r2, f=f,
               f_p=float(D.f_sf(f, p - 1, fit.df_resid)), loglik=fit.loglik(), aic=fit.aic(),
               bic=fit.bic(), step_aic=fit.step_aic())
    return spark.createDataFrame([row], "n bigint, p int, sigma double, r2 double, adj_r2 double, f double, "
                                        "f_p double, loglik double, aic double, bic double, step_aic double")


def wine_fitted_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual of every sample under the full model."""
    df, _, fit, _, _ = _full_fit(spark, data_dir)
    return df.select("sample_id", "Quality", fit.fitted_col().alias("fitted"),
                     fit.residual_col().alias("residual"))


def wine_reduced_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduced model (Region + Flavor) at Region 1 and mean Flavor, with 95% intervals."""
    df, region_cols, _ = _design(spark, data_dir)
    m = compute_moments(df, region_cols + ["Flavor", "Quality"])
    fit = R.fit_from_moments(m, "Quality", region_cols + ["Flavor"])
    flavor = float(m.means(["Flavor"])[0])
    x0 = {c: 0.0 for c in region_cols}
    x0["Flavor"] = flavor
    value = fit.predict_at(x0)
    h = fit.leverage_at(x0)
    tq = float(D.t_ppf(0.975, fit.df_resid))
    s = fit.sigma
    row = dict(flavor=flavor, fit=value, mean_low=value - tq * s * math.sqrt(h),
               mean_high=value + tq * s * math.sqrt(h), obs_low=value - tq * s * math.sqrt(1 + h),
               obs_high=value + tq * s * math.sqrt(1 + h))
    return spark.createDataFrame([row], "flavor double, fit double, mean_low double, mean_high double, "
                                        "obs_low double, obs_high double")


def wine_region_hypothesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint F test that all region effects are zero in the full model."""
    _, _, fit, region_cols, _ = _full_fit(spark, data_dir)
    kept = [c for c in region_cols if c in fit.kept]
    res = S.linear_hypothesis(fit, [{c: 1.0} for c in kept])
    return spark.createDataFrame([res], "f double, df1 int, df2 bigint, p_value double")


def wine_sequential_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type I ANOVA of the full model, Region entering first, then the five scores."""
    df, region_cols, _ = _design(spark, data_dir)
    m = compute_moments(df, region_cols + SCORES + ["Quality"])
    terms = {"Region": region_cols, **{s: [s] for s in SCORES}}
    rows = S.sequential_anova(m, "Quality", terms)
    return spark.createDataFrame(rows, "term string, df bigint, ss double, ms double, f double, p_value double")


def wine_interaction_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial F test: Region + Flavor against every score interacting with Region."""
    df, region_cols, _ = _design(spark, data_dir)
    inter = []
    for s in SCORES:
        for r in region_cols:
            name = f"{s}__x__{r}"
            df = df.withColumn(name, F.col(s) * F.col(r))
            inter.append(name)
    full_terms = region_cols + SCORES + inter
    m = compute_moments(df, full_terms + ["Quality"])
    reduced = R.fit_from_moments(m, "Quality", region_cols + ["Flavor"])
    full = R.fit_from_moments(m, "Quality", full_terms)
    return spark.createDataFrame(S.nested_anova(reduced, full),
                                 "model string, df_resid bigint, rss double, df_diff bigint, ss_diff double, "
                                 "f double, p_value double")


def wine_residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual quantiles of the full model against standard normal quantiles."""
    df, _, fit, _, _ = _full_fit(spark, data_dir)
    probs = [(k - 0.5) / 100.0 for k in range(1, 101)]
    resid = df.select(fit.residual_col().alias("residual"))
    q = A.quantiles(resid, "residual", probs).collect()[0]
    values = [q[f"q_{i}"] for i in range(len(probs))]
    return spark.createDataFrame(normal_qq(spark, values, probs),
                                 "k int, prob double, sample_quantile double, normal_quantile double")


def _selection_setup(spark, data_dir):
    df, region_cols, _ = _design(spark, data_dir)
    m = compute_moments(df, SCORES + region_cols + ["Quality"])
    terms = {s: [s] for s in SCORES}
    terms["Region"] = region_cols
    return df, m, terms


def wine_greedy_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward and backward selection of wine predictors by adjusted R^2."""
    _, m, terms = _selection_setup(spark, data_dir)
    fwd, fv = S.forward_by_adj_r2(m, "Quality", terms)
    bwd, bv = S.backward_by_adj_r2(m, "Quality", terms)
    return spark.createDataFrame([("forward", "+".join(fwd), fv), ("backward", "+".join(bwd), bv)],
                                 "direction string, terms string, adj_r2 double")


def _loocv_many(df: DataFrame, fits: list) -> list[float]:
    exprs = []
    for i, fit in enumerate(fits):
        loo = fit.residual_col() / (F.lit(1.0) - fit.leverage_col())
        exprs.append(F.avg(loo * loo).alias(f"l{i}"))
    row = df.agg(*exprs).collect()[0]
    return [row[f"l{i}"] for i in range(len(fits))]


def wine_subset_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best subset per size by adjusted R^2, with each chosen model's leave-one-out error."""
    df, m, terms = _selection_setup(spark, data_dir)
    best = S.best_subsets(m, "Quality", terms)
    loos = _loocv_many(df.na.drop(subset=SCORES + ["Quality"]), [b["fit"] for b in best])
    top = max(range(len(best)), key=lambda i: (best[i]["adj_r2"], -i))
    rows = [(b["size"], "+".join(b["terms"]), b["adj_r2"], loo, i == top) for i, (b, loo) in enumerate(zip(best, loos))]
    return spark.createDataFrame(rows, "size int, terms string, adj_r2 double, loocv_mse double, best boolean")


def _shrink_setup(spark, data_dir):
    df, region_cols, labels = _design(spark, data_dir)
    xs = SCORES + region_cols
    data = df.select(*xs, "Quality").na.drop()
    m = compute_moments(data, xs + ["Quality"])
    return data, m, xs


def wine_ridge_loocv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge leave-one-out error over 200 log-spaced penalties; best penalty flagged."""
    data, m, xs = _shrink_setup(spark, data_dir)
    alphas = [10 ** (-3 + 6 * i / 199) for i in range(200)]
    out = K.ridge_loocv(data, m, "Quality", xs, alphas)
    return K.flag_best(out.select(F.col("i").cast("int").alias("i"), "alpha", "loocv_mse"), "i", "loocv_mse")


def wine_lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso leave-one-out error over 50 penalties, refitting without each row; best flagged."""
    data, m, xs = _shrink_setup(spark, data_dir)
    alphas = [10 ** (-3 + 6 * i / 49) for i in range(50)]
    loo = K.lasso_loocv(data, m, "Quality", xs, alphas)
    nonzero = [(i, float(a), int(np.sum(np.abs(K.lasso_full(m, "Quality", xs, a)) > 0)))
               for i, a in enumerate(alphas)]
    meta = spark.createDataFrame(nonzero, "i int, alpha double, n_nonzero int")
    out = meta.join(loo, "i").select("i", "alpha", "loocv_mse", "n_nonzero")
    return K.flag_best(out, "i", "loocv_mse", prefer="larger")


def wine_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of score columns over pairwise-complete rows."""
    return A.correlation_matrix(samples(spark, data_dir), ALL_SCORES)


WINE_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count({a} + {b})::BIGINT AS n_pairs,
       CASE WHEN var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0
             AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS r
FROM (SELECT DISTINCT * FROM wine)"""
    for a in ALL_SCORES for b in ALL_SCORES)


def wine_pivot_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Quality for every (Region, Clarity) pair of present values; empty cells null."""
    df = samples(spark, data_dir)
    regions = df.select("Region").where(F.col("Region").isNotNull()).distinct()
    clarity = df.select("Clarity").where(F.col("Clarity").isNotNull()).distinct()
    for levels, name in ((regions, "Region"), (clarity, "Clarity")):
        if levels.limit(100001).count() > 100000:
            raise ValueError(f"too many {name} levels for a pivot grid")
    grid = regions.crossJoin(clarity)
    cells = df.groupBy("Region", "Clarity").agg(F.count(F.lit(1)).alias("n"), F.avg("Quality").alias("mean_quality"))
    out = join_small(grid, cells, ["Region", "Clarity"], "left")
    return out.select("Region", "Clarity", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_quality")


WINE_PIVOT_MEANS_SQL = """
WITH d AS (SELECT DISTINCT * FROM wine),
g AS (SELECT r.Region, c.Clarity FROM (SELECT DISTINCT Region FROM d WHERE Region IS NOT NULL) r
      CROSS JOIN (SELECT DISTINCT Clarity FROM d WHERE Clarity IS NOT NULL) c),
c AS (SELECT Region, Clarity, count(*) AS n, avg(Quality) AS mean_quality FROM d GROUP BY 1, 2)
SELECT g.Region, g.Clarity, coalesce(c.n, 0)::BIGINT AS n, c.mean_quality
FROM g LEFT JOIN c ON g.Region = c.Region AND g.Clarity = c.Clarity"""


def wine_scale_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score column divided by its signed maximum over the table (0 gives null)."""
    df = samples(spark, data_dir)
    maxes = df.agg(*[F.max(c).alias(f"__max_{c}") for c in ALL_SCORES])
    joined = df.crossJoin(F.broadcast(maxes))
    return joined.select("sample_id", *[F.try_divide(F.col(c), F.col(f"__max_{c}")).alias(c) for c in ALL_SCORES],
                         "Region")


WINE_SCALE_BY_MAX_SQL = """
WITH d AS (SELECT DISTINCT * FROM wine),
m AS (SELECT """ + ", ".join(f"max({c}) AS m_{c}" for c in ALL_SCORES) + """ FROM d)
SELECT sample_id, """ + ", ".join(f"CASE WHEN m_{c} <> 0 THEN {c} / m_{c} END AS {c}" for c in ALL_SCORES) + """, Region
FROM d, m"""


def quality_boxplot_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, mean, whisker ends and outlier count of Quality per Region."""
    df = samples(spark, data_dir).where(F.col("Quality").isNotNull())
    q = A.quantiles(df, "Quality", [0.25, 0.5, 0.75], by="Region")
    q = q.select("Region", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    joined = join_small(df.select("Region", "Quality"), q, "Region")
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    return joined.groupBy("Region", "q1", "median", "q3").agg(
        F.avg("Quality").alias("mean"),
        F.min(F.when(F.col("Quality") >= lo_fence, F.col("Quality"))).alias("lower_whisker"),
        F.max(F.when(F.col("Quality") <= hi_fence, F.col("Quality"))).alias("upper_whisker"),
        F.count_if((F.col("Quality") < lo_fence) | (F.col("Quality") > hi_fence)).alias("n_outliers"),
    ).select("Region", "q1", "median", "q3", "mean", "lower_whisker", "upper_whisker",
             F.col("n_outliers").cast("bigint").alias("n_outliers"))


QUALITY_BOXPLOT_BY_REGION_SQL = """
WITH d AS (SELECT DISTINCT * FROM wine WHERE Quality IS NOT NULL),
q AS (SELECT Region, quantile_cont(Quality, 0.25) AS q1, quantile_cont(Quality, 0.5) AS median,
             quantile_cont(Quality, 0.75) AS q3, avg(Quality) AS mean FROM d GROUP BY Region)
SELECT q.Region, q1, median, q3, mean,
       min(CASE WHEN Quality >= q1 - 1.5 * (q3 - q1) THEN Quality END) AS lower_whisker,
       max(CASE WHEN Quality <= q3 + 1.5 * (q3 - q1) THEN Quality END) AS upper_whisker,
       count(*) FILTER (WHERE Quality < q1 - 1.5 * (q3 - q1) OR Quality > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM d JOIN q ON d.Region = q.Region GROUP BY q.Region, q1, median, q3, mean"""


def wine_through_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality on Flavor and Oakiness without an intercept; uncentred R^2."""
    df = samples(spark, data_dir)
    fit = R.fit_ols(df, "Quality", ["Flavor", "Oakiness"], intercept=False)
    rows = [dict(term=r["term"], estimate=r["estimate"], std_error=r["std_error"], t_value=r["t_value"],
                 p_value=r["p_value"], r2=fit.r2) for r in fit.coefficient_rows()]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, "
                                       "p_value double, r2 double")
