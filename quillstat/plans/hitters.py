"""Player batting records and salaries: profiles, tests, the log-salary linear model and its
diagnostics, model selection, shrinkage, splines, principal components and clustering.

Salary is heavily right-skewed, so models use its logarithm; rows without a
salary are left out of every salary analysis. All linear work starts from one
moments aggregation (n, means, covariance of the design and the response);
only that p x p summary reaches the Spark driver, and row-level outputs
(residuals, leverages, influence, scores) are lazy projections.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import columns as DC
from ..operators import aggregates as A
from ..operators import clustering as CL
from ..operators import convex as CV
from ..operators import hypothesis as H
from ..operators import regression as R
from ..operators import selection as S
from ..operators import shrinkage as SH
from ..operators.diagnostics import dfbetas_long, influence_columns, outlier_flags
from ..operators.forests import grow_forest
from ..operators.model_choice import model_rows, sum_over_rows
from ..operators.moments import compute_moments, compute_moments_wide, standardized_moments
from ..operators.trees import PrunedTrees, grow_trees, split_gains, tree_nodes
from ..session import cut_lineage, read_table

# The sixteen integer batting and fielding statistics, in table order.
STATS = ["AtBat", "Hits", "HmRun", "Runs", "RBI", "Walks", "Years", "CAtBat", "CHits", "CHmRun",
         "CRuns", "CRBI", "CWalks", "PutOuts", "Assists", "Errors"]
# Two-level factors as 0/1 indicators of the named level.
FACTORS = {"League": "N", "Division": "W", "NewLeague": "N"}
LOG_SALARY = "log10_salary"
LN_SALARY = "ln_salary"
# Ridge penalties 10^(-3 + 6 i / 99), i = 0..99.
RIDGE_ALPHAS = [10.0 ** (-3 + 6 * i / 99) for i in range(100)]
SPLINE_KNOTS = list(range(3, 15))


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hitters")


def salaried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with a positive salary, with log10 and natural-log salary columns."""
    df = players(spark, data_dir).where(F.col("Salary").isNotNull() & (F.col("Salary") > 0))
    return df.withColumn(LOG_SALARY, F.log10("Salary")).withColumn(LN_SALARY, F.log("Salary"))


def with_indicators(df: DataFrame) -> DataFrame:
    return df.withColumns({f: (F.col(f) == F.lit(level)).cast("double") for f, level in FACTORS.items()})


def hitter_division_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of every numeric statistic and Salary per division."""
    return A.long_group_means(players(spark, data_dir), "Division", STATS + ["Salary"])


HITTER_DIVISION_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT Division, '{c}' AS feature, count({c}) AS n, avg({c})::DOUBLE AS mean FROM hitters GROUP BY Division"
    for c in STATS + ["Salary"])


def hitter_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of every numeric statistic and Salary within the player's league."""
    return A.standardize_long(players(spark, data_dir), "player_id", "League", STATS + ["Salary"])


HITTER_STANDARDIZE_SQL = " UNION ALL ".join(f"""
SELECT h.player_id, h.League, '{c}' AS feature,
       (h.{c} - s.m) / CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 1 ELSE s.sd END AS z
FROM hitters h JOIN (SELECT League, avg({c}) AS m, stddev_samp({c}) AS sd FROM hitters GROUP BY League) s
  ON h.League IS NOT DISTINCT FROM s.League""" for c in STATS + ["Salary"])


def top_paid_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest salaries, ties by player_id (a top-k sort, not a full sort)."""
    df = players(spark, data_dir).where(F.col("Salary").isNotNull())
    top = df.orderBy(F.col("Salary").desc(), F.col("player_id")).limit(10)
    w = Window.orderBy(F.col("Salary").desc(), F.col("player_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "player_id", "Salary", "Years", "League")


TOP_PAID_HITTERS_SQL = """
SELECT row_number() OVER (ORDER BY Salary DESC, player_id)::INT AS rank, player_id, Salary, Years, League
FROM hitters WHERE Salary IS NOT NULL ORDER BY Salary DESC, player_id LIMIT 10"""


def salary_league_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and unpooled two-sample t tests of log10 salary, League A against N.

    The unpooled test uses the conservative df = min(n1, n2) - 1.
    """
    df = salaried(spark, data_dir)
    y = F.col(LOG_SALARY)
    a, b = F.col("League") == "A", F.col("League") == "N"
    agg = df.agg(F.count_if(a).alias("n1"), F.count_if(b).alias("n2"),
                 F.avg(F.when(a, y)).alias("m1"), F.avg(F.when(b, y)).alias("m2"),
                 F.var_samp(F.when(a, y)).alias("v1"), F.var_samp(F.when(b, y)).alias("v2"))
    n1, n2, v1, v2 = F.col("n1"), F.col("n2"), F.col("v1"), F.col("v2")
    sp2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)
    rows = F.array(
        F.struct(F.lit("pooled").alias("method"),
                 F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2)).alias("se"),
                 (n1 + n2 - 2).cast("double").alias("df")),
        F.struct(F.lit("unpooled").alias("method"), F.sqrt(v1 / n1 + v2 / n2).alias("se"),
                 (F.least(n1, n2) - 1).cast("double").alias("df")))
    out = agg.select(F.col("n1").cast("bigint").alias("n1"), F.col("n2").cast("bigint").alias("n2"),
                     (F.col("m1") - F.col("m2")).alias("diff"), F.explode(rows).alias("r"))
    out = out.select("r.method", "n1", "n2", "diff", "r.se", F.try_divide(F.col("diff"), F.col("r.se")).alias("t"),
                     "r.df")
    return out.withColumn("p_value", DC.t_two_sided_p(F.col("t"), F.col("df")))


def division_summaries(df: DataFrame) -> DataFrame:
    """Per League and Division: n, mean and sample sd of log10 salary (the summary table)."""
    return df.groupBy("League", "Division").agg(
        F.count(F.lit(1)).alias("n"), F.avg(LOG_SALARY).alias("mean"), F.stddev_samp(LOG_SALARY).alias("sd"))


def division_summary_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each league, a one-sided t test that East earns more than West, from summaries only."""
    summary = division_summaries(salaried(spark, data_dir))
    east = summary.where(F.col("Division") == "E").select(
        "League", F.col("n").alias("n1"), F.col("mean").alias("mean1"), F.col("sd").alias("sd1"))
    west = summary.where(F.col("Division") == "W").select(
        "League", F.col("n").alias("n2"), F.col("mean").alias("mean2"), F.col("sd").alias("sd2"))
    both = east.join(west, "League")
    out = H.t_test_from_summaries(both, F.col("n1"), F.col("mean1"), F.col("sd1"), F.col("n2"), F.col("mean2"),
                                  F.col("sd2"), alternative="greater")
    return out.select("League", F.col("n1").cast("bigint"), "mean1", "sd1", F.col("n2").cast("bigint"), "mean2",
                      "sd2", "t", "df", "p_value")


def salary_feature_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate F = (n - 2) r^2 / (1 - r^2) and its p-value for each statistic against log10 salary."""
    df = salaried(spark, data_dir)
    corr = A.correlations_with(df, LOG_SALARY, STATS)
    n = F.col("n_pairs").cast("double")
    r = F.col("r")
    f = F.try_divide((n - 2) * r * r, F.lit(1.0) - r * r)
    return corr.select(F.col("feature"), r.alias("r"), f.alias("f"),
                       DC.f_upper_p(f, F.lit(1.0), n - 2).alias("p_value"))


SALARY_FEATURE_F_SCORES_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, corr(log10(Salary), {c}) AS r,
       (count(*) - 2) * corr(log10(Salary), {c}) ^ 2 / (1 - corr(log10(Salary), {c}) ^ 2) AS f
FROM hitters WHERE Salary > 0""" for c in STATS)


def _salary_model(spark: SparkSession, data_dir: str):
    df = salaried(spark, data_dir)
    fit = R.fit_ols(df, LOG_SALARY, STATS)
    return df, fit


def salary_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised and studentised residuals of the log10 salary model, with outlier flags."""
    df, fit = _salary_model(spark, data_dir)
    return outlier_flags(df, fit).select("player_id", "r", "t", "flag_r", "flag_t", "flag_bonferroni")


def salary_influence_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leverage, Cook's distance, DFFITS and COVRATIO per player in the log10 salary model."""
    df, fit = _salary_model(spark, data_dir)
    return influence_columns(df, fit).select("player_id", "leverage", "cooks_d", "dffits", "covratio")


def salary_dfbetas(spark: SparkSession, data_dir: str) -> DataFrame:
    """DFBETAS of every coefficient of the log10 salary model, one row per player and term."""
    df, fit = _salary_model(spark, data_dir)
    return dfbetas_long(df, fit, "player_id")


def salary_stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise (both directions) choice of the log10 salary model by n ln(RSS/n) + 2p, from the full model."""
    df = with_indicators(salaried(spark, data_dir))
    names = STATS + list(FACTORS)
    m = compute_moments(df, names + [LOG_SALARY])
    terms = {t: [t] for t in names}
    chosen, fit = S.stepwise_aic(m, LOG_SALARY, terms)
    aic = fit.step_aic()
    rows = [("Intercept", float(fit.coef["Intercept"]), aic)]
    rows += [(t, float(fit.coef[t]), aic) for t in names if t in chosen and t in fit.coef]
    return spark.createDataFrame(rows, "term string, estimate double, aic double")


def _standardized(spark: SparkSession, data_dir: str):
    """Salaried rows with the statistics standardised (mean, population sd of all used rows)."""
    df = salaried(spark, data_dir)
    m = compute_moments(df, STATS + [LOG_SALARY])
    ms, scale = standardized_moments(m, STATS, [LOG_SALARY])
    std = df.select("player_id", *[((F.col(c).cast("double") - F.lit(mu)) / F.lit(sd)).alias(c)
                                   for c, (mu, sd) in scale.items()], F.col(LOG_SALARY))
    return std, ms


def salary_pcr_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out error of regression on the first m principal components, m = 1..16."""
    std, ms = _standardized(spark, data_dir)
    out = SH.pcr_loocv(std, ms, LOG_SALARY, STATS)
    return SH.flag_best(out.select(F.col("m").cast("int"), "loocv_mse"), "m", "loocv_mse")


def salary_pls_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out error of partial least squares with m = 1..16 components, refitted per row."""
    std, ms = _standardized(spark, data_dir)
    out = SH.pls_loocv(std, ms, LOG_SALARY, STATS)
    return SH.flag_best(out.select(F.col("m").cast("int"), "loocv_mse"), "m", "loocv_mse")


def salary_shrinkage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best leave-one-out error of least squares, PCR, PLS and ridge for log10 salary.

    Each method's error curve is one distributed scan yielding one row per
    tuning value (at most 100); the least error per method (ties to the
    smaller tuning value) is picked from those bounded tables.
    """
    std, ms = _standardized(spark, data_dir)
    std = std.cache()
    fit = S.fit_from_moments(ms, LOG_SALARY, STATS)
    loo = fit.residual_col() / (F.lit(1.0) - fit.leverage_col())
    rows = [("ols", None, float(std.agg(F.avg(loo * loo)).collect()[0][0]))]
    curves = {
        "pcr": SH.pcr_loocv(std, ms, LOG_SALARY, STATS).select(F.col("m").cast("double").alias("param"), "loocv_mse"),
        "pls": SH.pls_loocv(std, ms, LOG_SALARY, STATS).select(F.col("m").cast("double").alias("param"), "loocv_mse"),
        "ridge": SH.ridge_loocv(std, ms, LOG_SALARY, STATS, RIDGE_ALPHAS).select(F.col("alpha").alias("param"),
                                                                                "loocv_mse"),
    }
    for method, curve in curves.items():
        best = min(((r["loocv_mse"], r["param"]) for r in curve.collect()))
        rows.append((method, float(best[1]), float(best[0])))
    std.unpersist()
    return spark.createDataFrame(rows, "method string, param double, loocv_mse double")


def spline_basis(df: DataFrame, u: str, knot_counts: list[int]) -> tuple[DataFrame, list[list[str]]]:
    """Add cubic B-splines of `u` on [0, 1] for each number of equally spaced knots, both ends included.

    Returns the table and the columns per knot count. All K + 2 functions for K knots sum to 1, so
    the last one is left to the model's intercept.
    """
    def bump(d: Column) -> Column:
        return F.when(d < 1, (4 - 6 * d * d + 3 * d * d * d) / 6).when(d < 2, F.pow(2 - d, 3) / 6).otherwise(0.0)

    design = [[f"__b{k}_{i}" for i in range(k + 1)] for k in knot_counts]
    places = [F.transform(F.sequence(F.lit(-1), F.lit(k - 1)), lambda i: i.cast("double") / (k - 1)) for k in knot_counts]
    arrays = df.select("*", *[F.transform(at, lambda x: bump(F.abs(F.col(u) - x) * (k - 1))).alias(f"__b{k}") for k, at in zip(knot_counts, places)])
    picked = [F.col(f"__b{k}")[i].alias(name) for k, names in zip(knot_counts, design) for i, name in enumerate(names)]
    return arrays.select(*df.columns, *picked), design


def salary_spline_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out error of cubic regression splines of log10 salary on Hits, 3 to 14 knots.

    One wide moments pass serves every knot count, and one more scan scores the
    exact leave-one-out residual e / (1 - h) of all of them.
    """
    df = salaried(spark, data_dir).where(F.col("Hits").isNotNull())
    lo, hi = df.agg(F.min("Hits"), F.max("Hits")).collect()[0]
    width = float(hi - lo) if hi != lo else 1.0
    u = (F.col("Hits").cast("double") - F.lit(float(lo))) / F.lit(width)
    based, design = spline_basis(df.select(LOG_SALARY, u.alias("__u")), "__u", SPLINE_KNOTS)
    m = compute_moments_wide(based.drop("__u"), [c for c in based.columns if c != "__u"])
    fits = [R.fit_from_moments(m, LOG_SALARY, cols) for cols in design]
    scored = SH.ols_loocv_many(based, fits, design, LOG_SALARY)
    out = scored.select(SH.lookup(SPLINE_KNOTS, F.col("i")).cast("int").alias("n_knots"), "loocv_mse")
    return SH.flag_best(out, "n_knots", "loocv_mse")


def _pca(spark: SparkSession, data_dir: str):
    df = salaried(spark, data_dir)
    m = compute_moments(df, STATS)
    ms, scale = standardized_moments(m, STATS, [])
    vals, vecs = np.linalg.eigh((ms.cov + ms.cov.T) / 2.0)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        big = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[big, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return df, scale, vals, vecs


def hitter_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings, eigenvalues and explained-variance ratios of the standardised statistics."""
    _, _, vals, vecs = _pca(spark, data_dir)
    total = float(vals.sum())
    rows = [(k + 1, STATS[i], float(vecs[i, k]), float(vals[k]), float(vals[k] / total))
            for k in range(len(STATS)) for i in range(len(STATS))]
    return spark.createDataFrame(rows, "k int, feature string, loading double, eigenvalue double, "
                                       "explained_ratio double")


def hitter_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's standardised statistics projected on the first two components."""
    df, scale, _, vecs = _pca(spark, data_dir)
    z = {c: (F.col(c).cast("double") - F.lit(mu)) / F.lit(sd) for c, (mu, sd) in scale.items()}

    def score(j):
        expr = F.lit(0.0)
        for i, c in enumerate(STATS):
            expr = expr + F.lit(float(vecs[i, j])) * z[c]
        return expr

    return df.select("player_id", score(0).alias("pc1"), score(1).alias("pc2"))


def _cluster_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    df = salaried(spark, data_dir)
    feats = STATS + [LN_SALARY]
    return df.select("player_id", *[F.col(c).cast("double").alias(c) for c in feats]), feats


def hitter_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two k-means clusters on the raw statistics and ln salary; cluster 1 has the smaller CAtBat centre."""
    df, feats = _cluster_input(spark, data_dir)
    labelled, _ = CL.kmeans_fixed_point(df, feats, k=2, order_by="CAtBat")
    return labelled.select("player_id", "cluster", "distance")


def hitter_hierarchical_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-linkage clustering cut into two clusters, reported as per-cluster feature means."""
    df, feats = _cluster_input(spark, data_dir)
    labelled = CL.complete_linkage_clusters(df, feats, k=2, order_by="CAtBat")
    return A.long_group_means(labelled, "cluster", feats).orderBy("cluster", "feature")


TREE_FEATURES = STATS + list(FACTORS)
ENSEMBLE_TREES = 1000


def salary_tree_ensembles(spark: SparkSession, data_dir: str, trees: int = ENSEMBLE_TREES) -> DataFrame:
    """Regression tree, bagging, random forest and boosted stumps for ln salary: held-out MSE and importances.

    Test rows are player_id mod 5 = 0. The tree is grown fully; the trees of the two forests have
    up to six levels of splits; boosting (depth-one trees, rate 0.01) runs on binned sufficient
    statistics gathered in one aggregation. Importances are normalised
    impurity decreases (summing to 1 per model).
    """
    from ..operators import boosting as B

    df = with_indicators(salaried(spark, data_dir))
    is_test = F.pmod(F.col("player_id"), F.lit(5)) == 0
    fit_rows, test_rows = df.where(~is_test), df.where(is_test)
    full = grow_trees(df.withColumn("fold", F.when(is_test, 0).when(~is_test, 1)), TREE_FEATURES, LN_SALARY, "fold", 0, [0.0])
    gains = split_gains(full, 0.0)
    total = sum(gains.values()) or 1.0
    rows = [("tree", f, float(full.test_error[0] / test_rows.count()), gains.get(f, 0.0) / total) for f in TREE_FEATURES]
    for name, tried, seed in (("bagging", None, 2), ("forest", -(-len(TREE_FEATURES) // 3), 3)):
        model = grow_forest(fit_rows, TREE_FEATURES, LN_SALARY, "player_id", trees, 6, tried, seed)
        mse = model.mean_squared_error(test_rows, LN_SALARY)
        rows += [(name, f, float(mse), float(v)) for f, v in zip(TREE_FEATURES, model.importance)]
    cuts = B.split_points(fit_rows, TREE_FEATURES, 64)
    y, n, c = B.cooccurrence(fit_rows, TREE_FEATURES, LN_SALARY, cuts, 64)
    f0, g, gains = B.boost_stumps(y, n, c, trees, 0.01)
    pred = B.stump_prediction(TREE_FEATURES, cuts, f0, g)
    mse = test_rows.agg(F.avg((pred - F.col(LN_SALARY)) ** 2)).collect()[0][0]
    share = gains / (gains.sum() or 1.0)
    rows += [("boosting", f, float(mse), float(v)) for f, v in zip(TREE_FEATURES, share)]
    return spark.createDataFrame(rows, "model string, feature string, test_mse double, importance double")


#: Penalties tried for the pruned tree, as shares of the variance of ln salary: 0 and 10^-6 to 1 in equal steps of the exponent.
PENALTY_SHARES = [0.0] + [10.0 ** (-6 + i / 16) for i in range(97)]


def _pruned_trees(spark: SparkSession, data_dir: str) -> PrunedTrees:
    df = with_indicators(salaried(spark, data_dir)).withColumn("fold", F.pmod("player_id", F.lit(10)))
    return grow_trees(df, TREE_FEATURES, LN_SALARY, "fold", 10, PENALTY_SHARES)


def salary_tree_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-complexity pruning of a full regression tree for ln salary.

    One row per penalty on each leaf: leaves and training error of the pruned tree, and the ten-fold
    error (folds by player_id) of trees grown without the held-out players. `best` marks the penalty with the lowest.
    """
    trees = _pruned_trees(spark, data_dir)
    path = trees.path.assign(best=trees.path.penalty == trees.best_penalty())
    return spark.createDataFrame(path, "penalty double, leaves long, train_mse double, cv_mse double, best boolean")


def salary_regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of the regression tree for ln salary, pruned at the penalty that cross-validation chose."""
    trees = _pruned_trees(spark, data_dir)
    return tree_nodes(trees, trees.best_penalty())


SALARY_LOSSES = {"squared": CV.squared_loss, "absolute": CV.absolute_loss, "cubic": CV.cubic_loss}


def salary_loss_comparison(spark: SparkSession, data_dir: str, losses: dict[str, CV.Loss] = SALARY_LOSSES) -> DataFrame:
    """Linear models of log10 salary that minimise different losses, and their error on held-out players.

    `losses` may hold any convex function of score and label. Test rows are player_id mod 5 = 0. train_loss
    is the mean loss at the fitted weights, within 1e-4 of the minimum.
    """
    rows = cut_lineage(model_rows(salaried(spark, data_dir).withColumn("fold", F.pmod("player_id", F.lit(5))), STATS, LOG_SALARY, "fold"))
    fits = CV.minimise(rows.where("fold <> 0"), [CV.Task(loss) for loss in losses.values()])

    def errors(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
        off = np.stack([f.constant + x @ f.weights - y for f in fits])
        return np.column_stack([np.tile((fold != 0).sum(), len(fits)), np.tile((fold == 0).sum(), len(fits)),
                                (off[:, fold == 0] ** 2).sum(axis=1), np.abs(off[:, fold == 0]).sum(axis=1)])

    found = sum_over_rows(rows, errors).reshape(-1, 4)
    return spark.createDataFrame([(name, f.cost / float(train), *((float(s / test), float(a / test)) if test else (None, None)))
                                  for name, f, (train, test, s, a) in zip(losses, fits, found)],
                                 "loss string, train_loss double, test_mse double, test_mae double")
