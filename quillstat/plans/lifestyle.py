"""Student lifestyle jobs: GPA against daily hours and stress.

The table's five hour columns always sum to 24, so a model holding all of them
plus an intercept is rank deficient; the regression detects that and reports
the redundant term as aliased instead of failing. Re-sent rows (same
Student_ID) are copies and count once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import columns as DC
from ..functions import distributions as D
from ..functions.hashing import seeded_uniform
from ..operators import aggregates as A
from ..operators import cleaning as C
from ..operators import regression as R
from ..operators import selection as S
from ..operators.diagnostics import influence_columns
from ..operators.moments import compute_group_moments, compute_moments
from ..operators.gradient import gradient_descent
from ..operators.resampling import bootstrap_sums, draw_with_replacement
from ..session import new_output_dir, read_table

HOURS = ["Study_Hours_Per_Day", "Extracurricular_Hours_Per_Day", "Sleep_Hours_Per_Day",
         "Social_Hours_Per_Day", "Physical_Activity_Hours_Per_Day"]
# Stress levels after trimming and case-folding, in rank order 1, 2, 3.
STRESS_LEVELS = ["low", "moderate", "high"]


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student (re-sent copies removed)."""
    return read_table(spark, data_dir, "lifestyle").dropDuplicates(["Student_ID"])


def with_stress_rank(df: DataFrame) -> DataFrame:
    norm = C.normalise_text(F.col("Stress_Level"))
    return df.withColumn("stress_norm", norm).withColumn(
        "Stress_Rank", C.ordinal_code(F.col("stress_norm"), STRESS_LEVELS))


def gpa_simple_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate least-squares line of GPA on each of the five hour columns."""
    df = students(spark, data_dir).where(F.col("GPA").isNotNull())
    return R.simple_regressions(df, "GPA", HOURS)


GPA_SIMPLE_REGRESSIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS predictor, count(*)::BIGINT AS n,
       CASE WHEN var_pop({x}) > 0 THEN regr_slope(GPA, {x}) END AS slope,
       coalesce(regr_intercept(GPA, {x}), avg(GPA)) AS intercept,
       CASE WHEN var_pop({x}) > 0 AND count(*) > 2 THEN
         sqrt(greatest(regr_syy(GPA, {x}) - regr_sxy(GPA, {x}) * regr_sxy(GPA, {x}) / regr_sxx(GPA, {x}), 0)
              / (count(*) - 2) / regr_sxx(GPA, {x})) END AS se_slope,
       CASE WHEN var_pop({x}) > 0 AND var_pop(GPA) > 0 THEN regr_r2(GPA, {x}) END AS r2
FROM (SELECT DISTINCT * FROM lifestyle) WHERE GPA IS NOT NULL"""
    for x in HOURS)


def gpa_threshold_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students and the share with GPA >= 3.0 per normalised stress level."""
    df = students(spark, data_dir).where(F.col("GPA").isNotNull())
    return A.group_rate(df, C.normalise_text(F.col("Stress_Level")), F.col("GPA") >= 3.0,
                        key="stress_level")


GPA_THRESHOLD_RATE_SQL = """
SELECT lower(trim(Stress_Level)) AS stress_level, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE GPA >= 3.0)::BIGINT AS n_meeting,
       count(*) FILTER (WHERE GPA >= 3.0) / count(*) AS rate
FROM (SELECT DISTINCT * FROM lifestyle) WHERE GPA IS NOT NULL
GROUP BY 1"""


def gpa_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width GPA bins with counts and densities."""
    return A.histogram(students(spark, data_dir), "GPA", 20)


GPA_HISTOGRAM_SQL = """
WITH v AS (SELECT GPA AS v FROM (SELECT DISTINCT * FROM lifestyle) WHERE GPA IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
b AS (SELECT least(floor((v - lo) / ((hi - lo) / 20.0)) + 1, 20)::INT AS bin FROM v, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT range::INT AS bin FROM range(1, 21))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 20.0) AS lower, lo + g.bin * ((hi - lo) / 20.0) AS upper,
       coalesce(cnt, 0)::BIGINT AS count, coalesce(cnt, 0) / (n * ((hi - lo) / 20.0)) AS density
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin"""


def gpa_mean_ci_by_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean GPA with a 95% t interval per normalised stress level."""
    df = students(spark, data_dir)
    return A.group_mean_ci(df, "GPA", C.normalise_text(F.col("Stress_Level")), key="stress_level")


def _study_line(spark: SparkSession, data_dir: str):
    df = students(spark, data_dir).where(F.col("GPA").isNotNull())
    fit = R.fit_ols(df, "GPA", ["Study_Hours_Per_Day"])
    return df, fit


def gpa_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R^2 and adjusted R^2 of the GPA line on study hours."""
    df, fit = _study_line(spark, data_dir)
    e = fit.residual_col()
    scored = df.select(e.alias("e"), F.col("GPA").cast("double").alias("y"))
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("e") * F.col("e")).alias("mse"),
                     F.avg(F.abs("e")).alias("mae"), F.var_pop("y").alias("vy"))
    r2 = 1 - F.try_divide(F.col("mse"), F.col("vy"))
    return agg.select(F.col("n").cast("bigint").alias("n"), "mse", F.sqrt("mse").alias("rmse"), "mae",
                      r2.alias("r2"),
                      (1 - (1 - r2) * (F.col("n") - 1) / (F.col("n") - 2)).alias("adj_r2"))


GPA_REGRESSION_METRICS_SQL = """
WITH d AS (SELECT * FROM (SELECT DISTINCT * FROM lifestyle) WHERE GPA IS NOT NULL),
f AS (SELECT regr_slope(GPA, Study_Hours_Per_Day) AS b, regr_intercept(GPA, Study_Hours_Per_Day) AS a FROM d),
e AS (SELECT GPA - (a + b * Study_Hours_Per_Day) AS e, GPA AS y FROM d, f),
m AS (SELECT count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae, var_pop(y) AS vy FROM e)
SELECT n::BIGINT AS n, mse, sqrt(mse) AS rmse, mae, 1 - mse / vy AS r2,
       1 - (mse / vy) * (n - 1) / (n - 2) AS adj_r2 FROM m"""


def lifestyle_prediction_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and prediction intervals of the GPA line over a 50-point study-hours grid."""
    df, fit = _study_line(spark, data_dir)
    x = "Study_Hours_Per_Day"
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    tq = float(D.t_ppf(0.975, fit.n - 2))
    s = fit.sigma
    a, b = fit.coef["Intercept"], fit.coef[x]
    sxx_inv = float(fit.s_inv[0, 0])
    grid = spark.range(0, 50).select(F.col("id").cast("int").alias("j")).crossJoin(F.broadcast(bounds))
    xj = F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / 49.0
    h = F.lit(1.0 / fit.n) + (F.col("study_hours") - F.lit(float(fit.xbar[0]))) ** 2 * F.lit(sxx_inv)
    out = grid.select("j", xj.alias("study_hours"))
    out = out.withColumn("fit", F.lit(a) + F.lit(b) * F.col("study_hours")).withColumn("h", h)
    half_m = F.lit(tq * s) * F.sqrt("h")
    half_p = F.lit(tq * s) * F.sqrt(1 + F.col("h"))
    return out.select("j", "study_hours", "fit", (F.col("fit") - half_m).alias("mean_low"),
                      (F.col("fit") + half_m).alias("mean_high"), (F.col("fit") - half_p).alias("pred_low"),
                      (F.col("fit") + half_p).alias("pred_high"))


def gpa_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of students inside their 95% prediction interval, and of study-hour
    group means inside the 95% mean band."""
    df, fit = _study_line(spark, data_dir)
    x = "Study_Hours_Per_Day"
    tq = float(D.t_ppf(0.975, fit.n - 2))
    s = fit.sigma
    scored = df.select(F.col(x).cast("double").alias("x"), F.col("GPA").cast("double").alias("y"),
                       fit.fitted_col().alias("fit"), fit.leverage_col().alias("h"))
    inside_row = F.abs(F.col("y") - F.col("fit")) <= F.lit(tq * s) * F.sqrt(1 + F.col("h"))
    rows = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(inside_row.cast("double")).alias("share"))
    groups = scored.groupBy("x").agg(F.avg("y").alias("my"), F.first("fit").alias("fit"),
                                     F.first("h").alias("h"))
    inside_grp = F.abs(F.col("my") - F.col("fit")) <= F.lit(tq * s) * F.sqrt(F.col("h"))
    grp = groups.agg(F.count(F.lit(1)).alias("n_groups"), F.avg(inside_grp.cast("double")).alias("gshare"))
    return rows.crossJoin(grp).select(F.col("n").cast("bigint").alias("n"),
                                      (F.col("share") * 100).alias("pct_rows"),
                                      F.col("n_groups").cast("bigint").alias("n_groups"),
                                      (F.col("gshare") * 100).alias("pct_groups"))


def gpa_slope_test(spark: SparkSession, data_dir: str, value: float = 0.15) -> DataFrame:
    """t test of the GPA slope on study hours against a non-zero value."""
    _, fit = _study_line(spark, data_dir)
    row = S.coefficient_test(fit, "Study_Hours_Per_Day", value)
    return spark.createDataFrame([row], "slope double, se double, value double, t double, df bigint, "
                                        "p_value double")


def gpa_lifestyle_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA on all five hour columns and ranked stress; the redundant hour column is aliased."""
    df = with_stress_rank(students(spark, data_dir))
    df = df.where(F.col("GPA").isNotNull() & F.col("Stress_Rank").isNotNull())
    df = df.withColumn("Stress_Level", F.col("Stress_Rank"))
    fit = R.fit_ols(df, "GPA", HOURS + ["Stress_Level"])
    return R.coefficient_table(spark, fit).select("term", "estimate", "std_error", "t_value",
                                                  "p_value", "aliased")


INFLUENCE_TERMS = ["Study_Hours_Per_Day", "Sleep_Hours_Per_Day", "Social_Hours_Per_Day",
                   "Physical_Activity_Hours_Per_Day", "Stress_Rank"]


def _ranked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_stress_rank(students(spark, data_dir))
    return df.where(F.col("GPA").isNotNull() & F.col("Stress_Rank").isNotNull())


def gpa_influence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of high-leverage, influential and COVRATIO-extreme students."""
    df = _ranked_rows(spark, data_dir)
    fit = R.fit_ols(df, "GPA", INFLUENCE_TERMS)
    scored = influence_columns(df, fit)
    n, p = fit.n, fit.p
    crit = [
        ("leverage_above_2p_n", F.col("leverage") > 2.0 * p / n),
        ("leverage_above_3p_n", F.col("leverage") > 3.0 * p / n),
        ("cooks_above_4_n", F.col("cooks_d") > 4.0 / n),
        ("leverage_2p_n_and_cooks_4_n", (F.col("leverage") > 2.0 * p / n) & (F.col("cooks_d") > 4.0 / n)),
        ("covratio_outside_1_pm_3p_n", (F.col("covratio") < 1 - 3.0 * p / n) | (F.col("covratio") > 1 + 3.0 * p / n)),
    ]
    agg = scored.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}") for i, (_, c) in enumerate(crit)])
    rows = F.array(*[F.struct(F.lit(name).alias("criterion"), F.col(f"c{i}").cast("bigint").alias("n_rows"),
                              (F.col(f"c{i}") / F.lit(float(n))).alias("share"))
                     for i, (name, _) in enumerate(crit)])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def lifestyle_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred and uncentred variance inflation factors of the GPA predictors."""
    df = _ranked_rows(spark, data_dir)
    m = compute_moments(df, INFLUENCE_TERMS)
    rows = S.variance_inflation(m, INFLUENCE_TERMS)
    for r in rows:
        if r["predictor"] == "Stress_Rank":
            r["predictor"] = "Stress_Level"
    return spark.createDataFrame(rows, "predictor string, vif_centred double, vif_uncentred double")


def gpa_sequential_cv_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy forward choice of two GPA predictors by five-fold explained variance."""
    df = _ranked_rows(spark, data_dir).withColumn("fold", F.pmod(F.col("Student_ID"), F.lit(5)))
    cands = INFLUENCE_TERMS
    folds = compute_group_moments(df, cands + ["GPA"], ["fold"])
    steps = S.sequential_cv_forward(folds, "GPA", cands, keep=len(cands) // 2)
    out = [{"step": i + 1, "predictor": "Stress_Level" if t == "Stress_Rank" else t, "score": sc}
           for i, (t, sc) in enumerate(steps)]
    return spark.createDataFrame(out, "step int, predictor string, score double")


def gpa_stress_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of GPA across normalised stress levels."""
    return A.one_way_anova(students(spark, data_dir), "GPA", C.normalise_text(F.col("Stress_Level")))


def gpa_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch gradient descent of GPA on standardised hours, squared and absolute loss."""
    df = students(spark, data_dir).where(F.col("GPA").isNotNull())
    return gradient_descent(spark, df, "GPA", HOURS, epochs=1000, eta=1e-4)


def lifestyle_seeded_sample(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 7) -> DataFrame:
    """Reproducible sample of distinct students: the n smallest seeded hashes of Student_ID."""
    df = students(spark, data_dir).withColumn("u", seeded_uniform("Student_ID", seed))
    top = df.orderBy("u", "Student_ID").limit(n)
    return top.select(F.row_number().over(Window.orderBy("u", "Student_ID")).alias("draw"),
                      "Student_ID", "u", "GPA", "Study_Hours_Per_Day")


LIFESTYLE_SEEDED_SAMPLE_SQL = """
WITH s AS (SELECT DISTINCT Student_ID, GPA, Study_Hours_Per_Day,
  (('0x' || substr(md5('7:' || CAST(Student_ID AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0) AS u
  FROM lifestyle)
SELECT (row_number() OVER (ORDER BY u, Student_ID))::INT AS draw, Student_ID, u, GPA, Study_Hours_Per_Day
FROM s ORDER BY u, Student_ID LIMIT 200"""


def lifestyle_rules():
    """Validation rules of a student record, in reporting order."""
    hours = [F.col(h) for h in HOURS]
    in_range = F.lit(True)
    for h in hours:
        in_range = in_range & F.coalesce((h >= 0) & (h <= 24), F.lit(False))
    total = hours[0]
    for h in hours[1:]:
        total = total + h
    stress = C.normalise_text(F.col("Stress_Level"))
    return [
        ("hours_range", in_range),
        ("hours_total", F.coalesce(F.abs(total - 24) <= 0.05, F.lit(False))),
        ("gpa_missing", F.col("GPA").isNotNull()),
        ("gpa_range", F.col("GPA").isNull() | ((F.col("GPA") >= 0) & (F.col("GPA") <= 4))),
        ("stress_domain", F.coalesce(stress.isin(*STRESS_LEVELS), F.lit(False))),
    ]


def lifestyle_row_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every student record; write valid ones to a clean table and the rest,
    with their failed rule names, to a quarantine table."""
    df = students(spark, data_dir)
    checked = C.validate_rows(df, lifestyle_rules())
    target = output_dir or new_output_dir(spark, "lifestyle-validation")
    C.write_validated(checked, target)
    return checked.select("Student_ID", "failed_rules", "valid")


LIFESTYLE_ROW_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM lifestyle),
r AS (SELECT Student_ID, list_filter([
  CASE WHEN NOT coalesce(Study_Hours_Per_Day BETWEEN 0 AND 24 AND Extracurricular_Hours_Per_Day BETWEEN 0 AND 24
       AND Sleep_Hours_Per_Day BETWEEN 0 AND 24 AND Social_Hours_Per_Day BETWEEN 0 AND 24
       AND Physical_Activity_Hours_Per_Day BETWEEN 0 AND 24, false) THEN 'hours_range' END,
  CASE WHEN NOT coalesce(abs(Study_Hours_Per_Day + Extracurricular_Hours_Per_Day + Sleep_Hours_Per_Day
       + Social_Hours_Per_Day + Physical_Activity_Hours_Per_Day - 24) <= 0.05, false) THEN 'hours_total' END,
  CASE WHEN GPA IS NULL THEN 'gpa_missing' END,
  CASE WHEN GPA IS NOT NULL AND (GPA < 0 OR GPA > 4) THEN 'gpa_range' END,
  CASE WHEN NOT coalesce(lower(trim(Stress_Level)) IN ('low', 'moderate', 'high'), false) THEN 'stress_domain' END
  ], lambda x: x IS NOT NULL) AS failed_rules FROM d)
SELECT Student_ID, failed_rules, len(failed_rules) = 0 AS valid FROM r"""


def gpa_line_bootstrap(spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = 11) -> DataFrame:
    """The GPA line on study hours with its textbook standard errors, and those of lines refitted on resampled students.

    One row per term. ci_low and ci_high are the 0.025 and 0.975 quantiles of the refitted lines. The errors
    are null where they aren't defined (fewer than three students, or all with the same study hours).
    """
    df = students(spark, data_dir).where(F.col("GPA").isNotNull())
    x, y = F.col("Study_Hours_Per_Day").cast("double"), F.col("GPA").cast("double")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    slope = F.try_divide(F.col("n") * F.col("xy") - F.col("x") * F.col("y"), F.col("n") * F.col("xx") - F.col("x") * F.col("x"))
    lines = (bootstrap_sums(df, "Student_ID", terms, replicates, seed).withColumn("slope", slope)
             .withColumn("intercept", (F.col("y") - F.col("slope") * F.col("x")) / F.col("n")))
    spread = lines.agg(*[f for c in ("intercept", "slope") for f in (F.stddev_samp(c).alias(f"{c}_error"), F.percentile(c, F.array(F.lit(0.025), F.lit(0.975))).alias(f"{c}_ci"))])
    m = df.agg(F.count("*").alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.covar_pop(x, x).alias("xx"), F.covar_pop(x, y).alias("xy"), F.covar_pop(y, y).alias("yy"))
    slope = F.try_divide(F.col("xy"), F.when(F.col("xx") > 0, F.col("xx")))
    sigma2 = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0)) / F.when(F.col("n") > 2, F.col("n") - 2)
    rows = F.inline(F.array(*[
        F.struct(F.lit(term).alias("term"), estimate.alias("estimate"), error.alias("formula_error"), F.col(f"{c}_error").alias("boot_error"),
                 F.col(f"{c}_ci")[0].alias("ci_low"), F.col(f"{c}_ci")[1].alias("ci_high"), F.lit(replicates).cast("long").alias("replicates"))
        for term, c, estimate, error in (("Intercept", "intercept", F.col("y") - slope * F.col("x"), F.sqrt(sigma2 * (1 + F.col("x") * F.col("x") / F.col("xx")))),
                                         ("Study_Hours_Per_Day", "slope", slope, F.sqrt(sigma2 / F.col("xx"))))]))
    return m.join(spread).select(rows)


def stress_balanced_resample(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """As many students of each stress level, drawn with replacement, as the most frequent level has."""
    df = with_stress_rank(students(spark, data_dir)).where(F.col("Stress_Rank").isNotNull()).select(F.initcap("stress_norm").alias("stress_level"), "Student_ID")
    most = df.groupBy("stress_level").count().agg(F.max("count")).first()[0]
    return draw_with_replacement(df, "Student_ID", "stress_level", most or 1, seed)
