"""Clinic screening records: splits, bands, densities, tests, discriminants, logistic
regression, support vector classifiers, nearest neighbours and ROC analysis of Outcome.

Zeros in Glucose, BloodPressure, SkinThickness, Insulin and BMI mean "not
measured"; the models take the values as given, as the analyses they restate
do. Held-out rows are chosen by the record id (patient_id mod 5 = 0, or folds
patient_id mod 10), so every split is reproducible and partition-independent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import columns as DC
from ..functions.hashing import seeded_uniform, seeded_uniform_sql
from ..operators import classify as K
from ..operators import convex as CV
from ..operators import hypothesis as H
from ..operators import kernels as KE
from ..operators import model_choice as M
from ..operators.aggregates import prediction_grid
from ..operators.cleaning import clean_column_names
from ..operators.joins import band_lookup
from ..operators.resampling import next_in_shuffle
from ..session import cut_lineage, new_output_dir, read_table

FEATURES = ["Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI",
            "DiabetesPedigreeFunction", "Age"]
LABEL = "Outcome"
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
N_FOLDS = 10
KNN_K = 111
# k = 1, 6, 11, ..., 196.
KNN_SWEEP = list(range(1, 197, 5))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening records with header names cleaned of blanks and line breaks."""
    return clean_column_names(read_table(spark, data_dir, "diabetes"))


def is_test(id_col: str = "patient_id", modulus: int = 5):
    return F.pmod(F.col(id_col), F.lit(modulus)) == 0


def fold_of(id_col: str = "patient_id", folds: int = N_FOLDS):
    return F.pmod(F.col(id_col), F.lit(folds)).cast("int")


def diabetes_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test assignment from md5 of (seed, patient_id)."""
    u = seeded_uniform("patient_id", SPLIT_SEED)
    return records(spark, data_dir).select(
        "patient_id", u.alias("u"), F.when(u < TRAIN_FRACTION, "train").otherwise("test").alias("split"))


DIABETES_HOLDOUT_SPLIT_SQL = f"""
SELECT patient_id, {seeded_uniform_sql('patient_id', SPLIT_SEED)} AS u,
       CASE WHEN {seeded_uniform_sql('patient_id', SPLIT_SEED)} < {TRAIN_FRACTION} THEN 'train' ELSE 'test' END AS split
FROM diabetes"""


def bmi_bands(spark: SparkSession) -> DataFrame:
    """Body-mass bands: (label, lo, hi, lo_closed, hi_closed); null bounds are open-ended."""
    return spark.createDataFrame(
        [("underweight", None, 18.5, False, True), ("optimal", 18.5, 25.0, False, False),
         ("overweight", 25.0, None, True, False)],
        "label string, lo double, hi double, lo_closed boolean, hi_closed boolean")


def bmi_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and diabetic share per body-mass band (BMI 0 is 'not measured')."""
    df = records(spark, data_dir)
    banded = band_lookup(df, F.col("BMI"), bmi_bands(spark), label="__band")
    band = F.when(F.col("BMI") == 0, F.lit("not measured")).otherwise(F.col("__band"))
    return banded.groupBy(band.alias("band")).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                                  F.avg(F.col(LABEL).cast("double")).alias("diabetic_share"))


BMI_BAND_COUNTS_SQL = """
SELECT CASE WHEN BMI = 0 THEN 'not measured' WHEN BMI <= 18.5 THEN 'underweight' WHEN BMI < 25 THEN 'optimal'
            WHEN BMI >= 25 THEN 'overweight' END AS band, count(*) AS n, avg(Outcome::DOUBLE) AS diabetic_share
FROM diabetes GROUP BY 1"""


def diabetes_class_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of Glucose per Outcome class on a shared 100-point grid (Scott's bandwidth).

    Rows are first reduced to (class, value, count); the grid is then evaluated
    against the distinct values only, so the work does not grow with repeats.
    """
    df = records(spark, data_dir).where(F.col("Glucose").isNotNull())
    x = F.col("Glucose").cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).collect()[0]
    stats = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("m"), F.stddev_samp(x).alias("s")) \
        .withColumn("h", F.col("s") * F.pow(F.col("m").cast("double"), F.lit(-0.2)))
    values = df.groupBy(LABEL, x.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    step = (float(hi) - float(lo)) / (points - 1) if points > 1 else 0.0
    grid = F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.lit(float(lo) + j * step).alias("g"))
                               for j in range(points)])).alias("gp")
    joined = values.join(F.broadcast(stats), LABEL).select(LABEL, "x", "c", "m", "h", grid)
    u = (F.col("gp.g") - F.col("x")) / F.col("h")
    phi = F.exp(-0.5 * u * u) / F.lit(np.sqrt(2 * np.pi))
    out = joined.groupBy(F.col(LABEL).cast("int").alias(LABEL), F.col("gp.j").cast("int").alias("j"),
                         F.col("gp.g").alias("glucose")).agg(
        F.sum(F.when(F.col("h") > 0, F.col("c") * phi)).alias("s"), F.first("m").alias("m"), F.first("h").alias("h"))
    return out.select(LABEL, "j", "glucose",
                      F.when(F.col("h") > 0, F.col("s") / (F.col("m") * F.col("h"))).alias("density"))


DIABETES_CLASS_DENSITY_SQL = """
WITH r AS (SELECT min(Glucose) AS lo, max(Glucose) AS hi FROM diabetes),
g AS (SELECT range::INT AS j, lo + range * (hi - lo) / 99.0 AS glucose FROM r, range(0, 100)),
s AS (SELECT Outcome, count(*) AS m, stddev_samp(Glucose) * pow(count(*), -0.2) AS h FROM diabetes GROUP BY Outcome)
SELECT s.Outcome::INT AS Outcome, g.j, g.glucose,
       CASE WHEN s.h > 0 THEN sum(exp(-0.5 * ((g.glucose - d.Glucose) / s.h) ^ 2) / sqrt(2 * pi())) / (s.m * s.h) END
         AS density
FROM s JOIN diabetes d ON d.Outcome = s.Outcome CROSS JOIN g
GROUP BY s.Outcome, g.j, g.glucose, s.m, s.h"""


def diabetes_prevalence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test that the diabetic share is 0.35: normal z, Yates chi-square and a Wilson interval."""
    out = H.proportion_test_one(records(spark, data_dir), F.col(LABEL) == 1, 0.35)
    return out.select("n", "x", "p_hat", "z", F.col("p_value_z").alias("p_z"), "chi2",
                      F.col("p_value_chi2").alias("p_chi2"), "ci_low", "ci_high")


def diabetes_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates of Glucose >= v for every distinct Glucose value v."""
    pts = K.roc_points(records(spark, data_dir), F.col(LABEL), F.col("Glucose"))
    return pts.select(F.col("threshold").cast("int"), "tp", "fp",
                      F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
                      F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"))


DIABETES_ROC_CURVE_SQL = """
WITH c AS (SELECT Glucose AS threshold, count(*) FILTER (WHERE Outcome = 1) AS pos,
                  count(*) FILTER (WHERE Outcome = 0) AS neg FROM diabetes WHERE Glucose IS NOT NULL GROUP BY 1),
s AS (SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c)
SELECT threshold::INT AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr FROM s"""


def diabetes_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the Glucose ROC curve (ties count half), with P and N."""
    return K.roc_auc(K.roc_points(records(spark, data_dir), F.col(LABEL), F.col("Glucose")))


DIABETES_ROC_AUC_SQL = """
WITH p AS (SELECT Glucose FROM diabetes WHERE Outcome = 1 AND Glucose IS NOT NULL),
n AS (SELECT Glucose FROM diabetes WHERE Outcome = 0 AND Glucose IS NOT NULL)
SELECT CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0 THEN
         (SELECT sum(CASE WHEN p.Glucose > n.Glucose THEN 1.0 WHEN p.Glucose = n.Glucose THEN 0.5 ELSE 0 END)
          FROM p, n) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc,
       (SELECT count(*) FROM p) AS n_positive, (SELECT count(*) FROM n) AS n_negative"""


def _discriminant(spark: SparkSession, data_dir: str, quadratic: bool) -> DataFrame:
    df = records(spark, data_dir)
    post = K.discriminant_posterior(df.where(~is_test()), FEATURES, LABEL, quadratic)
    test = df.where(is_test())
    if post is None:
        post = F.lit(None).cast("double")
    return test.select("patient_id", post.alias("posterior"),
                       F.when(post.isNotNull(), (post >= 0.5).cast("int")).alias("predicted"), F.col(LABEL))


def diabetes_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant posterior and class for held-out records (pooled covariance)."""
    return _discriminant(spark, data_dir, quadratic=False)


def diabetes_qda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic discriminant posterior and class for held-out records (one covariance per class)."""
    return _discriminant(spark, data_dir, quadratic=True)


def diabetes_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised (C = 1) logistic model: training confusion counts and ten-fold accuracy."""
    df = records(spark, data_dir)
    betas = K.logistic_newton(df, FEATURES, LABEL, fold=fold_of(), n_folds=N_FOLDS)
    pred = (K.linear_score(betas["all"], FEATURES) >= 0).cast("int")
    y = F.col(LABEL)
    counts = df.agg(F.count_if((y == 0) & (pred == 0)).alias("tn"), F.count_if((y == 0) & (pred == 1)).alias("fp"),
                    F.count_if((y == 1) & (pred == 0)).alias("fn"), F.count_if((y == 1) & (pred == 1)).alias("tp"))
    cv_pred = (K.fold_score(betas, FEATURES, fold_of(), N_FOLDS) >= 0).cast("int")
    cv = df.groupBy(fold_of().alias("f")).agg(F.avg((cv_pred == y).cast("double")).alias("acc")) \
        .agg(F.avg("acc").alias("cv_accuracy"))
    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    n = tn + fp + fn + tp
    return counts.crossJoin(cv).select(
        *[F.col(c).cast("bigint") for c in ["tn", "fp", "fn", "tp"]],
        F.try_divide(tp.cast("double"), tp + fn).alias("sensitivity"),
        F.try_divide(tn.cast("double"), tn + fp).alias("specificity"),
        F.try_divide((fp + fn).cast("double"), n).alias("error"),
        (F.lit(1.0) - F.try_divide((fp + fn).cast("double"), n)).alias("accuracy"), "cv_accuracy")


def diabetes_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear support vector classifier (C = 1): coefficients as importances and ten-fold error."""
    rows = _svm_rows(spark, data_dir)
    full, *others = CV.minimise(rows, [CV.Task(CV.hinge_loss, 1.0, f) for f in (-1, *range(N_FOLDS))], accuracy=1e-3)

    def wrong(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
        score = np.array([f.constant for f in others])[fold] + (x * np.array([f.weights for f in others])[fold]).sum(axis=1)
        return np.stack([np.bincount(fold, weights=w, minlength=N_FOLDS) for w in ((score > 0) != y, np.ones(len(y)))])

    errors, sizes = M.sum_over_rows(rows, wrong).reshape(2, N_FOLDS)
    cv = float((errors[sizes > 0] / sizes[sizes > 0]).mean())
    return spark.createDataFrame([(f, float(v), cv) for f, v in zip(FEATURES, full.weights)],
                                 "feature string, coefficient double, cv_error double")


def _knn_votes(near: DataFrame, label_col: str) -> DataFrame:
    """Per query: neighbours, votes for label 1, and the nearest neighbour's label."""
    ones = F.aggregate("near", F.lit(0).cast("long"), lambda n, row: n + row[label_col])
    return near.select("patient_id", F.size("near").cast("long").alias("n_nb"), ones.alias("ones"), F.col("near")[0][label_col].alias("nearest"))


def _majority(ones, total, nearest):
    zeros = total - ones
    return F.when(ones > zeros, F.lit(1)).when(zeros > ones, F.lit(0)).otherwise(nearest).cast("int")


def diabetes_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of the 111 nearest training records on (Glucose, BMI) for each held-out record."""
    df = records(spark, data_dir).select("patient_id", "Glucose", "BMI", LABEL)
    train, test = df.where(~is_test()), df.where(is_test())
    near = K.knn_lists(test, train, "patient_id", "patient_id", ["Glucose", "BMI"], KNN_K)
    votes = _knn_votes(near, f"nb_{LABEL}")
    pred = _majority(F.col("ones"), F.col("n_nb"), F.col("nearest"))
    out = votes.select("patient_id", pred.alias("predicted"), "ones", "n_nb")
    out = out.select("patient_id", "predicted",
                     F.when(F.col("predicted") == 1, F.col("ones")).otherwise(F.col("n_nb") - F.col("ones"))
                     .cast("int").alias("votes"))
    return out.join(test.select("patient_id", LABEL), "patient_id")


DIABETES_KNN_CLASSIFY_SQL = """
WITH tr AS (SELECT * FROM diabetes WHERE patient_id % 5 <> 0), te AS (SELECT * FROM diabetes WHERE patient_id % 5 = 0),
nb AS (SELECT te.patient_id, tr.Outcome AS lab,
              row_number() OVER (PARTITION BY te.patient_id
                                 ORDER BY sqrt((te.Glucose - tr.Glucose) ^ 2 + (te.BMI - tr.BMI) ^ 2), tr.patient_id) AS rk
       FROM te, tr),
v AS (SELECT patient_id, count(*) AS n, sum(lab) AS ones, arg_min(lab, rk) AS nearest FROM nb WHERE rk <= 111
      GROUP BY patient_id),
p AS (SELECT patient_id, n, ones, CASE WHEN ones > n - ones THEN 1 WHEN ones < n - ones THEN 0 ELSE nearest END AS predicted
      FROM v)
SELECT p.patient_id, predicted::INT AS predicted,
       (CASE WHEN predicted = 1 THEN ones ELSE n - ones END)::INT AS votes, te.Outcome
FROM p JOIN te USING (patient_id)"""


DIABETES_KNN_ERROR_CURVE_SQL = """
WITH tr AS (SELECT * FROM diabetes WHERE patient_id % 5 <> 0),
nb AS (SELECT q.patient_id, q.Outcome AS y, tr.Outcome AS lab,
              row_number() OVER (PARTITION BY q.patient_id
                                 ORDER BY sqrt((q.Glucose - tr.Glucose) ^ 2 + (q.BMI - tr.BMI) ^ 2), tr.patient_id) AS rk
       FROM diabetes q, tr),
c AS (SELECT patient_id, y, rk, sum(lab) OVER (PARTITION BY patient_id ORDER BY rk) AS ones,
             first_value(lab) OVER (PARTITION BY patient_id ORDER BY rk) AS nearest,
             count(*) OVER (PARTITION BY patient_id) AS total FROM nb WHERE rk <= 196),
k AS (SELECT range::INT AS k FROM range(1, 197, 5)),
pick AS (SELECT k.k, c.patient_id, c.y,
                CASE WHEN c.ones > c.rk - c.ones THEN 1 WHEN c.ones < c.rk - c.ones THEN 0 ELSE c.nearest END AS pred
         FROM k JOIN c ON c.rk = least(k.k, c.total)),
e AS (SELECT k, avg(CASE WHEN pred <> y THEN 1.0 ELSE 0.0 END) FILTER (WHERE patient_id % 5 <> 0) AS train_error,
             avg(CASE WHEN pred <> y THEN 1.0 ELSE 0.0 END) FILTER (WHERE patient_id % 5 = 0) AS test_error
      FROM pick GROUP BY k)
SELECT k, train_error, test_error, row_number() OVER (ORDER BY test_error, k) = 1 AS best FROM e"""


def diabetes_knn_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test error of k-nearest-neighbour votes for k = 1, 6, ..., 196, and the best k.

    One search at the largest k serves every k, and records with equal measures share its answer.
    """
    df = records(spark, data_dir).select("patient_id", "Glucose", "BMI", LABEL)
    near = K.nearest_points(df, df.where(~is_test()), "patient_id", ["Glucose", "BMI"], max(KNN_SWEEP))
    votes = K.majority_votes(near, LABEL, KNN_SWEEP)
    alike = df.groupBy(F.col("Glucose").cast("double").alias("at0"), F.col("BMI").cast("double").alias("at1"), LABEL, is_test().alias("test")).count()
    guesses = alike.join(votes, ["at0", "at1"]).select("test", LABEL, "count", F.posexplode("guess").alias("i", "guess"))
    wrong = (F.col("guess") != F.col(LABEL)).cast("long")

    def error(rows):
        return F.sum(F.when(rows, wrong * F.col("count"))) / F.sum(F.when(rows & wrong.isNotNull(), F.col("count")))

    out = guesses.groupBy("i").agg(error(~F.col("test")).alias("train_error"), error(F.col("test")).alias("test_error"))
    best = Window.orderBy(F.col("test_error").asc_nulls_last(), "k")
    return out.select(F.array(*[F.lit(k) for k in KNN_SWEEP])[F.col("i")].alias("k"), "train_error", "test_error") \
        .withColumn("best", F.row_number().over(best) == 1)


PERMUTATION_REPEATS = 30
PERMUTATION_SEED = 17
LOGISTIC_PENALTIES = [0.01, 0.1, 1.0, 10.0, 100.0]


def tuned_logistic(train: DataFrame) -> np.ndarray:
    """Coefficients of the logistic model whose penalty has the best cross-validated accuracy."""
    found = []
    for l2 in LOGISTIC_PENALTIES:
        betas = K.logistic_newton(train, FEATURES, LABEL, fold=fold_of(), n_folds=N_FOLDS, l2=l2)
        guess = (K.fold_score(betas, FEATURES, fold_of(), N_FOLDS) >= 0).cast("int")
        accuracy = train.agg(F.avg((guess == F.col(LABEL)).cast("double"))).first()[0] or 0.0
        found.append((accuracy, l2, betas["all"]))
    return max(found, key=lambda x: x[:2])[2]


def diabetes_permutation_importance(spark: SparkSession, data_dir: str,
                                    repeats: int = PERMUTATION_REPEATS) -> DataFrame:
    """Mean loss of held-out accuracy when one feature is shuffled, over 30 repeats.

    The classifier is the L2-penalised logistic model fitted on the training
    rows, its penalty chosen by cross-validation. A repeat orders the held-out rows
    by md5(seed:repeat:id) and gives each row the next row's feature value
    (cyclically); each feature is permuted on its own while the others keep their values.
    """
    df = records(spark, data_dir)
    beta = tuned_logistic(df.where(~is_test()))
    test = df.where(is_test()).select("patient_id", *FEATURES, LABEL)
    reps = test.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("rep"))
    key = F.md5(F.concat_ws(":", F.lit(str(PERMUTATION_SEED)), F.col("rep"), F.col("patient_id")))
    shuffled = next_in_shuffle(reps, FEATURES, key, "rep").select("*", *[F.col("shuffled")[f].alias(f"__s_{f}") for f in FEATURES])
    base_score = K.linear_score(beta, FEATURES)
    correct = lambda score: ((score >= 0).cast("int") == F.col(LABEL)).cast("double")
    exprs = [F.avg(correct(base_score)).alias("__base")]
    for j, f in enumerate(FEATURES):
        score = base_score + F.lit(float(beta[j + 1])) * (F.col(f"__s_{f}").cast("double") - F.col(f).cast("double"))
        exprs.append(F.avg(correct(score)).alias(f"__acc_{j}"))
    per_rep = shuffled.groupBy("rep").agg(*exprs)
    long = per_rep.select("rep", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), (F.col("__base") - F.col(f"__acc_{j}")).alias("drop"))
        for j, f in enumerate(FEATURES)])).alias("x"), "__base").select("rep", "x.*", "__base")
    out = long.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_samp("drop").alias("sd_drop"),
                                      F.first("__base").alias("base_accuracy"))
    rank = Window.orderBy(F.col("mean_drop").desc(), "feature")
    return out.withColumn("rank", F.row_number().over(rank).cast("int"))


#: Inverse penalties of the logistic models, 10^-2 to 10^2.
LOGISTIC_STRENGTHS = [10.0 ** (-2 + 4 * i / 9) for i in range(10)]


def diabetes_classifier_comparison(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Ten-fold error, sensitivity and specificity of logistic, discriminant and nearest-neighbour classifiers over their parameters.

    `best` marks the lowest error; ties go to the method named first, then to the smaller parameter. The best
    one is fitted again on all rows and written to `model_path` (a new shared folder if None): its
    coefficients, or for nearest neighbours the labelled points with their k.
    """
    df = cut_lineage(records(spark, data_dir).withColumn("fold", fold_of()))
    rows = M.model_rows(df, FEATURES, LABEL, "fold")
    logistic = M.fit_logistic(rows, LOGISTIC_STRENGTHS, N_FOLDS)
    discriminants = M.fit_discriminants(df, FEATURES, LABEL, "fold", N_FOLDS)
    folds = (-1, *range(N_FOLDS))
    models = ([("logistic", c, {f: logistic[c, f] for f in folds}) for c in LOGISTIC_STRENGTHS]
              + [(name, None, {f: discriminants[name, f] for f in folds}) for name in ("lda", "qda")])
    counts = [(*m[:2], c) for m, c in zip(models, M.held_out_counts(rows, [m[2] for m in models]))]
    counts += [("knn", float(k), c) for k, c in M.knn_held_out_counts(df, "patient_id", ["Glucose", "BMI"], LABEL, "fold", N_FOLDS, KNN_SWEEP).items()]
    n = df.count()

    def share(a: float, b: float) -> float | None:
        return float(a / (a + b)) if a + b else None

    # A model that couldn't be fitted without some fold has no answer for its rows, and no error.
    found = [(name, param, share(fp + fn, tn + tp) if tn + fp + fn + tp == n else None, share(tp, fn), share(tn, fp)) for name, param, (tn, fp, fn, tp) in counts]
    best = min(range(len(found)), key=lambda i: (found[i][2] is None, found[i][2]))
    path = model_path or new_output_dir(spark, "diabetes-classifier")
    if found[best][0] == "knn":
        df.select("patient_id", "Glucose", "BMI", LABEL, F.lit(int(found[best][1])).alias("k")).write.parquet(path)
    else:
        M.save_scorer(spark, models[best][2][-1], path)
    return spark.createDataFrame([(*row, i == best) for i, row in enumerate(found)],
                                 "method string, param double, error double, sensitivity double, specificity double, best boolean")


SVM_COSTS = [0.01, 0.1, 1.0, 10.0]
SVM_GAMMAS = [2.0 ** e for e in (-9, -6, -3, 0)]
SVM_LANDMARKS = 60


def _svm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(M.model_rows(records(spark, data_dir).withColumn("fold", fold_of()), FEATURES, LABEL, "fold"))


def _radial_grid(rows: DataFrame) -> list[tuple]:
    """(kernel, gamma, C, ten-fold error, kernel error, classifier from all rows) for every gamma and C."""
    scaled, marks, out = KE.standardiser(rows), KE.landmarks(rows, 2 * SVM_LANDMARKS), []
    for gamma in SVM_GAMMAS:
        features = KE.radial_features(scaled, marks[:SVM_LANDMARKS], gamma)
        off = KE.kernel_error(scaled, features, gamma, marks[SVM_LANDMARKS:] if len(marks) > SVM_LANDMARKS else marks)
        out += _svm_errors(rows, "radial", gamma, features, off)
    return out


def _svm_errors(rows: DataFrame, kernel: str, gamma: float | None, features: KE.Features, off: float) -> list[tuple]:
    models = KE.fit_svm(rows, features, SVM_COSTS, N_FOLDS)
    return [(kernel, gamma, c, error, off, models[c, -1]) for c, error in zip(SVM_COSTS, KE.svm_errors(rows, models, SVM_COSTS, N_FOLDS))]


def diabetes_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold error of support vector classifiers of Outcome with a polynomial (degree 2) and a radial kernel.

    One row per kernel, gamma and C, on standardised measures. kernel_error is the root mean squared error of the
    radial kernel's approximation on rows that aren't landmarks; majority_error is that of always naming the larger class.
    """
    rows = _svm_rows(spark, data_dir)
    share = rows.agg(F.avg("y")).first()[0]
    found = _svm_errors(rows, "polynomial", None, KE.polynomial_features(KE.standardiser(rows)), 0.0) + _radial_grid(rows)
    return spark.createDataFrame([(*row[:5], min(share, 1 - share)) for row in found],
                                 "kernel string, gamma double, c double, cv_error double, kernel_error double, majority_error double")


def diabetes_svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures ranked by what the best radial support vector classifier of Outcome loses in accuracy when they are shuffled.

    Its gamma and C have the lowest ten-fold error of the grid (cv_error; ties go to the smaller gamma, then C); it is fitted again on all rows.
    """
    _, gamma, c, error, _, model = min(_radial_grid(_svm_rows(spark, data_dir)), key=lambda row: (row[3], row[1], row[2]))
    found = M.permutation_importance(records(spark, data_dir), "patient_id", FEATURES, LABEL, model, PERMUTATION_REPEATS, PERMUTATION_SEED)
    ranked = sorted(found, key=lambda row: (-row[1], row[0]))
    return spark.createDataFrame([(i + 1, *row, gamma, c, error) for i, row in enumerate(ranked)],
                                 "rank int, feature string, mean_drop double, sd_drop double, gamma double, c double, cv_error double")


def diabetes_decision_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the nearest-neighbour classifier (k = 111) predicts on a 100 by 100 grid of glucose and BMI."""
    train = records(spark, data_dir).where(~is_test()).select("patient_id", "Glucose", "BMI", LABEL)
    grid = prediction_grid(train, ["Glucose", "BMI"], 100, padding=1.0).withColumn("cell", F.col("i0") * 100 + F.col("i1"))
    near = K.knn_join(grid, train, "cell", "patient_id", ["Glucose", "BMI"], KNN_K, decimals=6)
    votes = near.groupBy("cell").agg(F.count("*").alias("n"), F.sum(f"nb_{LABEL}").alias("ones"), F.min_by(f"nb_{LABEL}", "rank").alias("nearest"))
    guess = _majority(F.col("ones"), F.col("n"), F.col("nearest"))
    return grid.join(votes, "cell", "left").select(
        F.col("i0").alias("i"), F.col("i1").alias("j"), F.col("Glucose").alias("glucose"), F.col("BMI").alias("bmi"), guess.alias("predicted"),
        F.when(guess == 1, F.col("ones")).otherwise(F.col("n") - F.col("ones")).cast("int").alias("votes"))


DIABETES_DECISION_SURFACE_SQL = """
WITH tr AS (SELECT * FROM diabetes WHERE patient_id % 5 <> 0),
b AS (SELECT min(Glucose) - 1 AS gl, max(Glucose) + 1 AS gh, min(BMI) - 1 AS bl, max(BMI) + 1 AS bh FROM tr),
g AS (SELECT i.range::INT AS i, j.range::INT AS j, gl + i.range * (gh - gl) / 99.0 AS glucose, bl + j.range * (bh - bl) / 99.0 AS bmi
      FROM b, range(0, 100) i, range(0, 100) j),
nb AS (SELECT i, j, g.glucose, g.bmi, tr.Outcome AS lab,
              row_number() OVER (PARTITION BY i, j ORDER BY round((g.glucose - tr.Glucose) ^ 2 + (g.bmi - tr.BMI) ^ 2, 6), patient_id) AS rk FROM g, tr),
v AS (SELECT i, j, any_value(glucose) AS glucose, any_value(bmi) AS bmi, count(*) AS n, sum(lab) AS ones, arg_min(lab, rk) AS nearest
      FROM nb WHERE rk <= 111 GROUP BY i, j),
p AS (SELECT *, CASE WHEN 2 * ones > n THEN 1 WHEN 2 * ones < n THEN 0 ELSE nearest END AS predicted FROM v)
SELECT i, j, glucose, bmi, predicted::INT AS predicted, (CASE WHEN predicted = 1 THEN ones ELSE n - ones END)::INT AS votes FROM p"""
