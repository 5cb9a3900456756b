"""Coded questionnaire answers: label counts, a substance cross-tabulation and a two-proportion test.

Codes: 1 = male / yes, 2 = female / no. 7 (refused) and 9 (don't know) are
missing values, as is any other code; they become null before any count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import cleaning as C
from ..operators import hypothesis as H
from ..session import read_table

QUESTIONS = ["gender", "alcohol", "marijuana"]
MISSING_CODES = [7, 9]
# Answer labels per question: code 1 and code 2.
LABELS = {"gender": {1: "male", 2: "female"}, "alcohol": {1: "yes", 2: "no"}, "marijuana": {1: "yes", 2: "no"}}


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows with the missing-value codes replaced by null in every coded column."""
    return C.sentinel_to_null(read_table(spark, data_dir, "survey"), QUESTIONS, MISSING_CODES)


def survey_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each answer label per question and its share of the question's answers."""
    df = answers(spark, data_dir)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("column_name"), C.recode(F.col(q), LABELS[q]).alias("label"))
        for q in QUESTIONS])).alias("a")).select("a.*").where(F.col("label").isNotNull())
    counts = long.groupBy("column_name", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("n") / total)


SURVEY_ANSWER_COUNTS_SQL = """
WITH l AS (
  SELECT 'gender' AS column_name, CASE gender WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS label FROM survey
  UNION ALL SELECT 'alcohol', CASE alcohol WHEN 1 THEN 'yes' WHEN 2 THEN 'no' END FROM survey
  UNION ALL SELECT 'marijuana', CASE marijuana WHEN 1 THEN 'yes' WHEN 2 THEN 'no' END FROM survey),
c AS (SELECT column_name, label, count(*) AS n FROM l WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT column_name, label, n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c"""


def survey_substance_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alcohol by marijuana counts over all four label pairs, with joint proportions."""
    df = answers(spark, data_dir)
    a = C.recode(F.col("alcohol"), LABELS["alcohol"])
    m = C.recode(F.col("marijuana"), LABELS["marijuana"])
    counts = df.select(a.alias("alcohol"), m.alias("marijuana")).na.drop() \
        .groupBy("alcohol", "marijuana").agg(F.count(F.lit(1)).alias("c"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(x, y) for x in ["yes", "no"] for y in ["yes", "no"]],
                                 "alcohol string, marijuana string")
    cells = grid.join(F.broadcast(counts), ["alcohol", "marijuana"], "left") \
        .withColumn("n", F.coalesce(F.col("c"), F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy())
    return cells.select("alcohol", "marijuana", "n",
                        F.try_divide(F.col("n").cast("double"), total).alias("proportion"))


SURVEY_SUBSTANCE_CROSSTAB_SQL = """
WITH l AS (SELECT CASE alcohol WHEN 1 THEN 'yes' WHEN 2 THEN 'no' END AS alcohol,
                  CASE marijuana WHEN 1 THEN 'yes' WHEN 2 THEN 'no' END AS marijuana FROM survey),
g AS (SELECT * FROM (VALUES ('yes'), ('no')) a(alcohol), (VALUES ('yes'), ('no')) m(marijuana)),
c AS (SELECT alcohol, marijuana, count(*) AS n FROM l WHERE alcohol IS NOT NULL AND marijuana IS NOT NULL
      GROUP BY 1, 2)
SELECT g.alcohol, g.marijuana, coalesce(c.n, 0)::BIGINT AS n,
       CASE WHEN sum(coalesce(c.n, 0)) OVER () > 0 THEN coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () END
         AS proportion
FROM g LEFT JOIN c USING (alcohol, marijuana)"""


def survey_alcohol_by_gender_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-proportion z test of alcohol use, gender code 1 against code 2."""
    df = answers(spark, data_dir).where(F.col("gender").isin(1, 2) & F.col("alcohol").isin(1, 2))
    return H.proportion_test_two(df, F.col("alcohol") == 1, F.col("gender"), 1, 2) \
        .select("n1", "x1", "n2", "x2", "z", "chi2", "p_value", "ci_low", "ci_high")
