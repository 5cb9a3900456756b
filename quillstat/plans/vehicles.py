"""Fuel-economy listings: class summaries, indicator encoding, below-mean and top-k lists.

Class is used exactly as given. Manufacturer names arrive with stray case and
blanks; they are trimmed and lower-cased wherever they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import cleaning as C
from ..operators.joins import below_group_mean
from ..session import read_table


def vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicles")


def vehicle_mileage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: count, median city and highway mileage, mean highway mileage, most common maker."""
    df = vehicles(spark, data_dir)
    maker = C.normalise_text(F.col("manufacturer"))
    return df.groupBy("class").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.median(F.col("cty").cast("double")).alias("median_cty"),
        F.median(F.col("hwy").cast("double")).alias("median_hwy"),
        F.avg(F.col("hwy").cast("double")).alias("mean_hwy"),
        F.mode(maker, True).alias("mode_manufacturer"))


VEHICLE_MILEAGE_SUMMARY_SQL = """
WITH m AS (SELECT class, lower(trim(manufacturer)) AS maker, count(*) AS c FROM vehicles
           WHERE manufacturer IS NOT NULL GROUP BY 1, 2),
top AS (SELECT class, arg_min(maker, (-c, maker)) AS mode_manufacturer FROM m GROUP BY class)
SELECT v.class, count(*) AS n, median(cty)::DOUBLE AS median_cty, median(hwy)::DOUBLE AS median_hwy,
       avg(hwy)::DOUBLE AS mean_hwy, any_value(top.mode_manufacturer) AS mode_manufacturer
FROM vehicles v LEFT JOIN top USING (class) GROUP BY v.class"""


def vehicle_one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators for class and drive type, first sorted level dropped, in long form."""
    return C.one_hot_long(vehicles(spark, data_dir), "vehicle_id", ["class", "drv"], drop_first=True)


VEHICLE_ONE_HOT_ENCODING_SQL = """
WITH lv AS (
  SELECT 'class' AS column_name, level FROM (SELECT DISTINCT class AS level FROM vehicles WHERE class IS NOT NULL)
  WHERE level <> (SELECT min(class COLLATE "C") FROM vehicles)
  UNION ALL
  SELECT 'drv', level FROM (SELECT DISTINCT drv AS level FROM vehicles WHERE drv IS NOT NULL)
  WHERE level <> (SELECT min(drv COLLATE "C") FROM vehicles))
SELECT v.vehicle_id, lv.column_name, lv.level,
       CASE WHEN (CASE lv.column_name WHEN 'class' THEN v.class ELSE v.drv END) IS NULL THEN NULL
            WHEN (CASE lv.column_name WHEN 'class' THEN v.class ELSE v.drv END) = lv.level THEN 1 ELSE 0 END::INT
         AS indicator
FROM vehicles v CROSS JOIN lv"""


def below_class_mean_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose highway mileage is strictly below their class mean."""
    out = below_group_mean(vehicles(spark, data_dir), "hwy", "class")
    return out.select("vehicle_id", "class", "hwy", F.col("group_mean").alias("class_mean"), "gap")


BELOW_CLASS_MEAN_VEHICLES_SQL = """
WITH m AS (SELECT class, avg(hwy) AS class_mean FROM vehicles WHERE hwy IS NOT NULL GROUP BY class)
SELECT vehicle_id, class, hwy, class_mean, class_mean - hwy AS gap
FROM vehicles JOIN m USING (class) WHERE hwy < class_mean"""


def best_mileage_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three vehicles by highway mileage in each class (ties by vehicle_id)."""
    df = vehicles(spark, data_dir).where(F.col("hwy").isNotNull())
    w = Window.partitionBy("class").orderBy(F.col("hwy").desc(), F.col("vehicle_id"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3) \
        .select("class", F.col("rank").cast("int"), "vehicle_id", "hwy", "manufacturer")


BEST_MILEAGE_PER_CLASS_SQL = """
SELECT class, rank::INT AS rank, vehicle_id, hwy, manufacturer FROM (
  SELECT *, row_number() OVER (PARTITION BY class ORDER BY hwy DESC, vehicle_id) AS rank
  FROM vehicles WHERE hwy IS NOT NULL) WHERE rank <= 3"""
