"""Building floors with nested room lists: floor and wall areas per floor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import sum_over
from ..session import read_table


def floor_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per floor: room count, floor area sum(l * w) and wall area sum(2 h (l + w)), in square metres.

    A pure projection over each row's own array: no shuffle.
    """
    df = read_table(spark, data_dir, "floors")
    rooms = F.col("rooms")
    return df.select(
        "floor_id", "building_id", "floorNum",
        F.coalesce(F.size(rooms), F.lit(0)).cast("int").alias("n_rooms"),
        sum_over(rooms, lambda r: r["length"] * r["width"]).alias("floor_area"),
        sum_over(rooms, lambda r: F.lit(2.0) * r["height"] * (r["length"] + r["width"])).alias("wall_area"))


FLOOR_AREA_TOTALS_SQL = """
SELECT floor_id, building_id, floorNum, len(rooms)::INT AS n_rooms,
       coalesce(list_sum(list_transform(rooms, lambda r: coalesce(r.length * r.width, 0.0))), 0.0)::DOUBLE AS floor_area,
       coalesce(list_sum(list_transform(rooms, lambda r: coalesce(2 * r.height * (r.length + r.width), 0.0))), 0.0)::DOUBLE
         AS wall_area
FROM floors"""
