"""The zone and hour-of-day grid on which the models make predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.grid import Grid
from ridewait.functions.times import HOURS_PER_DAY

ZONE_AND_HOUR = ["zone", "hour_of_day"]


def build_zone_hour_grid(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return one row per combination of grid zone and hour of day."""
    hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    zones_df = spark.range(grid.zone_count, numPartitions=1)
    return zones_df.select(F.col("id").cast("int"), F.explode(hours)).toDF(
        *ZONE_AND_HOUR
    )
