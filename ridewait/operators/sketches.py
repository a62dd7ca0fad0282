"""Bounded-size KLL and HyperLogLog sketches that can be merged across days and zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewait.functions.times import date_of
from ridewait.operators.rides import filter_in_grid
from ridewait.operators.waits import ALL

DAILY_SKETCHES_SCHEMA = "zone int, pickup_date date, waits binary"

# A KLL sketch of this size has a rank error of about 0.5 percent.
_KLL_SIZE = 600
# 2^13 HyperLogLog registers give a standard error of about 1.2 percent.
_HLL_BITS = 13


def build_daily_wait_sketches(rides: DataFrame) -> DataFrame:
    """Build one quantile sketch of wait times per zone and pickup date."""
    return rides.groupBy("zone", date_of("pickup_ts").alias("pickup_date")).agg(
        F.kll_sketch_agg_double("wait_time", _KLL_SIZE).alias("waits")
    )


def estimate_weekly_percentiles(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into ride counts and approximate wait percentiles per zone and week."""
    week_start = F.trunc("pickup_date", "week").alias("week_start")
    weekly_sketches = daily_sketches.groupBy("zone", week_start).agg(
        F.kll_merge_agg_double("waits", _KLL_SIZE).alias("waits")
    )
    percentiles = (
        F.kll_sketch_get_quantile_double("waits", F.lit(percent / 100)).alias(
            f"p{percent}_wait"
        )
        for percent in (50, 90, 99)
    )
    return weekly_sketches.select(
        "zone",
        "week_start",
        F.kll_sketch_get_n_double("waits").alias("ride_count"),
        *percentiles,
    )


def estimate_distinct_rides(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct rides by zone and date, with subtotals and a grand total.

    Sketches are built once per zone and date; the totals are unions of those sketches.
    """
    daily_sketches = (
        filter_in_grid(messages)
        .groupBy("zone", date_of("ts").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("ride_id", _HLL_BITS).alias("rides"),
        )
    )
    totals = daily_sketches.cube(
        "zone", F.col("day").cast("string").alias("day_label")
    ).agg(
        F.sum("messages").alias("message_count"),
        F.hll_sketch_estimate(F.hll_union_agg("rides")).alias("ride_estimate"),
    )
    return totals.fillna({"zone": ALL, "day_label": "all"})
