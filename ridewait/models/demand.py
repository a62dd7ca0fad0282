"""Forecast hourly requests per zone.

Hourly counts for a single zone are mostly noise, so the forecast is the product of three more stable
factors: citywide requests for that weekday, the zone's share of those requests, and the share of the
zone's requests that fall in that hour.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid
from ridewait.functions.times import (
    DAY,
    HOUR,
    date_of,
    day_of_week,
    floor_time,
    hour_of_day,
    shift_seconds,
    timestamp_ntz_literal,
)
from ridewait.models.cells import ZONE_AND_HOUR, build_zone_hour_grid

# Smoothing prior: at this many requests, the zone and citywide hourly profiles have equal weight.
_PRIOR_REQUESTS = 200


def count_hourly_requests(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per zone and calendar hour, omitting combinations with no requests."""
    hour_start = floor_time("ts", HOUR).alias("hour_start")
    return requests.groupBy("zone", hour_start).agg(F.count("*").alias("requests"))


def forecast_demand(
    hourly_df: DataFrame, start_date: date, days: int = 7, grid: Grid = CITY_GRID
) -> DataFrame:
    """Return ``forecast_requests`` per zone and hour for ``days`` days, using all earlier counts."""
    start = timestamp_ntz_literal(start_date)
    hour_start = F.col("hour_start")
    history_df = hourly_df.where(hour_start < start)

    # Use medians so that a single event or outage does not skew the estimate for its weekday.
    daily_df = history_df.groupBy(
        date_of(hour_start), day_of_week(hour_start).alias("weekday")
    ).agg(F.sum("requests").alias("requests"))
    weekday_medians_df = daily_df.groupBy("weekday").agg(
        F.median("requests").alias("daily_requests")
    )
    overall_median = daily_df.agg(F.median("requests")).scalar()

    offset_seconds = F.col("day") * DAY + F.col("hour_of_day") * HOUR
    forecast = F.zeroifnull(
        F.coalesce("daily_requests", overall_median) * F.col("share")
    )
    return (
        _estimate_daily_shares(history_df, grid)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("hour_start", shift_seconds(start, offset_seconds))
        .withColumn("weekday", day_of_week(hour_start))
        .join(F.broadcast(weekday_medians_df), "weekday", "left")
        .select("zone", "hour_start", forecast.alias("forecast_requests"))
    )


def _estimate_daily_shares(history_df: DataFrame, grid: Grid) -> DataFrame:
    """Estimate the ``share`` of daily requests for each zone and hour."""
    observed_df = history_df.groupBy(
        "zone", hour_of_day("hour_start").alias("hour_of_day")
    ).agg(F.sum("requests").alias("requests"))
    zone_hours_df = build_zone_hour_grid(history_df.sparkSession, grid).join(
        observed_df, ZONE_AND_HOUR, "left"
    )
    requests = F.zeroifnull("requests")
    total = observed_df.agg(F.sum("requests")).scalar()
    zone_total, hour_total = (
        F.sum(requests).over(Window.partitionBy(key)) for key in ZONE_AND_HOUR
    )
    hourly_share = (requests + _PRIOR_REQUESTS * hour_total / total) / (
        zone_total + _PRIOR_REQUESTS
    )
    return zone_hours_df.select(
        *ZONE_AND_HOUR, (zone_total / total * hourly_share).alias("share")
    )
