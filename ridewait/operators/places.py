"""Spatial analysis: frequent pickup points, hotspots, slow-wait incidents and gap filling."""

from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewait.functions.grid import (
    CITY_GRID,
    Grid,
    grid_zone,
    neighbour_zone,
    neighbourhood_zones,
)
from ridewait.functions.times import HOUR, floor_div, period_start
from ridewait.kernels.flood_fill import fill_map
from ridewait.operators.profile import backfill_etas, bucket_pickups, count_pickups
from ridewait.operators.rides import filter_in_grid
from ridewait.operators.waits import SLOW_WAIT_SECONDS, aggregate_by_zone_hour
from ridewait.primitives.components import with_components

# Exceeds the number of hours between year 1 and 1970; added to keep zone-hour IDs positive.
_HOUR_OFFSET = 2**25
_MINUTES_PER_QUARTER = 15


def _filter_by_min_share(counts: DataFrame, count_col: str, one_in: int) -> DataFrame:
    """Keep rows whose ``count_col`` is at least ``1 / one_in`` of the column total."""
    return counts.where(
        F.col(count_col) * one_in >= counts.agg(F.sum(count_col)).scalar()
    )


def frequent_pickup_points(pickups: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the coordinates that account for at least ``1 / one_in`` of in-grid pickups.

    Counts are exact: partial aggregation combines hot keys before the shuffle, so no sketch is needed.
    """
    by_point = filter_in_grid(pickups).groupBy("longitude", "latitude", "zone")
    frequent_points = _filter_by_min_share(by_point.count(), "count", one_in)
    return frequent_points.withColumnRenamed("count", "pickup_estimate")


def pickup_hotspots(
    rides: DataFrame,
    tiles_per_side: int = 200,
    one_in: int = 10_000,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """Cluster adjacent dense tiles into hotspots, each identified by its smallest tile ID.

    A tile is dense if it has at least two rides and at least ``1 / one_in`` of all rides.
    """
    tile_grid = replace(grid, num_cols=tiles_per_side, num_rows=tiles_per_side)
    tiles = rides.groupBy(grid_zone(grid=tile_grid).alias("tile")).agg(
        F.count("*").alias("ride_count"), F.sum("wait_time").alias("total_wait")
    )
    dense_tiles = _filter_by_min_share(tiles, "ride_count", one_in).where(
        F.col("ride_count") >= 2
    )
    labelled = with_components(
        dense_tiles, "tile", neighbourhood_zones(F.col("tile"), tile_grid)
    )
    hotspots = labelled.groupBy("component").agg(
        F.col("component").cast("int").alias("hotspot_id"),
        F.count("*").cast("int").alias("hotspot_tiles"),
        F.sum("ride_count").alias("hotspot_rides"),
        (F.sum("total_wait") / F.sum("ride_count")).alias("hotspot_avg_wait"),
    )
    return labelled.join(hotspots, "component").drop("component", "total_wait")


def slow_incidents(
    rides: DataFrame, wait_threshold: float = SLOW_WAIT_SECONDS, grid: Grid = CITY_GRID
) -> DataFrame:
    """Cluster slow zone-hours that share a grid edge or are consecutive in time into incidents."""
    zone_count = grid.zone_count
    node_id = F.col("spot")
    zone = F.col("zone")
    slow_zone_hours = (
        aggregate_by_zone_hour(rides)
        .where(F.col("avg_wait") > wait_threshold)
        .withColumn("spot", (F.col("hour") + _HOUR_OFFSET) * zone_count + zone)
    )
    east, south = (
        node_id - zone + neighbour_zone(zone, *offset, grid)
        for offset in ((0, 1), (1, 0))
    )
    labelled = with_components(
        slow_zone_hours, "spot", F.array(east, south, node_id + zone_count)
    )

    incidents = labelled.groupBy("component").agg(
        F.count("*").alias("incident_spots"),
        F.sum("ride_count").alias("incident_rides"),
    )
    min_node_id = F.col("component")
    return labelled.join(incidents, "component").select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "zone",
        "ride_count",
        period_start(floor_div(min_node_id, zone_count) - _HOUR_OFFSET, HOUR).alias(
            "incident_hour"
        ),
        (min_node_id % zone_count).cast("int").alias("incident_zone"),
        "incident_spots",
        "incident_rides",
    )


def fill_profile_gaps(pickups: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute the mean remaining wait per zone and quarter hour, flood-filling unobserved zones."""
    quarter_hour = F.floor(F.col("time_bucket") / _MINUTES_PER_QUARTER).cast("int")
    observed = (
        backfill_etas(count_pickups(bucket_pickups(pickups)))
        .groupBy(quarter_hour.alias("quarter_hour"), "zone")
        .agg((F.sum(F.col("eta") * F.col("riders")) / F.sum("riders")).alias("avg_eta"))
    )
    shape = grid.num_rows, grid.num_cols

    def fill_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return fill_map(pdf, *shape).assign(quarter_hour=key[0])

    return observed.groupBy("quarter_hour").applyInPandas(
        fill_group, "quarter_hour int, zone int, avg_eta double, fill_round int"
    )
