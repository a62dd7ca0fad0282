"""Fleet analytics: car balance per zone, drive times, rebalancing and staging points."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid, grid_zone
from ridewait.functions.text import parse_timestamp
from ridewait.functions.times import (
    HOUR,
    date_of,
    floor_time,
    hour_of_day,
    seconds_between,
)
from ridewait.kernels.routes import fastest_chains
from ridewait.kernels.transport import plan_moves
from ridewait.primitives.projection import with_columns_no_pushdown
from ridewait.primitives.quantiles import compute_group_stats
from ridewait.session import cached, empty_dataframe, materialize, task_count

# Kilometres per degree at the latitude of the city.
KM_PER_LONGITUDE = 84
KM_PER_LATITUDE = 111

_ROUTES_SCHEMA = "from_zone int, to_zone int, fastest_seconds double, link_count int"
_CENTROIDS_SCHEMA = "centre_id int, longitude double, latitude double"
_STAGING_POINTS_SCHEMA = f"{_CENTROIDS_SCHEMA}, ride_count bigint, avg_wait double"

Centroids = dict[int, tuple[float, float]]


def _with_trip_zones(trips: DataFrame, grid: Grid) -> DataFrame:
    prefixes = ("pickup", "dropoff")
    return trips.withColumns(
        {
            f"{p}_zone": grid_zone(f"{p}_longitude", f"{p}_latitude", grid)
            for p in prefixes
        }
    )


def _explode_car_movements(trips: DataFrame, dropoff_ts: Column) -> DataFrame:
    """Explode each trip into pickup and drop-off rows with ``zone``, ``ts`` and a ``cars`` delta."""
    endpoints = (
        ("pickup_zone", F.col("pickup_ts"), -1),
        ("dropoff_zone", dropoff_ts, 1),
    )
    movements = (
        F.struct(F.col(zone).alias("zone"), ts.alias("ts"), F.lit(delta).alias("cars"))
        for zone, ts, delta in endpoints
    )
    return trips.select(F.inline(F.array(*movements)))


def zone_car_balance(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute drop-offs minus pickups per zone and calendar hour, with a daily running total."""
    parsed = with_columns_no_pushdown(
        trips, {"dropoff_ts": parse_timestamp(F.col("dropoff_datetime"))}
    )
    valid_dropoff_ts = F.when(
        F.col("dropoff_ts") >= F.col("pickup_ts"), F.col("dropoff_ts")
    )
    hourly_balances = (
        _explode_car_movements(_with_trip_zones(parsed, grid), valid_dropoff_ts)
        .dropna()
        .groupBy("zone", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.count_if(F.col("cars") < 0).alias("pickup_count"),
            F.count_if(F.col("cars") > 0).alias("dropoff_count"),
            F.sum("cars").alias("net_cars"),
        )
    )
    daily_window = Window.partitionBy("zone", date_of("hour_start")).orderBy(
        "hour_start"
    )
    return hourly_balances.withColumn(
        "net_since_midnight", F.sum("net_cars").over(daily_window)
    )


def zone_drive_times(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute direct drive time statistics and the shortest path for each pair of zones.

    Each edge is weighted by the median drive time from one zone to another. Spark aggregates the
    trips into edges, whose count is bounded by the grid size. Each task then receives all edges and
    computes the shortest paths from its shard of source zones.
    """
    pair_keys = ["from_zone", "to_zone"]
    seconds = seconds_between("pickup_ts", parse_timestamp(F.col("dropoff_datetime")))
    drives = (
        with_columns_no_pushdown(_with_trip_zones(trips, grid), {"seconds": seconds})
        .withColumnsRenamed(dict(zip(["pickup_zone", "dropoff_zone"], pair_keys)))
        .where((F.col("from_zone") != F.col("to_zone")) & (F.col("seconds") > 0))
    )
    duration_counts = materialize(drives.groupBy(*pair_keys, "seconds").count())
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9}
    drive_stats = compute_group_stats(
        duration_counts,
        pair_keys,
        "seconds",
        count="drives",
        mean="mean",
        percentiles=percentiles,
        weight="count",
    )
    edges = materialize(drive_stats)

    num_shards = min(task_count(trips.sparkSession), grid.zone_count)
    shortest_paths = (
        edges.select(*pair_keys, "p50_seconds", F.lit(num_shards).alias("shares"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
        .repartition(num_shards, "share")
        .groupBy("share")
        .applyInPandas(fastest_chains, _ROUTES_SCHEMA)
    )
    drive_count = F.zeroifnull("drives").alias("drive_count")
    joined = shortest_paths.join(edges, pair_keys, "left")
    return joined.select(
        *pair_keys, drive_count, *percentiles, "fastest_seconds", "link_count"
    )


def fleet_rebalancing(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Plan the minimum-distance empty moves that rebalance the fleet for each hour of day.

    Spark aggregates the trips into a balance per hour and zone. Each hour is then a transportation
    problem bounded by the grid size, solved exactly within one task.
    """
    in_grid_trips = _with_trip_zones(trips, grid).dropna(
        subset=["pickup_zone", "dropoff_zone"]
    )
    balances = (
        _explode_car_movements(in_grid_trips, F.col("pickup_ts"))
        .groupBy(hour_of_day("ts").alias("hour_of_day"), "zone")
        .agg(F.sum("cars").alias("balance"))
    )
    num_cols = grid.num_cols

    def plan_hourly_moves(key: tuple, zone_balances: pd.DataFrame) -> pd.DataFrame:
        return plan_moves(zone_balances, num_cols).assign(hour_of_day=key[0])

    moves = (
        balances.repartition(task_count(trips.sparkSession), "hour_of_day")
        .groupBy("hour_of_day")
        .applyInPandas(
            plan_hourly_moves, "hour_of_day int, zone int, to_zone int, cars bigint"
        )
    )
    plans = moves.groupBy("hour_of_day", "zone").agg(
        F.sum("cars").alias("spare_cars"),
        F.sort_array(F.collect_list(F.struct("to_zone", "cars"))).alias("moves"),
    )
    return plans.withColumns(
        {"to_zones": F.col("moves.to_zone"), "car_counts": F.col("moves.cars")}
    ).drop("moves")


def staging_points(rides: DataFrame, k: int = 16, iterations: int = 10) -> DataFrame:
    """Find staging points for idle cars with k-means, seeded from the ``k`` busiest zones.

    Rides are pre-aggregated by exact coordinates. Each iteration runs one aggregation over those
    points and collects only the centroids to the driver.
    """
    spark = rides.sparkSession
    point_totals = rides.groupBy(
        F.col("zone").alias("centre_id"), "longitude", "latitude"
    ).agg(F.count("*").alias("rides"), F.sum("wait_time").alias("total_wait"))
    points = materialize(point_totals)
    with cached(points):
        busiest_zones = (
            _aggregate_clusters(points)
            .orderBy(F.desc("ride_count"), "centre_id")
            .limit(k)
        )
        centroids = _collect_centroids(busiest_zones)
        if not centroids:
            return empty_dataframe(spark, _STAGING_POINTS_SCHEMA)
        for _ in range(iterations):
            centroids |= _collect_centroids(
                _aggregate_clusters(_assign_nearest_centroid(points, centroids))
            )

    cluster_stats = _aggregate_clusters(
        _assign_nearest_centroid(points, centroids)
    ).drop("longitude", "latitude")
    longitudes, latitudes = zip(*centroids.values())
    table = pa.table(
        {"centre_id": list(centroids), "longitude": longitudes, "latitude": latitudes}
    )
    centroids_df = spark.createDataFrame(table, _CENTROIDS_SCHEMA)
    return centroids_df.join(cluster_stats, "centre_id", "left").fillna(
        {"ride_count": 0}
    )


def _aggregate_clusters(points: DataFrame) -> DataFrame:
    def ride_mean(total: Column) -> Column:
        return F.sum(total) / F.sum("rides")

    return points.groupBy("centre_id").agg(
        *(
            ride_mean(F.col(axis) * F.col("rides")).alias(axis)
            for axis in ("longitude", "latitude")
        ),
        F.sum("rides").alias("ride_count"),
        ride_mean(F.col("total_wait")).alias("avg_wait"),
    )


def _collect_centroids(clusters: DataFrame) -> Centroids:
    return {row.centre_id: (row.longitude, row.latitude) for row in clusters.collect()}


def _assign_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Set ``centre_id`` to the id of the nearest centroid, breaking ties by lowest id."""
    ids = sorted(centroids)
    distances = []
    for longitude, latitude in map(centroids.get, ids):
        dx = f"({KM_PER_LONGITUDE} * (longitude - {longitude!r}d))"
        dy = f"({KM_PER_LATITUDE} * (latitude - {latitude!r}d))"
        distances.append(f"sqrt({dx} * {dx} + {dy} * {dy})")
    nearest_pos = F.array_position("distances", F.array_min("distances")).cast("int")
    return (
        points.withColumn("distances", F.expr(f"array({', '.join(distances)})"))
        .withColumn(
            "centre_id", F.element_at(F.lit(np.array(ids, dtype=np.int32)), nearest_pos)
        )
        .drop("distances")
    )
