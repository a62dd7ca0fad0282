"""Queries for demand hotspots, delay clusters and fleet positioning."""

from pyspark.sql import DataFrame, SparkSession

from ridewait.operators import fleet, places
from ridewait.plans import inputs


def frequent_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact locations, such as taxi ranks, that account for at least 0.2% of all pickups."""
    return places.frequent_pickup_points(inputs.pickups(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense pickup clusters of any shape at sub-zone resolution, with their mean wait."""
    return places.pickup_hotspots(inputs.rides(spark, data_dir))


def slow_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent slow zone-hours into incidents, such as a passing storm."""
    return places.slow_incidents(inputs.rides(spark, data_dir))


def fill_profile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a baseline for every zone, imputing gaps from the zones observed in the archive."""
    pickups = inputs.parse_archived_pickups(
        inputs.read_raw_table(spark, data_dir, "archive_lines")
    )
    return places.fill_profile_gaps(pickups)


def zone_car_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drop-offs with pickups per zone and hour to find car surpluses and deficits."""
    return fleet.zone_car_balance(inputs.trips(spark, data_dir))


def zone_drive_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest drive times between zones, including pairs with no direct trip."""
    return fleet.zone_drive_times(inputs.trips(spark, data_dir))


def fleet_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest repositioning trips from surplus to deficit zones for each hour of day."""
    return fleet.fleet_rebalancing(inputs.trips(spark, data_dir))


def staging_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 staging points for idle cars, close to pickup locations."""
    return fleet.staging_points(inputs.rides(spark, data_dir))
