"""Queries for rider wait times and queue lengths over the stored log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridewait.operators import queues, rides, sketches, waits
from ridewait.plans import inputs
from ridewait.session import new_workspace_path


def wait_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate full wait times by zone, weekday and hour, including all subtotals."""
    return waits.wait_cube(inputs.rides(spark, data_dir))


def underserved_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify zones whose waits are much longer than citywide waits at the same hours."""
    return waits.underserved_zones(inputs.rides(spark, data_dir))


def hour_vs_typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each historical hour in each zone with the same hour on all other dates."""
    return waits.hour_vs_typical(inputs.rides(spark, data_dir))


def slow_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with slow service in each zone."""
    return waits.slow_episodes(inputs.rides(spark, data_dir))


def rolling_zone_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's waits over the trailing seven days with the previous seven days."""
    return waits.rolling_zone_wait(inputs.rides(spark, data_dir))


def longest_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest waits in each zone, for inspecting individual rides."""
    return waits.longest_waits(inputs.rides(spark, data_dir))


def neighbourhood_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth wait times by pooling each zone with its neighbours, for each hour of the day."""
    return waits.neighbourhood_wait(inputs.rides(spark, data_dir))


def wait_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of waits by minute, including rides that were never picked up."""
    return waits.wait_survival(inputs.messages(spark, data_dir))


def wait_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each zone's waits fit the exponential distribution assumed by imputation."""
    return waits.wait_distribution_fit(inputs.rides(spark, data_dir))


def weekly_wait_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles per zone from stored daily sketches instead of raw rides."""
    sketch_path = new_workspace_path(spark)
    sketches.build_daily_wait_sketches(inputs.rides(spark, data_dir)).write.parquet(
        sketch_path
    )
    return sketches.estimate_weekly_percentiles(
        spark.read.schema(sketches.DAILY_SKETCHES_SCHEMA).parquet(sketch_path)
    )


def waiting_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the riders actually waiting in each zone at every minute of the history."""
    return queues.waiting_timeline(inputs.rides(spark, data_dir))


def peak_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's peak queue length and total time with at least one rider waiting."""
    return queues.peak_waiting(inputs.rides(spark, data_dir))


def queue_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue length and last completed wait in each ride's zone at request time."""
    return queues.queue_at_request(inputs.rides(spark, data_dir))


def open_rides_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2013, 1, 22, 0, 5)
) -> DataFrame:
    """Return a point-in-time snapshot of open rides, for inspection or as initial state."""
    return rides.open_rides_as_of(inputs.messages(spark, data_dir, until=as_of), as_of)
