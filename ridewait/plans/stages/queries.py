"""Queries that expose the jobs' intermediate tables for debugging or downstream use."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.times import time_bucket
from ridewait.operators import eventlog, live, parsing, profile, rides, serving
from ridewait.plans import inputs
from ridewait.plans.logs.queries import LOG_DAY
from ridewait.schemas import CELL_KEYS, PART_FIELDS
from ridewait.session import materialize, new_workspace_path
from ridewait.sources import files
from ridewait.sources.tables import read_table
from ridewait.streaming.landing import MessageTable
from ridewait.streaming.live import LiveZones
from ridewait.streaming.replay import replay


def scan_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip file columns used by the jobs, before any rows are rejected."""
    return inputs.read_staged_trips(spark, data_dir)


def assign_ride_ids(
    spark: SparkSession, data_dir: str, day: date = LOG_DAY
) -> DataFrame:
    """Map one day's trips to ride IDs and flag imputed waits."""
    return eventlog.build_daily_rides(read_table(spark, data_dir, "taxi_trips"), day)


def scan_message_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsorted union of all three kinds of staged file, labelled by message type."""
    parsed = parsing.parse_part_lines(inputs.read_staged_parts(spark, data_dir))
    return parsing.filter_accepted(parsed).select(*PART_FIELDS, "msg_type")


def assign_log_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resequence the stored log by event time instead of arrival order, as required for replay."""
    return eventlog.assign_log_sequence(inputs.messages(spark, data_dir))


def write_message_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored log as seven-field CSV files and read them back."""
    output_dir = new_workspace_path(spark)
    files.write_message_log(inputs.messages(spark, data_dir), output_dir)
    return files.scan_message_log(spark, output_dir)


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header rows from the raw log lines, including any that appear mid-file."""
    return parsing.drop_header_rows(read_table(spark, data_dir, "log_lines"))


def bucket_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical-day profile's input pickups, with their cell and wait in whole minutes."""
    bucketed = profile.bucket_pickups(inputs.pickups(spark, data_dir))
    return bucketed.select(
        "seq", "ride_id", *CELL_KEYS, F.col("steps").alias("waited_minutes")
    )


def backfill_etas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-cell distribution of remaining waits that the typical day summarises."""
    bucketed = profile.bucket_pickups(inputs.pickups(spark, data_dir))
    return profile.backfill_etas(profile.count_pickups(bucketed))


def nest_by_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical-day profile as one record per minute with nested zone statistics."""
    cells = profile.typical_day(inputs.pickups(spark, data_dir))
    return serving.nest_by_time_bucket(cells).drop("fields")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed topic messages consumed by the live view: ride, type, zone and ETA."""
    job = MessageTable(spark, new_workspace_path(spark))
    return replay(job, read_table(spark, data_dir, "topic_records"))


def publish_clock(
    spark: SparkSession,
    data_dir: str,
    batch_bounds: Sequence[datetime] = (datetime(2013, 1, 30),),
) -> DataFrame:
    """Return the clock value the live job publishes per batch; batches end at ``batch_bounds``."""
    job = LiveZones(spark, new_workspace_path(spark))
    replay(job, read_table(spark, data_dir, "topic_records"), batch_bounds)
    return job.clock_values()


def open_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides open at the end of the stored log, equivalent to the streaming state."""
    return rides.open_rides(inputs.messages(spark, data_dir), ["seq"])


def live_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live view at the end of the stored log in batch mode."""
    return live.live_zone_stats(materialize(open_rides(spark, data_dir)))


def profile_at_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's typical statistics for the minute of the stored log's latest message."""
    baseline = profile.typical_day(inputs.pickups(spark, data_dir))
    return live.profile_at_clock(baseline, _get_latest_bucket(spark, data_dir))


def compare_to_typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and typical waits at the end of the stored log in batch mode."""
    current_stats = live_zone_stats(spark, data_dir)
    bucket = _get_latest_bucket(spark, data_dir)
    baseline = profile.typical_day(inputs.pickups(spark, data_dir))
    return live.compare_to_typical(current_stats, baseline, bucket)


def _get_latest_bucket(spark: SparkSession, data_dir: str) -> int:
    return (
        inputs.messages(spark, data_dir).agg(time_bucket(F.max("ts"))).first()[0] or 0
    )
