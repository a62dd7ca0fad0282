"""Message volume metrics and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from ridewait.operators import audits, traffic
from ridewait.operators.eventlog import parse_trips
from ridewait.operators.parsing import (
    filter_accepted,
    parse_log_lines,
    parse_part_lines,
)
from ridewait.operators.sketches import estimate_distinct_rides
from ridewait.plans import inputs
from ridewait.schemas import LOG_FIELDS


def messages_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored log's messages per second, for topic and stream capacity planning."""
    return traffic.timestamp_counts(inputs.messages(spark, data_dir))


def peak_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second with the most staged messages, including ties."""
    staged_messages = filter_accepted(
        parse_part_lines(inputs.read_raw_table(spark, data_dir, "staged_lines"))
    )
    return traffic.timestamp_mode(staged_messages)


def busiest_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 seconds of the stored log by message count."""
    return traffic.busiest_seconds(inputs.messages(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw and valid rows in the trip table and in each kind of staged file."""
    return traffic.row_counts(
        parse_trips(inputs.read_raw_table(spark, data_dir, "taxi_trips")),
        parse_part_lines(inputs.read_raw_table(spark, data_dir, "staged_lines")),
    )


def preview_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten messages of the stored log in event-time order."""
    return traffic.preview_rows(
        inputs.messages(spark, data_dir).select(*LOG_FIELDS), ["ts", "seq"]
    )


def distinct_rides_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides by zone and date, with totals that avoid double counting."""
    return estimate_distinct_rides(inputs.messages(spark, data_dir))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips with different IDs, each of which would become a separate ride."""
    return audits.duplicate_trips(inputs.trips(spark, data_dir))


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each log file for malformed, missing, duplicate and out-of-order lines."""
    return audits.log_file_audit(
        parse_log_lines(inputs.read_raw_table(spark, data_dir, "log_lines"))
    )


def ride_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate rides against the protocol: one request, updates, one pickup with a correct wait."""
    return audits.ride_log_audit(inputs.messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that arrived more than two minutes behind the log's clock.

    This shows how long an hourly partition must stay open for late data.
    """
    return audits.late_messages(inputs.messages(spark, data_dir))


def update_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the regularity and stability of each ride's ETA updates."""
    return audits.update_gaps(inputs.messages(spark, data_dir))


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the live view's ETAs against actual waits, by hour and magnitude."""
    return audits.eta_accuracy(inputs.messages(spark, data_dir))
