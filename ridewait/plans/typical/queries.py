"""Typical-day queries: count, mean and p90 of the remaining wait by minute of day and zone."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ridewait.jobs.incremental import IncrementalTypicalDay, RollingTypicalDay
from ridewait.jobs.profile import (
    ProfileStore,
    profile_hourly_archive,
    profile_json_archive,
    profile_logs,
)
from ridewait.operators import profile
from ridewait.operators.parsing import extract_log_pickups, with_zone
from ridewait.operators.serving import explode_record_stats, explode_record_fields
from ridewait.plans import inputs
from ridewait.schemas import CELL_KEYS, STAT_COLUMNS
from ridewait.session import new_workspace_path
from ridewait.sources.tables import read_table
from ridewait.streaming.landing import HourlyArchiver
from ridewait.streaming.replay import replay

_log = logging.getLogger(__name__)


def typical_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical-day profile from all pickups in the stored log."""
    return profile.typical_day(inputs.pickups(spark, data_dir))


def typical_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job from raw log files to the serving store and return the stored cells."""
    store = ProfileStore(spark, new_workspace_path(spark))
    profile_logs(spark, inputs.stage_text_files(spark, data_dir, "log_lines"), store)
    return explode_record_stats(store.records()).select(
        "store_key", *CELL_KEYS, *STAT_COLUMNS
    )


def typical_day_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the hourly JSON archive, bucketing pickups by event time rather than by directory."""
    store = ProfileStore(spark, new_workspace_path(spark))
    profile_json_archive(spark, inputs.stage_json_archive(spark, data_dir), store)
    return store.profile()


def typical_day_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline: ingest the topic into the hourly archive, then profile it."""
    archiver = HourlyArchiver(spark, new_workspace_path(spark))
    replay(archiver, read_table(spark, data_dir, "topic_records"), restart=True)
    store = ProfileStore(spark, new_workspace_path(spark))
    profile_hourly_archive(spark, archiver.archive, store)
    return store.profile()


def typical_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical day with exact counts and means, and p90 from a fixed-size sketch."""
    return profile.approx_typical_day(inputs.pickups(spark, data_dir))


def typical_day_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the typical day incrementally with each load, without rescanning history."""
    table = IncrementalTypicalDay(spark, new_workspace_path(spark))
    return inputs.apply_loads(table, inputs.split_message_loads(spark, data_dir))


def typical_day_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the typical day incrementally over the latest seven dates in the archive."""
    table = RollingTypicalDay(spark, new_workspace_path(spark))
    return inputs.apply_loads(table, inputs.split_archive_loads(spark, data_dir))


def typical_day_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's typical day for each valid grid setting; log and skip invalid ones."""
    settings, skipped = profile.validate_grid_settings(
        read_table(spark, data_dir, "grid_settings")
    )
    for grid_id, reason in skipped.items():
        _log.warning("grid %s is skipped: %s", grid_id, reason)
    pickups = inputs.parse_archived_pickups(
        inputs.read_raw_table(spark, data_dir, "archive_lines")
    )
    return profile.typical_day_by_grid(pickups, settings)


def typical_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a typical day for each weekday, with per-day counts comparable to live counts."""
    return profile.typical_week(inputs.messages(spark, data_dir))


def eta_lists_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ETA distribution of each cell, for statistics other than mean and p90."""
    return profile.build_eta_histograms(inputs.pickups(spark, data_dir))


def serving_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored typical day as the key, field and value strings the front end reads."""
    store = ProfileStore(spark, new_workspace_path(spark))
    store.replace(typical_day(spark, data_dir))
    return explode_record_fields(store.records())


def profile_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's typical day, then upsert the typical day of the raw logs by cell."""
    archive_pickups = inputs.parse_archived_pickups(
        inputs.read_raw_table(spark, data_dir, "archive_lines")
    )
    log_pickups = with_zone(
        extract_log_pickups(read_table(spark, data_dir, "log_lines"))
    )
    store = ProfileStore(spark, new_workspace_path(spark))
    store.replace(profile.typical_day(archive_pickups))
    return store.upsert(profile.typical_day(log_pickups))
