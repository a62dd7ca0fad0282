"""Helpers that read and stage the tables in a data directory as inputs for operators and jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.times import timestamp_ntz_literal
from ridewait.jobs.incremental import IncrementalTable
from ridewait.jobs.logs import scan_part_files
from ridewait.operators.eventlog import parse_trips
from ridewait.operators.parsing import (
    MSG_TYPE_BY_KIND,
    filter_accepted,
    parse_json_lines,
    filter_valid_messages,
    with_zone,
)
from ridewait.operators.rides import filter_in_grid, filter_pickups, served_rides
from ridewait.primitives.ordered import sample_range_bounds, split_by_range
from ridewait.session import new_workspace_path, repartition_scan, task_count
from ridewait.sources.files import scan_trips_csv, write_lines, write_trips_csv
from ridewait.sources.folders import FileSystem
from ridewait.sources.tables import read_table

NUM_LOADS = 3


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw text table with enough partitions to parse it on all cores."""
    return repartition_scan(read_table(spark, data_dir, table_name))


def messages(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Read the stored log's valid messages with zones, optionally up to ``until`` (inclusive)."""
    raw_messages = read_table(spark, data_dir, "ride_messages")
    if until:
        # Filter before truncating timestamps to seconds to allow Parquet predicate pushdown.
        raw_messages = raw_messages.where(
            F.col("ts") < timestamp_ntz_literal(until + timedelta(seconds=1))
        )
    return with_zone(filter_valid_messages(raw_messages))


def pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all pickup messages from the stored log, including duplicates."""
    return filter_pickups(messages(spark, data_dir))


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served rides in the stored log that have a zone."""
    return filter_in_grid(served_rides(messages(spark, data_dir)))


def parse_archived_pickups(lines: DataFrame) -> DataFrame:
    """Parse pickups from JSON archive lines and add their zones."""
    return with_zone(filter_accepted(parse_json_lines(lines)))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trip table and keep the rows that have a pickup time."""
    return filter_accepted(parse_trips(read_raw_table(spark, data_dir, "taxi_trips")))


def read_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the trip table as CSV files and read them back."""
    staging_dir = new_workspace_path(spark)
    write_trips_csv(read_raw_table(spark, data_dir, "taxi_trips"), staging_dir)
    return scan_trips_csv(spark, staging_dir)


def stage_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Stage a table of raw lines as text files and return their directory."""
    staging_dir = new_workspace_path(spark)
    write_lines(read_raw_table(spark, data_dir, table_name), staging_dir)
    return staging_dir


def read_staged_parts(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = tuple(MSG_TYPE_BY_KIND)
) -> DataFrame:
    """Write the staged lines to text files partitioned by kind and read them back."""
    staging_dir = new_workspace_path(spark)
    lines = read_raw_table(spark, data_dir, "staged_lines").where(
        F.col("kind").isin(*kinds)
    )
    write_lines(lines, staging_dir, "kind")
    paths = {kind: f"{staging_dir}/kind={kind}" for kind in kinds}
    for path in paths.values():
        FileSystem(spark, path).make_folder(path)
    return scan_part_files(spark, paths)


def stage_json_archive(spark: SparkSession, data_dir: str) -> str:
    """Stage the archived lines as text files partitioned by hour and return the root directory."""
    root = new_workspace_path(spark)
    partition_cols = ("year", "month", "day", "hour")
    path_parts = F.split("folder", "/", len(partition_cols))
    lines = read_table(spark, data_dir, "archive_lines")
    by_folder = lines.repartitionByRange(task_count(spark), "folder", "line_id")
    partitioned = by_folder.withColumns(
        {name: F.get(path_parts, i) for i, name in enumerate(partition_cols)}
    )
    write_lines(partitioned, root, *partition_cols)
    return root


def split_message_loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the stored log's messages into ``NUM_LOADS`` consecutive loads of similar size."""
    (bounds,) = sample_range_bounds(
        read_table(spark, data_dir, "ride_messages"), ["seq"], NUM_LOADS
    )
    return split_by_range(messages(spark, data_dir), "seq", bounds)


def split_archive_loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the archived pickups into ``NUM_LOADS`` consecutive loads at folder boundaries."""
    lines = read_table(spark, data_dir, "archive_lines")
    folders = lines.select("folder").distinct().repartitionByRange(NUM_LOADS, "folder")
    range_starts = (
        folders.groupBy(F.spark_partition_id())
        .agg(F.min("folder").alias("folder"))
        .collect()
    )
    bounds = sorted(row.folder for row in range_starts)[1:]
    return [
        parse_archived_pickups(repartition_scan(load))
        for load in split_by_range(lines, "folder", bounds)
    ]


def apply_loads(table: IncrementalTable, loads: Sequence[DataFrame]) -> DataFrame:
    """Merge the loads into ``table`` in order and return the final result."""
    for index, load in enumerate(loads):
        table.apply(f"load-{index}", load)
    return table.result()
