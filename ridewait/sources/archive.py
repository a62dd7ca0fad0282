"""Hourly Parquet archive of messages, partitioned by date and hour, with files sorted by time."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.times import date_of, hour_of_day, timestamp_ntz_literal
from ridewait.schemas import MESSAGES_SCHEMA
from ridewait.session import task_count
from ridewait.sources.folders import FileSystem, atomic_output

ARCHIVE_PARTITION_COLUMNS = ("archive_date", "archive_hour")

_MAX_CONCURRENT_MOVES = 8


def write_archive(messages: DataFrame, path: str) -> None:
    """Write messages to a new archive, partitioned by the date and hour of ``ts``.

    Rows are assigned to tasks by balanced timestamp ranges rather than by whole hours. A low-volume
    hour therefore gets one file, while a high-volume hour or second, or a heavily duplicated row,
    is spread across as many tasks as it needs.
    """
    df = messages.withColumns(
        {"archive_date": date_of("ts"), "archive_hour": hour_of_day("ts")}
    )
    (
        df.withColumn("tie", F.hash(*messages.columns, F.spark_partition_id()))
        .repartitionByRange(task_count(messages.sparkSession), "ts", "tie")
        .drop("tie")
        .sortWithinPartitions(*ARCHIVE_PARTITION_COLUMNS, "ts")
        .write.partitionBy(*ARCHIVE_PARTITION_COLUMNS)
        .parquet(path)
    )


def append_to_archive(messages: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently append a batch to the archive's hourly partitions.

    The batch is written atomically to a hidden staging directory, then its files are moved to their
    partitions. A retry reuses the staging directory and moves only the remaining files.
    """
    spark = messages.sparkSession
    fs = FileSystem(spark, path)
    staging_dir = f"{path}/_incoming/{batch_id}"
    if not fs.exists(staging_dir):
        with atomic_output(spark, staging_dir) as temp_dir:
            write_archive(messages, temp_dir)

    def move_partition(partition: str) -> None:
        for filename in fs.names(f"{staging_dir}/{partition}", "part-"):
            fs.move(
                f"{staging_dir}/{partition}/{filename}",
                f"{path}/{partition}/{filename}",
            )

    partitions = [
        f"{date_dir}/{hour_dir}"
        for date_dir in fs.names(staging_dir, "archive_date=")
        for hour_dir in fs.names(f"{staging_dir}/{date_dir}", "archive_hour=")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_partition, partitions))


def scan_archive(
    spark: SparkSession, path: str, schema: str = MESSAGES_SCHEMA
) -> DataFrame:
    """Read all archived messages with partition columns ``archive_date`` and ``archive_hour``."""
    return spark.read.schema(f"{schema}, archive_date date, archive_hour int").parquet(
        path
    )


def scan_archive_range(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the messages in ``[start, end)``, pruning partitions outside that range."""
    inclusive_end = end - timedelta.resolution
    day, hour = (F.col(name) for name in ARCHIVE_PARTITION_COLUMNS)
    partition_filter = (
        day.between(start.date(), inclusive_end.date())
        & ((day > start.date()) | (hour >= start.hour))
        & ((day < inclusive_end.date()) | (hour <= inclusive_end.hour))
    )
    in_range = (F.col("ts") >= timestamp_ntz_literal(start)) & (
        F.col("ts") < timestamp_ntz_literal(end)
    )
    return scan_archive(spark, path).where(partition_filter & in_range)
