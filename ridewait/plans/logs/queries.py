"""Jobs that generate, load, publish and archive message logs. Each reads back its own output."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.messages import PICKUP, REQUEST
from ridewait.jobs import logs
from ridewait.jobs.compaction import compact_archive
from ridewait.jobs.incremental import RideTable
from ridewait.jobs.publish import prepare_raw_lines, publish_to_folder
from ridewait.operators.eventlog import with_message_type, union_messages
from ridewait.operators.parsing import with_zone
from ridewait.operators.repair import repair_lines
from ridewait.plans import inputs
from ridewait.schemas import LOG_FIELDS
from ridewait.session import new_workspace_path
from ridewait.sources.archive import scan_archive_range, write_archive
from ridewait.sources.files import scan_json_lines, scan_message_log, scan_message_parts
from ridewait.sources.tables import read_table

# Default trip date (a Monday) for generating a message log.
LOG_DAY = date(2013, 1, 7)


def _cast_waits_to_int(messages: DataFrame) -> DataFrame:
    return messages.withColumn("wait_time", F.col("wait_time").cast("int"))


def _stage_hourly_archive(spark: SparkSession, data_dir: str) -> str:
    archive_dir = new_workspace_path(spark)
    write_archive(inputs.messages(spark, data_dir).select(*LOG_FIELDS), archive_dir)
    return archive_dir


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files into a narrow typed table, imputing missing waits deterministically."""
    output_dir = new_workspace_path(spark)
    logs.load_trips(inputs.read_staged_trips(spark, data_dir), output_dir)
    return spark.read.parquet(f"{output_dir}/trips")


def request_pickup_files(
    spark: SparkSession, data_dir: str, day: date = LOG_DAY
) -> DataFrame:
    """Assign ride IDs to one day of trips and write a request file and a pickup file."""
    output_dir = new_workspace_path(spark)
    logs.write_requests_and_pickups(
        inputs.read_staged_trips(spark, data_dir), day, output_dir
    )
    messages = union_messages(
        with_message_type(scan_message_parts(spark, f"{output_dir}/request"), REQUEST),
        with_message_type(scan_message_parts(spark, f"{output_dir}/pickup"), PICKUP),
    )
    columns = ("ride_id", "msg_type", "ts", "longitude", "latitude", "wait_time")
    return _cast_waits_to_int(messages).select(*columns)


def eta_update_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ETA updates at two-second intervals for each staged request."""
    output_dir = new_workspace_path(spark)
    logs.write_eta_updates(
        inputs.read_staged_parts(spark, data_dir, ["request"]), output_dir
    )
    return _cast_waits_to_int(scan_message_parts(spark, f"{output_dir}/eta"))


def merge_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged request, update and pickup files into one log, sequenced by time."""
    output_dir = new_workspace_path(spark)
    logs.merge_message_files(inputs.read_staged_parts(spark, data_dir), output_dir)
    return scan_message_log(spark, f"{output_dir}/log")


def build_message_log(
    spark: SparkSession, data_dir: str, day: date = LOG_DAY
) -> DataFrame:
    """Build one day's full log of requests, updates and pickups directly from the trip table."""
    output_dir = new_workspace_path(spark)
    logs.build_message_log(read_table(spark, data_dir, "taxi_trips"), day, output_dir)
    return _cast_waits_to_int(scan_message_log(spark, f"{output_dir}/log"))


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged messages as JSON lines in the hourly archive format."""
    output_dir = new_workspace_path(spark)
    logs.export_json_lines(inputs.read_staged_parts(spark, data_dir), output_dir)
    return scan_json_lines(spark, f"{output_dir}/json").withColumnRenamed(
        "timestamp", "timestamp_text"
    )


def load_message_log(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the raw log lines into a typed table, adding type name, zone and time bucket."""
    output_dir = new_workspace_path(spark)
    lines = inputs.read_raw_table(spark, data_dir, "log_lines").select(
        "line_id", "line"
    )
    logs.load_message_log(lines, output_dir, strict)
    return spark.read.parquet(f"{output_dir}/messages")


def load_archived_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON archive into a typed table, flagging pickups in the wrong hourly partition."""
    output_dir = new_workspace_path(spark)
    logs.load_json_archive(
        inputs.read_raw_table(spark, data_dir, "archive_lines"), output_dir
    )
    return spark.read.parquet(f"{output_dir}/pickups")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log lines and topic payloads intact, with reasons, for repair and replay."""
    output_dir = new_workspace_path(spark)
    tables = (
        read_table(spark, data_dir, name) for name in ("log_lines", "topic_records")
    )
    logs.collect_rejected_lines(*tables, output_dir)
    return spark.read.parquet(f"{output_dir}/quarantine")


def repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the quarantined messages that can be repaired without imputing any value."""
    return repair_lines(rejected_lines(spark, data_dir))


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw log lines to a two-shard topic, keeping each ride in order on one shard."""
    lines = prepare_raw_lines(read_table(spark, data_dir, "log_lines"))
    records = publish_to_folder(
        lines, new_workspace_path(spark), commits=2, source="log_lines"
    )
    return records.select("line_id", "payload", "shard", "shard_offset")


def ride_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert one row per ride, tolerating late and duplicate messages."""
    table = RideTable(spark, new_workspace_path(spark))
    return inputs.apply_loads(table, inputs.split_message_loads(spark, data_dir))


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored log by hour, deduplicate it, and report rows dropped and kept per hour."""
    return compact_archive(
        spark, _stage_hourly_archive(spark, data_dir), new_workspace_path(spark)
    )


def archive_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2013, 1, 7, 22, 30),
    end: datetime = datetime(2013, 1, 8, 9, 15),
) -> DataFrame:
    """Read a time range from the hourly archive, pruning the partitions outside it."""
    messages = scan_archive_range(
        spark, _stage_hourly_archive(spark, data_dir), start, end
    )
    return with_zone(messages).select(
        "seq", "ride_id", "ts", "zone", "wait_time", "msg_type"
    )
