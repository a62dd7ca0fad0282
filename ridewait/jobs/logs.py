"""Generate, convert and load message files.

Each job atomically writes a new ``output`` folder. Its ``quarantine`` subfolder is a Parquet table
of the rejected input, with a ``reason`` for each row.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.grid import grid_zone
from ridewait.functions.messages import decode_message_type
from ridewait.functions.text import format_timestamp
from ridewait.functions.times import time_bucket
from ridewait.operators import eventlog
from ridewait.operators.eventlog import UPDATE_STEP
from ridewait.operators.parsing import (
    filter_accepted,
    parse_json_lines,
    parse_log_lines,
    parse_part_lines,
    select_rejected,
    get_rejected_json_lines,
    get_rejected_log_lines,
    nullify_accepted_lines,
    with_zone,
)
from ridewait.schemas import PART_FIELDS
from ridewait.session import cached, run_together, task_count
from ridewait.sources.files import (
    scan_lines,
    write_lines,
    write_message_log,
    write_message_parts,
)
from ridewait.sources.folders import atomic_output


class RejectedLineError(ValueError):
    """Raised when a strict load finds a line that is neither a valid message nor a header."""


def scan_part_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read lines from five-field files, given a path per ``kind``: request, eta or pickup."""
    dfs = (
        scan_lines(spark, path).withColumn("kind", F.lit(kind))
        for kind, path in paths.items()
    )
    return reduce(DataFrame.union, dfs)


def _quarantine_trips(rows: DataFrame, folder: str) -> None:
    select_rejected(eventlog.parse_trips(rows), rows.columns).write.parquet(
        f"{folder}/quarantine"
    )


def _quarantine_parts(parsed: DataFrame, folder: str) -> None:
    select_rejected(parsed, ["kind", "line"]).write.parquet(f"{folder}/quarantine")


def load_trips(trip_rows: DataFrame, output: str) -> None:
    """Write valid trips to the narrow typed table ``trips``, imputing missing wait times."""
    with atomic_output(trip_rows.sparkSession, output) as folder:
        run_together(
            trip_rows.sparkSession,
            lambda: _quarantine_trips(trip_rows, folder),
            lambda: eventlog.prepare_valid_trips(trip_rows).write.parquet(
                f"{folder}/trips"
            ),
        )


def write_requests_and_pickups(trip_rows: DataFrame, day: date, output: str) -> None:
    """Assign ride IDs to one day's trips; write time-ordered ``request`` and ``pickup`` files."""
    with atomic_output(trip_rows.sparkSession, output) as folder:
        rides = eventlog.build_daily_rides(trip_rows, day)
        # Assigning IDs already sorted the rides by request time.
        requests = eventlog.build_request_messages(rides)
        pickups = eventlog.sort_by_time(eventlog.build_pickup_messages(rides))
        run_together(
            trip_rows.sparkSession,
            lambda: _quarantine_trips(trip_rows, folder),
            lambda: write_message_parts(requests, f"{folder}/request"),
            lambda: write_message_parts(pickups, f"{folder}/pickup"),
        )


def write_eta_updates(
    request_lines: DataFrame, output: str, step: int = UPDATE_STEP
) -> None:
    """Expand each request into a countdown of ETA updates and write the ``eta`` files."""
    spark = request_lines.sparkSession
    parsed = parse_part_lines(request_lines)
    # Each request fans out to hundreds of updates; repartition so input splits don't cap parallelism.
    requests = (
        filter_accepted(parsed).select(*PART_FIELDS).repartition(task_count(spark))
    )
    updates = eventlog.expand_eta_updates(requests, step)
    with atomic_output(spark, output) as folder:
        run_together(
            spark,
            lambda: _quarantine_parts(parsed, folder),
            lambda: write_message_parts(updates, f"{folder}/eta"),
        )


def merge_message_files(part_lines: DataFrame, output: str) -> None:
    """Merge request, update and pickup lines into one ordered ``log`` with sequence numbers.

    Parsed lines are cached so the quarantine write, the sort and its sampling pass share one scan.
    """
    parsed = nullify_accepted_lines(parse_part_lines(part_lines))
    with atomic_output(part_lines.sparkSession, output) as folder, cached(parsed):
        _quarantine_parts(parsed, folder)
        write_message_log(
            eventlog.assign_log_sequence(filter_accepted(parsed)), f"{folder}/log"
        )


def build_message_log(
    trip_rows: DataFrame, day: date, output: str, step: int = UPDATE_STEP
) -> DataFrame:
    """Write one day's complete ``log`` directly from the trips and return its messages.

    The input is filtered to ``day``, so only that day's invalid rows are quarantined. It is cached
    so the quarantine write, the sort that assigns ride IDs and its sampling pass share one scan.
    """
    day_rows = eventlog.filter_day(trip_rows, day)
    with atomic_output(trip_rows.sparkSession, output) as folder, cached(day_rows):
        log = eventlog.message_log(eventlog.build_daily_rides(day_rows, day), step)
        run_together(
            trip_rows.sparkSession,
            lambda: _quarantine_trips(day_rows, folder),
            lambda: write_message_log(log, f"{folder}/log"),
        )
    return log


def export_json_lines(part_lines: DataFrame, output: str) -> None:
    """Convert five-field lines to ``json`` lines."""
    parsed = parse_part_lines(part_lines)
    with atomic_output(part_lines.sparkSession, output) as folder:
        run_together(
            part_lines.sparkSession,
            lambda: _quarantine_parts(parsed, folder),
            lambda: write_lines(
                eventlog.to_json_lines(filter_accepted(parsed)), f"{folder}/json"
            ),
        )


def load_message_log(lines: DataFrame, output: str, strict: bool = False) -> None:
    """Parse log lines into the typed table ``messages``, preserving any extra input columns.

    With ``strict``, a rejected line raises :class:`RejectedLineError` and nothing is written.
    """
    rejected = get_rejected_log_lines(lines)
    if strict and (bad_row := rejected.first()):
        raise RejectedLineError(
            f"line rejected for its {bad_row.reason}: {bad_row.line!r}"
        )
    messages = filter_accepted(parse_log_lines(lines)).withColumns(
        {
            "message_type": decode_message_type(F.col("msg_type")),
            "zone": grid_zone(),
            "time_bucket": time_bucket("ts"),
        }
    )
    with atomic_output(lines.sparkSession, output) as folder:
        run_together(
            lines.sparkSession,
            lambda: rejected.write.parquet(f"{folder}/quarantine"),
            lambda: messages.drop("line", "msg_type").write.parquet(
                f"{folder}/messages"
            ),
        )


def load_json_archive(lines: DataFrame, output: str) -> None:
    """Parse the lines of an hourly JSON archive into the typed table ``pickups``.

    ``misfiled`` flags rows whose ``folder`` does not match their event hour. Readers that prune by
    folder would miss these rows.
    """
    event_hour = F.substring(format_timestamp(F.col("ts")), 1, len("yyyy-MM-dd HH"))
    is_misfiled = F.col("folder") != F.translate(event_hour, "- ", "//")
    pickups = with_zone(filter_accepted(parse_json_lines(lines))).withColumn(
        "misfiled", is_misfiled
    )
    with atomic_output(lines.sparkSession, output) as folder:
        get_rejected_json_lines(lines).write.parquet(f"{folder}/quarantine")
        pickups.drop("folder", "line").write.parquet(f"{folder}/pickups")


def collect_rejected_lines(
    log_lines: DataFrame, records: DataFrame, output: str
) -> None:
    """Write the raw text of rejected log lines and topic payloads to one ``quarantine`` table."""

    def get_rejected_rows(
        df: DataFrame, source: str, id_col: str, text_col: str
    ) -> DataFrame:
        return get_rejected_log_lines(df, text_col).select(
            F.lit(source).alias("source_table"),
            F.col(id_col).alias("row_id"),
            "reason",
            F.col(text_col).alias("raw_line"),
        )

    rejected_lines = get_rejected_rows(log_lines, "log_lines", "line_id", "line")
    rejected_records = get_rejected_rows(
        records, "topic_records", "record_no", "payload"
    )
    with atomic_output(log_lines.sparkSession, output) as folder:
        rejected_lines.union(rejected_records).write.parquet(f"{folder}/quarantine")
