"""Readers and writers for trip CSV, five-field message files, seven-field logs and JSON lines.

Message files are read as plain lines and validated by :mod:`ridewait.operators.parsing`, since a
CSV reader would unquote, pad or skip malformed lines that have to be reported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.text import format_timestamp, format_wait
from ridewait.primitives.ordered import number_rows
from ridewait.schemas import (
    JSON_LINE_SCHEMA,
    LOG_FIELDS,
    MESSAGE_PART_SCHEMA,
    MESSAGES_SCHEMA,
    PART_FIELDS,
)

# Header line of a log file. The first column, the sequence number, is unnamed.
LOG_HEADER = ",ride_id,timestamp,longitude,latitude,wait_time,msg_type"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory recursively, into a ``line`` column split only on LF."""
    return spark.read.schema("line string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`scan_lines`, but add a sequential ``line_id`` across files in path order."""
    sort_cols = {
        "file": F.col("_metadata.file_path"),
        "split": F.col("_metadata.file_block_start"),
        "place": F.monotonically_increasing_id(),
    }
    lines = scan_lines(spark, path).withColumns(sort_cols)
    return number_rows(lines, list(sort_cols), "line_id").select("line_id", "line")


def write_lines(lines: DataFrame, path: str, *partition_cols: str) -> None:
    """Write each row's ``line`` as one line of text, partitioned by ``partition_cols``.

    Text files cannot represent nulls or embedded LFs. These are written as an empty line and a CR
    respectively, which all parsers in this package treat the same as the original values.
    """
    line = F.coalesce(F.replace("line", F.lit("\n"), F.lit("\r")), F.lit(""))
    lines.select(line, *partition_cols).write.partitionBy(*partition_cols).text(path)


def scan_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the pickup columns of trip CSV files by header name, without parsing other columns.

    Unparseable values become null, and wait times are floored to whole seconds. The ``wait_time``
    and ``trip_id`` columns are optional. ``trip_id`` defaults to a hash of the pickup time and
    location, so it is independent of other rows and of how the files are split.
    """
    df = spark.read.csv(path, header=True, enforceSchema=False, escape='"')
    pickup_hash = F.xxhash64("pickup_datetime", "pickup_longitude", "pickup_latitude")
    defaults = {
        "trip_id": F.shiftrightunsigned(pickup_hash, 1),
        "wait_time": F.lit(None),
    }
    df = df.withColumns(
        {name: defaults[name] for name in defaults.keys() - set(df.columns)}
    )
    wait = F.col("wait_time").try_cast("double")
    return df.select(
        F.col("trip_id").try_cast("bigint"),
        "pickup_datetime",
        F.col("pickup_longitude").try_cast("double"),
        F.col("pickup_latitude").try_cast("double"),
        F.when(~F.isnan(wait), F.floor(wait)).try_cast("int").alias("wait_time"),
    )


def write_trips_csv(trips: DataFrame, path: str) -> None:
    """Write trips as CSV with a header, escaping line breaks to keep each row on one line."""
    string_cols = (name for name, dtype in trips.dtypes if dtype == "string")
    escaped_cols = {
        name: F.regexp_replace(name, r"[\r\n]", r"\\n") for name in string_cols
    }
    trips.withColumns(escaped_cols).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_message_parts(messages: DataFrame, path: str) -> None:
    """Write five-field message files without a header, preserving row order."""
    _format_message_fields(messages).select(*PART_FIELDS).write.csv(path)


def write_message_log(log_df: DataFrame, path: str) -> None:
    """Write seven-field log files with a header, preserving row order."""
    formatted_df = (
        _format_message_fields(log_df).select(*LOG_FIELDS).toDF(*LOG_HEADER.split(","))
    )
    formatted_df.write.csv(path, header=True, emptyValue="")


def with_log_line(log_df: DataFrame) -> DataFrame:
    """Return each message's ``seq``, ``ride_id`` and serialized log ``line``."""
    fields = F.array(*(F.col(name).cast("string") for name in LOG_FIELDS))
    line = F.array_join(fields, ",", null_replacement="")
    return _format_message_fields(log_df).select("seq", "ride_id", line.alias("line"))


def _format_message_fields(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {
            "ts": format_timestamp(F.col("ts")),
            "wait_time": format_wait(F.col("wait_time")),
        }
    )


def scan_message_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_message_parts`, failing on malformed lines."""
    return spark.read.csv(path, schema=MESSAGE_PART_SCHEMA, mode="FAILFAST")


def scan_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_message_log`, failing on malformed lines."""
    return spark.read.csv(path, schema=MESSAGES_SCHEMA, header=True, mode="FAILFAST")


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines as four string columns, failing on malformed lines."""
    return spark.read.json(path, schema=JSON_LINE_SCHEMA, mode="FAILFAST")
