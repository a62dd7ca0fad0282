"""Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ridewait.schemas import MESSAGES_SCHEMA, TOPIC_RECORDS_SCHEMA

TABLE_SCHEMAS = {
    "ride_messages": MESSAGES_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "log_lines": "line_id bigint, file_name string, line string",
    "staged_lines": "line_id bigint, file_name string, kind string, line string",
    "archive_lines": "line_id bigint, folder string, line string",
    "taxi_trips": (
        "trip_id bigint, pickup_datetime string, dropoff_datetime string, passenger_count int, "
        "trip_distance double, pickup_longitude double, pickup_latitude double, "
        "dropoff_longitude double, dropoff_latitude double, wait_time int"
    ),
    "grid_settings": (
        "grid_id bigint, grid_name string, min_lng double, max_lng double, min_lat double, "
        "max_lat double, num_cols int, num_rows int, period_seconds int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
