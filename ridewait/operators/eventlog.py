"""Build a synthetic log of ride messages from a table of completed trips."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewait.functions.messages import (
    ASSUMED_MEAN_WAIT,
    PICKUP,
    REQUEST,
    UPDATE,
    imputed_wait,
    is_valid_wait,
    type_rank,
)
from ridewait.functions.text import format_timestamp, parse_timestamp
from ridewait.functions.times import shift_seconds
from ridewait.operators.parsing import filter_accepted, split_fields
from ridewait.primitives.ordered import number_rows
from ridewait.primitives.projection import with_columns_no_pushdown
from ridewait.schemas import LOG_FIELDS, NUMBER_FIELDS, PART_FIELDS

UPDATE_STEP = 2


def parse_trips(raw_trips: DataFrame) -> DataFrame:
    """Add ``pickup_ts`` to raw trips, and a rejection ``reason`` if the time or id is missing."""
    parsed = with_columns_no_pushdown(
        raw_trips, {"pickup_ts": parse_timestamp(F.col("pickup_datetime"))}
    )
    reason = F.when(F.isnull("pickup_ts"), "time").when(F.isnull("trip_id"), "id")
    return parsed.withColumn("reason", reason)


def project_trips(trips: DataFrame) -> DataFrame:
    """Select the trip id, pickup time, pickup location and wait time."""
    return trips.select(
        "trip_id",
        "pickup_ts",
        F.col("pickup_longitude").alias("longitude"),
        F.col("pickup_latitude").alias("latitude"),
        "wait_time",
    )


def impute_wait_times(trips: DataFrame, mean: float = ASSUMED_MEAN_WAIT) -> DataFrame:
    """Fill missing or invalid waits with deterministic exponential samples, flagged ``imputed``."""
    recorded_wait = F.when(is_valid_wait(F.col("wait_time")), F.col("wait_time"))
    return trips.withColumns(
        {
            "wait_time": F.coalesce(
                recorded_wait, imputed_wait(F.col("trip_id"), mean)
            ),
            "imputed": recorded_wait.isNull(),
        }
    )


def prepare_valid_trips(raw_trips: DataFrame) -> DataFrame:
    """Keep trips with a valid time and id, select the ride columns and impute wait times."""
    return impute_wait_times(project_trips(filter_accepted(parse_trips(raw_trips))))


def filter_day(raw_trips: DataFrame, day: date) -> DataFrame:
    """Keep trips whose unvalidated pickup time falls within ``day``, excluding both midnights.

    Timestamp strings sort chronologically, so the filter is pushed down to the scan and other days
    are never parsed.
    """
    raw_ts = F.col("pickup_datetime")
    return raw_trips.where((raw_ts > f"{day} 00:00:00") & (raw_ts <= f"{day} 23:59:59"))


def build_daily_rides(raw_trips: DataFrame, day: date) -> DataFrame:
    """Convert one day's valid trips to rides with sequential ids."""
    return assign_ride_ids(prepare_valid_trips(filter_day(raw_trips, day)))


def assign_ride_ids(trips: DataFrame) -> DataFrame:
    """Add ``request_ts`` and a zero-based ``ride_id`` in request time order."""
    with_request_ts = trips.withColumn(
        "request_ts", shift_seconds("pickup_ts", -F.col("wait_time"))
    )
    return number_rows(with_request_ts, ["request_ts", "trip_id"], "ride_id")


def build_request_messages(rides: DataFrame) -> DataFrame:
    """Build one request message per ride, with the total wait time as its ETA."""
    return rides.withColumnRenamed("request_ts", "ts").select(*PART_FIELDS)


def build_pickup_messages(rides: DataFrame) -> DataFrame:
    """Build one pickup message per ride, with the total wait time."""
    return rides.withColumnRenamed("pickup_ts", "ts").select(*PART_FIELDS)


def expand_eta_updates(requests: DataFrame, step: int = UPDATE_STEP) -> DataFrame:
    """Generate an update every ``step`` seconds after each request while the ETA is positive."""
    if step <= 0:
        raise ValueError(f"the update step must be positive, not {step}")
    wait = F.floor("wait_time").cast("int")
    elapsed = F.col("elapsed")
    return (
        requests.where(wait > step)
        .withColumn(
            "elapsed", F.explode(F.sequence(F.lit(step), wait - 1, F.lit(step)))
        )
        .withColumns({"ts": shift_seconds("ts", elapsed), "wait_time": wait - elapsed})
        .select(*PART_FIELDS)
    )


def with_message_type(messages: DataFrame, msg_type: str) -> DataFrame:
    """Add a constant ``msg_type`` column."""
    return messages.withColumn("msg_type", F.lit(msg_type))


def union_messages(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def sort_by_time(messages: DataFrame) -> DataFrame:
    """Sort messages of a single type by timestamp, then ride id."""
    return messages.orderBy("ts", "ride_id")


def assign_log_sequence(messages: DataFrame) -> DataFrame:
    """Sort messages into log order and assign a zero-based ``seq``.

    Within a second, requests sort first and pickups last, so a request precedes its pickup even
    when the wait is zero.
    """
    order = [
        "ts",
        type_rank(F.col("msg_type")),
        "ride_id",
        "wait_time",
        "longitude",
        "latitude",
    ]
    return number_rows(messages.select(*PART_FIELDS, "msg_type"), order, "seq").select(
        *LOG_FIELDS
    )


def message_log(rides: DataFrame, step: int = UPDATE_STEP) -> DataFrame:
    """Build the complete, ordered message log for rides with assigned ids."""
    requests = build_request_messages(rides)
    return assign_log_sequence(
        union_messages(
            with_message_type(requests, REQUEST),
            with_message_type(expand_eta_updates(requests, step), UPDATE),
            with_message_type(build_pickup_messages(rides), PICKUP),
        )
    )


def to_json_lines(messages: DataFrame) -> DataFrame:
    """Serialize accepted five-field lines to JSON, omitting the ride id and keeping raw numbers."""
    fields = F.col("fields")
    payload = F.struct(
        format_timestamp(F.col("ts"), separator=":").alias("timestamp"),
        *(fields[PART_FIELDS.index(name)].alias(name) for name in NUMBER_FIELDS),
    )
    with_fields = messages.withColumn("fields", split_fields("line", len(PART_FIELDS)))
    return with_fields.select(F.to_json(payload).alias("line"))
