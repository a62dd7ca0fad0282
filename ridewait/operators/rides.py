"""Aggregate messages into rides.

These operators are simple aggregations by ride. With partial aggregation, a stuck ride shuffles
only one row per task, regardless of how many updates it has.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.functions.messages import PICKUP, REQUEST, UPDATE, is_type
from ridewait.functions.times import (
    seconds_between,
    shift_seconds,
    timestamp_ntz_literal,
)
from ridewait.primitives.ordered import position
from ridewait.primitives.skew import deduplicate_with_minima

_FIRST_MESSAGE_STRUCT = "struct<ts timestamp_ntz, seq bigint, wait_time double>"
RIDE_SUMMARY_SCHEMA = (
    f"ride_id bigint, request {_FIRST_MESSAGE_STRUCT}, pickup {_FIRST_MESSAGE_STRUCT}, last_ts timestamp_ntz, "
    "last_placed struct<ts timestamp_ntz, seq bigint, zone int>"
)


def filter_pickups(messages: DataFrame) -> DataFrame:
    """Keep pickup messages, which report a ride's total wait."""
    return messages.where(is_type(PICKUP))


def filter_in_grid(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null zone."""
    return df.where(F.isnotnull("zone"))


def first_message_agg(msg_type: str, *fields: str) -> Column:
    """Return an aggregate struct of ``ts``, ``seq`` and ``fields`` for the first message of a type.

    Messages are compared by those columns, in that order.
    """
    return F.min(F.when(is_type(msg_type), F.struct("ts", "seq", *fields)))


def get_first_messages(messages: DataFrame, msg_type: str) -> DataFrame:
    """Return each ride's first message of ``msg_type``, ordered by ``ts``, then ``seq``."""
    first_message = first_message_agg(
        msg_type, "wait_time", "longitude", "latitude", "zone"
    )
    by_ride = (
        messages.where(is_type(msg_type))
        .groupBy("ride_id")
        .agg(first_message.alias("first"))
    )
    return by_ride.select("ride_id", "first.*").drop("seq")


def served_rides(messages: DataFrame) -> DataFrame:
    """Return one row per picked-up ride with its pickup location, zone, wait and wait start time."""
    pickups = get_first_messages(messages, PICKUP).withColumnRenamed("ts", "pickup_ts")
    return pickups.withColumn(
        "start_ts", shift_seconds("pickup_ts", -F.floor("wait_time"))
    )


def label_estimates(messages: DataFrame) -> DataFrame:
    """Label each served ride's deduplicated estimates up to pickup with the remaining ``actual_wait``."""
    projected = messages.select("ride_id", "seq", "ts", "wait_time", "msg_type")
    min_exprs = {"pickup_ts": F.when(is_type(PICKUP), F.col("ts"))}
    return (
        deduplicate_with_minima(
            projected.where(F.isnotnull("ride_id")), "ride_id", min_exprs
        )
        .where(is_type(REQUEST, UPDATE) & (F.col("ts") <= F.col("pickup_ts")))
        .withColumn("actual_wait", seconds_between("ts", "pickup_ts"))
    )


def sets_zone() -> Column:
    """Return whether a message updates its ride's zone: a pickup clears it, a non-null zone sets it."""
    return is_type(PICKUP) | F.isnotnull("zone")


def ride_state_aggs(order_cols: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for a ride's latest ``zone`` and ``eta``, both null if it is closed."""
    is_open = ~is_type(PICKUP)
    sort_key = position(order_cols)
    return [
        F.max_by(F.when(is_open, F.col("zone")), F.when(sets_zone(), sort_key)).alias(
            "zone"
        ),
        F.max_by(F.when(is_open, F.col("wait_time")), sort_key).alias("eta"),
    ]


def open_rides(
    messages: DataFrame, order_cols: Sequence[str], last: Sequence[str] = ()
) -> DataFrame:
    """Return ride_id, zone and eta for rides still open after ``messages``, ordered by ``order_cols``.

    A pickup closes a ride and clears its state. Any other message opens it, sets its eta, and sets
    its zone if non-null. Each column in ``last`` is taken from the latest message as ``last_<name>``.
    """
    last_value_aggs = (
        F.max_by(name, position(order_cols)).alias(f"last_{name}") for name in last
    )
    return (
        messages.groupBy("ride_id")
        .agg(*ride_state_aggs(order_cols), *last_value_aggs)
        .where(F.isnotnull("eta"))
    )


def open_rides_as_of(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rides in a stored log that were open at ``as_of``, with seconds since their last message."""
    rides = open_rides(
        messages.where(F.col("ts") <= timestamp_ntz_literal(as_of)),
        ["seq"],
        last=["ts"],
    )
    return rides.withColumn(
        "silent_seconds", seconds_between("last_ts", timestamp_ntz_literal(as_of))
    )


def summarise_rides(messages: DataFrame) -> DataFrame:
    """Aggregate messages into one ``RIDE_SUMMARY_SCHEMA`` row per ride."""
    message = F.struct("ts", "seq", "wait_time")
    message_summaries = messages.select(
        "ride_id",
        F.when(is_type(REQUEST), message).alias("request"),
        F.when(is_type(PICKUP), message).alias("pickup"),
        F.col("ts").alias("last_ts"),
        F.when(F.isnotnull("zone"), F.struct("ts", "seq", "zone")).alias("last_placed"),
    )
    return merge_summaries(message_summaries)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries by ride. Every field is a min or max, so duplicates do not affect the result."""
    min_aggs = (F.min(name).alias(name) for name in ("request", "pickup"))
    max_aggs = (F.max(name).alias(name) for name in ("last_ts", "last_placed"))
    return summaries.groupBy("ride_id").agg(*min_aggs, *max_aggs)


def flatten_ride_summaries(summaries: DataFrame) -> DataFrame:
    """Flatten ride summaries and add a ``status`` column."""
    return summaries.select(
        "ride_id",
        F.col("request.ts").alias("request_ts"),
        F.col("request.wait_time").alias("first_eta"),
        F.col("pickup.ts").alias("pickup_ts"),
        "pickup.wait_time",
        "last_ts",
        F.col("last_placed.zone").alias("last_zone"),
        F.when(F.isnull("pickup"), "waiting").otherwise("picked_up").alias("status"),
    )
