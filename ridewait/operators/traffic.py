"""Message rates, row counts and table previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.messages import PICKUP, REQUEST, UPDATE, is_type
from ridewait.operators.parsing import MSG_TYPE_BY_KIND


def type_count_aggs() -> list[Column]:
    """Return aggregate expressions that count requests, updates and pickups."""
    aliases = {REQUEST: "request_count", UPDATE: "update_count", PICKUP: "pickup_count"}
    return [
        F.count_if(is_type(msg_type)).alias(name) for msg_type, name in aliases.items()
    ]


def timestamp_counts(messages: DataFrame) -> DataFrame:
    """Count messages per second, in total and by type. Seconds with no messages are omitted."""
    return messages.groupBy("ts").agg(
        F.count("*").alias("message_count"), *type_count_aggs()
    )


def timestamp_mode(messages: DataFrame) -> DataFrame:
    """Return the second with the most messages, including ties."""
    counts = timestamp_counts(messages).select("ts", "message_count")
    return counts.where(
        F.col("message_count") == counts.agg(F.max("message_count")).scalar()
    )


def busiest_seconds(messages: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top ``limit`` seconds by message count, breaking ties by earliest timestamp."""
    counts = timestamp_counts(messages).select("ts", "message_count")
    return preview_rows(counts, [F.desc("message_count"), "ts"], limit)


def preview_rows(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` rows, numbered by ``place``. Each task emits only its local top rows."""
    row_number = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(limit).select(row_number.alias("place"), "*")


def row_counts(parsed_trips: DataFrame, parsed_parts: DataFrame) -> DataFrame:
    """Count total and valid rows for trips and each kind of message file, including empty inputs."""

    def count_rows(input_name: str, condition: Column) -> Column:
        return F.struct(
            F.lit(input_name).alias("input_name"),
            F.count_if(condition).alias("row_count"),
            F.count_if(condition & F.isnull("reason")).alias("usable_count"),
        )

    trip_counts = parsed_trips.agg(
        F.array(count_rows("trips", F.lit(True))).alias("inputs")
    )
    part_counts = parsed_parts.agg(
        F.array(*(count_rows(kind, F.col("kind") == kind) for kind in MSG_TYPE_BY_KIND))
    )
    return trip_counts.union(part_counts).select(F.inline("inputs"))
