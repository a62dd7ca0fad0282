"""Windowed aggregations: stream clock, health metrics and demand by zone."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid
from ridewait.functions.messages import PICKUP, REQUEST, is_type
from ridewait.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    SECOND,
    epoch_micros,
    epoch_seconds,
    floor_div,
    floor_time,
    period_start,
    time_bucket,
)
from ridewait.operators.parsing import is_rejected
from ridewait.operators.rides import filter_in_grid
from ridewait.primitives.spans import merge_intervals
from ridewait.session import cached
from ridewait.sources.stores import PartitionedTable
from ridewait.streaming.base import AppendOnlyJob, StreamJob, get_affected_partitions

LATE_DELIVERY_MS = 60_000
MAX_DEMAND_DELAY = 600

_BURSTS_SCHEMA = "zone int, day bigint, first bigint, last bigint, request_count bigint, total_wait double"


class _WindowedCounts(AppendOnlyJob):
    """Appends partial aggregates for each batch, which are merged on read.

    This needs no state or watermark, so a lagging shard is fully counted however late it is.
    """

    @abstractmethod
    def count(self, batch: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(self.count(batch), batch_id)


def _delay_micros() -> Column:
    return F.col("arrival") - epoch_micros("ts")


class StreamClock(_WindowedCounts):
    """Publishes the maximum time bucket, as a string, for each second in which messages arrived."""

    output = "time"
    schema = "tick timestamp_ntz, value string, max_ts timestamp_ntz"

    def prepare(self, parsed: DataFrame) -> DataFrame:
        return parsed.select(floor_time("arrived_at", SECOND).alias("tick"), "ts")

    def count(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("tick").agg(
            F.max(time_bucket("ts")).cast("string").alias("value"),
            F.max("ts").alias("max_ts"),
        )

    def result(self) -> DataFrame:
        max_bucket = F.max(F.col("value").cast("int")).alias("time_bucket")
        return (
            super()
            .result()
            .groupBy("tick")
            .agg(max_bucket, F.max("max_ts").alias("max_ts"))
        )


class DeliveryLag(_WindowedCounts):
    """Tracks volume, rejected records and delivery lag per shard and arrival minute."""

    message_types = None
    output = "lag"
    schema = (
        "shard int, minute_start timestamp_ntz, record_count bigint, rejected_count bigint, "
        "message_count bigint, total_lag_ms double, max_lag_ms bigint, late_count bigint"
    )

    def prepare(self, parsed: DataFrame) -> DataFrame:
        lag_ms = F.when(F.isnull("reason"), floor_div(_delay_micros(), 1_000)).alias(
            "lag_ms"
        )
        minute_start = floor_time("arrived_at", MINUTE).alias("minute_start")
        return parsed.select("shard", minute_start, "reason", lag_ms)

    def count(self, batch: DataFrame) -> DataFrame:
        lag_ms = F.col("lag_ms")
        return batch.groupBy("shard", "minute_start").agg(
            F.count("*").alias("record_count"),
            F.count_if(is_rejected()).alias("rejected_count"),
            F.count(lag_ms).alias("message_count"),
            F.sum(lag_ms.cast("double")).alias("total_lag_ms"),
            F.max(lag_ms).alias("max_lag_ms"),
            F.count_if(lag_ms > LATE_DELIVERY_MS).alias("late_count"),
        )

    def result(self) -> DataFrame:
        by_shard_minute = super().result().groupBy("shard", "minute_start")
        return by_shard_minute.agg(
            *_sum_aggs("record_count", "rejected_count"),
            F.try_divide(F.sum("total_lag_ms"), F.sum("message_count")).alias(
                "avg_lag_ms"
            ),
            F.max("max_lag_ms").alias("max_lag_ms"),
            *_sum_aggs("late_count"),
        )


class DemandWindows(_WindowedCounts):
    """Aggregates requests, pickups and completed waits per zone in 15-minute sliding windows.

    Windows slide every 5 minutes. Messages that arrive more than ``MAX_DEMAND_DELAY`` seconds after
    their event time are dropped.
    """

    message_types = (REQUEST, PICKUP)
    output = "demand"
    schema = (
        "window_start timestamp_ntz, zone int, request_count bigint, pickup_count bigint, "
        "total_wait double"
    )

    def prepare(self, parsed: DataFrame) -> DataFrame:
        is_on_time = _delay_micros() <= MAX_DEMAND_DELAY * MICROS_PER_SECOND
        return filter_in_grid(super().prepare(parsed)).where(is_on_time)

    def count(self, batch: DataFrame) -> DataFrame:
        windows = batch.groupBy(F.window("ts", "15 minutes", "5 minutes"), "zone").agg(
            F.count_if(is_type(REQUEST)).alias("request_count"),
            F.count_if(is_type(PICKUP)).alias("pickup_count"),
            F.sum(F.when(is_type(PICKUP), F.col("wait_time"))).alias("total_wait"),
        )
        return windows.withColumn("window_start", F.col("window.start"))

    def result(self) -> DataFrame:
        by_window_zone = super().result().groupBy("window_start", "zone")
        return by_window_zone.agg(
            *_sum_aggs("request_count", "pickup_count"),
            F.try_divide(F.sum("total_wait"), F.sum("pickup_count")).alias("avg_wait"),
        )


class RequestBursts(StreamJob):
    """Sessionizes each zone's requests into bursts with no gap over ``max_pause`` seconds.

    A session window would send all of a zone's requests to one task and drop late events. Instead,
    requests are pre-aggregated into time buckets too short to contain such a gap, then merged with
    the stored bursts, so an arbitrarily late request can still merge two bursts. Bursts are
    partitioned by day and a batch rewrites only the affected partitions. Bursts that span midnight
    are merged on read.
    """

    message_types = (REQUEST,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        max_pause: int = 120,
    ) -> None:
        super().__init__(spark, folder, grid)
        self._max_pause = max_pause
        self._bursts = PartitionedTable(spark, f"{folder}/bursts", _BURSTS_SCHEMA)

    def prepare(self, parsed: DataFrame) -> DataFrame:
        second = epoch_seconds("ts")
        time_cols = second.alias("second"), floor_div(second, DAY).alias("day")
        return filter_in_grid(parsed).select("zone", *time_cols, "wait_time")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        bucket = floor_div(F.col("second"), self._max_pause + 1).alias("stretch")
        intervals = batch.groupBy("zone", "day", bucket).agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("request_count"),
            F.sum("wait_time").alias("total_wait"),
        )
        with cached(batch):
            stored = self._bursts.read_before(
                batch_id, get_affected_partitions(batch, F.col("day"))
            )
            bursts = self._united(stored.unionByName(intervals.drop("stretch")), "day")
            self._bursts.rewrite(batch_id, bursts.withColumn("part", F.col("day")))

    def _united(self, intervals: DataFrame, *extra_keys: str) -> DataFrame:
        totals = _sum_aggs("request_count", "total_wait")
        return merge_intervals(
            intervals, ["zone", *extra_keys], self._max_pause, *totals
        )

    def result(self) -> DataFrame:
        return self._united(self._bursts.read()).select(
            "zone",
            *(
                period_start(F.col(name), SECOND).alias(f"{name}_ts")
                for name in ("first", "last")
            ),
            "request_count",
            (F.col("total_wait") / F.col("request_count")).alias("avg_promised_wait"),
        )


def _sum_aggs(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]
