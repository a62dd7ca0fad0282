"""Queue length metrics over time. ``rides`` must be served rides with a non-null zone.

A ride waits over the half-open interval [``start_ts``, ``pickup_ts``). Overlaps are computed by
counting starts and pickups per second, which avoids a self-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    epoch_seconds,
    floor_div,
    period_start,
)
from ridewait.primitives.ordered import (
    SLICE_COL,
    last_before,
    sum_before,
    with_running_aggregates,
)
from ridewait.primitives.skew import salted_join
from ridewait.primitives.spans import explode_interval_bounds
from ridewait.session import materialize


def _with_epoch_seconds(rides: DataFrame) -> DataFrame:
    return rides.withColumns(
        {"start": epoch_seconds("start_ts"), "end": epoch_seconds("pickup_ts")}
    )


def waiting_timeline(rides: DataFrame) -> DataFrame:
    """Compute the waiting rider count and wait statistics per zone at each minute boundary."""
    first_minute = floor_div(F.col("start") + (MINUTE - 1), MINUTE)
    last_minute = floor_div(F.col("end") - 1, MINUTE)
    ride_minutes = (
        _with_epoch_seconds(rides)
        .where(first_minute <= last_minute)
        .withColumn("minute", F.explode(F.sequence(first_minute, last_minute)))
    )
    snapshot_time = F.col("minute") * MINUTE
    # Values are whole seconds up to one day, which bounds the exact percentile's memory use.
    remaining = F.col("end") - snapshot_time
    return ride_minutes.groupBy(
        period_start(F.col("minute"), MINUTE).alias("minute_start"), "zone"
    ).agg(
        F.count("*").alias("ride_count"),
        F.avg(remaining).alias("avg_remaining"),
        F.percentile(remaining, 0.9).alias("p90_remaining"),
        F.max(snapshot_time - F.col("start")).cast("int").alias("longest_so_far"),
    )


def peak_waiting(rides: DataFrame) -> DataFrame:
    """Compute each zone's peak queue length, when it first occurred, and the time spent waiting.

    Waits are split at hour boundaries, so each zone-hour starts from an empty queue and is an
    independent window partition of at most 3601 rows.
    """
    start = F.col("start")
    end = F.col("end")
    hour_start = F.col("hour") * HOUR
    clipped_bounds = F.greatest(start, hour_start), F.least(end, hour_start + HOUR)
    deltas = (
        _with_epoch_seconds(rides)
        .where(end > start)
        .withColumn(
            "hour",
            F.explode(F.sequence(floor_div(start, HOUR), floor_div(end - 1, HOUR))),
        )
        .select("zone", "hour", explode_interval_bounds(*clipped_bounds, "second"))
        .groupBy("zone", "hour", "second")
        .agg(F.sum("change").alias("change"))
    )
    zone_hour_window = Window.partitionBy("zone", "hour").orderBy("second")
    queue_lengths = deltas.withColumns(
        {
            "waiting": F.sum("change").over(zone_hour_window),
            "seconds": F.lead("second").over(zone_hour_window) - F.col("second"),
        }
    ).where(F.col("waiting") > 0)
    first_peak = F.min_by("second", F.struct(-F.col("waiting"), "second"))
    return queue_lengths.groupBy("zone").agg(
        F.max("waiting").alias("peak_count"),
        period_start(first_peak, SECOND).alias("peak_at"),
        F.sum("seconds").alias("busy_seconds"),
        F.sum(F.col("seconds") * F.col("waiting")).alias("rider_seconds"),
    )


def queue_at_request(rides: DataFrame) -> DataFrame:
    """Return the queue length and last completed wait in each ride's zone as of its start time."""
    rides = _with_epoch_seconds(
        materialize(
            rides.select("ride_id", "zone", "start_ts", "pickup_ts", "wait_time")
        )
    )
    is_pickup = F.col("change") < 0
    has_positive_wait = F.col("end") > F.col("start")
    deltas = (
        rides.select(
            "*", explode_interval_bounds(F.col("start"), F.col("end"), "second")
        )
        .groupBy("zone", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(is_pickup & has_positive_wait).alias("leaving"),
            F.max_by("wait_time", F.when(is_pickup, F.col("ride_id"))).alias(
                "completed"
            ),
        )
        .withColumn(SLICE_COL, floor_div(F.col("second"), HOUR))
    )
    running_aggs = {
        "waiting": sum_before(F.col("change")),
        "last_wait": last_before(F.col("completed")),
        "last_pickup": last_before(F.when(F.isnotnull("completed"), F.col("second"))),
    }
    queue_states = with_running_aggregates(
        materialize(deltas), ["zone"], ["second"], running_aggs
    )
    join_key = F.struct("zone", F.col("start").alias("second"))
    keyed_states = queue_states.withColumn("moment", F.struct("zone", "second")).drop(
        "zone"
    )
    joined = salted_join(
        rides.withColumn("moment", join_key), keyed_states, "moment", row_id="ride_id"
    )
    return joined.select(
        "ride_id",
        "zone",
        "start_ts",
        "wait_time",
        (F.col("waiting") - F.col("leaving")).alias("riders_ahead"),
        "last_wait",
        period_start(F.col("last_pickup"), SECOND).alias("last_pickup_ts"),
    )
