"""Data quality checks for trips, log files, ride messages and ETAs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.messages import PICKUP, REQUEST, UPDATE, is_type
from ridewait.functions.times import (
    HOUR,
    MINUTE,
    epoch_seconds,
    hour_of_day,
    period_index,
    seconds_between,
)
from ridewait.operators.eventlog import UPDATE_STEP
from ridewait.operators.parsing import HEADER, is_rejected
from ridewait.operators.rides import first_message_agg, label_estimates
from ridewait.operators.traffic import type_count_aggs
from ridewait.primitives.ordered import (
    SLICE_COL,
    last_before,
    max_before,
    with_running_aggregates,
    with_slices,
    with_slices_dedup_hot_keys,
)
from ridewait.primitives.quantiles import compute_group_stats
from ridewait.primitives.skew import deduplicate_with_minima, salted_join
from ridewait.session import materialize, task_count_for_rows

_TRIP_CONTENT_COLUMNS = (
    "pickup_ts",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return duplicate trips with their group's lowest id (``original_id``) and group size.

    The original itself is excluded. Wait time is not compared, since it is often recorded for only
    one of the duplicates.
    """
    keyed = trips.select("trip_id", F.struct(*_TRIP_CONTENT_COLUMNS).alias("content"))
    originals = keyed.groupBy("content").agg(
        F.min("trip_id").alias("original_id"), F.count("*").alias("copy_count")
    )
    duplicate_groups = originals.where(F.col("copy_count") > 1)
    return (
        salted_join(keyed, duplicate_groups, "content", row_id="trip_id")
        .where(F.col("trip_id") != F.col("original_id"))
        .select("trip_id", "original_id", "copy_count", "content.pickup_ts")
    )


def log_file_audit(parsed: DataFrame) -> DataFrame:
    """Count rejected, missing, duplicate and out-of-order log lines per ``file_name``."""
    is_message = F.isnull("reason")
    lines = materialize(
        parsed.select(
            "file_name",
            "line_id",
            "reason",
            *(F.when(is_message, F.col(name)).alias(name) for name in ("seq", "ts")),
        )
    )
    running_aggs = {"previous_ts": last_before(F.col("ts"))}
    lagged = with_running_aggregates(
        with_slices(lines, ["line_id"]), ["file_name"], ["line_id"], running_aggs
    )
    distinct_seqs = F.count_distinct("seq")
    return lagged.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("reason") == HEADER).alias("header_count"),
        F.count_if(is_rejected()).alias("rejected_count"),
        F.count_if(is_message).alias("message_count"),
        F.zeroifnull(F.max("seq") + 1 - distinct_seqs).alias("missing_count"),
        (F.count_if(is_message) - distinct_seqs).alias("repeated_count"),
        F.count_if(F.col("ts") < F.col("previous_ts")).alias("backward_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def ride_log_audit(messages: DataFrame) -> DataFrame:
    """Check that each ride has one request, then updates, then one pickup with the correct wait."""
    request = first_message_agg(REQUEST)
    pickup = first_message_agg(PICKUP, "wait_time")
    wait_gap = seconds_between(request["ts"], pickup["ts"]) - pickup["wait_time"]
    is_after_pickup = ~is_type(PICKUP) & (F.col("seq") > F.col("closing_seq"))

    def aggregate_by_ride(deduplicated: DataFrame) -> DataFrame:
        return deduplicated.groupBy("ride_id").agg(
            *type_count_aggs(),
            F.count_if(is_after_pickup).alias("after_pickup_count"),
            F.size(F.collect_set("zone")).alias("zone_count"),
            wait_gap.alias("wait_gap"),
        )

    # The timestamp and wait time are only needed for requests and pickups.
    time_cols = (
        F.when(~is_type(UPDATE), F.col(name)).alias(name)
        for name in ("ts", "wait_time")
    )
    projected = messages.select("ride_id", "seq", "msg_type", "zone", *time_cols)
    min_exprs = {"closing_seq": F.when(is_type(PICKUP), F.col("seq"))}
    rides = deduplicate_with_minima(
        projected, "ride_id", min_exprs, then=aggregate_by_ride
    )
    is_complete = (F.col("request_count") == 1) & (F.col("pickup_count") == 1)
    is_consistent = (F.col("after_pickup_count") == 0) & (F.col("wait_gap") == 0)
    return rides.withColumn("sound", is_complete & is_consistent)


def late_messages(messages: DataFrame, allowed_seconds: int = 120) -> DataFrame:
    """Return messages more than ``allowed_seconds`` behind the maximum preceding ``ts``."""
    sliced = with_slices_dedup_hot_keys(
        messages.select("seq", "ride_id", "ts"), ["seq"]
    )
    with_lateness = with_running_aggregates(
        sliced, [], ["seq"], {"clock_ts": max_before(F.col("ts"))}
    ).withColumns(
        {
            "behind_seconds": seconds_between("ts", "clock_ts"),
            "missed_hour": period_index("ts", HOUR) != period_index("clock_ts", HOUR),
        }
    )
    # Duplicates never advance the running maximum, so only the late messages need deduplicating.
    return with_lateness.where(F.col("behind_seconds") > allowed_seconds).distinct()


def update_gaps(messages: DataFrame, step: int = UPDATE_STEP) -> DataFrame:
    """Compute each ride's update gaps, missed updates, ETA increases and longest unchanged run.

    Estimates are aggregated per slice first. Transitions across slice boundaries are then derived
    from those aggregates, so a stuck ride (a hot key) is never sorted in a single task.
    """
    estimates = messages.where(is_type(REQUEST, UPDATE)).select(
        "ride_id", epoch_seconds("ts").alias("second"), "seq", "wait_time"
    )
    sliced = with_slices_dedup_hot_keys(estimates, ["second", "seq"])
    num_partitions = task_count_for_rows(messages.sparkSession, estimates.count())
    # Deduplication and the window functions share a single shuffle.
    slice_stats = _summarise_eta_changes(
        sliced.repartition(num_partitions, "ride_id", SLICE_COL).distinct(), step
    )

    ride_window = Window.partitionBy("ride_id").orderBy(SLICE_COL)
    offset = F.sum("size").over(ride_window) - F.col("size")
    with_boundaries = slice_stats.repartition(num_partitions, "ride_id").withColumns(
        {
            "gap": F.col("first_second") - F.lag("last_second").over(ride_window),
            "change": F.col("first_wait") - F.lag("last_wait").over(ride_window),
            "offset": offset,
        }
    )
    # A slice whose first ETA is unchanged extends the latest run started in an earlier slice.
    extends_run = F.col("change").eqNullSafe(0)
    run_start = F.when(
        (F.col("tail_from") > 1) | ~extends_run, F.col("offset") + F.col("tail_from")
    )
    prev_run_start = F.max(run_start).over(
        ride_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = with_boundaries.withColumn(
        "continued_freeze",
        F.when(extends_run, F.col("offset") + F.col("head_size") - prev_run_start),
    )

    step_count = F.sum("size") - 1
    rides = with_boundaries.groupBy("ride_id").agg(
        step_count.alias("step_count"),
        F.try_divide(F.max("last_second") - F.min("first_second"), step_count).alias(
            "avg_gap"
        ),
        F.max(F.greatest("max_gap", "gap")).alias("max_gap"),
        F.sum(F.col("missed_updates") + _count_missed_updates(step)).alias(
            "missed_updates"
        ),
        (F.sum("rise_count") + F.count_if(F.col("change") > 0)).alias("rise_count"),
        F.max(F.greatest("longest_freeze", "continued_freeze")).alias("longest_freeze"),
    )
    return rides.where(F.col("step_count") > 0)


def _count_missed_updates(step: int) -> Column:
    return F.greatest(F.ceil(F.col("gap") / step) - 1, F.lit(0))


def _summarise_eta_changes(estimates: DataFrame, step: int) -> DataFrame:
    """Aggregate ETA changes and boundary values per ride and slice.

    ``head_size`` is the length of the first run of equal ETAs, and ``tail_from`` is the row number
    at which the last run starts.
    """
    slice_window = Window.partitionBy("ride_id", SLICE_COL).orderBy("second", "seq")
    deltas = estimates.withColumns(
        {
            "gap": F.col("second") - F.lag("second").over(slice_window),
            "change": F.col("wait_time") - F.lag("wait_time").over(slice_window),
            "place": F.row_number().over(slice_window),
        }
    )
    run_start = F.max(F.when(~F.col("change").eqNullSafe(0), F.col("place"))).over(
        slice_window
    )
    return (
        deltas.withColumn("frozen_from", run_start)
        .groupBy("ride_id", SLICE_COL)
        .agg(
            F.count("*").alias("size"),
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.min_by("wait_time", "place").alias("first_wait"),
            F.max_by("wait_time", "place").alias("last_wait"),
            F.count_if(F.col("frozen_from") == 1).alias("head_size"),
            F.max("frozen_from").alias("tail_from"),
            F.max("gap").alias("max_gap"),
            F.sum(_count_missed_updates(step)).alias("missed_updates"),
            F.count_if(F.col("change") > 0).alias("rise_count"),
            F.max(F.col("place") - F.col("frozen_from")).alias("longest_freeze"),
        )
    )


def eta_accuracy(
    messages: DataFrame, max_minutes: int = 15, late_seconds: int = 60
) -> DataFrame:
    """Aggregate ETA errors by hour of day and ETA minutes. A positive error means a late car."""
    minutes = F.least(
        F.floor(F.col("wait_time") / MINUTE).cast("int"), F.lit(max_minutes)
    )
    error_counts = materialize(
        label_estimates(messages)
        .groupBy(
            hour_of_day("ts").alias("hour_of_day"),
            minutes.alias("eta_minutes"),
            (F.col("actual_wait") - F.col("wait_time")).alias("error"),
        )
        .count()
    )
    error, count = F.col("error"), F.col("count")
    error_stats = compute_group_stats(
        error_counts.withColumn("abs_error", F.abs(error)),
        ["hour_of_day", "eta_minutes"],
        "abs_error",
        weight="count",
        count="estimate_count",
        mean="avg_abs_error",
        percentiles={"p90_abs_error": 0.9},
        sums={
            "total_error": error * count,
            "late_count": F.when(error > late_seconds, count).otherwise(0),
        },
    )
    return error_stats.select(
        "hour_of_day",
        "eta_minutes",
        "estimate_count",
        (F.col("total_error") / F.col("estimate_count")).alias("avg_error"),
        "avg_abs_error",
        "p90_abs_error",
        "late_count",
    )
