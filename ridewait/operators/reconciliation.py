"""Reconcile the live view at each past minute against ground truth from later pickups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid
from ridewait.functions.times import (
    MINUTE,
    epoch_micros,
    epoch_seconds,
    floor_div,
    period_index,
    period_start,
)
from ridewait.operators.live import open_spans
from ridewait.operators.rides import filter_in_grid, filter_pickups
from ridewait.primitives.spans import explode_interval_bounds
from ridewait.sources.scratch import stored

# Metrics a ride contributes to its zone during an interval. ETAs are decimals so deltas cancel exactly.
_METRIC_TYPES = {
    "shown": "bigint",
    "etas": "decimal(20, 14)",
    "unresolved": "bigint",
    "ghost": "bigint",
    "confirmed": "bigint",
    "waiting": "bigint",
    "pickup_seconds": "decimal(20, 0)",
}
_UNBOUNDED_END = 2**62


def reconcile_live_view(messages: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compare shown and actual waiting riders per zone for each minute in which a message arrived.

    Each minute is evaluated at its end. A ride's first pickup defines its actual wait interval and
    zone. The ride is *missed* if it is not shown there during that interval, a *ghost* if it is
    shown after that pickup, and *unresolved* if it is shown but never picked up.

    Each state holds over an interval of minutes, which emits a positive delta at its start and a
    negative one at its end. A running sum per zone gives the totals without exploding rides by minute.
    """
    messages = stored(
        messages.select(
            epoch_micros("arrived_at").alias("arrival"),
            period_index("arrived_at", MINUTE).alias("period"),
            *("record_no", "ride_id", "ts", "zone", "wait_time", "msg_type"),
        )
    )
    sign = F.col("change").cast("tinyint")
    deltas = (
        _build_metric_intervals(messages)
        .select("*", explode_interval_bounds(F.col("since"), F.col("until"), "period"))
        .groupBy("zone", "period")
        .agg(*(F.sum(F.col(name) * sign).alias(name) for name in _METRIC_TYPES))
    )
    zone = F.explode(F.sequence(F.lit(0), F.lit(grid.zone_count - 1))).alias("zone")
    zone_minute_spine = (
        messages.select("period")
        .distinct()
        .select("*", zone, F.lit(True).alias("is_judged"))
    )
    zone_window = Window.partitionBy("zone").orderBy("period")
    running_totals = (
        deltas.unionByName(zone_minute_spine, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(zone_window) for name in _METRIC_TYPES})
        .where(F.col("is_judged") & (F.col("shown") + F.col("waiting") > 0))
    )

    shown_count = F.col("shown")
    true_count = F.col("waiting")
    remaining_seconds = (
        F.col("pickup_seconds") - true_count * (F.col("period") + 1) * MINUTE
    )
    return running_totals.select(
        period_start(F.col("period"), MINUTE).alias("minute_start"),
        "zone",
        shown_count.alias("shown_count"),
        true_count.alias("true_count"),
        (true_count - F.col("confirmed")).alias("missed_count"),
        F.col("ghost").alias("ghost_count"),
        F.col("unresolved").alias("unresolved_count"),
        F.try_divide(F.col("etas").cast("double"), shown_count).alias("shown_avg_eta"),
        F.try_divide(remaining_seconds.cast("double"), true_count).alias(
            "true_avg_eta"
        ),
    )


def _build_metric_intervals(messages: DataFrame) -> DataFrame:
    """Build minute intervals [``since``, ``until``), each with a zone and the ``_METRIC_TYPES`` columns."""
    first_pickup = F.min(F.struct("ts", "record_no", "zone", "wait_time")).alias(
        "first"
    )
    pickup_second = epoch_seconds("first.ts")
    pickups = (
        filter_pickups(messages)
        .groupBy("ride_id")
        .agg(first_pickup)
        .select(
            "ride_id",
            "first.zone",
            pickup_second.alias("second"),
            floor_div(pickup_second - F.floor("first.wait_time") - 1, MINUTE).alias(
                "called"
            ),
            floor_div(pickup_second - 1, MINUTE).alias("served"),
        )
    )
    wait_start = F.col("called")
    wait_end = F.col("served")
    shown_start = F.col("since")
    shown_end = F.coalesce("until", F.lit(_UNBOUNDED_END))
    is_served = wait_end.isNotNull()
    is_same_zone = F.col("zone") == F.col("true_zone")
    shown_intervals = F.array(
        _interval_struct(
            shown_start,
            shown_end,
            shown=F.lit(1),
            etas=F.col("eta"),
            unresolved=~is_served,
        ),
        F.when(
            is_served,
            _interval_struct(
                F.greatest(shown_start, wait_end), shown_end, ghost=F.lit(1)
            ),
        ),
        F.when(
            is_same_zone,
            _interval_struct(
                F.greatest(shown_start, wait_start),
                F.least(shown_end, wait_end),
                confirmed=F.lit(1),
            ),
        ),
    )
    true_interval = _interval_struct(
        wait_start, wait_end, waiting=F.lit(1), pickup_seconds=F.col("second")
    )
    return (
        open_spans(messages, ["arrival", "record_no"])
        .join(pickups.withColumnRenamed("zone", "true_zone"), "ride_id", "left")
        .select("zone", F.inline(shown_intervals))
        .union(filter_in_grid(pickups).select("zone", F.inline(F.array(true_interval))))
        .where(F.col("since") < F.col("until"))
    )


def _interval_struct(start: Column, end: Column, **metrics: Column) -> Column:
    metric_cols = (
        metrics.get(name, F.lit(0)).cast(dtype).alias(name)
        for name, dtype in _METRIC_TYPES.items()
    )
    return F.struct(start.alias("since"), end.alias("until"), *metric_cols)
