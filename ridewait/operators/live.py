"""Live statistics for open rides, historical snapshots, and comparison with the typical day."""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.messages import PICKUP, WAIT_TOLERANCE, is_type, verdict
from ridewait.functions.times import MINUTE, floor_div
from ridewait.operators.profile import P90, approx_eta_aggs
from ridewait.operators.rides import filter_in_grid, ride_state_aggs, sets_zone
from ridewait.primitives import quantiles
from ridewait.primitives.ordered import (
    last_before,
    with_running_aggregates,
    with_slices,
)
from ridewait.primitives.quantiles import compute_group_stats
from ridewait.primitives.spans import explode_interval_bounds
from ridewait.session import materialize_for_reuse, task_count

# Sentinel for "no zone", used where null means "this row does not update the zone".
_NO_ZONE = -1
_PERIODS_PER_SLICE = 1_024


def live_zone_stats(
    rides: DataFrame,
    keys: Sequence[str] = (),
    weight: str | None = None,
    most_etas: float = inf,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the count, mean and exact p90 of ``eta`` for each zone with open rides."""
    return compute_group_stats(
        filter_in_grid(rides),
        [*keys, "zone"],
        "eta",
        count="ride_count",
        mean="avg_eta",
        percentiles={"p90_eta": P90},
        sums=sums,
        weight=weight,
        most_values=most_etas,
    )


def approx_zone_stats(rides: DataFrame) -> DataFrame:
    """Compute the :func:`live_zone_stats` metrics in a single pass, with an approximate p90."""
    return filter_in_grid(rides).groupBy("zone").agg(*approx_eta_aggs(F.col("eta")))


def etas_by_zone(rides: DataFrame) -> DataFrame:
    """Count open rides by zone and whole ETA minutes, with the cumulative share in each zone."""
    minutes = F.floor(F.col("eta") / MINUTE).cast("int").alias("eta_minutes")
    counts = (
        filter_in_grid(rides)
        .groupBy("zone", minutes)
        .agg(F.count("*").alias("ride_count"))
    )
    zone_window = Window.partitionBy("zone")
    ride_total = F.sum("ride_count")
    share_due = ride_total.over(zone_window.orderBy("eta_minutes")) / ride_total.over(
        zone_window
    )
    return counts.withColumn("share_due", share_due)


def profile_at_clock(profile: DataFrame, bucket: int) -> DataFrame:
    """Filter the typical-day profile to one time bucket, giving at most one row per zone."""
    return profile.where(F.col("time_bucket") == bucket).drop("time_bucket")


def compare_to_typical(
    live: DataFrame, profile: DataFrame, bucket: int, tolerance: float = WAIT_TOLERANCE
) -> DataFrame:
    """Join live zone statistics to the profile at ``bucket`` and classify the mean ETA difference.

    The typical-day profile excludes each ride's last partial minute and the live view does not, so
    equal service looks slightly better live. Use ``tolerance`` (seconds) to allow for this bias.
    """

    def prefix_metrics(stats: DataFrame, prefix: str) -> DataFrame:
        return stats.select(
            "zone",
            F.col("ride_count").alias(f"{prefix}_count"),
            F.col("avg_eta").alias(f"{prefix}_avg_eta"),
            F.col("p90_eta").alias(f"{prefix}_p90_eta"),
        )

    typical = F.broadcast(prefix_metrics(profile_at_clock(profile, bucket), "typical"))
    joined = prefix_metrics(live, "live").join(typical, "zone", "left")
    delta = F.col("live_avg_eta") - F.col("typical_avg_eta")
    return joined.select(
        "zone",
        F.lit(bucket).alias("time_bucket"),
        *joined.columns[1:],
        delta.alias("avg_delta"),
        verdict(delta, tolerance).alias("verdict"),
    )


def detect_state_changes(messages: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return messages that open, move or close a ride, with ``change_type``, old and new zone."""
    is_pickup = is_type(PICKUP)
    previous_state = {
        "was_open": last_before(~is_pickup),
        "old_zone": last_before(F.when(is_pickup, _NO_ZONE).otherwise(F.col("zone"))),
    }
    transitions = (
        with_running_aggregates(
            with_slices(messages, order), ["ride_id"], order, previous_state
        )
        .withColumn("old_zone", F.nullif("old_zone", F.lit(_NO_ZONE)))
        .withColumn("new_zone", F.when(~is_pickup, F.coalesce("zone", "old_zone")))
    )
    was_open = F.col("was_open").eqNullSafe(True)
    change_type = (
        F.when(is_pickup, F.when(was_open, "closed"))
        .when(~was_open, "opened")
        .when(~F.equal_null("old_zone", "new_zone"), "moved")
    )
    return transitions.withColumn("change_type", change_type).where(
        F.isnotnull("change_type")
    )


def open_spans(messages: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the time spans during which each ride was open with a constant zone and ETA.

    ``period`` must be non-decreasing in ``order``. A span covers the end of each period from
    ``since`` (inclusive) to ``until`` (exclusive, null if ongoing). Rides are first aggregated to
    one row per period, so the number of periods bounds the rows a task sorts for one ride.
    """
    by_period = messages.groupBy("ride_id", "period").agg(
        *ride_state_aggs(order), F.bool_or(sets_zone()).alias("sets_zone")
    )
    ride_window = Window.partitionBy("ride_id").orderBy("period")
    zone_update = F.when(F.col("sets_zone"), F.coalesce("zone", F.lit(_NO_ZONE)))
    spans = by_period.select(
        "ride_id",
        F.last(zone_update, ignorenulls=True).over(ride_window).alias("zone"),
        "eta",
        F.col("period").alias("since"),
        F.lead("period").over(ride_window).alias("until"),
    )
    return spans.where(F.col("zone") != _NO_ZONE)


def _index_periods(messages: DataFrame) -> DataFrame:
    """Return each period that has messages, with its index (``slot``) and predecessor (``prior``).

    The unpartitioned window runs over slices of periods, and a day of one-second periods has fewer
    than 100 slices.
    """
    slices = messages.groupBy(
        floor_div(F.col("period"), _PERIODS_PER_SLICE).alias("slice")
    ).agg(F.sort_array(F.collect_set("period")).alias("periods"))
    global_window = Window.orderBy("slice")
    size = F.size("periods")
    pos = F.col("place")
    boundary_cols = {
        "first_slot": F.sum(size).over(global_window) - size,
        "last_before": F.lag(F.array_max("periods")).over(global_window),
    }
    prev_period = F.coalesce(F.get("periods", pos - 1), "last_before")
    return (
        slices.withColumns(boundary_cols)
        .select("*", F.posexplode("periods").alias("place", "period"))
        .select(
            "period",
            (F.col("first_slot") + pos).alias("slot"),
            prev_period.alias("prior"),
        )
    )


def build_snapshots_before(
    messages: DataFrame, order: Sequence[str], last_period: int
) -> DataFrame:
    """Snapshot the live view at the end of each ``period`` with messages, except ``last_period``.

    Rides are counted by zone and ETA before being exploded across periods, so the cost of abandoned
    rides that stay open for days is bounded by their number of distinct ETAs.
    """
    periods = materialize_for_reuse(_index_periods(messages).select("period", "slot"))
    bounds = explode_interval_bounds(
        F.col("since"), F.coalesce("until", F.lit(last_period)), "period"
    )
    changes = (
        open_spans(messages, order)
        .select("zone", "eta", bounds)
        .groupBy("zone", "eta", "period")
        .agg(F.sum("change").alias("change"))
        .join(periods, "period")
    )
    sweep_window = Window.partitionBy("zone", "eta").orderBy("slot")
    running_counts = changes.select(
        "zone",
        "eta",
        "slot",
        F.lead("slot").over(sweep_window).alias("next_slot"),
        F.sum("change").over(sweep_window).alias("rides"),
    )
    # A few rows explode into many, so repartition to keep the input size from limiting parallelism.
    active = running_counts.where(F.col("rides") > 0).repartition(
        task_count(messages.sparkSession)
    )
    counts_by_slot = materialize_for_reuse(active).withColumn(
        "slot", F.explode(F.sequence("slot", F.col("next_slot") - 1))
    )
    return (
        live_zone_stats(counts_by_slot, ["slot"], weight="rides")
        .join(periods, "slot")
        .drop("slot")
    )


def compute_outgoing_zone_stats(
    messages: DataFrame, order: Sequence[str], last_period: int, most_etas: float = inf
) -> DataFrame:
    """Compute statistics for ride spans, grouped by zone and the final ``period`` of each span.

    ``last_period`` and the period before it count as final for all rides open at those times. A
    zone's row for ``last_period`` is therefore its live view, and its latest earlier row is its
    last non-empty snapshot. This takes a single pass over the spans, with no join back to them.
    """
    until, last = F.col("until"), F.lit(last_period)
    historical_end = F.when(F.col("since") < last, F.coalesce(until, last))
    end_periods = F.array_compact(
        F.array(historical_end, F.when(until.isNull(), last + 1))
    )
    outgoing = (
        open_spans(messages, order)
        .select("zone", "eta", F.explode(end_periods).alias("period"))
        .join(_index_periods(messages).select("period", "prior"), "period", "left")
        .withColumn(
            "period", F.when(F.col("period") > last, last).otherwise(F.col("prior"))
        )
    )
    if most_etas > quantiles.MAX_VALUES_IN_MEMORY:
        # Every ETA is a message's wait time, so cardinality can be estimated without the spans.
        estimates = messages.where(~is_type(PICKUP))
        most_etas = estimates.agg(F.approx_count_distinct("wait_time")).first()[0]
    if most_etas > quantiles.MAX_VALUES_IN_MEMORY:
        # High-cardinality percentiles scan their input twice.
        outgoing = materialize_for_reuse(outgoing)
    return live_zone_stats(outgoing, ["period"], most_etas=most_etas)
