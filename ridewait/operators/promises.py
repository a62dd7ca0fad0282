"""Promised versus actual waits: request-pickup matching, overdue alerts and slow-pickup detection."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.functions.messages import PICKUP, REQUEST, UPDATE, is_type
from ridewait.functions.times import (
    HOUR,
    epoch_seconds,
    floor_div,
    hour_of_day,
    seconds_between,
    shift_seconds,
)
from ridewait.primitives.ordered import (
    max_before,
    sum_before,
    with_running_aggregates,
    with_slices,
)
from ridewait.primitives.skew import salted_join
from ridewait.session import materialize_for_reuse

_PEER_GROUP_KEYS = ["zone", "hour_of_day"]
_WAITS_PER_PAGE = 256


def collect_ride_event_times(messages: DataFrame, max_wait: int = HOUR) -> DataFrame:
    """Collect the epoch seconds of ``requests`` and candidate ``pickups`` per ride and time bin.

    Each bin spans the maximum wait, and a pickup is assigned to both its own bin and the previous
    one. This bounds the set sizes regardless of how many messages a ride has.
    """
    second = epoch_seconds("ts")
    time_bin = floor_div(second, max_wait + 1)
    time_bins = F.when(is_type(PICKUP), F.array(time_bin, time_bin - 1)).when(
        is_type(REQUEST), F.array(time_bin)
    )
    return (
        messages.withColumn("stretch", F.explode(time_bins))
        .groupBy("ride_id", "stretch")
        .agg(
            F.collect_set(F.when(is_type(REQUEST), second)).alias("requests"),
            F.collect_set(F.when(is_type(PICKUP), second)).alias("pickups"),
        )
    )


def compute_shortest_waits(seconds: DataFrame, max_wait: int = HOUR) -> DataFrame:
    """Compute ``actual_wait`` until the next pickup for each request in :func:`collect_ride_event_times`."""
    requests = seconds.select(
        "ride_id", "pickups", F.explode("requests").alias("second")
    )
    waits = F.transform("pickups", lambda pickup: pickup - F.col("second"))
    min_wait = F.array_min(F.filter(waits, lambda wait: wait.between(0, max_wait)))
    matched = requests.select(
        _request_key(F.col("second")), min_wait.cast("int").alias("actual_wait")
    )
    return matched.dropna()


def join_actual_waits(requests: DataFrame, waits: DataFrame) -> DataFrame:
    """Left-join each request message to its minimum wait from :func:`compute_shortest_waits`."""
    min_waits = waits.groupBy("request").agg(F.min("actual_wait").alias("actual_wait"))
    keyed_requests = requests.select("*", _request_key(epoch_seconds("ts")))
    return salted_join(
        keyed_requests, min_waits, "request", row_id="record_no", how="left"
    ).select(
        F.col("record_no").alias("request_record_no"),
        "ride_id",
        F.col("ts").alias("request_ts"),
        "zone",
        F.col("wait_time").alias("promised_wait"),
        shift_seconds("ts", F.col("actual_wait")).alias("pickup_ts"),
        "actual_wait",
    )


def _request_key(second: Column) -> Column:
    return F.struct("ride_id", second.alias("second")).alias("request")


def aggregate_ride_promises(
    messages: DataFrame, previous_state: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Aggregate messages into one state row per ride.

    ``promise`` is the first request, ``closed`` is the sort key of the first pickup, and ``alerted``
    is whether an alert has been raised. ``previous_state`` holds these rows for earlier messages.
    """
    sort_key = F.struct(*order_cols).alias("place")
    events = messages.where(is_type(REQUEST, PICKUP)).select(
        "ride_id",
        F.when(is_type(REQUEST), F.struct(sort_key, "ts", "wait_time")).alias(
            "promise"
        ),
        F.when(is_type(PICKUP), sort_key).alias("closed"),
        F.lit(False).alias("alerted"),
    )
    min_aggs = (F.min(name).alias(name) for name in ("promise", "closed"))
    by_ride = previous_state.unionByName(events).groupBy("ride_id")
    return by_ride.agg(*min_aggs, F.bool_or("alerted").alias("alerted"))


def detect_overdue_alerts(
    messages: DataFrame,
    promises: DataFrame,
    order_cols: Sequence[str],
    max_delay: float = 60,
) -> DataFrame:
    """Return each ride's first update predicting a pickup over ``max_delay`` seconds later than promised.

    Only updates between the first request and the first pickup are considered, and only for rides
    in :func:`aggregate_ride_promises` that have not yet raised an alert.
    """
    sort_key = F.struct(*order_cols)
    unalerted = promises.where(F.isnotnull("promise") & ~F.col("alerted"))
    is_open = (sort_key > F.col("promise.place")) & ~(
        sort_key > F.col("closed")
    ).eqNullSafe(True)
    delay = seconds_between("promise.ts", "ts") + (
        F.col("wait_time") - F.col("promise.wait_time")
    )
    alert = F.struct("record_no", "ts", "zone", delay.alias("slip_seconds"))
    return (
        salted_join(
            messages.where(is_type(UPDATE)), unalerted, "ride_id", row_id="record_no"
        )
        .where(is_open & (delay > max_delay))
        .groupBy("ride_id")
        .agg(F.min_by(alert, sort_key).alias("alert"))
        .select("ride_id", "alert.*")
    )


def build_peer_wait_pages(rides: DataFrame) -> DataFrame:
    """Split the sorted waits of served ``rides`` into pages for each zone and hour of day.

    A page covers the range (``above``, ``up_to``], from the previous page's maximum wait to its own.
    ``shorter`` counts the rides on earlier pages, and ``peer_count`` those in the whole group.
    """
    hour = hour_of_day("pickup_ts").alias("hour_of_day")
    wait_counts = materialize_for_reuse(
        rides.groupBy("zone", hour, "wait_time").agg(F.count("*").alias("rides"))
    )
    running_aggs = {
        "rank": sum_before(F.lit(1)),
        "shorter": sum_before(F.col("rides")),
        "above": max_before(F.col("wait_time")),
    }
    ranked = with_running_aggregates(
        with_slices(wait_counts, ["wait_time"]),
        _PEER_GROUP_KEYS,
        ["wait_time"],
        running_aggs,
    )
    page = floor_div(F.col("rank"), _WAITS_PER_PAGE).alias("page")
    pages = ranked.groupBy(*_PEER_GROUP_KEYS, page).agg(
        F.min("shorter").alias("shorter"),
        F.min(F.coalesce("above", F.lit(-inf))).alias("above"),
        F.max("wait_time").alias("up_to"),
        F.collect_list(F.struct("wait_time", "rides")).alias("entries"),
    )
    # Safe to broadcast: at most one row per zone and hour of day.
    group_stats = wait_counts.groupBy(*_PEER_GROUP_KEYS).agg(
        F.sum("rides").alias("peer_count"), F.max("wait_time").alias("longest")
    )
    upper_bound = F.when(F.col("up_to") < F.col("longest"), F.col("up_to")).otherwise(
        inf
    )
    return (
        pages.join(F.broadcast(group_stats), _PEER_GROUP_KEYS)
        .withColumn("up_to", upper_bound)
        .drop("longest")
    )


def rank_among_peers(
    pickups: DataFrame, pages: DataFrame, slow_quantile: float = 0.9
) -> DataFrame:
    """Compute, for each pickup, the share of rides in its zone and hour of day with a shorter wait.

    ``pages`` is the output of :func:`build_peer_wait_pages`.
    """
    wait, page = F.col("wait_time"), F.col("page")
    join_condition = (
        (F.col("zone") == page["zone"])
        & (hour_of_day("ts") == page["hour_of_day"])
        & (page["above"] < wait)
        & (wait <= page["up_to"])
    )
    shorter_count = F.aggregate(
        F.filter(page["entries"], lambda entry: entry["wait_time"] < wait),
        page["shorter"],
        lambda total, entry: total + entry["rides"],
    )
    return (
        pickups.join(pages.select(F.struct("*").alias("page")), join_condition, "left")
        .select(
            "record_no",
            "ride_id",
            "zone",
            "wait_time",
            F.zeroifnull(page["peer_count"]).alias("peer_count"),
            (shorter_count / page["peer_count"]).alias("shorter_share"),
        )
        .withColumn("slow", (F.col("shorter_share") >= slow_quantile).eqNullSafe(True))
    )
