"""Statistics on total wait time per ride.

Unless stated otherwise, ``rides`` are served rides that have a zone. Window functions here run over
rows pre-aggregated by zone and time, so their input is bounded by the grid size and date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid, neighbourhood_zones
from ridewait.functions.messages import (
    ASSUMED_MEAN_WAIT,
    PICKUP,
    REQUEST,
    is_type,
    verdict,
)
from ridewait.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_of_week,
    hour_of_day,
    period_index,
    period_start,
    seconds_between,
)
from ridewait.operators.rides import filter_in_grid, first_message_agg
from ridewait.primitives.ordered import SLICE_COL, sum_before, with_running_aggregates
from ridewait.primitives.quantiles import compute_group_stats
from ridewait.primitives.spans import merge_intervals
from ridewait.session import materialize, repartition_scan

ALL = -1
SLOW_WAIT_SECONDS = 450


def _count_rides_by_wait(rides: DataFrame, **dimensions: Column) -> DataFrame:
    """Count rides by zone, ``dimensions`` and wait time, and materialize the result for reuse."""
    grouped = rides.withColumns(dimensions).groupBy("zone", *dimensions, "wait_time")
    wait_counts = grouped.agg(F.count("*").alias("rides"))
    return repartition_scan(materialize(wait_counts))


def _weighted_wait() -> Column:
    return F.col("wait_time") * F.col("rides")


def wait_cube(rides: DataFrame, long_wait: float = 600) -> DataFrame:
    """Build a cube of wait statistics by zone, weekday and hour; ``ALL`` marks a rollup."""
    dimensions = ["zone", "day_of_week", "hour_of_day"]
    wait_counts = _count_rides_by_wait(
        rides,
        day_of_week=day_of_week("pickup_ts"),
        hour_of_day=hour_of_day("pickup_ts"),
    )
    for name in dimensions:
        wait_counts = wait_counts.withColumn(name, F.explode(F.array(name, F.lit(ALL))))
    return compute_group_stats(
        wait_counts,
        dimensions,
        "wait_time",
        weight="rides",
        count="ride_count",
        mean="avg_wait",
        percentiles={"p50_wait": 0.5, "p90_wait": 0.9, "max_wait": 1.0},
        sums={
            "long_count": F.when(
                F.col("wait_time") > long_wait, F.col("rides")
            ).otherwise(0)
        },
    )


def underserved_zones(
    rides: DataFrame, min_rides: int = 5, max_ratio: float = 1.25
) -> DataFrame:
    """Compare each zone's mean wait with the citywide mean, weighted by the zone's hourly rides."""
    wait_counts = _count_rides_by_wait(rides, hour=hour_of_day("pickup_ts"))
    hourly_baselines = wait_counts.groupBy("hour").agg(
        (F.sum(_weighted_wait()) / F.sum("rides")).alias("norm")
    )
    zone_stats = compute_group_stats(
        wait_counts.join(F.broadcast(hourly_baselines), "hour"),
        ["zone"],
        "wait_time",
        weight="rides",
        count="ride_count",
        mean="avg_wait",
        percentiles={"p90_wait": 0.9},
        sums={"total_norm": F.col("norm") * F.col("rides")},
    )
    is_underserved = (F.col("ride_count") >= min_rides) & (
        F.col("wait_ratio") > max_ratio
    )
    return (
        zone_stats.withColumn(
            "expected_wait", F.col("total_norm") / F.col("ride_count")
        )
        .withColumn("wait_ratio", F.try_divide("avg_wait", "expected_wait"))
        .withColumn("underserved", is_underserved.eqNullSafe(True))
        .drop("total_norm")
    )


def aggregate_by_zone_hour(rides: DataFrame) -> DataFrame:
    """Aggregate ride counts and waits by zone and pickup ``hour`` (hours since the Unix epoch)."""
    return rides.groupBy("zone", period_index("pickup_ts", HOUR).alias("hour")).agg(
        F.count("*").alias("ride_count"),
        F.sum("wait_time").alias("total_wait"),
        F.avg("wait_time").alias("avg_wait"),
        F.max("wait_time").alias("max_wait"),
    )


def hour_vs_typical(rides: DataFrame) -> DataFrame:
    """Compare each zone's hourly mean wait with the same hour of day on all other dates."""
    same_hour_window = Window.partitionBy("zone", F.pmod("hour", F.lit(DAY // HOUR)))
    other_count, other_wait = (
        F.sum(name).over(same_hour_window) - F.col(name)
        for name in ("ride_count", "total_wait")
    )
    hourly_stats = aggregate_by_zone_hour(rides).select(
        "zone",
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "ride_count",
        "avg_wait",
        other_count.alias("typical_count"),
        F.try_divide(other_wait, other_count).alias("typical_wait"),
    )
    return hourly_stats.withColumn(
        "verdict", verdict(F.col("avg_wait") - F.col("typical_wait"))
    )


def slow_episodes(rides: DataFrame, slow_wait: float = SLOW_WAIT_SECONDS) -> DataFrame:
    """Merge each zone's consecutive hours with a mean wait above ``slow_wait`` into episodes."""
    slow_hours = aggregate_by_zone_hour(rides).where(F.col("avg_wait") > slow_wait)
    episodes = merge_intervals(
        slow_hours.withColumns({"first": F.col("hour"), "last": F.col("hour")}),
        ["zone"],
        1,
        F.count("*").cast("int").alias("hour_count"),
        F.sum("ride_count").alias("ride_count"),
        (F.sum("total_wait") / F.sum("ride_count")).alias("avg_wait"),
        F.max("max_wait").alias("max_wait"),
    )
    return episodes.withColumns(
        {bound: period_start(F.col(bound), HOUR) for bound in ("first", "last")}
    ).withColumnsRenamed({"first": "first_hour", "last": "last_hour"})


def rolling_zone_wait(rides: DataFrame, days: int = 7) -> DataFrame:
    """Compute wait statistics over the trailing ``days`` days for each zone and date with a ride.

    The mean wait of the preceding period of the same length is included for comparison.
    """
    wait_counts = _count_rides_by_wait(
        rides, day=period_index("pickup_ts", DAY).cast("int")
    )
    exploded = wait_counts.withColumn(
        "day", F.explode(F.sequence("day", F.col("day") + (days - 1)))
    )
    rolling_stats = compute_group_stats(
        exploded,
        ["zone", "day"],
        "wait_time",
        weight="rides",
        count="week_count",
        mean="week_avg_wait",
        percentiles={"week_p90_wait": 0.9},
    )
    previous_window = (
        Window.partitionBy("zone").orderBy("day").rangeBetween(1 - 2 * days, -days)
    )
    daily_stats = (
        wait_counts.groupBy("zone", "day")
        .agg(
            F.sum("rides").alias("day_count"), F.sum(_weighted_wait()).alias("day_wait")
        )
        .withColumn(
            "previous_avg_wait",
            F.sum("day_wait").over(previous_window)
            / F.sum("day_count").over(previous_window),
        )
    )
    return daily_stats.join(rolling_stats, ["zone", "day"]).select(
        "zone",
        F.date_from_unix_date("day").alias("pickup_date"),
        "day_count",
        "week_count",
        "week_avg_wait",
        "week_p90_wait",
        "previous_avg_wait",
    )


def longest_waits(rides: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each zone's ``top_n`` longest waits. Spark also applies the limit before shuffling."""
    rank_window = Window.partitionBy("zone").orderBy(
        F.desc("wait_time"), "pickup_ts", "ride_id"
    )
    rank = F.row_number().over(rank_window).alias("place")
    ranked = rides.select("zone", rank, "ride_id", "pickup_ts", "wait_time")
    return ranked.where(F.col("place") <= top_n)


def neighbourhood_wait(rides: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute wait statistics by hour of day for each zone and for its grid neighbourhood."""
    wait_counts = _count_rides_by_wait(rides, hour_of_day=hour_of_day("pickup_ts"))
    exploded = wait_counts.withColumnRenamed("zone", "own_zone").withColumn(
        "zone", F.explode(neighbourhood_zones(F.col("own_zone"), grid))
    )
    own_rides = F.when(F.col("zone") == F.col("own_zone"), F.col("rides")).otherwise(0)
    neighbourhood_stats = compute_group_stats(
        filter_in_grid(exploded),
        ["zone", "hour_of_day"],
        "wait_time",
        weight="rides",
        count="block_count",
        mean="block_avg_wait",
        percentiles={"block_p90_wait": 0.9},
        sums={"own_count": own_rides, "own_wait": own_rides * F.col("wait_time")},
    )
    return neighbourhood_stats.select(
        "zone",
        "hour_of_day",
        "own_count",
        F.try_divide("own_wait", "own_count").alias("own_avg_wait"),
        "block_count",
        "block_avg_wait",
        "block_p90_wait",
    )


def wait_survival(messages: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability of still waiting after each minute, by request zone.

    A ride without a pickup is right-censored at its last message and counted as ``lost``.
    """
    rides = messages.groupBy("ride_id").agg(
        first_message_agg(REQUEST, "zone").alias("request"),
        F.min(F.when(is_type(PICKUP), F.col("ts"))).alias("pickup_ts"),
        F.max("ts").alias("last_ts"),
    )
    wait_seconds = seconds_between("request.ts", F.coalesce("pickup_ts", "last_ts"))
    outcome_counts = (
        filter_in_grid(
            rides.withColumn("zone", F.col("request.zone")).where(wait_seconds >= 0)
        )
        .groupBy("zone", F.floor(wait_seconds / MINUTE).alias("waited_minutes"))
        .agg(F.count("*").alias("ended"), F.count("pickup_ts").alias("picked_up"))
    )
    zone_window = Window.partitionBy("zone")
    risk_table = outcome_counts.select(
        "zone",
        "waited_minutes",
        F.sum("ended")
        .over(zone_window.orderBy(F.desc("waited_minutes")))
        .alias("at_risk"),
        "picked_up",
        (F.col("ended") - F.col("picked_up")).alias("lost"),
    )
    survival = F.product(1 - F.col("picked_up") / F.col("at_risk"))
    return risk_table.withColumn(
        "still_waiting", survival.over(zone_window.orderBy("waited_minutes"))
    )


def wait_distribution_fit(
    rides: DataFrame, assumed_mean: float = ASSUMED_MEAN_WAIT
) -> DataFrame:
    """Compute each zone's Kolmogorov-Smirnov distance to the assumed and fitted exponentials."""
    wait_counts = _count_rides_by_wait(rides)
    zone_stats = wait_counts.groupBy("zone").agg(
        F.sum("rides").alias("ride_count"),
        (F.sum(_weighted_wait()) / F.sum("rides")).alias("avg_wait"),
    )
    by_second = wait_counts.withColumn(SLICE_COL, F.floor("wait_time"))
    cumulative = with_running_aggregates(
        by_second, ["zone"], ["wait_time"], {"below": sum_before(F.col("rides"))}
    )

    def ks_distance(mean: Column) -> Column:
        expected_cdf = 1 - F.exp(-F.try_divide("wait_time", mean))
        ecdf_lower = F.col("below") / F.col("ride_count")
        ecdf_upper = (F.col("below") + F.col("rides")) / F.col("ride_count")
        return F.max(F.greatest(ecdf_upper - expected_cdf, expected_cdf - ecdf_lower))

    return (
        cumulative.join(F.broadcast(zone_stats), "zone")
        .groupBy(*zone_stats.columns)
        .agg(
            ks_distance(F.lit(assumed_mean)).alias("ks_assumed"),
            ks_distance(F.col("avg_wait")).alias("ks_fitted"),
        )
    )
