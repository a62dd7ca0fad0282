"""Typical-day profiles: waiting rider counts and remaining waits by time of day and zone.

A rider picked up after ``steps`` full periods had ``d`` periods left to wait ``d`` buckets before
the pickup, for d = 1 .. steps. Pickups are pre-aggregated by zone, bucket and steps *before* being
exploded into those buckets. The counts are additive across loads, and their cardinality is bounded
by the grid size and the maximum valid wait, so only the first stage scales with the input.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.grid import Grid, grid_zone
from ridewait.functions.times import (
    DAY,
    MINUTE,
    MINUTES_PER_DAY,
    validate_period,
    date_of,
    day_of_week,
    time_bucket,
    wrap_bucket,
)
from ridewait.kernels.sweep import sweep_block
from ridewait.operators.rides import filter_in_grid, filter_pickups
from ridewait.schemas import CELL_KEYS, PROFILE_SCHEMA, STAT_COLUMNS
from ridewait.session import (
    empty_dataframe,
    materialize,
    task_count,
    task_count_for_rows,
)

PICKUP_COUNTS_SCHEMA = "zone int, time_bucket int, steps int, pickups bigint"
P90 = 0.9
# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 200

_GRIDS_PER_PASS = 32
# Zones averaging at least this many distinct waits per bucket are swept in blocks of _BUCKETS_PER_BLOCK.
_DENSITY_THRESHOLD = 8
_BUCKETS_PER_BLOCK = 128


class GridSetting(NamedTuple):
    """The spatial grid and time bucket length used to build a profile."""

    grid_id: int
    grid: Grid
    period: int


def bucket_pickups(pickups: DataFrame, period: Column | int = MINUTE) -> DataFrame:
    """Add ``time_bucket`` and ``steps``, keeping in-grid pickups that waited at least one period."""
    steps = F.floor(F.col("wait_time") / period).cast("int")
    bucketed = pickups.withColumns(
        {"time_bucket": time_bucket("ts", period), "steps": steps}
    )
    return filter_in_grid(bucketed).where(F.col("steps") > 0)


def count_pickups(bucketed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count bucketed pickups by ``keys``, zone, time bucket and steps."""
    return merge_pickup_counts(bucketed.withColumn("pickups", F.lit(1)), keys)


def merge_pickup_counts(tallies: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum pickup counts by ``keys``, zone, time bucket and steps."""
    grouped = tallies.groupBy(*keys, "zone", "time_bucket", "steps")
    return grouped.agg(F.sum("pickups").alias("pickups"))


def backfill_etas(
    tallies: DataFrame,
    keys: Sequence[str] = (),
    period: Column | int = MINUTE,
    cycle: int = DAY,
) -> DataFrame:
    """Explode merged pickup counts into the buckets spent waiting, wrapping at ``cycle`` seconds.

    Returns one row per cell and remaining wait ``eta``, with the rider count in ``riders``.
    """
    num_partitions = task_count(tallies.sparkSession)
    steps_desc_window = Window.partitionBy(*keys, *CELL_KEYS).orderBy(F.desc("steps"))
    # The running total includes all longer waits, so each row emits only the steps the next row doesn't.
    cumulative = tallies.repartition(num_partitions, *keys, *CELL_KEYS).withColumns(
        {
            "riders": F.sum("pickups").over(steps_desc_window),
            "covered": F.lead("steps", default=0).over(steps_desc_window),
        }
    )
    exploded = cumulative.withColumn(
        "step", F.explode(F.sequence(F.col("covered") + 1, "steps"))
    )
    etas = exploded.select(
        *keys,
        wrap_bucket(F.col("time_bucket") - F.col("step"), cycle / period).alias(
            "time_bucket"
        ),
        "zone",
        (F.col("step") * period).alias("eta"),
        "riders",
    )
    # Rows are already distinct, so partial aggregation before the shuffle would not help.
    return etas.repartition(num_partitions, *keys, *CELL_KEYS)


def profile_from_tallies(
    tallies: DataFrame,
    keys: Sequence[str] = (),
    period: Column | int = MINUTE,
    cycle: int = DAY,
) -> DataFrame:
    """Compute the count, mean and exact p90 of remaining waits per cell.

    The number of distinct values in a cell is bounded by the number of periods in a day.
    """
    return (
        backfill_etas(tallies, keys, period, cycle)
        .groupBy(*keys, *CELL_KEYS)
        .agg(
            F.sum("riders").alias("ride_count"),
            (F.sum(F.col("eta") * F.col("riders")) / F.sum("riders")).alias("avg_eta"),
            F.percentile("eta", P90, F.col("riders")).alias("p90_eta"),
        )
    )


def fine_profile_from_tallies(
    tallies: DataFrame, keys: Sequence[str], period: Column | int
) -> DataFrame:
    """Compute the same profile as :func:`profile_from_tallies`, scaling down to one-second periods.

    With short periods, a wait spans hundreds of buckets. In dense zones, exploding to one row per
    bucket would produce many times more rows than the result, so they are swept in blocks instead.
    """
    tallies = materialize(tallies)
    zone_keys = [*keys, "zone"]
    waits_per_bucket = F.sum(F.col("steps") * period) / DAY
    zone_density = tallies.groupBy(*zone_keys).agg(
        (waits_per_bucket >= _DENSITY_THRESHOLD).alias("is_crowded")
    )
    # Safe to broadcast: bounded by the grid size. Shuffling by zone would send a whole dense zone to one task.
    dense_zones = F.broadcast(zone_density.where("is_crowded"))
    sparse_profile = profile_from_tallies(
        tallies.join(dense_zones, zone_keys, "left_anti"), keys, period
    )
    return sparse_profile.union(
        _sweep_blocks(tallies.join(dense_zones, zone_keys, "left_semi"), keys, period)
    )


def _sweep_blocks(
    tallies: DataFrame, keys: Sequence[str], period: Column | int
) -> DataFrame:
    """Compute cell statistics by sweeping blocks of buckets, shuffling each wait once per block it overlaps."""
    bucket_count = F.lit(DAY / period).cast("int")
    first, last, end, block = (
        F.col(name) for name in ("first", "last", "end", "block")
    )
    # Duplicate each pickup one day later to cover the part of its wait before midnight.
    end_buckets = F.array("time_bucket", F.col("time_bucket") + bucket_count)
    waits = (
        tallies.withColumn("end", F.explode(end_buckets))
        .withColumn("first", F.greatest(end - F.col("steps"), F.lit(0)))
        .withColumn("last", F.least(end, bucket_count) - 1)
        .where(first <= last)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    first - first % _BUCKETS_PER_BLOCK, last, F.lit(_BUCKETS_PER_BLOCK)
                )
            ),
        )
        .withColumns(
            {
                "first": F.greatest(first, block),
                "last": F.least(last, block + _BUCKETS_PER_BLOCK - 1),
            }
        )
    )
    group_keys = [*keys, "zone", "block"]

    def sweep_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return sweep_block(pdf, P90).assign(**dict(zip(group_keys, key)))

    stats_schema = "time_bucket int, ride_count bigint, mean double, percentile double"
    # Aggregate identical waits after the shuffle, where the number per task is bounded.
    cells = (
        waits.repartition(
            task_count_for_rows(tallies.sparkSession, waits.count()), *group_keys
        )
        .groupBy(*group_keys, "first", "last", "end")
        .agg(F.sum("pickups").alias("pickups"))
        .groupBy(*group_keys)
        .applyInPandas(
            sweep_group, f"{waits.select(*group_keys).schema.toDDL()}, {stats_schema}"
        )
    )
    mean, p90 = (F.col(name) * period for name in ("mean", "percentile"))
    return cells.select(
        *keys, *CELL_KEYS, "ride_count", mean.alias("avg_eta"), p90.alias("p90_eta")
    )


def typical_day(pickups: DataFrame, period: int = MINUTE) -> DataFrame:
    """Build the typical-day profile from pickups (``ts``, ``zone``, ``wait_time``) across all dates."""
    pickup_counts = count_pickups(bucket_pickups(pickups, validate_period(period)))
    build_profile = (
        fine_profile_from_tallies if period < MINUTE else profile_from_tallies
    )
    return build_profile(pickup_counts, (), period)


def approx_typical_day(pickups: DataFrame, period: int = MINUTE) -> DataFrame:
    """Build the typical-day profile in one shuffle, with an approximate p90.

    The size of the percentile sketch is independent of the period.
    """
    exploded = bucket_pickups(pickups, validate_period(period)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), "steps"))
    )
    bucket = wrap_bucket(F.col("time_bucket") - F.col("step"), DAY // period)
    eta = F.col("step").cast("double") * period
    return exploded.groupBy(bucket.alias("time_bucket"), "zone").agg(
        *approx_eta_aggs(eta)
    )


def approx_eta_aggs(eta: Column) -> list[Column]:
    """Return aggregate expressions for the exact count and mean and the approximate p90 of ``eta``."""
    return [
        F.count(eta).alias("ride_count"),
        F.avg(eta).alias("avg_eta"),
        F.percentile_approx(eta, P90, SKETCH_ACCURACY).alias("p90_eta"),
    ]


def build_eta_histograms(pickups: DataFrame) -> DataFrame:
    """Build a histogram of remaining waits per cell, with at most 1440 bins in ascending order."""
    etas = backfill_etas(count_pickups(bucket_pickups(pickups)))
    cells = etas.groupBy(*CELL_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("eta", "riders"))).alias("histogram"),
        F.sum("riders").alias("ride_count"),
    )
    return cells.select(
        *CELL_KEYS,
        F.col("histogram.eta").alias("etas"),
        F.col("histogram.riders").alias("eta_counts"),
        "ride_count",
    )


def typical_week(messages: DataFrame) -> DataFrame:
    """Build a profile per day of week, with ride counts also averaged over that day's dates in the log."""
    minute_of_week = (day_of_week("ts") - 1) * MINUTES_PER_DAY + F.col("time_bucket")
    bucketed = bucket_pickups(filter_pickups(messages)).withColumn(
        "time_bucket", minute_of_week
    )
    cells = profile_from_tallies(count_pickups(bucketed), cycle=7 * DAY).withColumns(
        {
            "day_of_week": F.floor(F.col("time_bucket") / MINUTES_PER_DAY).cast("int")
            + 1,
            "time_bucket": F.col("time_bucket") % MINUTES_PER_DAY,
        }
    )
    date_counts = messages.groupBy(day_of_week("ts").alias("day_of_week")).agg(
        F.count_distinct(date_of("ts")).alias("dates")
    )
    return cells.join(F.broadcast(date_counts), "day_of_week", "left").select(
        "day_of_week",
        *CELL_KEYS,
        *STAT_COLUMNS,
        (F.col("ride_count") / F.col("dates")).alias("rides_per_day"),
    )


def validate_grid_settings(
    config_table: DataFrame,
) -> tuple[list[GridSetting], dict[int, str]]:
    """Validate a grid configuration table, returning valid settings and error messages by grid ID."""
    valid_settings, errors = [], {}
    grid_cols = ("min_lng", "max_lng", "min_lat", "max_lat", "num_cols", "num_rows")
    for grid_id, period, *grid_args in config_table.select(
        "grid_id", "period_seconds", *grid_cols
    ).collect():
        try:
            valid_settings.append(
                GridSetting(grid_id, Grid(*grid_args), validate_period(period))
            )
        except ValueError as exc:
            errors[grid_id] = str(exc)
    return valid_settings, errors


def typical_day_by_grid(
    pickups: DataFrame, settings: Iterable[GridSetting]
) -> DataFrame:
    """Build a typical-day profile per ``grid_id``, scanning the input once per batch of settings."""

    def assign_zone(setting: GridSetting) -> Column:
        return F.struct(
            F.lit(setting.grid_id).cast("bigint").alias("grid_id"),
            F.lit(setting.period).alias("period"),
            grid_zone(grid=setting.grid).alias("zone"),
        )

    def build_profiles(batch: Sequence[GridSetting]) -> DataFrame:
        keys = ("grid_id", "period")
        period = F.col("period")
        zoned_pickups = pickups.select(
            "ts", "wait_time", F.inline(F.array(*map(assign_zone, batch)))
        )
        pickup_counts = count_pickups(bucket_pickups(zoned_pickups, period), keys)
        return fine_profile_from_tallies(pickup_counts, keys, period).drop("period")

    empty_profile = empty_dataframe(
        pickups.sparkSession, f"grid_id bigint, {PROFILE_SCHEMA}"
    )
    return reduce(
        DataFrame.union,
        map(build_profiles, batched(settings, _GRIDS_PER_PASS)),
        empty_profile,
    )
