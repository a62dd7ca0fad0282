"""Exact, interpolated percentiles of durations, for groups of any size."""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.session import materialize_for_reuse

# Spark's built-in percentile keeps a counter in memory for each distinct value in a group.
MAX_VALUES_IN_MEMORY = 100_000


def compute_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    count: str,
    mean: str,
    percentiles: Mapping[str, float],
    sums: Mapping[str, Column] | None = None,
    weight: str | None = None,
    most_values: float = inf,
) -> DataFrame:
    """Compute the count, mean and percentiles of ``value_col`` (in seconds), grouped by ``keys``.

    ``count``, ``mean`` and the keys of ``percentiles`` name the output columns; ``sums`` adds extra
    totals. ``weight`` names an optional frequency column. Keys and values must not be null.

    Up to ``MAX_VALUES_IN_MEMORY`` distinct values, enough for every whole second of a day, are
    aggregated in memory; beyond that, percentiles are computed by rank selection. Unless the upper
    bound ``most_values`` is within that limit, an extra pass estimates the distinct count, so
    ``df`` should be cheap to scan twice.
    """
    sums = sums or {}
    weighted_df = df.select(
        *keys,
        F.col(value_col).cast("double").alias("_value"),
        (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_weight"),
        *(expr.alias(name) for name, expr in sums.items()),
    )
    agg_exprs = [
        F.sum("_weight").alias(count),
        (F.sum(F.col("_value") * F.col("_weight")) / F.sum("_weight")).alias(mean),
        *(F.sum(name).alias(name) for name in sums),
    ]
    columns = [*keys, count, mean, *percentiles, *sums]
    if most_values > MAX_VALUES_IN_MEMORY:
        most_values = weighted_df.agg(F.approx_count_distinct("_value")).first()[0]
    if most_values <= MAX_VALUES_IN_MEMORY:
        percentile_array = F.percentile(
            "_value", list(percentiles.values()), F.col("_weight")
        )
        percentile_cols = (
            percentile_array[i].alias(name) for i, name in enumerate(percentiles)
        )
        return (
            weighted_df.groupBy(*keys)
            .agg(*agg_exprs, *percentile_cols)
            .select(*columns)
        )

    tallies = materialize_for_reuse(
        weighted_df.groupBy(*keys, "_value").agg(
            *(F.sum(name).alias(name) for name in ("_weight", *sums))
        )
    )
    percentiles_df = _select_percentiles(tallies, keys, percentiles)
    return (
        tallies.groupBy(*keys)
        .agg(*agg_exprs)
        .join(percentiles_df, list(keys))
        .select(*columns)
    )


def _select_percentiles(
    tallies: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Find the one-second bins containing the target ranks, then sort only those bins' values."""
    binned_df = tallies.withColumn("_bin", F.floor("_value"))
    group_window = Window.partitionBy(*keys)
    ranks = {
        name: (F.col("_total") - 1) * fraction for name, fraction in percentiles.items()
    }

    bins = binned_df.groupBy(*keys, "_bin").agg(F.sum("_weight").alias("_size"))
    bins = bins.withColumns(
        {
            "_total": F.sum("_size").over(group_window),
            "_first": F.sum("_size").over(group_window.orderBy("_bin"))
            - F.col("_size"),
        }
    )
    has_target_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank > F.col("_first") - 1)
        & (rank < F.col("_first") + F.col("_size")),
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy("_value")
    candidates = binned_df.join(
        bins.where(has_target_rank), [*keys, "_bin"]
    ).withColumn("_end", F.col("_first") + F.sum("_weight").over(bin_window))

    def value_at(integer_rank: Column) -> Column:
        return F.min(F.when(F.col("_end") > integer_rank, F.col("_value")))

    def interpolate(rank: Column) -> Column:
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return candidates.groupBy(*keys).agg(
        *(interpolate(rank).alias(name) for name, rank in ranks.items())
    )
