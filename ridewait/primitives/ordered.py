"""Row numbering and running aggregates that avoid sorting all rows of a key in one task.

A standard window shuffles all rows of a key to one task. This module first splits the sort order
into ranges called *slices*. Windows run per key and slice, and one summary row per slice carries
the partial aggregate forward to later slices.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise
from math import inf, nextafter
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.session import materialize, task_count

SLICE_COL = "_slice"

_SLICES_PER_TASK = 8
_MAX_SLICES = 2**15
_SAMPLE_PER_PART = 20
_MIN_SAMPLE_SIZE = 2_000
# monotonically_increasing_id() stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33


def position(order_by: Sequence[str]) -> Column:
    """Combine the ``order_by`` columns into a single sort key for ``min_by`` and ``max_by``."""
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def sample_range_bounds(
    df: DataFrame, columns: Sequence[str], num_ranges: int
) -> list[list]:
    """Estimate bounds that split each numeric or time column into ranges of similar row counts.

    Each column gets at most ``num_ranges - 1`` bounds, from a sample whose size depends only on
    ``num_ranges``. Sketching all rows would require one task to merge a sketch per input split.
    """
    row_count = df.count() if num_ranges > 1 else 0
    if not row_count:
        return [[] for _ in columns]
    sample_size = max(_MIN_SAMPLE_SIZE, _SAMPLE_PER_PART * num_ranges)
    sample = (
        df.select(*columns).sample(min(1.0, sample_size / row_count), seed=0).collect()
    )
    bounds = []
    for column in columns:
        values = sorted(row[column] for row in sample if row[column] is not None)
        indices = (
            len(values) * i // num_ranges for i in range(1, num_ranges) if values
        )
        bounds.append(sorted({values[index] for index in indices}))
    return bounds


def split_by_range(df: DataFrame, column: str, bounds: Sequence) -> list[DataFrame]:
    """Split ``df`` by ranges of a non-null column. Each bound is the inclusive start of a range."""
    range_dfs = []
    for start, end in pairwise([None, *bounds, None]):
        range_df = df if start is None else df.where(F.col(column) >= start)
        range_dfs.append(
            range_df if end is None else range_df.where(F.col(column) < end)
        )
    return range_dfs


def with_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a ``SLICE_COL`` id that is non-decreasing in ``order_by`` (one or two numeric columns).

    Slice bounds are quantiles of the whole table, so each slice stays small regardless of key skew.
    A frequent value in the first column becomes a bound, and the second column then splits its
    rows. This requires the first column to be exactly representable as a double.
    """
    return _slice(df, order_by, sample_range_bounds(df, order_by, _slice_count(df)))


def with_slices_dedup_hot_keys(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Like :func:`with_slices`, but deduplicate first if duplicate rows would skew a slice.

    The last ``order_by`` column must be the row id. Duplicates share a slice, and heavy duplication
    shows up as a repeated bound. The extra shuffle to deduplicate only happens in that case.
    """
    bounds = sample_range_bounds(df, order_by, _slice_count(df))
    has_hot_keys = len(bounds[-1]) < _slice_count(df) - 1
    return _slice(df.distinct() if has_hot_keys else df, order_by, bounds)


def _slice_count(df: DataFrame) -> int:
    return min(_MAX_SLICES, _SLICES_PER_TASK * task_count(df.sparkSession))


def _slice(df: DataFrame, order_by: Sequence[str], bounds: list[list]) -> DataFrame:
    if len(order_by) == 1:
        return _with_bucket(df, SLICE_COL, order_by[0], bounds[0])
    # Each bound of the first column gets its own single-value bucket, with an odd index.
    next_floats = {nextafter(bound, inf) for bound in bounds[0]}
    starts = set(map(float, bounds[0])) - next_floats
    df = _with_bucket(
        df,
        SLICE_COL,
        order_by[0],
        [*starts, *(nextafter(bound, inf) for bound in starts)],
    )
    major, minor = F.col(SLICE_COL), F.col("_minor")
    return (
        _with_bucket(df, "_minor", order_by[1], bounds[1])
        .withColumn(SLICE_COL, major * (len(bounds[1]) + 1) + major % 2 * minor)
        .drop("_minor")
    )


def _with_bucket(
    df: DataFrame, name: str, column: str, bounds: Sequence[float]
) -> DataFrame:
    """Add a bucket index: the number of ``bounds`` <= each value. Nulls sort first and get 0."""
    if not bounds:
        return df.withColumn(name, F.lit(0))
    splits = [-inf, *sorted(set(map(float, bounds))), inf]
    bucketed_df = Bucketizer(splits=splits, inputCol=column, outputCol=name).transform(
        df
    )
    return bucketed_df.withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))


class RunningAggregate(NamedTuple):
    """Specification for aggregating ``value`` over the preceding rows, ignoring nulls."""

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    join: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows, defaulting to 0."""
    return RunningAggregate(
        value,
        over_window=F.sum,
        over_slice=lambda value, _: F.sum(value),
        join=lambda earlier, later: F.coalesce(
            earlier + later, earlier, later, F.lit(0)
        ),
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows."""
    return RunningAggregate(
        value,
        over_window=F.max,
        over_slice=lambda value, _: F.max(value),
        join=F.greatest,
    )


def last_before(value: Column) -> RunningAggregate:
    """Define a running aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        over_window=partial(F.last, ignorenulls=True),
        over_slice=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        join=lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates over the preceding rows of the same key, sorted by ``order_by``.

    ``sliced_df`` must have non-null keys and a ``SLICE_COL`` column that is non-decreasing in the
    sort order. It is scanned twice: once for the slice summaries and once for the windows.
    """
    frame = (Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COL).rowsBetween(*frame)
    row_window = (
        Window.partitionBy(*keys, SLICE_COL).orderBy(*order_by).rowsBetween(*frame)
    )

    summary_df = sliced_df.groupBy(*keys, SLICE_COL).agg(
        *(
            agg.over_slice(agg.value, position(order_by)).alias(name)
            for name, agg in columns.items()
        )
    )
    prefix_df = summary_df.withColumns(
        {
            name: agg.over_window(F.col(name)).over(slice_window)
            for name, agg in columns.items()
        }
    )
    running_cols = {
        name: agg.join(F.col(name), agg.over_window(agg.value).over(row_window))
        for name, agg in columns.items()
    }
    return (
        sliced_df.join(prefix_df, [*keys, SLICE_COL])
        .withColumns(running_cols)
        .drop(SLICE_COL)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort by ``order_by`` and assign consecutive row numbers from 0, in a single shuffle.

    The result is globally sorted, so files written from it are in order. Ties are broken by source
    partition id, so even a large number of equal rows is spread across partitions.
    """
    num_partitions = task_count(df.sparkSession)
    # Range bounds are sampled, so materialize the sorted rows before counting them per partition.
    sorted_df = materialize(
        df.withColumn(name, F.spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, name)
        .sortWithinPartitions(*order_by)
        .withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = F.lit(
        [0, *accumulate(row_counts.get(index, 0) for index in range(num_partitions))]
    )
    return sorted_df.withColumn(
        name, F.get(offsets, partition_id) + F.col(name) % 2**_ROW_OFFSET_BITS
    )
