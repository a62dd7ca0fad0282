"""Distributed prefix sums that avoid moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.llm.expressions import temp_column_name
from ridewait.session import task_count
from ridewait.sources.scratch import stored


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], values: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each integer expression, and also return the grand totals.

    The rows are range-partitioned and then materialized, because the range boundaries are sampled.
    Per-partition totals are collected and used to offset a running sum within each partition.
    Rows that tie on ``order_by`` are split by source partition, so they need not fit in one task,
    and each gets its own running sum. Null values count as 0.
    """
    partition_col = temp_column_name()
    values = {
        name: F.coalesce(value.cast("bigint"), F.lit(0))
        for name, value in values.items()
    }
    partitioned = stored(
        df.withColumn(partition_col, F.spark_partition_id())
        .repartitionByRange(task_count(df.sparkSession), *order_by, partition_col)
        .withColumn(partition_col, F.spark_partition_id())
    )
    totals = partitioned.groupBy(partition_col).agg(
        *(F.sum(value) for value in values.values())
    )
    partition_sums = {partition_id: sums for partition_id, *sums in totals.collect()}

    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, grand_totals = {}, {}
    for i, (name, value) in enumerate(values.items()):
        partition_ids = range(max(partition_sums, default=0) + 1)
        offsets = [
            0,
            *accumulate(
                partition_sums[p][i] if p in partition_sums else 0
                for p in partition_ids
            ),
        ]
        offset = F.get(
            F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"),
            F.col(partition_col),
        )
        columns[name] = offset + F.sum(value).over(window) - value
        grand_totals[name] = offsets[-1]
    return partitioned.withColumns(columns).drop(partition_col), grand_totals
