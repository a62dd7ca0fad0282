"""Sweep-line and merge operations on time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_interval_bounds(start: Column, end: Column, name: str) -> Column:
    """Generate two rows per interval, with a ``change`` of 1 at its start and -1 at its end.

    The running sum of ``change``, ordered by column ``name``, is the number of active intervals.
    """
    events = ((start, 1), (end, -1))
    return F.inline(
        F.array(
            *(
                F.struct(ts.alias(name), F.lit(delta).alias("change"))
                for ts, delta in events
            )
        )
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's intervals (``first`` to ``last``) that overlap or are within ``max_gap``.

    The result has the keys, ``first``, ``last`` and ``agg_exprs`` for each merged interval, so it
    can be merged again with later intervals. A single task sorts each key's intervals, so
    pre-aggregate events to one interval per key and period. The interval count is then bounded by
    the time range rather than the data volume.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.withColumn(
            "_opens", F.coalesce(F.col("first") - prev_max_end > max_gap, F.lit(True))
        )
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *agg_exprs)
        .drop("_run")
    )
