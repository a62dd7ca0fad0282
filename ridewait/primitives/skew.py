"""Skew-tolerant lookup join and window aggregation that spread hot keys across many tasks."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.session import task_count, task_count_for_rows

HOT_KEY_ROWS = 50_000

_SHARES_PER_TASK = 4


def build_hot_key_predicate(
    df: DataFrame, key: str, weight: str | None = None
) -> Column | None:
    """Return a predicate for keys frequent enough to cause stragglers, or None if there are none.

    It matches at most one key per task, since any other key has fewer rows than an average task.
    Keys are matched by hash, so they may be of any type and size. Each row counts once, unless
    ``weight`` names a frequency column.
    """
    key_hash = F.xxhash64(key)
    key_counts = df.groupBy(key_hash).agg(F.sum(weight or F.lit(1)).alias("count"))
    hot_keys = key_counts.where(F.col("count") >= HOT_KEY_ROWS)
    top_keys = (
        hot_keys.orderBy(F.desc("count")).limit(task_count(df.sparkSession)).collect()
    )
    return key_hash.isin(*(row[0] for row in top_keys)) if top_keys else None


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    row_id: str,
    how: str = "inner",
    distinct: bool = False,
    counted: str | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which must have one row per join key.

    Rows with a hot key are salted by a hash of ``row_id``, and the matching lookup row is
    replicated for each salt value. With ``distinct``, ``df`` is deduplicated within the join's own
    shuffle. Hot-key rows are deduplicated beforehand, since duplicates would get the same salt.
    If ``counted`` names a lookup column of per-key row counts, hot keys are detected from it
    without scanning ``df``.
    """

    def join_on(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        if distinct:
            # Each task holds all of its distinct rows, so scale the partitions with the row count.
            left = left.repartition(
                task_count_for_rows(df.sparkSession, df.count()), *join_keys
            ).distinct()
        return left.join(right, list(join_keys), how)

    is_hot = (
        build_hot_key_predicate(lookup_df, key, counted)
        if counted
        else build_hot_key_predicate(df, key)
    )
    if is_hot is None:
        return join_on(df, lookup_df, key)

    num_salts = F.when(
        is_hot, _SHARES_PER_TASK * task_count(df.sparkSession)
    ).otherwise(1)
    left_df = df.where(is_hot).distinct().union(df.where(~is_hot)) if distinct else df
    salted_df = left_df.withColumn("_salt", F.pmod(F.hash(row_id), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(salted_df, replicated_df, key, "_salt").drop("_salt")


def deduplicate_with_minima(
    df: DataFrame,
    key: str,
    minima: Mapping[str, Column],
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Drop duplicate rows and add the per-key ``minima``, treating null as a valid ``key``.

    A single sort deduplicates and computes the minima, with partitions scaled to the row count.
    Hot keys are never shuffled to one task; their minima are broadcast instead. ``then`` is applied
    to hot and regular keys separately, so aggregating by key does not reshuffle the regular ones.
    """
    non_key_cols = [name for name in df.columns if name != key]
    key_window = Window.partitionBy(key).orderBy(*non_key_cols)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_cols = {
        name: F.min(value).over(unbounded_window) for name, value in minima.items()
    }
    is_duplicate = F.row_number().over(key_window) > F.rank().over(key_window)
    is_hot = build_hot_key_predicate(df, key)
    regular_df = (
        (df if is_hot is None else df.where(~is_hot))
        .repartition(task_count_for_rows(df.sparkSession, df.count()), key)
        .withColumns(min_cols | {"_is_copy": is_duplicate})
        .where(~F.col("_is_copy"))
        .drop("_is_copy")
    )
    if is_hot is None:
        return then(regular_df)

    hot_df = df.where(is_hot).distinct()
    agg_exprs = (F.min(value).alias(name) for name, value in minima.items())
    minima_df = F.broadcast(hot_df.groupBy(F.col(key).alias("_key")).agg(*agg_exprs))
    joined_df = hot_df.join(minima_df, F.col(key).eqNullSafe(F.col("_key"))).drop(
        "_key"
    )
    return then(regular_df).unionByName(then(joined_df))
