"""Tests that sketch-based estimates stay within their stated error bounds."""

from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewait.operators import sketches
from ridewait.operators.live import approx_zone_stats
from ridewait.operators.profile import approx_typical_day
from ridewait.plans.live.queries import live_zone_approx
from ridewait.plans.quality.queries import distinct_rides_approx
from ridewait.plans.typical.queries import typical_day_approx
from ridewait.plans.waits.queries import weekly_wait_sketches
from tests.compare import join_with_sql_result

parametrize_datasets = pytest.mark.parametrize("data", ["rough", "sf0.1"])


def is_within_two_percent_in_rank(estimate, values, quantile):
    values, last_index = sorted(values), len(values) - 1
    lower = floor((quantile - 0.02) * last_index)
    upper = ceil(min(quantile + 0.02, 1) * last_index)
    return values[lower] <= estimate <= values[upper]


def assert_approx_stats(groups):
    for group in groups.itertuples():
        assert group.ride_count == len(group.etas)
        assert abs(group.avg_eta - group.etas.mean()) < 1e-6
        assert is_within_two_percent_in_rank(group.p90_eta, group.etas, 0.9)


@parametrize_datasets
def test_approx_typical_day_within_error_bounds(spark, data_dirs, data):
    exact_sql = """
        SELECT time_bucket, zone, list(eta) AS etas
        FROM remaining_waits WHERE source_table = 'ride_messages' GROUP BY ALL
    """
    assert_approx_stats(
        join_with_sql_result(spark, typical_day_approx, data_dirs[data], exact_sql)
    )


@parametrize_datasets
def test_approx_live_view_within_error_bounds(spark, data_dirs, data):
    exact_sql = "SELECT zone, list(eta) AS etas FROM open_rides WHERE zone IS NOT NULL GROUP BY zone"
    assert_approx_stats(
        join_with_sql_result(spark, live_zone_approx, data_dirs[data], exact_sql)
    )


@parametrize_datasets
def test_weekly_percentiles_within_error_bounds(spark, data_dirs, data):
    exact_sql = """
        SELECT zone, date_trunc('week', ts)::DATE AS week_start, list(wait_time) AS waits
        FROM zoned_rides GROUP BY ALL
    """
    for week in join_with_sql_result(
        spark, weekly_wait_sketches, data_dirs[data], exact_sql
    ).itertuples():
        assert week.ride_count == len(week.waits)
        assert week.p50_wait <= week.p90_wait <= week.p99_wait
        for estimate, quantile in (
            (week.p50_wait, 0.5),
            (week.p90_wait, 0.9),
            (week.p99_wait, 0.99),
        ):
            assert is_within_two_percent_in_rank(estimate, week.waits, quantile)


@parametrize_datasets
def test_approx_distinct_rides_within_error_bounds(spark, data_dirs, data):
    exact_sql = """
        SELECT coalesce(z, -1) AS zone, coalesce(d, 'all') AS day_label,
               count(*) AS message_count, count(DISTINCT ride_id) AS rides
        FROM (SELECT zone AS z, ts::DATE::VARCHAR AS d, ride_id FROM messages WHERE z IS NOT NULL)
        GROUP BY CUBE (z, d)
    """
    groups = join_with_sql_result(
        spark, distinct_rides_approx, data_dirs[data], exact_sql
    )
    errors = abs(groups.ride_estimate - groups.rides) / np.maximum(
        0.05 * groups.rides, 2
    )
    assert (errors <= 1).mean() >= 0.99 and errors.max() <= 3


def test_sketches_within_error_bounds_for_single_large_group(spark):
    num_rows, max_wait = 300_000, 86_400
    wait = (F.col("id") * 7_919 % num_rows) * (max_wait / num_rows)
    pickup_ts = F.expr("timestamp_ntz'2013-01-07' + make_dt_interval(id % 7)")
    rides_df = spark.range(num_rows, numPartitions=16).select(
        F.lit(1).alias("zone"), pickup_ts.alias("pickup_ts"), wait.alias("wait_time")
    )
    live_stats = approx_zone_stats(
        rides_df.withColumnRenamed("wait_time", "eta")
    ).first()
    week = sketches.estimate_weekly_percentiles(
        sketches.build_daily_wait_sketches(rides_df)
    ).first()
    estimates = np.array(
        [live_stats.p90_eta, week.p50_wait, week.p90_wait, week.p99_wait]
    )
    assert estimates / max_wait == pytest.approx([0.9, 0.5, 0.9, 0.99], abs=0.02)


def test_approx_typical_day_handles_full_range_of_remaining_waits(spark):
    ts_expr = "timestamp_ntz'2013-01-07' + make_dt_interval(0, 0, id) AS ts"
    pickups_df = spark.range(1440).selectExpr(
        ts_expr, "1 AS zone", "86400 AS wait_time"
    )
    cells = approx_typical_day(pickups_df).toPandas()
    assert_approx_stats(cells.assign(etas=[60.0 * np.arange(1, 1441)] * 1440))
