"""Tests that the task count scales with input size while rows per task stay bounded."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ridewait import session
from ridewait.functions.grid import Grid
from ridewait.functions.messages import PICKUP, REQUEST, UPDATE
from ridewait.models.eta_correction import fit_eta_model
from ridewait.operators import audits
from ridewait.operators.profile import GridSetting, typical_day_by_grid
from ridewait.operators.rides import filter_pickups, label_estimates
from ridewait.primitives import skew
from tests.samples import parse_ts, table

RIDES, ROWS_PER_TASK = 600, 200


@pytest.fixture
def messages(spark, monkeypatch):
    """Lower ``ROWS_PER_TASK`` and build rides with an 18-second wait and nine exact estimates."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK)
    rows = []
    for ride_id in range(RIDES):
        for index, msg_type in enumerate([REQUEST, *[UPDATE] * 8, PICKUP]):
            ts = parse_ts("2013-01-07 08:00:00") + timedelta(
                seconds=ride_id + 2 * index
            )
            rows.append((len(rows), ride_id, ts, 18.0 - 2 * (index % 9), msg_type, 1))
    schema = "seq bigint, ride_id bigint, ts timestamp_ntz, wait_time double, msg_type string"
    return table(spark, f"{schema}, zone int", rows)


def get_shuffle_partition_counts(key, plan):
    """Return the partition count of each explicit repartition whose last column is ``key``."""
    return [
        int(count) for count in re.findall(rf"\b{key}#\w+, (\d+)\), REPARTITION", plan)
    ]


@pytest.mark.parametrize("hot_key_rows", [10, skew.HOT_KEY_ROWS])
def test_eta_model_trains_on_small_deduplicated_partitions(
    messages, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    duplicated = messages.union(messages)
    partition_sizes = dict(
        label_estimates(duplicated).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        sum(partition_sizes.values()) == 9 * RIDES
        and max(partition_sizes.values()) < 2 * ROWS_PER_TASK
    )
    assert {row.factor for row in fit_eta_model(duplicated).collect()} == {1}


def test_typical_day_scales_partition_count_for_skewed_zone(messages, capsys):
    columns = {
        "longitude": F.lit(0.5),
        "latitude": F.lit(0.5),
        "wait_time": F.lit(1_280.0),
    }
    pickups = filter_pickups(messages).withColumns(columns)
    cells = typical_day_by_grid(pickups, [GridSetting(1, Grid(0, 1, 0, 1, 1, 1), 1)])
    cells.explain()
    plan = capsys.readouterr().out
    assert (
        min(get_shuffle_partition_counts("block", plan)) >= 10 * RIDES / ROWS_PER_TASK
    )
    assert "SortMergeJoin" not in plan
    assert sum(row.ride_count for row in cells.collect()) == 1_280 * RIDES


def test_eta_accuracy_scales_partition_count(messages, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return session.materialize(df)

    monkeypatch.setattr(audits, "materialize", explain_and_materialize)
    (group,) = audits.eta_accuracy(messages).collect()
    assert (
        min(get_shuffle_partition_counts("ride_id", capsys.readouterr().out))
        >= 9 * RIDES / ROWS_PER_TASK
    )
    assert (group.estimate_count, group.p90_abs_error) == (9 * RIDES, 0)


def test_update_gaps_scales_partition_count(messages, capsys):
    rides = audits.update_gaps(messages)
    rides.explain()
    plan = capsys.readouterr().out
    for key in ("_slice", "ride_id"):
        assert min(get_shuffle_partition_counts(key, plan)) >= 9 * RIDES / ROWS_PER_TASK
    assert [(row.step_count, row.max_gap) for row in rides.collect()] == [
        (8, 2)
    ] * RIDES


def test_ride_log_audit_scales_partition_count(messages, capsys):
    rides = audits.ride_log_audit(messages.union(messages))
    rides.explain()
    assert (
        min(get_shuffle_partition_counts("ride_id", capsys.readouterr().out))
        >= 20 * RIDES / ROWS_PER_TASK
    )
    assert [(row.update_count, row.sound) for row in rides.collect()] == [
        (8, True)
    ] * RIDES


@pytest.fixture
def with_stuck_ride(messages, monkeypatch):
    """Duplicate every message. Ride 0 is a hot key that resends its updates ten times after pickup."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    updates = messages.where((F.col("ride_id") == 0) & (F.col("msg_type") == UPDATE))
    resent_seqs = F.array(*(F.col("seq") + 10 * RIDES * i for i in range(1, 11)))
    skewed = messages.union(updates.withColumn("seq", F.explode(resent_seqs)))
    return skewed.union(skewed)


def get_fixed_shuffle_row_counts(df):
    """Return rows written by each shuffle using the session's partition count. Collect ``df`` first."""
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif (
            node.nodeName() == "Exchange"
            and "ENSURE" in node.shuffleOrigin().toString()
        ):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += (node.children().apply(i) for i in range(node.children().size()))
    return counts


def test_label_estimates_keeps_fixed_partition_shuffles_small_with_hot_key(
    with_stuck_ride,
):
    estimates = label_estimates(with_stuck_ride)
    assert [row.actual_wait - row.wait_time for row in estimates.collect()] == [
        0
    ] * 5_480
    assert max(get_fixed_shuffle_row_counts(estimates)) < ROWS_PER_TASK
    (group,) = audits.eta_accuracy(with_stuck_ride).collect()
    assert (group.estimate_count, group.p90_abs_error) == (9 * RIDES + 80, 0)


def test_ride_log_audit_keeps_fixed_partition_shuffles_small_with_hot_key(
    with_stuck_ride,
):
    rides = audits.ride_log_audit(with_stuck_ride)
    hot_ride, *other_rides = sorted(map(tuple, rides.collect()))
    assert hot_ride == (0, 1, 88, 1, 80, 1, 0, False)
    assert other_rides == [
        (ride_id, 1, 8, 1, 0, 1, 0, True) for ride_id in range(1, RIDES)
    ]
    assert max(get_fixed_shuffle_row_counts(rides)) < ROWS_PER_TASK
